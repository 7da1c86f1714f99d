"""Purser: clean, profile and model messy tables with Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few Python helpers that run inside tasks are serialized with the task.
# Executors need NumPy, pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
