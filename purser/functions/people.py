"""Features derived from a passenger's name and number of relatives aboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surname(name: Column) -> Column:
    """Extract the text before the first comma in "Surname, Title. Given"; null if there is none."""
    return _extract_trimmed_group(name, r"\A([^,]*+),")


def title(name: Column) -> Column:
    """Extract the text between the first comma and the next full stop; null if there is none."""
    return _extract_trimmed_group(name, r"\A[^,]*+,([^.]*+)\.")


def family_size(*relative_counts: Column) -> Column:
    """Sum the counts of relatives aboard, plus 1 for the passenger; null if any count is null."""
    return sum(relative_counts, F.lit(1))


def is_alone(size: Column) -> Column:
    """Return 1 if the family size is one, and 0 for any other size."""
    return (size == 1).cast("int")


def _extract_trimmed_group(text: Column, pattern: str) -> Column:
    return F.nullif(F.trim(F.regexp_extract(text, pattern, 1)), F.lit(""))
