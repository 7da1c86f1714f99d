"""Structured Streaming jobs for cleaning, reporting and scoring.

Each job takes an output path and an optional trigger interval `every`; see `sinks.Sink`.
"""
