"""Batch jobs that compose operators into end-to-end pipelines with validation and outputs."""
