"""Readers and writers for three forms of CSV, Parquet tables and job output directories."""
