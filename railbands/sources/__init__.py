"""Readers and writers: Parquet tables, CSV files, delivered CSV lines, metrics and models."""

from railbands.sources.csv_io import csv_scan, csv_sink, is_complete, value_counts_sink
from railbands.sources.tables import QUOTE_COLUMNS, QUOTE_SCHEMA, read_quotes, read_table

__all__ = [
    "QUOTE_COLUMNS",
    "QUOTE_SCHEMA",
    "csv_scan",
    "csv_sink",
    "is_complete",
    "read_quotes",
    "read_table",
    "value_counts_sink",
]
