"""Readers and writers: declared-schema scans, atomic table replacement, quarantine folders."""

from civicspark.sources.tables import SCHEMAS, read_table
from civicspark.sources.sinks import replace_table, write_quarantine

__all__ = ["SCHEMAS", "read_table", "replace_table", "write_quarantine"]
