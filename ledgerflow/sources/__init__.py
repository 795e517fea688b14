"""Readers for the stored inputs: batch scans and file streams with declared schemas."""

from ledgerflow.sources.tables import read_table, stream_table, table_location

__all__ = ["read_table", "stream_table", "table_location"]
