"""Readers for the shop topics, batch and streaming."""

from shopstream.sources.topics import (distinct_records, read_table, stream_table,
                                       table_path)

__all__ = ["distinct_records", "read_table", "stream_table", "table_path"]
