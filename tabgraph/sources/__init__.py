"""Readers and writers: delimited text, JSON, packed binary records, bucketed tables."""
from tabgraph.sources.tables import read_json, write_bucketed

__all__ = [
    "read_json",
    "write_bucketed",
]
