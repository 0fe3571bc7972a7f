"""Readers: table folders, delivered flight files and staged batches."""

from tarmac.sources.tables import read_table
from tarmac.sources.flight_files import infer_flight_file_schema, read_flight_files, read_listed_flight_files

__all__ = [
    "read_table",
    "read_flight_files",
    "read_listed_flight_files",
    "infer_flight_file_schema",
]
