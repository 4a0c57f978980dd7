"""Readers for the raw inputs and writers for the results."""

from lodestar.sources.tables import read_table
from lodestar.sources.sinks import checkpoint_root, write_csv, write_tables

__all__ = ["read_table", "write_tables", "write_csv", "checkpoint_root"]
