"""Readers for the stored lodging tables and raw rate-sheet text."""

from lodgeflow.sources.tables import TABLE_NAMES, read_table

__all__ = ["TABLE_NAMES", "read_table"]
