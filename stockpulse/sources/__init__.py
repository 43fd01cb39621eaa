"""Readers for the store's tables, the raw order export and the order topic."""

from stockpulse.sources.tables import read_table

__all__ = ["read_table"]
