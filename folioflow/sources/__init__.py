"""Readers for the ledger, price and log tables, and raw-input parsers."""

from folioflow.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
