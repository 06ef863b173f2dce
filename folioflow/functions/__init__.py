"""Reusable column expressions shared by the operators."""

from folioflow.functions.columns import (
    has_ticker,
    is_dividend,
    is_external_flow,
    is_interest,
    nz,
    qty_sum,
    money_sum,
)

__all__ = ["has_ticker", "is_dividend", "is_external_flow",
           "is_interest", "nz", "qty_sum", "money_sum"]
