"""Column expressions for ledger rules.

Everything here returns a ``Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ledger's external cash flow type (deposits and withdrawals).
EXTERNAL_FLOW_TYPE = "MoneyLink Transfer"
# The ledger's interest type.
INTEREST_TYPE = "Interest"
# Transaction types the ledger is expected to hold, spelled exactly.
STANDARD_TYPES = ["Buy", "Sell", "Dividend", "Cash Dividend", "Qualified Dividend",
                  "Reinvest Dividend", "Interest", "MoneyLink Transfer"]
# The cash sweep ticker (close is always 1.00).
CASH_TICKER = "CASHX"
# Benchmark funds.
BENCHMARKS = ["SPY", "QQQ", "IWM"]

QTY_TOTAL = T.DecimalType(38, 3)
MONEY_TOTAL = T.DecimalType(38, 2)
VALUE = T.DecimalType(38, 5)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nz(c: str | Column, zero: int = 0) -> Column:
    """NULL as zero."""
    return F.coalesce(col(c), F.lit(zero))


def has_ticker(c: str | Column = "ticker") -> Column:
    """Ticker present and not blank after trimming spaces."""
    c = col(c)
    return c.isNotNull() & (F.trim(c) != "")


def is_dividend(c: str | Column = "transaction_type") -> Column:
    """Type mentions 'Div' (case-sensitive), as dividend rows are named."""
    return F.coalesce(col(c).contains("Div"), F.lit(False))


def is_interest(c: str | Column = "transaction_type") -> Column:
    return F.coalesce(col(c) == INTEREST_TYPE, F.lit(False))


def is_external_flow(c: str | Column = "transaction_type") -> Column:
    return F.coalesce(col(c) == EXTERNAL_FLOW_TYPE, F.lit(False))


def qty_sum(c: str | Column) -> Column:
    """Exact sum of a share column, NULL as 0, typed DECIMAL(38,3)."""
    return F.sum(nz(c)).cast(QTY_TOTAL)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column, NULL as 0, typed DECIMAL(38,2)."""
    return F.sum(nz(c)).cast(MONEY_TOTAL)


def value(shares: str | Column, price: str | Column) -> Column:
    """Exact market value shares * price as DECIMAL(38,5)."""
    return (col(shares).cast(QTY_TOTAL) * col(price)).cast(VALUE)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct_or_zero(num: Column, den: Column) -> Column:
    """num / den * 100, 0 when den is not positive."""
    return F.when(den > 0, ratio(num, den) * 100).otherwise(F.lit(0.0))
