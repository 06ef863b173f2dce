"""Share positions: daily trade totals, holding intervals, priced daily holdings.

Held shares of (account, ticker) on day d are the sum of the shares of all its
ledger rows dated on or before d, whatever their type, including rows dated on
days without a price.  The ledger is first reduced to one row per (account,
ticker, day); a running sum over that gives one interval per change of the
position, never one row per calendar day.

Priced daily holdings join those intervals to the price table by (ticker, quarter):
each interval is expanded to the quarters it spans and meets a quarter's closes as
one row, so a hot ticker spreads over many keys.  Only after the last shuffle does
such a row become days, cut to the interval's exact dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.columns import MONEY_TOTAL, QTY_TOTAL, has_ticker, money_sum, nz, qty_sum, value
from folioflow.operators.prices import distinct_prices

DAYS_PER_TASK = 2_000_000
# a group of accounts takes one copy of all closes, so groups are larger than the tasks that sort days
DAYS_PER_GROUP = 40_000_000


def _date(d: dt.date | str | Column | None) -> Column | None:
    if d is None or isinstance(d, Column):
        return d
    return F.lit(d).cast("date")


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys in one partition, of as many as the session sets for shuffles: rows that take a few bytes
    when moved take many when they are ordered, so partitions sized by the bytes moved could fill a task's memory."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def where_held(rows: DataFrame, *keys: str) -> list[str]:
    """``keys`` of an account's rows, with the account group if the rows lie in one partition per group: rows grouped or
    ordered by these stay where they are."""
    return [*(["account_group"] if "account_group" in rows.columns else []), *keys]


def daily_trades(ledger: DataFrame) -> DataFrame:
    """Ledger rows with a ticker, summed per (acct_num, ticker, date).

    Rows are summed where they are read, and only day totals are shuffled, so a
    ticker that a large account trades all the time stays small.
    """
    return (ledger.where(has_ticker("ticker"))
            .groupBy("acct_num", "ticker", F.col("transaction_date").alias("date"))
            .agg(F.sum(nz("shares")).alias("day_shares"),
                 F.sum(nz("amount")).alias("day_amount"),
                 F.count(F.lit(1)).alias("day_rows")))


def position_intervals(ledger: DataFrame, with_amounts: bool = False) -> DataFrame:
    """One row per (acct_num, ticker, from_date) where the position changes:
    shares held from ``from_date`` until the day before ``to_date`` (open when NULL).
    ``with_amounts`` adds ``day_amount``, the cash amount of that day's rows."""
    t = daily_trades(ledger)
    w = Window.partitionBy("acct_num", "ticker").orderBy("date")
    running = F.sum("day_shares").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    extra = [F.col("day_amount").cast(MONEY_TOTAL).alias("day_amount")] if with_amounts else []
    return t.select(
        "acct_num", "ticker",
        F.col("date").alias("from_date"),
        F.lead("date").over(w).alias("to_date"),
        running.cast(QTY_TOTAL).alias("shares"),
        *extra,
    )


def held_shares_on(ledger: DataFrame, as_of: dt.date | str | Column,
                   include_blank: bool = False) -> DataFrame:
    """Shares held per (acct_num, ticker) on one date: all rows dated on or before it."""
    rows = ledger if include_blank else ledger.where(has_ticker("ticker"))
    return (rows.where(F.col("transaction_date") <= _date(as_of))
            .groupBy("acct_num", "ticker").agg(qty_sum("shares").alias("shares")))


def quarterly_holdings(ledger: DataFrame, prices: DataFrame,
                       start: dt.date | str | None = None, end: dt.date | str | None = None,
                       intervals: DataFrame | None = None, carry: list[str] | None = None,
                       calendar: DataFrame | None = None, by_account: bool = False,
                       labels: list[str] | None = None, sized: DataFrame | None = None,
                       by_group: bool = False) -> DataFrame:
    """Nonzero holdings (``shares`` from ``lo`` to ``hi``), one row per interval and quarter, with the price days and
    closes of the quarter.  ``each_day`` turns them into days; the parameters are those of ``daily_positions``."""
    carry, labels = list(carry or []), list(labels or [])
    lo_bound, hi_bound = _date(start), _date(end)
    if intervals is None:
        # rows after the last day cannot change holdings up to it
        rows = ledger if hi_bound is None else ledger.where(F.col("transaction_date") <= hi_bound)
        intervals = position_intervals(rows)
    px = calendar if calendar is not None else distinct_prices(prices)
    before = F.min_by("prev_close", "date") if "prev_close" in px.columns else F.lit(None)
    if lo_bound is not None:
        px = px.where(F.col("date") >= lo_bound)
    if hi_bound is not None:
        px = px.where(F.col("date") <= hi_bound)
    last_price_day = prices.select(F.max("date")).scalar()
    lo = F.col("from_date")
    hi = F.coalesce(F.date_sub("to_date", 1), last_price_day)
    if lo_bound is not None:
        lo = F.greatest(lo, lo_bound)
    if hi_bound is not None:
        hi = F.least(hi, hi_bound)

    def spans_of(iv: DataFrame, *carry: str) -> DataFrame:
        return (iv.where(F.col("shares") != 0)
                .select("acct_num", "ticker", "shares", lo.alias("lo"), hi.alias("hi"), *carry)
                .where(F.col("lo") <= F.col("hi")))

    spans = spans_of(intervals, *carry)
    spans = spans.withColumn("quarter", F.explode(F.sequence(F.trunc("lo", "quarter"), F.trunc("hi", "quarter"),
                                                             F.expr("INTERVAL 3 MONTH"))))
    # holdings meet each quarter's closes as one row, which is moved instead of its days; a price day is its number
    # in the quarter, which takes one byte
    day = F.datediff("date", F.trunc("date", "quarter")).cast("byte").alias("day")
    quarters = (px.groupBy("ticker", F.trunc("date", "quarter").alias("quarter"), *labels)
                .agg(F.array_sort(F.collect_list(F.struct(day, "close"))).alias("_q"),
                     F.array(before.cast("decimal(18,2)")).alias("_before"))
                .select("ticker", "quarter", *labels, F.col("_q.day").alias("_days"),
                        F.concat("_before", "_q.close").alias("_closes")))
    if by_account or by_group:
        # enough partitions that a task can sort its holdings in memory
        days = spans_of(intervals if sized is None else sized).agg(F.sum(F.datediff("hi", "lo") + 1)).first()[0] or 0
        tasks = max(int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                    days // (DAYS_PER_GROUP if by_group else DAYS_PER_TASK))
        owner, account = "acct_num", []
        if by_group:
            owner, account = "account_group", ["acct_num"]
            spans = spans.withColumn(owner, F.pmod(F.xxhash64("acct_num"), F.lit(tasks)).cast("int"))
        # a holding grows to many times its size when it meets the closes, so its tasks are not sized by what they
        # read, and all holdings of a ticker in a quarter with the same owner share one copy of the closes until they
        # are with their owner
        spans = (spans.repartition(tasks, "ticker", "quarter").groupBy(owner, "ticker", "quarter")
                 .agg(F.collect_list(F.struct(*account, "shares", "lo", "hi", *carry)).alias("_held")))
    held = spans.join(quarters, ["ticker", "quarter"])
    if by_account or by_group:
        held = held.repartitionById(tasks, owner) if by_group else held.repartition(tasks, owner)
        held = held.withColumn("_held", F.explode("_held")).select("*", "_held.*")
    return held.select(*where_held(held, "acct_num"), "ticker", "quarter", "shares", "lo", "hi", *carry, *labels, "_days",
                       "_closes")


def days_before(day: Column) -> Column:
    """How many price days of its quarter lie before ``day``, for rows of ``quarterly_holdings``."""
    return F.size(F.filter("_days", lambda d: d < F.datediff(day, F.col("quarter"))))


def each_day(holdings: DataFrame) -> DataFrame:
    """The priced days of ``quarterly_holdings``, with ``date``, ``close``, ``market_value`` and the number ``_day`` of the
    price day in its quarter; ``prev_close`` is the close before, if the calendar has it."""
    return (holdings.select("*", F.posexplode("_days").alias("_day", "_in_quarter"))
            .withColumn("date", F.date_add("quarter", F.col("_in_quarter").cast("int")))
            .where(F.col("date").between(F.col("lo"), F.col("hi")))
            .withColumns({"prev_close": F.get("_closes", F.col("_day")), "close": F.get("_closes", F.col("_day") + 1)})
            .withColumn("market_value", value("shares", "close")))


def daily_positions(ledger: DataFrame, prices: DataFrame,
                    start: dt.date | str | None = None, end: dt.date | str | None = None,
                    intervals: DataFrame | None = None, carry: list[str] | None = None,
                    calendar: DataFrame | None = None, by_account: bool = False,
                    labels: list[str] | None = None, sized: DataFrame | None = None,
                    by_group: bool = False) -> DataFrame:
    """Every priced day with a nonzero holding: (acct_num, ticker, date, shares,
    close, market_value).  ``start``/``end`` restrict the days inside the join;
    ``carry`` names interval columns passed through to each day; ``calendar``
    replaces the de-duplicated prices (ticker, date, close).  Its ``prev_close``, the
    close of the ticker's price day before, reaches each row if it has that column, as do the
    columns named by ``labels``, which never change for a ticker.

    With ``by_account`` the days of an account lie in one partition, for reports
    that sum or order them per account: holdings are moved there as one row per
    quarter with its closes, and only then become days, which are never shuffled.
    An account has at most one day row per ticker and price day, however often it
    trades.  With ``by_group`` many accounts lie in one partition, named by the column
    ``account_group``, and share the closes that are moved: these then grow with the
    tickers and not with the positions.  Keys from ``where_held`` keep the days in
    place.  ``sized`` may name a cheaper table of the same intervals, from which
    the number of days is estimated."""
    previous = ["prev_close"] if calendar is not None and "prev_close" in calendar.columns else []
    held = quarterly_holdings(ledger, prices, start, end, intervals, carry, calendar, by_account, labels, sized,
                              by_group)
    return each_day(held).select(*where_held(held, "acct_num"), "ticker", "date", "shares", "close", "market_value",
                                 *(carry or []), *previous, *(labels or []))


__all__ = ["daily_trades", "position_intervals", "held_shares_on", "spread_by", "where_held", "quarterly_holdings", "days_before", "each_day",
           "daily_positions", "money_sum"]


# Reference SQL (DuckDB dialect, tables as views under their names) stating the
# same results in a different way: correlated running sums instead of intervals.
POSITION_INTERVALS_SQL = """
WITH d AS (
  SELECT acct_num, ticker, transaction_date AS d, SUM(COALESCE(shares, 0)) AS s
  FROM ledger WHERE ticker IS NOT NULL AND trim(ticker) <> ''
  GROUP BY ALL)
SELECT acct_num, ticker, d AS from_date,
       LEAD(d) OVER (PARTITION BY acct_num, ticker ORDER BY d) AS to_date,
       CAST(SUM(s) OVER (PARTITION BY acct_num, ticker ORDER BY d) AS DECIMAL(38,3)) AS shares
FROM d
"""

DAILY_POSITIONS_SQL = """
WITH px AS (SELECT DISTINCT ticker, date, close FROM prices),
pairs AS (SELECT acct_num, ticker, MIN(transaction_date) AS first_day FROM ledger
          WHERE ticker IS NOT NULL AND trim(ticker) <> '' GROUP BY ALL),
held AS (
  SELECT p.acct_num, p.ticker, px.date, px.close,
         (SELECT SUM(COALESCE(l.shares, 0)) FROM ledger l
           WHERE l.acct_num = p.acct_num AND l.ticker = p.ticker AND l.transaction_date <= px.date) AS shares
  FROM pairs p JOIN px ON px.ticker = p.ticker AND px.date >= p.first_day)
SELECT acct_num, ticker, date, CAST(shares AS DECIMAL(38,3)) AS shares, close,
       CAST(shares * close AS DECIMAL(38,5)) AS market_value
FROM held WHERE shares <> 0
"""
