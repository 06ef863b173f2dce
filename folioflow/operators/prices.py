"""Price-history operators: de-duplication, as-of lookup, returns, gaps.

As-of lookup design: the keys to price are first reduced to their distinct
(ticker, date) pairs, so the lookup side is bounded by tickers x calendar days and
not by the ledger size.  The keys are then unioned with the price rows and a
per-ticker running ``last(..., ignorenulls)`` carries the latest price date down
to each key.  Each window partition holds one ticker's calendar (a few thousand
rows per decade), whatever the volume of the ledger.  Callers join the result
back to their rows on (ticker, date), an equi-join that AQE can split when one
key is hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.columns import BENCHMARKS, has_ticker


def distinct_prices(prices: DataFrame) -> DataFrame:
    """One row per (ticker, date); repeated reload rows are copies."""
    return prices.groupBy("ticker", "date").agg(F.max("close").alias("close"))


def latest_price_per_ticker(prices: DataFrame) -> DataFrame:
    """Latest close per ticker with the span and number of distinct price days."""
    px = distinct_prices(prices)
    return px.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("close"),
        F.count(F.lit(1)).alias("price_days"),
    )


def asof_close(keys: DataFrame, prices: DataFrame, strict: bool = False,
               key_col: str = "date", prefix: str = "") -> DataFrame:
    """Latest price on or before (``strict``: before) each distinct key.

    ``keys`` carries ``ticker`` and ``key_col``.  Returns one row per distinct
    (ticker, key) with ``<prefix>price_date`` and ``<prefix>close``, NULL when the
    ticker has no earlier price.
    """
    k = keys.select("ticker", F.col(key_col).alias("_key")).where(F.col("ticker").isNotNull()).distinct()
    probe = F.date_sub("_key", 1) if strict else F.col("_key")
    k = k.select("ticker", "_key", probe.alias("_probe"), F.lit(1).alias("_kind"),
                 F.lit(None).cast("date").alias("_pdate"), F.lit(None).cast("decimal(18,2)").alias("_close"))
    p = distinct_prices(prices).select(
        "ticker", F.lit(None).cast("date").alias("_key"), F.col("date").alias("_probe"),
        F.lit(0).alias("_kind"), F.col("date").alias("_pdate"), F.col("close").alias("_close"))
    w = (Window.partitionBy("ticker").orderBy("_probe", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = k.unionByName(p).select(
        "ticker", "_key", "_kind",
        F.last("_pdate", ignorenulls=True).over(w).alias(f"{prefix}price_date"),
        F.last("_close", ignorenulls=True).over(w).alias(f"{prefix}close"),
    )
    return both.where(F.col("_kind") == 1).select(
        "ticker", F.col("_key").alias(key_col), f"{prefix}price_date", f"{prefix}close")


def price_day_lookup(keys: DataFrame, prices: DataFrame, key_col: str, forward: bool, strict: bool,
                     prefix: str) -> DataFrame:
    """For each distinct (ticker, key) the nearest price day of the ticker: the
    first on or after the key (``forward``) or the last on or before it, strictly
    when ``strict``.  Returns ``<prefix>date``, ``<prefix>close`` and
    ``<prefix>ord`` (1-based position of that day in the ticker's calendar)."""
    px = distinct_prices(prices)
    cal = px.select("ticker", "date", "close", F.row_number().over(Window.partitionBy("ticker").orderBy("date"))
                    .alias("_ord"))
    k = keys.select("ticker", F.col(key_col).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    # price rows sort before keys on the same day when that day counts, after when it does not
    key_kind = 1 if (forward == strict) else -1
    rows = (k.select("ticker", F.col("_key").alias("_at"), F.col("_key"), F.lit(key_kind).alias("_kind"),
                     F.lit(None).cast("date").alias("_pd"), F.lit(None).cast("decimal(18,2)").alias("_pc"),
                     F.lit(None).cast("int").alias("_po"))
            .unionByName(cal.select("ticker", F.col("date").alias("_at"), F.lit(None).cast("date").alias("_key"),
                                    F.lit(0).alias("_kind"), F.col("date").alias("_pd"), F.col("close").alias("_pc"),
                                    F.col("_ord").alias("_po"))))
    # a forward lookup runs the same running frame over the reversed order, which
    # Spark evaluates incrementally (a frame ending at unbounded following is not)
    order = [F.col("_at").desc(), F.col("_kind").desc()] if forward else [F.col("_at"), F.col("_kind")]
    frame = Window.partitionBy("ticker").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.select("ticker", "_key", "_kind", *[F.last(c, ignorenulls=True).over(frame).alias(c) for c in
                                                   ["_pd", "_pc", "_po"]])
    return out.where(F.col("_kind") != 0).select(
        "ticker", F.col("_key").alias(key_col), F.col("_pd").alias(f"{prefix}date"),
        F.col("_pc").alias(f"{prefix}close"), F.col("_po").alias(f"{prefix}ord"))


def close_on_or_before(prices: DataFrame, as_of: dt.date | str | Column) -> DataFrame:
    """Per ticker, latest price date on or before one fixed date and its close."""
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return (prices.where(F.col("date") <= bound)
            .groupBy("ticker")
            .agg(F.max("date").alias("price_date"), F.max_by("close", "date").alias("price")))


def trade_price_asof(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Every ledger row with its ticker's close on or before, and strictly before,
    its transaction date.

    One timeline per ticker holds its price days and its trade days, each once, so
    a single window finds both."""
    rows = ledger.where(has_ticker("ticker")).select("id", "ticker", "transaction_date")
    day = F.col("transaction_date").alias("date")
    priced = distinct_prices(prices).select("ticker", "date", F.struct("date", "close").alias("_p"))
    days = (rows.select("ticker", day, F.lit(None).cast(priced.schema["_p"].dataType).alias("_p")).distinct()
            .unionByName(priced).groupBy("ticker", "date").agg(F.max("_p").alias("_p")))
    w = Window.partitionBy("ticker").orderBy("date")
    looked = days.select("ticker", F.col("date").alias("transaction_date"), *[
        F.last("_p", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, last)).alias(name)
        for name, last in (("_incl", Window.currentRow), ("_strict", -1))])
    return (rows.join(looked, ["ticker", "transaction_date"], "left")
            .select("id", "ticker", "transaction_date", F.col("_incl.date").alias("incl_date"),
                    F.col("_incl.close").alias("incl_close"), F.col("_strict.date").alias("strict_date"),
                    F.col("_strict.close").alias("strict_close")))


def benchmark_daily_returns(prices: DataFrame, benchmarks: list[str] | None = None) -> DataFrame:
    """Close-to-close daily return of each benchmark fund over its own price dates."""
    names = list(benchmarks or BENCHMARKS)
    px = distinct_prices(prices.where(F.col("ticker").isin(names)))
    w = Window.partitionBy("ticker").orderBy("date")
    prev_close = F.lag("close").over(w)
    out = px.select(
        F.col("ticker").alias("benchmark"), "date",
        F.lag("date").over(w).alias("prev_date"),
        (F.try_divide(F.col("close").cast("double"), prev_close.cast("double")) - 1).alias("daily_return"),
    ).where(F.col("prev_date").isNotNull())
    return out.withColumn("return_factor", F.col("daily_return") + 1)


def price_gaps(prices: DataFrame) -> DataFrame:
    """Market days missing from a ticker's history between its first and last price.

    The market calendar (distinct price dates) is bounded by the number of
    calendar days, not by data volume, so it is broadcast to expand each ticker's
    span; the expansion has the size of the price table itself.
    """
    px = distinct_prices(prices)
    calendar = px.select("date").distinct()
    spans = px.groupBy("ticker").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = spans.join(F.broadcast(calendar), (calendar.date > spans.lo) & (calendar.date < spans.hi))
    marked = (days.select("ticker", "date")
              .join(px.select("ticker", "date", F.lit(True).alias("_priced")), ["ticker", "date"], "left"))
    w = (Window.partitionBy("ticker").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, -1))
    # the first price date of every ticker precedes its span, so add it back as a priced day
    firsts = spans.select("ticker", F.col("lo").alias("date"), F.lit(True).alias("_priced"))
    timeline = marked.unionByName(firsts)
    prev = F.max(F.when(F.col("_priced"), F.col("date"))).over(w)
    return (timeline.select("ticker", "date", "_priced", prev.alias("prev_date"))
            .where(F.col("_priced").isNull())
            .select("ticker", "date", "prev_date"))


def unpriced_trades(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Share-moving ledger rows dated on a day their ticker has no price."""
    rows = ledger.where(has_ticker("ticker") & F.col("shares").isNotNull() & (F.col("shares") != 0))
    px = distinct_prices(prices)
    unpriced = rows.join(px.select("ticker", F.col("date").alias("transaction_date")),
                         ["ticker", "transaction_date"], "left_anti")
    keys = unpriced.select("ticker", F.col("transaction_date").alias("_key")).distinct()
    k = keys.select("ticker", "_key", F.lit(None).cast("date").alias("_pdate"))
    p = px.select("ticker", F.col("date").alias("_key"), F.col("date").alias("_pdate"))
    # keys are never price dates of their ticker, so key and price dates never tie;
    # the next price date is a running frame over the reversed order
    w = Window.partitionBy("ticker").orderBy("_key")
    rw = Window.partitionBy("ticker").orderBy(F.col("_key").desc())
    before = F.last("_pdate", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.last("_pdate", ignorenulls=True).over(rw.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = (k.unionByName(p)
            .select("ticker", "_key", "_pdate", before.alias("prev_price_date"), after.alias("next_price_date"))
            .where(F.col("_pdate").isNull())
            .select("ticker", F.col("_key").alias("transaction_date"), "prev_price_date", "next_price_date"))
    reason = (F.when(F.col("prev_price_date").isNull() & F.col("next_price_date").isNull(), "never priced")
              .when(F.dayofweek("transaction_date").isin(1, 7), "weekend")
              .otherwise("no price that day"))
    return (unpriced.join(near, ["ticker", "transaction_date"], "left")
            .select("id", "acct_num", "ticker", "transaction_date", "shares",
                    "prev_price_date", "next_price_date", reason.alias("reason")))


# Reference SQL (DuckDB dialect, tables as views under their names).
LATEST_PRICE_PER_TICKER_SQL = """
SELECT ticker, MIN(date) AS first_date, MAX(date) AS last_date,
       arg_max(close, date) AS close, COUNT(DISTINCT date) AS price_days
FROM prices GROUP BY ticker
"""

TRADE_PRICE_ASOF_SQL = """
WITH px AS (SELECT DISTINCT ticker, date, close FROM prices),
l AS (SELECT id, ticker, transaction_date FROM ledger WHERE ticker IS NOT NULL AND trim(ticker) <> '')
SELECT l.id, l.ticker, l.transaction_date,
       a.date AS incl_date, a.close AS incl_close, b.date AS strict_date, b.close AS strict_close
FROM l
ASOF LEFT JOIN px a ON a.ticker = l.ticker AND l.transaction_date >= a.date
ASOF LEFT JOIN px b ON b.ticker = l.ticker AND l.transaction_date > b.date
"""

BENCHMARK_DAILY_RETURNS_SQL = """
WITH px AS (SELECT DISTINCT ticker, date, close FROM prices WHERE ticker IN ('SPY', 'QQQ', 'IWM')),
r AS (SELECT ticker AS benchmark, date, LAG(date) OVER w AS prev_date,
             CAST(close AS DOUBLE) / CAST(LAG(close) OVER w AS DOUBLE) - 1 AS daily_return
      FROM px WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT benchmark, date, prev_date, daily_return, 1 + daily_return AS return_factor
FROM r WHERE prev_date IS NOT NULL
"""

PRICE_GAPS_SQL = """
WITH px AS (SELECT DISTINCT ticker, date FROM prices),
cal AS (SELECT DISTINCT date FROM px),
span AS (SELECT ticker, MIN(date) AS lo, MAX(date) AS hi FROM px GROUP BY ticker)
SELECT s.ticker, c.date,
       (SELECT MAX(p.date) FROM px p WHERE p.ticker = s.ticker AND p.date < c.date) AS prev_date
FROM span s JOIN cal c ON c.date > s.lo AND c.date < s.hi
WHERE NOT EXISTS (SELECT 1 FROM px p WHERE p.ticker = s.ticker AND p.date = c.date)
"""

UNPRICED_TRADES_SQL = """
WITH px AS (SELECT DISTINCT ticker, date FROM prices)
SELECT l.id, l.acct_num, l.ticker, l.transaction_date, l.shares,
       (SELECT MAX(date) FROM px WHERE px.ticker = l.ticker AND px.date < l.transaction_date) AS prev_price_date,
       (SELECT MIN(date) FROM px WHERE px.ticker = l.ticker AND px.date > l.transaction_date) AS next_price_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM px WHERE px.ticker = l.ticker) THEN 'never priced'
            WHEN dayofweek(l.transaction_date) IN (0, 6) THEN 'weekend'
            ELSE 'no price that day' END AS reason
FROM ledger l
WHERE l.ticker IS NOT NULL AND trim(l.ticker) <> '' AND l.shares IS NOT NULL AND l.shares <> 0
  AND NOT EXISTS (SELECT 1 FROM px WHERE px.ticker = l.ticker AND px.date = l.transaction_date)
"""
