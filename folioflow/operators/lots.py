"""Tax lots: shares sold matched to the shares bought, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.columns import CASH_TICKER, QTY_TOTAL, has_ticker, value


def realised_gains(ledger: DataFrame) -> DataFrame:
    """One row per buy row and sell row of (acct_num, ticker) that share shares, with their gain and
    holding time; shares still open form a row whose other side is NULL.

    Shares are numbered per side in order of date and id, so each row covers a stretch of numbers.  The
    ends of all stretches cut the numbers into lots, and each lot belongs to the next end of either side.
    That takes one exchange and two sorts, however many rows a position has.
    """
    rows = ledger.where(has_ticker("ticker") & (F.col("ticker") != CASH_TICKER)
                        & F.col("shares").isNotNull() & (F.col("shares") != 0))
    pair = Window.partitionBy("acct_num", "ticker")
    so_far = pair.orderBy("transaction_date", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bought = F.col("shares") > 0
    side = F.struct("id", F.col("transaction_date").alias("date"), "price")
    ends = rows.select(
        "acct_num", "ticker", F.when(bought, side).alias("buy"), F.when(~bought, side).alias("sell"),
        F.when(bought, F.sum(F.when(bought, F.col("shares"))).over(so_far))
        .otherwise(F.sum(F.when(~bought, -F.col("shares"))).over(so_far)).alias("end"))
    backwards = pair.orderBy(F.col("end").desc(), F.col("buy").isNull())
    seen = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lots = ends.select(
        "acct_num", "ticker", F.last("buy", ignorenulls=True).over(seen).alias("buy"),
        F.last("sell", ignorenulls=True).over(seen).alias("sell"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).cast(QTY_TOTAL).alias("lot_shares"))
    cost, proceeds = value("lot_shares", "buy.price"), value("lot_shares", "sell.price")
    return lots.where(F.col("lot_shares") > 0).select(
        "acct_num", "ticker", F.col("buy.id").alias("buy_id"), F.col("sell.id").alias("sell_id"),
        F.col("buy.date").alias("buy_date"), F.col("sell.date").alias("sell_date"), "lot_shares",
        cost.alias("cost"), proceeds.alias("proceeds"), (proceeds - cost).cast("decimal(38,5)").alias("gain"),
        F.datediff("sell.date", "buy.date").alias("held_days"))


# Reference SQL (DuckDB dialect, tables as views under their names): overlapping stretches joined.
REALISED_GAINS_SQL = """
WITH r AS (
  SELECT id, acct_num, ticker, transaction_date AS d, price, shares > 0 AS buy, abs(shares) AS n,
         SUM(abs(shares)) OVER (PARTITION BY acct_num, ticker, shares > 0 ORDER BY transaction_date, id
                                ROWS UNBOUNDED PRECEDING) AS hi
  FROM ledger WHERE ticker IS NOT NULL AND trim(ticker) <> '' AND ticker <> 'CASHX' AND shares <> 0),
t AS (SELECT acct_num, ticker, SUM(n) FILTER (WHERE buy) AS bought, SUM(n) FILTER (WHERE NOT buy) AS sold
      FROM r GROUP BY ALL),
lots AS (
  SELECT b.acct_num, b.ticker, b.id AS buy_id, s.id AS sell_id, b.d AS buy_date, s.d AS sell_date,
         LEAST(b.hi, s.hi) - GREATEST(b.hi - b.n, s.hi - s.n) AS lot_shares, b.price AS paid, s.price AS got
  FROM r b JOIN r s ON b.acct_num = s.acct_num AND b.ticker = s.ticker AND b.buy AND NOT s.buy
                   AND b.hi > s.hi - s.n AND s.hi > b.hi - b.n
  UNION ALL
  SELECT acct_num, ticker, CASE WHEN buy THEN id END, CASE WHEN NOT buy THEN id END,
         CASE WHEN buy THEN d END, CASE WHEN NOT buy THEN d END,
         LEAST(n, hi - COALESCE(CASE WHEN buy THEN sold ELSE bought END, 0)),
         CASE WHEN buy THEN price END, CASE WHEN NOT buy THEN price END
  FROM r JOIN t USING (acct_num, ticker)
  WHERE hi > COALESCE(CASE WHEN buy THEN sold ELSE bought END, 0))
SELECT acct_num, ticker, buy_id, sell_id, buy_date, sell_date, lot_shares, lot_shares * paid AS cost,
       lot_shares * got AS proceeds, lot_shares * got - lot_shares * paid AS gain, sell_date - buy_date AS held_days
FROM lots
"""
