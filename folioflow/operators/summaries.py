"""Daily summaries that answer questions about any period without reading the rows again.

Counts and sketches of single days merge into those of a period: quantile sketches for response times, distinct
counting sketches for tickers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.functions.columns import has_ticker
from folioflow.operators.loadtest import endpoint_of, event_time

QUANTILE_SIZE = 800      # of the quantile sketches: ranks are within half a percent
DISTINCT_BITS = 14       # of the distinct counting sketches: within one percent, mostly


def response_summaries(log: DataFrame) -> DataFrame:
    """(day, endpoint): requests, failures and a quantile sketch of the response times; repeated rows count once."""
    rows = log.distinct().withColumn("day", F.to_date(event_time())).where(F.col("day").isNotNull())
    return rows.groupBy("day", endpoint_of().alias("endpoint")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("success")).alias("failures"),
        F.kll_sketch_agg_double("response_time", QUANTILE_SIZE).alias("times"))


def ticker_summaries(ledger: DataFrame) -> DataFrame:
    """(day, acct_num): number of rows and a distinct counting sketch of their tickers."""
    ticker = F.when(has_ticker("ticker"), F.col("ticker"))
    return ledger.groupBy(F.col("transaction_date").alias("day"), "acct_num").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(ticker, DISTINCT_BITS).alias("tickers"))


def latest_loads(summaries: DataFrame) -> DataFrame:
    """The summaries of each day from the latest ``load`` that holds the day."""
    days = summaries.groupBy(F.col("day").alias("_day")).agg(F.max("load").alias("_load"))  # one row per calendar day
    latest = (F.col("day") == F.col("_day")) & (F.col("load") == F.col("_load"))
    return summaries.join(F.broadcast(days), latest, "left_semi").drop("load")


def in_periods(summaries: DataFrame, periods: list[tuple[str, str]]) -> DataFrame:
    """The summaries of each period's days; a day counts in every period that contains it."""
    days = [(dt.date.fromisoformat(str(a)), dt.date.fromisoformat(str(b))) for a, b in dict.fromkeys(periods)]
    asked = summaries.sparkSession.createDataFrame(days, "period_start date, period_end date")
    first, last = (F.lit(end(day[i] for day in days)) for i, end in enumerate((min, max)))
    summaries = summaries.where(F.col("day").between(first, last))  # other days' files are not read
    # the list of periods comes from the caller, so it fits in one call
    return summaries.join(F.broadcast(asked), F.col("day").between(F.col("period_start"), F.col("period_end")))


def response_times_by_period(summaries: DataFrame, periods: list[tuple[str, str]]) -> DataFrame:
    merged = in_periods(summaries, periods).groupBy("period_start", "period_end", "endpoint").agg(
        F.sum("requests").alias("requests"), F.sum("failures").alias("failures"),
        F.kll_merge_agg_double("times", QUANTILE_SIZE).alias("times"))
    return merged.select("period_start", "period_end", "endpoint", "requests", "failures", *[
        F.kll_sketch_get_quantile_double("times", F.lit(q)).alias(name) for name, q in
        (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))])


def traded_tickers_by_period(summaries: DataFrame, periods: list[tuple[str, str]]) -> DataFrame:
    merged = in_periods(summaries, periods).groupBy("period_start", "period_end", "acct_num").agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("tickers").alias("tickers"))
    return merged.select("period_start", "period_end", "acct_num", "rows",
                         F.hll_sketch_estimate("tickers").alias("distinct_tickers"))
