"""Statistics of load-test request logs.

The exact 95th percentile is found without sorting a whole run in one task:
response times are first counted per millisecond bucket (a partial aggregate),
a running count over the buckets of each run locates the bucket holding the
target rank, and only that bucket's distinct values are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Alert limits: average response (s), 95th percentile (s), throughput (requests/s).
SLOW_AVG = 2.0
SLOW_P95 = 5.0
LOW_RATE = 10.0
BUCKET_SECONDS = 0.001


def event_time(c: str = "timestamp") -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SSZ' as UTC, whatever the
    session time zone (the zone is part of the parsed text)."""
    v = F.col(c)
    return F.coalesce(F.try_to_timestamp(F.concat(v, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
                      F.try_to_timestamp(v, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def value_at_rank(df: DataFrame, keys: list[str], value: str, rank: str) -> DataFrame:
    """Per group, the value at 0-based position ``rank`` of the ascending order.

    ``df`` carries the group keys, the value and the (per group constant) rank.
    """
    b = df.withColumn("_b", F.floor(F.col(value) / BUCKET_SECONDS))
    buckets = b.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"), F.first(rank).alias("_r"))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumn("_upto", F.sum("_c").over(w))
    target = buckets.where((F.col("_upto") - F.col("_c") <= F.col("_r")) & (F.col("_r") < F.col("_upto"))) \
        .select(*keys, "_b", (F.col("_r") - (F.col("_upto") - F.col("_c"))).alias("_rest"))
    vals = b.join(target, [*keys, "_b"]).groupBy(*keys, "_b", value).agg(
        F.count(F.lit(1)).alias("_vc"), F.first("_rest").alias("_rest"))
    vw = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vals = vals.withColumn("_vupto", F.sum("_vc").over(vw))
    hit = (F.col("_vupto") - F.col("_vc") <= F.col("_rest")) & (F.col("_rest") < F.col("_vupto"))
    return vals.where(hit).select(*keys, F.col(value).alias("_at_rank"))


def request_stats(log: DataFrame) -> DataFrame:
    """Per run: counts, success rate, throughput, response times and alerts."""
    rows = log.distinct().withColumn("_ts", event_time())
    per = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_if(~F.col("success")).alias("failures"),
        (F.unix_timestamp(F.max("_ts")) - F.unix_timestamp(F.min("_ts"))).alias("duration"),
        F.avg("response_time").alias("avg_time"), F.min("response_time").alias("min_time"),
        F.max("response_time").alias("max_time"))
    ranked = rows.select("run_id", "response_time").join(
        per.select("run_id", F.floor(F.col("requests") * 0.95).alias("_rank")), "run_id")
    p95 = value_at_rank(ranked, ["run_id"], "response_time", "_rank").withColumnRenamed("_at_rank", "p95_time")
    out = per.join(p95, "run_id", "left")
    rate = F.when(F.col("duration") > 0, F.col("requests") / F.col("duration"))
    out = out.withColumn("rate", rate)
    return out.select(
        "run_id", "requests", "successes", "failures",
        (F.col("successes") / F.col("requests") * 100).alias("success_rate"),
        F.col("duration").cast("long").alias("duration"), "rate", "avg_time", "min_time", "max_time", "p95_time",
        (F.col("avg_time") > SLOW_AVG).alias("slow_avg"), (F.col("p95_time") > SLOW_P95).alias("slow_p95"),
        F.coalesce(F.col("rate") < LOW_RATE, F.lit(False)).alias("low_rate"),
        (F.col("failures") > 0).alias("has_failures"))


def failed_requests(log: DataFrame) -> DataFrame:
    return (log.where(~F.col("success")).distinct()
            .select("run_id", "user_id", "request_number", "url", "status", "response_time"))


def user_sessions(rows: DataFrame, gap: int) -> DataFrame:
    """Requests (with ``event_time``) grouped into sessions of a (run_id, user_id) without pauses over ``gap`` seconds."""
    # a session window ends before the gap is over; a pause of exactly the gap still belongs to it
    window = F.session_window("event_time", f"{gap} seconds 1 microsecond")
    found = rows.groupBy("run_id", "user_id", window).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("success")).alias("failures"),
        F.sum("response_time").alias("total_time"))
    return found.drop("session_window")


def endpoint_of(url: str | Column = "url") -> Column:
    """Path of a URL without scheme, host and query string."""
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(u, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)


def approx_response_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per endpoint: exact request count and approximate response-time quantiles
    (rank error at most 1/accuracy of the count)."""
    rows = log.distinct()
    q = F.percentile_approx("response_time", [0.5, 0.9, 0.95, 0.99], accuracy)
    out = rows.groupBy(endpoint_of().alias("endpoint")).agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return out.select("endpoint", "requests", *[F.col("_q")[i].alias(n) for i, n in
                                                enumerate(["p50", "p90", "p95", "p99"])])


def approx_distinct_tickers(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per account: exact row count and a HyperLogLog++ estimate of distinct tickers."""
    t = F.when(F.col("ticker").isNotNull() & (F.trim("ticker") != ""), F.col("ticker"))
    return ledger.groupBy("acct_num").agg(F.count(F.lit(1)).alias("rows"),
                                          F.approx_count_distinct(t, rsd).alias("distinct_tickers"))


def heavy_hitter_tickers(ledger: DataFrame, support: float = 0.0075) -> DataFrame:
    """Tickers whose share of Buy/Sell rows is at least ``support``.

    One pass over the ledger: per-ticker counts are combined map-side, so the
    shuffle carries at most one row per ticker and task; the total is the sum of
    those counts.  Counts are exact, which satisfies any error bound.
    """
    kind = F.lower(F.trim("transaction_type"))
    counts = ledger.where(kind.isin("buy", "sell")).groupBy("ticker").agg(F.count(F.lit(1)).alias("trades"))
    total = F.sum("trades").over(Window.partitionBy())  # one row per ticker
    return (counts.withColumn("_total", total)
            .where(F.col("ticker").isNotNull() & (F.col("trades") >= F.col("_total") * support))
            .select("ticker", "trades"))
