"""Fetched JSON price histories: parse, type, de-duplicate and upsert.

Bodies are parsed with an explicit schema.  Numeric members are read as text,
so a number written as a JSON string counts the same as a number, and money is
rounded from its decimal text (never through a binary double).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioflow.operators.prices import distinct_prices

DAY_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in
                           ["date", "open", "high", "low", "close", "volume"]])


def _money(c: str):
    return F.col(c).try_cast("decimal(18,2)")


def price_records(history: DataFrame) -> DataFrame:
    """Every day record of every fetch, typed (NULL where a value is no date or number), and one ``unusable`` row
    with the ``body`` for each fetch whose body does not parse or has no data array.

    Write these rows where several results need them, so that each body is parsed once.  Read as the only
    element of an array, a body followed by further text does not parse."""
    read = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<struct<data: array<string>>>")
    days = (history.withColumn("_read", read)
            .withColumn("_days", F.when(F.size("_read") == 1, F.col("_read")[0]["data"]))
            .select("fetch_id", "ticker", "fetched_at", F.col("_days").isNull().alias("unusable"),
                    F.when(F.col("_days").isNull(), F.col("body")).alias("body"), F.explode_outer("_days").alias("_day"))
            .withColumn("_r", F.from_json("_day", DAY_SCHEMA)))
    return days.select(
        "fetch_id", "ticker", "fetched_at", "unusable", "body",
        F.try_to_date(F.col("_r.date"), "yyyy-MM-dd").alias("date"),
        *[_money(f"_r.{c}").alias(c) for c in ["open", "high", "low", "close"]],
        F.col("_r.volume").try_cast("decimal(38,10)").try_cast("long").alias("volume"))


def quarantined_fetches(history: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Fetches whose body does not parse or has no data array."""
    records = records if records is not None else price_records(history)
    return records.where("unusable").select("fetch_id", "ticker", "fetched_at", "body")


def load_price_history_with_time(history: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Every usable day record of every fetch, typed, with its fetch time."""
    records = records if records is not None else price_records(history)
    return records.where("NOT unusable AND date IS NOT NULL AND close IS NOT NULL").drop("unusable", "body")


def load_price_history(history: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Typed daily rows, the latest fetch winning per (ticker, date)."""
    return newest_records(load_price_history_with_time(history, records))


def newest_records(typed: DataFrame) -> DataFrame:
    """Per (ticker, date) the record of the latest fetch (ties: larger fetch_id)."""
    rec = F.struct("open", "high", "low", "close", "volume", "fetch_id")
    best = typed.groupBy("ticker", "date").agg(F.max_by(rec, F.struct("fetched_at", "fetch_id")).alias("_b"))
    return best.select("ticker", "date", "_b.open", "_b.high", "_b.low", "_b.close", "_b.volume", "_b.fetch_id")


def merge_price_history(prices: DataFrame, loaded: DataFrame) -> DataFrame:
    """Upsert loaded closes into the daily price table by (ticker, date)."""
    base = distinct_prices(prices)
    new = loaded.select("ticker", "date", F.col("close").alias("_new"))
    return (base.join(new, ["ticker", "date"], "full_outer")
            .select("ticker", "date", F.coalesce("_new", "close").alias("close")))


# Reference SQL (DuckDB dialect, tables as views under their names).
LOAD_PRICE_HISTORY_SQL = """
WITH parsed AS (SELECT fetch_id, ticker, fetched_at, TRY(json(body)) AS doc FROM price_history),
usable AS (SELECT * FROM parsed WHERE doc IS NOT NULL AND json_type(doc, '$.data') = 'ARRAY'),
days AS (SELECT fetch_id, ticker, fetched_at, unnest(json_extract(doc, '$.data[*]')) AS r FROM usable),
typed AS (SELECT fetch_id, ticker, fetched_at,
            TRY_STRPTIME(json_extract_string(r, '$.date'), '%Y-%m-%d')::DATE AS date,
            ROUND(TRY_CAST(json_extract_string(r, '$.open') AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS open,
            ROUND(TRY_CAST(json_extract_string(r, '$.high') AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS high,
            ROUND(TRY_CAST(json_extract_string(r, '$.low') AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS low,
            ROUND(TRY_CAST(json_extract_string(r, '$.close') AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS close,
            TRY_CAST(TRY_CAST(json_extract_string(r, '$.volume') AS DECIMAL(38,10)) AS BIGINT) AS volume
          FROM days)
SELECT ticker, date, arg_max(open, (fetched_at, fetch_id)) AS open, arg_max(high, (fetched_at, fetch_id)) AS high,
       arg_max(low, (fetched_at, fetch_id)) AS low, arg_max(close, (fetched_at, fetch_id)) AS close,
       arg_max(volume, (fetched_at, fetch_id)) AS volume, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
FROM typed WHERE date IS NOT NULL AND close IS NOT NULL GROUP BY ticker, date
"""
