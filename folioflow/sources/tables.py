"""Typed readers for the tables the jobs consume.

Each table lives as ``<root>/<name>.parquet`` (a file or a folder of files).  An
explicit schema is given to the reader so no file footers are sampled for schema
inference and a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 3)

LEDGER_COLUMNS = ["acct_num", "transaction_date", "ticker", "transaction_type",
                  "shares", "price", "amount"]

SCHEMAS: dict[str, T.StructType] = {
    "ledger": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("acct_num", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("shares", QTY),
        T.StructField("price", MONEY),
        T.StructField("amount", MONEY),
    ]),
    "prices": T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("close", MONEY),
    ]),
    "sector_map": T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("sector", T.StringType()),
    ]),
    "sector_weights": T.StructType([
        T.StructField("benchmark", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("benchmark_weight", T.DoubleType()),
    ]),
    "ledger_upload": T.StructType([
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "ledger_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("acct_num", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("shares", QTY),
        T.StructField("price", MONEY),
        T.StructField("amount", MONEY),
    ]),
    "users": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("google_user_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("name", T.StringType()),
    ]),
    "logins": T.StructType([
        T.StructField("login_id", T.LongType()),
        T.StructField("google_user_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("login_at", T.TimestampType()),
    ]),
    "price_history": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "statements": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("acct_num", T.LongType()),
        T.StructField("statement_date", T.DateType()),
        T.StructField("text", T.StringType()),
    ]),
    "text_fragments": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("str", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("width", T.DoubleType()),
    ]),
    "request_log": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("request_number", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("response_time", T.DoubleType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("response_size", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
