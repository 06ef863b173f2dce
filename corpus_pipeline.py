"""Turn raw documents into a training mix: language, near duplicates, benchmarks, secrets, source weights.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step before kept and
the folder of the other tables, and returns the documents that it keeps, with the columns of ``documents``;
the last adds how often the mix takes each one.

Every decision is made on rows, not on ids: null and repeated ids are fine in all stages, and a row never goes
because of another with its id.  Documents may have further columns of any name; they pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm import decontamination, language_id, mixing, secret_scan, simhash
from folioflow.session import write_table
from folioflow.sources.tables import read_table

READ = ("doc_id", "text", "lang", "source")  # by the operators; all other columns get names that none of them uses


def _set_apart(docs: DataFrame) -> DataFrame:
    return docs.toDF(*(name if name in READ else f"column_{i}" for i, name in enumerate(docs.columns)))


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents written with a number for each row, so that every later reading sees the same numbers."""
    return write_table(_set_apart(docs).withColumn("row", F.monotonically_increasing_id()), "numbered_documents")


def _without(rows: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    gone = write_table(found.select("row"), "dropped_documents")
    return rows.join(gone, "row", "left_anti").drop("row").toDF(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, such as null texts and those without a letter."""
    rows = _set_apart(docs)
    found = language_id.predict_language(rows)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first row of each group of near duplicates; null and empty texts are one group."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(rows.select("row", "text"), id_col="row")
    return _without(rows, groups.where("row != component_id"), docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    rows = _numbered(docs)
    found = decontamination.benchmark_matches(rows.select("row", "text").withColumnRenamed("row", "number"),
                                              read_table(spark, folder, "benchmark"), id_col="number")
    return _without(rows, found.where("n_hit > 0").withColumnRenamed("number", "row"), docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with its secrets masked and its length brought up to date."""
    clean = secret_scan.redact_secrets(_set_apart(docs)).toDF(*docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the mix takes; ``repeats`` (``mix_repeats`` if they have such a column) tells how often.

    Documents without an id are taken or left together."""
    times = "mix_repeats" if "repeats" in docs.columns else "repeats"
    return mixing.apply_mix(_set_apart(docs)).where("repeats > 0").toDF(*docs.columns, times)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), name)
    return docs
