"""The operators applied to whole tables of one folder, with their usual settings.

Each function takes the session and the folder that holds the tables, and returns one row per input row
unless its text says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm import (decontamination, language_id, mixing, phrases, recurrent_lm, secret_scan, simhash,
                           site_quality, token_counts, toxicity, vector_dedup, warc, word_runs)
from folioflow.session import work_path
from folioflow.sources.tables import read_table


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their fingerprint in hexadecimal and the smallest id of their near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of those in plain sight, and the places of all, encoded ones included."""
    docs = secret_scan.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s.layer == 0)
    places = [F.array_join(F.array_distinct(F.transform(
        of, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string")))), ",")
        for of in (plain, F.col("secrets"))]
    kinds = F.transform(plain, lambda s: s.kind)
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return docs.select("doc_id", *counts, F.sha2(places[0], 256).alias("base_sha256"), places[1].alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more, or whole shorter items, found in each document, with all items that
    hold one of them."""
    found = decontamination.benchmark_matches(read_table(spark, folder, "documents"),
                                              read_table(spark, folder, "benchmark"))
    items = F.array_sort("items")
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of them."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return (language_id.predict_language(docs, learn=~held_out)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four fifths of them."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                    "spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back: size and digest of each payload, and what repeats what."""
    path = work_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    pages = warc.read_archives(spark, path, payloads=False)
    sizes = pages.where("record_type = 'response'").select(F.col("record_id").alias("of"), F.col("payload_bytes").alias("n"))
    return (pages.join(sizes, pages["refers_to"] == sizes["of"], "left")
            .select(F.col("record_id").try_cast("long").alias("page_id"), F.coalesce("payload_bytes", "n").alias("payload_bytes"),
                    "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "complete"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with their number of near duplicates; the smallest id of each group is kept."""
    found = vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document from its text and its site: the source as host, the language as section.

    Labels of four fifths of the documents teach the text classifier.
    """
    held_out = in_fold(F.col("doc_id"), 5, 0)
    docs = read_table(spark, folder, "documents")
    model = site_quality.fit_text_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return (site_quality.site_quality(docs, model, F.col("source"), F.col("lang"))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                    "host", "path", "evidence", "host_share", "path_share"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document by word counts and by a recurrent model, learned from six sevenths."""
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scores = recurrent_lm.score_documents(read_table(spark, folder, "documents"), learn=~held_out)
    return scores.withColumn("held_out", held_out)


def common_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Periodic runs of words per document: their number, the longest, and digests of all and of what is left."""
    found = word_runs.collapse_runs(docs)
    longest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run.length > best.length, run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it passes ``limit`` tokens; by default under the byte-level
    vocabulary of the folder that TOKENIZER_DIR names."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_counts.token_counts(read_table(spark, folder, "documents"), file)
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
