"""Document quality from text evidence and the standing of its site, by hierarchical empirical Bayes.

A logistic classifier of the text gives each document's evidence.  The expected share of good documents is
estimated for every host and for every path below it; hosts with few documents are drawn towards the share
of all hosts, paths towards their host, by as much as the shares differ no more than chance explains.  A
document's own evidence is left out of its site's standing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioflow.llm.labelled import fit_logistic, labelled_sample
from folioflow.session import write_table

MOST_LABELLED = 20_000
_FAMILIES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n", b".,;:?'\"-()", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~")


def text_features(text: bytes) -> list[float]:
    """Shares of character families and of repeated words, and the lengths of text and words (logarithms)."""
    size, words = max(1, len(text)), text.split()
    n = max(1, len(words))
    families = [(size - len(text.translate(None, f))) / size if text else 0.0 for f in _FAMILIES]
    same = sum(map(bytes.__eq__, words, words[1:])) / n
    return [1.0, *(min(1.0, 4 * f) for f in families), same, len(set(words)) / n, len(set(words)) / n ** 0.7,
            np.log1p(n) / 10, np.log(size / n) / 3]


def fit_text_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED, id_col: str = "doc_id",
                     text_col: str = "text", label_col: str = "quality") -> tuple[np.ndarray, float]:
    """Weights of the text features and the log odds of good documents among at most ``most_labelled``
    labelled ones.  Without both labels the weights are zero."""
    sample = labelled_sample(docs, labels, label_col, most_labelled, id_col, text_col)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0).cast(pa.int32()), pa.array(
                [text_features(t.as_py() or b"") for t in batch.column(1)], pa.list_(pa.float64()))], ["label", "x"])

    rows = sample.mapInArrow(features, "label int, x array<double>").toArrow()
    y = np.array(rows["label"].to_pylist(), float)
    if len(set(y)) < 2:
        return np.zeros(len(text_features(b""))), 0.0
    return fit_logistic(np.array(rows["x"].to_pylist()), y), float(np.log(y.mean() / (1 - y.mean())))


def site_quality(docs: DataFrame, model: tuple[np.ndarray, float], host: Column, path: Column,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``host``, ``path``, ``evidence`` (log likelihood ratio of its text),
    ``host_share`` and ``path_share`` of good documents, and ``score``, the probability that it is good.

    Null hosts and paths are sites of their own.  Null and empty texts are judged as empty ones.
    """
    weights, prior = model
    rows = docs.select(F.col(id_col), host.cast("string").alias("host"), path.cast("string").alias("path"),
                       F.col(text_col).cast("binary").alias("text"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([text_features(t.as_py() or b"") for t in batch.column(3)]).reshape(-1, len(weights))
            odds = np.clip(x @ weights, -15, 15)
            yield pa.record_batch([*batch.columns[:3], pa.array(odds - (prior if weights.any() else 0)),
                                   pa.array(1 / (1 + np.exp(-odds)))], [id_col, "host", "path", "evidence", "good"])

    schema = rows.drop("text").withColumns({"evidence": F.lit(0.0), "good": F.lit(0.0)}).schema
    docs = write_table(rows.mapInArrow(judged, schema), "evidence")
    paths = docs.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("sum"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    paths, hosts = write_table(paths, "paths"), write_table(hosts, "hosts")
    total = hosts.agg(F.sum("sum") / F.sum("n")).first()[0] or 0.5
    hosts = hosts.select(F.col("host").alias("of"), F.lit(_strength(hosts, F.lit(total))).alias("host_pull"),
                         F.col("n").alias("host_n"), F.col("sum").alias("host_sum"))
    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    pull = _strength(sites, F.col("host_sum") / F.col("host_n"))
    sites = write_table(sites.select(F.struct(*sites.columns).alias("site")), "sites")
    joined = docs.join(sites, docs["host"].eqNullSafe(F.col("site.host")) & docs["path"].eqNullSafe(F.col("site.path")))
    others = [F.col(f"site.{c}") - own for c, own in (("host_sum", F.col("good")), ("host_n", F.lit(1)),
                                                      ("sum", F.col("good")), ("n", F.lit(1)))]
    host_share = (others[0] + F.col("site.host_pull") * total) / (others[1] + F.col("site.host_pull"))
    path_share = (others[2] + pull * F.col("host_share")) / (others[3] + pull)
    held = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("path_share")))
    return (joined.withColumn("host_share", host_share).withColumn("path_share", path_share)
            .withColumn("score", 1 / (1 + F.exp(-F.col("evidence") - F.log(held / (1 - held)))))
            .select(id_col, docs["host"], docs["path"], "evidence", "host_share", "path_share", "score"))


def _strength(groups: DataFrame, centre: Column) -> float:
    """How many documents the common share counts for: the variance of one document over the variance
    between groups, by the method of moments (1 to 10,000)."""
    share = F.col("sum") / F.col("n")
    within = F.greatest(centre * (1 - centre), F.lit(1e-6))
    row = groups.agg(F.sum(F.col("n") * (share - centre) ** 2), F.sum(within), F.sum("n"), F.avg(within)).first()
    spread, chance, n, one = (float(v or 0) for v in row)
    between = (spread - chance) / n if n else 0.0
    return min(1e4, max(1.0, one / between)) if between > 0 else 1e4
