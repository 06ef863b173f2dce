"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is the axis, with sign, that it
then lies closest to.  Several hashes form a bucket, and each table uses other rotations.  Vectors also
enter the buckets of their next-best axes.  All pairs that share a bucket are compared, in blocks of bounded
size; a pair counts in the first bucket that it shares only, and leaves no row of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm.graph import connected_components
from folioflow.session import write_table

TABLES = 8
HASHES = 3
PROBES = 2
BLOCK = 8192
_SLICE = 1 << 19  # pairs of vectors compared at a time
_SEED = 11


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.95, tables: int = TABLES, hashes: int = HASHES,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: id, ``n_links`` (other vectors within ``least_cosine``) and ``component_id``, the
    smallest id that links reach.

    Vectors that are null, empty, zero or hold null or non-finite components have no links and are their own
    component; so are vectors of different lengths to each other.  Every row with an equal vector is a link.
    More ``hashes`` suit more vectors (3: to about a billion), more ``tables`` find more of the pairs.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    usable = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = write_table(rows.withColumn("v", F.when(usable, F.col("v"))), "vectors")
    nodes = write_table(rows.where("v is not null").groupBy("v")
                        .agg(F.min("id").alias("node"), F.count("*").alias("copies")), "nodes")
    compared = write_table(_compare(nodes, least_cosine, tables, hashes), "compared")
    groups = connected_components(compared.select("node", "root")).withColumnRenamed("node", "member")
    links = compared.groupBy(F.col("node").alias("of")).agg(F.sum("links").alias("links"))
    found = (nodes.join(links, nodes["node"] == links["of"], "left").join(groups, F.col("node") == F.col("member"), "left")
             .select(F.col("v").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (rows.join(found, rows["v"] == found["same"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))


def buckets(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Bucket numbers of each row of ``vectors``: (rows, tables, 1 + PROBES)."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    draw = np.random.RandomState(_SEED)
    out = np.empty((len(vectors), tables, 1 + PROBES), np.int64)
    for table in range(tables):
        best, next_, margin = [], [], []
        for _ in range(hashes):
            turned = np.zeros((len(vectors), width))
            turned[:, :vectors.shape[1]] = vectors
            for _ in range(3):
                turned = _hadamard(turned * draw.choice([-1.0, 1.0], width))
            size = np.abs(turned)
            two = np.argpartition(-size, 1, axis=1)[:, :2]
            two = np.take_along_axis(two, np.argsort(-np.take_along_axis(size, two, 1), axis=1), 1)
            axis = 2 * two + (np.take_along_axis(turned, two, 1) < 0)
            best.append(axis[:, 0])
            next_.append(axis[:, 1])
            first, second = np.take_along_axis(size, two, 1).T
            margin.append(first - second)
        best, next_ = np.stack(best, 1), np.stack(next_, 1)
        doubt = np.argsort(np.stack(margin, 1), axis=1)
        for probe in range(1 + PROBES):
            axes = best.copy()
            if probe:
                at = doubt[:, (probe - 1) % hashes][:, None]
                np.put_along_axis(axes, at, np.take_along_axis(next_, at, 1), 1)
            number = np.full(len(vectors), table, np.int64)
            for column in axes.T:
                number = number * (2 * width) + column
            out[:, table, probe] = number
    return out


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def _compare(nodes: DataFrame, least: float, tables: int, hashes: int) -> DataFrame:
    """For each block and vector in it: ``links`` counted there, and a ``root`` that it is connected to."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(0)])
            found = np.empty((len(lengths), tables * (1 + PROBES)), np.int64)
            for length in np.unique(lengths):
                own = lengths == length
                vectors = np.array(batch.column(0).filter(pa.array(own)).to_pylist(), np.float64)
                found[own] = buckets(_unit(vectors), tables, hashes).reshape(len(vectors), -1)
            yield pa.record_batch([batch.column(1), pa.array(lengths, pa.int64()),
                                   pa.array(found.tolist(), pa.list_(pa.int64()))], ["node", "length", "buckets"])

    # each vector's buckets, then those that hold another vector too, then the vectors that these concern
    kept = write_table(nodes.select("v", "node").mapInArrow(placed, "node long, length long, buckets array<long>"), "buckets")
    entries = kept.select("node", "length", F.explode(F.array_distinct("buckets")).alias("bucket"))
    sizes = entries.groupBy("length", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = write_table(entries.join(sizes, ["length", "bucket"]), "shared")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    blocks = (shared.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("node", "length", "bucket", "own", F.least("own", "other").alias("a"),
                      F.greatest("own", "other").alias("b")))
    full = nodes.join(kept, "node").select("node", "copies", "v", "buckets")
    groups = (blocks.join(full, "node").groupBy("length", "bucket", "a", "b")
              .agg(F.collect_list(F.struct("node", "copies", "own", "v", "buckets")).alias("items")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_links(bucket.as_py(), a.as_py(), b.as_py(), items.values.flatten(), least)
                   for _, bucket, a, b, items in zip(*batch.columns)]
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["node", "links", "root"])

    return groups.mapInArrow(compared, "node long, links long, root long")


def _links(bucket: int, a: int, b: int, items: list[pa.Array], least: float) -> tuple[np.ndarray, ...]:
    """Links between parts ``a`` and ``b`` of a bucket: the vectors with any, how many, and a common root."""
    node, copies, own = (column.to_numpy() for column in items[:3])
    left, right = np.flatnonzero(own == a), np.flatnonzero(own == b)
    if not len(left) or not len(right):
        return (np.zeros(0, np.int64),) * 3
    vectors, held = (column.flatten().to_numpy().reshape(len(node), -1) for column in items[3:])
    vectors = _unit(vectors)
    place = int(np.flatnonzero(held[0] == bucket)[0]) // (1 + PROBES)
    links, rank = np.zeros(len(node), np.int64), np.argsort(np.argsort(node))
    root = np.arange(len(node))
    step = max(1, _SLICE // len(right))
    for start in range(0, len(left), step):
        rows = left[start:start + step]
        i, j = np.nonzero(vectors[rows] @ vectors[right].T >= least)
        i, j = rows[i], right[j]
        if a == b:
            i, j = i[i < j], j[i < j]
        i, j = _first_met(i, j, held, bucket, place)
        links += (np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))).astype(np.int64)
        root = _joined(root, rank[i], rank[j])
    found = links > 0
    return node[found], links[found], np.sort(node)[root[rank[found]]]


def _first_met(i: np.ndarray, j: np.ndarray, held: np.ndarray, bucket: int, place: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that share no bucket before this one, which is of table ``place``."""
    for table in range(place + 1):
        columns = range(table * (1 + PROBES), (table + 1) * (1 + PROBES))
        before = np.zeros(len(i), bool)
        for x in columns:
            mine = held[i, x]
            for y in columns:
                before |= (mine == held[j, y]) & ((table < place) | (mine < bucket))
        i, j = i[~before], j[~before]
    return i, j


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Each member's smallest connected member after links ``i``-``j`` join the groups that ``root`` describes."""
    while (apart := root[i] != root[j]).any():
        i, j = i[apart], j[apart]
        a, b = root[i], root[j]
        root = root.copy()
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one in double precision; scaled first so that squares stay in range."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
