"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint's Hamming distances to a fixed set of reference fingerprints (pivots) are its
coordinates.  Two fingerprints that differ in at most k bits have coordinates that differ by at most
k.  The pivots share one base value and each flips part of one block of bits, so a block's
coordinates relative to the base depend on that block alone: k differing bits leave all coordinates
of all but k blocks equal.  Those equal coordinates are the join key that brings pairs together; the
largest coordinate difference discards most false pairs, and the exact distance verifies the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain, combinations
from random import Random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioflow.llm.graph import connected_components
from folioflow.session import write_table

HASH_SEED = 42
BLOCKS = 5
PIVOTS_PER_BLOCK = 8
_CHUNK = 1 << 16


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (long) and ``component_id``, the smallest id that
    links of at most ``max_bits`` (0 to 2) differing bits reach.

    Null, empty and blank texts have fingerprint 0 and link like any other.  Repeated rows and ids
    stay, in one group; a row without an id belongs to the group of its fingerprint.  Other columns are
    ignored.  No rows give no rows.
    """
    prints = write_table(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("node"))
    groups = connected_components(similar_fingerprints(nodes.where("node is not null"), max_bits))
    groups = groups.withColumnRenamed("node", "member")
    labelled = (nodes.join(groups, nodes["node"] == groups["member"], "left")
                .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(labelled, "fingerprint").select(id_col, "fingerprint", "component_id")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """SimHash of every text: bit i is set if it is set in over half the hashes of its word shingles."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], [id_col, "fingerprint"])

    rows = docs.select(id_col, F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, fingerprint long")


def simhash(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of UTF-8 text, A-Z in lower case, words split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[shingle_words - 1:] or ends[-1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    spans = zip(chain([0], ends), last)
    hashes = np.fromiter((digest(joined[a:b - 1], HASH_SEED) for a, b in spans), "<u8", len(last))
    for i in range(0, len(hashes), _CHUNK):  # 64 bytes a hash when unpacked
        bits = np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def similar_fingerprints(nodes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (node, other) that connect all distinct fingerprints within ``max_bits`` of each other.

    ``nodes`` has one row per ``fingerprint`` with its ``node`` id.  A key that only two fingerprints
    share gives that pair.  Fingerprints under more crowded keys are linked through meeting points
    instead (see ``_meetings``), so a large family of near copies costs no more than its members.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    if not max_bits:
        return nodes.select("node", F.col("node").alias("other")).limit(0)
    item = F.struct("fingerprint", "node")
    keyed = nodes.select(item.alias("item"), F.explode(_bucket_keys(F.col("fingerprint"), max_bits)).alias("key"))
    shared = write_table(keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("item").alias("a"),
                                                  F.max("item").alias("b")).where("n > 1"), "buckets")
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    pairs = (shared.where("n = 2").where(_coordinate_gap(a, b) <= max_bits)
             .where(F.bit_count(a.bitwiseXOR(b)) <= max_bits).select(F.col("a.node"), F.col("b.node").alias("other")))
    crowded = keyed.join(shared.where("n > 2").select("key"), "key", "left_semi").select("item.*").distinct()
    return pairs.union(_meetings(crowded, max_bits))


def _meetings(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Exact links without comparing pairs.  Two values within 2 bits have a value within 1 bit of
    both, and all values within 1 bit of it are within 2 of each other (at most 65 values).  For 1 bit,
    the meeting point is the value with that bit set, together with the bit."""
    value = F.col("fingerprint")
    if max_bits == 2:
        points = [value, *(value.bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64))]
    else:
        points = [F.struct(value.bitwiseOR(F.lit(_signed(1 << i))), F.lit(i)) for i in range(64)]
    met = (nodes.select("node", F.explode(F.array(*points)).alias("point"))
           .groupBy("point").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1))
    return met.select(F.explode("nodes").alias("node"), F.array_min("nodes").alias("other")).where("node != other")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _pivots() -> tuple[int, list[list[int]]]:
    """The base fingerprint, and for each block of bits the pivots that differ from it there only."""
    draw = Random(HASH_SEED)
    base, edges = draw.getrandbits(64), [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    return base, [[base ^ (draw.getrandbits(hi - lo) << lo) for _ in range(PIVOTS_PER_BLOCK)]
                  for lo, hi in zip(edges, edges[1:])]


def _distance(value: Column, pivot: int) -> Column:
    return F.bit_count(value.bitwiseXOR(F.lit(_signed(pivot))))


def _bucket_keys(value: Column, max_bits: int) -> Column:
    """A hash of the relative coordinates of each choice of all but ``max_bits`` blocks."""
    base, blocks = _pivots()
    own = [[_distance(value, p) - _distance(value, base) for p in pivots] for pivots in blocks]
    return F.array(*(F.xxhash64(F.lit(i), *chain.from_iterable(own[b] for b in chosen))
                     for i, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - max_bits))))


def _coordinate_gap(a: Column, b: Column) -> Column:
    base, blocks = _pivots()
    return F.greatest(*(F.abs(_distance(a, p) - _distance(b, p)) for p in [base, *chain.from_iterable(blocks)]))
