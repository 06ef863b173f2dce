"""Collocations mined set by set: phrases grow by one word a round, and only frequent ones grow.

The occurrence relation is written once: for each document the sequence of its words, in order, with a mark at
the end of each piece.  A round joins every occurrence of a phrase with the occurrence of the next word at the
adjacent position, counts the groups exactly, and keeps the frequent ones.  Before the next round extends an
occurrence, it must pass a semi-join with those.  The semi-join reads a bit filter of bounded size: what passes
by chance is counted and then found to be rare, so it costs time but changes no count.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.session import write_table

LEAST_COUNT = 30
LONGEST = 4              # words of a phrase
REPORTED = 2000          # phrases of each language
COVERED_PERCENT = 80     # of a phrase's occurrences inside one longer phrase: the longer one speaks for it
_END = "."               # of a piece; no word contains it
_WORDS_AT_ONCE = 1 << 18
_FILTER_BITS = 1 << 27   # at most, 16 MB
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_occurrences(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, words) of every document: words in order with A-Z in lower case, and a full stop after each piece."""
    lower = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    pieces = F.concat(F.regexp_replace(lower, r"[.,;:!?\x0A-\x0D]+", f" {_END} "), F.lit(f" {_END}"))
    return docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.split(pieces, r"[\x20\x09]+").alias("words"))


def phrase_counts(occurrences: DataFrame, size: int, shorter: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, n, mark) of all phrases of ``size`` words whose two shorter phrases pass the filter."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False))
            edges = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, _WORDS_AT_ONCE)))
            for a, b in zip(edges, [*edges[1:], batch.num_rows]):
                yield _group_counts(batch.slice(a, b - a), size, None if shared is None else shared.value)
            pa.default_memory_pool().release_unused()

    shared = None if shorter is None else occurrences.sparkSession.sparkContext.broadcast(shorter)
    return (occurrences.mapInArrow(counted, "lang string, phrase string, mark long, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.min("mark").alias("mark")))


def _group_counts(rows: pa.RecordBatch, size: int, shorter: np.ndarray | None) -> pa.RecordBatch:
    langs, words = rows.column(0).dictionary_encode(), rows.column(1).flatten().dictionary_encode()
    codes, texts = words.indices.to_numpy(), words.dictionary
    of = np.repeat(langs.indices.to_numpy(), pc.list_value_length(rows.column(1)).to_numpy())
    own = _hashes(texts)[codes]
    known = ~np.isin(codes, np.flatnonzero(np.isin(texts.to_numpy(zero_copy_only=False), [_END, ""])))
    marks = own * _FACTOR + _hashes(langs.dictionary)[of]
    for length in range(2, size + 1):
        if length == size:
            known &= _passes(shorter, marks)
        # an occurrence and the one that starts a word later overlap to one that is a word longer
        known = known[:-1] & known[1:]
        marks = marks[:-1] * _FACTOR + own[length - 1:]
    first = np.flatnonzero(known)
    first = first[np.argsort(marks[first])]
    columns = [of[first], *(codes[first + i] for i in range(size))]
    fresh = reduce(np.logical_or, (np.diff(c, prepend=-1) != 0 for c in columns))
    groups, first = np.flatnonzero(fresh), first[fresh]
    phrases = pc.binary_join_element_wise(*(texts.take(pa.array(codes[first + i])) for i in range(size)), " ")
    return pa.record_batch([langs.dictionary.take(pa.array(of[first])), phrases, pa.array(marks[first].view(np.int64)),
                            pa.array(np.diff(groups, append=len(fresh)))], ["lang", "phrase", "mark", "n"])


def _hashes(texts: pa.Array) -> np.ndarray:
    return pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False)


def mark_filter(phrases: DataFrame) -> np.ndarray:
    """Bits set at the marks of the phrases; about a sixteenth of them, and more only beyond the largest size."""
    bits = min(_FILTER_BITS, max(1 << 10, 1 << (16 * phrases.count()).bit_length()))
    place = F.col("mark").bitwiseAND(F.lit(bits - 1))
    cells = (phrases.select((place / 64).cast("int").alias("cell"), (place % 64).cast("int").alias("bit"))
             .groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
    found = np.zeros(bits // 64, np.uint64)
    found[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return found


def _passes(found: np.ndarray, marks: np.ndarray) -> np.ndarray:
    place = marks & np.uint64(64 * len(found) - 1)
    return (found[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST_COUNT,
                 most: int = REPORTED) -> DataFrame:
    """The ``most`` strongest phrases of 2 to 4 words of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase and ``n`` all words of the language.  Of all cuts into two parts, that with the
    lowest ``score``, 2,000,000 a / (l + r) rounded down, counts (ties: the shortest first part); ``l`` and ``r``
    count its parts.  Phrases that mostly occur inside one longer frequent phrase are left out.  Documents
    without a language count as ``und``; null and empty texts hold no words; repeated rows count each time.
    """
    occurrences = write_table(word_occurrences(docs, lang_col, text_col), "occurrences")
    words = write_table(phrase_counts(occurrences, 1), "word_counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    sets = [words.where(F.col("n") >= least)]
    for size in range(2, LONGEST + 1):
        longer = phrase_counts(occurrences, size, mark_filter(sets[-1]))
        sets.append(write_table(longer.where(F.col("n") >= least), "phrase_counts"))
    counts = reduce(DataFrame.unionByName, sets).select("lang", "phrase", F.col("n").alias("a"))
    candidates = reduce(DataFrame.unionByName, sets[1:]).select("lang", "phrase", F.col("n").alias("a"),
                                                                F.split("phrase", " ").alias("words"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_weakest_cuts(candidates, counts).join(_covered(candidates), ["lang", "phrase"], "left_anti")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _part(begin: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", begin, length), " ")


def _weakest_cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Each candidate with the score and the counts of both parts at its weakest cut."""
    size = F.size("words")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, size).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("CAST(2000000 AS DECIMAL(8, 0)) * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    return (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
            .select("lang", "phrase", "a", "weakest.score", "weakest.l", "weakest.r"))


def _covered(candidates: DataFrame) -> DataFrame:
    """Candidates most of whose occurrences lie inside one longer candidate."""
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda begin: _part(begin, length))))
    longest = (candidates.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
               .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    share = F.expr(f"100 * CAST(longer AS DECIMAL(20, 0)) >= {COVERED_PERCENT} * CAST(a AS DECIMAL(20, 0))")
    return candidates.select("lang", "phrase", "a").join(longest, ["lang", "phrase"]).where(share).select("lang", "phrase")
