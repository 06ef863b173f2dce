"""Periodic runs of words: stretches that repeat one passage back to back.

A run of period q holds two copies of every passage at distance q.  So its words agree with those q places
later over a stretch (on a diagonal, if both places are drawn as axes) of at least q words, and at least six.
For a range of distances, every such stretch contains one of evenly spaced seeds of half the guaranteed
overlap.  Seeds that occur again within the range are extended both ways, unless the furthest stretch seen at
their distance covers them already.  Ranges double, so the work grows with n log n, also for texts that repeat
a single word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from folioflow.llm.batches import row_slices

LEAST_LENGTH = 12        # words of a run, which also holds its period at least twice
_OVERLAP = LEAST_LENGTH // 2
_FACTOR = 0x9E3779B97F4A7C15
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Run(NamedTuple):
    start: int
    length: int
    period: int


def find_runs(words: np.ndarray, text: np.ndarray) -> list[Run]:
    """All runs in texts of word numbers, by start and then period.

    A run keeps its smallest period throughout and can't be extended; runs may overlap.  ``text`` numbers the
    text of each word; a word number that occurs nowhere else ends every text.
    """
    found, sizes = [], np.bincount(text)[text]
    reach, step = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)  # of the run that leads furthest
    single = (words + (text << 40)).astype(np.uint64) * np.uint64(_FACTOR)
    single ^= single >> np.uint64(31)
    seed, hashes = _OVERLAP // 2, single
    for i in range(1, seed):
        hashes = hashes[:-1] * np.uint64(_FACTOR) + single[i:]
    places, least, beyond, overlap = np.arange(len(hashes)), 1, LEAST_LENGTH, _OVERLAP
    while len(places):
        places, first, lag = _seed_pairs(hashes, places, overlap - seed + 1, least, beyond)
        # inside a known run, distances that are multiples of its period lead to that run again
        new = (reach[first] < first + lag + seed) | (lag % step[first] > 0)
        first, lag = first[new], lag[new]
        order = np.lexsort((first, lag))
        furthest = {}
        for i, q in zip(first[order].tolist(), lag[order].tolist()):
            if i < furthest.get(q, 0):
                continue
            ahead = _agreement(words[i:], words[i + q:])
            start = i - _agreement(words[:i][::-1], words[:i + q][::-1])
            furthest[q] = end = i + ahead
            if end - start >= max(q, LEAST_LENGTH - q) and _is_smallest(words[start:start + q]):
                found.append(Run(start, end + q - start, q))
                inside = slice(start, end + q)
                further = reach[inside] < end + q
                reach[inside][further], step[inside][further] = end + q, q
        hashes = hashes[:-seed] * np.uint64(pow(_FACTOR, seed, 1 << 64)) + hashes[seed:]
        least, beyond, overlap, seed = beyond, 2 * beyond, beyond, 2 * seed
        places = places[(places < len(hashes)) & (sizes[places] > 2 * least)]
    return sorted(found)


def _seed_pairs(hashes: np.ndarray, places: np.ndarray, spacing: int, least: int,
                beyond: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places whose seed occurs again, and for each evenly spaced one the distances, from ``least`` to below
    ``beyond``, at which it does: (places, first, lag).  Equal hashes stand for equal seeds here."""
    order = np.argsort(hashes[places], kind="stable")
    places, keys = places[order], hashes[places[order]]
    fresh = np.diff(keys, prepend=~keys[:1]) != 0
    again = ~fresh | ~np.append(fresh[1:], True)
    places, group = places[again], np.cumsum(fresh)[again]
    # one ascending row of numbers: the seeds in turn, each with its places, too far apart to reach the next
    line = group * (len(hashes) + beyond) + places
    spaced = line[places % spacing == 0]
    first = np.searchsorted(line, spaced + least)
    count = np.searchsorted(line, spaced + beyond) - first
    begin = np.repeat(places[places % spacing == 0], count)
    other = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
    return np.sort(places), begin, places[other] - begin


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words are equal."""
    size, at, width = min(len(a), len(b)), 0, 32
    while at < size:
        stop = min(size, at + width)
        differ = a[at:stop] != b[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, width = stop, 2 * width
    return size


def _is_smallest(passage: np.ndarray) -> bool:
    """Whether the passage is no shorter one written several times."""
    rest, factor = len(passage), 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            part = len(passage) // factor
            if np.array_equal(passage[part:], passage[:-part]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``runs`` (start, length, period, in words) and ``collapsed``, the
    words left when every run keeps only its first period, joined by a blank.

    Words are split at ASCII white space and compared exactly.  Null, empty and blank texts have no runs and an
    empty ``collapsed``.  Repeated ids give a row each; other columns are left out.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            texts = [(text.as_py() or b"").split() for text in batch.column(1)]
            runs = _runs_of_texts(texts)
            kept = [b" ".join(_first_periods(words, own)) for words, own in zip(texts, runs)]
            yield pa.record_batch(
                [batch.column(0), pa.array([len(words) for words in texts], pa.int64()),
                 pa.array([[run._asdict() for run in own] for own in runs], _RUNS),
                 pa.array(kept, pa.binary()).cast(pa.string())], [id_col, "n_words", "runs", "collapsed"])

    rows = docs.selectExpr(f"`{id_col}`", f"CAST(`{text_col}` AS BINARY) AS text")
    return rows.mapInArrow(collapsed, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_words long, "
                                      "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _runs_of_texts(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, all searched as one sequence with a number of its own after each text."""
    numbers: dict[bytes, int] = {}
    joined = [number for i, words in enumerate(texts)
              for number in (*(numbers.setdefault(w, len(numbers)) for w in words), -1 - i)]
    sizes = [len(words) + 1 for words in texts]
    starts = np.cumsum([0, *sizes])
    runs = [[] for _ in texts]
    found = find_runs(np.array(joined, np.int64), np.repeat(np.arange(len(texts)), sizes))
    for run, text in zip(found, np.searchsorted(starts, [run.start for run in found], "right") - 1):
        runs[text].append(run._replace(start=run.start - int(starts[text])))
    return runs


def _first_periods(words: list[bytes], runs: list[Run]) -> list[bytes]:
    kept, at = [], 0
    for begin, end in sorted((run.start + run.period, run.start + run.length) for run in runs):
        kept += words[at:begin]
        at = max(at, end)
    return kept + words[at:]
