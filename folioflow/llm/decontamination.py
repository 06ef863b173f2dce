"""Benchmark decontamination with suffix arrays of the training text.

Documents are read in shards.  A shard's words form one sequence with a suffix array, in which every
distinct window of the benchmark is searched by bisection.  The ranges found are all verbatim occurrences;
each grows to the longest match that starts there.  Windows that many items share are searched once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioflow.session import write_table

WINDOW = 10
SLICE_WORDS = 2_000_000
_SHARD_WORDS = 1 << 21
#: Keeps digits, letters in lower case and all bytes of non-ASCII characters; other bytes part words.
_WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32
                    for b in range(256))
_MATCH = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("item_id", pa.string()), ("item_start", pa.int32())])
_FOUND = "n_words long, items array<string>, matches array<struct<start: int, length: int, item_id: string, item_start: int>>"
_END = (1 << 32) - 1  # of an item, in the order of suffixes


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slice_words: int = SLICE_WORDS,
                      id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit`` (words inside matches), ``items`` (ids, as text, of all items
    with ``window`` consecutive words in the document) and ``matches``, the longest verbatim matches from left to
    right: word offset and length, and one item that holds the match, with its place there.

    An item of fewer words matches as a whole.  Null or wordless texts and items match nothing.  Repeated
    document ids give a row each; items without an id count as one of empty id.  The benchmark is read and
    broadcast in slices of ``slice_words`` words (or one longer item), one after the other.  If there are several,
    the documents are first written with a number for each row, and each slice reads them again.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                       F.col(text_col).cast("binary").alias("text"))
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.col(item_text_col).cast("binary"))
    slices = _slices(items, slice_words)
    part, further = next(slices), next(slices, None)
    if further is None:
        found = _found_in(rows, part, window)[0]
    else:
        rows, found = write_table(rows, "numbered_texts"), None
        for part in chain([part, further], slices):
            new, shared = _found_in(rows, part, window)
            new = write_table(new if found is None else new.where(F.size("matches") > 0), "benchmark_matches")
            shared.destroy()
            found = new if found is None else found.unionByName(new)
        found = found.groupBy("row").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.array_sort(F.flatten(F.collect_list("matches"))).alias("matches"))
    return found.select(F.col("id").alias(id_col), "n_words", _covered(F.col("matches")).alias("n_hit"), "items", "matches")


def words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return (text or b"").translate(_WORD_BYTES).split()


def _covered(matches: Column) -> Column:
    """Number of words inside matches that are ordered by their start."""
    def add(so_far: Column, match: Column) -> Column:
        end = match["start"] + match["length"]
        fresh = end - F.greatest(so_far["end"], match["start"])
        return F.struct(F.greatest(so_far["end"], end).alias("end"), (so_far["n"] + F.greatest(fresh, F.lit(0))).alias("n"))

    return F.reduce(matches, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add)["n"].cast("long")


def _found_in(rows: DataFrame, part: list[tuple[str, list[bytes]]], window: int):
    """Matches of all rows with one benchmark slice, and the broadcast that they read."""
    shared = rows.sparkSession.sparkContext.broadcast(_Items(part, window))
    return rows.mapInArrow(_searcher(shared), f"id {rows.schema['id'].dataType.simpleString()}, row long, {_FOUND}"), shared


def _slices(items: DataFrame, most: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    part, size = [], 0
    for item_id, text in items.toLocalIterator():
        own = words(bytes(text or b""))
        if part and size + len(own) > most:
            yield part
            part, size = [], 0
        if own:
            part.append((item_id, own))
            size += len(own)
    yield part


class _Items:
    """A benchmark slice as numbers, with its suffixes in order and its distinct windows.

    ``coded`` is its text in four bytes a word, which sort like the words' numbers.  ``windows`` holds the distinct windows of each length, numbered through; ``owners`` the items of each one,
    from ``owned[number]`` to ``owned[number + 1]``.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.ids = [item_id for item_id, _ in items]
        self.numbers: dict[bytes, int] = {}
        coded = [[self.numbers.setdefault(w, len(self.numbers) + 1) for w in own] for _, own in items]
        sizes = np.array([len(own) for own in coded], np.int64)
        self.first = np.concatenate([[0], np.cumsum(sizes + 1)])
        sequence = np.array([n for own in coded for n in [*own, 0]] + [0], np.int64)
        self.pairs = np.unique(self._pair(sequence))
        self.window, self.longest = window, int(sizes.max(initial=0))
        marked = np.where(sequence == 0, _END, sequence)
        self.suffixes, self.coded = suffix_array(marked, self.longest + 1), marked.astype(">u4").tobytes()
        item = np.searchsorted(self.first, self.suffixes, "right") - 1
        begins = item < len(items)
        item, start = item[begins], self.suffixes[begins]
        length = np.minimum(window, sizes[item])
        whole = start - self.first[item] + length <= sizes[item]
        item, start, length = item[whole], start[whole], length[whole]
        self.shortest = int(length.min(initial=window))
        self.windows, owners, count = [], [], 0
        for size in np.unique(length):
            same = length == size
            words_of = sequence[start[same][:, None] + np.arange(size)]
            new = np.concatenate([[True], (words_of[1:] != words_of[:-1]).any(axis=1)])
            owners.append(np.unique((count + np.cumsum(new) - 1) * len(items) + item[same]))
            self.windows.append(words_of[new])
            count += int(new.sum())
        number, self.owners = np.divmod(np.concatenate([np.zeros(0, np.int64), *owners]), max(len(items), 1))
        self.owned = np.searchsorted(number, np.arange(count + 1))

    def numbered(self, own: list[bytes]) -> np.ndarray:
        """A text's words as numbers, 0 for those that the benchmark lacks."""
        return np.fromiter(map(self.numbers.get, own, repeat(0)), np.int32, len(own))

    def items_of(self, windows: np.ndarray) -> list[str]:
        """Ids of all items that hold one of the windows."""
        found = [self.owners[self.owned[w]:self.owned[w + 1]] for w in np.unique(windows)]
        return sorted({self.ids[i] for i in np.unique(np.concatenate(found))})

    def place_of(self, window: int) -> int:
        """Where an item that is a single window begins."""
        return int(self.first[self.owners[self.owned[window]]])

    def longest_match(self, text: bytes, at: int) -> tuple[int, int]:
        """Length of the longest match of a text from a word on, and its place in the slice."""
        wanted = text[4 * at:4 * (at + self.longest)]
        place = bisect_left(self.suffixes, wanted, key=lambda s: self.coded[4 * s:4 * s + len(wanted)])
        near = self.suffixes[max(place - 1, 0):place + 1].tolist()
        return max((_agreeing(wanted, self.coded[4 * s:4 * s + len(wanted)]), s) for s in near)

    def _pair(self, sequence: np.ndarray) -> np.ndarray:
        return sequence[:-1] * (len(self.numbers) + 1) + sequence[1:]

    def promising(self, sequence: np.ndarray) -> np.ndarray:
        """Positions in stretches that hold only word pairs of the benchmark and are long enough to match."""
        if self.shortest < 2:
            return np.flatnonzero(sequence)
        known = (sequence[:-1] > 0) & (sequence[1:] > 0)
        at = np.flatnonzero(known)
        known[at] = np.isin(self._pair(sequence)[at], self.pairs)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
        begin, end = edges[::2], edges[1::2] + 1
        long = end - begin >= self.shortest
        keep = np.zeros(len(sequence) + 1, np.int32)
        np.add.at(keep, begin[long], 1)
        np.add.at(keep, end[long], -1)
        return np.flatnonzero(np.cumsum(keep[:-1]))


def _agreeing(a: bytes, b: bytes) -> int:
    """Number of words, of four bytes each, before the first difference."""
    size = min(len(a), len(b)) // 4
    other = np.flatnonzero(np.frombuffer(a, np.uint32, size) != np.frombuffer(b, np.uint32, size))
    return int(other[0]) if len(other) else size


def suffix_array(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of the first ``depth`` or more numbers from there (prefix doubling)."""
    rank, step = np.unique(sequence, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        step *= 2
        if step >= min(depth, len(sequence)):
            return order


def _bisect(sequence: np.ndarray, order: np.ndarray, wanted: np.ndarray, above: bool) -> np.ndarray:
    """For each row of ``wanted``, how many suffixes sort below it (``above``: or begin with it)."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
    while (low < high).any():
        middle = (low + high) // 2
        here = sequence[order[np.minimum(middle, len(order) - 1)][:, None] + np.arange(wanted.shape[1])]
        first = (here != wanted).argmax(axis=1)[:, None]
        a, b = np.take_along_axis(here, first, 1)[:, 0], np.take_along_axis(wanted, first, 1)[:, 0]
        down = (a < b) | (above & (a == b))
        low, high = np.where((low < high) & down, middle + 1, low), np.where((low < high) & ~down, middle, high)
    return low


def _occurrences(sequence: np.ndarray, items: _Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every (position in ``sequence``, distinct benchmark window, its length) that agree word by word."""
    kept = items.promising(sequence) if items.windows else np.zeros(0, np.int64)
    if not len(kept):
        return kept, kept, kept
    gaps = np.flatnonzero(np.diff(kept) > 1) + 1
    origin = np.insert(kept, gaps, 0)
    dense = np.concatenate([np.insert(sequence[kept], gaps, 0), np.zeros(items.window, np.int64)])
    order = suffix_array(dense[:len(origin)], items.window)
    at, of, length, count = [], [], [], 0
    for wanted in items.windows:
        low, high = (_bisect(dense, order, wanted, above) for above in (False, True))
        n = high - low
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at.append(origin[order[np.repeat(low, n) + inner]])
        of.append(np.repeat(np.arange(count, count + len(wanted)), n))
        length.append(np.full(len(at[-1]), wanted.shape[1]))
        count += len(wanted)
    return np.concatenate(at), np.concatenate(of), np.concatenate(length)


def _search(texts: list[np.ndarray], items: _Items) -> tuple[list[list[str]], list[list[dict]]]:
    """Items and longest matches of each document of a shard."""
    first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    sequence = np.zeros(first[-1] + 1, np.int64)
    for begin, own in zip(first, texts):
        sequence[begin:begin + len(own)] = own
    held: list[list[str]] = [[] for _ in texts]
    matches: list[list[dict]] = [[] for _ in texts]
    at, window, length = _occurrences(sequence, items)
    if not len(at):
        return held, matches
    order = np.lexsort((-length, at))
    at, window, length = at[order], window[order], length[order]
    coded = sequence.astype(">u4").tobytes()
    edges = np.searchsorted(at, first)
    for d in np.flatnonzero(np.diff(edges)):
        own, done = slice(edges[d], edges[d + 1]), 0
        held[d] = items.items_of(window[own])
        for a, w, n in zip(at[own].tolist(), window[own].tolist(), length[own].tolist()):
            if a + n <= done:  # inside the match before
                continue
            size, place = items.longest_match(coded, a)
            if size < items.window:  # only whole items may be as short as that
                size, place = n, items.place_of(w)
            item = int(np.searchsorted(items.first, place, "right")) - 1
            matches[d].append({"start": int(a - first[d]), "length": size, "item_id": items.ids[item],
                               "item_start": int(place - items.first[item])})
            done = a + size
    return held, matches


def _searcher(shared):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            begin, texts, size = 0, [], 0
            for i, text in enumerate(batch.column(2)):
                texts.append(items.numbered(words(text.as_py())))
                size += len(texts[-1])
                if size >= _SHARD_WORDS or i + 1 == len(batch):
                    held, matches = _search(texts, items)
                    yield pa.record_batch(
                        [batch.column(0)[begin:i + 1], batch.column(1)[begin:i + 1], pa.array([len(t) for t in texts], pa.int64()),
                         pa.array(held, pa.list_(pa.string())), pa.array(matches, pa.list_(_MATCH))],
                        ["id", "row", "n_words", "items", "matches"])
                    begin, texts, size = i + 1, [], 0
    return searched
