"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each learned language has two Bloom filters: one holds every n-gram of its texts, the other those that are
usual there, which means not far more common in another language.  The filters share their hash functions and
are stored sliced: cell i holds one bit per filter, so combining the few cells of an n-gram gives the bitmask
of all languages that contain it.  A text's hits per language, corrected for the false positives that the
filters' filling predicts, decide its language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.llm.batches import row_slices
from folioflow.session import write_table

UNKNOWN = "und"
HASHES = 3
LEAST_OF_BEST = 0.1      # of the highest rate in any language, for a usual n-gram: tells quoted words from own ones
FILTER_BYTES = 1 << 26   # at most, for all filters together; past it they hold all n-grams with more false positives
_CELLS_PER_GRAM = 16
_LEAST_CELLS_LOG2 = 14
_BLOCK_LOG2 = 17         # bits of the filters that are put together at a time
_GATHER = 1 << 19        # n-grams handled at a time
_MANY_LETTERS = 0x2E80   # from here on, scripts have thousands of letters


def predict_language(docs: DataFrame, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, learning from its own rows where ``learn`` holds.

    ``lang_pred`` is a learned language, or ``und`` for texts that are null or have no letter, and for
    all texts if nothing could be learned.  ``score`` is the share of the text's n-grams that the
    language explains, 0 to 1; n-grams that it has but that are not usual there count half.  Ties go to the first language by code point.  Rows without a language
    or text teach nothing.  Rows and other columns stay as they are.
    """
    taught = docs if learn is None else docs.where(learn)
    languages, cells = sliced_filters(language_ngrams(taught, text_col, lang_col))
    shared = docs.sparkSession.sparkContext.broadcast(cells)
    filling = np.array([np.count_nonzero(cells[:, i // 8] & (128 >> i % 8)) / len(cells)
                        for i in range(2 * len(languages))]) ** HASHES
    fields = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    at = [f.name for f in fields].index(text_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            found = [_decide(text.as_py(), languages, shared.value, filling) for text in batch.column(at)]
            yield pa.record_batch([*batch.columns, pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())],
                                  [*batch.schema.names, "lang_pred", "score"])

    rows = docs.select(*(f"`{f.name}`" for f in fields))
    schema = rows.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(scored, schema)


def language_ngrams(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every n-gram (hashed) of every language with its number of occurrences there: (lang, gram, n)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, sizes = defaultdict(list), Counter()
        for batch in batches:
            for lang, text in zip(*batch.columns):
                of, grams = lang.as_py(), ngrams(text.as_py())
                waiting[of].append(grams)
                sizes[of] += len(grams)
                if sizes[of] > _GATHER:
                    yield _counts(of, waiting.pop(of))
                    del sizes[of]
        for lang, held in waiting.items():
            yield _counts(lang, held)

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    return (rows.mapInArrow(counted, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def sliced_filters(grams: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in order, and the filters' cells: a row of bytes per cell, two bits per language.

    The first bit stands for all n-grams of the language, the second for the usual ones.  The bits are set in
    Spark; the driver receives the finished filters, ``FILTER_BYTES`` at most.
    """
    grams = write_table(grams, "language_ngrams")
    totals = sorted(grams.groupBy("lang").agg(F.sum("n"), F.count("*")).collect())  # one row per language
    width = max(1, -(-len(totals) // 4))
    wanted = (_CELLS_PER_GRAM * max((distinct for _, _, distinct in totals), default=0)).bit_length()
    log2 = max(_LEAST_CELLS_LOG2, min(wanted, (FILTER_BYTES // width).bit_length() - 1))
    cells = np.zeros((1 << log2) * width, np.uint8)
    if totals:
        numbered = grams.sparkSession.createDataFrame([(lang, i, total) for i, (lang, total, _) in enumerate(totals)],
                                                      "lang string, i long, total long")
        rates = grams.join(F.broadcast(numbered), "lang").withColumn("rate", F.col("n") / F.col("total"))
        usual = F.col("rate") >= LEAST_OF_BEST * F.max("rate").over(Window.partitionBy("gram"))
        last, step = (1 << log2) - 1, F.shiftrightunsigned("gram", 40).bitwiseOR(F.lit(1))
        places = [(F.col("gram").bitwiseAND(F.lit(last)) + i * step).bitwiseAND(F.lit(last)) for i in range(HASHES)]
        bits = (rates.select("i", usual.alias("usual"), F.explode(F.array(*places)).alias("place"))
                .select(F.explode(F.when(F.col("usual"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("kind"),
                        (F.col("place") * (8 * width) + 2 * F.col("i")).alias("first"))
                .select((F.col("first") + F.col("kind")).alias("bit")))
        blocks = (bits.groupBy(F.shiftright("bit", _BLOCK_LOG2).alias("block"))
                  .agg(F.collect_set(F.col("bit").bitwiseAND(F.lit((1 << _BLOCK_LOG2) - 1)).cast("int")).alias("bits"))
                  .mapInArrow(_packed, "block long, cells binary").toArrow())
        size = 1 << _BLOCK_LOG2 - 3
        for block, packed in zip(blocks["block"].to_pylist(), blocks["cells"]):
            cells[block * size:(block + 1) * size] = np.frombuffer(packed.as_buffer(), np.uint8)
    return [lang for lang, _, _ in totals], cells.reshape(-1, width)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for held in batch.column(1):
            bits = np.zeros(1 << _BLOCK_LOG2, np.uint8)
            bits[held.values.to_numpy()] = 1
            out.append(np.packbits(bits).tobytes())
        yield pa.record_batch([batch.column(0), pa.array(out, pa.binary())], ["block", "cells"])


def ngrams(text: str) -> np.ndarray:
    """A hash for each letter with its two neighbours, in lower case; what is no letter counts as a blank.

    Letters of scripts that have thousands of them also count alone, as their trigrams seldom come again.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    grams = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    grams = np.concatenate([grams[codes[1:-1] > 0], codes[codes >= _MANY_LETTERS]]) * np.uint64(0x9E3779B97F4A7C15)
    return grams ^ (grams >> np.uint64(29))


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _counts(lang: str, held: list[np.ndarray]) -> pa.RecordBatch:
    grams, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                            pa.array(n.astype(np.int64))], ["lang", "gram", "n"])


def _masks(grams: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """For each n-gram the filters that hold it, as a row of bytes."""
    last, steps = np.uint64(len(cells) - 1), (grams >> np.uint64(40)) | np.uint64(1)
    return np.bitwise_and.reduce([cells[(grams + np.uint64(i) * steps) & last] for i in range(HASHES)])


def _decide(text: str | None, languages: list[str], cells: np.ndarray, filling: np.ndarray) -> tuple[str, float]:
    grams = ngrams(text or "")
    if not len(grams) or not languages:
        return UNKNOWN, 0.0
    hits = np.zeros(2 * len(languages))
    for start in range(0, len(grams), _GATHER):
        masks = _masks(grams[start:start + _GATHER], cells)
        hits += [np.count_nonzero(masks[:, i // 8] & (128 >> i % 8)) for i in range(len(hits))]
    explained = ((hits / len(grams) - filling) / (1 - np.minimum(filling, 0.999))).reshape(-1, 2).mean(axis=1)
    best = int(explained.argmax())
    return languages[best], float(min(1.0, max(0.0, explained[best])))
