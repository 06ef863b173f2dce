"""Toxic spans and documents by a linear-chain conditional random field.

Words and word beginnings that are much more frequent in documents labelled toxic form a lexicon; their
occurrences in those documents are the labelled tokens.  The field has two tags and sees, for each token,
the strength of its lexicon entry.  Tokens without an entry all look alike, so a stretch of them is one
power of a 2 x 2 matrix, and a text of any length costs little more than its lexicon words.
Forward-backward marginals give the offending spans; their noisy-or, calibrated on the labels, the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm.labelled import fit_logistic, labelled_sample

MOST_LABELLED = 20_000
STEMS = (4, 5, 6, 7, 8)       # bytes of a word's beginning that may have an entry of their own
LEAST_RATIO = 5.0       # of an entry's document frequency in toxic over other documents
LEAST_EVIDENCE = 28.0   # likelihood ratio statistic: about one false entry in ten million
STRENGTHS = 4
_CONTEXT = 12
_LETTERS = bytes(b if 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))


@dataclass
class ToxicityModel:
    """``lexicon`` maps words and stems to a strength from 1; ``tag`` holds the weight of the toxic tag for
    each strength (0: no entry), ``move`` those of tag pairs; ``scale`` calibrates document scores."""

    lexicon: dict[bytes, int]
    tag: np.ndarray = field(default_factory=lambda: np.array([-6.0, *range(STRENGTHS)], float))
    move: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    scale: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0, 0.0, 0.0]))

    def __post_init__(self) -> None:
        self.beginnings = {entry[:STEMS[0]] for entry in self.lexicon}
        step = np.exp(self.move + np.array([0.0, self.tag[0]]))
        values, vectors = np.linalg.eig(step)
        order = np.argsort(-values.real)
        self._ratio = float(values.real[order[1]] / values.real[order[0]])
        main = np.outer(vectors.real[:, order[0]], np.linalg.inv(vectors.real)[order[0]])
        self._main, self._rest = main.tolist(), (np.eye(2) - main).tolist()
        self._steps = np.exp(self.move[None] + np.stack([np.zeros(len(self.tag)), self.tag], 1)[:, None]).tolist()

    def hits(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Position and strength of the words with an entry."""
        cut, beginnings, get = STEMS[0], self.beginnings, self.lexicon.get
        return [(i, s) for i, w in enumerate(words) if w[:cut] in beginnings
                and (s := max(get(w, 0), *(get(w[:n] + b"*", 0) for n in STEMS)))]

    def _plain(self, n: int) -> list[list[float]]:
        """The effect of ``n`` tokens without an entry, up to a factor."""
        r = self._ratio ** n
        return [[m + r * x for m, x in zip(a, b)] for a, b in zip(self._main, self._rest)]

    def marginals(self, hits: list[tuple[int, int]], n_words: int) -> list[float]:
        """Probability of the toxic tag at each hit, by forward and backward passes over the whole text."""
        forward, state, last = [], (1.0, 0.0), -1
        for at, strength in hits:
            state = _normal(_times(_times(state, self._plain(at - last - 1)), self._steps[strength]))
            forward.append(state)
            last = at
        out, state, last = [], (1.0, 1.0), n_words
        for (at, strength), (a, b) in zip(reversed(hits), reversed(forward)):
            plain = self._plain(last - at - 1)
            state = _normal((plain[0][0] * state[0] + plain[0][1] * state[1],
                             plain[1][0] * state[0] + plain[1][1] * state[1]))
            out.append(b * state[1] / (a * state[0] + b * state[1]))
            step = self._steps[strength]
            state = (step[0][0] * state[0] + step[0][1] * state[1], step[1][0] * state[0] + step[1][1] * state[1])
            last = at
        return out[::-1]

    def score(self, marginals: list[float], n_words: int) -> float:
        odds = sum(a * b for a, b in zip(self.scale, _summary(marginals, n_words)))
        return 1 / (1 + math.exp(-min(30.0, max(-30.0, odds))))


def _times(state, matrix):
    return (state[0] * matrix[0][0] + state[1] * matrix[1][0], state[0] * matrix[0][1] + state[1] * matrix[1][1])


def _normal(state):
    total = state[0] + state[1]
    return state[0] / total, state[1] / total


def _summary(marginals: list[float], n_words: int) -> tuple[float, float, float, float]:
    """What a document's score depends on: the log odds of any toxic token and of the likeliest one, and
    the length of the text."""
    none = math.exp(sum(math.log(max(1e-12, 1 - m)) for m in marginals))
    return 1.0, _log_odds(1 - none), _log_odds(max(marginals, default=0.0)), math.log1p(n_words)


def _log_odds(p: float) -> float:
    return math.log(max(1e-4, p)) - math.log(max(1e-4, 1 - p))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``spans`` (start and end in code points, probability) to ``docs``.

    Null and empty texts score like any text without lexicon words.  Rows and other columns stay.
    """
    docs = docs.drop("score", "spans")
    at = docs.columns.index(text_col)
    span = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(0.0).alias("probability"))
    schema = docs.withColumns({"score": F.lit(0.0), "spans": F.array(span)}).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], []
            for text in batch.column(at):
                data = (text.as_py() or "").encode()
                words = data.translate(_LETTERS).split()
                hits = model.hits(words)
                marginals = model.marginals(hits, len(words))
                scores.append(model.score(marginals, len(words)))
                spans.append(_spans(data, hits, marginals) if hits else [])
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64()), pa.array(spans, _SPAN)],
                                  [*batch.schema.names, "score", "spans"])

    return docs.mapInArrow(scored, schema)


def _spans(data: bytes, hits: list[tuple[int, int]], marginals: list[float]) -> list[dict]:
    places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_LETTERS))]
    out, chars, last = [], 0, 0
    for (i, _), p in zip(hits, marginals):
        if p >= 0.5:
            start, end = places[i]
            chars += len(data[last:start].decode())
            out.append({"start": chars, "end": chars + len(data[start:end].decode()), "probability": p})
            last = start
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most ``most_labelled`` labelled documents.  Without both labels every text scores the
    share of toxic ones among them, or 0 without any."""
    sample = labelled_sample(docs, labels, label_col, most_labelled, id_col, text_col)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return ToxicityModel({}, scale=np.array([20.0 if toxic else -20.0, 0, 0, 0]))
    model = ToxicityModel(_lexicon(sample, toxic, other))

    def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(t.as_py() or b"").translate(_LETTERS).split() for t in batch.column(1)]
            hits = [model.hits(w) for w in words]
            yield pa.record_batch([batch.column(0).cast(pa.int32()), pa.array(map(len, words), pa.int64()),
                                   pa.array([[i for i, _ in h] for h in hits], pa.list_(pa.int64())),
                                   pa.array([[s for _, s in h] for h in hits], pa.list_(pa.int64()))],
                                  ["label", "n", "at", "strength"])

    rows = sample.mapInArrow(chains, "label int, n long, at array<long>, strength array<long>").toArrow().to_pylist()
    seen = [(r["label"], r["n"], list(zip(r["at"], r["strength"]))) for r in rows]
    tag, move = _fit_field(seen)
    model = ToxicityModel(model.lexicon, tag, move)
    x = np.array([_summary(model.marginals(hits, n), n) for _, n, hits in seen])
    return ToxicityModel(model.lexicon, tag, move, fit_logistic(x, np.array([label for label, _, _ in seen])))


def _lexicon(sample: DataFrame, toxic: int, other: int) -> dict[bytes, int]:
    """Entries with their strength; a stem ends in an asterisk."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for label, text in zip(*batch.columns):
                words = set((text.as_py() or b"").translate(_LETTERS).split())
                counts[label.as_py()].update(words | {w[:n] + b"*" for w in words for n in STEMS if len(w) >= n})
        for label, of in enumerate(counts):
            yield pa.record_batch([pa.array(list(of), pa.binary()), pa.array([label] * len(of), pa.int32()),
                                   pa.array(list(of.values()), pa.int64())], ["entry", "label", "n"])

    t, o = (F.coalesce(F.sum(F.when(F.col("label") == i, F.col("n"))), F.lit(0)) for i in (1, 0))
    both = sample.mapInArrow(counted, "entry binary, label int, n long").groupBy("entry").agg(t.alias("t"), o.alias("o"))
    share, all_ = toxic / (toxic + other), F.col("t") + F.col("o")
    ratio = ((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("o") + 0.5) / (other + 1))
    evidence = 2 * (F.col("t") * F.log(F.col("t") / (all_ * share))
                    + F.when(F.col("o") > 0, F.col("o") * F.log(F.col("o") / (all_ * (1 - share)))).otherwise(0))
    found = (both.where("t > 0").withColumn("ratio", ratio)
             .where((F.col("ratio") >= LEAST_RATIO) & (evidence >= LEAST_EVIDENCE)).select("entry", "ratio").collect())
    return {bytes(r["entry"]): min(STRENGTHS, 1 + int(math.log(r["ratio"] / LEAST_RATIO, 4))) for r in found}


def _fit_field(seen: list[tuple[int, int, list[tuple[int, int]]]], rounds: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights of tags and tag pairs by gradient ascent on the likelihood of the labelled tokens.

    Each lexicon word gives a window with its neighbours, each text without one a window of plain tokens.
    """
    width = 2 * _CONTEXT + 1
    windows, tags = [], []
    for label, _, hits in seen:
        places = dict(hits)
        for centre in places or [-width]:
            row = [places.get(i, 0) for i in range(centre - _CONTEXT, centre + _CONTEXT + 1)]
            windows.append(row)
            tags.append([int(label and s > 0) for s in row])
    (x, times), y = np.unique(np.hstack([windows, tags]), axis=0, return_counts=True), None
    x, y = x[:, :width], x[:, width:]
    weight = times / times.sum()
    tag, move = np.array([-3.0, *[0.0] * STRENGTHS]), np.zeros((2, 2))
    own_tag = np.array([(weight[:, None] * y * (x == s)).sum() for s in range(STRENGTHS + 1)])
    own_move = np.array([[(weight[:, None] * (y[:, :-1] == a) * (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        emit, step = np.stack([np.ones(x.shape), np.exp(tag[x])], 2), np.exp(move)
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
        for t in range(1, width):
            now = (ahead[:, t - 1] @ step) * emit[:, t]
            ahead[:, t] = now / now.sum(1, keepdims=True)
        for t in range(width - 2, -1, -1):
            now = (behind[:, t + 1] * emit[:, t + 1]) @ step.T
            behind[:, t] = now / now.sum(1, keepdims=True)
        p = ahead * behind
        p = (p / p.sum(2, keepdims=True))[:, :, 1]
        pair = ahead[:, :-1, :, None] * step * (emit * behind)[:, 1:, None, :]
        pair /= pair.sum((2, 3), keepdims=True)
        got_tag = np.array([(weight[:, None] * p * (x == s)).sum() for s in range(STRENGTHS + 1)])
        got_move = (weight[:, None, None, None] * pair).sum((0, 1))
        tag += 1.0 * (own_tag - got_tag) - 0.001 * tag
        move += 0.3 * (own_move - got_move) - 0.001 * move
    return tag, move
