"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts come from all training documents.  The commonest words form the head vocabulary: the network
predicts their class, and then the word within the class.  All other words belong to tail classes by their
first letters; the network predicts the class, and the counts the word.  So every word has a probability,
also one never seen.  Documents are read side by side in windows, each carrying its state to the next window.

Words frequent enough to matter (a bounded number) are looked up while reading; the counts of rarer words are
joined by word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioflow.llm.batches import row_slices
from folioflow.session import write_table

HEAD_CLASSES = 32
CLASS_WORDS = 32
TAIL_CLASSES = 31
STATE = 16
LEAST_RATE = 1e-6        # of all tokens, for a word to be looked up: at most a million words
PASSES = 1               # over all training texts
SLICES = 4               # of the texts; the weights of all tasks are averaged after each, before they drift apart
LEAST_STEPS = 40         # of a task in a slice
WINDOW = 32
_STREAMS = 256           # texts read side by side; fewer cost more time a word
_BLOCK = 1 << 20
_FLUSH = 500_000
_TEXTS_AT_ONCE = 2048
_WINDOW_ROWS = 1 << 13


def tokens(texts: pa.Array) -> pa.ListArray:
    """Words of each text split at ASCII white space, A-Z in lower case, and an empty word for its end."""
    bare = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(bare, ""), "", pc.binary_join_element_wise(bare, "", " ")))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts; the end of a text is the empty word."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in row_slices(batches, _TEXTS_AT_ONCE):
            words = tokens(batch.column(0)).flatten().dictionary_encode()
            for word, n in zip(_words(words), np.bincount(words.indices.to_numpy()).tolist()):
                counts[word] += n
            if len(counts) > _FLUSH:
                yield _counts(counts)
                counts.clear()
        yield _counts(counts)

    return docs.select(text_col).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _words(encoded: pa.DictionaryArray) -> list[bytes]:
    return encoded.dictionary.cast(pa.binary()).to_pylist()


def _counts(counts: Counter) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                           ["word", "n"])


@dataclass
class Vocabulary:
    """The words that are looked up, commonest first, and sums over all words.

    ``tail_sizes`` holds, for each tail class, its words' counts, each plus one, and one for unseen words.
    """

    head_size = HEAD_CLASSES * CLASS_WORDS

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    tail_sizes: np.ndarray

    def __post_init__(self) -> None:
        self.numbers = {word: i for i, word in enumerate(self.words)}
        self.head = min(len(self.words), HEAD_CLASSES * CLASS_WORDS)
        tail = [self.head_size + _tail_class(w) for w in self.words[self.head:]]
        # what the network sees: a head word's number, or the tail class after all head words
        self.symbols = np.array([*range(self.head), *tail, *range(self.head_size, self.head_size + TAIL_CLASSES)])
        self.base = np.log10(self.counts + 1) - np.log10(self.total + self.distinct + 1)
        own = np.log10(self.counts + 1)
        own[:self.head] = 0
        own[self.head:] -= np.log10(self.tail_sizes[self.symbols[self.head:len(own)] - self.head_size])
        self.within = np.concatenate([own, -np.log10(self.tail_sizes)])

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words, a rare one's by its tail class, and which are rare."""
        numbers = np.fromiter((self.numbers.get(w, -1) for w in words), np.int64, len(words))
        rare = numbers < 0
        numbers[rare] = [len(self.words) + _tail_class(words[i]) for i in np.flatnonzero(rare)]
        return numbers, rare


def _tail_class(word: bytes) -> int:
    return zlib.crc32(word[:2]) % TAIL_CLASSES


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """``counts`` as written by ``word_counts``; only frequent words and sums reach the driver."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") >= LEAST_RATE * total).toArrow()
    words = sorted(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist()), key=lambda x: (-x[1], x[0]))
    head = [word for word, _ in words[:HEAD_CLASSES * CLASS_WORDS]]
    sizes = np.ones(TAIL_CLASSES)
    tail = F.crc32(F.substring("word", 1, 2)) % TAIL_CLASSES
    for row in counts.groupBy(tail.alias("tail")).agg(F.sum(F.col("n") + 1).alias("size")).collect():
        sizes[row["tail"]] += row["size"]
    for word, (_, n) in zip(head, words):
        sizes[_tail_class(word)] -= n + 1
    return Vocabulary([w for w, _ in words], np.array([n for _, n in words], np.int64), total, distinct, sizes)


class GatedModel:
    """A gated recurrent unit over word symbols with a softmax over classes and one over a class's words."""

    def __init__(self, seed: int = 5) -> None:
        draw = np.random.RandomState(seed)
        symbols, classes = HEAD_CLASSES * CLASS_WORDS + TAIL_CLASSES, HEAD_CLASSES + TAIL_CLASSES

        def start(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) * 0.1).astype(np.float32)

        self.weights = {"into": start(symbols, 3 * STATE), "gates": start(STATE, 2 * STATE), "new": start(STATE, STATE),
                        "classes": start(STATE + 1, classes), "words": start(HEAD_CLASSES, STATE + 1, CLASS_WORDS)}

    def fill(self, flat: np.ndarray) -> None:
        """Take over all weights from one row of numbers."""
        edges = np.cumsum([w.size for w in self.weights.values()])[:-1]
        self.weights = {k: part.reshape(w.shape).astype(np.float32)
                        for (k, w), part in zip(self.weights.items(), np.split(flat, edges))}

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after reading a symbol in each row, and the gates (update, reset) and candidate."""
        w, into = self.weights, self.weights["into"][symbols]
        gates = 1 / (1 + np.exp(-(into[:, :2 * STATE] + state @ w["gates"])))
        update, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(into[:, 2 * STATE:] + (reset * state) @ w["new"])
        return state + update * (new - state), update, reset, new

    def outputs(self, states: np.ndarray, symbols: np.ndarray, slopes: dict | None = None):
        """Natural log probability of each symbol after the state in its row.  With ``slopes``, adds those of
        the output weights and also returns the slope of the states."""
        w, rows = self.weights, np.arange(len(states))
        inputs = np.hstack([states, np.ones((len(states), 1), np.float32)])
        head = symbols < HEAD_CLASSES * CLASS_WORDS
        of = np.where(head, symbols % HEAD_CLASSES, symbols - HEAD_CLASSES * CLASS_WORDS + HEAD_CLASSES)
        shares = _softmax(inputs @ w["classes"])
        out = np.log(shares[rows, of])
        if slopes is not None:
            shares[rows, of] -= 1
            slopes["classes"] += inputs.T @ shares
            back = shares @ w["classes"].T
        order = np.argsort(np.where(head, of, HEAD_CLASSES), kind="stable")
        edges = np.searchsorted(np.where(head, of, HEAD_CLASSES)[order], np.arange(HEAD_CLASSES + 1))
        for c, (a, b) in enumerate(zip(edges, edges[1:])):
            at = order[a:b]
            if a < b:
                word, shares = symbols[at] // HEAD_CLASSES, _softmax(inputs[at] @ w["words"][c])
                out[at] += np.log(shares[np.arange(b - a), word])
                if slopes is not None:
                    shares[np.arange(b - a), word] -= 1
                    slopes["words"][c] += inputs[at].T @ shares
                    back[at] += shares @ w["words"][c].T
        return out if slopes is None else (out, back[:, :-1])

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each sequence of symbols.  The longest come first, so the rows still being read
        are always the first ones; every window starts from the state that the last one left, and is the
        longer the fewer rows are left."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        first, flat = np.cumsum(sizes) - sizes, np.concatenate([texts[i] for i in order])
        state, total, last = np.zeros((len(texts), STATE), np.float32), np.zeros(len(texts)), None
        begin = 0
        while begin < sizes[0]:
            end = min(sizes[0], begin + 1 + _WINDOW_ROWS // np.searchsorted(-sizes, -begin, "left"))
            states, symbols, rows = [], [], []
            for t in range(begin, end):
                live = np.searchsorted(-sizes, -t, "left")
                if last is not None:
                    state[:live] = self.step(last[:live], state[:live])[0]
                last = flat[first[:live] + t]
                states.append(state[:live].copy())
                symbols.append(last)
                rows.append(np.arange(live))
            found = self.outputs(np.concatenate(states), np.concatenate(symbols))
            total += np.bincount(np.concatenate(rows), found, len(texts))
            begin = end
        out = np.empty(len(texts))
        out[order] = total / np.log(10)
        return out

    def train(self, texts: Iterable[np.ndarray], least_steps: int = LEAST_STEPS, rate: float = 0.01) -> int:
        """Truncated backpropagation through time over parallel streams of the texts, with Adam steps; few
        texts are read more often.  Texts are held a block at a time.  Returns the number of symbols."""
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = total = 0
        for block in _blocks(texts):
            flat, starts = np.concatenate(block), np.concatenate([np.arange(len(t)) == 0 for t in block])
            total += len(flat)
            shape = _STREAMS, -(-len(flat) // _STREAMS)
            streams, starts = np.resize(flat, shape), np.resize(starts, shape)  # the first symbols fill the last stream
            again = True
            while again:
                state = np.zeros((_STREAMS, STATE), np.float32)
                for begin in range(0, shape[1], WINDOW):
                    slopes, state = self.slopes(streams[:, begin:begin + WINDOW], starts[:, begin:begin + WINDOW], state,
                                                streams[:, begin - 1] if begin else None)
                    step += 1
                    for k, g in slopes.items():
                        g = np.clip(g / (_STREAMS * WINDOW), -1, 1)
                        mean[k] += 0.1 * (g - mean[k])
                        square[k] += 0.01 * (g * g - square[k])
                        self.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                                            / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
                again = step < least_steps
        return total

    def slopes(self, symbols: np.ndarray, starts: np.ndarray, state: np.ndarray,
               last: np.ndarray | None) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of the negative log likelihood of one window (rows: streams), and the state after it.  A
        text's first symbol is predicted from the zero state."""
        w, slopes = self.weights, {k: np.zeros_like(v) for k, v in self.weights.items()}
        trail, states = [], []
        for t in range(symbols.shape[1]):
            before, keep = state, ~starts[:, t, None]
            if last is not None:
                state, update, reset, new = self.step(last, before)
                state = state * keep
                trail.append((last, before, update, reset, new, keep))
            else:
                trail.append(None)
            states.append(state)
            last = symbols[:, t]
        _, back = self.outputs(np.concatenate(states), symbols.T.ravel(), slopes)
        back, carried = back.reshape(symbols.shape[1], len(symbols), STATE), 0
        reads, into = [], []
        for t in range(symbols.shape[1] - 1, -1, -1):
            if trail[t] is None:
                break
            read, before, update, reset, new, keep = trail[t]
            down = (back[t] + carried) * keep
            to_new = down * update * (1 - new * new)
            through = to_new @ w["new"].T
            to_gates = np.hstack([down * (new - before) * update * (1 - update), through * before * reset * (1 - reset)])
            slopes["new"] += (reset * before).T @ to_new
            slopes["gates"] += before.T @ to_gates
            reads.append(read)
            into.append(np.hstack([to_gates, to_new]))
            carried = down * (1 - update) + through * reset + to_gates @ w["gates"].T
        if reads:
            reads = np.concatenate(reads)
            order = np.argsort(reads, kind="stable")
            symbols, edges = np.unique(reads[order], return_index=True)
            slopes["into"][symbols] = np.add.reduceat(np.concatenate(into)[order], edges)
        return slopes, state


def _blocks(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= _BLOCK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def score_documents(docs: DataFrame, learn: Column | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score``
    (log10 probability by word counts, each plus one) and ``score`` (by the model).

    Counts and the network's weights come from all documents where ``learn`` holds.  Null and empty texts
    consist of their end alone.  Repeated ids give a row each.  Without training documents every word is unseen.
    """
    taught = docs if learn is None else docs.where(learn)
    counts = write_table(word_counts(taught, text_col), "words")
    vocabulary = read_vocabulary(counts)
    rows = docs.select(F.col(id_col), F.coalesce(F.lit(True) if learn is None else learn, F.lit(False)).alias("learn"),
                       F.col(text_col).alias("text"))
    # each text is split and looked up once; the network learns and scores from the symbols
    encoded = write_table(encode_documents(rows, vocabulary).withColumn("row", F.monotonically_increasing_id()), "encoded")
    model = train_model(encoded.where("learn").select("symbols"), vocabulary.total)
    scored = _with_scores(encoded.drop("rare", "learn"), model)
    rare = encoded.select("row", F.explode("rare").alias("rare")).select("row", "rare.word", "rare.times")
    known = counts.where(F.col("n") < LEAST_RATE * vocabulary.total).withColumnRenamed("word", "known")
    more = (rare.join(known, rare["word"] == known["known"]).groupBy(F.col("row").alias("of"))
            .agg(F.sum("times").alias("times"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    more_score = F.coalesce("more", F.lit(0.0))
    return (scored.join(more, scored["row"] == more["of"], "left")
            .select(id_col, "n_tokens", (F.col("n_known") + F.coalesce("times", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.total).cast("long").alias("train_tokens"),
                    (F.col("base_score") + more_score).alias("base_score"), (F.col("score") + more_score).alias("score")))


def encode_documents(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The columns before ``text``, the symbols of each text, what its words add to both scores, and the counts of
    its rare words, which are still to be looked up."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    unseen = -np.log10(vocabulary.total + vocabulary.distinct + 1)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words = shared.value
        for batch in row_slices(batches, _TEXTS_AT_ONCE):
            split = tokens(batch.column(batch.num_columns - 1))
            sizes, flat = pc.list_value_length(split).to_numpy(), split.flatten().dictionary_encode()
            words, codes = _words(flat), flat.indices.to_numpy()
            of = np.repeat(np.arange(len(sizes)), sizes)
            numbers, rare = known_words.encode(words)
            base = np.full(len(words), unseen)
            base[~rare] = known_words.base[numbers[~rare]]
            sums = [np.bincount(of, each[codes], len(sizes)) for each in (~rare, base, known_words.within[numbers])]
            found, times = np.unique((of * len(words) + codes)[rare[codes]], return_counts=True)
            lists = pa.StructArray.from_arrays([pa.array([words[i] for i in found % len(words)], pa.binary()),
                                                pa.array(times)], ["word", "times"])
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(sizes.astype(np.int64)), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:]),
                 pa.ListArray.from_arrays(_edges(sizes), pa.array(known_words.symbols[numbers].astype(np.int16)[codes])),
                 pa.ListArray.from_arrays(_edges(np.bincount(found // len(words), minlength=len(sizes))), lists)],
                [*batch.schema.names[:-1], "n_tokens", "n_known", "base_score", "score", "symbols", "rare"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[:-1])
    return rows.mapInArrow(encoded, f"{schema}, n_tokens long, n_known long, base_score double, score double, "
                                    "symbols array<short>, rare array<struct<word: binary, times: long>>")


def _edges(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))


def train_model(symbols: DataFrame, total: int, passes: int = PASSES) -> GatedModel:
    """A model that has read every text of the only column, ``total`` symbols in all, ``passes`` times.

    Each task reads a slice of its own texts, starting from the weights that the slice before left; the
    weights of all tasks are then averaged by the number of symbols read.  Small tables are read by fewer
    tasks, so that each makes enough steps.
    """
    symbols = symbols.coalesce(max(1, total // (SLICES * LEAST_STEPS * _STREAMS * WINDOW)))
    model = GatedModel()
    for turn in range(passes * SLICES):
        weights = symbols.mapInArrow(_trained(model, turn % SLICES), "place int, weight float, n long")
        mean = (weights.groupBy("place").agg((F.sum(F.col("weight") * F.col("n")) / F.sum("n")).alias("weight"))
                .toArrow().sort_by("place"))
        if mean.num_rows:
            model.fill(mean["weight"].to_numpy())
    return model


def _trained(model: GatedModel, part: int):
    """Weights after training on every text of a task whose place, divided by ``SLICES``, leaves ``part``."""
    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = islice((text for batch in batches for text in batch.column(0)), part, None, SLICES)
        n = model.train(text.values.to_numpy().astype(np.int64) for text in texts)
        if n:
            flat = np.concatenate([w.ravel() for w in model.weights.values()])
            yield pa.record_batch([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat),
                                   pa.array(np.full(len(flat), n))], ["place", "weight", "n"])

    return trained


def _with_scores(encoded: DataFrame, model: GatedModel) -> DataFrame:
    """Add the model's part to ``score``; the symbols are dropped."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    rows = encoded.select(*(c for c in encoded.columns if c not in ("score", "symbols")), "score", "symbols")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, _TEXTS_AT_ONCE):
            *own, score, symbols = batch.columns
            found = shared.value.score([text.values.to_numpy().astype(np.int32) for text in symbols])
            yield pa.record_batch([*own, pa.array(score.to_numpy() + found)], batch.schema.names[:-1])

    return rows.mapInArrow(scored, rows.drop("symbols").schema)
