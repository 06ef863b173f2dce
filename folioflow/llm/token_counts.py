"""Token counts of whole texts without moving a single pre-token between tasks.

A byte-level tokenizer first cuts a text into pre-tokens and encodes each on its own, so a text's count is the
sum over its pre-tokens.  Their lengths come from two tiers: a table of the common ones, broadcast to all
workers, and for the others a cache that each worker fills by encoding what it meets.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folioflow.llm.batches import row_slices

CACHED = 1 << 19         # pre-tokens that a worker remembers at a time
LONGEST_CACHED = 64      # characters of a remembered pre-token

# How byte-level tokenizers cut texts: contractions, letters, numbers, signs (each with a blank before), white space.
_PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# Characters that every Unicode version since 2010 classes alike; the tokenizer's own tables may be older or newer.
_SETTLED = regex.compile(r"[\x00-\u0500\u2010-\u205e\u20a0-\u20b0\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]*+")
# Vocabularies write bytes as visible characters: these stand for themselves, all others follow from 256 on in order.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_AS_VISIBLE = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


class PreTokenLengths(dict):
    """Number of tokens of each pre-token; unknown ones are encoded when they are first asked for."""

    def __init__(self, tokenizer: Tokenizer, common: dict[str, int]) -> None:
        super().__init__(common)
        self.common, self.model = common, tokenizer.model

    def __missing__(self, pre_token: str) -> int:
        n = len(self.model.tokenize(pre_token.encode().decode("latin-1").translate(_AS_VISIBLE)))
        if len(pre_token) <= LONGEST_CACHED:
            if len(self) >= CACHED:
                self.clear()
                self.update(self.common)
            self[pre_token] = n
        return n


class TokenCounter:
    """Counts the tokens of texts exactly as the tokenizer library does, without begin and end tokens."""

    def __init__(self, spec: str, common: dict[str, int]) -> None:
        self.whole = Tokenizer.from_str(spec)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.lengths = PreTokenLengths(self.whole, common) if _is_byte_level(spec) else None
        added = [token.content for token in self.whole.get_added_tokens_decoder().values()]
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None

    def count(self, text: str) -> int:
        # texts that quote a special token, or with characters that may be cut otherwise, are encoded whole
        if self.lengths is None or not _SETTLED.fullmatch(text) or self.added and self.added.search(text):
            return len(self.whole.encode(text, add_special_tokens=False))
        return sum(map(self.lengths.__getitem__, _PRE_TOKEN.findall(text)))


def _is_byte_level(spec: str) -> bool:
    parts = json.loads(spec)
    cut = parts["pre_tokenizer"] or {}
    return parts["normalizer"] is None and _BYTE_LEVEL == {k: cut.get(k) for k in _BYTE_LEVEL}


def common_lengths(spec: str) -> dict[str, int]:
    """Lengths of the pre-tokens that have an entry of their own in the vocabulary.

    Byte pairs were merged in order of frequency, so these are the common ones; there are never more than the
    vocabulary has entries, whatever the texts hold.
    """
    if not _is_byte_level(spec):
        return {}
    tokenizer = Tokenizer.from_str(spec)
    entries = (tokenizer.decode([number]) for number in tokenizer.get_vocab(with_added_tokens=False).values())
    whole = {text for text in entries if "�" not in text and _SETTLED.fullmatch(text) and _PRE_TOKEN.fullmatch(text)}
    lengths = PreTokenLengths(tokenizer, {})
    return {text: lengths[text] for text in sorted(whole)}


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8) and ``n_tokens``; null and empty texts have 0 of both.

    ``tokenizer_file`` is a tokenizer in JSON, read by Spark's driver alone.  Strings of special tokens inside a
    text count as the library counts them by default.  Repeated ids give a row each; other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((spec, tuple(common_lengths(spec).items())))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(*shared.value)
        for batch in row_slices(batches):
            found = [counter.count(text.as_py() or "") for text in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                                  [id_col, "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")
    rows = docs.select(F.col(id_col), size, F.col(text_col).alias("text"))
    return rows.mapInArrow(counted, rows.drop("text").withColumn("n_tokens", F.lit(0).cast("long")).schema)


@lru_cache(maxsize=1)
def _worker_counter(spec: str, common: tuple[tuple[str, int], ...]) -> TokenCounter:
    """The counter of this worker process, which keeps its cache from task to task."""
    return TokenCounter(spec, dict(common))
