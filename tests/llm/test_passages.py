"""Collocations, periodic runs and token counts against plain versions.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from folioflow.llm import phrases, queries, token_counts, word_runs

DOCS = "doc_id long, text string, lang string, n long, phrase string, words string, runs string"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, 7, "own", "own", "own") for i, text, lang in rows], DOCS)


def plain_collocations(rows, least, most):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = []
    frequent = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    for (lang, *words), a in frequent.items():
        longer = [n for (of, *other), n in frequent.items() if of == lang and len(other) > len(words)
                  and any(other[i:i + len(words)] == words for i in range(len(other)))]
        if any(100 * n >= 80 * a for n in longer):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= most:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return ranked


@pytest.mark.parametrize("words_at_once", [phrases._WORDS_AT_ONCE, 50])
def test_collocations(spark, monkeypatch, words_at_once):
    monkeypatch.setattr(phrases, "_WORDS_AT_ONCE", words_at_once)
    draw = random.Random(3)
    words = ["New", "new", "york", "city", "hall", "É", "é", "a", "b", "\x1f", "．"]
    rows = [(i, draw.choice(["", " "]) + "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", ",", "\n"])
                                                for _ in range(draw.randrange(60))), draw.choice(["en", "de", None]))
            for i in range(150)] + [(1, "new york city hall", "en")] * 20 + [(2, None, "en"), (3, " . ", "fr"), (4, "", None)]
    got = phrases.collocations(documents(spark, rows), least=6, most=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 6, 40)
    assert phrases.collocations(documents(spark, rows).limit(0)).count() == 0


def test_collocations_survive_a_full_filter(spark, monkeypatch):
    """A filter too small for its phrases lets all pass, which changes no result."""
    monkeypatch.setattr(phrases, "_FILTER_BITS", 64)
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choice("abcdefghij") for _ in range(40)), "en") for i in range(100)]
    assert sorted(map(tuple, phrases.collocations(documents(spark, rows), least=6).collect())) == plain_collocations(rows, 6, 2000)


def plain_runs(words):
    runs = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            run = words[start:start + length]
            if length >= max(12, 2 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                runs.append((start, length, q))
            i += 1
    return sorted(runs)


def test_periodic_runs(spark):
    draw = random.Random(5)
    texts = [None, "", " \n", "a " * 11, "a " * 12, "a b " * 7 + "a a a b a a a b", " ".join("abcdefgh" * 40)]
    for _ in range(150):
        words = [str(draw.randrange(draw.choice([1, 2, 3, 40]))) for _ in range(draw.randrange(120))]
        begin = draw.randrange(len(words) + 1)
        period = draw.randrange(1, 20)
        texts.append(draw.choice([" ", "\x0b\n"]).join(words[:begin] + words[begin:begin + period] * draw.randrange(1, 8)))
    rows = [(i, text, None) for i, text in enumerate(texts)]
    docs = documents(spark, rows)
    for row, report in zip(sorted(word_runs.collapse_runs(docs).collect()), sorted(queries.repeated_passages(docs).collect())):
        words = (texts[row["doc_id"]] or "").split()
        runs = plain_runs(words)
        assert [tuple(run) for run in row["runs"]] == runs
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert (row["n_words"], row["collapsed"]) == (len(words), left)
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        digests = ["".join(f"{s},{n},{q}\n" for s, n, q in runs), left]
        assert tuple(report) == (row["doc_id"], len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                                 *(hashlib.sha256(text.encode()).hexdigest() for text in digests))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts(spark, monkeypatch, name):
    monkeypatch.setattr(token_counts, "CACHED", 50_000)  # soon full
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [None, "", " ", "It's 'S ''s we'll", "  \n\n x  ", "a<|endoftext|> b", "ՙ֋꟎", "\U0001f600 ok", "\x00\x1c\x85 \xa0x",
             "y" * 5000, "١٢ abc", " a　b", *(f"déjà {i} vu{i * i}x" for i in range(2000))]
    got = {r["doc_id"]: r for r in token_counts.token_counts(
        documents(spark, [(i, t, None) for i, t in enumerate(texts)]), file).collect()}
    library = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False)
        assert (got[i]["n_bytes"], got[i]["n_tokens"]) == (len((text or "").encode()), len(want.ids)), repr(text)
