"""Each operator against a plain version or an exact round trip, on small rows that include odd ones.

All texts, keys and labels here are made up for the tests.
"""

import base64
import gzip
import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash

from folioflow.llm import (decontamination, language_id, mixing, queries, recurrent_lm, secret_scan, simhash,
                           site_quality, toxicity, vector_dedup, warc)
from folioflow.llm.graph import connected_components
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, score string"
WORDS = {"en": "the of and thing other with water house".split(), "de": "der die und schön nicht wasser über haus".split()}


def documents(spark, rows):
    return spark.createDataFrame([(i, text, *more, *[None] * (3 - len(more))) for i, text, *more in rows], DOCS)


def prose(lang, n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n))


def components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_connected_components(spark):
    draw = random.Random(1)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame([*links, (5, 5), (None, 3)], "a long, b long")).collect()}
    want = components({n for link in links for n in link}, links)
    assert all(got.get(n, n) == c for n, c in want.items())


def test_simhash_groups(spark):
    texts = [(1, None), (2, ""), (3, " \t"), (4, "One two"), (5, "one  TWO")] + [(10 + i, prose("en", 60, i % 4) + " x" * (i // 4))
                                                                             for i in range(24)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}

    def plain(text):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(text) for i, text in texts}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == prints
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r["component_id"] for i, r in got.items()} == components(prints, links)


@pytest.mark.parametrize("most", [1, 2])
def test_similar_fingerprints_lose_no_link(spark, most):
    draw = random.Random(most)
    centres = [draw.getrandbits(63) for _ in range(12)]
    values = sorted({c ^ sum(1 << draw.randrange(63) for _ in range(draw.randrange(4))) for c in centres for _ in range(15)})
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    got = connected_components(simhash.similar_fingerprints(nodes, most)).collect()
    links = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= most]
    want = components(range(len(values)), links)
    found = {r[0]: r[1] for r in got}
    assert {n: found.get(n, n) for n in want} == want


def test_mix_meets_targets(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randrange(1, 30), None, draw.choice(["a", "b", "b", "b", "c", None])) for i in range(900)]
    rows += [(1000, None, None, "empty"), (1001, "", None, "empty")]
    got = mixing.mix_sources(documents(spark, rows)).collect()
    source = {r[0]: r[3] for r in rows}
    total = sum(r["size"] for r in got)
    assert len(got) == len(rows) and abs(sum({source[r["doc_id"]]: r["target"] for r in got}.values()) - total) < 1e-6 * total
    for name in set(source.values()):
        own = [r for r in got if source[r["doc_id"]] == name]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert own[0]["target"] <= 3 * own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 30
        assert all(r["taken"] in [k * r["size"] for k in range(4)] for r in own)


def test_secrets_through_nested_layers():
    key = "0123456789abcdef0123"
    once = base64.b64encode(f"token = {key}".encode()).decode()
    packed = base64.b64encode(gzip.compress(once.encode())).decode()
    assert [(s.kind, s.start, s.end) for s in secret_scan.find_secrets(f"é {key}")] == [(2, 2, 22)]
    for text in (once, packed, "pass%77ord%3D" + key, "\\u0070assword=" + key, base64.b64encode(once.encode()).decode()):
        spans = secret_scan.find_secrets("é " + text + " end")
        assert any(s.kind == 0 and 2 <= s.start and s.end <= 2 + len(text) and s.layer for s in spans), text
    assert secret_scan.find_secrets("") == [] == secret_scan.find_secrets("token=password= AKIA1234 " + "%25" * 3)


def encoded_secret_found(data):
    text = base64.b64encode(data).decode()
    return any(s.kind == 0 and s.layer for s in secret_scan.find_secrets(text))


def test_encoded_text_may_start_like_compressed_data():
    assert encoded_secret_found(b"x-api-key: token=abcdefghijklmnop")  # made up for the test


def test_encoded_layers_open_fully():
    secret = b"token=abcdefghijklmnop"  # made up for the test, as are the odd bytes around it
    assert encoded_secret_found(gzip.compress(gzip.compress(secret)))
    assert encoded_secret_found(gzip.compress(b"first ") + gzip.compress(secret))
    for odd in ("\u00a0".encode(), "\ufeff".encode(), b"\f", b"\0", b"\xff"):
        assert encoded_secret_found(odd + secret) and encoded_secret_found(gzip.compress(odd + secret))


def test_escapes_are_opened_once_whatever_their_order():
    # made up for the test: each level could be opened before or after any of the other kind
    text = "%" + "25" * 40 + "41 \\u005c" + "u005c" * 40 + "u0041 pass%2577ord=abcdefghijkl"
    begin = time.monotonic()
    assert any(s.kind == 0 for s in secret_scan.find_secrets(text))
    assert time.monotonic() - begin < 20


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_large_contents_are_read_in_pieces(monkeypatch, levels):
    monkeypatch.setattr(secret_scan, "LARGEST_LAYER", 1 << 12)
    monkeypatch.setattr(secret_scan, "_PIECE", 1 << 13)
    noise = bytes(random.Random(6).choices(b"abc ", k=(1 << 13) - 10))
    data = noise + b"token=abcdefghijklmnop " + noise  # made up for the test: the secret crosses two pieces
    for _ in range(levels):
        data = gzip.compress(data[:9000]) + gzip.compress(data[9000:])
    text = "see " + base64.b64encode(data).decode() + " end"
    assert [(s.start, s.end) for s in secret_scan.find_secrets(text) if s.kind == 0] == [(4, len(text) - 4)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_wrapped_base64_is_one_token(ending):
    # made up for the test: the secret crosses the end of the first line
    secret = b"token=abcdefghijklmno"
    plain = b"." * 44 + b" " + secret + b" " + bytes(range(33, 90))
    for data in (plain, gzip.compress(bytes(random.Random(3).choices(range(256), k=90)) + plain)):
        text = "see\n" + base64.encodebytes(data).decode().replace("\n", ending) + "Regards"
        found = [s for s in secret_scan.find_secrets(text) if s.kind == 0]
        assert any("\n" in text[s.start:s.end] for s in found)
        if data is plain:
            whole = max(found, key=lambda s: s.end - s.start)
            shown = text[whole.start:whole.end].replace(ending, "")
            assert base64.b64decode(shown) == secret


def test_redaction_keeps_other_rows(spark):
    rows = [(1, "a token=abcdefghijklmnop b"), (2, None), (3, "clean text")]
    got = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(documents(spark, rows)).collect()}
    assert got == {1: "a [secret] b", 2: None, 3: "clean text"}


@pytest.mark.parametrize("slice_words", [1_000_000, 20])
def test_benchmark_matches(spark, slice_words):
    draw = random.Random(4)
    items = [(i, " ".join(draw.choices("abcd", k=n))) for i, n in enumerate([3, 12, 15, 0, 25])] + [(9, None)]
    rows = [(i, " ".join(draw.choices("abcdx", k=40))) for i in range(30)] + [(90, items[4][1].upper()), (91, None), (92, "")]
    rows += [(93, "x " + items[1][1] + ", " + items[2][1])]
    got = decontamination.benchmark_matches(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"),
                                            slice_words=slice_words).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (dict(rows)[r["doc_id"]] or "").lower().replace(",", "").split()
        hit, found = set(), set()
        for item, text in items:
            own = (text or "").split()
            size = min(10, len(own))
            for j in range(len(own) - size + 1 if own else 0):
                for i in range(len(words) - size + 1):
                    if words[i:i + size] == own[j:j + size]:
                        hit |= {*range(i, i + size)}
                        found.add(str(item))
        assert (r["n_words"], r["n_hit"], set(r["items"]), len(r["items"])) == (len(words), len(hit), found, len(found))
        inside = set()
        for m in r["matches"]:
            own, a, b = dict(items)[int(m["item_id"])].split(), m["start"], m["item_start"]
            assert words[a:a + m["length"]] == own[b:b + m["length"]]
            inside |= {*range(a, a + m["length"])}
        assert inside == hit


def test_longest_matches_from_left_to_right(spark):
    shared = [f"s{i}" for i in range(30)]
    items = [("a", " ".join(shared[:12])), ("b", " ".join(["own", *shared])), ("c", " ".join(shared[20:] + ["more", "words"]))]
    text = " ".join(["x", *shared, "more", "words", "y"])
    found = decontamination.benchmark_matches(documents(spark, [(1, text)]), spark.createDataFrame(items, "item_id string, text string"))
    row = found.first()
    assert [tuple(m) for m in row["matches"]] == [(1, 30, "b", 1), (22, 11, "c", 1)]
    assert (row["n_hit"], row["items"]) == (32, ["a", "b", "c"])


def test_items_that_share_a_passage_all_count(spark, tmp_path):
    shared = " ".join(f"s{i}" for i in range(12))
    items = [("b", shared), ("a", f"own {shared}"), ("c", shared), ("d", "other words")]
    documents(spark, [(1, f"x {shared} y"), (2, "nothing")]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in queries.contaminated_documents(spark, str(tmp_path)).collect()}
    assert (got[1]["n_hit"], got[1]["n_items"], got[1]["items_sha256"]) == (12, 3, hashlib.sha256(b"a,b,c").hexdigest())
    assert (got[2]["n_items"], got[2]["items_sha256"]) == (0, hashlib.sha256(b"").hexdigest())


def test_repeated_items_cost_little_more_than_one():
    items = decontamination._Items([(str(i), [b"yes"]) for i in range(5000)] + [("long", [b"yes"] * 3000)], 10)
    text = items.numbered([b"yes"] * 20000)
    at, _, _ = decontamination._occurrences(np.array([*text, 0], np.int64), items)
    assert len(at) == 20000 + 19991
    held, matches = decontamination._search([text, text[:0], text[:4]], items)
    assert [len(h) for h in held] == [5001, 0, 5000]
    assert [len(m) for m in matches] == [7, 0, 4] and matches[0][0]["length"] == 3000


def test_languages(spark):
    rows = [(i, prose(lang, 30, i), lang if i < 40 else None) for i in range(60) for lang in [("en", "de")[i % 2]]]
    got = language_id.predict_language(documents(spark, [*rows, (90, None), (91, "123 !"), (92, "")])).collect()
    assert [r["lang_pred"] for r in sorted(got)] == [("en", "de")[i % 2] for i in range(60)] + ["und"] * 3
    assert language_id.predict_language(documents(spark, [(1, "text")])).first()["lang_pred"] == "und"


def test_filters_hold_every_ngram(spark):
    rows = [(i, prose(lang, 9, i) + chr(0x4E00 + i), lang) for i in range(20) for lang in [("en", "de", "fr")[i % 2]]]
    rows += [(30, "Ωmega été", "fr"), (31, None, "fr"), (32, "lost", None), (33, "", "it")]
    languages, cells = language_id.sliced_filters(language_id.language_ngrams(documents(spark, rows)))
    assert languages == ["de", "en", "fr"]
    counts = {lang: Counter(g for _, text, of in rows if of == lang and text for g in language_id.ngrams(text).tolist())
              for lang in languages}
    for i, lang in enumerate(languages):
        rate = {other: {g: n / c.total() for g, n in c.items()} for other, c in counts.items()}
        grams = np.array(list(counts[lang]), np.uint64)
        masks = np.unpackbits(language_id._masks(grams, cells), axis=1)
        usual = [rate[lang][g] >= 0.1 * max(r.get(g, 0) for r in rate.values()) for g in grams.tolist()]
        assert masks[:, 2 * i].all() and masks[usual, 2 * i + 1].all()
        strangers = np.random.RandomState(1).randint(1, 1 << 62, 1000).astype(np.uint64)
        assert np.unpackbits(language_id._masks(strangers, cells), axis=1).mean() < 0.01


def test_languages_with_thousands_of_letters(spark):
    draw = random.Random(5)
    letters = {"one": range(0x4E00, 0x4E00 + 6000), "two": range(0x4E00 + 3000, 0x4E00 + 9000)}  # half of them shared

    def text(lang, n):
        return "".join(map(chr, draw.choices(letters[lang], k=n)))

    rows = [(i, text(lang, 2000), lang) for i in range(40) for lang in [("one", "two")[i % 2]]]
    rows += [(100 + i, text(("one", "two")[i % 2], 12), None) for i in range(400)]
    got = language_id.predict_language(documents(spark, rows)).where("doc_id >= 100").collect()
    assert np.mean([r["lang_pred"] == ("one", "two")[r["doc_id"] % 2] for r in got]) > 0.98


def test_toxic_spans(spark):
    insult = ["grubbler", "grubblest", "grubbling"]
    rows = [(i, f"Ü {prose('en', 20, i)} {insult[i % 3] if i % 2 else ''} {prose('de', 9, i)}") for i in range(160)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, toxic int")
    docs = documents(spark, [*rows, (900, None), (901, "")])
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    for i, text in rows:
        assert (got[i]["score"] >= 0.5) == bool(i % 2)
        assert [text[s["start"]:s["end"]] for s in got[i]["spans"]] == ([insult[i % 3]] if i % 2 else [])
    assert got[900]["score"] == got[901]["score"] < 0.5
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, none).agg(F.max("score")).first()[0] < 0.5


def test_archives_round_trip(spark, scratch):
    long = "<p>WARC/1.1\r\n" + "ü" * 30_000
    rows = [(1, "u", long), (2, None, None), (3, "u v", ""), (4, "w", long), (4, "w", long), (5, "x", "WARC/1.1"), (6, "y", "\r\n\r\n0")]
    path = f"{scratch}/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, segment_bytes=5_000)
    got = sorted(warc.read_archives(spark, path).collect(), key=lambda r: r["record_id"])
    assert [r["record_id"] for r in got] == ["1", "2", "3", "4", "4", "5", "6"] and all(r["complete"] for r in got)
    assert [r["refers_to"] for r in got] == [None, None, "2", "1", "1", None, None]
    for r, (_, _, html) in zip(got, rows):
        data = (html or "").encode()
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r["payload"] == (data if r["record_type"] == "response" else None)


@pytest.mark.parametrize("block", [4, vector_dedup.BLOCK])
def test_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    draw = np.random.RandomState(5)
    centres = draw.standard_normal((12, 20))
    vectors = [(c + 0.08 * draw.standard_normal(20)).tolist() for c in centres for _ in range(10)]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20, vectors[0], [1.0, 2.0]]
    rows = list(enumerate([*vectors, *odd]))
    got = {r["vec_id"]: r for r in
           vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    usable = [i for i, v in rows if v and len(v) == 20 and v[0] is not None and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(rows[i][1]) / np.linalg.norm(rows[i][1]) for i in usable}
    links = [(a, b) for a in usable for b in usable if a != b and unit[a] @ unit[b] >= 0.95]
    assert sum(r["n_links"] for r in got.values()) >= 0.98 * len(links)
    assert all(got[i]["n_links"] <= sum(a == i for a, _ in links) for i, _ in rows)
    assert {i: r["component_id"] for i, r in got.items()} == components(range(len(rows)), links)


def test_links_join_groups_piece_by_piece():
    draw = np.random.RandomState(7)
    root, links = np.arange(300), draw.randint(0, 300, (250, 2))
    for piece in np.split(links, [0, 40, 41, 200]):
        root = vector_dedup._joined(root, *piece.T)
    assert dict(enumerate(root.tolist())) == components(range(300), links.tolist())


def test_vectors_of_other_lengths_hide_no_link(spark):
    draw = np.random.RandomState(6)
    short, long = draw.standard_normal((3000, 33)), draw.standard_normal((3000, 64))
    unit = [v / np.linalg.norm(v, axis=1, keepdims=True) for v in (short, long)]
    first, other = (vector_dedup.buckets(v, 1, vector_dedup.HASHES)[:, 0] for v in unit)
    near = np.flatnonzero(np.isin(first.min(1), other + 1))  # neighbouring buckets of lengths 31 apart
    assert len(near)
    i = near[0]
    j = np.flatnonzero((other + 1 == first[i].min()).any(1))[0]
    rows = [(0, short[i].tolist()), (1, (short[i] * (1 + 1e-9 * np.arange(33))).tolist()), (2, long[j].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_duplicate_vectors(vectors).collect()}
    assert got == {0: 1, 1: 1, 2: 0}


def test_site_quality(spark):
    rows = [(i, prose("en", 30, i) if i % 3 else "### | " * 20, "p", "good" if i % 3 else "bad") for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)], "doc_id long, quality int")
    docs = documents(spark, [*rows, (900, None), (901, "", None, "new")])
    model = site_quality.fit_text_quality(docs, labels)
    got = {r["doc_id"]: r for r in site_quality.site_quality(docs, model, F.col("source"), F.col("lang")).collect()}
    assert len(got) == 152 and all((got[i]["score"] >= 0.5) == (i % 3 > 0) for i in range(150))
    assert got[1]["host_share"] > got[901]["host_share"] > got[0]["host_share"]


def test_document_likelihoods(spark):
    rows = [(i, prose(("en", "de")[i % 2], 25, i)) for i in range(200)] + [(900, None), (901, "unseen words"), (901, "the")]
    docs = documents(spark, rows)
    got = recurrent_lm.score_documents(docs, learn=F.col("doc_id") < 150).collect()
    counts = {}
    for i, text in rows[:150]:
        for w in [*text.lower().split(), ""]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    want = sorted((i, sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in [*(t or "").lower().split(), ""]))
                  for i, t in rows)
    assert np.allclose([w[1] for w in want], [s for _, s in sorted((r["doc_id"], r["base_score"]) for r in got)])
    assert all(r["train_tokens"] == total for r in got)
    assert sum(r["score"] for r in got if 150 <= r["doc_id"] < 900) > sum(r["base_score"] for r in got if 150 <= r["doc_id"] < 900)


def test_every_document_teaches_the_network(spark):
    ids = [r["id"] for r in spark.range(2300).orderBy(F.xxhash64("id"), "id").collect()]
    rows = [(i, "one two three" if at < 2000 else "left right " * 10) for at, i in enumerate(ids)]
    docs = documents(spark, [*rows, (5000, "left right " * 10)])
    got = recurrent_lm.score_documents(docs, learn=F.col("doc_id") < 5000).where("doc_id = 5000").first()
    assert got["score"] > 0.5 * got["base_score"]


def test_recurrent_slopes_and_windows():
    model, draw = recurrent_lm.GatedModel(), np.random.RandomState(2)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    symbols = draw.randint(0, 1055, (3, 5))
    starts, zero = np.zeros((3, 5), bool), np.zeros((3, recurrent_lm.STATE))
    starts[:, 0] = starts[1, 3] = True
    slopes, _ = model.slopes(symbols, starts, zero, None)

    def loss():
        texts = [symbols[0], symbols[1, :3], symbols[1, 3:], symbols[2]]
        return -model.score(texts).sum() * np.log(10)

    for name, place in (("gates", (2, 3)), ("new", (1, 4)), ("into", (symbols[0, 1], 5)), ("classes", (0, 7))):
        weight, before = model.weights[name], model.weights[name][place]
        weight[place] = before + 1e-3
        up = loss()
        weight[place] = before - 1e-3
        assert abs((up - loss()) / 2e-3 - slopes[name][place]) < 1e-3 + 0.02 * abs(slopes[name][place])
        weight[place] = before
