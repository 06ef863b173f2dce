"""Stages of the corpus pipeline on rows with null and repeated ids and columns of clashing names.

All texts here are made up for the tests.
"""

import random
import tempfile

import pytest

import corpus_pipeline as corpus

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, score double, secrets string, "
           "repeats string, row string, lang_pred string, matches int")
OWN = (0.77, "own", "twice", "r1", "xx", 5)


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 8))) for _ in range(n))


@pytest.fixture
def folder(spark, scratch):
    path = tempfile.mkdtemp(dir=scratch)
    spark.createDataFrame([("b1", prose(100)), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows(*texts):
    return [(i, text, "en", "s", len(text or ""), *OWN) for i, text in texts]


def test_rows_decide_not_ids(spark, folder):
    copy, clean, leaked = prose(1), [prose(i) for i in range(2, 6)], "intro " + prose(100) + " outro"
    docs = spark.createDataFrame(rows((None, copy), (None, copy), (7, copy), (7, clean[0]), (None, clean[1]), (7, clean[2]),
                                      (7, leaked), (None, leaked + " more words of its own " + prose(9)), (8, clean[3])), COLUMNS)
    kept = corpus.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect() if r["text"] in (copy, *clean)) == sorted([copy, *clean])
    left = corpus.drop_benchmark_passages(spark, docs, folder)
    assert sorted(r["text"] for r in left.collect()) == sorted([copy] * 3 + clean)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus.STAGES], ids=[name for name, _ in corpus.STAGES])
def test_own_columns_pass_unharmed(spark, folder, stage):
    docs = spark.createDataFrame(rows((1, prose(1)), (None, prose(2)), (1, prose(3) + " token=abcdefghijklmnop"), (4, None)), COLUMNS)
    kept = stage(spark, docs, folder)
    assert kept.columns[:len(docs.columns)] == docs.columns
    found = kept.collect()
    assert len(found) >= 3 and all(tuple(r)[5:11] == OWN for r in found)
    assert all(r["n_chars"] == len(r["text"]) for r in found if r["text"])
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_run(spark, small):
    found = corpus.run(spark, small)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "repeats"]
    assert 0 < found.count() == found.select("doc_id").distinct().count()
