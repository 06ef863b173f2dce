"""Uploaded lines that repeat recorded ones, against a version that sorts all pairs."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from folioflow.operators.matching import repeated_lines
from folioflow.plans import jobs
from folioflow.plans.storage import finished_runs, keyed_path
from folioflow.sources.tables import read_table

LINE = ("upload_id long, line_no int, acct_num long, transaction_date date, ticker string, transaction_type string, "
        "shares decimal(18,3), amount decimal(18,2)")
ROW = LINE.replace("upload_id long, line_no int", "id long")


def plain(lines, ledger):
    text = lambda s: (s or "").strip(" ").upper()
    out = {}
    for upload in sorted({r[0] for r in lines}):
        own = [r for r in lines if r[0] == upload]
        recorded = [((0, r[0], 0), r[1:]) for r in ledger] + [((1, r[0], r[1]), r[2:]) for r in lines if r[0] < upload]
        pairs = []
        for line in own:
            for key, row in recorded:
                (a, d, t, k, s, m), (a2, d2, t2, k2, s2, m2) = line[2:], row
                if None in (a, d, s, m, a2, d2, s2, m2) or not text(t) or not text(k):
                    continue
                if (a, text(t), text(k), s) != (a2, text(t2), text(k2), s2):
                    continue
                apart = abs(abs(m) - abs(m2)) if s else abs(m - m2)
                if abs((d - d2).days) <= 3 and apart <= Decimal("0.05"):
                    pairs.append((abs((d - d2).days), apart, line[1], key))
        taken = set()
        for days, apart, number, key in sorted(pairs):
            if number not in taken and key not in taken:
                taken |= {number, key}
                ids = (key[1], None, None) if key[0] == 0 else (None, key[1], key[2])
                out[upload, number] = (True, *ids, days, apart)
    return {r[:2]: out.get(r[:2], (False, *[None] * 5)) for r in lines}


def test_no_row_is_matched_twice(spark):
    draw = random.Random(1)

    def entry():
        shares = Decimal(draw.choice(["0", "1", "1", "2.5"]))
        return (draw.choice([1, 1, 1, 2, None]), draw.choice([None] + 30 * [dt.date(2024, 1, draw.randrange(1, 16))]),
                draw.choice(["AB", "ab ", " Ab", "C", "", None]), draw.choice(["Buy", "buy ", "Sell"]),
                draw.choice([shares] * 20 + [None]), Decimal(draw.choice([1, -1]) * (1000 + draw.randrange(12))) / 100)

    lines = [(u, i, *entry()) for u in range(1, 6) for i in range(1, 90)]
    ledger = [(i, *entry()) for i in range(160)]
    got = repeated_lines(spark.createDataFrame(lines, LINE), spark.createDataFrame(ledger, ROW))
    want = plain(lines, ledger)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == want
    assert sum(w[0] for w in want.values()) > 50


def test_only_new_lines_are_appended_and_only_once(spark, small, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    upload = read_table(spark, small, "ledger_upload")
    read_table(spark, small, "ledger").write.parquet(f"{folder}/ledger.parquet")
    upload.write.parquet(f"{folder}/ledger_upload.parquet")
    accepted = {(r["upload_id"], r["line_no"]) for r in jobs.ingest_ledger_upload(spark, small).collect()}
    first = jobs.append_unrecorded_uploads(spark, folder).collect()
    assert sorted((r["upload_id"], r["line_no"]) for r in first) == sorted(accepted)
    # the same files arrive again under new ids
    upload.withColumn("upload_id", F.col("upload_id") + 1000).write.mode("append").parquet(f"{folder}/ledger_upload.parquet")
    second = jobs.append_unrecorded_uploads(spark, folder).collect()
    assert sorted(second) == sorted(jobs.append_unrecorded_uploads(spark, folder).collect())
    assert len(second) == 2 * len(first) and {tuple(r) for r in first} <= {tuple(r) for r in second}
    again = [r for r in second if r["upload_id"] > 1000]
    assert all(r["repeated"] and r["days_apart"] == 0 and r["amount_difference"] == 0 for r in again)
    appended = spark.read.parquet(*(f"{run}/appended" for run in finished_runs(
        spark, keyed_path(spark, "unrecorded_uploads", folder), "uploads")))
    assert appended.count() == appended.select("new_id").distinct().count() == sum(not r["repeated"] for r in first)
