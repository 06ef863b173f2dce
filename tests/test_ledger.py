"""Ledger maintenance checked against a sequential simulation and hand-built rows."""

import datetime as dt
from decimal import Decimal

import pandas as pd

from folioflow.operators import ledger as L
from folioflow.sources.tables import LEDGER_COLUMNS, SCHEMAS, read_table


def simulate(ledger: pd.DataFrame, changes: pd.DataFrame):
    """Apply requests one at a time in change_id order."""
    rows = {int(r.id): tuple(getattr(r, c) for c in LEDGER_COLUMNS) for r in ledger.itertuples()}
    next_id = max(rows) + 1
    outcomes = {}
    req = changes.drop_duplicates().sort_values("change_id")
    for r in req.itertuples():
        vals = tuple(getattr(r, c) for c in LEDGER_COLUMNS)
        bad = any(v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT for v in vals) or r.ticker == ""
        rid = None if pd.isna(r.id) else int(r.id)
        if r.op in ("I", "U") and bad:
            outcomes[r.change_id] = ("invalid", None)
            continue
        fixed = tuple(v.upper() if c == "ticker" and v is not None else v for c, v in zip(LEDGER_COLUMNS, vals))
        if r.op == "I":
            rows[next_id] = fixed
            outcomes[r.change_id] = ("applied", next_id)
            next_id += 1
        elif r.op == "U":
            if rid in rows:
                rows[rid] = fixed
                outcomes[r.change_id] = ("applied", None)
            else:
                outcomes[r.change_id] = ("not_found", None)
        else:
            if rid in rows:
                del rows[rid]
                outcomes[r.change_id] = ("applied", None)
            else:
                outcomes[r.change_id] = ("not_found", None)
    return rows, outcomes


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def test_apply_changes_matches_sequential_simulation(spark, medium):
    ledger, changes = read_table(spark, medium, "ledger"), read_table(spark, medium, "ledger_changes")
    want_rows, want_out = simulate(ledger.toPandas(), changes.toPandas())
    got = {r["id"]: tuple(_norm(r[c]) for c in LEDGER_COLUMNS) for r in L.apply_ledger_changes(ledger, changes).collect()}
    assert set(got) == set(want_rows)
    for k, v in want_rows.items():
        assert got[k] == tuple(_norm(x) for x in v), k
    out = {r["change_id"]: (r["outcome"], r["new_id"]) for r in L.ledger_change_outcomes(ledger, changes).collect()}
    assert out == want_out


def test_changes_on_inserted_and_deleted_rows(spark):
    d = dt.date(2024, 1, 2)
    ledger = spark.createDataFrame([(1, 7, d, "AAA", "Buy", Decimal("1.000"), Decimal("2.00"), Decimal("-2.00")),
                                    (2, 7, d, "BBB", "Buy", Decimal("1.000"), Decimal("2.00"), Decimal("-2.00"))],
                                   SCHEMAS["ledger"])
    ts = dt.datetime(2024, 1, 3)
    full = (7, d, "ccc", "Buy", Decimal("3.000"), Decimal("1.00"), Decimal("-3.00"))
    rows = [
        (1, 1, ts, "I", None, *full),                       # becomes id 3
        (2, 1, ts, "U", 3, 7, d, " ddd", "Sell", Decimal("-1.000"), Decimal("1.00"), Decimal("1.00")),
        (3, 1, ts, "D", 3, None, None, None, None, None, None, None),
        (4, 1, ts, "U", 3, *full),                          # row 3 is gone
        (5, 1, ts, "I", None, 7, d, "", "Buy", Decimal("1.000"), Decimal("1.00"), Decimal("-1.00")),  # blank ticker
        (6, 1, ts, "I", None, *full),                       # becomes id 4, not 3 again
        (6, 1, ts, "I", None, *full),                       # replayed request
        (7, 1, ts, "D", 99, None, None, None, None, None, None, None),
        (8, 1, ts, "U", 1, 7, d, None, "Buy", Decimal("1.000"), Decimal("1.00"), Decimal("1.00")),  # incomplete
        (9, 1, ts, "D", 2, None, None, None, None, None, None, None),
    ]
    changes = spark.createDataFrame(rows, SCHEMAS["ledger_changes"])
    final = {r["id"]: r["ticker"] for r in L.apply_ledger_changes(ledger, changes).collect()}
    assert final == {1: "AAA", 4: "CCC"}
    out = {r["change_id"]: (r["outcome"], r["new_id"]) for r in L.ledger_change_outcomes(ledger, changes).collect()}
    assert out == {1: ("applied", 3), 2: ("applied", None), 3: ("applied", None), 4: ("not_found", None),
                   5: ("invalid", None), 6: ("applied", 4), 7: ("not_found", None), 8: ("invalid", None),
                   9: ("applied", None)}


def test_search_page_and_totals(spark, medium):
    ledger = read_table(spark, medium, "ledger")
    pdf = ledger.toPandas()
    m = pdf[(pdf.acct_num == 39990592) & pdf.ticker.notna() & pdf.ticker.fillna("").str.lower().str.contains("kz")]
    m = m.sort_values(["transaction_date", "id"], ascending=False)
    want = list(m.id.iloc[50:75])
    got = L.search_transactions(ledger, 39990592, "kz", page=3, page_size=25).collect()
    assert [r["id"] for r in got] == want
    assert all(r["total"] == len(m) and r["total_pages"] == -(-len(m) // 25) for r in got)
    clamped = L.search_transactions(ledger, None, "", page=0, page_size=1000).collect()
    assert len(clamped) == 100 and clamped[0]["total"] == len(pdf)


def test_register_logins(spark):
    users = spark.createDataFrame([(5, "g1", "a@x", "A")], SCHEMAS["users"])
    t = lambda h: dt.datetime(2024, 1, 1, h)
    logins = spark.createDataFrame([
        (1, "g1", "a@x", "A", t(1)),          # known
        (2, "g2", "B@X", " B ", t(3)),
        (3, "g2", "b@x", "B", t(2)),           # earliest login of g2
        (4, "g3", "c@x", None, t(2)),
        (4, "g3", "c@x", None, t(2)),          # exact repeat
        (5, None, "n@x", "N", t(0)),            # no google id
        (6, "", "e@x", "E", t(0)),
    ], SCHEMAS["logins"])
    got = sorted(tuple(r) for r in L.register_logins(users, logins).collect())
    # g2 and g3 first log in at the same time; login id breaks the tie
    assert got == [(6, "g2", "b@x", "B"), (7, "g3", "c@x", None)]


def test_duplicates_and_sort_keys(spark, small):
    ledger = read_table(spark, small, "ledger")
    pdf = ledger.toPandas()
    groups = pdf.fillna({"ticker": "<null>"}).astype(str).groupby(LEDGER_COLUMNS)["id"].apply(list)
    want = sorted(sorted(int(i) for i in ids) for ids in groups if len(ids) >= 2)
    got = sorted(list(r["ids"]) for r in L.duplicate_trades(ledger).collect())
    assert got == want
    df = spark.createDataFrame([(1, "10"), (2, "9"), (3, "b"), (4, "A"), (5, "1e1"), (6, None), (7, ""), (8, "-1"), (9, "0.0"),
                                (10, "B"), (11, "1.0"), (12, "1")], "k int, v string")
    out = [r["k"] for r in L.sort_mixed_values(df, "v", ["k"]).collect()]
    assert out == [8, 6, 7, 9, 11, 12, 2, 1, 5, 4, 3, 10]


def test_filter_rows_by_terms(spark, small):
    ledger = read_table(spark, small, "ledger")
    pdf = ledger.toPandas()
    keep = (pdf.ticker.fillna("").str.lower().str.contains("qrb")
            | pdf.transaction_type.str.lower().str.contains("div")
            | pdf.acct_num.astype(str).str.contains("4000"))
    got = sorted(r["id"] for r in L.filter_rows_by_terms(ledger).collect())
    assert got == sorted(pdf[keep].id.tolist())
