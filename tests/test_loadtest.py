"""Load-test statistics against brute force on the request log."""

import math

import pandas as pd

from folioflow.operators import loadtest as LT
from folioflow.sources.tables import read_table


def test_request_stats_brute_force(spark, medium):
    log = read_table(spark, medium, "request_log")
    pdf = log.toPandas().drop_duplicates()
    got = {r["run_id"]: r for r in LT.request_stats(log).collect()}
    assert set(got) == set(pdf.run_id)
    for run, g in pdf.groupby("run_id"):
        r = got[run]
        times = sorted(g.response_time)
        assert r["requests"] == len(g)
        assert r["p95_time"] == times[math.floor(0.95 * len(times))]
        assert r["failures"] == int((~g.success).sum())
        ts = pd.to_datetime(g.timestamp.str.replace("T", " ").str.replace("Z", ""), errors="coerce").dropna()
        duration = int((ts.max() - ts.min()).total_seconds()) if len(ts) else None
        assert r["duration"] == duration
        assert math.isclose(r["avg_time"], g.response_time.mean(), rel_tol=1e-9)
        assert r["low_rate"] == (duration is not None and duration > 0 and len(g) / duration < 10)


def test_quantiles_and_sketches_within_bounds(spark, medium):
    log = read_table(spark, medium, "request_log")
    pdf = log.toPandas().drop_duplicates()
    pdf["endpoint"] = pdf.url.str.replace(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "", regex=True).str.replace(
        r"[?#].*$", "", regex=True)
    got = {r["endpoint"]: r for r in LT.approx_response_quantiles(log).collect()}
    assert set(got) == set(pdf.endpoint)
    for ep, g in pdf.groupby("endpoint"):
        times = sorted(g.response_time)
        n = len(times)
        assert got[ep]["requests"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.95, "p95"), (0.99, "p99")]:
            v = got[ep][col]
            ranks = [i for i, t in enumerate(times) if t == v]
            assert ranks and min(abs(i + 1 - q * n) for i in ranks) <= 0.01 * n + 1
    ledger = read_table(spark, medium, "ledger")
    lp = ledger.toPandas()
    lp_t = lp[lp.ticker.notna() & (lp.ticker.str.strip() != "")]
    exact = lp_t.groupby("acct_num").ticker.nunique()
    for r in LT.approx_distinct_tickers(ledger).collect():
        e = exact.get(r["acct_num"], 0)
        assert abs(r["distinct_tickers"] - e) <= 0.05 * e + 1
    trades = lp[lp.transaction_type.str.strip().str.lower().isin(["buy", "sell"])]
    n = len(trades)
    counts = trades.groupby("ticker").size()
    hh = {r["ticker"]: r["trades"] for r in LT.heavy_hitter_tickers(ledger).collect()}
    assert all(t in hh for t, c in counts.items() if c > 0.01 * n)
    assert all(counts[t] >= 0.005 * n and abs(c - counts[t]) <= 0.001 * n for t, c in hh.items())


def test_failed_requests(spark, small):
    log = read_table(spark, small, "request_log")
    pdf = log.toPandas().drop_duplicates()
    want = sorted(map(tuple, pdf[~pdf.success][["run_id", "user_id", "request_number"]].values.tolist()))
    got = sorted((r["run_id"], r["user_id"], r["request_number"]) for r in LT.failed_requests(log).collect())
    assert got == want
