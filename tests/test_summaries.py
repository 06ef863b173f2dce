"""Roll-ups checked against pandas computations on their own inputs."""

import glob
import math
import os

import pandas as pd

from folioflow.functions.rates import solve_rate
from folioflow.operators import attribution as A
from folioflow.operators import contribution as C
from folioflow.operators import performance as Q
from folioflow.sources.tables import read_table


def _best(g, col, largest=True):
    g = g[g[col].notna()]
    target = g[col].max() if largest else g[col].min()
    return sorted(g[g[col] == target].ticker)[0]


def test_contribution_rollups(spark, small):
    ledger, prices, sm = (read_table(spark, small, t) for t in ("ledger", "prices", "sector_map"))
    rc = C.return_contribution(ledger, prices).persist()
    pdf = rc.toPandas()
    summ = {r["acct_num"]: r for r in C.contribution_summary(rc).collect()}
    for acct, g in pdf.groupby("acct_num"):
        r = summ[acct]
        assert r["holdings"] == len(g)
        assert math.isclose(r["total_bps"], g.contribution_bps.sum(), rel_tol=1e-9, abs_tol=1e-9)
        assert r["top_ticker"] == _best(g, "contribution_bps") and r["worst_ticker"] == _best(g, "contribution_bps", False)
    share = C.positive_contribution_share(rc).toPandas()
    for acct, g in share.groupby("acct_num"):
        assert math.isclose(g.share_pct.sum(), 100.0, rel_tol=1e-9)
    assert set(zip(share.acct_num, share.ticker)) == set(
        zip(pdf[pdf.contribution_bps > 0].acct_num, pdf[pdf.contribution_bps > 0].ticker))
    sectors = sm.toPandas().drop_duplicates("ticker").set_index("ticker").sector
    pdf["sector"] = pdf.ticker.map(sectors).fillna("Other")
    by = {(r["acct_num"], r["sector"]): r for r in C.contribution_by_sector(rc, sm).collect()}
    for (acct, sec), g in pdf.groupby(["acct_num", "sector"]):
        r = by[(acct, sec)]
        assert r["tickers"] == len(g) and r["best_ticker"] == _best(g, "contribution_bps")
        assert math.isclose(r["weight"], g.weight.sum(), rel_tol=1e-9)
    rc.unpersist()


def test_holding_breakdowns(spark, small):
    ledger, prices, sm = (read_table(spark, small, t) for t in ("ledger", "prices", "sector_map"))
    cur = Q.current_positions(ledger, prices).persist()
    pdf = cur.toPandas()
    pdf["mv"] = pdf.market_value.astype(float)
    top = A.top_holdings(cur).toPandas()
    for acct, g in pdf.groupby("acct_num"):
        g = g.sort_values(["mv", "ticker"], ascending=[False, True]).head(10)
        t = top[top.acct_num == acct].sort_values("rank")
        assert t.ticker.tolist() == g.ticker.tolist() and t["rank"].tolist() == list(range(1, len(g) + 1))
        total = pdf[pdf.acct_num == acct].mv.sum()
        for got, mv in zip(t.weight_pct, g.mv):
            assert (got is None or pd.isna(got)) if total == 0 else math.isclose(got, mv / total * 100, rel_tol=1e-9)
    sectors = sm.toPandas().drop_duplicates("ticker").set_index("ticker").sector
    pdf["sector"] = pdf.ticker.map(sectors).fillna("Other")
    comp = {(r["acct_num"], r["sector"]): r for r in A.sector_composition(cur, sm).collect()}
    assert set(comp) == set(zip(pdf.acct_num, pdf.sector))
    for (acct, sec), g in pdf.groupby(["acct_num", "sector"]):
        assert comp[(acct, sec)]["positions"] == len(g)
        assert math.isclose(float(comp[(acct, sec)]["market_value"]), g.mv.sum(), abs_tol=1e-6)
    cur.unpersist()


def test_attribution_summaries(spark, small):
    ledger, prices, sm, sw = (read_table(spark, small, t) for t in ("ledger", "prices", "sector_map", "sector_weights"))
    sec = A.security_attribution(ledger, prices).persist()
    pdf = sec.toPandas()
    got = {r["acct_num"]: r for r in A.attribution_summary(sec).collect()}
    for acct, g in pdf.groupby("acct_num"):
        r = got[acct]
        assert r["securities"] == len(g) and r["positive_count"] == int((g.contribution > 0).sum())
        assert math.isclose(r["total"], g.contribution.sum(), rel_tol=1e-9, abs_tol=1e-9)
        assert r["top_ticker"] == _best(g, "contribution") and r["bottom_ticker"] == _best(g, "contribution", False)
        assert str(r["start_date"]) == "2024-01-01" and r["benchmark"] == "SPY"
    sa = A.sector_attribution(ledger, prices, sm, sw).persist()
    spdf = sa.toPandas()
    eff = {r["acct_num"]: r for r in A.effect_summary(sa).collect()}
    for acct, g in spdf.groupby("acct_num"):
        r = eff[acct]
        assert math.isclose(r["total_active"], g.total_bps.sum(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["allocation_hit_rate"], (g.allocation_bps > 0).mean() * 100, rel_tol=1e-9)
        g = g.assign(a=g.total_bps.abs())
        top = sorted(g[g.a == g.a.max()].sector)[0]
        assert r["top_sector"] == top
        a = r["total_active"]
        want = ("Strong outperformance" if a > 50 else "Modest outperformance" if a > 0 else
                "Slight underperformance" if a > -50 else "Significant underperformance")
        assert r["outcome"] == want
        assert r["primary_driver"] == ("Allocation" if abs(r["total_allocation"]) > abs(r["total_selection"])
                                       else "Selection")
    sec.unpersist()
    sa.unpersist()


def test_account_money_weighted_return(spark, small):
    ledger, prices = read_table(spark, small, "ledger"), read_table(spark, small, "prices")
    perf = Q.daily_performance(ledger, prices, "2024-01-01", "2024-12-31").persist()
    pdf = perf.toPandas().sort_values(["acct_num", "date"])
    got = {r["acct_num"]: r for r in C.account_money_weighted_return(perf).collect()}
    for acct, g in pdf.groupby("acct_num"):
        if len(g) < 2:
            assert acct not in got
            continue
        d0 = g.date.iloc[0]
        t = [(d - d0).days / 365 for d in g.date]
        flows = [-float(g.total_value.iloc[0])] + [-float(x) for x in g.external_cf.iloc[1:]]
        flows[-1] += float(g.total_value.iloc[-1])
        want = solve_rate(t, flows, -0.99, 10)
        r = got[acct]["rate"]
        assert (r is None and want is None) or abs(r - want) < 1e-9
    perf.unpersist()
