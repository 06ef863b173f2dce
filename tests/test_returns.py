"""Rates of return, risk metrics and sequence numbering."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from folioflow.functions import rates
from folioflow.functions.rates import solve_rate
from folioflow.operators import contribution as C
from folioflow.operators import performance as Q
from folioflow.operators import risk as R
from folioflow.sources.tables import read_table


def test_solver_roots():
    assert abs(solve_rate([0, 1], [-100, 110], -0.99, 1) - 0.1) < 1e-9
    flows = [-1722.90] + [0] * 37 + [2601.17]
    r = solve_rate(range(len(flows)), flows, -0.99, 1)
    assert abs(sum(c / (1 + r) ** k for k, c in enumerate(flows))) < 1e-6
    assert solve_rate([0, 1], [100, 110], -0.99, 1) is None
    # two sign changes: roots 0.1 and 0.2 (product (1+r-1.1)(1+r-1.2)); nearest 0 wins
    r2 = solve_rate([0, 1, 2], [1.0, -2.3, 1.32], -0.99, 1)
    assert abs(r2 - 0.1) < 1e-9


def test_cashflow_run_golden(spark):
    # one position bought and sold within a few price days
    prices = spark.createDataFrame([("AAA", dt.date(2024, 1, d), Decimal(c)) for d, c in
                                    [(2, 10), (3, 11), (4, 12), (5, 13), (8, 14)]],
                                   "ticker string, date date, close decimal(18,2)")
    ledger = spark.createDataFrame([
        (1, 5, dt.date(2024, 1, 3), "AAA", "Buy", Decimal(100), Decimal(11), Decimal(-1100)),
        (2, 5, dt.date(2024, 1, 6), "AAA", "Sell", Decimal(-100), Decimal("13.5"), Decimal(1350)),  # a Saturday
    ], "id long, acct_num long, transaction_date date, ticker string, transaction_type string, "
       "shares decimal(18,3), price decimal(18,2), amount decimal(18,2)")
    flows = [(r["date"], float(r["flow"])) for r in C.position_cashflows(ledger, prices).orderBy("date").collect()]
    assert flows == [(dt.date(2024, 1, 3), -1100.0), (dt.date(2024, 1, 4), 0.0), (dt.date(2024, 1, 5), 0.0),
                     (dt.date(2024, 1, 8), 1350.0)]
    irr = C.money_weighted_return(ledger, prices).collect()[0]
    assert irr["periods"] == 3 and irr["end_date"] == dt.date(2024, 1, 8)
    assert abs(irr["irr_daily"] - ((1350 / 1100) ** (1 / 3) - 1)) < 1e-9


def test_risk_metrics_brute_force(spark, small):
    ledger, prices = read_table(spark, small, "ledger"), read_table(spark, small, "prices")
    perf = Q.daily_performance(ledger, prices, "2024-01-01", "2024-12-31").persist()
    pdf = perf.toPandas().sort_values(["acct_num", "date"])
    days = pdf[pdf.pct_return.notna()]
    tot = {r["acct_num"]: r for r in R.total_return_vs_benchmark(perf).collect()}
    vol = {r["acct_num"]: r for r in R.volatility_band(perf).collect()}
    dd = {r["acct_num"]: r for r in R.max_drawdown(R.drawdown_series(perf)).collect()}
    roll = {(r["acct_num"], r["date"]): r for r in R.rolling_metrics(perf, 5).collect()}
    for acct, g in days.groupby("acct_num"):
        r = g.pct_return.to_numpy()
        assert math.isclose(tot[acct]["total_return"], np.prod(1 + r) - 1, rel_tol=1e-9, abs_tol=1e-12)
        if len(r) >= 2:
            assert math.isclose(vol[acct]["volatility"], np.std(r, ddof=1) * math.sqrt(252), rel_tol=1e-9)
        idx = np.cumprod(1 + r)
        peak = np.maximum.accumulate(np.maximum(idx, 1.0))
        draw = idx / peak - 1
        assert math.isclose(dd[acct]["max_drawdown"], min(draw.min(), 0.0), abs_tol=1e-12)
        assert dd[acct]["trough_date"] == g.date.iloc[int(np.argmin(draw))]
        for i in range(4, len(r)):
            w = r[i - 4:i + 1]
            got = roll[(acct, g.date.iloc[i])]
            assert math.isclose(got["rolling_return"], np.prod(1 + w) - 1, rel_tol=1e-9, abs_tol=1e-12)
        assert (acct, g.date.iloc[3]) not in roll if len(r) > 3 else True
    perf.unpersist()


def test_run_irr_equals_day_level_series(spark, small):
    ledger, prices = read_table(spark, small, "ledger"), read_table(spark, small, "prices")
    flows = C.position_cashflows(ledger, prices).toPandas()
    got = {(r["acct_num"], r["ticker"], r["run_start"]): r for r in C.money_weighted_return(ledger, prices).collect()}
    px = prices.toPandas().drop_duplicates(["ticker", "date"])
    closing_days = set()
    for (acct, ticker, start), g in flows.groupby(["acct_num", "ticker", "run_start"]):
        g = g.sort_values("date")
        last = g.date.iloc[-1]
        # a run is closed when the position is 0 on its last day
        held = ledger.where((ledger.acct_num == int(acct)) & (ledger.ticker == ticker)
                            & (ledger.transaction_date <= last)).toPandas().shares.fillna(0).sum()
        if held != 0:
            assert (acct, ticker, start) not in got
            continue
        closing_days.add((acct, ticker, start))
        r = got[(acct, ticker, start)]
        assert r["periods"] == len(g) - 1 and r["end_date"] == last
        want = solve_rate(range(len(g)), g.flow.astype(float).tolist(), -0.99, 1)
        if want is None:
            assert r["irr_daily"] is None
        else:
            assert abs(r["irr_daily"] - want) < 1e-9
    assert set(got) == closing_days
    assert len(px) > 0


def test_monthly_time_weighted_return(spark, small):
    ledger, prices = read_table(spark, small, "ledger"), read_table(spark, small, "prices")
    perf = Q.daily_performance(ledger, prices, "2024-01-01", "2024-12-31").persist()
    pdf = perf.toPandas().sort_values(["acct_num", "date"])
    pdf["month"] = [d.strftime("%Y-%m") for d in pdf.date]
    got = {(r["acct_num"], r["month"]): r for r in R.monthly_time_weighted_return(perf).collect()}
    assert len(got) == pdf.groupby(["acct_num", "month"]).ngroups
    for (acct, month), g in pdf.groupby(["acct_num", "month"]):
        r = got[(acct, month)]
        days = g[g.pct_return.notna()]
        assert r["return_days"] == len(days) and r["last_date"] == g.date.iloc[-1]
        assert float(r["closing_value"]) == float(g.total_value.iloc[-1])
        if len(days):
            assert math.isclose(r["twr"], np.prod(1 + days.pct_return.to_numpy()) - 1, rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(r["bench_twr"], np.prod(1 + days.bench_return.to_numpy()) - 1, rel_tol=1e-9,
                                abs_tol=1e-12)
        else:
            assert r["twr"] is None
    perf.unpersist()


def test_small_rates_are_found_near_zero(monkeypatch):
    tried, real = [], rates._signed_npv
    monkeypatch.setattr(rates, "_signed_npv", lambda g, t, c: tried.append(len(g)) or real(g, t, c))
    assert solve_rate([0, 100], [-100, 110], -0.99, 1) == pytest.approx(1.1 ** 0.01 - 1, abs=1e-9)
    assert sum(tried) < 1000
    # a root far from 0 doesn't hide one that is nearer on the other side
    assert solve_rate([0, 1, 2], [1.0, -(1.04 + 0.97), 1.04 * 0.97], -0.99, 1) == pytest.approx(-0.03, abs=1e-9)
