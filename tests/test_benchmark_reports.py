"""Reports that set accounts against benchmark funds, on hand-made cases and against plain versions."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np

from folioflow.functions.mixes import closest_mixes
from folioflow.functions.resampling import ratio_range
from folioflow.operators import performance as Q
from folioflow.operators import rebalance as RB
from folioflow.operators import risk as R
from folioflow.plans import jobs
from folioflow.sources.tables import SCHEMAS, read_table

PERF = "acct_num long, date date, pct_return double, bench_return double"


def day(i):
    return dt.date(2024, 1, 1) + dt.timedelta(days=i)


def test_linked_effects_sum_to_the_compounded_difference(spark, small):
    effects = defaultdict(float)
    for row in jobs.linked_sector_effects(spark, small).collect():
        effects[row["acct_num"]] += row["total_bps"]
    days = defaultdict(lambda: [1.0, 1.0])
    weighted = read_table(spark, small, "sector_weights").where("benchmark = 'SPY'").distinct()
    assert abs(weighted.groupBy().sum("benchmark_weight").first()[0] - 1) < 1e-9
    for row in jobs.timeseries_attribution(spark, small).collect():
        r, b = row["portfolio_bps"] / 1e4, row["benchmark_bps"] / 1e4
        if row["acct_num"] in effects and r > -1:
            days[row["acct_num"]][0] *= 1 + r
            days[row["acct_num"]][1] *= 1 + b
    agree = [abs(effects[a] - (p - q) * 1e4) < 1e-6 * max(1, abs(p - q) * 1e4) for a, (p, q) in days.items()]
    # the series also has days on which short positions outweigh the others; the effects leave those out
    assert len(agree) == len(effects) > 0 and sum(agree) >= 0.8 * len(agree)


def test_mix_is_recovered(spark):
    draw = np.random.default_rng(1)
    funds = draw.normal(0, 0.01, (120, 3))
    mixes = {1: [0.2, 0.5, 0.3, 0], 2: [1, 0, 0, 0], 3: [0, 0.25, 0, 0.75], 4: [0, 0, 0, 1]}
    perf = [(a, day(i), float(funds[i] @ mix[:3]), 0.0) for a, mix in mixes.items() for i in range(120)]
    perf += [(1, day(300), 5.0, 0.0), (5, day(3), None, 0.0)]  # no fund moved on that day; no return at all
    returns = [(name, day(i), float(funds[i, j])) for i in range(120) for j, name in enumerate(("SPY", "QQQ", "IWM"))]
    returns += [("SPY", day(300), 0.1)]
    got = R.benchmark_mix(spark.createDataFrame(perf, PERF),
                          spark.createDataFrame(returns, "benchmark string, date date, daily_return double")).collect()
    assert {r["acct_num"] for r in got} == set(mixes)
    for row in got:
        assert row["days"] == 120 and row["error"] < 1e-7
        assert np.allclose([row[c] for c in ("spy", "qqq", "iwm", "cash")], mixes[row["acct_num"]], atol=1e-5)


def test_no_mix_on_a_fine_grid_is_better():
    draw = np.random.default_rng(2)
    steps = np.arange(0, 1.001, 0.05)
    grid = np.array([(a, b, c, 1 - a - b - c) for a in steps for b in steps for c in steps if a + b + c <= 1 + 1e-9])
    for case in range(60):
        x = draw.normal(0, 0.01, (40, 4))
        if case % 3 == 0:
            x[:, 1] = x[:, 0]  # funds that can't be told apart
        weights, error = closest_mixes((x.T @ x)[None])
        assert weights.min() >= 0 and abs(weights.sum() - 1) < 1e-6
        found = ((x[:, :3] @ weights[0, :3] - x[:, 3]) ** 2).sum()
        assert abs(found - error[0]) < 1e-9
        assert found <= ((grid[:, :3] @ x[:, :3].T - x[:, 3]) ** 2).sum(axis=1).min() + 1e-12


def test_sharpe_interval(spark):
    draw = random.Random(3)
    series = {1: [draw.gauss(0.001, 0.01) for _ in range(250)], 2: [0.01] * 30, 3: [draw.gauss(0, 1) for _ in range(19)]}
    rows = [(a, day(i), r, 0.0) for a, values in series.items() for i, r in enumerate(values)]
    got = {r["acct_num"]: r for r in R.sharpe_interval(spark.createDataFrame(rows, PERF)).collect()}
    again = {r["acct_num"]: r for r in R.sharpe_interval(spark.createDataFrame(rows[::-1], PERF).repartition(5)).collect()}
    assert got == again
    assert [got[a]["days"] for a in (1, 2, 3)] == [250, 30, 19]
    assert got[2]["sharpe"] is None and got[2]["low"] is None and got[3]["sharpe"] is not None and got[3]["high"] is None
    resample = np.random.default_rng(9).choice(series[1], (40000, 250))
    ratios = np.sort(resample.mean(axis=1) / resample.std(axis=1, ddof=1) * 252 ** 0.5)
    low, high = np.searchsorted(ratios, [got[1]["low"], got[1]["high"]]) / len(ratios)
    assert 0.01 < low < 0.04 and 0.96 < high < 0.99 and got[1]["low"] < got[1]["sharpe"] < got[1]["high"]


def test_ratio_range_ignores_resamples_without_deviation():
    assert ratio_range(np.array([0.0] * 19 + [1.0])) is not None
    assert ratio_range(np.zeros(25)) is None


def test_rebalance(spark, small):
    tables = {t: read_table(spark, small, t) for t in ("ledger", "prices", "sector_map", "sector_weights")}
    sectors = {r["ticker"]: r["sector"] for r in tables["sector_map"].collect()}
    weights = {r["sector"]: Decimal(str(r["benchmark_weight"])) for r in tables["sector_weights"].collect()
               if r["benchmark"] == "SPY"}
    cash = defaultdict(Decimal)
    for row in tables["ledger"].collect():
        cash[row["acct_num"]] += row["amount"] or 0
    held = defaultdict(list)
    for row in Q.current_positions(tables["ledger"], tables["prices"]).collect():
        if row["quantity"] >= 1 and row["close"] > 0 and sectors.get(row["ticker"], "Other") in weights:
            held[row["acct_num"]].append((sectors.get(row["ticker"], "Other"), row["ticker"], row["close"], int(row["quantity"])))
    want = {}
    for account, positions in held.items():
        total = max(cash[account], 0) + sum(n * close for *_, close, n in positions)
        for sector in {p[0] for p in positions}:
            own = [p for p in positions if p[0] == sector]
            money, value = total * weights[sector], sum(n * close for *_, close, n in own)
            ideal = {t: n * money / value for _, t, _, n in own}
            left = money - sum(int(ideal[t]) * close for _, t, close, _ in own)
            for _, ticker, close, n in sorted(own, key=lambda p: (-(ideal[p[1]] % 1), p[1])):
                more = left >= close
                left -= close * more
                want[account, ticker] = (sector, close, n, int(ideal[ticker]) + more, int(ideal[ticker]) + more - n)
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.rebalance_to_benchmark(spark, small).collect()}
    assert got == want and got
    for account, positions in held.items():
        cost = sum(got[account, ticker][4] * close for _, ticker, close, _ in positions)
        assert cost <= max(cash[account], 0) and all(got[account, p[1]][3] >= 0 for p in positions)


def test_benchmark_equivalent_value(spark):
    flow = "MoneyLink Transfer"
    entry = lambda i, a, d, ticker, kind, shares, amount: (
        i, a, day(d), ticker, kind, None if shares is None else Decimal(shares), None, None if amount is None else Decimal(amount))
    ledger = spark.createDataFrame([
        entry(1, 1, 0, None, flow, None, "1000"),       # before the fund's first price, which is 50
        entry(2, 1, 5, "", flow, None, "-220"),         # at 55
        entry(3, 1, 6, "AAA", "Buy", "3", "-30"),
        entry(4, 1, 6, "GONE", "Buy", "7", "-70"),      # without a price
        entry(5, 2, 6, "AAA", "Buy", "1", None),
        entry(6, 1, 9, None, flow, None, "5000"),       # after the end
    ], SCHEMAS["ledger"])
    price = lambda ticker, d, close: (ticker, day(d), Decimal(close))
    prices = spark.createDataFrame([price("SPY", 2, "50"), price("SPY", 4, "55"), price("SPY", 4, "55"), price("SPY", 7, "60"),
                                    price("SPY", 9, "99"), price("AAA", 7, "12.5")], SCHEMAS["prices"])
    got = {r[0]: tuple(float(x) for x in r[1:]) for r in Q.benchmark_equivalent_value(ledger, prices, day(8)).collect()}
    assert got == {1: (780, 16 * 60, 780 - 100 + 37.5, 717.5 - 960), 2: (0, 0, 12.5, 12.5)}
