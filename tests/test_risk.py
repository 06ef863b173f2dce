"""Risk metrics and account reports against values worked out by hand."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from folioflow.operators import risk as R
from folioflow.plans import jobs
from folioflow.sources.tables import read_table

PERF = "acct_num long, date date, pct_return double, bench_return double"


@pytest.fixture(scope="module")
def perf(spark):
    rows = [(1, None, 0.5), (1, 0.1, 0.02), (1, -0.1, 0.0), (1, 0.2, 0.04), (2, 0.01, 0.03), (3, 0.02, 0.0), (3, 0.02, 0.0), (4, -1.0, 0.1)]
    return spark.createDataFrame([(a, dt.date(2024, 1, 1 + i), r, b) for i, (a, r, b) in enumerate(rows)], PERF)


def by_account(df, *columns):
    return {r["acct_num"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_returns(perf):
    totals = R.total_return_vs_benchmark(perf)
    assert by_account(totals, "total_return")[1][0] == pytest.approx(1.1 * 0.9 * 1.2 - 1)
    got = by_account(R.annualised_return(totals), "days", "annualised", "bench_annualised")
    assert got[1] == pytest.approx((3, 1.188 ** 84 - 1, (1.02 * 1.04) ** 84 - 1))
    assert got[4][:2] == (1, None)  # all was lost: no annual rate


def test_sharpe_and_beta(perf):
    mean, deviation = 0.2 / 3, math.sqrt(((0.1 - 0.2 / 3) ** 2 + (-0.1 - 0.2 / 3) ** 2 + (0.2 - 0.2 / 3) ** 2) / 2)
    assert by_account(R.sharpe_ratio(perf), "sharpe") == {1: (pytest.approx(mean / deviation * 252 ** 0.5),), 3: (None,)}
    riskless = by_account(R.sharpe_ratio(perf, 0.0252), "sharpe")[1][0]
    assert riskless == pytest.approx((mean - 0.0001) / deviation * 252 ** 0.5)
    beta = by_account(R.beta_to_benchmark(perf.selectExpr("*", "'SPY' AS benchmark")), "days", "beta", "correlation")
    covariance = ((0.1 - mean) * 0 + (-0.1 - mean) * -0.02 + (0.2 - mean) * 0.02) / 2
    assert beta == {1: pytest.approx((3, covariance / 0.0004, covariance / 0.02 / deviation)), 3: (2, None, None)}


def test_growth_of_value(perf):
    got = [(r["portfolio_value"], r["benchmark_value"]) for r in R.growth_of_value(perf, 100.0).where("acct_num = 1").orderBy("date").collect()]
    assert got == [pytest.approx(x) for x in ((110, 102), (99, 102), (118.8, 106.08))]


def test_accounts_and_dashboard(spark, small):
    first = {}
    for row in read_table(spark, small, "ledger").collect():
        first[row["acct_num"]] = min(first.get(row["acct_num"], row["transaction_date"]), row["transaction_date"])
    assert sorted(r["acct_num"] for r in jobs.account_list(spark, small).collect()) == sorted(first)
    value = defaultdict(Decimal)
    for row in jobs.current_positions(spark, small).collect():
        value[row["acct_num"]] += row["market_value"]
    board = by_account(jobs.account_risk_dashboard(spark, small), "inception_date", "current_value", "sharpe")
    sharpe = by_account(jobs.sharpe_ratio(spark, small), "sharpe")
    assert board == {a: (day, value[a], pytest.approx(sharpe[a][0]) if a in sharpe else None) for a, day in first.items()}


def test_month_detail_is_the_asset_report_of_that_month(spark, small):
    month = jobs.month_detail(spark, small, "2024-02")
    assert {r["month"] for r in month.collect()} == {"2024-02"}
    columns = [c for c in month.columns if c != "month"]
    report = jobs.asset_performance(spark, small, "2024-02-01", "2024-02-29").select(columns)
    assert sorted(map(str, month.select(columns).collect())) == sorted(map(str, report.collect()))
