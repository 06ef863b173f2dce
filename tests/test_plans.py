"""Physical plans of the reports that rest on positions, and the benchmark's range over any span of days."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from folioflow.operators import attribution as A
from folioflow.operators import contribution as C
from folioflow.operators import performance as Q
from folioflow.operators import positions as P
from folioflow.operators import risk as R
from folioflow.plans import jobs
from folioflow.sources.tables import read_table

LEDGER = ("id long, acct_num long, transaction_date date, ticker string, transaction_type string, "
          "shares decimal(18,3), price decimal(18,2), amount decimal(18,2)")
PRICES = "ticker string, date date, close decimal(18,2)"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored(spark, tmp_path):
    """Ledger and prices as files, so that plans keep every step although no rows are in them."""
    for name, schema in (("ledger", LEDGER), ("prices", PRICES)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}")
    return spark.read.parquet(f"{tmp_path}/ledger"), spark.read.parquet(f"{tmp_path}/prices")


@pytest.mark.parametrize("report", [P.position_intervals, Q.daily_cash_balance])
def test_ledger_is_summed_before_its_first_shuffle(stored, report):
    lines = plan(report(stored[0])).splitlines()
    first_shuffle = max(i for i, line in enumerate(lines) if "Exchange" in line)  # plans print their scans last
    assert any("partial_sum" in line for line in lines[first_shuffle:])


def returned_by_sector(ledger, prices):
    mapped = ledger.select("ticker", F.lit("Energy").alias("sector"))
    return A.position_returns(ledger, prices, "2024-01-01", "2024-12-31", sector_map=mapped).groupBy(
        "acct_num", "date", "sector").count()


@pytest.mark.parametrize("report", [
    lambda ledger, prices: Q.sum_distinct_market_value(P.daily_positions(ledger, prices, by_account=True)),
    C.return_contribution, Q.holdings_analysis, Q.performance_base, A.timeseries_attribution, returned_by_sector])
def test_position_days_are_never_shuffled(stored, report):
    later = plan(report(*stored)).split("posexplode")[0]  # plans print later steps first
    steps = re.findall(r"Exchange|HashAggregate|Window(?=[ (]\[)", later)
    assert len(steps) >= 2 and "Exchange" not in steps[-2:]  # days are summed or ordered where they arise


@pytest.mark.parametrize("report", [C.return_contribution, Q.performance_base, A.timeseries_attribution])
def test_tasks_that_attach_closes_are_not_sized_by_the_holdings_alone(stored, report):
    assert re.search(r"hashpartitioning\(ticker#\d+, quarter#\d+, \d+\), REPARTITION_BY_NUM", plan(report(*stored)))


def test_period_report_moves_its_holdings_once(spark, small, monkeypatch):
    made, real = [], P.daily_positions
    for module in (P, Q, C):
        monkeypatch.setattr(module, "daily_positions", lambda *a, **k: made.append(1) or real(*a, **k))
    written, write = {}, jobs.write_table
    monkeypatch.setattr(jobs, "write_table", lambda df, name, *a, **k: written.setdefault(name, df) and write(df, name, *a, **k))
    assert jobs.account_period_report(spark, small).count() > 0
    assert len(made) == 1
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # plans show reused shuffles before they run
    try:
        totals = plan(written["period_totals"].select("*"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert totals.count("posexplode") == 2 and re.search(r"ReusedExchange \[.*_closes", totals)


def test_contributions_sort_holdings_not_days(stored):
    later, *earlier = plan(C.return_contribution(*stored)).split("posexplode")  # plans print later steps first
    assert not re.search("Sort|Window", later) and "Window" in "".join(earlier)


def test_contributions_follow_a_position_over_gaps_and_quarters(spark):
    days = ["2024-03-27", "2024-03-28", "2024-04-01", "2024-04-02", "2024-04-03"]
    prices = spark.createDataFrame([("X", dt.date.fromisoformat(d), D(p)) for d, p in zip(days, (10, 20, 30, 60, 90))]
                                   + [("Y", dt.date.fromisoformat(d), D(5)) for d in days], PRICES)
    trades = [("2024-03-27", "X", 1), ("2024-03-30", "X", 1), ("2024-04-02", "X", -2), ("2024-04-03", "X", 1),
              ("2024-03-27", "Y", 2)]
    ledger = spark.createDataFrame([(i, 1, dt.date.fromisoformat(d), t, "Buy", D(n), D(1), D(0))
                                    for i, (d, t, n) in enumerate(trades)], LEDGER)
    x, y = C.return_contribution(ledger, prices).orderBy("ticker").collect()
    # 10 doubles; 20 grow by half; after a day without shares, 60 held last grow by half
    assert (x.contribution_dollar, y.contribution_dollar) == (10 + 10 + 30, 0)
    assert x.market_value == 90 and x.total_return == 800 and x.contribution_percent == 100
    assert x.weight == pytest.approx(100 * (10 / 20 + 20 / 30 + 60 / 70 + 90 / 100) / 4)


def test_holdings_of_a_quarter_share_one_copy_of_its_closes(stored):
    moved = plan(P.daily_positions(*stored, by_account=True))
    assert re.search(r"explode\(_held#\d+\)[^\n]*\n[^\n]*Exchange hashpartitioning\(acct_num", moved)


def attributed_by_sector(ledger, prices):
    mapped = ledger.select("ticker", F.lit("Energy").alias("sector"))
    weights = ledger.select(F.lit("SPY").alias("benchmark"), F.lit("Energy").alias("sector"), F.lit(1).alias("benchmark_weight"))
    return A.sector_attribution(ledger, prices, mapped, weights)


@pytest.mark.parametrize("report", [
    attributed_by_sector,
    Q.performance_base,
    lambda ledger, prices: C.positive_contribution_share(C.return_contribution(ledger, prices)),
    lambda ledger, prices: C.contribution_by_sector(C.return_contribution(ledger, prices), ledger.select("ticker", F.lit("Energy").alias("sector"))),
    lambda ledger, prices: C.contribution_summary(C.return_contribution(ledger, prices)),
    lambda ledger, prices: R.total_return_vs_benchmark(Q.daily_performance(ledger, prices)),
])
def test_accounts_of_a_group_share_one_copy_of_the_closes(stored, report):
    moved = re.search(r"explode\(_held#\d+\)[^\n]*\n[^\n]*Exchange ([^\n]*)", plan(report(*stored))).group(1)
    assert "account_group" in moved and "acct_num" not in moved


def holdings_with_returns(ledger, prices):
    day = F.col("transaction_date")
    stored = ledger.select("acct_num", "ticker", day.alias("from_date"), day.alias("to_date"), "shares")
    return A.position_returns(ledger, prices, "2024-01-01", "2024-12-31", intervals=stored)


@pytest.mark.parametrize("report, keys", [
    (Q.performance_base, r"acct_num#\d+L?"),
    (Q.daily_performance, r"acct_num#\d+L?"),
    (holdings_with_returns, r"acct_num#\d+L?, ticker#\d+"),
])
def test_tasks_that_order_rows_are_not_sized_by_the_bytes_moved(stored, report, keys):
    # the last shuffle before the rows are ordered; plans print later steps first
    last = re.search(r"Window \[.*?Exchange (.*?\), \w+)", plan(report(*stored)), re.S).group(1)
    assert re.fullmatch(rf"hashpartitioning\({keys}, \d+\), REPARTITION_BY_NUM", last)


def test_days_by_account_equal_the_plain_join(spark, small):
    ledger, prices = read_table(spark, small, "ledger"), read_table(spark, small, "prices")
    for period in ((None, None), ("2023-02-10", "2024-05-20")):
        plain, moved = (P.daily_positions(ledger, prices, *period, by_account=b) for b in (False, True))
        assert plain.count() == moved.count() > 0 and plain.exceptAll(moved).isEmpty()


def test_days_by_account_group_equal_the_plain_join(spark, small):
    ledger, prices = read_table(spark, small, "ledger"), read_table(spark, small, "prices")
    plain, moved = (P.daily_positions(ledger, prices, "2023-02-10", "2024-05-20", by_group=b) for b in (False, True))
    assert plain.count() == moved.count() > 0 and plain.exceptAll(moved.drop("account_group")).isEmpty()
    places = moved.select("acct_num", F.spark_partition_id().alias("place")).distinct()
    assert places.groupBy("acct_num").count().where("count > 1").isEmpty()


def test_security_attribution_has_no_nested_loop(stored):
    steps = plan(A.security_attribution(*stored))
    assert "Join" in steps and not re.search("NestedLoop|Cartesian", steps)


def test_benchmark_range_of_every_span(spark):
    start = dt.date(2024, 1, 1)
    closes = [5, 3, None, 8, 1, 9, 2, 2, None, 7, 4]  # none: a market day on which the benchmark has no price
    rows = [("ABC", start + dt.timedelta(i), 50) for i in range(len(closes))]
    rows += [("SPY", start + dt.timedelta(i), c) for i, c in enumerate(closes) if c]
    prices = spark.createDataFrame(rows, "ticker string, date date, close int")
    runs = {r["day"] - 1: r for r in A.benchmark_runs(prices, start, "2024-01-11", "SPY").collect()}
    for i in range(len(closes)):
        for j in range(i, len(closes)):
            k = (j - i + 1).bit_length() - 1
            ends = runs[i]["ahead"][k], runs[j]["behind"][k]
            known = [c for c in closes[i:j + 1] if c]
            assert max((e["high"] for e in ends if e["high"]), default=None) == max(known, default=None)
            assert min((e["low"] for e in ends if e["low"]), default=None) == min(known, default=None)


def test_dividends_count_on_their_own_day_only(spark):
    day = [dt.date(2024, 1, d) for d in (2, 3, 4)]
    ledger = spark.createDataFrame(
        [(1, 7, day[0], "ABC", "Buy", 10, 5, -50), (2, 7, day[1], "ABC", "Cash Dividend", 0, None, 4),
         (3, 7, day[1], "ABC", "Cash Dividend", None, None, 1)],
        "id long, acct_num long, transaction_date date, ticker string, transaction_type string, shares int, "
        "price int, amount int").select(*(F.col(c.split()[0]).cast(c.split(" ")[1]) for c in LEDGER.split(", ")))
    prices = spark.createDataFrame([("ABC", d, 5) for d in day], "ticker string, date date, close int")
    prices = prices.withColumn("close", F.col("close").cast("decimal(18,2)"))
    got = {r["date"]: (float(r["div"]), r["adj_return"]) for r in C.dividend_adjusted_return(ledger, prices).collect()}
    assert got == {day[0]: (0, None), day[1]: (5, pytest.approx(0.1)), day[2]: (0, 0)}


def test_duplicate_trades_lists_only_repeated_rows(spark):
    from folioflow.operators.ledger import duplicate_trades
    row = (7, dt.date(2024, 1, 2), "ABC", "Buy", None)
    ledger = spark.createDataFrame([(3, *row), (1, *row), (2, 8, *row[1:])],
                                   "id long, acct_num long, transaction_date date, ticker string, "
                                   "transaction_type string, shares decimal(18,3)")
    ledger = ledger.withColumns({"price": F.lit(None).cast("decimal(18,2)"), "amount": F.lit(1).cast("decimal(18,2)")})
    assert [(r["first_id"], r["copies"], r["ids"]) for r in duplicate_trades(ledger).collect()] == [(1, 2, [1, 3])]
