"""The nightly load, restated values, the audit trail, streamed account values and period reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from folioflow.operators import performance as Q
from folioflow.operators import risk as R
from folioflow.operators.prices import latest_price_per_ticker
from folioflow.plans import jobs
from folioflow.sources.tables import SCHEMAS, read_table
from tests.test_jobs import rows

DAY = dt.date(2024, 3, 4)


def trade(id_, account, ticker, shares, amount, day=DAY):
    return (id_, account, day, ticker, "Buy", D(shares), D("1.00"), D(amount))


def test_composite_return_weighs_accounts_by_value(spark):
    days = [dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 2)]
    perf = [(1, days[0], 100.0, None), (1, days[1], 110.0, 0.1), (1, days[2], 121.0, 0.1),
            (2, days[0], 300.0, None), (2, days[2], 300.0, 0.0), (3, days[1], 5.0, None), (3, days[2], 5.0, 0.0)]
    perf = spark.createDataFrame(perf, "acct_num long, date date, total_value double, pct_return double")
    bench = spark.createDataFrame([(d, 0.5) for d in days], "date date, daily_return double")
    (row,) = R.composite_monthly_return(perf.withColumn("total_value", F.col("total_value").cast("decimal(38,5)")),
                                        bench).collect()
    assert (row.month, row.accounts, row.assets) == ("2024-02", 2, 400)
    assert [row.composite_return, row.dispersion, row.bench_return] == pytest.approx([0.0525, 0.21 / 2 ** 0.5, 1.25])


def test_nightly_load_and_restated_values(spark, small):
    report = jobs.nightly_ledger_refresh(spark, small).cache()
    run = jobs.refreshed_tables(spark, small)
    assert run == jobs.refreshed_tables(spark, small)  # nothing is loaded twice
    ledger, prices = spark.read.parquet(f"{run}/ledger"), spark.read.parquet(f"{run}/prices")
    edited = jobs.apply_ledger_changes(spark, small)
    assert rows(ledger.join(edited.select("id"), "id", "left_semi").select(edited.columns)) == rows(edited)
    assert ledger.count() == edited.count() + jobs.ingest_ledger_upload(spark, small).count() == ledger.select("id").distinct().count()
    total = report.agg(F.sum("rows_before"), F.sum("rows_after"), F.sum("cash_after")).first()
    assert tuple(total) == (read_table(spark, small, "ledger").count(), ledger.count(),
                            ledger.agg(F.sum("amount")).first()[0])

    changed = jobs.restated_daily_values(spark, small).cache()
    before = jobs.daily_performance(spark, small).select("acct_num", "date", "total_value")
    after = Q.daily_performance(ledger, prices).select("acct_num", "date", "total_value")
    restated = (before.join(changed, ["acct_num", "date"], "left_anti")
                .unionByName(changed.where("value_after IS NOT NULL").select("acct_num", "date", F.col("value_after").alias("total_value"))))
    assert changed.where("value_before <=> value_after").isEmpty()
    assert rows(restated) == rows(after)


def test_period_report_of_some_accounts(spark, small):
    whole = jobs.account_period_report(spark, small)
    ledger = read_table(spark, small, "ledger")
    assert whole.count() == ledger.select("acct_num").distinct().count()
    some = [r.acct_num for r in whole.orderBy("acct_num").limit(2).collect()]
    own = jobs.account_period_report(spark, small, some)
    # sums of doubles may add up in another order
    exact = ["acct_num", "inception_date", "top_ticker", "worst_ticker", "positions"]
    assert rows(own.select(exact)) == rows(whole.where(F.col("acct_num").isin(some)).select(exact))
    assert rows(own.select("acct_num", "total_return")) == rows(
        whole.where(F.col("acct_num").isin(some)).select("acct_num", "total_return"))


def test_account_totals_leave_out_unpriced_tickers(spark):
    ledger = spark.createDataFrame([trade(1, 7, "AA", 5, -5), trade(2, 7, "ZZ", 3, -3)], SCHEMAS["ledger"])
    prices = spark.createDataFrame([("AA", DAY, D("2.00"))] * 2, SCHEMAS["prices"])
    totals = Q.account_totals(Q.position_totals(ledger), latest_price_per_ticker(prices))
    assert [tuple(r) for r in totals.collect()] == [(7, 2, -8, 10, 1)]
