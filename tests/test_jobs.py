"""Jobs as they run: reports of one account and of open periods, and maintained tables after a stopped run."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from folioflow.operators import ledger as L
from folioflow.plans import jobs


def rows(df) -> Counter:
    """Rows with doubles to nine digits, as sums may add up in another order."""
    return Counter(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r) for r in df.collect())


@pytest.fixture
def folder(small, tmp_path):
    """The small tables under a path of their own, so that no earlier run has tables for them."""
    for name in os.listdir(small):
        (tmp_path / name).symlink_to(os.path.join(small, name))
    return str(tmp_path)


@pytest.mark.parametrize("report", [jobs.return_contribution, jobs.security_attribution, jobs.sector_attribution])
def test_one_account_equals_its_rows_of_the_full_report(spark, small, report):
    whole = report(spark, small)
    account = whole.agg(F.min("acct_num")).first()[0]
    assert rows(report(spark, small, account=account)) == rows(whole.where(F.col("acct_num") == account))


def test_one_account_reads_only_its_folder(spark, small):
    plan = jobs.positions_table(spark, small, account=39990592)._jdf.queryExecution().executedPlan().toString()
    assert "acct_bucket" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_open_periods_cover_everything(spark, small):
    assert rows(jobs.holdings_analysis(spark, small, None, None)) == rows(
        jobs.holdings_analysis(spark, small, *jobs._period(spark, small, None, None)))
    assert jobs._period(spark, small, "2020-01-01", None)[0] == "2020-01-01"
    assert jobs.security_attribution(spark, small, None, None).count() > jobs.security_attribution(spark, small).count()


def stopped(df):
    """A table whose write fails, as that of a job that is stopped."""
    return df.withColumn(df.columns[0], F.raise_error(F.lit("stopped")).cast(df.schema[0].dataType))


def test_ledger_changes_after_a_stopped_run(spark, folder, monkeypatch):
    resolve = L.resolve_changes
    with monkeypatch.context() as m:
        m.setattr(L, "resolve_changes", lambda *a: (resolve(*a)[0], stopped(resolve(*a)[1])))
        with pytest.raises(Exception, match="stopped"):
            jobs.apply_ledger_changes(spark, folder)
    outcomes, ledger = resolve(*(jobs.read_table(spark, folder, t) for t in ("ledger", "ledger_changes")))
    for _ in range(2):
        assert rows(jobs.apply_ledger_changes(spark, folder)) == rows(ledger)
        assert rows(jobs.ledger_change_outcomes(spark, folder)) == rows(outcomes)
