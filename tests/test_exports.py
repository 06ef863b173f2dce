"""CSV exports: current positions, and a file per report and account."""

import csv
import datetime as dt
import io
import os
from decimal import Decimal

from folioflow.plans import jobs


def fields(line):
    return next(csv.reader(io.StringIO(line)))


def test_published_reports(spark, small):
    everyone = {(r[0], r[1], r[2]): r[3] for r in jobs.publish_account_reports(spark, small).collect()}
    account = min(a for _, a, _ in everyone)
    alone = {(r[0], r[1], r[2]): r[3] for r in jobs.publish_account_reports(spark, small, account).collect()}
    assert alone == {k: v for k, v in everyone.items() if k[1] == account}
    assert {k[0] for k in alone} == {"daily_performance", "asset_performance", "monthly_performance", "return_contribution"}
    days = [fields(v)[1] for k, v in sorted(alone.items()) if k[0] == "daily_performance" and k[2]]
    assert days == sorted(days) and days[0] >= "2023-12-31"
    shares = [float(fields(v)[7] or "inf") for k, v in sorted(alone.items()) if k[0] == "return_contribution" and k[2]]
    assert shares == sorted(shares, reverse=True)


def test_months_before():
    assert jobs.months_before(dt.date(2024, 3, 31), 1) == dt.date(2024, 2, 29)
    assert jobs.months_before(dt.date(2024, 2, 29), 12) == dt.date(2023, 2, 28)
    assert jobs.months_before(dt.date(2024, 1, 5), 1) == dt.date(2023, 12, 5)


def test_current_positions_export(spark, small):
    positions = {(r["acct_num"], r["ticker"]): [str(v) for v in r] for r in jobs.current_positions(spark, small).collect()}
    lines = {(r["acct_num"], r["ticker"]): fields(r["line"]) for r in jobs.export_quoted_csv(spark, small).collect()}
    assert lines == positions
