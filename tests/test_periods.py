"""Answers from stored daily summaries, and sessions of streamed requests, against plain versions."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

from folioflow.operators import loadtest as LT
from folioflow.operators import summaries as S
from folioflow.plans import jobs
from folioflow.sources.tables import read_table


def requests(spark, folder):
    return read_table(spark, folder, "request_log").distinct().withColumn("at", LT.event_time()).where("at IS NOT NULL").collect()


def test_response_times_by_period(spark, small):
    times, failures = defaultdict(list), defaultdict(int)
    got = {(r[0], r[1], r[2]): r for r in jobs.response_times_by_period(spark, small).collect()}
    periods = {(r[0], r[1]) for r in got}
    for row in requests(spark, small):
        path = row["url"].split("?")[0].split("#")[0]
        path = "/" + path.split("://", 1)[1].partition("/")[2] if "://" in path else path
        for first, last in periods:
            if first <= row["at"].date() <= last:
                times[first, last, path].append(row["response_time"])
                failures[first, last, path] += not row["success"]
    assert set(times) == set(got)
    for key, values in times.items():
        values.sort()
        assert (got[key]["requests"], got[key]["failures"]) == (len(values), failures[key])
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            low, high = bisect_left(values, got[key][name]), bisect_right(values, got[key][name])
            assert low < high and low - 0.02 * len(values) - 1 <= q * len(values) <= high + 0.02 * len(values) + 1


def test_traded_tickers_by_period(spark, small):
    rows, tickers = defaultdict(int), defaultdict(set)
    for row in read_table(spark, small, "ledger").collect():
        year = row["transaction_date"].year
        for first, last in ((year, year), (2016, 2024)):
            if 2016 <= year <= 2024:
                rows[first, last, row["acct_num"]] += 1
                tickers[first, last, row["acct_num"]] |= {row["ticker"]} if (row["ticker"] or "").strip(" ") else set()
    got = {(r[0].year, r[1].year, r[2]): (r[3], r[4]) for r in jobs.traded_tickers_by_period(spark, small).collect()}
    assert {k: v[0] for k, v in got.items()} == rows
    assert all(abs(got[k][1] - len(t)) <= 0.05 * len(t) + 1 for k, t in tickers.items())


def test_a_day_loaded_again_replaces_its_summary(spark):
    day = lambda i: dt.date(2024, 1, i)
    stored = spark.createDataFrame([(day(1), "a", 1), (day(1), "b", 1), (day(2), "c", 1), (day(1), "d", 2), (day(3), "e", 2)],
                                   "day date, endpoint string, load int")
    assert sorted(r["endpoint"] for r in S.latest_loads(stored).collect()) == ["c", "d", "e"]


def test_a_pause_of_exactly_the_gap_stays_in_the_session(spark):
    at = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    rows = spark.createDataFrame([(1, 1, at(s), True, 1.0) for s in (30, 0, 10, 21)],
                                 "run_id long, user_id long, event_time timestamp, success boolean, response_time double")
    assert sorted((r["session_start"].second, r["requests"]) for r in LT.user_sessions(rows, 10).collect()) == [(0, 2), (21, 2)]
