"""One job per report or maintenance task.

Every job takes the session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns its result as a DataFrame.  Parameters
default to the reporting periods the jobs are normally run with.  Jobs that own
an output table write it (under the session's checkpoint folder) and return the
written table read back, which also cuts the lineage of what follows.
"""

from __future__ import annotations

import calendar
import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.operators import attribution as A
from folioflow.operators import contribution as C
from folioflow.operators import extract as E
from folioflow.operators import ledger as L
from folioflow.operators import loadtest as LT
from folioflow.operators import lots as LO
from folioflow.operators import matching as M
from folioflow.operators import performance as Q
from folioflow.operators import positions as P
from folioflow.operators import prices as X
from folioflow.operators import rebalance as RB
from folioflow.operators import risk as R
from folioflow.operators import summaries as S
from folioflow.plans.storage import (finished_runs, has_data, input_fingerprint, keyed_path, shared_table, work_path,
                                      write_by_account, write_table)
from folioflow.sources import exports as EX
from folioflow.sources import price_history as PH
from folioflow.sources import uploads as U
from folioflow.sources.json_io import parse_change_requests, write_json_records
from folioflow.sources.tables import read_table

RISK_START, RISK_END, RISK_BENCHMARK = "2024-01-01", "2024-12-31", "SPY"
REPORTED_POSITION = ["ticker", "first_date", "last_date", "end_shares", "end_value", "total_return"]
EXPORT_COLUMNS = ["acct_num", "ticker", "quantity", "close", "market_value"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------------------
# Accounts, positions and prices


def account_list(spark: SparkSession, root: str) -> DataFrame:
    return L.account_list(_t(spark, root, "ledger"))


def inception_date(spark: SparkSession, root: str) -> DataFrame:
    return L.inception_date(_t(spark, root, "ledger"))


def positions_table(spark: SparkSession, root: str, account: int | list[int] | None = None) -> DataFrame:
    """The positions table (holding intervals of every account and ticker),
    written partitioned by account once per ledger version and shared by every
    report that needs held shares."""
    return shared_table(spark, "positions", root, ["ledger"],
                        lambda: P.position_intervals(_t(spark, root, "ledger"), with_amounts=True),
                        by_account=True, order=["ticker", "from_date"], account=account)


def position_intervals(spark: SparkSession, root: str) -> DataFrame:
    return positions_table(spark, root).select("acct_num", "ticker", "from_date", "to_date", "shares")


def daily_positions(spark: SparkSession, root: str) -> DataFrame:
    return P.daily_positions(_t(spark, root, "ledger"), _t(spark, root, "prices"),
                             intervals=positions_table(spark, root))


def _ledger_prices(spark: SparkSession, root: str,
                   account: int | list[int] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ledger, prices and positions, of one account or several if given."""
    ledger = _t(spark, root, "ledger")
    if account is not None:
        ledger = ledger.where(F.col("acct_num").isin(account))
    return ledger, _t(spark, root, "prices"), positions_table(spark, root, account)


def _period(spark: SparkSession, root: str, start: str | None, end: str | None) -> tuple[str, str]:
    """The period with open ends set to the first or last day of the ledger and prices."""
    if start is None or end is None:
        days = (_t(spark, root, "ledger").select(F.col("transaction_date").alias("date"))
                .unionByName(_t(spark, root, "prices").select("date")))
        first, last = days.agg(F.min("date"), F.max("date")).first()
        start, end = start or str(first or "1970-01-01"), end or str(last or "1970-01-01")
    return start, end


def current_positions(spark: SparkSession, root: str) -> DataFrame:
    return Q.current_positions(_t(spark, root, "ledger"), _t(spark, root, "prices"))


def holdings_as_of(spark: SparkSession, root: str, as_of: str = "2023-06-30") -> DataFrame:
    return Q.holdings_as_of(_t(spark, root, "ledger"), _t(spark, root, "prices"), as_of)


def holdings_as_of_largest(spark: SparkSession, root: str, as_of: str = "2023-06-30") -> DataFrame:
    return Q.holdings_as_of_largest(_t(spark, root, "ledger"), _t(spark, root, "prices"), as_of,
                                    intervals=positions_table(spark, root))


def realised_gains(spark: SparkSession, root: str) -> DataFrame:
    return LO.realised_gains(_t(spark, root, "ledger"))


def holdings_analysis(spark: SparkSession, root: str, start: str | None = "2023-01-01", end: str | None = "2023-12-31",
                      account: int | None = None) -> DataFrame:
    start, end = _period(spark, root, start, end)
    ledger, prices, iv = _ledger_prices(spark, root, account)
    return Q.holdings_analysis(ledger, prices, start, end, intervals=iv)


def latest_price_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    return X.latest_price_per_ticker(_t(spark, root, "prices"))


def trade_price_asof(spark: SparkSession, root: str) -> DataFrame:
    return X.trade_price_asof(_t(spark, root, "ledger"), _t(spark, root, "prices"))


def benchmark_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return X.benchmark_daily_returns(_t(spark, root, "prices"))


def unpriced_trades(spark: SparkSession, root: str) -> DataFrame:
    return X.unpriced_trades(_t(spark, root, "ledger"), _t(spark, root, "prices"))


def price_gaps(spark: SparkSession, root: str) -> DataFrame:
    return X.price_gaps(_t(spark, root, "prices"))


def month_end_holdings(spark: SparkSession, root: str, y0: int = 2023, y1: int = 2024,
                       account: int | None = None) -> DataFrame:
    ledger, prices, iv = _ledger_prices(spark, root, account)
    return Q.month_end_holdings(ledger, prices, y0, y1, intervals=iv)


def sum_distinct_market_value(spark: SparkSession, root: str) -> DataFrame:
    return Q.sum_distinct_market_value(_positions_in(spark, root))


# ---------------------------------------------------------------------------
# Performance


def _positions_in(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                  account: int | list[int] | None = None) -> DataFrame:
    """Daily positions partitioned by groups of accounts."""
    ledger, prices, iv = _ledger_prices(spark, root, account)
    return P.daily_positions(ledger, prices, start, end, intervals=iv, by_group=True)


def performance_base_table(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """The benchmark-independent part of daily performance for one period, kept as
    a table per input version: reports on the same inputs and period read it
    instead of recomputing positions."""
    def build():
        return Q.performance_base(_t(spark, root, "ledger"), _t(spark, root, "prices"), start, end,
                                  positions=_positions_in(spark, root, start, end))
    return shared_table(spark, "performance_base", root, ["ledger", "prices"], build,
                        params=f"start={start}/end={end}")


def performance_table(spark: SparkSession, root: str, start: str, end: str, benchmark: str,
                      account: int | list[int] | None = None) -> DataFrame:
    """Daily performance, written as a table partitioned by account."""
    ledger, prices, _ = _ledger_prices(spark, root, account)
    perf = Q.daily_performance(ledger, prices, start, end, benchmark,
                               positions=_positions_in(spark, root, start, end, account))
    return write_by_account(perf, "daily_performance", order=["date"])


def daily_performance(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-06-30",
                      benchmark: str = "SPY", account: int | list[int] | None = None) -> DataFrame:
    return performance_table(spark, root, start, end, benchmark, account)


def asset_performance(spark: SparkSession, root: str, beg: str = "2024-01-01", end: str = "2024-03-31",
                      account: int | list[int] | None = None) -> DataFrame:
    ledger, prices, _ = _ledger_prices(spark, root, account)
    return Q.asset_performance(ledger, prices, beg, end)


def month_detail(spark: SparkSession, root: str, month: str = "2024-03") -> DataFrame:
    return Q.month_detail(_t(spark, root, "ledger"), _t(spark, root, "prices"), month)


def monthly_performance(spark: SparkSession, root: str, y0: int = 2023, y1: int = 2024,
                        account: int | list[int] | None = None) -> DataFrame:
    ledger, prices, iv = _ledger_prices(spark, root, account)
    return Q.monthly_performance(ledger, prices, y0, y1, intervals=iv)


def contribution_fixed_date(spark: SparkSession, root: str, start: str = "2024-01-01",
                            end: str = "2024-06-30") -> DataFrame:
    return Q.contribution_fixed_date(_t(spark, root, "ledger"), _t(spark, root, "prices"), start, end)


def contribution_fixed_date_priced(spark: SparkSession, root: str, start: str = "2024-01-01",
                                   end: str = "2024-06-30") -> DataFrame:
    return Q.contribution_fixed_date_priced(_t(spark, root, "ledger"), _t(spark, root, "prices"), start, end)


def daily_cash_balance(spark: SparkSession, root: str) -> DataFrame:
    return Q.daily_cash_balance(_t(spark, root, "ledger"))


def dividend_income_by_month(spark: SparkSession, root: str) -> DataFrame:
    return Q.dividend_income_by_month(_t(spark, root, "ledger"))


# ---------------------------------------------------------------------------
# Contribution


def return_contribution(spark: SparkSession, root: str, start: str | None = "2024-01-01",
                        end: str | None = "2024-12-31", account: int | list[int] | None = None) -> DataFrame:
    start, end = _period(spark, root, start, end)
    ledger, prices, iv = _ledger_prices(spark, root, account)
    return C.return_contribution(ledger, prices, start, end, intervals=iv)


def contribution_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.contribution_summary(return_contribution(spark, root))


def positive_contribution_share(spark: SparkSession, root: str) -> DataFrame:
    return C.positive_contribution_share(return_contribution(spark, root))


def contribution_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return C.contribution_by_sector(return_contribution(spark, root), _t(spark, root, "sector_map"))


def dividend_adjusted_return(spark: SparkSession, root: str) -> DataFrame:
    return C.dividend_adjusted_return(_t(spark, root, "ledger"), _t(spark, root, "prices"),
                                      intervals=position_intervals(spark, root))


def holding_runs_table(spark: SparkSession, root: str) -> DataFrame:
    """Holding intervals with their runs and flows, kept once per input version
    for the cash-flow and return-rate reports."""
    def build():
        ledger, prices, iv = _ledger_prices(spark, root)
        return C.holding_runs(ledger, prices, intervals=iv)
    return shared_table(spark, "holding_runs", root, ["ledger", "prices"], build)


def position_cashflows(spark: SparkSession, root: str) -> DataFrame:
    return C.position_cashflows(_t(spark, root, "ledger"), _t(spark, root, "prices"),
                                runs=holding_runs_table(spark, root))


def money_weighted_return(spark: SparkSession, root: str) -> DataFrame:
    return C.money_weighted_return(_t(spark, root, "ledger"), _t(spark, root, "prices"),
                                   runs=holding_runs_table(spark, root))


def account_money_weighted_return(spark: SparkSession, root: str) -> DataFrame:
    return C.account_money_weighted_return(_risk_perf(spark, root))


# ---------------------------------------------------------------------------
# Attribution


def security_attribution(spark: SparkSession, root: str, start: str | None = "2024-01-01",
                         end: str | None = "2024-12-31",
                         benchmark: str = "SPY", account: int | None = None) -> DataFrame:
    start, end = _period(spark, root, start, end)
    ledger, prices, iv = _ledger_prices(spark, root, account)
    return A.security_attribution(ledger, prices, start, end, benchmark, intervals=iv)


def attribution_summary(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-12-31",
                        benchmark: str = "SPY") -> DataFrame:
    return A.attribution_summary(security_attribution(spark, root, start, end, benchmark), start, end, benchmark)


def sector_attribution(spark: SparkSession, root: str, start: str | None = "2024-01-01",
                       end: str | None = "2024-12-31",
                       benchmark: str = "SPY", account: int | None = None) -> DataFrame:
    start, end = _period(spark, root, start, end)
    ledger, prices, iv = _ledger_prices(spark, root, account)
    return A.sector_attribution(ledger, prices, _t(spark, root, "sector_map"), _t(spark, root, "sector_weights"),
                                start, end, benchmark, intervals=iv)


def effect_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.effect_summary(sector_attribution(spark, root))


def linked_sector_effects(spark: SparkSession, root: str, start: str | None = "2024-01-01",
                          end: str | None = "2024-12-31", benchmark: str = "SPY", account: int | None = None) -> DataFrame:
    start, end = _period(spark, root, start, end)
    ledger, prices, iv = _ledger_prices(spark, root, account)
    return A.linked_sector_effects(ledger, prices, _t(spark, root, "sector_map"), _t(spark, root, "sector_weights"),
                                   start, end, benchmark, intervals=iv)


def timeseries_attribution(spark: SparkSession, root: str, start: str | None = "2024-01-01",
                           end: str | None = "2024-12-31",
                           benchmark: str = "SPY", selection_share: float = 0.6,
                           account: int | None = None) -> DataFrame:
    start, end = _period(spark, root, start, end)
    ledger, prices, iv = _ledger_prices(spark, root, account)
    return A.timeseries_attribution(ledger, prices, start, end, benchmark, selection_share, intervals=iv)


def classify_sector(spark: SparkSession, root: str) -> DataFrame:
    return A.classify_sector(_t(spark, root, "ledger"), _t(spark, root, "sector_map"))


def top_holdings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return A.top_holdings(current_positions(spark, root), n)


def sector_composition(spark: SparkSession, root: str) -> DataFrame:
    return A.sector_composition(current_positions(spark, root), _t(spark, root, "sector_map"))


def rebalance_to_benchmark(spark: SparkSession, root: str, benchmark: str = "SPY") -> DataFrame:
    return RB.rebalance_to_benchmark(current_positions(spark, root), _t(spark, root, "ledger"),
                                     _t(spark, root, "sector_map"), _t(spark, root, "sector_weights"), benchmark)


# ---------------------------------------------------------------------------
# Risk


def _risk_perf(spark: SparkSession, root: str, benchmark: str = RISK_BENCHMARK) -> DataFrame:
    base = performance_base_table(spark, root, RISK_START, RISK_END)
    return Q.with_benchmark(base, _t(spark, root, "prices"), benchmark)


def total_return_vs_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return R.total_return_vs_benchmark(_risk_perf(spark, root))


def annualised_return(spark: SparkSession, root: str) -> DataFrame:
    return R.annualised_return(R.total_return_vs_benchmark(_risk_perf(spark, root)))


def volatility_band(spark: SparkSession, root: str) -> DataFrame:
    return R.volatility_band(_risk_perf(spark, root))


def sharpe_ratio(spark: SparkSession, root: str, risk_free: float = 0.0) -> DataFrame:
    return R.sharpe_ratio(_risk_perf(spark, root), risk_free)


def drawdown_series(spark: SparkSession, root: str) -> DataFrame:
    return R.drawdown_series(_risk_perf(spark, root))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return R.max_drawdown(R.drawdown_series(_risk_perf(spark, root)))


def beta_to_benchmark(spark: SparkSession, root: str, benchmarks: tuple[str, ...] = ("SPY", "QQQ", "IWM")) -> DataFrame:
    per = None
    for b in benchmarks:
        perf = _risk_perf(spark, root, b).withColumn("benchmark", F.lit(b))
        per = perf if per is None else per.unionByName(perf)
    return R.beta_to_benchmark(per)


def rolling_metrics(spark: SparkSession, root: str, n: int = 21) -> DataFrame:
    return R.rolling_metrics(_risk_perf(spark, root), n)


def growth_of_value(spark: SparkSession, root: str, amount: float = 10000.0) -> DataFrame:
    return R.growth_of_value(_risk_perf(spark, root), amount)


def monthly_time_weighted_return(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_time_weighted_return(_risk_perf(spark, root))


def composite_monthly_return(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2024-12-31",
                             benchmark: str = "SPY") -> DataFrame:
    prices = _t(spark, root, "prices")
    bench = X.benchmark_daily_returns(prices, [benchmark]).where(F.col("date").between(start, end))
    perf = Q.with_benchmark(performance_base_table(spark, root, start, end), prices, benchmark)
    return R.composite_monthly_return(perf, bench)


def account_value_at_risk(spark: SparkSession, root: str, days: int = 250, level: float = 0.05) -> DataFrame:
    return R.account_value_at_risk(current_positions(spark, root), _t(spark, root, "prices"), days, level)


def holding_risk_contribution(spark: SparkSession, root: str, days: int = 250) -> DataFrame:
    return R.holding_risk_contribution(current_positions(spark, root), _t(spark, root, "prices"), days)


def sharpe_interval(spark: SparkSession, root: str, risk_free: float = 0.0) -> DataFrame:
    return R.sharpe_interval(_risk_perf(spark, root), risk_free)


def benchmark_mix(spark: SparkSession, root: str) -> DataFrame:
    return R.benchmark_mix(_risk_perf(spark, root), benchmark_daily_returns(spark, root))


def benchmark_equivalent_value(spark: SparkSession, root: str, end: str = "2024-12-31", benchmark: str = "SPY") -> DataFrame:
    return Q.benchmark_equivalent_value(_t(spark, root, "ledger"), _t(spark, root, "prices"), end, benchmark)


def account_period_report(spark: SparkSession, root: str, accounts: list[int] | None = None, start: str | None = None,
                          end: str | None = "2023-12-31", benchmark: str = "SPY") -> DataFrame:
    """One record per account: inception, return beside the benchmark's, contribution and every position's
    result.  The records are also written as JSON, and the positions as a quoted CSV file."""
    start, end = _period(spark, root, start, end)
    ledger, prices, iv = _ledger_prices(spark, root, accounts)
    # totals of every day and of every position: both read the same columns of the same rows, so that Spark moves
    # the holdings to their accounts once for the two
    days = C.period_positions(ledger, prices, start, end, iv)
    own = {c: F.when(C.is_invested(), F.col(c)) for c in ("shares", "close", "market_value")}
    by_day = days.groupBy("acct_num", "date").agg(F.sum("market_value").alias("held_value"),
                                                  F.sum(own["market_value"]).alias("invested_value"))
    by_ticker = C.contributing_days(days.withColumns(own)).groupBy("acct_num", "ticker").agg(*C.contribution_sums(), *Q.holding_ends())
    totals = write_table(by_day.unionByName(by_ticker, allowMissingColumns=True), "period_totals")
    values = totals.where(F.col("date").isNotNull()).select("acct_num", "date", F.col("held_value").alias("market_value"))
    held = totals.where(F.col("first_date").isNotNull())
    perf = Q.daily_performance(ledger, prices, start, end, benchmark, positions=values)
    sums, ends = (held.select("acct_num", "ticker", *columns) for columns in (
        ["weight", "total_return", "market_value", "contribution_dollar", "_mean_v", "_sum_c"],
        ["first_date", "last_date", "days_held", *[f"{side}_{c}" for side in ("start", "end") for c in (
            "shares", "price", "value")]]))
    contribution = C.contribution_summary(C.return_contribution(ledger, prices, start, end, sums=sums))
    results = write_table(Q.holdings_analysis(ledger, prices, start, end, held=ends)
                          .select("acct_num", *REPORTED_POSITION), "period_positions")
    listed = results.groupBy("acct_num").agg(F.array_sort(F.collect_list(F.struct(*REPORTED_POSITION))).alias("positions"))
    none = F.array().cast(listed.schema["positions"].dataType)
    report = (L.inception_date(ledger)
              .join(R.total_return_vs_benchmark(perf).select("acct_num", "total_return", "bench_return"), "acct_num", "left")
              .join(contribution.select("acct_num", F.col("total_bps").alias("contribution_bps"), "top_ticker",
                                        "worst_ticker"), "acct_num", "left")
              .join(listed, "acct_num", "left")
              .select("acct_num", "inception_date", "total_return", "bench_return", "contribution_bps", "top_ticker",
                      "worst_ticker", F.coalesce("positions", none).alias("positions")))
    report = write_table(report, "period_report")
    write_json_records(report, work_path(spark, "period_report_json"))
    columns = ["acct_num", *REPORTED_POSITION]
    EX.write_quoted_csv(results.select("acct_num", "ticker", EX.csv_line(columns).alias("line")),
                        work_path(spark, "period_positions_csv"), columns, ["acct_num", "ticker"])
    return report


def account_risk_dashboard(spark: SparkSession, root: str, risk_free: float = 0.0) -> DataFrame:
    """One row per account; the daily performance view feeds six metrics, so it
    is written once for the job instead of being derived in each of them."""
    ledger = _t(spark, root, "ledger")
    perf = write_table(_risk_perf(spark, root), "risk_performance")
    return R.account_risk_dashboard(L.account_list(ledger), L.inception_date(ledger),
                                    current_positions(spark, root), perf, risk_free)


# ---------------------------------------------------------------------------
# Ledger maintenance and checks


def search_transactions(spark: SparkSession, root: str, account: int | None = 39990592, ticker: str | None = "kz",
                        type_: str | None = None, date_from: str | None = None, date_to: str | None = None,
                        page: int | None = 3, page_size: int | None = 25) -> DataFrame:
    return L.search_transactions(_t(spark, root, "ledger"), account, ticker, type_, date_from, date_to, page, page_size)


def transaction_by_id(spark: SparkSession, root: str) -> DataFrame:
    return L.transaction_by_id(_t(spark, root, "ledger"), _t(spark, root, "ledger_changes").select("id"))


def _changes_snapshot(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Apply the change requests once per input and keep the resulting ledger
    snapshot and the outcome table; a rerun returns the written tables."""
    ledger, changes = _t(spark, root, "ledger"), _t(spark, root, "ledger_changes")
    version = input_fingerprint(spark, root, ["ledger", "ledger_changes"])
    base = f"{keyed_path(spark, 'ledger_snapshots', root)}/{version}"
    runs = finished_runs(spark, base, "ledger")
    run = runs[0] if runs else f"{base}/{uuid.uuid4().hex}"
    if not runs:  # the ledger is written last, so a run that was stopped before counts for nothing
        out, final = L.resolve_changes(ledger, changes)
        out.write.parquet(f"{run}/outcomes")
        final.write.parquet(f"{run}/ledger")
    return spark.read.schema(ledger.schema).parquet(f"{run}/ledger"), spark.read.parquet(f"{run}/outcomes")


def apply_ledger_changes(spark: SparkSession, root: str) -> DataFrame:
    return _changes_snapshot(spark, root)[0]


def ledger_change_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _changes_snapshot(spark, root)[1]


def record_ledger_history(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """The audit trail of ``ledger`` under JSON change requests (change_id, op, body), written as a table;
    bodies that are not a JSON object are quarantined."""
    changes, unreadable = parse_change_requests(requests)
    write_table(unreadable, "ledger_requests_quarantine")
    return write_table(L.ledger_audit_trail(ledger, changes), "ledger_history")


NIGHTLY_INPUTS = ["ledger", "ledger_changes", "ledger_upload", "prices", "price_history"]


def refreshed_tables(spark: SparkSession, root: str) -> str:
    """Folder with the ledger and prices after the nightly load, and all that it refused.

    The load always starts from the given tables and counts once its last table, the ledger, is complete; a
    run that was stopped before counts for nothing, so no edit or upload is ever applied twice."""
    base = f"{keyed_path(spark, 'nightly', root)}/{input_fingerprint(spark, root, NIGHTLY_INPUTS)}"
    runs = finished_runs(spark, base, "ledger")
    if runs:
        return runs[0]
    run = f"{base}/{uuid.uuid4().hex}"
    ledger, changes, upload, prices, history = (_t(spark, root, t) for t in NIGHTLY_INPUTS)
    records = write_table(PH.price_records(history), "price_records")
    PH.quarantined_fetches(history, records).write.parquet(f"{run}/price_quarantine")
    PH.merge_price_history(prices, PH.load_price_history(history, records)).write.parquet(f"{run}/prices")
    outcomes, edited = L.resolve_changes(ledger, changes)
    outcomes = write_table(outcomes, "outcomes", path=f"{run}/outcomes")
    lines = write_table(U.validate_upload_lines(upload), "ledger_upload_checked")
    files = write_table(U.upload_outcomes(lines, upload), "ledger_upload_outcomes")
    U.upload_rejects(upload, lines, files).write.parquet(f"{run}/upload_rejects")
    taken = ledger.select("id").unionByName(outcomes.select(F.greatest("id", "new_id").alias("id")))
    appended = U.ingest_ledger_upload(upload, taken, lines, files).withColumnRenamed("new_id", "id")
    edited.unionByName(appended.select(edited.columns)).write.parquet(f"{run}/ledger")
    return run


def nightly_ledger_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load prices, edits and uploads; report every account's rows, cash and holdings value before and after."""
    run = refreshed_tables(spark, root)
    sides = [Q.account_totals(Q.position_totals(ledger), X.latest_price_per_ticker(prices)) for ledger, prices in (
        (_t(spark, root, "ledger"), _t(spark, root, "prices")),
        (spark.read.parquet(f"{run}/ledger"), spark.read.parquet(f"{run}/prices")))]
    return Q.totals_before_after(*sides)


def restated_daily_values(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-06-30",
                          benchmark: str = "SPY") -> DataFrame:
    """Daily account values that the nightly load changes afterwards.  The daily performance after the load
    is written as the table that takes the place of the old one."""
    run = refreshed_tables(spark, root)
    before = Q.with_benchmark(performance_base_table(spark, root, start, end), _t(spark, root, "prices"), benchmark)
    after = Q.daily_performance(spark.read.parquet(f"{run}/ledger"), spark.read.parquet(f"{run}/prices"), start, end,
                                benchmark)
    return Q.restated_values(before, write_by_account(after, "daily_performance", order=["date"]))


def register_logins(spark: SparkSession, root: str) -> DataFrame:
    """Append users for unknown Google accounts to the maintained users table;
    returns every user this job added for the input, so a rerun adds nobody."""
    users, logins = _t(spark, root, "users"), _t(spark, root, "logins")
    added_path = keyed_path(spark, "users_added", root)
    known = users
    if has_data(spark, added_path):
        known = users.unionByName(spark.read.schema(users.schema).parquet(added_path))
    new = L.register_logins(known, logins)
    new.write.mode("append").parquet(added_path)
    return spark.read.schema(users.schema).parquet(added_path)


def duplicate_trades(spark: SparkSession, root: str) -> DataFrame:
    return L.duplicate_trades(_t(spark, root, "ledger"))


def ledger_quality_report(spark: SparkSession, root: str) -> DataFrame:
    ledger, prices = _t(spark, root, "ledger"), _t(spark, root, "prices")
    return L.ledger_quality_report(ledger, X.unpriced_trades(ledger, prices))


def filter_rows_by_terms(spark: SparkSession, root: str, terms: dict[str, str] | None = None) -> DataFrame:
    return L.filter_rows_by_terms(_t(spark, root, "ledger"), terms)


def sort_mixed_values(spark: SparkSession, root: str, column: str = "shares") -> DataFrame:
    """Uploaded data lines ordered by one of their CSV fields, numbers by value
    before other texts case-blind."""
    lines = U.validate_upload_lines(_t(spark, root, "ledger_upload"))
    return L.sort_mixed_values(lines.select("upload_id", "line_no", F.col(column).alias("value")), "value",
                               ["upload_id", "line_no"])


# ---------------------------------------------------------------------------
# Uploads


def ingest_ledger_upload(spark: SparkSession, root: str) -> DataFrame:
    """Validate new uploads and append their accepted rows to the ledger appends; rejected lines and a report
    per upload are written beside them.

    Each run writes to a folder of its own, the reports last.  A run that was stopped before has no complete
    reports, counts for nothing, and its uploads are taken again; finished uploads are never taken twice.
    """
    upload, ledger = _t(spark, root, "ledger_upload"), _t(spark, root, "ledger")
    base = keyed_path(spark, "ledger_uploads", root)
    runs = finished_runs(spark, base, "reports")
    pending, ids = upload, ledger.select("id")
    if runs:
        done = spark.read.parquet(*(f"{run}/reports" for run in runs)).select("upload_id")
        pending = upload.join(done, "upload_id", "left_anti")
        ids = ids.union(spark.read.parquet(*(f"{run}/appended" for run in runs)).select("new_id"))
    if not runs or not pending.isEmpty():
        run = f"{base}/{uuid.uuid4().hex}"
        # each line and file is checked once; the three outputs read the checked lines and the files' outcomes
        lines = write_table(U.validate_upload_lines(pending), "ledger_upload_checked")
        files = write_table(U.upload_outcomes(lines, pending), "ledger_upload_outcomes")
        U.ingest_ledger_upload(pending, ids, lines, files).write.parquet(f"{run}/appended")
        U.upload_rejects(pending, lines, files).write.parquet(f"{run}/rejects")
        U.upload_report(pending, lines, files).write.parquet(f"{run}/reports")
        runs = [*runs, run]
    mine = upload.select("upload_id").distinct()
    return spark.read.parquet(*(f"{run}/appended" for run in runs)).join(mine, "upload_id", "left_semi")


def append_unrecorded_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Append only those uploaded lines that repeat neither a ledger row nor a line of an earlier upload.

    Returns every accepted line with the row that it repeats, if any.  As in ``ingest_ledger_upload``, a run
    counts once its last table, the uploads it took, is complete, so no line is ever appended twice."""
    upload, ledger = _t(spark, root, "ledger_upload"), _t(spark, root, "ledger")
    base = keyed_path(spark, "unrecorded_uploads", root)
    runs = finished_runs(spark, base, "uploads")
    pending, ids = upload.select("upload_id").distinct(), ledger.select("id")
    if runs:
        pending = pending.join(spark.read.parquet(*(f"{run}/uploads" for run in runs)), "upload_id", "left_anti")
        ids = ids.union(spark.read.parquet(*(f"{run}/appended" for run in runs)).select("new_id"))
    if not runs or not pending.isEmpty():
        run = f"{base}/{uuid.uuid4().hex}"
        checked = write_table(U.validate_upload_lines(upload), "ledger_upload_checked")
        accepted = write_table(U.accepted_upload_rows(upload, checked), "ledger_upload_accepted")
        lines = accepted.join(pending, "upload_id", "left_semi")
        matched = write_table(M.repeated_lines(lines, ledger, accepted), "lines", path=f"{run}/lines")
        new = lines.join(matched.where("NOT repeated"), ["upload_id", "line_no"], "left_semi")
        U.with_new_ids(new, ids).write.parquet(f"{run}/appended")
        pending.write.parquet(f"{run}/uploads")
        runs = [*runs, run]
    return (spark.read.parquet(*(f"{run}/lines" for run in runs))
            .join(upload.select("upload_id").distinct(), "upload_id", "left_semi"))


def upload_report(spark: SparkSession, root: str) -> DataFrame:
    return U.upload_report(_t(spark, root, "ledger_upload"))


def upload_rejects(spark: SparkSession, root: str) -> DataFrame:
    return U.upload_rejects(_t(spark, root, "ledger_upload"))


# ---------------------------------------------------------------------------
# Price history


def load_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily history; unusable bodies are written to a quarantine table."""
    history = _t(spark, root, "price_history")
    records = write_table(PH.price_records(history), "price_records")
    write_table(PH.quarantined_fetches(history, records), "price_history_quarantine")
    return write_table(PH.load_price_history(history, records), "price_history_daily")


def merge_price_history(spark: SparkSession, root: str) -> DataFrame:
    """A new price snapshot with the loaded history upserted; rerunning the
    merge on its own output with the same history changes nothing."""
    loaded = PH.load_price_history(_t(spark, root, "price_history"))
    merged = PH.merge_price_history(_t(spark, root, "prices"), loaded)
    return write_table(merged, "prices_snapshot")


# ---------------------------------------------------------------------------
# Statements and fragments


def extract_statement_holdings(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_statement_holdings(_t(spark, root, "statements"))


def correct_statement_tickers(spark: SparkSession, root: str) -> DataFrame:
    return E.correct_statement_tickers(_t(spark, root, "statements"), _t(spark, root, "prices"),
                                       position_intervals(spark, root))


def cluster_fragment_rows(spark: SparkSession, root: str) -> DataFrame:
    return E.cluster_fragment_rows(_t(spark, root, "text_fragments"))


def segment_fragment_rows(spark: SparkSession, root: str) -> DataFrame:
    return E.segment_fragment_rows(_t(spark, root, "text_fragments"))


def parse_fragment_holdings(spark: SparkSession, root: str) -> DataFrame:
    return E.parse_fragment_holdings(_t(spark, root, "text_fragments"))


def statement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return E.statement_reconciliation(_t(spark, root, "statements"), _t(spark, root, "ledger"))


# ---------------------------------------------------------------------------
# Load-test logs and sketches


def request_stats(spark: SparkSession, root: str) -> DataFrame:
    """Run statistics, written as JSON records and read back."""
    stats = LT.request_stats(_t(spark, root, "request_log"))
    path = work_path(spark, "request_stats")
    stats.write.mode("errorifexists").json(path)
    return spark.read.schema(stats.schema).json(path)


def failed_requests(spark: SparkSession, root: str) -> DataFrame:
    return LT.failed_requests(_t(spark, root, "request_log"))


def approx_response_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return LT.approx_response_quantiles(_t(spark, root, "request_log"))


def approx_distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    return LT.approx_distinct_tickers(_t(spark, root, "ledger"))


def heavy_hitter_tickers(spark: SparkSession, root: str) -> DataFrame:
    return LT.heavy_hitter_tickers(_t(spark, root, "ledger"))


def stored_summaries(spark: SparkSession, root: str, table: str, summarise) -> DataFrame:
    """Daily summaries of a table, kept across its versions.

    A version not seen yet is summarised and stored as one more load; for each day the latest load that holds it
    counts, so loading a day again replaces its summary and leaves all other days alone."""
    base = keyed_path(spark, f"{table}_summaries", root)
    version, runs = input_fingerprint(spark, root, [table]), finished_runs(spark, base, "summaries")
    if not any(f"/{version}-" in run for run in runs):
        run = f"{base}/{version}-{uuid.uuid4().hex}"
        load = summarise(_t(spark, root, table)).withColumn("load", F.lit(len(runs) + 1))
        load.repartitionByRange("day").sortWithinPartitions("day").write.parquet(f"{run}/summaries")
        runs = [*runs, run]
    return S.latest_loads(spark.read.parquet(*(f"{run}/summaries" for run in runs)))


def response_times_by_period(spark: SparkSession, root: str, periods: list[tuple[str, str]] | None = None) -> DataFrame:
    """Response times per endpoint in each period; by default the months of 2024 and the whole year."""
    months = [(f"2024-{m:02}-01", f"2024-{m:02}-{calendar.monthrange(2024, m)[1]}") for m in range(1, 13)]
    return S.response_times_by_period(stored_summaries(spark, root, "request_log", S.response_summaries),
                                      periods or [*months, ("2024-01-01", "2024-12-31")])


def traded_tickers_by_period(spark: SparkSession, root: str, periods: list[tuple[str, str]] | None = None) -> DataFrame:
    """Rows and distinct tickers per account in each period; by default the years 2016 to 2024 and all of them."""
    years = [(f"{y}-01-01", f"{y}-12-31") for y in range(2016, 2025)]
    return S.traded_tickers_by_period(stored_summaries(spark, root, "ledger", S.ticker_summaries),
                                      periods or [*years, ("2016-01-01", "2024-12-31")])


# ---------------------------------------------------------------------------
# Export


def export_quoted_csv(spark: SparkSession, root: str) -> DataFrame:
    """Current positions as quoted CSV lines, also written as one CSV file with
    the header line first."""
    lines = EX.quoted_csv_lines(current_positions(spark, root), EXPORT_COLUMNS, ["acct_num", "ticker"])
    written = write_table(lines, "export_lines")
    EX.write_quoted_csv(written, work_path(spark, "export_csv"), EXPORT_COLUMNS, ["acct_num", "ticker"])
    return written


def months_before(day: dt.date, months: int) -> dt.date:
    """The same day some months earlier, or the last one of a month that lacks it."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def publish_account_reports(spark: SparkSession, root: str, accounts: int | list[int] | None = None,
                            start: str | None = None, end: str | None = None) -> DataFrame:
    """The daily, asset, month and contribution reports as one CSV file per report and account; returns their lines.

    Without ``end`` they run to the latest price; without ``start`` they go back a year, the asset report a month
    and the month report to the start of the year before the last."""
    last = dt.date.fromisoformat(end) if end else _t(spark, root, "prices").agg(F.max("date")).first()[0]
    last = last or dt.date(1970, 1, 1)  # no prices, no reports
    year_back, month_back = (start or str(months_before(last, n)) for n in (12, 1))
    end, first_year = str(last), int(start[:4]) if start else last.year - 2
    lines = [
        EX.account_files(daily_performance(spark, root, year_back, end, account=accounts), "daily_performance", "date"),
        EX.account_files(asset_performance(spark, root, month_back, end, accounts), "asset_performance", "gain_loss", True),
        EX.account_files(return_contribution(spark, root, year_back, end, accounts), "return_contribution",
                         "contribution_bps", True)]
    if last.year > 1970:
        lines.append(EX.account_files(monthly_performance(spark, root, first_year, last.year, accounts),
                                      "monthly_performance", "month"))
    written = write_table(reduce(DataFrame.unionByName, lines), "account_report_lines")
    EX.write_account_files(written, work_path(spark, "account_reports"))
    return written
