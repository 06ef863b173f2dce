"""Risk and return metrics over each account's daily performance series.

Every metric is an aggregate or a window partitioned by account over day-level
rows (one row per account and return day), so a partition holds one account's
calendar.  Compounding uses the exact running product rather than exp/log sums,
which would fail on a return of -100 %.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.columns import BENCHMARKS, ratio
from folioflow.functions.mixes import closest_mix_column
from folioflow.functions.rates import spread_for_solving
from folioflow.functions.resampling import ratio_range_column
from folioflow.operators.performance import CURRENT_POSITIONS_SQL
from folioflow.operators.prices import distinct_prices

TRADING_DAYS = 252
# Cut points of the volatility risk band (annualised volatility).
RISK_BANDS = [(0.10, "low"), (0.20, "moderate"), (0.30, "high")]
RISK_BAND_TOP = "very high"


def return_days(perf: DataFrame) -> DataFrame:
    """Rows of a daily performance table that carry a portfolio return."""
    return perf.where(F.col("pct_return").isNotNull())


def total_return_vs_benchmark(perf: DataFrame) -> DataFrame:
    days = return_days(perf)
    out = days.groupBy("acct_num").agg(
        F.count(F.lit(1)).alias("days"),
        (F.product(1 + F.col("pct_return")) - 1).alias("total_return"),
        (F.product(1 + F.col("bench_return")) - 1).alias("bench_return"))
    return out.withColumn("difference", F.col("total_return") - F.col("bench_return"))


def _annualise(total: Column, days: Column) -> Column:
    return F.when(1 + total > 0, F.pow(1 + total, F.lit(float(TRADING_DAYS)) / days) - 1)


def annualised_return(totals: DataFrame) -> DataFrame:
    return totals.select("acct_num", "days", _annualise(F.col("total_return"), F.col("days")).alias("annualised"),
                         _annualise(F.col("bench_return"), F.col("days")).alias("bench_annualised"))


def risk_band(vol: Column) -> Column:
    expr = None
    for cut, label in RISK_BANDS:
        expr = F.when(vol < cut, label) if expr is None else expr.when(vol < cut, label)
    return expr.otherwise(RISK_BAND_TOP)


def volatility_band(perf: DataFrame) -> DataFrame:
    root = math.sqrt(TRADING_DAYS)
    out = return_days(perf).groupBy("acct_num").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.stddev_samp("pct_return") * root).alias("volatility"),
        (F.stddev_samp("bench_return") * root).alias("bench_volatility"))
    return out.where(F.col("_n") >= 2).select("acct_num", "volatility", "bench_volatility",
                                              risk_band(F.col("volatility")).alias("risk_band"))


def sharpe_ratio(perf: DataFrame, risk_free: float = 0.0) -> DataFrame:
    out = return_days(perf).groupBy("acct_num").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.col("pct_return") - risk_free / TRADING_DAYS).alias("_mean"),
        F.stddev_samp("pct_return").alias("_sd"))
    sharpe = F.when(F.col("_sd") != 0, F.col("_mean") / F.col("_sd") * math.sqrt(TRADING_DAYS))
    return out.where(F.col("_n") >= 2).select("acct_num", sharpe.alias("sharpe"))


def drawdown_series(perf: DataFrame) -> DataFrame:
    w = Window.partitionBy("acct_num").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idx = return_days(perf).select("acct_num", "date", F.product(1 + F.col("pct_return")).over(w).alias("index"))
    peak = F.greatest(F.lit(1.0), F.max("index").over(w))
    return (idx.withColumn("peak", peak)
            .withColumn("drawdown", F.col("index") / F.col("peak") - 1))


def max_drawdown(series: DataFrame) -> DataFrame:
    trough = series.groupBy("acct_num").agg(
        F.min("drawdown").alias("max_drawdown"),
        F.min_by("date", F.struct("drawdown", "date")).alias("trough_date"),
        F.min_by("peak", F.struct("drawdown", "date")).alias("_peak"))
    j = series.join(trough, "acct_num")
    at_peak = (F.col("date") <= F.col("trough_date")) & (F.col("index") == F.col("peak"))
    after = F.col("date") > F.col("trough_date")
    recovered = after & (F.col("index") >= F.col("_peak"))
    found = j.groupBy("acct_num").agg(
        F.max(F.when(at_peak, F.col("date"))).alias("peak_date"),
        F.min(F.when(recovered, F.col("date"))).alias("recovery_date"))
    j2 = j.join(found, "acct_num")
    days = j2.groupBy("acct_num").agg(
        F.count_if(after & (F.col("date") <= F.col("recovery_date"))).alias("_days"))
    out = trough.join(found, "acct_num").join(days, "acct_num")
    return out.select("acct_num", F.coalesce(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
                      "peak_date", "trough_date", "recovery_date",
                      F.when(F.col("recovery_date").isNotNull(), F.col("_days")).alias("recovery_days"))


def beta_to_benchmark(perf_by_benchmark: DataFrame) -> DataFrame:
    """Beta and correlation per (acct_num, benchmark); the input carries a
    ``benchmark`` column next to each daily performance row."""
    rows = perf_by_benchmark.where(F.col("pct_return").isNotNull() & F.col("bench_return").isNotNull())
    out = rows.groupBy("acct_num", "benchmark").agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_samp("pct_return", "bench_return").alias("_cov"),
        F.var_samp("bench_return").alias("_vb"),
        F.var_samp("pct_return").alias("_vp"))
    beta = F.when(F.col("_vb") != 0, F.col("_cov") / F.col("_vb"))
    corr = ratio(F.col("_cov"), F.sqrt("_vb") * F.sqrt("_vp"))  # NULL if either never moves
    return out.where(F.col("days") >= 2).select("acct_num", "benchmark", "days", beta.alias("beta"),
                                                corr.alias("correlation"))


def rolling_metrics(perf: DataFrame, n: int = 21) -> DataFrame:
    w = Window.partitionBy("acct_num").orderBy("date").rowsBetween(-(n - 1), Window.currentRow)
    r, b = F.col("pct_return"), F.col("bench_return")
    out = return_days(perf).select(
        "acct_num", "date",
        F.count(F.lit(1)).over(w).alias("_n"),
        (F.product(1 + r).over(w) - 1).alias("rolling_return"),
        (F.stddev_samp(r).over(w) * math.sqrt(TRADING_DAYS)).alias("rolling_volatility"),
        F.covar_samp(r, b).over(w).alias("_cov"),
        F.var_samp(b).over(w).alias("_vb"))
    return out.where(F.col("_n") == n).select(
        "acct_num", "date", "rolling_return", "rolling_volatility",
        F.when(F.col("_vb") != 0, F.col("_cov") / F.col("_vb")).alias("rolling_beta"))


def growth_of_value(perf: DataFrame, amount: float = 10000.0) -> DataFrame:
    w = Window.partitionBy("acct_num").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return return_days(perf).select(
        "acct_num", "date",
        (F.lit(amount) * F.product(1 + F.col("pct_return")).over(w)).alias("portfolio_value"),
        (F.lit(amount) * F.product(1 + F.col("bench_return")).over(w)).alias("benchmark_value"))


def composite_monthly_return(perf: DataFrame, bench: DataFrame) -> DataFrame:
    """Per month the return of all accounts together, weighted by their value before the month, the spread of
    their returns, and the benchmark's return over all its days (``bench``: date, daily_return)."""
    month = F.date_format("date", "yyyy-MM").alias("month")
    per = perf.groupBy("acct_num", month).agg(
        F.count("pct_return").alias("days"), (F.product(1 + F.col("pct_return")) - 1).alias("r"),
        F.max_by("total_value", "date").alias("last"))
    base = F.lag("last").over(Window.partitionBy("acct_num").orderBy("month"))
    taking = per.withColumn("base", base).where((F.col("base") > 0) & (F.col("days") > 0))
    months = taking.groupBy("month").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("base").cast("decimal(38,5)").alias("assets"),
        (F.sum(F.col("base").cast("double") * F.col("r")) / F.sum("base").cast("double")).alias("composite_return"),
        F.stddev_samp("r").alias("dispersion"))
    bench_months = bench.groupBy(month).agg((F.product(1 + F.col("daily_return")) - 1).alias("bench_return"))
    return months.join(bench_months, "month", "left")


def recent_returns(prices: DataFrame, days: int) -> tuple[DataFrame, Column]:
    """Per ticker an array of its returns on the latest ``days`` market days, 0 where it has none; and those days."""
    recent = prices.select("date").distinct().orderBy(F.col("date").desc()).limit(days)
    calendar = recent.agg(F.array_sort(F.collect_list("date"))).scalar()
    by_day = Window.partitionBy("ticker").orderBy("date")
    moves = distinct_prices(prices).select(
        "ticker", "date", (ratio(F.col("close"), F.lag("close").over(by_day)) - 1).alias("r"))
    moves = (moves.join(F.broadcast(recent), "date", "left_semi").groupBy("ticker")
             .agg(F.map_from_entries(F.collect_list(F.struct("date", "r"))).alias("moves")))
    return moves.withColumn("calendar", calendar).select("ticker", F.transform(
        "calendar", lambda day: F.coalesce(F.try_element_at("moves", day), F.lit(0.0))).alias("returns")), calendar


def account_value_at_risk(positions: DataFrame, prices: DataFrame, days: int = 250, level: float = 0.05) -> DataFrame:
    """What each account's current positions would have gained or lost on each of the latest ``days`` market
    days: value at risk and expected shortfall at ``level``, and the worst day.

    Each ticker's returns form one array of ``days`` values, so positions meet them in one row per ticker."""
    returns, calendar = recent_returns(prices, days)
    results = (positions.join(returns, "ticker").select("acct_num", "market_value", F.posexplode("returns"))
               .groupBy("acct_num", "pos").agg(F.sum("market_value").alias("value"),
                                               F.sum(F.col("market_value").cast("double") * F.col("col")).alias("result")))
    worst_first = F.array_sort(F.collect_list(F.struct("result", "pos")))
    per = results.groupBy("acct_num").agg(F.max("value").alias("value"), worst_first.alias("results"))
    n = F.size("results")
    cut = F.floor(F.lit(level) * n).cast("int")
    tail = F.aggregate(F.slice("results", 1, cut + 1), F.lit(0.0), lambda total, x: total + x["result"])
    return per.select(
        "acct_num", F.col("value").cast("decimal(38,2)").alias("value"), n.alias("days"),
        (-F.get("results", cut)["result"]).alias("value_at_risk"), (-tail / (cut + 1)).alias("expected_shortfall"),
        F.get(calendar, F.get("results", F.lit(0))["pos"]).alias("worst_day"),
        F.get("results", F.lit(0))["result"].alias("worst_result"))


def holding_risk_contribution(positions: DataFrame, prices: DataFrame, days: int = 250) -> DataFrame:
    """How much each current position adds to the volatility of its account, in money.

    A position's contribution is its covariance with the account's result over the account's deviation, so an
    account's contributions sum to its ``account_risk``.  Both sides keep their deviations from the mean as one
    array of ``days`` values: no matrix of all pairs of tickers is built, and each position needs one product."""
    def deviations(values: Column) -> Column:
        mean = F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values)
        return F.transform(values, lambda x: x - mean)

    def covariance(a: Column | str, b: Column | str) -> Column:
        products = F.zip_with(a, b, lambda x, y: x * y)
        return F.when(F.size(a) > 1, F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / (F.size(a) - 1))

    returns, _ = recent_returns(prices, days)
    moves = (returns.select("ticker", deviations(F.col("returns")).alias("moves"))
             .withColumn("volatility", F.sqrt(covariance("moves", "moves")) * math.sqrt(TRADING_DAYS)))
    held = positions.select("acct_num", "ticker", "market_value").join(moves, "ticker")
    results = (held.select("acct_num", F.col("market_value").cast("double").alias("value"), F.posexplode("moves"))
               .groupBy("acct_num", "pos").agg(F.sum(F.col("value") * F.col("col")).alias("result"))
               .groupBy("acct_num").agg(F.array_sort(F.collect_list(F.struct("pos", "result"))).alias("results"))
               .select("acct_num", F.col("results.result").alias("results"))
               .withColumn("deviation", F.sqrt(covariance("results", "results"))))
    share = (F.col("market_value").cast("double") * covariance("moves", "results") / F.nullif("deviation", F.lit(0.0)))
    risk = F.col("deviation") * math.sqrt(TRADING_DAYS)
    return held.join(results, "acct_num").select(
        "acct_num", "ticker", "market_value", "volatility", (share * math.sqrt(TRADING_DAYS)).alias("contribution"),
        (share / F.nullif("deviation", F.lit(0.0))).alias("share"), risk.alias("account_risk"))


def sharpe_interval(perf: DataFrame, risk_free: float = 0.0) -> DataFrame:
    """The Sharpe ratio of every account with the range that 95 % of resampled periods give it.

    A group holds one account's days, and its result doesn't depend on their order."""
    excess = F.col("pct_return") - risk_free / TRADING_DAYS
    days = return_days(perf).groupBy("acct_num").agg(F.collect_list(excess).alias("excess")).where(F.size("excess") > 1)
    ranges = spread_for_solving(days, ["acct_num"]).select(
        "acct_num", F.size("excess").cast("long").alias("days"), ratio_range_column(F.col("excess")).alias("found"))
    return ranges.select("acct_num", "days", *[
        (F.col("found")[i] * math.sqrt(TRADING_DAYS)).alias(name) for i, name in enumerate(("sharpe", "low", "high"))])


def benchmark_mix(perf: DataFrame, funds: DataFrame) -> DataFrame:
    """The mix of benchmark funds and cash whose daily returns come closest to an account's.

    ``funds`` holds date and daily_return of each benchmark.  Sums of products over the days are all that the
    solver needs, so an account's days are never gathered."""
    names = [name.lower() for name in BENCHMARKS]
    by_day = funds.groupBy("date").pivot("benchmark", BENCHMARKS).agg(F.max("daily_return"))
    days = return_days(perf).join(F.broadcast(by_day.dropna()), "date")  # one row per calendar day
    series = [*(F.col(fund) for fund in BENCHMARKS), F.col("pct_return")]
    sums = days.groupBy("acct_num").agg(F.count(F.lit(1)).alias("days"), F.array(*[
        F.sum(a * b) for a in series for b in series]).alias("products"))
    best = sums.select("acct_num", "days", closest_mix_column(F.col("products"), F.col("days")).alias("mix"))
    return best.select("acct_num", "days", *[F.col("mix")[i].alias(name) for i, name in
                                             enumerate([*names, "cash", "error"])])


def account_risk_dashboard(accounts: DataFrame, inception: DataFrame, current: DataFrame, perf: DataFrame,
                           risk_free: float = 0.0) -> DataFrame:
    """One row per account combining inception, current value and the risk
    metrics of its daily performance; metrics without a source row are NULL."""
    totals = total_return_vs_benchmark(perf)
    value = current.groupBy("acct_num").agg(F.sum("market_value").cast("decimal(38,2)").alias("_cv"))
    beta = beta_to_benchmark(perf.withColumn("benchmark", F.lit("SPY"))).select("acct_num", "beta")
    out = (accounts.select("acct_num")
           .join(inception, "acct_num", "left")
           .join(value, "acct_num", "left")
           .join(totals.select("acct_num", "total_return", "bench_return"), "acct_num", "left")
           .join(annualised_return(totals).select("acct_num", "annualised"), "acct_num", "left")
           .join(volatility_band(perf).select("acct_num", "volatility"), "acct_num", "left")
           .join(sharpe_ratio(perf, risk_free), "acct_num", "left")
           .join(max_drawdown(drawdown_series(perf)).select("acct_num", "max_drawdown"), "acct_num", "left")
           .join(beta, "acct_num", "left"))
    return out.select("acct_num", "inception_date",
                      F.coalesce(F.col("_cv"), F.lit(0).cast("decimal(38,2)")).alias("current_value"),
                      "total_return", "bench_return", "annualised", "volatility", "sharpe", "max_drawdown", "beta")


def monthly_time_weighted_return(perf: DataFrame) -> DataFrame:
    """Per account and calendar month of a daily performance table: closing
    value (last day's total value), external flows, and the portfolio's and the
    benchmark's compounded daily returns over the month's return days."""
    month = F.date_format("date", "yyyy-MM")
    r = F.col("pct_return")
    out = perf.groupBy("acct_num", month.alias("month")).agg(
        F.max("date").alias("last_date"),
        F.max_by("total_value", "date").alias("closing_value"),
        F.sum("external_cf").cast("decimal(38,2)").alias("external_flows"),
        F.count(r).alias("return_days"),
        (F.product(F.when(r.isNotNull(), 1 + r)) - 1).alias("twr"),
        (F.product(F.when(r.isNotNull(), 1 + F.col("bench_return"))) - 1).alias("bench_twr"))
    return out.withColumn("active", F.col("twr") - F.col("bench_twr"))


# Reference SQL (DuckDB dialect, tables as views under their names).
HOLDING_RISK_CONTRIBUTION_SQL = f"""
WITH px AS (SELECT DISTINCT ticker, date, close FROM prices),
cal AS (SELECT DISTINCT date FROM px ORDER BY date DESC LIMIT 250),
ret AS (SELECT ticker, date, CAST(close AS DOUBLE) / NULLIF(CAST(LAG(close) OVER (PARTITION BY ticker ORDER BY date)
               AS DOUBLE), 0) - 1 AS r FROM px),
held AS ({CURRENT_POSITIONS_SQL}),
res AS (SELECT acct_num, held.ticker, cal.date, market_value, COALESCE(r, 0) AS r, CAST(market_value AS DOUBLE) * COALESCE(r, 0) AS x
        FROM held CROSS JOIN cal LEFT JOIN ret ON ret.ticker = held.ticker AND ret.date = cal.date),
tot AS (SELECT *, SUM(x) OVER (PARTITION BY acct_num, date) AS y FROM res),
per AS (SELECT acct_num, ticker, market_value, STDDEV_SAMP(r) * sqrt(252) AS volatility, COVAR_SAMP(x, y) AS c, STDDEV_SAMP(y) AS s
        FROM tot GROUP BY ALL)
SELECT acct_num, ticker, market_value, volatility, c / NULLIF(s, 0) * sqrt(252) AS contribution,
       c / NULLIF(s, 0) / NULLIF(s, 0) AS share, s * sqrt(252) AS account_risk FROM per
"""

ACCOUNT_VALUE_AT_RISK_SQL = f"""
WITH px AS (SELECT DISTINCT ticker, date, close FROM prices),
cal AS (SELECT DISTINCT date FROM px ORDER BY date DESC LIMIT 250),
ret AS (SELECT ticker, date, CAST(close AS DOUBLE) / NULLIF(CAST(LAG(close) OVER (PARTITION BY ticker ORDER BY date)
               AS DOUBLE), 0) - 1 AS r FROM px),
held AS ({CURRENT_POSITIONS_SQL}),
res AS (SELECT acct_num, cal.date, SUM(market_value) AS value,
               SUM(CAST(market_value AS DOUBLE) * COALESCE(r, 0)) AS result
        FROM held CROSS JOIN cal LEFT JOIN ret ON ret.ticker = held.ticker AND ret.date = cal.date GROUP BY ALL),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY acct_num ORDER BY result, date) - 1 AS k,
                  FLOOR(0.05 * COUNT(*) OVER (PARTITION BY acct_num)) AS cut FROM res)
SELECT acct_num, MAX(value) AS value, COUNT(*) AS days, -MAX(result) FILTER (WHERE k = cut) AS value_at_risk,
       -AVG(result) FILTER (WHERE k <= cut) AS expected_shortfall, MAX(date) FILTER (WHERE k = 0) AS worst_day,
       MIN(result) AS worst_result
FROM ranked GROUP BY acct_num
"""
