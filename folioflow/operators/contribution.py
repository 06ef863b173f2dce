"""Contribution to return per ticker, its roll-ups, dividend-adjusted returns,
and per-position cash-flow runs with their internal rate of return.

Per-account day totals are computed once with a grouped aggregate and joined
back on (acct_num, date); per-position series use windows partitioned by
(acct_num, ticker) over priced days, so each window partition is bounded by the
price calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.columns import CASH_TICKER, MONEY_TOTAL, VALUE, has_ticker, is_dividend, nz, ratio, value
from folioflow.functions.rates import irr_column, spread_for_solving
from folioflow.operators.positions import DAILY_POSITIONS_SQL as _DP_SQL
from folioflow.operators.positions import (
    daily_positions, days_before, each_day, position_intervals, quarterly_holdings, where_held,
)
from folioflow.operators.prices import distinct_prices, latest_price_per_ticker, price_day_lookup

DAYS_IN_QUARTER = 92


def _d(x) -> Column:
    return F.lit(str(x)).cast("date")


def sector_of(sector_map: DataFrame) -> DataFrame:
    """One sector per ticker (repeated map rows are copies)."""
    return sector_map.groupBy("ticker").agg(F.max("sector").alias("sector"))


def with_sector(df: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Attach the ticker's sector, 'Other' when unmapped."""
    return (df.join(sector_of(sector_map), "ticker", "left")
            .withColumn("sector", F.coalesce(F.col("sector"), F.lit("Other"))))


def best_by(value: str, label: str = "ticker") -> Column:
    """Label with the largest value; ties to the alphabetically first label."""
    return F.min_by(label, F.when(F.col(value).isNotNull(), F.struct(-F.col(value), F.col(label))))


def worst_by(value: str, label: str = "ticker") -> Column:
    """Label with the smallest value; ties to the alphabetically first label."""
    return F.min_by(label, F.when(F.col(value).isNotNull(), F.struct(F.col(value), F.col(label))))


def period_calendar(prices: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The closes of a period, each with the ticker's close of its price day before in the period."""
    px = distinct_prices(prices.where(F.col("date").between(_d(start), _d(end))))
    tw = Window.partitionBy("ticker").orderBy("date")
    return px.select("ticker", "date", "close", F.lag("close").over(tw).alias("prev_close"))


def period_positions(ledger: DataFrame, prices: DataFrame, start: dt.date | str, end: dt.date | str,
                     intervals: DataFrame | None = None) -> DataFrame:
    """Daily positions partitioned by account, with the ticker's close of its price day before in the period."""
    return daily_positions(ledger, prices, start, end, intervals=intervals,
                           calendar=period_calendar(prices, start, end), by_account=True)


def is_invested() -> Column:
    """Long holding other than the cash sweep."""
    return (F.col("shares") > 0) & (F.col("ticker") != CASH_TICKER)


def contributing_days(invested: DataFrame) -> DataFrame:
    """Days of ``period_positions`` with their contribution to the day's result (``contrib``) and the account's
    value (``V``) and result (``C``) of the day.  Rows without shares and value count for nothing."""
    earlier = Window.partitionBy("acct_num", "ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    counts = F.col("market_value").isNotNull()
    r = F.when(counts, F.coalesce(ratio(F.col("close"), F.col("prev_close")) - 1, F.lit(0.0)))
    h = invested.withColumn("contrib", F.last("market_value", ignorenulls=True).over(earlier).cast("double") * r)
    day = Window.partitionBy("acct_num", "date")
    return h.withColumns({name: F.when(counts, F.sum(c).over(day)) for name, c in (("V", "market_value"), ("C", "contrib"))})


def contributions_of(holdings: DataFrame) -> DataFrame:
    """``contributing_days`` of the invested ``quarterly_holdings`` of accounts.

    Only holdings are sorted, never their days.  The day before a holding's first is found per holding, and the
    totals of a group of accounts meet its holdings as one row."""
    upto = days_before(F.date_add("hi", 1))
    held = (holdings.withColumn("shares", F.when(is_invested(), F.col("shares")))
            .withColumns({"_first": days_before(F.col("lo")), "_shares": F.col("shares").cast("double"),
                          "_last_value": value("shares", F.get("_closes", upto)).cast("double")})
            .where(F.col("acct_num").isNotNull() & F.col("shares").isNotNull() & (F.col("_first") < upto)))
    earlier = Window.partitionBy("account_group", "acct_num", "ticker").orderBy("lo", "quarter").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("_value_before", F.last("_last_value").over(earlier))
    r = F.coalesce(ratio(F.col("close"), F.col("prev_close")) - 1, F.lit(0.0))

    def days(rows: DataFrame, day_before: Column) -> DataFrame:
        before = F.when(F.col("_day") == F.col("_first"), F.col("_value_before")).otherwise(day_before)
        return each_day(rows).withColumn("contrib", before * r)

    of_quarter = F.map_from_entries(F.collect_list(F.struct("_in_quarter", F.struct("V", "C"))))
    by_day = F.transform(F.sequence(F.lit(0), F.lit(DAYS_IN_QUARTER - 1)), lambda d: F.try_element_at("_of", d.cast("byte")))
    # exact values take several times longer, so only the position's own are
    totals = (days(held, F.col("_shares") * F.col("prev_close").cast("double"))
              .groupBy("account_group", "acct_num", "quarter", "_in_quarter")
              .agg(F.sum(F.col("_shares") * F.col("close").cast("double")).alias("V"), F.sum("contrib").alias("C"))
              .groupBy("account_group", "acct_num", "quarter").agg(of_quarter.alias("_of"))
              .select("account_group", F.struct(F.struct("acct_num", "quarter"), by_day.alias("days")).alias("_q"))
              .groupBy("account_group").agg(F.map_from_entries(F.collect_list("_q")).alias("_totals")))
    own = F.get("_own", F.col("_in_quarter").cast("int"))
    return (days(held.join(totals.hint("shuffle_hash"), "account_group")
                 .withColumn("_own", F.try_element_at("_totals", F.struct("acct_num", "quarter"))).drop("_totals"),
                 value("shares", "prev_close").cast("double"))
            .select("account_group", "acct_num", "ticker", "date", "shares", "close", "market_value", "contrib", own["V"].alias("V"),
                    own["C"].alias("C")))


def contribution_sums() -> list[Column]:
    """What ``return_contribution`` needs to know of the contributing days of a position."""
    return [F.avg(ratio(F.col("market_value"), F.col("V")) * 100).alias("weight"),
            ((ratio(F.max("close"), F.min("close")) - 1) * 100).alias("total_return"),
            F.max("market_value").alias("market_value"),
            F.sum("contrib").alias("contribution_dollar"),
            F.avg(F.col("V").cast("double")).alias("_mean_v"),
            F.sum("C").alias("_sum_c")]


def return_contribution(ledger: DataFrame, prices: DataFrame, start: dt.date | str = "2024-01-01",
                        end: dt.date | str = "2024-12-31", intervals: DataFrame | None = None,
                        sums: DataFrame | None = None) -> DataFrame:
    """Per (acct_num, ticker): average weight, price range return, cost basis and
    contribution in dollars, basis points and percent of the account's total.
    ``sums`` may hold the ``contribution_sums`` of every position."""
    s, e = _d(start), _d(end)
    per = sums if sums is not None else contributions_of(
        quarterly_holdings(ledger, prices, start, end, intervals=intervals, calendar=period_calendar(prices, start, end),
                           by_group=True)).groupBy("account_group", "acct_num", "ticker").agg(*contribution_sums())
    cost = (ledger.where(F.col("transaction_date").between(s, e) & (F.col("shares") > 0))
            .groupBy("acct_num", "ticker")
            .agg(F.sum(F.col("shares") * F.col("price")).cast(VALUE).alias("cost_basis")))
    # moved as one row per position, once its days are summed
    out = per.repartition("acct_num", "ticker").join(cost, ["acct_num", "ticker"], "left")
    bps = F.try_divide(F.col("contribution_dollar"), F.col("_mean_v")) * 10000
    pct = F.when(F.col("_sum_c") != 0, F.try_divide(F.col("contribution_dollar"), F.col("_sum_c")) * 100)
    return out.select("acct_num", "ticker", "weight", "total_return", "market_value", "cost_basis",
                      "contribution_dollar", bps.alias("contribution_bps"), pct.alias("contribution_percent"))


def contribution_summary(contrib: DataFrame) -> DataFrame:
    """Per account: total bps, number of holdings, best and worst ticker."""
    return contrib.groupBy("acct_num").agg(
        F.sum("contribution_bps").alias("total_bps"),
        F.count(F.lit(1)).alias("holdings"),
        best_by("contribution_bps").alias("top_ticker"),
        F.max("contribution_bps").alias("top_bps"),
        worst_by("contribution_bps").alias("worst_ticker"),
        F.min("contribution_bps").alias("worst_bps"))


def positive_contribution_share(contrib: DataFrame) -> DataFrame:
    """Each positive contributor's share of the account's positive total."""
    pos = contrib.where(F.col("contribution_bps") > 0)
    total = F.sum("contribution_bps").over(Window.partitionBy("acct_num"))
    return pos.select("acct_num", "ticker", "contribution_bps",
                      (F.col("contribution_bps") / total * 100).alias("share_pct"))


def contribution_by_sector(contrib: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Return contribution rolled up per (acct_num, sector)."""
    return with_sector(contrib, sector_map).groupBy("acct_num", "sector").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.sum("weight").alias("weight"),
        F.sum("contribution_dollar").alias("contribution_dollar"),
        F.sum("contribution_bps").alias("contribution_bps"),
        best_by("contribution_bps").alias("best_ticker"))


def dividend_adjusted_return(ledger: DataFrame, prices: DataFrame, intervals: DataFrame | None = None) -> DataFrame:
    """Daily price return of each held position with the day's dividends per
    share added back.

    Every day with ledger rows starts an interval, so dividends join intervals, not days."""
    iv = intervals if intervals is not None else position_intervals(ledger)
    divs = (ledger.where(has_ticker("ticker") & is_dividend())
            .groupBy("acct_num", "ticker", F.col("transaction_date").alias("from_date"))
            .agg(F.sum(nz("amount")).cast(MONEY_TOTAL).alias("div")))
    tw = Window.partitionBy("ticker").orderBy("date")
    cal = distinct_prices(prices).select("ticker", "date", "close", F.lag("close").over(tw).alias("prev_close"))
    out = daily_positions(ledger, prices, intervals=iv.join(divs, ["acct_num", "ticker", "from_date"], "left"),
                          carry=["from_date", "div"], calendar=cal)
    today = F.when(F.col("date") == F.col("from_date"), F.col("div"))
    out = out.withColumn("div", F.coalesce(today, F.lit(0).cast(MONEY_TOTAL)))
    dps = ratio(F.col("div"), F.col("shares"))
    adj = F.try_divide(F.col("close").cast("double") + dps, F.col("prev_close").cast("double")) - 1
    return out.select("acct_num", "ticker", "date", "shares", "close", "div", dps.alias("dps"), "prev_close",
                      adj.alias("adj_return"))


def holding_runs(ledger: DataFrame, prices: DataFrame, intervals: DataFrame | None = None) -> DataFrame:
    """Holding intervals annotated with their price days and run structure.

    Shares change only at interval starts, so runs are found on intervals, never
    on day rows.  Per interval: ``f_*`` its first price day (date, close,
    calendar position) and ``l_ord`` its last; ``run_start`` for nonzero
    intervals with price days; ``close_day`` when the run ends after this
    interval with the position back to 0 on the next price day; ``in_flow``, the
    pair's amounts dated after the previous price day and on or before ``f``,
    and ``close_flow``, those of the closing day.

    Intervals tile time, so an interval's last price day is the one before the
    next interval's first, and every ledger day's amount lands on the first
    price day of its own interval or of the next interval that has one: one
    as-of lookup and windows per position cover everything.
    """
    iv = intervals if intervals is not None else position_intervals(ledger, with_amounts=True)
    if "day_amount" not in iv.columns:
        iv = position_intervals(ledger, with_amounts=True)
    first = price_day_lookup(iv.select("ticker", F.col("from_date").alias("k")), prices, "k", True, False, "f_")
    days = latest_price_per_ticker(prices).select("ticker", "price_days")
    iv = (iv.join(first.withColumnRenamed("k", "from_date"), ["ticker", "from_date"], "left")
          .join(days, "ticker", "left"))
    w = Window.partitionBy("acct_num", "ticker").orderBy("from_date")
    next_first = F.lead("f_ord").over(w)
    l_ord = F.when(F.col("to_date").isNull(), F.col("price_days")).otherwise(
        F.coalesce(next_first - 1, F.col("price_days")))
    iv = iv.withColumn("l_ord", l_ord.cast("int"))
    priced = F.col("f_ord").isNotNull() & (F.col("f_ord") <= F.col("l_ord"))
    bucket = Window.partitionBy("acct_num", "ticker", "f_date")
    iv = (iv.withColumn("_priced", F.coalesce(priced, F.lit(False)))
          .withColumn("_nz", F.col("shares") != 0)
          .withColumn("in_flow", F.when(F.col("f_date").isNotNull(),
                                        F.sum("day_amount").over(bucket)).cast(VALUE)))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # "the next priced interval": a running frame over the reversed order
    after = (Window.partitionBy("acct_num", "ticker").orderBy(F.col("from_date").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    on_priced = lambda c: F.when(F.col("_priced"), F.col(c))
    prev_nz = F.last(on_priced("_nz"), ignorenulls=True).over(before)
    iv = iv.withColumn("_start", F.col("_priced") & F.col("_nz") & ~F.coalesce(prev_nz, F.lit(False)))
    iv = (iv.withColumn("run_start", F.last(F.when(F.col("_start"), F.col("f_date")), ignorenulls=True).over(upto))
          .withColumn("run_ord", F.last(F.when(F.col("_start"), F.col("f_ord")), ignorenulls=True).over(upto))
          .withColumn("_next_nz", F.last(on_priced("_nz"), ignorenulls=True).over(after))
          .withColumn("_next_f", F.last(on_priced("f_date"), ignorenulls=True).over(after))
          .withColumn("_next_ord", F.last(on_priced("f_ord"), ignorenulls=True).over(after))
          .withColumn("_next_in", F.last(on_priced("in_flow"), ignorenulls=True).over(after)))
    in_run = F.col("_priced") & F.col("_nz")
    closes = in_run & (F.col("_next_nz") == F.lit(False))
    zero = F.lit(0).cast(VALUE)
    return iv.select(
        "acct_num", "ticker", "from_date", "to_date", "shares", "f_date", "f_close", "f_ord", "l_ord",
        F.when(in_run, F.col("run_start")).alias("run_start"), F.when(in_run, F.col("run_ord")).alias("run_ord"),
        F.when(closes, F.col("_next_f")).alias("close_day"), F.when(closes, F.col("_next_ord")).alias("close_ord"),
        F.coalesce(F.col("in_flow"), zero).alias("in_flow"),
        F.when(closes, F.coalesce(F.col("_next_in"), zero)).otherwise(zero).alias("close_flow"))


def position_cashflows(ledger: DataFrame, prices: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Cash-flow series of every holding run: opening value as an outflow, then
    each price day's ledger amounts, ending with the closing day (shares back to 0).

    A run is a maximal stretch of consecutive price days with nonzero shares; the
    closing day is the ticker's next price day after the run, when one exists.
    Day rows come from expanding the run's intervals to their price days; flows
    other than the opening value fall only on an interval's first price day.
    """
    r = runs if runs is not None else holding_runs(ledger, prices)
    held = r.where(F.col("run_start").isNotNull())
    days = daily_positions(ledger, prices, intervals=held.select(
        "acct_num", "ticker", "from_date", "to_date", "shares", "run_start", "f_date", "in_flow"),
        carry=["run_start", "f_date", "in_flow"])
    flow = (F.when(F.col("date") == F.col("run_start"), -(F.col("shares") * F.col("close")))
            .when(F.col("date") == F.col("f_date"), F.col("in_flow"))
            .otherwise(F.lit(0))).cast(VALUE)
    day_rows = days.select("acct_num", "ticker", "run_start", "date", flow.alias("flow"))
    close_rows = r.where(F.col("close_day").isNotNull()).select(
        "acct_num", "ticker", "run_start", F.col("close_day").alias("date"), F.col("close_flow").alias("flow"))
    return day_rows.unionByName(close_rows)


def money_weighted_return(ledger: DataFrame, prices: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Daily and annualised IRR of every closed holding run.

    Periods count price days from the run start (calendar positions), so each
    run is reduced to its nonzero flows: the opening value, the amounts on
    interval starts and the closing amount.  The arrays hold one entry per trade
    of the run, never one per day.
    """
    r = runs if runs is not None else holding_runs(ledger, prices)
    held = r.where(F.col("run_start").isNotNull())
    opening = held.where(F.col("f_date") == F.col("run_start")).select(
        "acct_num", "ticker", "run_start", F.lit(0).alias("k"),
        (-(F.col("shares") * F.col("f_close"))).cast("double").alias("c"))
    inner = held.where((F.col("f_date") != F.col("run_start")) & (F.col("in_flow") != 0)).select(
        "acct_num", "ticker", "run_start", (F.col("f_ord") - F.col("run_ord")).alias("k"),
        F.col("in_flow").cast("double").alias("c"))
    closing = held.where(F.col("close_day").isNotNull()).select(
        "acct_num", "ticker", "run_start", (F.col("close_ord") - F.col("run_ord")).alias("k"),
        F.col("close_flow").cast("double").alias("c"))
    ends = held.where(F.col("close_day").isNotNull()).select(
        "acct_num", "ticker", "run_start", F.col("close_day").alias("end_date"),
        (F.col("close_ord") - F.col("run_ord")).cast("int").alias("periods"))
    series = (opening.unionByName(inner).unionByName(closing)
              .groupBy("acct_num", "ticker", "run_start")
              .agg(F.array_sort(F.collect_list(F.struct("k", "c"))).alias("_s")))
    irr = irr_column(F.transform("_s", lambda x: x["k"]), F.transform("_s", lambda x: x["c"]), -0.99, 1.0)
    keys = ["acct_num", "ticker", "run_start"]
    out = spread_for_solving(ends.join(series, keys), keys).select(
        "acct_num", "ticker", "run_start", "end_date", "periods", irr.alias("irr_daily"))
    return out.withColumn("irr_annual", F.pow(1 + F.col("irr_daily"), 252) - 1)


def account_money_weighted_return(performance: DataFrame) -> DataFrame:
    """Annual money-weighted return per account over the rows of a daily
    performance table: opening value out, transfers in, closing value back."""
    w = Window.partitionBy("acct_num")
    perf = (performance.select("acct_num", "date", "total_value", "external_cf")
            .withColumn("_d0", F.min("date").over(w)).withColumn("_dn", F.max("date").over(w))
            .withColumn("_n", F.count(F.lit(1)).over(w))
            .where(F.col("_n") >= 2))
    # branches in double: a CASE over DECIMAL(38,5) and DECIMAL(38,2) would be
    # coerced to a common 38-digit type with scale 2 and round the values
    total, ext = F.col("total_value").cast("double"), F.col("external_cf").cast("double")
    flow = (F.when(F.col("date") == F.col("_d0"), -total)
            .when(F.col("date") == F.col("_dn"), total - ext)
            .otherwise(-ext))
    t = F.datediff("date", "_d0") / 365.0
    per = (perf.groupBy("acct_num").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.array_sort(F.collect_list(F.struct(t.alias("t"), flow.alias("c")))).alias("_s")))
    rate = irr_column(F.transform("_s", lambda x: x["t"]), F.transform("_s", lambda x: x["c"]), -0.99, 10.0)
    return spread_for_solving(per, ["acct_num"]).select("acct_num", "first_date", "last_date", rate.alias("rate"))


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# default parameters.


RETURN_CONTRIBUTION_SQL = """
WITH dp AS (""" + _DP_SQL + """),
h AS (SELECT * FROM dp WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND shares > 0 AND ticker <> 'CASHX'),
px AS (SELECT DISTINCT ticker, date, close FROM prices WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
r AS (SELECT ticker, date, COALESCE(CAST(close AS DOUBLE) / CAST(LAG(close) OVER (PARTITION BY ticker ORDER BY date) AS DOUBLE) - 1, 0) AS r FROM px),
hr AS (SELECT h.*, r.r,
         CAST(LAG(h.market_value) OVER (PARTITION BY h.acct_num, h.ticker ORDER BY h.date) AS DOUBLE) * r.r AS contrib
       FROM h JOIN r USING (ticker, date)),
day AS (SELECT acct_num, date, SUM(market_value) AS v, SUM(contrib) AS c FROM hr GROUP BY ALL),
cost AS (SELECT acct_num, ticker, CAST(SUM(shares * price) AS DECIMAL(38,5)) AS cost_basis FROM ledger
         WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND shares > 0 GROUP BY ALL),
per AS (SELECT hr.acct_num, hr.ticker,
          AVG(CAST(hr.market_value AS DOUBLE) / CAST(day.v AS DOUBLE) * 100) AS weight,
          (CAST(MAX(hr.close) AS DOUBLE) / CAST(MIN(hr.close) AS DOUBLE) - 1) * 100 AS total_return,
          MAX(hr.market_value) AS market_value, SUM(hr.contrib) AS contribution_dollar,
          AVG(CAST(day.v AS DOUBLE)) AS mv, SUM(day.c) AS sc
        FROM hr JOIN day USING (acct_num, date) GROUP BY ALL)
SELECT per.acct_num, per.ticker, weight, total_return, market_value, cost.cost_basis, contribution_dollar,
       contribution_dollar / mv * 10000 AS contribution_bps,
       CASE WHEN sc <> 0 THEN contribution_dollar / sc * 100 END AS contribution_percent
FROM per LEFT JOIN cost USING (acct_num, ticker)
"""

DIVIDEND_ADJUSTED_RETURN_SQL = """
WITH dp AS (""" + _DP_SQL + """),
px AS (SELECT DISTINCT ticker, date, close FROM prices),
prev AS (SELECT ticker, date, LAG(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM px),
dv AS (SELECT acct_num, ticker, transaction_date AS date, SUM(COALESCE(amount, 0)) AS div FROM ledger
       WHERE transaction_type LIKE '%Div%' GROUP BY ALL)
SELECT dp.acct_num, dp.ticker, dp.date, dp.shares, dp.close, CAST(COALESCE(dv.div, 0) AS DECIMAL(38,2)) AS div,
       CAST(COALESCE(dv.div, 0) AS DOUBLE) / CAST(dp.shares AS DOUBLE) AS dps, prev.prev_close,
       (CAST(dp.close AS DOUBLE) + CAST(COALESCE(dv.div, 0) AS DOUBLE) / CAST(dp.shares AS DOUBLE)) / CAST(prev.prev_close AS DOUBLE) - 1 AS adj_return
FROM dp LEFT JOIN dv USING (acct_num, ticker, date) LEFT JOIN prev USING (ticker, date)
"""

POSITION_CASHFLOWS_SQL = """
WITH px AS (SELECT DISTINCT ticker, date, close FROM prices),
pairs AS (SELECT acct_num, ticker, MIN(transaction_date) AS first_day FROM ledger
          WHERE ticker IS NOT NULL AND trim(ticker) <> '' GROUP BY ALL),
days AS (SELECT p.acct_num, p.ticker, px.date, px.close,
           LAG(px.date) OVER (PARTITION BY p.acct_num, p.ticker ORDER BY px.date) AS prev_day,
           COALESCE((SELECT SUM(COALESCE(l.shares, 0)) FROM ledger l WHERE l.acct_num = p.acct_num
                       AND l.ticker = p.ticker AND l.transaction_date <= px.date), 0) AS shares
         FROM pairs p JOIN px ON px.ticker = p.ticker AND px.date >= p.first_day),
marked AS (SELECT *, LAG(shares) OVER w AS prev_shares
           FROM days WINDOW w AS (PARTITION BY acct_num, ticker ORDER BY date)),
flagged AS (SELECT *, CASE WHEN shares <> 0 AND (prev_shares IS NULL OR prev_shares = 0) THEN 1 ELSE 0 END AS is_start
            FROM marked),
numbered AS (SELECT *, SUM(is_start) OVER (PARTITION BY acct_num, ticker ORDER BY date) AS run_no FROM flagged),
inrun AS (SELECT *, MIN(CASE WHEN is_start = 1 THEN date END) OVER (PARTITION BY acct_num, ticker, run_no) AS run_start,
            SUM(CASE WHEN shares = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY acct_num, ticker, run_no ORDER BY date) AS zeros_so_far
          FROM numbered WHERE run_no > 0),
kept AS (SELECT * FROM inrun WHERE zeros_so_far = 0 OR (shares = 0 AND zeros_so_far = 1))
SELECT acct_num, ticker, run_start, date,
       CASE WHEN date = run_start THEN CAST(-(shares * close) AS DECIMAL(38,5))
            ELSE CAST(COALESCE((SELECT SUM(COALESCE(l.amount, 0)) FROM ledger l WHERE l.acct_num = kept.acct_num
                   AND l.ticker = kept.ticker AND l.transaction_date > kept.prev_day AND l.transaction_date <= kept.date), 0)
                 AS DECIMAL(38,5))
            END AS flow
FROM kept
"""
