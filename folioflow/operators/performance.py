"""Holdings and performance over periods, for every account at once.

All period operators aggregate the ledger with conditional sums in one pass per
(account, ticker) and value the result with per-ticker price lookups, which are
small (one row per ticker or per ticker and month end) and join without
re-shuffling the ledger side.  Series per account (cash balance, returns) run
windows partitioned by account over day-level rows, so a partition holds one
account's calendar, never its raw ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.columns import (
    CASH_TICKER, MONEY_TOTAL, QTY_TOTAL, VALUE, has_ticker, is_dividend, is_external_flow,
    is_interest, money_sum, nz, pct_or_zero, qty_sum, ratio, value,
)
from folioflow.operators.positions import (
    DAILY_POSITIONS_SQL, daily_positions, held_shares_on, position_intervals, spread_by, where_held,
)
from folioflow.operators.prices import asof_close, benchmark_daily_returns, close_on_or_before, distinct_prices


def _d(x: dt.date | str) -> Column:
    return F.lit(str(x)).cast("date")


def _in(c: str, lo: Column, hi: Column) -> Column:
    return (F.col(c) >= lo) & (F.col(c) <= hi)


# ---------------------------------------------------------------------------
# Current and as-of holdings


def current_positions(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Positions valued at the market-wide last price date; zero quantities and
    tickers without a price on that day are left out."""
    last_day = prices.select(F.max("date")).scalar()
    px = distinct_prices(prices.where(F.col("date") == last_day)).select("ticker", "close")
    qty = (ledger.where(F.col("ticker").isNotNull())
           .groupBy("acct_num", "ticker").agg(qty_sum("shares").alias("quantity"))
           .where(F.col("quantity") != 0))
    return qty.join(px, "ticker").select(
        "acct_num", "ticker", "quantity", "close",
        F.round(F.col("quantity") * F.col("close"), 2).cast(MONEY_TOTAL).alias("market_value"))


def holdings_as_of(ledger: DataFrame, prices: DataFrame, as_of: dt.date | str = "2023-06-30") -> DataFrame:
    """Long, non-cash holdings on ``as_of`` priced at each ticker's latest close on
    or before it."""
    held = (held_shares_on(ledger, as_of)
            .where((F.col("ticker") != CASH_TICKER) & (F.col("shares") > 0)))
    px = close_on_or_before(prices, as_of)
    return held.join(px, "ticker").select(
        "acct_num", "ticker", "shares", "price_date", "price",
        value("shares", "price").alias("market_value"))


def holdings_as_of_largest(ledger: DataFrame, prices: DataFrame, as_of: dt.date | str = "2023-06-30",
                           intervals: DataFrame | None = None) -> DataFrame:
    """Long, non-cash holdings up to ``as_of``, each at its largest share count on a priced day (the latest
    such day).  Positions reduced or sold since then still appear.

    Shares only change between intervals, so each interval needs just its last priced day."""
    bound = _d(as_of)
    if intervals is None:
        intervals = position_intervals(ledger.where(F.col("transaction_date") <= bound))
    held = intervals.where((F.col("from_date") <= bound) & (F.col("shares") > 0) & (F.col("ticker") != CASH_TICKER))
    held = held.select("acct_num", "ticker", "shares", "from_date",
                       F.least(F.coalesce(F.date_sub("to_date", 1), bound), bound).alias("date"))
    priced = held.join(asof_close(held, prices), ["ticker", "date"]).where(F.col("price_date") >= F.col("from_date"))
    best = priced.groupBy("acct_num", "ticker").agg(F.max(F.struct("shares", "price_date", "close")).alias("_b"))
    return best.select("acct_num", "ticker", "_b.shares", "_b.price_date", F.col("_b.close").alias("price"),
                       value("_b.shares", "_b.close").alias("market_value"))


def position_totals(ledger: DataFrame) -> DataFrame:
    """Rows, shares and cash amount per (acct_num, ticker), blank and NULL tickers included."""
    return ledger.groupBy("acct_num", "ticker").agg(
        F.count(F.lit(1)).alias("rows"), qty_sum("shares").alias("shares"), money_sum("amount").alias("amount"))


def account_totals(positions: DataFrame, closes: DataFrame) -> DataFrame:
    """Per account: ledger ``rows``, ``cash``, ``value`` of its positions at the given close per ticker, and how
    many held tickers are ``unpriced``."""
    held = has_ticker("ticker") & (F.col("shares") != 0)
    return (positions.join(closes.select("ticker", "close"), "ticker", "left").groupBy("acct_num").agg(
        F.sum("rows").alias("rows"), money_sum("amount").alias("cash"),
        F.sum(F.when(held, nz(value("shares", "close"))).otherwise(0)).cast(VALUE).alias("value"),
        F.count_if(held & F.col("close").isNull()).alias("unpriced")))


def benchmark_equivalent_value(ledger: DataFrame, prices: DataFrame, end: dt.date | str = "2024-12-31",
                               benchmark: str = "SPY") -> DataFrame:
    """What every account would be worth had each external transfer bought the benchmark instead, next to its
    actual value.  Transfers before the benchmark's first price buy at that price."""
    upto = ledger.where(F.col("transaction_date") <= _d(end))
    days = (upto.where(is_external_flow())
            .groupBy("acct_num", F.col("transaction_date").alias("date")).agg(money_sum("amount").alias("amount")))
    fund = distinct_prices(prices.where(F.col("ticker") == benchmark))
    first = fund.select(F.min_by("close", "date")).scalar()
    last = fund.where(F.col("date") <= _d(end)).select(F.max_by("close", "date")).scalar()
    closes = asof_close(days.select(F.lit(benchmark).alias("ticker"), "date"), fund).select("date", "close")
    bought = days.join(closes, "date").groupBy("acct_num").agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("transfers"),
        F.sum(ratio(F.col("amount"), F.coalesce("close", first))).alias("units"))
    latest = close_on_or_before(prices, _d(end)).select("ticker", F.col("price").alias("close"))
    actual = account_totals(position_totals(upto), latest).select(
        "acct_num", (F.col("cash") + F.col("value")).cast(VALUE).alias("actual_value"))
    value_now = F.coalesce(F.col("units") * last.cast("double"), F.lit(0.0))
    return (actual.join(bought, "acct_num", "left")
            .select("acct_num", nz("transfers").cast(MONEY_TOTAL).alias("transfers"), value_now.alias("benchmark_value"),
                    "actual_value", (F.col("actual_value").cast("double") - value_now).alias("difference")))


def totals_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows, cash and holdings value of every account in two ``account_totals``; 0 where it is missing."""
    both = before.join(after.select("acct_num", *[F.col(c).alias(f"{c}_after") for c in ("rows", "cash", "value")]),
                       "acct_num", "full")
    return both.select("acct_num", *[
        F.coalesce(c, F.lit(0)).cast(t).alias(name)
        for c, t in (("rows", "long"), ("cash", MONEY_TOTAL), ("value", VALUE))
        for c, name in ((c, f"{c}_before"), (f"{c}_after", f"{c}_after"))])


# ---------------------------------------------------------------------------
# Daily performance


def daily_cash_flows(ledger: DataFrame) -> DataFrame:
    """Per (acct_num, date): total and external cash flow of the day's ledger rows."""
    return ledger.groupBy("acct_num", F.col("transaction_date").alias("date")).agg(
        money_sum("amount").alias("total_cf"),
        F.sum(F.when(is_external_flow(), nz("amount")).otherwise(0)).cast(MONEY_TOTAL).alias("external_cf"),
    )


def performance_base(ledger: DataFrame, prices: DataFrame, start: dt.date | str = "2024-01-01",
                     end: dt.date | str = "2024-06-30", positions: DataFrame | None = None) -> DataFrame:
    """Per (acct_num, date) in [start, end] with a held position: held value, the
    day's total and external cash flow, and the running cash balance.  It does not
    depend on the benchmark, so several benchmark views can share it."""
    lo, hi = _d(start), _d(end)
    dp = positions if positions is not None else daily_positions(ledger, prices, start, end, by_group=True)
    held = (dp.where(_in("date", lo, hi)).groupBy(*where_held(dp, "acct_num", "date"))
            .agg(F.sum("market_value").cast(VALUE).alias("dailyval")))
    flows = daily_cash_flows(ledger.where(F.col("transaction_date") <= hi))
    # one timeline per account: held days and ledger days; the running cash balance
    # needs every earlier ledger day, the held value only the days in the period
    timeline = (held.select("acct_num", "date", "dailyval",
                            F.lit(None).cast(MONEY_TOTAL).alias("total_cf"),
                            F.lit(None).cast(MONEY_TOTAL).alias("external_cf"))
                .unionByName(flows.select("acct_num", "date", F.lit(None).cast(VALUE).alias("dailyval"),
                                          "total_cf", "external_cf")))
    timeline = (spread_by(timeline, "acct_num").groupBy("acct_num", "date")
                .agg(F.max("dailyval").alias("dailyval"), F.max("total_cf").alias("total_cf"),
                     F.max("external_cf").alias("external_cf")))
    w = Window.partitionBy("acct_num").orderBy("date")
    running = F.sum(nz("total_cf")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (timeline.withColumn("cash_balance", running.cast(MONEY_TOTAL))
            .where(F.col("dailyval").isNotNull())
            .select("acct_num", "date", "dailyval", "total_cf", "cash_balance",
                    nz("external_cf").cast(MONEY_TOTAL).alias("external_cf")))


def with_benchmark(base: DataFrame, prices: DataFrame, benchmark: str = "SPY") -> DataFrame:
    """Daily performance rows of the days the benchmark has a return, with the
    time-weighted return from the previous such row of the account."""
    bench = benchmark_daily_returns(prices, [benchmark]).select("date", F.col("daily_return").alias("bench_return"))
    # the benchmark series holds at most one row per calendar day
    joined = spread_by(base.join(F.broadcast(bench), "date"), "acct_num")
    joined = joined.withColumn("total_value", (F.col("dailyval") + F.col("cash_balance")).cast(VALUE))
    w = Window.partitionBy("acct_num").orderBy("date")
    prev_total = F.lag("total_value").over(w)
    pct = ratio(F.col("total_value"), prev_total + F.col("external_cf")) - 1
    return joined.select("acct_num", "date", "dailyval", "total_cf", "cash_balance", "total_value",
                         "external_cf", pct.alias("pct_return"), "bench_return")


def daily_performance(ledger: DataFrame, prices: DataFrame, start: dt.date | str = "2024-01-01",
                      end: dt.date | str = "2024-06-30", benchmark: str = "SPY",
                      positions: DataFrame | None = None) -> DataFrame:
    """Daily held value, cash balance, flows and time-weighted return per account,
    beside the benchmark's daily return."""
    return with_benchmark(performance_base(ledger, prices, start, end, positions), prices, benchmark)


def restated_values(before: DataFrame, after: DataFrame) -> DataFrame:
    """(acct_num, date) of two daily performance tables whose total value differs or that only one holds."""
    old, new = (t.select("acct_num", "date", F.col("total_value").alias(f"value_{side}"),
                         F.col("pct_return").alias(f"return_{side}"), F.lit(True).alias(f"_{side}"))
                for t, side in ((before, "before"), (after, "after")))
    same = F.col("_before") & F.col("_after") & F.col("value_before").eqNullSafe(F.col("value_after"))
    return (old.join(new, ["acct_num", "date"], "full").where(~F.coalesce(same, F.lit(False)))
            .select("acct_num", "date", "value_before", "value_after", "return_before", "return_after"))


# ---------------------------------------------------------------------------
# Period gain/loss per asset


def asset_performance(ledger: DataFrame, prices: DataFrame, beg: dt.date | str = "2024-01-01",
                      end: dt.date | str = "2024-03-31") -> DataFrame:
    """Per (acct_num, ticker) gain or loss over [beg, end] from the close before
    ``beg`` and the close on or before ``end``."""
    b, e = _d(beg), _d(end)
    date = F.col("transaction_date")
    agg = (ledger.where(date <= e).groupBy("acct_num", "ticker").agg(
        F.sum(F.when(date < b, nz("shares")).otherwise(0)).cast(QTY_TOTAL).alias("beg_shares"),
        F.sum(F.when(date >= b, nz("shares")).otherwise(0)).cast(QTY_TOTAL).alias("traded"),
        qty_sum("shares").alias("end_shares"),
        F.sum(F.when(date >= b, nz("amount")).otherwise(0)).cast(MONEY_TOTAL).alias("cf"),
    ))
    # ledger rows after ``end`` add nothing; keep their groups out as the totals are 0
    before = close_on_or_before(prices, F.date_sub(b, 1)).select("ticker", F.col("price").alias("beg_price"))
    at_end = close_on_or_before(prices, e).select("ticker", F.col("price").alias("end_price"))
    out = (agg.join(before, "ticker", "left").join(at_end, "ticker", "left")
           .withColumn("beg_value", value("beg_shares", "beg_price"))
           .withColumn("end_value", value("end_shares", "end_price")))
    gain = (F.col("end_value") - F.col("beg_value") + F.col("cf")).cast(VALUE)
    out = out.withColumn("gain_loss", gain)
    pct = F.when(F.col("beg_value") != 0, ratio(F.col("gain_loss"), F.col("beg_value")) * 100)
    change = ratio(F.col("end_price") - F.col("beg_price"), F.col("beg_price"))
    return (out.where(F.col("gain_loss").isNotNull() & (F.col("gain_loss") != 0))
            .select("acct_num", "ticker", "beg_shares", "traded", "end_shares", "cf", "beg_price", "end_price",
                    "beg_value", "end_value", "gain_loss", pct.alias("gain_loss_pct"), change.alias("price_change")))


def month_detail(ledger: DataFrame, prices: DataFrame, month: str = "2024-03") -> DataFrame:
    """``asset_performance`` over one calendar month 'YYYY-MM'."""
    first = dt.date.fromisoformat(month + "-01")
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    last = nxt - dt.timedelta(days=1)
    out = asset_performance(ledger, prices, first, last)
    return out.select(F.lit(month).alias("month"), *out.columns)


# ---------------------------------------------------------------------------
# Month-end holdings and monthly performance


def month_ends(y0: int, y1: int) -> list[dt.date]:
    out = []
    for y in range(y0, y1 + 1):
        for m in range(1, 13):
            nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
            out.append(nxt - dt.timedelta(days=1))
    return out


def month_end_positions(intervals: DataFrame, first_end: dt.date, last_end: dt.date) -> DataFrame:
    """Held shares per (acct_num, ticker, month_end) for month ends in
    [first_end, last_end]; each interval is expanded only to the month ends it covers."""
    lo = F.greatest(F.col("from_date"), _d(first_end))
    hi = F.least(F.coalesce(F.date_sub("to_date", 1), _d(last_end)), _d(last_end))
    spans = intervals.where(F.col("shares") != 0).select("acct_num", "ticker", "shares", lo.alias("lo"), hi.alias("hi"))
    months = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
    ends = F.transform(months, lambda m: F.last_day(m))
    return (spans.where(F.col("lo") <= F.col("hi"))
            .select("acct_num", "ticker", "shares", "lo", "hi", F.explode(ends).alias("month_end"))
            .where(F.col("month_end").between(F.col("lo"), F.col("hi")))
            .select("acct_num", "ticker", "month_end", "shares"))


def month_end_holdings(ledger: DataFrame, prices: DataFrame, y0: int = 2023, y1: int = 2024,
                       intervals: DataFrame | None = None) -> DataFrame:
    """Non-cash holdings of every account at each month end of y0..y1 with the
    latest close on or before the month end."""
    ends = month_ends(y0, y1)
    if intervals is None:
        intervals = position_intervals(ledger.where(F.col("transaction_date") <= _d(ends[-1])))
    held = month_end_positions(intervals, ends[0], ends[-1]).where(F.col("ticker") != CASH_TICKER)
    px = asof_close(held.select("ticker", "month_end"), prices, key_col="month_end")
    return held.join(px, ["ticker", "month_end"], "left").select(
        "acct_num", "month_end", "ticker", "shares", F.col("close").alias("price"),
        value("shares", "close").alias("market_value"))


def monthly_performance(ledger: DataFrame, prices: DataFrame, y0: int = 2023, y1: int = 2024,
                        intervals: DataFrame | None = None) -> DataFrame:
    """Month-by-month value, net cash flow and gain of every account over y0..y1."""
    if not (2020 <= y0 <= y1 <= 2030):
        raise ValueError("years must satisfy 2020 <= y0 <= y1 <= 2030")
    ends = month_ends(y0 - 1, y1)[11:]  # the month end before y0-01, then each month of the range
    iv = intervals if intervals is not None else position_intervals(
        ledger.where(F.col("transaction_date") <= _d(ends[-1])))
    held = month_end_positions(iv, ends[0], ends[-1])
    px = asof_close(held.select("ticker", "month_end"), prices, key_col="month_end")
    vals = (held.join(px, ["ticker", "month_end"])
            .groupBy("acct_num", "month_end").agg(F.sum(value("shares", "close")).cast(VALUE).alias("v")))
    month_of = lambda c: F.date_format(c, "yyyy-MM")
    zero_v = F.lit(0).cast(VALUE)
    zero_m = F.lit(0).cast(MONEY_TOTAL)
    begs = vals.select("acct_num", month_of(F.add_months("month_end", 1)).alias("month"),
                       F.col("v").alias("beg_value"), zero_v.alias("end_value"), zero_m.alias("net_cash_flow"))
    ends_v = vals.select("acct_num", month_of("month_end").alias("month"),
                         zero_v.alias("beg_value"), F.col("v").alias("end_value"), zero_m.alias("net_cash_flow"))
    lo, hi = _d(dt.date(y0, 1, 1)), _d(dt.date(y1, 12, 31))
    flows = (ledger.where(_in("transaction_date", lo, hi))
             .groupBy("acct_num", month_of("transaction_date").alias("month"))
             .agg(money_sum("amount").alias("net_cash_flow"))
             .select("acct_num", "month", zero_v.alias("beg_value"), zero_v.alias("end_value"), "net_cash_flow"))
    first_m, last_m = f"{y0:04d}-01", f"{y1:04d}-12"
    grid = (begs.unionByName(ends_v).unionByName(flows)
            .where((F.col("month") >= first_m) & (F.col("month") <= last_m))
            .groupBy("acct_num", "month")
            .agg(F.sum("beg_value").cast(VALUE).alias("beg_value"), F.sum("end_value").cast(VALUE).alias("end_value"),
                 F.sum("net_cash_flow").cast(MONEY_TOTAL).alias("net_cash_flow")))
    gain = (F.col("end_value") - F.col("beg_value") + F.col("net_cash_flow")).cast(VALUE)
    pct = F.when(F.col("beg_value") == 0, F.lit(0.0)).otherwise(ratio(gain, F.col("beg_value")) * 100)
    keep = (F.col("beg_value") > 0) | (F.col("end_value") > 0) | (F.col("net_cash_flow") != 0)
    return grid.where(keep).select("acct_num", "month", "beg_value", "end_value", "net_cash_flow",
                                   gain.alias("gain_loss"), pct.alias("gain_loss_pct"))


# ---------------------------------------------------------------------------
# Contribution with one market-wide start and end price date


def _fixed_date_values(ledger: DataFrame, prices: DataFrame, start: dt.date | str,
                       end: dt.date | str) -> DataFrame:
    """Per (acct_num, ticker): values at one market-wide start and end price date,
    the period's net cash flow, gain and the account's total beginning value."""
    s, e = _d(start), _d(end)
    start_day = prices.where(F.col("date") < s).select(F.max("date")).scalar()
    end_day = prices.where(F.col("date") <= e).select(F.max("date")).scalar()
    date = F.col("transaction_date")
    agg = (ledger.where(date <= e).groupBy("acct_num", "ticker").agg(
        F.sum(F.when(date < s, nz("shares")).otherwise(0)).cast(QTY_TOTAL).alias("beg_shares"),
        qty_sum("shares").alias("end_shares"),
        F.sum(F.when(date >= s, nz("amount")).otherwise(0)).cast(MONEY_TOTAL).alias("net_cash_flow")))
    px_s = distinct_prices(prices.where(F.col("date") == start_day)).select("ticker", F.col("close").alias("beg_price"))
    px_e = distinct_prices(prices.where(F.col("date") == end_day)).select("ticker", F.col("close").alias("end_price"))
    zero = F.lit(0).cast(VALUE)
    out = (agg.join(px_s, "ticker", "left").join(px_e, "ticker", "left")
           .withColumn("beg_value", F.coalesce(value("beg_shares", "beg_price"), zero))
           .withColumn("end_value", F.coalesce(value("end_shares", "end_price"), zero)))
    out = out.withColumn("gain_loss", (F.col("end_value") - F.col("beg_value") + F.col("net_cash_flow")).cast(VALUE))
    out = out.withColumn("total_bmv", F.sum("beg_value").over(Window.partitionBy("acct_num")).cast(VALUE))
    pct = F.when(F.col("total_bmv") == 0, F.lit(0.0)).otherwise(ratio(F.col("gain_loss"), F.col("total_bmv")) * 100)
    return out.withColumn("contribution_pct", pct)


FIXED_DATE_COLUMNS = ["acct_num", "ticker", "beg_value", "end_value", "net_cash_flow", "gain_loss", "total_bmv",
                      "contribution_pct"]


def contribution_fixed_date(ledger: DataFrame, prices: DataFrame, start: dt.date | str = "2024-01-01",
                            end: dt.date | str = "2024-06-30") -> DataFrame:
    """Per (acct_num, ticker) gain and share of the account's beginning value, with
    every ticker valued on the same start and end price dates; rows where
    nothing happened (all values and the flow 0) are left out."""
    out = _fixed_date_values(ledger, prices, start, end)
    keep = (F.col("beg_value") != 0) | (F.col("end_value") != 0) | (F.col("net_cash_flow") != 0)
    return out.where(keep).select(*FIXED_DATE_COLUMNS)


def contribution_fixed_date_priced(ledger: DataFrame, prices: DataFrame, start: dt.date | str = "2024-01-01",
                                   end: dt.date | str = "2024-06-30") -> DataFrame:
    """The fixed-date report of positions held at the start: rows with a nonzero
    beginning value and a non-blank ticker, with the start and end closes (the
    account total still counts every position)."""
    out = _fixed_date_values(ledger, prices, start, end)
    keep = (F.col("beg_value") != 0) & F.coalesce(F.col("ticker") != "", F.lit(False))
    return out.where(keep).select(*FIXED_DATE_COLUMNS, "beg_price", "end_price")


# ---------------------------------------------------------------------------
# Holding analysis over a period


def holding_ends() -> list[Column]:
    """First and last day of a position with its shares, price and value; days without shares don't count."""
    day = F.when(F.col("shares").isNotNull(), F.col("date"))
    return [F.min(day).alias("first_date"), F.max(day).alias("last_date"), F.count(day).alias("days_held"), *[
        pick(c, day).alias(f"{side}_{name}") for side, pick in (("start", F.min_by), ("end", F.max_by))
        for c, name in (("shares", "shares"), ("close", "price"), ("market_value", "value"))]]


def holdings_analysis(ledger: DataFrame, prices: DataFrame, start: dt.date | str = "2023-01-01",
                      end: dt.date | str = "2023-12-31", intervals: DataFrame | None = None,
                      held: DataFrame | None = None) -> DataFrame:
    """Per (acct_num, ticker): first and last held day in the period, value and
    price change, trading activity and total return.  ``held`` may hold the
    ``holding_ends`` of every position."""
    s, e = _d(start), _d(end)
    if held is None:
        h = (daily_positions(ledger, prices, start, end, intervals=intervals, by_group=True)
             .where((F.col("shares") > 0) & (F.col("ticker") != CASH_TICKER)))
        held = h.groupBy(*where_held(h, "acct_num", "ticker")).agg(*holding_ends())
    sh = F.col("shares")
    buy, sell = sh > 0, sh < 0
    trades = (ledger.where(_in("transaction_date", s, e) & F.col("ticker").isNotNull())
              .groupBy("acct_num", "ticker").agg(
                  F.count(F.lit(1)).alias("trades"),
                  F.sum(F.when(buy, sh).otherwise(0)).cast(QTY_TOTAL).alias("bought"),
                  F.sum(F.when(sell, -sh).otherwise(0)).cast(QTY_TOTAL).alias("sold"),
                  F.sum(F.when(buy, F.abs(nz("amount"))).otherwise(0)).cast(MONEY_TOTAL).alias("invested"),
                  F.sum(F.when(sell, F.abs(nz("amount"))).otherwise(0)).cast(MONEY_TOTAL).alias("received"),
                  F.avg(F.when(buy, F.col("price"))).alias("avg_buy_price"),
                  F.avg(F.when(sell, F.col("price"))).alias("avg_sell_price")))
    out = held.join(trades, ["acct_num", "ticker"], "left")
    z3, z2 = F.lit(0).cast(QTY_TOTAL), F.lit(0).cast(MONEY_TOTAL)
    value_change = (F.col("end_value") - F.col("start_value")).cast(VALUE)
    net = (F.coalesce(F.col("received"), z2) - F.coalesce(F.col("invested"), z2)).cast(MONEY_TOTAL)
    total = (value_change + net).cast(VALUE)
    return out.select(
        "acct_num", "ticker", "first_date", "last_date", "days_held",
        "start_shares", "start_price", "start_value", "end_shares", "end_price", "end_value",
        (F.col("end_shares") - F.col("start_shares")).cast(QTY_TOTAL).alias("shares_change"),
        value_change.alias("value_change"),
        pct_or_zero(value_change, F.col("start_value")).alias("value_change_pct"),
        (F.col("end_price") - F.col("start_price")).cast("decimal(18,2)").alias("price_change"),
        pct_or_zero(F.col("end_price") - F.col("start_price"), F.col("start_price")).alias("price_change_pct"),
        F.coalesce(F.col("trades"), F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce(F.col("bought"), z3).alias("bought"), F.coalesce(F.col("sold"), z3).alias("sold"),
        F.coalesce(F.col("invested"), z2).alias("invested"), F.coalesce(F.col("received"), z2).alias("received"),
        F.coalesce(F.col("avg_buy_price").cast("double"), F.lit(0.0)).alias("avg_buy_price"),
        F.coalesce(F.col("avg_sell_price").cast("double"), F.lit(0.0)).alias("avg_sell_price"),
        net.alias("net_cash_flow"), total.alias("total_return"),
        pct_or_zero(total, F.col("start_value")).alias("total_return_pct"))


# ---------------------------------------------------------------------------
# Day-level sums


def sum_distinct_market_value(positions: DataFrame) -> DataFrame:
    """Per (acct_num, date): plain and distinct-value sums of position values."""
    return positions.groupBy(*where_held(positions, "acct_num", "date")).agg(
        F.sum("market_value").cast(VALUE).alias("sum_value"),
        F.sum_distinct("market_value").cast(VALUE).alias("sum_distinct_value"),
        F.count(F.lit(1)).alias("positions"),
        (F.count(F.lit(1)) - F.count_distinct("market_value")).alias("equal_value_positions")).drop("account_group")


def daily_cash_balance(ledger: DataFrame) -> DataFrame:
    """Per (acct_num, day with rows): cash by kind and the running balance."""
    amt = nz("amount")
    day = (ledger.groupBy("acct_num", F.col("transaction_date").alias("date")).agg(
               F.count(F.lit(1)).alias("rows"),
               money_sum("amount").alias("day_flow"),
               F.sum(F.when(is_external_flow(), amt).otherwise(0)).cast(MONEY_TOTAL).alias("external"),
               F.sum(F.when(is_dividend(), amt).otherwise(0)).cast(MONEY_TOTAL).alias("dividends"),
               F.sum(F.when(is_interest(), amt).otherwise(0)).cast(MONEY_TOTAL).alias("interest")))
    w = Window.partitionBy("acct_num").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trades = (F.col("day_flow") - F.col("external") - F.col("dividends") - F.col("interest")).cast(MONEY_TOTAL)
    return day.select("acct_num", "date", "rows", "day_flow", "external", "dividends", "interest",
                      trades.alias("trades"), F.sum("day_flow").over(w).cast(MONEY_TOTAL).alias("balance"))


def dividend_income_by_month(ledger: DataFrame) -> DataFrame:
    """Dividend and interest income per (acct_num, month, ticker)."""
    amt = nz("amount")
    income = ledger.where(is_dividend() | is_interest())
    ticker = F.when(has_ticker("ticker"), F.col("ticker")).otherwise(F.lit(""))
    return income.groupBy("acct_num", F.date_format("transaction_date", "yyyy-MM").alias("month"),
                          ticker.alias("ticker")).agg(
        F.sum(F.when(is_dividend(), amt).otherwise(0)).cast(MONEY_TOTAL).alias("dividends"),
        F.sum(F.when(is_interest(), amt).otherwise(0)).cast(MONEY_TOTAL).alias("interest"),
        F.count(F.lit(1)).alias("payments"))


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# default parameters of each operator above.
CURRENT_POSITIONS_SQL = """
WITH d AS (SELECT MAX(date) AS d FROM prices),
px AS (SELECT DISTINCT ticker, close FROM prices WHERE date = (SELECT d FROM d)),
q AS (SELECT acct_num, ticker, CAST(SUM(COALESCE(shares, 0)) AS DECIMAL(38,3)) AS quantity
      FROM ledger GROUP BY ALL HAVING SUM(COALESCE(shares, 0)) <> 0)
SELECT q.acct_num, q.ticker, q.quantity, px.close,
       CAST(ROUND(q.quantity * px.close, 2) AS DECIMAL(38,2)) AS market_value
FROM q JOIN px USING (ticker)
"""

HOLDINGS_AS_OF_SQL = """
WITH h AS (SELECT acct_num, ticker, SUM(COALESCE(shares, 0)) AS shares FROM ledger
           WHERE transaction_date <= DATE '2023-06-30' AND ticker IS NOT NULL AND trim(ticker) <> ''
           GROUP BY ALL),
p AS (SELECT ticker, MAX(date) AS price_date, arg_max(close, date) AS price FROM prices
      WHERE date <= DATE '2023-06-30' GROUP BY ticker)
SELECT acct_num, ticker, CAST(shares AS DECIMAL(38,3)) AS shares, price_date, price,
       CAST(shares * price AS DECIMAL(38,5)) AS market_value
FROM h JOIN p USING (ticker) WHERE ticker <> 'CASHX' AND shares > 0
"""

DAILY_PERFORMANCE_SQL = """
WITH px AS (SELECT DISTINCT ticker, date, close FROM prices),
pairs AS (SELECT acct_num, ticker, MIN(transaction_date) AS first_day FROM ledger
          WHERE ticker IS NOT NULL AND trim(ticker) <> '' GROUP BY ALL),
pos AS (SELECT p.acct_num, px.date, px.close,
               (SELECT SUM(COALESCE(l.shares, 0)) FROM ledger l WHERE l.acct_num = p.acct_num
                  AND l.ticker = p.ticker AND l.transaction_date <= px.date) AS shares
        FROM pairs p JOIN px ON px.ticker = p.ticker AND px.date >= p.first_day
        WHERE px.date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
held AS (SELECT acct_num, date, SUM(shares * close) AS dailyval FROM pos WHERE shares <> 0 GROUP BY ALL),
bench AS (SELECT date, CAST(close AS DOUBLE) / CAST(LAG(close) OVER (ORDER BY date) AS DOUBLE) - 1 AS bench_return
          FROM px WHERE ticker = 'SPY'),
rows AS (
  SELECT h.acct_num, h.date, CAST(h.dailyval AS DECIMAL(38,5)) AS dailyval,
    (SELECT CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(38,2)) FROM ledger l WHERE l.acct_num = h.acct_num AND l.transaction_date = h.date) AS total_cf,
    (SELECT CAST(COALESCE(SUM(COALESCE(amount, 0)), 0) AS DECIMAL(38,2)) FROM ledger l WHERE l.acct_num = h.acct_num AND l.transaction_date <= h.date) AS cash_balance,
    (SELECT CAST(COALESCE(SUM(COALESCE(amount, 0)), 0) AS DECIMAL(38,2)) FROM ledger l WHERE l.acct_num = h.acct_num AND l.transaction_date = h.date
        AND l.transaction_type = 'MoneyLink Transfer') AS external_cf,
    b.bench_return
  FROM held h JOIN bench b USING (date) WHERE b.bench_return IS NOT NULL)
SELECT acct_num, date, dailyval, total_cf, cash_balance,
       CAST(dailyval + cash_balance AS DECIMAL(38,5)) AS total_value, external_cf,
       CASE WHEN LAG(dailyval + cash_balance) OVER w + external_cf = 0 THEN NULL
            ELSE CAST(dailyval + cash_balance AS DOUBLE) / CAST(LAG(dailyval + cash_balance) OVER w + external_cf AS DOUBLE) - 1 END AS pct_return,
       bench_return
FROM rows WINDOW w AS (PARTITION BY acct_num ORDER BY date)
"""

ASSET_PERFORMANCE_SQL = """
WITH a AS (
  SELECT acct_num, ticker,
    CAST(SUM(CASE WHEN transaction_date < DATE '2024-01-01' THEN COALESCE(shares, 0) ELSE 0 END) AS DECIMAL(38,3)) AS beg_shares,
    CAST(SUM(CASE WHEN transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' THEN COALESCE(shares, 0) ELSE 0 END) AS DECIMAL(38,3)) AS traded,
    CAST(SUM(CASE WHEN transaction_date <= DATE '2024-03-31' THEN COALESCE(shares, 0) ELSE 0 END) AS DECIMAL(38,3)) AS end_shares,
    CAST(SUM(CASE WHEN transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' THEN COALESCE(amount, 0) ELSE 0 END) AS DECIMAL(38,2)) AS cf
  FROM ledger GROUP BY ALL),
b AS (SELECT a.*, 
        (SELECT close FROM prices p WHERE p.ticker = a.ticker AND p.date < DATE '2024-01-01' ORDER BY date DESC LIMIT 1) AS beg_price,
        (SELECT close FROM prices p WHERE p.ticker = a.ticker AND p.date <= DATE '2024-03-31' ORDER BY date DESC LIMIT 1) AS end_price
      FROM a),
c AS (SELECT *, CAST(beg_shares * beg_price AS DECIMAL(38,5)) AS beg_value,
             CAST(end_shares * end_price AS DECIMAL(38,5)) AS end_value FROM b),
d AS (SELECT *, CAST(end_value - beg_value + cf AS DECIMAL(38,5)) AS gain_loss FROM c)
SELECT acct_num, ticker, beg_shares, traded, end_shares, cf, beg_price, end_price, beg_value, end_value, gain_loss,
       CASE WHEN beg_value <> 0 THEN CAST(gain_loss AS DOUBLE) / CAST(beg_value AS DOUBLE) * 100 END AS gain_loss_pct,
       CAST(end_price - beg_price AS DOUBLE) / CAST(beg_price AS DOUBLE) AS price_change
FROM d WHERE gain_loss IS NOT NULL AND gain_loss <> 0
"""

MONTHLY_PERFORMANCE_SQL = """
WITH months AS (SELECT m::DATE AS m0, (m + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS m1
                FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)),
px AS (SELECT DISTINCT ticker, date, close FROM prices),
held_tickers AS (SELECT DISTINCT acct_num, ticker FROM ledger),
grid AS (SELECT h.acct_num, h.ticker, m0, m1 FROM held_tickers h JOIN months ON TRUE),
v AS (SELECT g.acct_num, g.m0,
        (SELECT SUM(COALESCE(shares, 0)) FROM ledger l WHERE l.acct_num = g.acct_num AND l.ticker = g.ticker AND l.transaction_date < g.m0)
          * (SELECT close FROM px WHERE px.ticker = g.ticker AND px.date < g.m0 ORDER BY date DESC LIMIT 1) AS bv,
        (SELECT SUM(COALESCE(shares, 0)) FROM ledger l WHERE l.acct_num = g.acct_num AND l.ticker = g.ticker AND l.transaction_date <= g.m1)
          * (SELECT close FROM px WHERE px.ticker = g.ticker AND px.date <= g.m1 ORDER BY date DESC LIMIT 1) AS ev
      FROM grid g),
vv AS (SELECT acct_num, m0, CAST(COALESCE(SUM(bv), 0) AS DECIMAL(38,5)) AS beg_value,
              CAST(COALESCE(SUM(ev), 0) AS DECIMAL(38,5)) AS end_value FROM v GROUP BY ALL),
f AS (SELECT acct_num, date_trunc('month', transaction_date)::DATE AS m0, CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(38,2)) AS ncf
      FROM ledger GROUP BY ALL),
r AS (SELECT vv.acct_num, strftime(vv.m0, '%Y-%m') AS month, beg_value, end_value,
             CAST(COALESCE(f.ncf, 0) AS DECIMAL(38,2)) AS net_cash_flow
      FROM vv LEFT JOIN f USING (acct_num, m0))
SELECT acct_num, month, beg_value, end_value, net_cash_flow,
       CAST(end_value - beg_value + net_cash_flow AS DECIMAL(38,5)) AS gain_loss,
       CASE WHEN beg_value = 0 THEN 0.0 ELSE CAST(end_value - beg_value + net_cash_flow AS DOUBLE) / CAST(beg_value AS DOUBLE) * 100 END AS gain_loss_pct
FROM r WHERE NOT (beg_value <= 0 AND end_value <= 0 AND net_cash_flow = 0)
"""

MONTH_END_HOLDINGS_SQL = """
WITH ends AS (SELECT (m + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS e
              FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)),
px AS (SELECT DISTINCT ticker, date, close FROM prices),
h AS (SELECT l.acct_num, e.e AS month_end, l.ticker, SUM(COALESCE(l.shares, 0)) AS shares
      FROM ledger l JOIN ends e ON l.transaction_date <= e.e
      WHERE l.ticker IS NOT NULL AND trim(l.ticker) <> '' AND l.ticker <> 'CASHX'
      GROUP BY ALL HAVING SUM(COALESCE(l.shares, 0)) <> 0)
SELECT h.acct_num, h.month_end, h.ticker, CAST(h.shares AS DECIMAL(38,3)) AS shares, p.close AS price,
       CAST(h.shares * p.close AS DECIMAL(38,5)) AS market_value
FROM h ASOF LEFT JOIN px p ON p.ticker = h.ticker AND h.month_end >= p.date
"""

CONTRIBUTION_FIXED_DATE_SQL = """
WITH s AS (SELECT MAX(date) AS d FROM prices WHERE date < DATE '2024-01-01'),
e AS (SELECT MAX(date) AS d FROM prices WHERE date <= DATE '2024-06-30'),
ps AS (SELECT DISTINCT ticker, close FROM prices WHERE date = (SELECT d FROM s)),
pe AS (SELECT DISTINCT ticker, close FROM prices WHERE date = (SELECT d FROM e)),
a AS (SELECT acct_num, ticker,
        SUM(CASE WHEN transaction_date < DATE '2024-01-01' THEN COALESCE(shares, 0) ELSE 0 END) AS bs,
        SUM(COALESCE(shares, 0)) AS es,
        CAST(SUM(CASE WHEN transaction_date >= DATE '2024-01-01' THEN COALESCE(amount, 0) ELSE 0 END) AS DECIMAL(38,2)) AS net_cash_flow
      FROM ledger WHERE transaction_date <= DATE '2024-06-30' GROUP BY ALL),
b AS (SELECT a.acct_num, a.ticker, CAST(COALESCE(a.bs * ps.close, 0) AS DECIMAL(38,5)) AS beg_value,
             CAST(COALESCE(a.es * pe.close, 0) AS DECIMAL(38,5)) AS end_value, a.net_cash_flow
      FROM a LEFT JOIN ps ON ps.ticker = a.ticker LEFT JOIN pe ON pe.ticker = a.ticker),
c AS (SELECT *, CAST(end_value - beg_value + net_cash_flow AS DECIMAL(38,5)) AS gain_loss,
             CAST(SUM(beg_value) OVER (PARTITION BY acct_num) AS DECIMAL(38,5)) AS total_bmv FROM b)
SELECT acct_num, ticker, beg_value, end_value, net_cash_flow, gain_loss, total_bmv,
       CASE WHEN total_bmv = 0 THEN 0.0 ELSE CAST(gain_loss AS DOUBLE) / CAST(total_bmv AS DOUBLE) * 100 END AS contribution_pct
FROM c WHERE NOT (beg_value = 0 AND end_value = 0 AND net_cash_flow = 0)
"""

SUM_DISTINCT_MARKET_VALUE_SQL = """
WITH dp AS (""" + DAILY_POSITIONS_SQL + """)
SELECT acct_num, date, CAST(SUM(market_value) AS DECIMAL(38,5)) AS sum_value,
       CAST(SUM(DISTINCT market_value) AS DECIMAL(38,5)) AS sum_distinct_value,
       COUNT(*) AS positions, COUNT(*) - COUNT(DISTINCT market_value) AS equal_value_positions
FROM dp GROUP BY ALL
"""

DAILY_CASH_BALANCE_SQL = """
WITH d AS (
  SELECT acct_num, transaction_date AS date, COUNT(*) AS rows,
    CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(38,2)) AS day_flow,
    CAST(SUM(CASE WHEN transaction_type = 'MoneyLink Transfer' THEN COALESCE(amount, 0) ELSE 0 END) AS DECIMAL(38,2)) AS external,
    CAST(SUM(CASE WHEN transaction_type LIKE '%Div%' THEN COALESCE(amount, 0) ELSE 0 END) AS DECIMAL(38,2)) AS dividends,
    CAST(SUM(CASE WHEN transaction_type = 'Interest' THEN COALESCE(amount, 0) ELSE 0 END) AS DECIMAL(38,2)) AS interest
  FROM ledger GROUP BY ALL)
SELECT acct_num, date, rows, day_flow, external, dividends, interest,
       CAST(day_flow - external - dividends - interest AS DECIMAL(38,2)) AS trades,
       CAST(SUM(day_flow) OVER (PARTITION BY acct_num ORDER BY date) AS DECIMAL(38,2)) AS balance
FROM d
"""

DIVIDEND_INCOME_BY_MONTH_SQL = """
SELECT acct_num, strftime(transaction_date, '%Y-%m') AS month,
       CASE WHEN ticker IS NULL OR trim(ticker) = '' THEN '' ELSE ticker END AS ticker,
       CAST(SUM(CASE WHEN transaction_type LIKE '%Div%' THEN COALESCE(amount, 0) ELSE 0 END) AS DECIMAL(38,2)) AS dividends,
       CAST(SUM(CASE WHEN transaction_type = 'Interest' THEN COALESCE(amount, 0) ELSE 0 END) AS DECIMAL(38,2)) AS interest,
       COUNT(*) AS payments
FROM ledger WHERE transaction_type LIKE '%Div%' OR transaction_type = 'Interest'
GROUP BY ALL
"""

CONTRIBUTION_FIXED_DATE_PRICED_SQL = """
WITH s AS (SELECT MAX(date) AS d FROM prices WHERE date < DATE '2024-01-01'),
e AS (SELECT MAX(date) AS d FROM prices WHERE date <= DATE '2024-06-30'),
ps AS (SELECT DISTINCT ticker, close FROM prices WHERE date = (SELECT d FROM s)),
pe AS (SELECT DISTINCT ticker, close FROM prices WHERE date = (SELECT d FROM e)),
a AS (SELECT acct_num, ticker,
        SUM(CASE WHEN transaction_date < DATE '2024-01-01' THEN COALESCE(shares, 0) ELSE 0 END) AS bs,
        SUM(COALESCE(shares, 0)) AS es,
        CAST(SUM(CASE WHEN transaction_date >= DATE '2024-01-01' THEN COALESCE(amount, 0) ELSE 0 END) AS DECIMAL(38,2)) AS net_cash_flow
      FROM ledger WHERE transaction_date <= DATE '2024-06-30' GROUP BY ALL),
b AS (SELECT a.acct_num, a.ticker, CAST(COALESCE(a.bs * ps.close, 0) AS DECIMAL(38,5)) AS beg_value,
             CAST(COALESCE(a.es * pe.close, 0) AS DECIMAL(38,5)) AS end_value, a.net_cash_flow,
             ps.close AS beg_price, pe.close AS end_price
      FROM a LEFT JOIN ps ON ps.ticker = a.ticker LEFT JOIN pe ON pe.ticker = a.ticker),
c AS (SELECT *, CAST(end_value - beg_value + net_cash_flow AS DECIMAL(38,5)) AS gain_loss,
             CAST(SUM(beg_value) OVER (PARTITION BY acct_num) AS DECIMAL(38,5)) AS total_bmv FROM b)
SELECT acct_num, ticker, beg_value, end_value, net_cash_flow, gain_loss, total_bmv,
       CASE WHEN total_bmv = 0 THEN 0.0 ELSE CAST(gain_loss AS DOUBLE) / CAST(total_bmv AS DOUBLE) * 100 END AS contribution_pct,
       beg_price, end_price
FROM c WHERE beg_value <> 0 AND ticker <> ''
"""

HOLDINGS_ANALYSIS_SQL = """
WITH dp AS (""" + DAILY_POSITIONS_SQL + """),
h AS (SELECT * FROM dp WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND shares > 0 AND ticker <> 'CASHX'),
f AS (SELECT acct_num, ticker, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(DISTINCT date) AS days_held
      FROM h GROUP BY ALL),
s AS (SELECT f.*, a.shares AS start_shares, a.close AS start_price, a.market_value AS start_value,
             b.shares AS end_shares, b.close AS end_price, b.market_value AS end_value
      FROM f JOIN h a ON a.acct_num = f.acct_num AND a.ticker = f.ticker AND a.date = f.first_date
             JOIN h b ON b.acct_num = f.acct_num AND b.ticker = f.ticker AND b.date = f.last_date),
t AS (SELECT acct_num, ticker, COUNT(*) AS trades,
        SUM(CASE WHEN shares > 0 THEN shares ELSE 0 END) AS bought,
        SUM(CASE WHEN shares < 0 THEN -shares ELSE 0 END) AS sold,
        SUM(CASE WHEN shares > 0 THEN ABS(COALESCE(amount, 0)) ELSE 0 END) AS invested,
        SUM(CASE WHEN shares < 0 THEN ABS(COALESCE(amount, 0)) ELSE 0 END) AS received,
        AVG(CASE WHEN shares > 0 THEN price END) AS avg_buy_price,
        AVG(CASE WHEN shares < 0 THEN price END) AS avg_sell_price
      FROM ledger WHERE transaction_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND ticker IS NOT NULL
      GROUP BY ALL)
SELECT s.acct_num, s.ticker, first_date, last_date, days_held, start_shares, start_price, start_value,
       end_shares, end_price, end_value,
       CAST(end_shares - start_shares AS DECIMAL(38,3)) AS shares_change,
       CAST(end_value - start_value AS DECIMAL(38,5)) AS value_change,
       CASE WHEN start_value > 0 THEN CAST(end_value - start_value AS DOUBLE) / CAST(start_value AS DOUBLE) * 100 ELSE 0 END AS value_change_pct,
       CAST(end_price - start_price AS DECIMAL(18,2)) AS price_change,
       CASE WHEN start_price > 0 THEN CAST(end_price - start_price AS DOUBLE) / CAST(start_price AS DOUBLE) * 100 ELSE 0 END AS price_change_pct,
       COALESCE(trades, 0) AS trades, CAST(COALESCE(bought, 0) AS DECIMAL(38,3)) AS bought,
       CAST(COALESCE(sold, 0) AS DECIMAL(38,3)) AS sold, CAST(COALESCE(invested, 0) AS DECIMAL(38,2)) AS invested,
       CAST(COALESCE(received, 0) AS DECIMAL(38,2)) AS received,
       COALESCE(CAST(avg_buy_price AS DOUBLE), 0) AS avg_buy_price, COALESCE(CAST(avg_sell_price AS DOUBLE), 0) AS avg_sell_price,
       CAST(COALESCE(received, 0) - COALESCE(invested, 0) AS DECIMAL(38,2)) AS net_cash_flow,
       CAST(end_value - start_value + COALESCE(received, 0) - COALESCE(invested, 0) AS DECIMAL(38,5)) AS total_return,
       CASE WHEN start_value > 0 THEN CAST(end_value - start_value + COALESCE(received, 0) - COALESCE(invested, 0) AS DOUBLE)
            / CAST(start_value AS DOUBLE) * 100 ELSE 0 END AS total_return_pct
FROM s LEFT JOIN t USING (acct_num, ticker)
"""

HOLDINGS_AS_OF_LARGEST_SQL = f"""
WITH p AS ({DAILY_POSITIONS_SQL}),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY acct_num, ticker ORDER BY shares DESC, date DESC) AS n
      FROM p WHERE date <= DATE '2023-06-30' AND shares > 0 AND ticker <> 'CASHX')
SELECT acct_num, ticker, shares, date AS price_date, close AS price, market_value FROM k WHERE n = 1
"""
