"""Security, sector (Brinson) and time-series attribution against a benchmark,
plus sector classification and current-holding breakdowns.

Sector attribution compares, per account, day and sector, the portfolio's weight
and return with the benchmark's.  The benchmark side (every account x every
benchmark day x every benchmark sector) is never materialised: benchmark
weights are constant per sector, so every per-(account, sector) sum splits into
a baseline that assumes the account held nothing (computed from two scalars of
the benchmark series) plus a correction per portfolio row.  The work is linear
in the portfolio rows plus accounts x the fixed sector list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.columns import VALUE, has_ticker, ratio
from folioflow.operators.contribution import best_by, sector_of, with_sector, worst_by
from folioflow.operators.positions import daily_positions, position_intervals, spread_by, where_held
from folioflow.operators.prices import benchmark_daily_returns, distinct_prices, price_day_lookup


def _d(x) -> Column:
    return F.lit(str(x)).cast("date")


# ---------------------------------------------------------------------------
# Security attribution


def security_attribution(ledger: DataFrame, prices: DataFrame, start: dt.date | str = "2024-01-01",
                         end: dt.date | str = "2024-12-31", benchmark: str = "SPY",
                         intervals: DataFrame | None = None) -> DataFrame:
    """Per (acct_num, ticker) on its priced trade days in the period: weight,
    price-range return, average daily return, contribution and excess return."""
    s, e = _d(start), _d(end)
    px = distinct_prices(prices.where(F.col("date").between(s, e)))
    # a position interval starts on every trade day, holding the shares after it;
    # rows after the period cannot change those shares
    iv = intervals if intervals is not None else position_intervals(ledger.where(F.col("transaction_date") <= e))
    iv = iv.where(F.col("from_date").between(s, e))
    td = iv.join(px, (iv.ticker == px.ticker) & (iv.from_date == px.date)).select(
        iv.acct_num, iv.ticker, px.date, iv.shares, px.close)
    pw = Window.partitionBy("acct_num", "ticker").orderBy("date")
    td = (td.withColumn("mv", (F.col("shares") * F.col("close")).cast(VALUE))
          .withColumn("r", ratio(F.col("close"), F.lag("close").over(pw)) - 1))
    # the account's total on each day, over the positions held that day
    held = td.where(F.col("shares") > 0).withColumn("V", F.sum("mv").over(Window.partitionBy("acct_num", "date")))
    per = (held.groupBy("acct_num", "ticker").agg(
        F.avg(ratio(F.col("mv"), F.col("V"))).alias("_w"),
        (ratio(F.max("close"), F.min("close")) - 1).alias("_range"),
        F.avg("r").alias("_avg_r"),
        F.max("mv").alias("final_market_value"),
        F.count(F.lit(1)).alias("trade_days"),
        F.min("date").alias("_first"), F.max("date").alias("_last")))
    runs = benchmark_runs(px, start, end, benchmark)  # one row per market day
    first = runs.select(F.col("date").alias("_first"), F.col("day").alias("_i"), "ahead")
    last = runs.select(F.col("date").alias("_last"), F.col("day").alias("_j"), "behind")
    out = per.join(F.broadcast(first), "_first").join(F.broadcast(last), "_last")
    # the two runs of the largest power of two that fits cover the span
    a, b = (F.col(c)[F.length(F.bin(F.col("_j") - F.col("_i") + 1)) - 1] for c in ("ahead", "behind"))
    out = out.withColumn("_bench", ratio(F.greatest(a["high"], b["high"]), F.least(a["low"], b["low"])) - 1)
    total_return = F.col("_range") * 100
    contribution = F.col("_w") * F.col("_range") * 10000
    return out.select(
        "acct_num", "ticker", (F.col("_w") * 100).alias("weight"), total_return.alias("total_return"),
        (F.col("_avg_r") * 100).alias("avg_daily_return"), contribution.alias("contribution"),
        (total_return - 100 * F.coalesce(F.col("_bench"), F.lit(0.0))).alias("excess_return"),
        "final_market_value", "trade_days",
        F.when(contribution > 0, "Contributor").otherwise("Detractor").alias("attribution_type"))


def benchmark_runs(prices: DataFrame, start: dt.date | str, end: dt.date | str, benchmark: str) -> DataFrame:
    """Per market day: its number, and the benchmark's highest and lowest close over the
    1, 2, 4, ... market days from it on (``ahead``) and up to it (``behind``).

    ``prices`` holds the distinct closes of the period.  Any span of days is the
    union of two such runs, so its range takes two lookups however long it is.
    """
    most = (dt.date.fromisoformat(str(end)) - dt.date.fromisoformat(str(start))).days + 1
    days = prices.groupBy("date").agg(F.max(F.when(F.col("ticker") == benchmark, F.col("close"))).alias("close"))
    w = Window.orderBy("date")

    def run(begin: int, stop: int) -> Column:
        frame = w.rowsBetween(begin, stop)
        return F.struct(F.max("close").over(frame).alias("high"), F.min("close").over(frame).alias("low"))

    lengths = [1 << k for k in range(max(most, 1).bit_length())]
    return days.select("date", F.row_number().over(w).alias("day"),
                       F.array(*(run(0, n - 1) for n in lengths)).alias("ahead"),
                       F.array(*(run(1 - n, 0) for n in lengths)).alias("behind"))


def attribution_summary(security: DataFrame, start: dt.date | str = "2024-01-01",
                        end: dt.date | str = "2024-12-31", benchmark: str = "SPY") -> DataFrame:
    """Per account: total, positive and negative contribution, hit rate, best and
    worst ticker, and the period."""
    c = F.col("contribution")
    return security.groupBy("acct_num").agg(
        F.sum(c).alias("total"),
        F.coalesce(F.sum(F.when(c > 0, c)), F.lit(0.0)).alias("positive"),
        F.coalesce(F.sum(F.when(c < 0, c)), F.lit(0.0)).alias("negative"),
        F.count(F.lit(1)).alias("securities"),
        F.count_if(c > 0).alias("positive_count"),
        F.count_if(c < 0).alias("negative_count"),
        (F.count_if(c > 0) / F.count(F.lit(1)) * 100).alias("hit_rate"),
        best_by("contribution").alias("top_ticker"), F.max(c).alias("top_contribution"),
        worst_by("contribution").alias("bottom_ticker"), F.min(c).alias("bottom_contribution"),
    ).select("*", _d(start).alias("start_date"), _d(end).alias("end_date"), F.lit(benchmark).alias("benchmark"))


# ---------------------------------------------------------------------------
# Position returns shared by sector and time-series attribution


def position_returns(ledger: DataFrame, prices: DataFrame, start: dt.date | str, end: dt.date | str,
                     intervals: DataFrame | None = None, sector_map: DataFrame | None = None,
                     by_group: bool = False) -> DataFrame:
    """Daily positions in [start, end] with the ticker's return from its previous
    price date (r) and the position's value on that date (prev_mv, 0 if not held),
    and its ``sector`` if a map is given.  They are partitioned by account, or ``by_group`` as ``daily_positions`` are.

    The previous close, the return and the sector ride on the price side of the expansion
    join.  The shares held on the previous price day are the day's own shares,
    except on an interval's first price day, where they come from the latest
    earlier interval that has price days (0 when it holds nothing) - found per
    interval, not per day.
    """
    e = _d(end)
    iv = intervals if intervals is not None else position_intervals(ledger.where(F.col("transaction_date") <= e))
    iv = held = iv.select("acct_num", "ticker", "from_date", "to_date", "shares")
    first = price_day_lookup(iv.select("ticker", F.col("from_date").alias("k")), prices, "k", True, False, "f_")
    iv = iv.join(first.withColumnRenamed("k", "from_date").select("ticker", "from_date", "f_date"),
                 ["ticker", "from_date"], "left")
    priced = F.col("f_date").isNotNull() & (F.col("to_date").isNull() | (F.col("f_date") < F.col("to_date")))
    w = Window.partitionBy("acct_num", "ticker").orderBy("from_date").rowsBetween(Window.unboundedPreceding, -1)
    iv = spread_by(iv, "acct_num", "ticker").withColumn("_prev_shares", F.last(F.when(priced, F.col("shares")), ignorenulls=True).over(w))
    tw = Window.partitionBy("ticker").orderBy("date")
    cal = distinct_prices(prices).select("ticker", "date", "close", F.lag("close").over(tw).alias("prev_close"))
    if sector_map is not None:
        cal = with_sector(cal, sector_map)
    labels = ["sector"] if sector_map is not None else []
    dp = daily_positions(ledger, prices, start, end, intervals=iv, carry=["f_date", "_prev_shares"], calendar=cal,
                         by_account=not by_group, labels=labels, sized=held, by_group=by_group)
    held_before = F.when(F.col("date") == F.col("f_date"), F.coalesce(F.col("_prev_shares"), F.lit(0))) \
        .otherwise(F.col("shares"))
    prev_mv = F.coalesce((held_before * F.col("prev_close")).cast("double"), F.lit(0.0))
    r = ratio(F.col("close"), F.col("prev_close")) - 1
    return dp.select(*where_held(dp, "acct_num"), "ticker", "date", "market_value", prev_mv.alias("prev_mv"), r.alias("r"), *labels)


def timeseries_attribution(ledger: DataFrame, prices: DataFrame, start: dt.date | str = "2024-01-01",
                           end: dt.date | str = "2024-12-31", benchmark: str = "SPY",
                           selection_share: float = 0.6, intervals: DataFrame | None = None) -> DataFrame:
    """Per (acct_num, date): portfolio vs benchmark return in bps, split into
    selection and allocation with running totals."""
    s, e = _d(start), _d(end)
    pr = position_returns(ledger, prices, start, end, intervals, by_group=True)
    port = pr.groupBy(*where_held(pr, "acct_num", "date")).agg(
        F.try_divide(F.sum(F.col("prev_mv") * F.col("r")), F.sum("prev_mv")).alias("_rp"),
        F.sum("prev_mv").alias("_den"))
    port = port.select("acct_num", "date", F.when(F.col("_den") != 0, F.col("_rp")).alias("_rp"))
    bench = (benchmark_daily_returns(prices, [benchmark]).where(F.col("date").between(s, e))
             .select("date", F.col("daily_return").alias("_rb")))
    # one benchmark row per calendar day of the period
    j = port.join(F.broadcast(bench), "date").where(F.col("_rp").isNotNull() & F.col("_rb").isNotNull())
    active = (F.col("_rp") - F.col("_rb")) * 10000
    w = Window.partitionBy("acct_num").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = j.select("acct_num", "date", (F.col("_rp") * 10000).alias("portfolio_bps"),
                   (F.col("_rb") * 10000).alias("benchmark_bps"), active.alias("active_bps"),
                   (active * selection_share).alias("selection_bps"),
                   (active * (1 - selection_share)).alias("allocation_bps"))
    return out.select("*", F.sum("selection_bps").over(w).alias("cumulative_selection"),
                      F.sum("allocation_bps").over(w).alias("cumulative_allocation"))


# ---------------------------------------------------------------------------
# Sector (Brinson) attribution


def sector_attribution(ledger: DataFrame, prices: DataFrame, sector_map: DataFrame, sector_weights: DataFrame,
                       start: dt.date | str = "2024-01-01", end: dt.date | str = "2024-12-31",
                       benchmark: str = "SPY", intervals: DataFrame | None = None) -> DataFrame:
    """Brinson allocation, selection and interaction effects per (acct_num, sector)."""
    s, e = _d(start), _d(end)
    pr = position_returns(ledger, prices, start, end, intervals, sector_map, by_group=True)
    sec = pr.groupBy(*where_held(pr, "acct_num", "date", "sector")).agg(
        F.sum("market_value").alias("_mv"),
        F.sum(F.col("prev_mv") * F.col("r")).alias("_num"),
        F.sum("prev_mv").alias("_den"))
    port = sec.withColumn("_T", F.sum("_mv").over(Window.partitionBy(*where_held(sec, "acct_num", "date")))).select(
        *where_held(sec, "acct_num", "date", "sector"),
        F.coalesce(ratio(F.col("_mv"), F.col("_T")), F.lit(0.0)).alias("wp"),
        F.when(F.col("_den") != 0, F.try_divide(F.col("_num"), F.col("_den"))).otherwise(F.lit(0.0)).alias("rp"))
    bench = (benchmark_daily_returns(prices, [benchmark]).where(F.col("date").between(s, e))
             .select("date", F.col("daily_return").alias("rb")))
    n_days = bench.select(F.count(F.lit(1))).scalar()
    sum_rb = bench.select(F.coalesce(F.sum("rb"), F.lit(0.0))).scalar()
    wtab = (sector_weights.where(F.col("benchmark") == benchmark)
            .select("sector", F.col("benchmark_weight").cast("double").alias("wb")).distinct())
    # portfolio rows: matched when the day has a benchmark return and the sector a weight
    rows = (port.join(F.broadcast(bench), "date", "left").join(wtab, "sector", "left")
            .withColumn("_matched", F.col("rb").isNotNull() & F.col("wb").isNotNull()))
    wp, rp, rb, wb = F.col("wp"), F.col("rp"), F.col("rb"), F.col("wb")
    m = F.col("_matched")
    # correction of each portfolio row relative to an all-benchmark baseline
    delta = rows.select(
        *where_held(rows, "acct_num", "sector"),
        F.when(m, 0).otherwise(1).cast("long").alias("n"),
        wp.alias("s_wp"), F.lit(0.0).alias("s_wb"), rp.alias("s_rp"), F.lit(0.0).alias("s_rb"),
        F.when(m, wp * rb).otherwise(0.0).alias("s_alloc"),
        F.when(m, wb * rp).otherwise(wp * rp).alias("s_sel"),
        F.when(m, wp * rp - wp * rb - wb * rp).otherwise(wp * rp).alias("s_inter"))
    sums = ["n", "s_wp", "s_wb", "s_rp", "s_rb", "s_alloc", "s_sel", "s_inter"]
    # every account meets every sector weight of the benchmark; its baseline goes beside the account's own sums
    none = [F.lit(0).cast("long").alias("n"), *[F.lit(0.0).alias(c) for c in sums[1:]]]
    every = wtab.select(F.collect_list(F.struct("sector", F.lit(True).alias("base"), "wb", *none))).scalar()
    own = F.struct("sector", F.lit(False).alias("base"), F.lit(None).cast("double").alias("wb"), *sums)
    total = F.col("_s.wb") * sum_rb
    baseline = {"n": n_days, "s_wb": F.col("_s.wb") * n_days, "s_rb": sum_rb, "s_alloc": -total, "s_sel": -total,
                "s_inter": total}
    agg = (delta.groupBy(*where_held(delta, "acct_num", "sector")).agg(*[F.sum(c).alias(c) for c in sums])
           .groupBy(*where_held(delta, "acct_num")).agg(F.collect_list(own).alias("own"))
           .select("acct_num", F.explode(F.concat("own", every)).alias("_s"))
           .select("acct_num", "_s.sector", *[
               F.when(F.col("_s.base"), baseline[c]).otherwise(F.col(f"_s.{c}")).alias(c) if c in baseline
               else F.col(f"_s.{c}").alias(c) for c in sums])
           .groupBy("acct_num", "sector").agg(*[F.sum(c).alias(c) for c in sums])
           .where(F.col("n") > 0))
    n = F.col("n")
    alloc, sel, inter = F.col("s_alloc") * 10000, F.col("s_sel") * 10000, F.col("s_inter") * 10000
    return agg.select(
        "acct_num", "sector",
        (F.col("s_wp") / n * 100).alias("avg_portfolio_weight_pct"),
        (F.col("s_wb") / n * 100).alias("avg_benchmark_weight_pct"),
        (F.col("s_rp") / n * 100).alias("avg_sector_return_pct"),
        (F.col("s_rb") / n * 100).alias("avg_benchmark_return_pct"),
        alloc.alias("allocation_bps"), sel.alias("selection_bps"), inter.alias("interaction_bps"),
        (alloc + sel + inter).alias("total_bps"))


def linking_factor(x: Column, y: Column) -> Column:
    """Logarithmic weight (ln(1+x) - ln(1+y)) / (x - y) that makes differences of returns add up over time."""
    return F.when(F.abs(x - y) < 1e-9, 1 / (1 + x)).otherwise((F.log1p(x) - F.log1p(y)) / (x - y))


def linked_sector_effects(ledger: DataFrame, prices: DataFrame, sector_map: DataFrame, sector_weights: DataFrame,
                          start: dt.date | str = "2024-01-01", end: dt.date | str = "2024-12-31",
                          benchmark: str = "SPY", intervals: DataFrame | None = None) -> DataFrame:
    """Sector effects per (acct_num, sector) that add up to the account's compounded return over the benchmark's.

    Each day's effects are weighted by its linking factor over that of the whole period.  As in
    ``sector_attribution``, weighted sectors that an account doesn't hold come from a baseline per account: with
    nothing held, all three effects of a day are the sector's weight times the benchmark's return, up to the sign.
    """
    moved = position_returns(ledger, prices, start, end, intervals, sector_map, by_group=True)
    sectors = moved.groupBy(*where_held(moved, "acct_num", "date", "sector")).agg(
        F.sum("prev_mv").alias("held"), F.coalesce(F.sum(F.col("prev_mv") * F.col("r")), F.lit(0.0)).alias("gain"))
    day = Window.partitionBy(*where_held(sectors, "acct_num", "date"))
    bench = (benchmark_daily_returns(prices, [benchmark]).where(F.col("date").between(_d(start), _d(end)))
             .select("date", F.col("daily_return").alias("b")))
    days = (sectors.withColumns({"total": F.sum("held").over(day), "r": F.sum("gain").over(day),
                                 "first": F.row_number().over(day.orderBy("sector")) == 1})
            .where(F.col("total") > 0).withColumn("r", F.col("r") / F.col("total"))
            .join(F.broadcast(bench), "date").where((F.col("r") > -1) & (F.col("b") > -1))  # one row per calendar day
            .withColumn("link", linking_factor(F.col("r"), F.col("b"))))
    weights = (sector_weights.where(F.col("benchmark") == benchmark)
               .select("sector", F.col("benchmark_weight").cast("double").alias("wb")).distinct())
    b, link, w, c = F.col("b"), F.col("link"), F.col("held") / F.col("total"), F.col("gain") / F.col("total")
    q = F.when(F.col("held") != 0, F.col("gain") / F.col("held")).otherwise(0.0)
    # each day counts once in the account's own sums, with its first sector
    once = [F.product(F.when(F.col("first"), 1 + x).otherwise(1.0)).alias(name) for x, name in ((F.col("r"), "p"), (b, "q"))]
    per = days.groupBy(*where_held(days, "acct_num", "sector")).agg(
        F.sum(link * w * b).alias("wb_sum"), F.sum(link * q).alias("q_sum"), F.sum(link * w * q).alias("wq_sum"),
        F.sum(link * c).alias("c_sum"), F.sum(F.when(F.col("first"), link * b).otherwise(0.0)).alias("b_sum"), *once)
    accounts = per.groupBy("acct_num").agg(F.sum("b_sum").alias("b_sum"), *[
        (F.product(x) - 1).alias(x) for x in ("p", "q")])
    every = weights.select(F.collect_list(F.struct("sector", "wb"))).scalar()
    base = (accounts.select("acct_num", "b_sum", F.explode(every).alias("s"))
            .select("acct_num", "s.sector", (F.col("s.wb") * F.col("b_sum")).alias("_base")))
    base = base.select("acct_num", "sector", (-F.col("_base")).alias("allocation"), (-F.col("_base")).alias("selection"),
                       F.col("_base").alias("interaction"))
    # what holding a sector changes; an unweighted one has its own weight in place of the benchmark's
    selection = F.when(F.col("wb").isNotNull(), F.col("wb") * F.col("q_sum")).otherwise(F.col("wq_sum") - F.col("wb_sum"))
    interaction = F.col("c_sum") - F.when(F.col("wb").isNotNull(), F.col("wb_sum") + F.col("wb") * F.col("q_sum")) \
        .otherwise(F.col("wq_sum"))
    held = per.join(weights, "sector", "left").select(
        "acct_num", "sector", F.col("wb_sum").alias("allocation"), selection.alias("selection"),
        interaction.alias("interaction"))
    effects = held.unionByName(base).groupBy("acct_num", "sector").agg(
        *[F.sum(e).alias(e) for e in ("allocation", "selection", "interaction")])
    scale = 10000 / linking_factor(F.col("p"), F.col("q"))
    parts = [(F.col(e) * scale).alias(f"{e}_bps") for e in ("allocation", "selection", "interaction")]
    return (effects.join(accounts, "acct_num").select("acct_num", "sector", *parts)
            .withColumn("total_bps", F.col("allocation_bps") + F.col("selection_bps") + F.col("interaction_bps")))


def effect_summary(sectors: DataFrame) -> DataFrame:
    """Per account totals of the sector effects, hit rates, primary driver,
    largest sector by absolute effect and an outcome class."""
    total_active = F.sum("total_bps")
    out = sectors.groupBy("acct_num").agg(
        F.sum("allocation_bps").alias("total_allocation"),
        F.sum("selection_bps").alias("total_selection"),
        F.sum("interaction_bps").alias("total_interaction"),
        total_active.alias("total_active"),
        (F.count_if(F.col("allocation_bps") > 0) / F.count(F.lit(1)) * 100).alias("allocation_hit_rate"),
        (F.count_if(F.col("selection_bps") > 0) / F.count(F.lit(1)) * 100).alias("selection_hit_rate"),
        F.min_by("sector", F.struct(-F.abs(F.col("total_bps")), F.col("sector"))).alias("top_sector"),
        F.min_by("total_bps", F.struct(-F.abs(F.col("total_bps")), F.col("sector"))).alias("top_sector_bps"))
    driver = F.when(F.abs("total_allocation") > F.abs("total_selection"), "Allocation").otherwise("Selection")
    a = F.col("total_active")
    outcome = (F.when(a > 50, "Strong outperformance").when(a > 0, "Modest outperformance")
               .when(a > -50, "Slight underperformance").otherwise("Significant underperformance"))
    return out.select("acct_num", "total_allocation", "total_selection", "total_interaction", "total_active",
                      "allocation_hit_rate", "selection_hit_rate", driver.alias("primary_driver"),
                      "top_sector", "top_sector_bps", outcome.alias("outcome"))


# ---------------------------------------------------------------------------
# Sector classification and current-holding breakdowns


def classify_sector(ledger: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Sector of every traded ticker, 'Other' when the map has none."""
    tickers = ledger.where(has_ticker("ticker")).select("ticker").distinct()
    return (tickers.join(sector_of(sector_map), "ticker", "left")
            .select("ticker", F.coalesce(F.col("sector"), F.lit("Other")).alias("sector"),
                    F.col("sector").isNotNull().alias("mapped")))


def top_holdings(current: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest current holdings of every account with their weight."""
    w = Window.partitionBy("acct_num").orderBy(F.col("market_value").desc(), F.col("ticker").asc())
    # the account total is taken over all positions before the per-account limit
    total = F.sum("market_value").over(Window.partitionBy("acct_num"))
    weighted = current.select("acct_num", "ticker", "market_value",
                              F.when(total != 0, ratio(F.col("market_value"), total) * 100).alias("weight_pct"))
    ranked = weighted.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "acct_num", F.col("rank").cast("int").alias("rank"), "ticker", "market_value", "weight_pct")


def sector_composition(current: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Current market value, position count and weight per (acct_num, sector)."""
    per = with_sector(current, sector_map).groupBy("acct_num", "sector").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("market_value").cast("decimal(38,2)").alias("market_value"))
    total = F.sum("market_value").over(Window.partitionBy("acct_num"))
    return per.select("acct_num", "sector", "positions", "market_value",
                      F.when(total != 0, ratio(F.col("market_value"), total) * 100).alias("weight_pct"))


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# default parameters.  The sector query materialises the benchmark side in full.
SECURITY_ATTRIBUTION_SQL = """
WITH px AS (SELECT DISTINCT ticker, date, close FROM prices),
td AS (SELECT DISTINCT l.acct_num, l.ticker, l.transaction_date AS date, px.close FROM ledger l
       JOIN px ON px.ticker = l.ticker AND px.date = l.transaction_date
       WHERE l.transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
tds AS (SELECT td.*, (SELECT SUM(COALESCE(shares, 0)) FROM ledger l WHERE l.acct_num = td.acct_num
                       AND l.ticker = td.ticker AND l.transaction_date <= td.date) AS shares FROM td),
tr AS (SELECT *, CAST(shares * close AS DECIMAL(38,5)) AS mv,
         CAST(close AS DOUBLE) / CAST(LAG(close) OVER (PARTITION BY acct_num, ticker ORDER BY date) AS DOUBLE) - 1 AS r
       FROM tds),
h AS (SELECT *, CAST(mv AS DOUBLE) / CAST(SUM(mv) OVER (PARTITION BY acct_num, date) AS DOUBLE) AS w FROM tr WHERE shares > 0),
per AS (SELECT acct_num, ticker, AVG(w) AS w, CAST(MAX(close) AS DOUBLE) / CAST(MIN(close) AS DOUBLE) - 1 AS rng,
          AVG(r) AS ar, MAX(mv) AS final_market_value, COUNT(*) AS trade_days, MIN(date) AS d0, MAX(date) AS d1
        FROM h GROUP BY ALL),
b AS (SELECT per.*, (SELECT CAST(MAX(close) AS DOUBLE) / CAST(MIN(close) AS DOUBLE) - 1 FROM px
                     WHERE px.ticker = 'SPY' AND px.date BETWEEN per.d0 AND per.d1) AS br FROM per)
SELECT acct_num, ticker, w * 100 AS weight, rng * 100 AS total_return, ar * 100 AS avg_daily_return,
       w * rng * 10000 AS contribution, rng * 100 - 100 * COALESCE(br, 0) AS excess_return,
       final_market_value, trade_days,
       CASE WHEN w * rng * 10000 > 0 THEN 'Contributor' ELSE 'Detractor' END AS attribution_type
FROM b
"""

_POSITION_RETURNS_SQL = """
px AS (SELECT DISTINCT ticker, date, close FROM prices),
cal AS (SELECT ticker, date, LAG(date) OVER w AS p_prev,
          CAST(close AS DOUBLE) / CAST(LAG(close) OVER w AS DOUBLE) - 1 AS r
        FROM px WINDOW w AS (PARTITION BY ticker ORDER BY date)),
pairs AS (SELECT acct_num, ticker, MIN(transaction_date) AS first_day FROM ledger
          WHERE ticker IS NOT NULL AND trim(ticker) <> '' GROUP BY ALL),
hold AS (SELECT p.acct_num, p.ticker, px.date, px.close,
           (SELECT SUM(COALESCE(l.shares, 0)) FROM ledger l WHERE l.acct_num = p.acct_num
              AND l.ticker = p.ticker AND l.transaction_date <= px.date) AS shares
         FROM pairs p JOIN px ON px.ticker = p.ticker AND px.date >= p.first_day
         WHERE px.date <= DATE '2024-12-31'),
dp AS (SELECT acct_num, ticker, date, shares * close AS market_value FROM hold WHERE shares <> 0),
pr AS (SELECT dp.acct_num, dp.ticker, dp.date, dp.market_value, cal.r,
         COALESCE(CAST((SELECT d2.market_value FROM dp d2 WHERE d2.acct_num = dp.acct_num AND d2.ticker = dp.ticker
                   AND d2.date = cal.p_prev) AS DOUBLE), 0) AS prev_mv
       FROM dp JOIN cal USING (ticker, date) WHERE dp.date >= DATE '2024-01-01'),
bench AS (SELECT date, CAST(close AS DOUBLE) / CAST(LAG(close) OVER (ORDER BY date) AS DOUBLE) - 1 AS rb
          FROM px WHERE ticker = 'SPY')
"""

TIMESERIES_ATTRIBUTION_SQL = "WITH " + _POSITION_RETURNS_SQL + """,
port AS (SELECT acct_num, date, CASE WHEN SUM(prev_mv) <> 0 THEN SUM(prev_mv * r) / SUM(prev_mv) END AS rp
         FROM pr GROUP BY ALL),
j AS (SELECT p.acct_num, p.date, p.rp * 10000 AS portfolio_bps, b.rb * 10000 AS benchmark_bps,
        (p.rp - b.rb) * 10000 AS active_bps
      FROM port p JOIN bench b USING (date)
      WHERE p.rp IS NOT NULL AND b.rb IS NOT NULL AND p.date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT acct_num, date, portfolio_bps, benchmark_bps, active_bps, active_bps * 0.6 AS selection_bps,
       active_bps * (1 - 0.6) AS allocation_bps,
       SUM(active_bps * 0.6) OVER w AS cumulative_selection, SUM(active_bps * (1 - 0.6)) OVER w AS cumulative_allocation
FROM j WINDOW w AS (PARTITION BY acct_num ORDER BY date)
"""

SECTOR_ATTRIBUTION_SQL = "WITH " + _POSITION_RETURNS_SQL + """,
sec AS (SELECT ticker, MAX(sector) AS sector FROM sector_map GROUP BY ticker),
prs AS (SELECT pr.*, COALESCE(sec.sector, 'Other') AS sector FROM pr LEFT JOIN sec USING (ticker)),
tot AS (SELECT acct_num, date, SUM(market_value) AS t FROM prs GROUP BY ALL),
port AS (SELECT s.acct_num, s.date, s.sector,
           CASE WHEN MAX(tot.t) = 0 THEN 0 ELSE CAST(SUM(s.market_value) AS DOUBLE) / CAST(MAX(tot.t) AS DOUBLE) END AS wp,
           CASE WHEN SUM(s.prev_mv) = 0 THEN 0 ELSE SUM(s.prev_mv * s.r) / SUM(s.prev_mv) END AS rp
         FROM prs s JOIN tot USING (acct_num, date) GROUP BY ALL),
bw AS (SELECT DISTINCT sector, benchmark_weight AS wb FROM sector_weights WHERE benchmark = 'SPY'),
bd AS (SELECT date, rb FROM bench WHERE rb IS NOT NULL AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
bside AS (SELECT a.acct_num, bd.date, bw.sector, bw.wb, bd.rb
          FROM (SELECT DISTINCT acct_num FROM port) a CROSS JOIN bd CROSS JOIN bw),
j AS (SELECT COALESCE(p.acct_num, b.acct_num) AS acct_num, COALESCE(p.sector, b.sector) AS sector,
        COALESCE(p.wp, 0) AS wp, COALESCE(b.wb, 0) AS wb, COALESCE(p.rp, 0) AS rp, COALESCE(b.rb, 0) AS rb,
        b.acct_num IS NOT NULL AS has_b
      FROM port p FULL OUTER JOIN bside b ON p.acct_num = b.acct_num AND p.date = b.date AND p.sector = b.sector)
SELECT acct_num, sector, AVG(wp) * 100 AS avg_portfolio_weight_pct, AVG(wb) * 100 AS avg_benchmark_weight_pct,
       AVG(rp) * 100 AS avg_sector_return_pct, AVG(rb) * 100 AS avg_benchmark_return_pct,
       SUM((wp - wb) * rb) * 10000 AS allocation_bps,
       SUM(CASE WHEN has_b THEN wb ELSE wp END * (rp - rb)) * 10000 AS selection_bps,
       SUM((wp - wb) * (rp - rb)) * 10000 AS interaction_bps,
       SUM((wp - wb) * rb) * 10000 + SUM(CASE WHEN has_b THEN wb ELSE wp END * (rp - rb)) * 10000
         + SUM((wp - wb) * (rp - rb)) * 10000 AS total_bps
FROM j GROUP BY ALL
"""

LINKED_SECTOR_EFFECTS_SQL = "WITH " + _POSITION_RETURNS_SQL + """,
sec AS (SELECT ticker, MAX(sector) AS sector FROM sector_map GROUP BY ticker),
ps AS (SELECT acct_num, date, COALESCE(sector, 'Other') AS sector, SUM(prev_mv) AS held, COALESCE(SUM(prev_mv * r), 0) AS gain
       FROM pr LEFT JOIN sec USING (ticker) GROUP BY ALL),
days AS (SELECT acct_num, date, SUM(held) AS t, SUM(gain) / SUM(held) AS r, ANY_VALUE(rb) AS b
         FROM ps JOIN bench USING (date) WHERE rb > -1 GROUP BY ALL HAVING SUM(held) > 0 AND SUM(gain) / SUM(held) > -1),
lk AS (SELECT *, CASE WHEN abs(r - b) < 1e-9 THEN 1 / (1 + r) ELSE (ln(1 + r) - ln(1 + b)) / (r - b) END AS l FROM days),
tot AS (SELECT acct_num, PRODUCT(1 + r) - 1 AS p, PRODUCT(1 + b) - 1 AS q FROM lk GROUP BY ALL),
tl AS (SELECT *, CASE WHEN abs(p - q) < 1e-9 THEN 1 / (1 + p) ELSE (ln(1 + p) - ln(1 + q)) / (p - q) END AS tl FROM tot),
bw AS (SELECT DISTINCT sector, benchmark_weight AS wb FROM sector_weights WHERE benchmark = 'SPY'),
grid AS (SELECT acct_num, date, sector FROM lk CROSS JOIN bw UNION SELECT acct_num, date, sector FROM ps JOIN lk USING (acct_num, date)),
cells AS (SELECT g.acct_num, g.sector, lk.l / tl.tl AS k, lk.b, COALESCE(held, 0) / t AS w, COALESCE(gain, 0) / t AS c,
            CASE WHEN COALESCE(held, 0) = 0 THEN 0 ELSE gain / held END AS qs, wb
          FROM grid g JOIN lk USING (acct_num, date) JOIN tl USING (acct_num) LEFT JOIN ps USING (acct_num, date, sector)
          LEFT JOIN bw ON bw.sector = g.sector),
eff AS (SELECT acct_num, sector, k, c - COALESCE(wb, 0) * b AS total, (w - COALESCE(wb, 0)) * b AS allocation,
          COALESCE(wb, w) * (qs - b) AS selection FROM cells)
SELECT acct_num, sector, SUM(k * allocation) * 10000 AS allocation_bps, SUM(k * selection) * 10000 AS selection_bps,
       SUM(k * (total - allocation - selection)) * 10000 AS interaction_bps, SUM(k * total) * 10000 AS total_bps
FROM eff GROUP BY ALL
"""

CLASSIFY_SECTOR_SQL = """
SELECT t.ticker, COALESCE(s.sector, 'Other') AS sector, s.sector IS NOT NULL AS mapped
FROM (SELECT DISTINCT ticker FROM ledger WHERE ticker IS NOT NULL AND trim(ticker) <> '') t
LEFT JOIN (SELECT DISTINCT ticker, sector FROM sector_map) s USING (ticker)
"""
