"""Whole-share trades that bring holdings to a benchmark's sector weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.columns import nz
from folioflow.operators.contribution import with_sector


def rebalance_to_benchmark(positions: DataFrame, ledger: DataFrame, sector_map: DataFrame, sector_weights: DataFrame,
                           benchmark: str = "SPY") -> DataFrame:
    """Target shares and trade of every whole-share position in a sector that the benchmark weights.

    An account's cash and these positions are dealt to the sectors by weight, and within a sector all positions
    change by the same factor.  Shares are rounded down; what a sector has left then buys single shares, in
    order of the fraction cut off.  Money is exact, so trades never cost more than the cash.
    """
    weights = (sector_weights.where(F.col("benchmark") == benchmark)
               .select("sector", F.col("benchmark_weight").cast("decimal(10,8)").alias("weight")).distinct())
    held = (with_sector(positions.where((F.col("quantity") >= 1) & (F.col("close") > 0)), sector_map)
            .join(weights, "sector")
            .select("acct_num", "sector", "weight", "ticker", "close", F.floor("quantity").cast("long").alias("held"))
            .withColumn("value", (F.col("held").cast("decimal(15,0)") * F.col("close")).cast("decimal(33,2)")))
    cash = ledger.groupBy("acct_num").agg(F.greatest(F.sum(nz("amount")), F.lit(0)).cast("decimal(23,2)").alias("cash"))
    account, sector = Window.partitionBy("acct_num"), Window.partitionBy("acct_num", "sector")
    shares = (held.join(cash, "acct_num")
              .withColumn("total", (F.sum("value").over(account) + F.col("cash")).cast("decimal(20,2)"))
              .withColumn("money", (F.col("total") * F.col("weight")).cast("decimal(24,6)"))
              .withColumn("sector_value", F.sum("value").over(sector).cast("decimal(20,2)"))
              .withColumn("dealt", F.col("held").cast("decimal(13,0)") * F.col("money"))
              .withColumn("whole", F.expr("dealt DIV sector_value"))
              .withColumn("cut_off", F.col("dealt") % F.col("sector_value")))
    # a sector holds no more positions than there are tickers in it
    position = F.struct((-F.col("cut_off")).alias("order"), "ticker", "close", "held", "whole")
    spent = F.sum(F.col("whole").cast("decimal(15,0)") * F.col("close"))
    dealt = shares.groupBy("acct_num", "sector").agg(
        F.array_sort(F.collect_list(position)).alias("positions"),
        (F.max("money") - spent).cast("decimal(38,6)").alias("left"))
    start = F.struct(F.col("left"), F.array().cast("array<boolean>").alias("more"))

    def deal(state, one):
        more = state["left"] >= one["close"]
        rest = (state["left"] - F.when(more, one["close"]).otherwise(0)).cast("decimal(38,6)")
        return F.struct(rest.alias("left"), F.concat(state["more"], F.array(more)).alias("more"))

    targets = dealt.select("acct_num", "sector", F.explode(F.arrays_zip(
        "positions", F.aggregate("positions", start, deal)["more"].alias("more"))).alias("p"))
    target = F.col("p.positions.whole") + F.col("p.more").cast("long")
    return targets.select("acct_num", "p.positions.ticker", "sector", "p.positions.close", "p.positions.held",
                          target.alias("target"), (target - F.col("p.positions.held")).alias("trade"))
