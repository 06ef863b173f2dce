"""Mixing document sources to target weights by hash-threshold histograms.

Every document has a fixed pseudo-random hash.  A source's budget is met by taking the documents whose
hash lies below a threshold, so a larger budget keeps all that a smaller one takes.  The threshold comes
from word totals per source and hash bucket; only the bucket in which the budget ends is split further.
What is then left of the budget, less than the next document, goes the same way to documents short enough
to fit, up to a second and third threshold.  No documents are sorted, and a source that holds most rows
costs no more histogram rows than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.session import write_table

BUCKET_BITS = 12
LEVELS = 3
THRESHOLDS = 3


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most_repeats: int = 3,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size`` (words), ``source_size``, ``target`` of its source and
    ``taken``, the words that the mix takes from it, repeats counted.

    Null is a source of its own.  Texts without words have size 0.  Rows with equal ids are taken or
    left together.  Other columns are ignored.  No rows give no rows.
    """
    sized = write_table(_sized(docs, id_col, source_col, text_col), "sizes")
    plan = mix_plan(sized, weights, most_repeats, id_col)
    return (sized.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select(id_col, "size", "source_size", "target",
                    (F.col("size") * repeats(F.col(id_col), F.col("size"), F.struct("whole", "cuts"))).alias("taken")))


def apply_mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most_repeats: int = 3, id_col: str = "doc_id",
              source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` with ``repeats``, how often the mix takes each document (0 to ``most_repeats``)."""
    docs = docs.drop("repeats")
    sized = write_table(_sized(docs, id_col, source_col, text_col), "sizes")
    plan = mix_plan(sized, weights, most_repeats, id_col).select(F.struct("source", "whole", "cuts").alias("_mix"))
    times = repeats(F.col(id_col), word_count(F.col(text_col)), F.col("_mix"))
    return (docs.join(plan, F.col(source_col).eqNullSafe(F.col("_mix.source")))
            .select(*docs.columns, times.alias("repeats")))


def _sized(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))


def mix_plan(sized: DataFrame, weights: Sequence[int] = (1, 2, 3), most_repeats: int = 3,
             id_col: str = "doc_id") -> DataFrame:
    """One row per source: what ``repeats`` needs to tell how often the mix takes each document.

    ``sized`` has the id, ``source`` and ``size``.
    """
    plan = write_table(_targets(sized, weights, most_repeats), "mix")
    hashed = sized.where("size > 0").select("source", "size", _prefix(F.col(id_col)).alias("prefix"))
    for number in range(1, THRESHOLDS + 1):
        for level in range(1, LEVELS + 1):
            plan = write_table(_refine(hashed, plan, level), "mix")
        # the bucket in which the budget ends is left out, or at the last threshold taken if that comes nearer
        nearer = F.lit(number == THRESHOLDS) & (F.col("budget") * 2 >= F.col("words"))
        end = F.col("bucket") + nearer.cast("long")
        cut = F.struct("begin", end.alias("below"), "longest")
        plan = plan.withColumns({"cuts": F.concat("cuts", F.array(cut)), "begin": F.col("bucket"),
                                 "longest": F.floor("budget"), "bucket": F.lit(0).cast("long")})
    return plan.select("source", "source_size", "target", "whole", "cuts")


def repeats(doc_id: Column, size: Column, plan: Column) -> Column:
    """Copies that the mix takes of a document, given its source's row of the plan."""
    place = _prefix(doc_id)
    more = F.exists(plan["cuts"], lambda c: (place >= c.begin) & (place < c.below) & (size <= c.longest))
    return plan["whole"] + more.cast("long")


def _prefix(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - BUCKET_BITS * LEVELS)


def _targets(sized: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """Shares of all words by weight, none above ``most_repeats`` times its source.

    With sources in order of limit / weight, filling the sources before one to their limits and sharing
    the rest by weight gives a level; the largest of these levels is the one at which all words are
    shared.  The windows hold one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.array(*(F.lit(float(w)) for w in weights))[number % len(weights)]
    sources = (sources.withColumn("weight", weight)
               .withColumn("most", F.col("source_size") * float(most_repeats)))
    every = Window.partitionBy()
    here_on = (Window.orderBy((F.col("most") / F.col("weight")).desc(), F.desc_nulls_first("source"))
               .rowsBetween(Window.unboundedPreceding, 0))
    rest = F.sum("source_size").over(every) - F.sum("most").over(every) + F.sum("most").over(here_on)
    target = F.least("most", F.col("weight") * F.max("level").over(every))
    return (sources.withColumn("level", rest / F.sum("weight").over(here_on)).withColumn("target", target)
            .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
            .select("source", "source_size", "target", "whole",
                    (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"),
                    F.expr("cast(array() as array<struct<begin: bigint, below: bigint, longest: bigint>>)").alias("cuts"),
                    F.col("source_size").alias("longest"), *(F.lit(0).cast("long").alias(c)
                                                             for c in ("begin", "bucket", "words"))))


def _refine(hashed: DataFrame, plan: DataFrame, level: int) -> DataFrame:
    """Split each source's boundary bucket and find the part in which its budget ends.

    ``bucket`` becomes that part's hash prefix, ``words`` its size and ``budget`` what remains for it.
    Only documents from ``begin`` on and no longer than ``longest`` count.
    """
    outer, inner = (F.shiftrightunsigned("prefix", BUCKET_BITS * (LEVELS - n)) for n in (level - 1, level))
    keys = plan.select(F.col("source").alias("of"), F.col("bucket").alias("within"), "begin", "longest", "budget")
    totals = (hashed.join(keys, F.col("source").eqNullSafe(F.col("of")))
              .where((outer == F.col("within")) & (F.col("prefix") >= F.col("begin")) & (F.col("size") <= F.col("longest")))
              .groupBy("source", "budget", inner.alias("part")).agg(F.sum("size").alias("words")))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    ends = (totals.withColumn("left", F.col("budget") - before).where("left >= 0")
            .groupBy(F.col("source").alias("of")).agg(F.max(F.struct("part", "left", "words")).alias("end")))
    nothing = F.shiftleft("bucket", BUCKET_BITS)  # no document qualifies: the budget ends at the bucket's start
    return (plan.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "whole", "cuts", "begin", "longest",
                    F.coalesce("end.part", nothing).alias("bucket"), F.coalesce("end.left", "budget").alias("budget"),
                    F.coalesce("end.words", F.lit(0)).cast("long").alias("words")))
