"""Holdings read from statement text and from positioned text fragments.

All parsing is done with built-in regular-expression and array functions, so it
runs inside the JVM per row; documents are independent and spread over tasks.
Grouping of fragments into lines happens per document, whose size is bounded by
a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.operators.positions import daily_trades

# Unicode white space (no-break and other spaces, tabs, newlines).
WS = r"\p{IsWhite_Space}"
# A holding in statement text: a 1-5 capital-letter word (ASCII word boundaries)
# followed by three numbers of digits and commas with an optional decimal part.
TICKER_WORD = "[A-Z]{1,5}"
# The same with a word that may be a misread ticker: letters of either case and digits, at least one a letter.
READ_WORD = "(?=[0-9]*[A-Za-z])[A-Za-z0-9]{1,6}"
_NUM = r"[0-9,]+(?:\.[0-9]+)?"
# A ticker cell of a fragment row: capitals then optional digits.
TICKER_CELL = r"^[A-Z]{1,5}[0-9]*$"
# A number cell: optional dollar sign, digits and commas, optional decimals.
NUMBER_CELL = r"^\$?[0-9,]+(\.[0-9]+)?$"
# Vertical grid of line clustering, gap factor and default height of segmentation.
GRID = 5.0
GAP_FACTOR = 0.8
DEFAULT_HEIGHT = 12.0


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space from both ends."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def _number(c: Column) -> Column:
    return F.regexp_replace(c, ",", "").try_cast("double")


def _readings(statements: DataFrame, word: str) -> DataFrame:
    """Every ``word`` followed by three numbers, in text order from 1, as an array of its four parts.

    One search finds the whole matches; their parts hold no white space, so a split takes them apart."""
    pattern = rf"(?<![A-Za-z0-9_]){word}(?![A-Za-z0-9_])" + 3 * (WS + "+" + _NUM)
    found = F.regexp_extract_all(F.col("text"), F.lit(pattern), 0)
    return (statements.select(*[c for c in statements.columns if c != "text"], F.posexplode(found).alias("_pos", "_match"))
            .select("*", (F.col("_pos") + 1).cast("int").alias("match_no"), F.split("_match", WS + "+").alias("parts"))
            .drop("_pos", "_match"))


def extract_statement_holdings(statements: DataFrame) -> DataFrame:
    """Every ticker-shares-value-cost match of each statement, in text order."""
    parts = F.col("parts")
    return _readings(statements.select("doc_id", "acct_num", "text"), TICKER_WORD).select(
        "doc_id", "match_no", "acct_num", parts[0].alias("ticker"), _number(parts[1]).alias("shares"),
        _number(parts[2]).alias("market_value"), _number(parts[3]).alias("cost_basis"))


def _spellings(word: Column) -> Column:
    """The word, and the word without each of its letters: words one edit apart have one of these in common."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.concat(F.array(word), F.when(F.length(word) > 0, shorter).otherwise(F.array())))


def similar_tickers(words: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each distinct word with the tickers that equal it or differ by one character, in order.

    Both sides meet on shared spellings, never all with all; what a spelling brings together is then compared."""
    word, ticker = (side.select(F.col(side.columns[0]).alias(name)).dropna().distinct()
                    for side, name in ((words, "word"), (tickers, "ticker")))
    pairs = (word.withColumn("spelling", F.explode(_spellings(F.col("word"))))
             .join(ticker.withColumn("spelling", F.explode(_spellings(F.col("ticker")))), "spelling")
             .where(F.levenshtein("word", "ticker") <= 1))
    return pairs.groupBy("word").agg(F.array_sort(F.collect_set("ticker")).alias("candidates"))


def correct_statement_tickers(statements: DataFrame, prices: DataFrame, intervals: DataFrame) -> DataFrame:
    """Readings of statements whose word is no known ticker though similar ones exist, and the one meant.

    A ticker that only differs by case comes before others, and one that the account held on the statement's
    date before those that it didn't; several equally good ones leave ``ticker`` empty."""
    known = prices.select("ticker").distinct()
    read = _readings(statements.select("doc_id", "acct_num", "statement_date", "text"), READ_WORD)
    parts = F.col("parts")
    odd = (read.select("doc_id", F.col("match_no").alias("reading_no"), "acct_num", "statement_date",
                       parts[0].alias("reading"), _number(parts[1]).alias("shares"))
           .join(known.withColumnRenamed("ticker", "reading"), "reading", "left_anti")
           .withColumn("word", F.upper("reading")))
    odd = odd.join(similar_tickers(odd.select("word"), known), "word")
    exact = F.filter("candidates", lambda ticker: ticker == F.col("word"))
    odd = odd.withColumn("_best", F.when(F.size(exact) > 0, exact).otherwise(F.col("candidates")))
    wanted = odd.select("acct_num", "statement_date", F.explode("_best").alias("ticker")).distinct()
    day, until = F.col("statement_date"), F.col("to_date")
    held = (wanted.join(intervals.where(F.col("shares") != 0).drop("shares"), ["acct_num", "ticker"])
            .where((F.col("from_date") <= day) & (until.isNull() | (day < until)))
            .groupBy("acct_num", "statement_date").agg(F.collect_set("ticker").alias("_held")))
    odd = odd.join(held, ["acct_num", "statement_date"], "left")
    owned = F.array_intersect("_best", F.coalesce("_held", F.array().cast("array<string>")))
    left = F.when(F.size(owned) > 0, owned).otherwise(F.col("_best"))
    return odd.select("doc_id", "reading_no", "acct_num", "reading", "shares", "candidates",
                      F.when(F.size(left) == 1, left[0]).alias("ticker"))


def cluster_fragment_rows(fragments: DataFrame) -> DataFrame:
    """Lines of each document from fragments snapped to a vertical grid."""
    y_key = F.floor(F.col("y") / GRID + 0.5) * GRID
    lines = (fragments.withColumn("y_key", y_key.cast("double"))
             .groupBy("doc_id", "y_key")
             .agg(F.count(F.lit(1)).alias("fragments"),
                  F.array_sort(F.collect_list(F.struct("x", "seq", strip_ws(F.col("str")).alias("t")))).alias("_p")))
    w = Window.partitionBy("doc_id").orderBy(F.col("y_key").desc())
    return lines.select("doc_id", F.row_number().over(w).cast("int").alias("line_no"), "y_key", "fragments",
                        F.array_join(F.transform("_p", lambda p: p["t"]), " ").alias("row_text"))


def _segments(fragments: DataFrame) -> DataFrame:
    """Fragments with their row number: a new row starts where the vertical gap
    to the previous fragment (in seq order) exceeds GAP_FACTOR x its height."""
    h = F.when(F.col("height").isNull() | (F.col("height") == 0), DEFAULT_HEIGHT).otherwise(F.col("height"))
    w = Window.partitionBy("doc_id").orderBy("seq")
    prev_y = F.lag("y").over(w)
    new_row = F.when(prev_y.isNotNull() & (F.abs(F.col("y") - prev_y) > GAP_FACTOR * h), 1).otherwise(0)
    marked = fragments.withColumn("_new", new_row)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.withColumn("row_no", (F.sum("_new").over(run) + 1).cast("int"))


def _rows(fragments: DataFrame) -> DataFrame:
    seg = _segments(fragments).withColumn("_t", strip_ws(F.col("str")))
    return seg.groupBy("doc_id", "row_no").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("fragments"),
        F.array_sort(F.collect_list(F.when(F.col("_t") != "", F.struct("x", "seq", "_t")))).alias("_p"))


def segment_fragment_rows(fragments: DataFrame) -> DataFrame:
    """Table rows of each document split at large vertical gaps."""
    return _rows(fragments).select("doc_id", "row_no", "first_seq", "fragments",
                                   F.array_join(F.transform("_p", lambda p: p["_t"]), " ").alias("row_text"))


def parse_fragment_holdings(fragments: DataFrame) -> DataFrame:
    """At most one holding per segmented row: the first ticker cell followed by
    at least two cells, then the number cells after it."""
    rows = _rows(fragments).where(F.col("fragments") >= 3)
    texts = F.transform("_p", lambda p: p["_t"])
    r = rows.select("doc_id", "row_no", texts.alias("T"))
    n = F.size("T")
    idx = F.filter(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))),
                   lambda i: F.coalesce(F.try_element_at("T", i + 1).rlike(TICKER_CELL), F.lit(False)))
    r = (r.where(n >= 3).withColumn("_i", F.try_element_at(F.when(n >= 3, idx), F.lit(1)))
         .where(F.col("_i").isNotNull()))
    later = F.slice("T", F.col("_i") + 2, n)
    values = F.filter(F.transform(F.filter(later, lambda x: x.rlike(NUMBER_CELL)),
                                  lambda x: F.regexp_replace(x, r"[$,]", "").try_cast("double")),
                      lambda v: v.isNotNull())
    r = r.select("doc_id", "row_no", F.try_element_at("T", F.col("_i") + 1).alias("ticker"), values.alias("_v"))
    r = r.where(F.size("_v") >= 2)
    third = F.try_element_at("_v", F.lit(3))
    cost = F.when((F.size("_v") >= 3) & (third != 0), third).otherwise(F.try_element_at("_v", F.lit(2)))
    out = r.select("doc_id", "row_no", "ticker", F.try_element_at("_v", F.lit(1)).alias("shares"),
                   F.try_element_at("_v", F.lit(2)).alias("market_value"), cost.alias("cost_basis"))
    return out.where((F.col("shares") > 0) & (F.col("market_value") > 0))


def statement_reconciliation(statements: DataFrame, ledger: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Holdings read from each statement next to the ledger's shares on the
    statement date, matched per (doc_id, ticker)."""
    st = (extract_statement_holdings(statements).groupBy("doc_id", "ticker")
          .agg(F.coalesce(F.sum("shares"), F.lit(0.0)).alias("statement_shares")))
    docs = statements.select("doc_id", "acct_num", "statement_date")
    # held shares per pair on each statement date: running sum of day totals with
    # the statement dates interleaved, per (account, ticker)
    t = daily_trades(ledger)
    pairs = t.select("acct_num", "ticker").distinct()
    keys = docs.join(pairs, "acct_num").select("acct_num", "ticker", F.col("statement_date").alias("date"), "doc_id")
    timeline = (t.select("acct_num", "ticker", "date", F.lit(0).alias("_k"), F.col("day_shares"),
                         F.lit(None).cast("long").alias("doc_id"))
                .unionByName(keys.select("acct_num", "ticker", "date", F.lit(1).alias("_k"),
                                         F.lit(None).cast("decimal(28,3)").alias("day_shares"), "doc_id")))
    w = (Window.partitionBy("acct_num", "ticker").orderBy("date", "_k")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = (timeline.withColumn("_held", F.sum(F.coalesce("day_shares", F.lit(0))).over(w))
            .where((F.col("_k") == 1) & (F.col("_held") != 0))
            .select("doc_id", "ticker", F.col("_held").cast("decimal(38,3)").alias("ledger_shares")))
    j = st.join(held, ["doc_id", "ticker"], "full_outer").join(docs, "doc_id")
    s_sh = F.coalesce(F.col("statement_shares"), F.lit(0.0))
    l_sh = F.coalesce(F.col("ledger_shares"), F.lit(0).cast("decimal(38,3)"))
    diff = s_sh - l_sh.cast("double")
    status = (F.when(F.abs(diff) <= tolerance, "match").when(l_sh == 0, "statement_only")
              .when(s_sh == 0, "ledger_only").otherwise("mismatch"))
    return j.select("doc_id", "ticker", "acct_num", "statement_date", s_sh.alias("statement_shares"),
                    l_sh.alias("ledger_shares"), diff.alias("difference"), status.alias("status"))
