"""One-to-one matching of uploaded ledger lines with entries that are already recorded.

Lines and recorded rows that agree in account, ticker, type and share count form one group per upload, and
groups fall apart wherever amounts or dates leave a gap that no match can bridge.  Rows of equal date and amount
are alike for matching, so a group needs no more of them than it has lines; what is left of a group is one
file's, and is matched in order inside a task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_DAYS = 3
MOST_CENTS = 5
_KEYS = ["upload_id", "acct_num", "_ticker", "_type", "shares"]


def _alike(df: DataFrame) -> DataFrame:
    """Rows that may match at all, with their texts trimmed in one case, and their date and amount as numbers;
    the amount's sign counts only where no shares move."""
    cents = (F.col("amount") * 100).cast("long")
    named = df.withColumns({"_ticker": F.upper(F.trim("ticker")), "_type": F.upper(F.trim("transaction_type")),
                            "_day": F.unix_date("transaction_date"),
                            "_cents": F.when(F.col("shares") != 0, F.abs(cents)).otherwise(cents)})
    return named.where((F.col("_ticker") != "") & (F.col("_type") != "")).dropna(
        subset=["acct_num", "shares", "_day", "_cents"])


def _linked(df: DataFrame, keys: list[str], value: str, most: int, name: str) -> DataFrame:
    """Number the stretches of ``value`` within a group; neighbours in a stretch are at most ``most`` apart."""
    order = Window.partitionBy(*keys).orderBy(value)
    apart = F.col(value) - F.lag(value).over(order) > most
    marked = df.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int"))
    return marked.withColumn(name, F.sum("_apart").over(order)).drop("_apart")


def repeated_lines(lines: DataFrame, ledger: DataFrame, uploads: DataFrame | None = None) -> DataFrame:
    """Each uploaded line (upload_id, line_no, and ledger columns) with the recorded row that it repeats, if any.

    Recorded for an upload are all ledger rows and the lines of uploads with lower ids; ``uploads`` holds the
    lines to look through if they are more than ``lines``.  A pair agrees in account,
    shares, ticker and type and is at most ``MOST_DAYS`` days and ``MOST_CENTS`` cents apart; the closest pairs
    are taken first, and no row is in two pairs of one upload."""
    own = _alike(lines)
    none = F.lit(None).cast("long")
    columns = ["acct_num", "_ticker", "_type", "shares", "_day", "_cents"]
    recorded = (_alike(ledger).select(*columns, F.col("id").alias("ledger_id"), none.alias("earlier_upload_id"),
                                      none.cast("int").alias("earlier_line_no"))
                .unionByName(_alike(lines if uploads is None else uploads).select(*columns, none.alias("ledger_id"), F.col("upload_id").alias("earlier_upload_id"),
                                        F.col("line_no").alias("earlier_line_no"))))
    # the days on which an upload could find a match; recorded rows of all other days stay where they are
    near = F.explode(F.sequence(F.col("_day") - MOST_DAYS, F.col("_day") + MOST_DAYS))
    wanted = own.select(*_KEYS, near.alias("_day")).distinct()
    found = recorded.join(wanted, [*_KEYS[1:], "_day"]).where(
        F.col("earlier_upload_id").isNull() | (F.col("earlier_upload_id") < F.col("upload_id")))
    both = (own.select(*_KEYS, "_day", "_cents", "line_no")
            .unionByName(found.select(*_KEYS, "_day", "_cents", "ledger_id", "earlier_upload_id", "earlier_line_no"),
                         allowMissingColumns=True))
    groups = [*_KEYS, "_amounts", "_days"]
    both = _linked(_linked(both, _KEYS, "_cents", MOST_CENTS, "_amounts"), groups[:-1], "_day", MOST_DAYS, "_days")
    order = [F.col(c).asc_nulls_last() for c in ("ledger_id", "earlier_upload_id", "earlier_line_no")]
    alike = Window.partitionBy(*groups, "_day", "_cents", F.col("line_no").isNull()).orderBy(*order)
    group = Window.partitionBy(*groups)
    both = (both.withColumns({"_lines": F.count("line_no").over(group), "_rows": F.count(F.lit(1)).over(group),
                              "_place": F.row_number().over(alike)})
            .where((F.col("_rows") > F.col("_lines")) & (F.col("line_no").isNotNull() | (F.col("_place") <= F.col("_lines")))))
    pairs = both.groupBy(*groups).applyInArrow(
        _closest_pairs, "upload_id long, line_no int, ledger_id long, earlier_upload_id long, earlier_line_no int, "
                        "days_apart int, cents long")
    amount = (F.col("cents") / 100).cast("decimal(38,2)")
    return (lines.select("upload_id", "line_no").join(pairs, ["upload_id", "line_no"], "left")
            .select("upload_id", "line_no", F.col("days_apart").isNotNull().alias("repeated"), "ledger_id",
                    "earlier_upload_id", "earlier_line_no", "days_apart", amount.alias("amount_difference")))


def _closest_pairs(group: pa.Table) -> pa.Table:
    """Pairs of one group: by distance, then by line, each with the first recorded row still free."""
    lines, free = [], defaultdict(list)
    for row in group.to_pylist():
        place = row["_day"], row["_cents"]
        if row["line_no"] is not None:
            lines.append((row["line_no"], *place))
        else:
            ledger = row["ledger_id"] is None, row["ledger_id"] or 0
            free[place].append((*ledger, row["earlier_upload_id"] or 0, row["earlier_line_no"] or 0))
    for rows in free.values():
        heapify(rows)
    lines.sort()
    found = []
    for days in range(MOST_DAYS + 1):
        for cents in range(MOST_CENTS + 1):
            left = []
            for line in lines:
                near = [rows for rows in _at_distance(free, line, days, cents) if rows]
                if near:
                    late, ledger_id, upload, number = heappop(min(near, key=lambda rows: rows[0]))
                    recorded = (None, upload, number) if late else (ledger_id, None, None)
                    found.append((line[0], *recorded, days, cents))
                else:
                    left.append(line)
            lines = left
    columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(
        (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()))]
    upload_id = pa.array([group["upload_id"][0].as_py()] * len(found), pa.int64())
    return pa.table([upload_id, *columns], ["upload_id", "line_no", "ledger_id", "earlier_upload_id", "earlier_line_no",
                                            "days_apart", "cents"])


def _at_distance(free: dict, line: tuple[int, int, int], days: int, cents: int) -> Iterator[list]:
    _, day, amount = line
    for d in {day - days, day + days}:
        for c in {amount - cents, amount + cents}:
            yield free.get((d, c))
