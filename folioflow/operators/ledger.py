"""Ledger maintenance and inspection: accounts, search, lookups, change
requests, user registration, duplicate and quality checks.

Change requests are applied without a per-id window: the moment a row exists,
the first delete after it and the last applied update are found with grouped
aggregates (partial aggregation spreads a hot id over all tasks), then joined
back to the requests and to the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.functions.columns import EXTERNAL_FLOW_TYPE, STANDARD_TYPES, has_ticker
from folioflow.functions.sequence import with_sequence
from folioflow.session import write_table
from folioflow.sources.tables import LEDGER_COLUMNS

LEDGER_OUT = ["id"] + LEDGER_COLUMNS


def account_list(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("acct_num").agg(F.count(F.lit(1)).alias("row_count"))


def inception_date(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("acct_num").agg(F.min("transaction_date").alias("inception_date"))


# ---------------------------------------------------------------------------
# Search and lookup


def _blank(v) -> bool:
    return v is None or (isinstance(v, str) and v.strip() == "")


def search_transactions(ledger: DataFrame, account: int | None = 39990592, ticker: str | None = "kz",
                        type_: str | None = None, date_from: dt.date | str | None = None,
                        date_to: dt.date | str | None = None, page: int | None = 3,
                        page_size: int | None = 25) -> DataFrame:
    """Filtered, newest-first page of ledger rows with total matches and pages.

    Unset or empty filters do not apply; page is at least 1 and page_size is
    clamped to 10..100 (default 50).  The page is a top-k over the filtered rows
    (each task keeps at most page * page_size rows), and the total is a separate
    aggregate rather than a window over all rows.
    """
    page = max(1, int(page)) if page is not None else 1
    size = min(100, max(10, int(page_size))) if page_size is not None else 50
    # plain conjuncts (a NULL comparison drops the row) so each reaches the Parquet scan
    matches = ledger
    if not _blank(account):
        matches = matches.where(F.col("acct_num") == int(account))
    if not _blank(ticker):
        matches = matches.where(F.lower(F.col("ticker")).contains(str(ticker).lower()))
    if not _blank(type_):
        matches = matches.where(F.col("transaction_type") == type_)
    if not _blank(date_from):
        matches = matches.where(F.col("transaction_date") >= F.lit(str(date_from)).cast("date"))
    if not _blank(date_to):
        matches = matches.where(F.col("transaction_date") <= F.lit(str(date_to)).cast("date"))
    total = matches.select(F.count(F.lit(1))).scalar()
    rows = (matches.orderBy(F.col("transaction_date").desc(), F.col("id").desc())
            .offset((page - 1) * size).limit(size))
    return rows.select(*LEDGER_OUT, total.alias("total"),
                       F.ceil(total / F.lit(size)).cast("long").alias("total_pages"))


def transaction_by_id(ledger: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Ledger rows for requested ids; ``found`` is false (and the values NULL) for
    ids the ledger does not hold."""
    req = requested_ids.select(F.col("id").alias("requested_id")).where(F.col("requested_id").isNotNull()).distinct()
    held = ledger.join(req, ledger.id == req.requested_id, "left_semi")  # few rows before the outer join
    j = req.join(held, req.requested_id == held.id, "left")
    return j.select("requested_id", F.col("id").isNotNull().alias("found"), *LEDGER_COLUMNS)


# ---------------------------------------------------------------------------
# Change requests


def _classified_requests(ledger: DataFrame, changes: DataFrame, next_id: int | None = None) -> DataFrame:
    """Distinct requests with validity, the id they act on and, for valid
    inserts, the id they create (``next_id`` onwards, by default after the
    largest ledger id)."""
    req = changes.distinct()
    op = F.col("op")
    incomplete = F.lit(False)
    for c in LEDGER_COLUMNS:
        incomplete = incomplete | F.col(c).isNull()
    incomplete = incomplete | (F.col("ticker") == "")
    invalid = op.isin("I", "U") & incomplete
    req = req.withColumn("_invalid", invalid)
    inserts = req.where((op == "I") & ~F.col("_invalid"))
    start = F.lit(next_id) if next_id is not None else ledger.select(F.coalesce(F.max("id"), F.lit(0))).scalar() + 1
    numbered = with_sequence(inserts.select("change_id"), ["change_id"], name="new_id", start=start)
    req = req.join(numbered, "change_id", "left")
    target = F.when(op == "I", F.col("new_id")).otherwise(F.col("id"))
    return req.withColumn("_target", target)


def _new_values() -> Column:
    """The values that an insert or update gives a ledger row."""
    return F.struct(*[(F.upper("ticker") if c == "ticker" else F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def _updates_and_deletes(ledger: DataFrame, req: DataFrame) -> DataFrame:
    """Valid updates and deletes among classified requests, with ``_applied``: their row exists at that time."""
    valid = req.where(~F.col("_invalid") & F.col("_target").isNotNull())
    # when each id comes into existence: ledger rows always existed, inserts at their change
    # only ids that updates and deletes name need an existence check
    named = valid.where(F.col("op").isin("U", "D")).select(F.col("_target").alias("id")).distinct()
    existing = ledger.select("id").join(named, "id", "left_semi")
    born = (valid.where(F.col("op") == "I").select(F.col("_target").alias("_id"), F.col("change_id").alias("_born"))
            .unionByName(existing.select(F.col("id").alias("_id"), F.lit(None).cast("long").alias("_born"))))
    born = (born.groupBy("_id").agg(F.min(F.coalesce("_born", F.lit(-(2 ** 62)))).alias("_born"))
            .withColumnRenamed("_id", "_target"))
    acts = valid.where(F.col("op").isin("U", "D")).join(born, "_target", "left")
    after_birth = F.col("_born").isNotNull() & (F.col("change_id") > F.col("_born"))
    first_delete = (acts.where((F.col("op") == "D") & after_birth).groupBy("_target")
                    .agg(F.min("change_id").alias("_deleted_at")))
    acts = acts.join(first_delete, "_target", "left")
    alive = after_birth & (F.col("_deleted_at").isNull() | (F.col("change_id") <= F.col("_deleted_at")))
    return acts.withColumn("_applied", F.coalesce(alive, F.lit(False)))


def resolve_changes(ledger: DataFrame, changes: DataFrame, next_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Return (requests with outcome, final ledger).

    Requests and what becomes of them are worked out once and written; both results read them."""
    req = write_table(_classified_requests(ledger, changes, next_id), "ledger_requests")
    acts = write_table(_updates_and_deletes(ledger, req), "ledger_actions")
    outcome_acts = acts.select("change_id", F.when(F.col("_applied"), "applied").otherwise("not_found").alias("outcome"))
    outcomes = (req.join(outcome_acts, "change_id", "left")
                .select("change_id", "op", "id",
                        F.when(F.col("_invalid"), "invalid")
                        .when(F.col("op") == "I", "applied")
                        .otherwise(F.coalesce(F.col("outcome"), F.lit("not_found"))).alias("outcome"),
                        F.when(~F.col("_invalid") & (F.col("op") == "I"), F.col("new_id")).alias("new_id")))
    values = _new_values()
    last_update = (acts.where(F.col("_applied") & (F.col("op") == "U")).groupBy("_target")
                   .agg(F.max_by(values, F.col("change_id")).alias("_v")))
    deleted = acts.where(F.col("_applied") & (F.col("op") == "D")).select(F.col("_target").alias("id")).distinct()
    inserted = (req.where(~F.col("_invalid") & (F.col("op") == "I"))
                .select(F.col("_target").alias("id"), values.alias("_v")))
    base = (ledger.select("id", F.struct(*LEDGER_COLUMNS).alias("_v")).unionByName(inserted))
    updates = last_update.select(F.col("_target").alias("id"), F.col("_v").alias("_u"))
    final = (base.join(deleted, "id", "left_anti")
             .join(updates, "id", "left")
             .select("id", F.coalesce("_u", "_v").alias("_row"))
             .select("id", *[F.col(f"_row.{c}").alias(c) for c in LEDGER_COLUMNS]))
    return outcomes, final


def apply_ledger_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """The ledger after applying every insert, update and delete request in
    change_id order (replayed requests once)."""
    return resolve_changes(ledger, changes)[1]


def ledger_change_outcomes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Per change request: applied, invalid or not_found, and the id an insert got."""
    return resolve_changes(ledger, changes)[0]


def ledger_audit_trail(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every ledger row: given rows and valid inserts are version 1, and each applied update
    makes the next.  ``from_change`` and ``to_change`` are the requests between which a version stood, and
    ``ended_by`` tells whether an update or a delete ended it (NULL while it stands).

    Only rows that requests name are put in order; all others pass as they are."""
    req = _classified_requests(ledger, changes)
    made = req.where(~F.col("_invalid") & (F.col("op") == "I"))
    events = (_updates_and_deletes(ledger, req).where("_applied").select("_target", "change_id", "op", *LEDGER_COLUMNS)
              .unionByName(made.select("_target", "change_id", "op", *LEDGER_COLUMNS))
              .select(F.col("_target").alias("id"), "change_id", "op", _new_values().alias("_v")))
    events = write_table(events, "ledger_events")
    named = events.select("id").distinct()
    given = ledger.select("id", F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("string").alias("op"),
                          F.struct(*LEDGER_COLUMNS).alias("_v"))
    order = Window.partitionBy("id").orderBy(F.col("change_id").asc_nulls_first())
    versions = given.join(named, "id", "left_semi").unionByName(events).select(
        "id", F.row_number().over(order).alias("version"), F.col("change_id").alias("from_change"),
        F.lead("change_id").over(order).alias("to_change"), F.lead("op").over(order).alias("ended_by"), "op", "_v")
    still = given.join(named, "id", "left_anti").select(
        "id", F.lit(1).alias("version"), F.col("change_id").alias("from_change"),
        F.col("change_id").alias("to_change"), F.col("op").alias("ended_by"), "op", "_v")
    return (versions.where(F.coalesce(F.col("op") != "D", F.lit(True))).unionByName(still)
            .select("id", "version", "from_change", "to_change", "ended_by",
                    *[F.col(f"_v.{c}").alias(c) for c in LEDGER_COLUMNS]))


# ---------------------------------------------------------------------------
# Users


def register_logins(users: DataFrame, logins: DataFrame) -> DataFrame:
    """New users for signing-in Google accounts not yet known, with ids after
    the largest existing id in order of their first login."""
    known = users.select("google_user_id").where(F.col("google_user_id").isNotNull()).distinct()
    fresh = (logins.where(F.col("google_user_id").isNotNull() & (F.col("google_user_id") != ""))
             .join(known, "google_user_id", "left_anti"))
    first = fresh.groupBy("google_user_id").agg(
        F.min_by(F.struct("email", "name"), F.struct("login_at", "login_id")).alias("_p"),
        F.min(F.struct("login_at", "login_id")).alias("_first"))
    first = first.select("google_user_id", "_p.email", "_p.name",
                         F.col("_first.login_at").alias("_at"), F.col("_first.login_id").alias("_lid"))
    max_id = users.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = with_sequence(first, ["_at", "_lid"], name="id", start=max_id + 1)
    return numbered.select("id", "google_user_id", "email", "name")


# ---------------------------------------------------------------------------
# Data quality


def duplicate_trades(ledger: DataFrame) -> DataFrame:
    """Groups of rows equal in all columns but id (NULLs equal).

    Rows whose content hash occurs once are left out before ids are gathered."""
    content = F.xxhash64(*LEDGER_COLUMNS)
    repeated = ledger.groupBy(content.alias("_content")).count().where("count > 1").select("_content")
    g = ledger.withColumn("_content", content).join(repeated, "_content", "left_semi").groupBy(*LEDGER_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
        F.array_sort(F.collect_list("id")).alias("ids"))
    return g.where(F.col("copies") >= 2).select("first_id", *LEDGER_COLUMNS, "copies", "ids")


def ledger_quality_report(ledger: DataFrame, unpriced: DataFrame) -> DataFrame:
    """Per account counts of duplicate entries, odd types, blank tickers, missing
    values, unpriced trades and short positions."""
    t = F.col("transaction_type")
    null_values = (F.col("shares").isNull() | F.col("amount").isNull()
                   | (t.isin("Buy", "Sell") & F.col("price").isNull()))
    base = ledger.groupBy("acct_num").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(t.isin(*STANDARD_TYPES), F.lit(False))).alias("odd_types"),
        F.count_if(~has_ticker("ticker") & ~F.coalesce(t == EXTERNAL_FLOW_TYPE, F.lit(False))).alias("blank_ticker"),
        F.count_if(null_values).alias("null_values"))
    groups = (ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("acct_num").agg(F.count(F.lit(1)).alias("_groups")))
    unp = unpriced.groupBy("acct_num").agg(F.count(F.lit(1)).alias("unpriced"))
    short = (ledger.where(has_ticker("ticker")).groupBy("acct_num", "ticker")
             .agg(F.sum(F.coalesce("shares", F.lit(0))).alias("_s"))
             .groupBy("acct_num").agg(F.count_if(F.col("_s") < 0).alias("short_positions")))
    out = base.join(groups, "acct_num").join(unp, "acct_num", "left").join(short, "acct_num", "left")
    return out.select("acct_num", "rows", (F.col("rows") - F.col("_groups")).alias("extra_copies"),
                      "odd_types", "blank_ticker", "null_values",
                      F.coalesce("unpriced", F.lit(0)).cast("long").alias("unpriced"),
                      F.coalesce("short_positions", F.lit(0)).cast("long").alias("short_positions"))


# ---------------------------------------------------------------------------
# Row filters and ordering


def text_of(c: str) -> Column:
    """A column's value as text: dates YYYY-MM-DD, decimals with their scale."""
    return F.col(c).cast("string")


def filter_rows_by_terms(ledger: DataFrame, terms: dict[str, str] | None = None) -> DataFrame:
    """Keep rows where at least one column with a term contains it, ignoring case."""
    terms = terms if terms is not None else {"ticker": "qrb", "transaction_type": "DIV", "acct_num": "4000"}
    active = {c: t for c, t in terms.items() if t is not None and t != ""}
    if not active:
        return ledger.select(*LEDGER_OUT)
    cond = F.lit(False)
    for c, term in active.items():
        cond = cond | F.coalesce(F.lower(text_of(c)).contains(term.lower()), F.lit(False))
    return ledger.where(cond).select(*LEDGER_OUT)


NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def mixed_sort_key(c: str | Column) -> list[Column]:
    """Sort keys that order numeric texts by value, empty and NULL ones as 0, before other texts case-blind."""
    v = F.col(c) if isinstance(c, str) else c
    empty = v.isNull() | (v == "")
    numeric = F.when(empty, 0.0).when(v.rlike(NUMERIC_TEXT), v.try_cast("double"))
    return [numeric.isNull(), numeric, F.when(numeric.isNull(), F.lower(v))]


def sort_mixed_values(df: DataFrame, column: str, tie_breakers: list[str]) -> DataFrame:
    """Rows ordered by ``column`` (numbers by value before texts case-blind) with
    their 1-based position in that order."""
    keys = {f"_k{i}": key for i, key in enumerate(mixed_sort_key(column))}
    return with_sequence(df.withColumns(keys), [*keys, *tie_breakers], name="position").drop(*keys).orderBy("position")


# Reference SQL (DuckDB dialect, tables as views under their names).
LEDGER_QUALITY_REPORT_SQL = """
WITH px AS (SELECT DISTINCT ticker, date FROM prices),
unp AS (SELECT l.acct_num, COUNT(*) AS n FROM ledger l
        WHERE l.ticker IS NOT NULL AND trim(l.ticker) <> '' AND l.shares IS NOT NULL AND l.shares <> 0
          AND NOT EXISTS (SELECT 1 FROM px WHERE px.ticker = l.ticker AND px.date = l.transaction_date)
        GROUP BY ALL),
grp AS (SELECT acct_num, COUNT(*) AS g FROM (SELECT DISTINCT acct_num, transaction_date, ticker, transaction_type,
        shares, price, amount FROM ledger) GROUP BY ALL),
sh AS (SELECT acct_num, COUNT(*) FILTER (WHERE s < 0) AS short_positions FROM
       (SELECT acct_num, ticker, SUM(COALESCE(shares, 0)) AS s FROM ledger
        WHERE ticker IS NOT NULL AND trim(ticker) <> '' GROUP BY ALL) GROUP BY ALL),
base AS (SELECT acct_num, COUNT(*) AS rows,
        COUNT(*) FILTER (WHERE transaction_type NOT IN ('Buy', 'Sell', 'Dividend', 'Cash Dividend', 'Qualified Dividend',
                          'Reinvest Dividend', 'Interest', 'MoneyLink Transfer')) AS odd_types,
        COUNT(*) FILTER (WHERE (ticker IS NULL OR trim(ticker) = '') AND transaction_type <> 'MoneyLink Transfer') AS blank_ticker,
        COUNT(*) FILTER (WHERE shares IS NULL OR amount IS NULL OR (transaction_type IN ('Buy', 'Sell') AND price IS NULL)) AS null_values
      FROM ledger GROUP BY ALL)
SELECT base.acct_num, rows, rows - grp.g AS extra_copies, odd_types, blank_ticker, null_values,
       COALESCE(unp.n, 0) AS unpriced, COALESCE(sh.short_positions, 0) AS short_positions
FROM base JOIN grp USING (acct_num) LEFT JOIN unp USING (acct_num) LEFT JOIN sh USING (acct_num)
"""

TRANSACTION_BY_ID_SQL = """
SELECT r.id AS requested_id, l.id IS NOT NULL AS found, l.acct_num, l.transaction_date, l.ticker,
       l.transaction_type, l.shares, l.price, l.amount
FROM (SELECT DISTINCT id FROM ledger_changes WHERE id IS NOT NULL) r LEFT JOIN ledger l ON l.id = r.id
"""
