"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ledger", "prices", "sector_map", "sector_weights", "ledger_upload", "ledger_changes",
          "users", "logins", "price_history", "statements", "text_fragments", "request_log"]


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def run_sql(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, list):
        return tuple(v)
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def assert_same(spark_df, sql: str, root: str, key: list[str], rel: float = 1e-6) -> int:
    """Assert the Spark DataFrame and the SQL result hold the same rows (matched by key)."""
    got = spark_df.toPandas()
    want = run_sql(sql, root)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(got, cols)}
    w = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(want, cols)}
    assert len(g) == len(got), "duplicate keys in result"
    missing = set(w) - set(g)
    extra = set(g) - set(w)
    assert not missing and not extra, (f"missing {len(missing)} e.g. {sorted(missing, key=str)[:3]}; "
                                       f"extra {len(extra)} e.g. {sorted(extra, key=str)[:3]}")
    bad = []
    for k, row in g.items():
        other = w[k]
        for c, a, b in zip(cols, row, other):
            if not _close(a, b, rel=rel):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
    return len(g)
