"""Internal rate of return of a cash-flow series, as a vectorised pandas UDF.

Each row carries one series as two arrays: times (in periods) and flows.  The
rate r solves sum(flow_i / (1 + r) ** t_i) = 0.  The solver scans a grid of
rates, from 0 outwards, for sign changes of the present value, refines each bracket by bisection
and returns the root nearest 0, or NULL when no root lies in the search range.
The present value is evaluated in a rescaled form so long series neither
overflow nor underflow.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

# executors receive the solver with the UDF itself, so they need numpy and
# pandas but not this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _signed_npv(log_growth: np.ndarray, times: np.ndarray, flows: np.ndarray) -> np.ndarray:
    """Sign-preserving rescaled present value at each ``log(1 + r)`` value."""
    expo = -np.outer(log_growth, times)  # shape (rates, flows)
    expo -= expo.max(axis=1, keepdims=True)
    return (np.exp(expo) * flows).sum(axis=1)


def _refine(a: float, b: float, t: np.ndarray, c: np.ndarray, passes: int = 5) -> float:
    """Narrow a sign-change bracket [a, b] by repeated 64-step sub-grids."""
    for _ in range(passes):
        xs = np.linspace(a, b, 65)
        vals = _signed_npv(xs, t, c)
        zero = np.nonzero(vals == 0)[0]
        if len(zero):
            return float(xs[zero[0]])
        idx = np.nonzero(np.sign(vals[:-1]) * np.sign(vals[1:]) < 0)[0]
        if not len(idx):
            break
        a, b = xs[idx[0]], xs[idx[0] + 1]
    return 0.5 * (a + b)


def rate_grid(lo: float, hi: float) -> np.ndarray:
    """Ascending ``log(1 + r)`` values from ``lo`` to ``hi`` between which sign changes are looked for, denser near 0."""
    g_lo, g_hi = np.log1p(lo), np.log1p(hi)
    return np.unique(np.concatenate([
        np.linspace(g_lo, g_hi, 2001),
        np.linspace(max(g_lo, -0.05), min(g_hi, 0.05), 1001)[1:-1],
        [0.0],
    ]))


def _nearest_root(grid: np.ndarray, ends: tuple[float, float], t: np.ndarray, c: np.ndarray) -> float | None:
    """Rate nearest 0 among the roots that ``grid`` shows strictly between ``ends``."""
    vals = _signed_npv(grid, t, c)
    exact = grid[(vals == 0) & (grid > ends[0]) & (grid < ends[1])]  # a limit brackets roots, but is none
    change = np.nonzero(np.sign(vals[:-1]) * np.sign(vals[1:]) < 0)[0]
    if not len(exact) and not len(change):
        return None
    # the root nearest 0 lies in the nearest bracket below or above 0 (log1p keeps the order)
    candidates = list(exact)
    below = change[grid[change + 1] <= 0]
    above = change[grid[change] >= 0]
    for group, pick in ((below, -1), (above, 0)):
        if len(group):
            i = group[pick]
            candidates.append(_refine(grid[i], grid[i + 1], t, c))
    rates = np.expm1(np.array(candidates))
    return float(rates[np.argmin(np.abs(rates))])


def solve_rate(times, flows, lo: float, hi: float, grid: np.ndarray | None = None) -> float | None:
    """Root of the present value in (lo, hi) nearest 0, or None.  ``grid`` may hold their ``rate_grid``."""
    t = np.asarray(times, dtype=float)
    c = np.asarray(flows, dtype=float)
    keep = c != 0
    t, c = t[keep], c[keep]
    if len(c) < 2 or np.all(c > 0) or np.all(c < 0):
        return None
    grid = rate_grid(lo, hi) if grid is None else grid
    ends = np.log1p(lo), np.log1p(hi)
    # most rates are small, so the grid is searched from 0 outwards
    for reach in (0.003, 0.015, 0.05):
        near = grid[np.searchsorted(grid, -reach):np.searchsorted(grid, reach, "right")]
        root = _nearest_root(near, ends, t, c)
        if root is not None and abs(root) < min(-np.expm1(near[0]), np.expm1(near[-1])):
            return root  # all others are further from 0
    return _nearest_root(grid, ends, t, c)


def spread_for_solving(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-spread the series rows over the session's shuffle partitions before
    solving: the rows are few bytes but costly to solve, and a byte-sized
    partition would put them all in one task."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def irr_column(times: Column, flows: Column, lo: float, hi: float) -> Column:
    """Column expression: rate of each row's (times, flows) series in (lo, hi)."""

    @pandas_udf("double")
    def _irr(ts: pd.Series, cs: pd.Series) -> pd.Series:
        grid = rate_grid(lo, hi)
        return pd.Series([solve_rate(a, b, lo, hi, grid) for a, b in zip(ts, cs)], dtype="float64")

    return _irr(F.transform(times, lambda x: x.cast("double")), F.transform(flows, lambda x: x.cast("double")))
