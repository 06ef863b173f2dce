"""Range of a mean-to-deviation ratio under resampling with replacement, as a vectorised pandas UDF."""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESAMPLES = 4000         # the share of them below a limit is within half a percent of the true share
LIMITS = (0.025, 0.975)
LEAST_DAYS = 20
_AT_ONCE = 1 << 20       # drawn values held at a time


@lru_cache(maxsize=8)
def _draws(size: int, part: int, rows: int) -> np.ndarray:
    """Places drawn from ``size`` values; the same for every series of that size and every rerun."""
    return np.random.default_rng((size, part)).integers(0, size, (rows, size), dtype=np.int32)


def ratio_range(values: np.ndarray) -> tuple[float | None, ...] | None:
    """Mean / sample deviation, and its ``LIMITS`` over resamples if there are enough values.

    Resamples that drew a single value over and over have no ratio, nor have values that are all equal."""
    if len(values) < 2 or values.min() == values.max():
        return None
    values = np.sort(values)  # so that the order of the rows doesn't matter, not even in the last digit
    ratio = float(values.mean() / values.std(ddof=1))
    if len(values) < LEAST_DAYS:
        return ratio, None, None
    rows, found = max(1, min(RESAMPLES, _AT_ONCE // len(values))), []
    for part, begin in enumerate(range(0, RESAMPLES, rows)):
        drawn = values[_draws(len(values), part, min(rows, RESAMPLES - begin))]
        drawn = drawn[drawn.min(axis=1) < drawn.max(axis=1)]
        found.append(drawn.mean(axis=1) / drawn.std(axis=1, ddof=1))
    return ratio, *map(float, np.quantile(np.concatenate(found), LIMITS))


def ratio_range_column(values: Column) -> Column:
    """Array of the ratio and both limits for each row's array of values, NULL where there is no ratio."""
    @pandas_udf("array<double>")
    def _range(series: pd.Series) -> pd.Series:
        return pd.Series([ratio_range(np.asarray(v, dtype=float)) for v in series], dtype=object)

    return _range(values)
