"""Least-squares mix of a few series, with weights from 0 to 1 that sum to 1, as a vectorised pandas UDF.

The best mix is the best of those that use only some of the series and let their weights be free but for the
sum.  With three series and cash there are fifteen such sets, each solved for all rows at once.
"""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLACK = 1e-9            # below 0, for weights that rounding puts there


def closest_mixes(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the series and of cash, and the squared error, for each matrix of products.

    A matrix sums the products of all pairs of series, the last of which is the one to be met.
    """
    n, size = products.shape[:2]
    own = np.zeros((n, size, size))  # cash takes the last place: it never moves
    own[:, :-1, :-1] = products[:, :-1, :-1]
    target = np.zeros((n, size))
    target[:, :-1] = products[:, :-1, -1]
    best, least = np.zeros((n, size)), np.full(n, np.inf)
    for used in (c for k in range(1, size + 1) for c in combinations(range(size), k)):
        used, k = list(used), len(used)
        # scaled by the largest product, or the condition on the sum would drown the small returns
        scale = np.maximum(np.abs(own[:, used][:, :, used]).max(axis=(1, 2)), 1e-300)[:, None]
        system = np.zeros((n, k + 1, k + 1))
        system[:, :k, :k] = own[:, used][:, :, used] / scale[:, :, None]
        system[:, k, :k] = system[:, :k, k] = 1
        right = np.concatenate([target[:, used] / scale, np.ones((n, 1))], axis=1)
        weights = np.zeros((n, size))
        weights[:, used] = (np.linalg.pinv(system) @ right[:, :, None])[:, :k, 0]
        allowed = (weights >= -_SLACK).all(axis=1) & (np.abs(weights.sum(axis=1) - 1) < _SLACK)
        weights = np.clip(weights, 0, 1)
        error = np.einsum("ni,nij,nj->n", weights, own, weights) - 2 * (weights * target).sum(axis=1) + products[:, -1, -1]
        better = allowed & (error < least)
        best[better], least[better] = weights[better], error[better]
    return best, np.maximum(least, 0)


def closest_mix_column(products: Column, days: Column) -> Column:
    """Array of the weights, cash last, and the root of the mean squared error."""
    @pandas_udf("array<double>")
    def _mix(rows: pd.Series, count: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype=object)
        flat = np.stack(rows.to_numpy()).astype(float)
        side = int(np.sqrt(flat.shape[1]))
        weights, error = closest_mixes(flat.reshape(-1, side, side))
        return pd.Series([*np.column_stack([weights, np.sqrt(error / count.to_numpy())])], dtype=object)

    return _mix(products, days)
