"""Bounded samples of labelled documents, and the logistic regression fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.session import write_table


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str,
                    text_col: str) -> DataFrame:
    """Distinct (label, text) of at most ``most`` documents with label 0 or 1, drawn by a hash of their id.

    Only the drawn ids and labels are broadcast; the texts of other documents are not moved.
    """
    drawn = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("label"))
             .dropna().orderBy(F.xxhash64("_id"), "_id", "label").limit(most))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text"))
    return write_table(texts.join(F.broadcast(drawn), "_id").select("label", "text").distinct(), "labelled")


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: float = 0.1) -> np.ndarray:
    """Weights of the columns of ``x`` for labels 0 and 1: Newton steps, halved while they don't gain."""
    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ w)).sum() + prior * (w @ w) / 2)

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + prior * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + prior * np.eye(len(w)), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        w = w - step
    return w
