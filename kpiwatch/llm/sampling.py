"""Bounded samples of labelled rows, and small numeric helpers for the models trained on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of ``key``."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key, F.lit("training")), F.lit(1 << 30))
                      < int(share * (1 << 30)))


def sample_with_rare(rows: DataFrame, key: Column, group: str, most: int, least: int) -> DataFrame:
    """About ``most`` rows chosen by a hash of ``key``, but about ``least`` of each ``group`` or all it has."""
    sizes = {r[0]: r[1] for r in rows.groupBy(group).count().collect()}
    if not sizes:
        return rows
    share = most / sum(sizes.values())
    chances = [F.lit(x) for name, size in sizes.items()
               for x in (name, int(min(1.0, max(share, least / size)) * (1 << 30)))]
    return rows.where(F.pmod(F.xxhash64(key, F.lit("training")), F.lit(1 << 30))
                      < F.create_map(*chances)[F.col(group)])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_col: str,
                    most: int) -> DataFrame:
    """The documents of about ``most`` labels, with the label.

    Labels are sampled before the join, so that the side sent to every task
    is bounded and no text is shuffled.
    """
    known = labels.where(F.col(label).isNotNull()).select(id_col, label)
    return docs.drop(label).join(F.broadcast(bounded_sample(known, F.col(id_col), most)), id_col)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None,
                 ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the last one being the bias.

    With labels of a single class the bias alone answers.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = np.ones(len(x)) if weight is None else weight
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + ridge * w
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x
        step = np.linalg.solve(curve + ridge * np.eye(len(w)), slope)
        w -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return w
