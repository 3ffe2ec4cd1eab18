"""Bounded labelled samples and a small logistic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, dict[int, float]]:
    """(id, text, label, turn) of at most ``per_class`` documents of each label, and each label's weight.

    The sample is drawn by a hash of the id, so it is the same on every run.
    ``turn`` is 0 or 1 and splits it in halves.  A weight tells how many
    labelled documents each sampled one stands for.  Null ids and labels other
    than 0 and 1 are left out.
    """
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(id_col).alias("labelled_id"), F.col(label).cast("int").alias("label"), F.xxhash64(id_col, F.lit(7)).alias("draw")
    )
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = [known.filter(F.col("label") == k).orderBy("draw", "labelled_id").limit(per_class) for k in (0, 1)]
    # At most two times per_class rows of three numbers.
    ids = F.broadcast(drawn[0].union(drawn[1]).dropDuplicates(["labelled_id"]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    turn = F.pmod(F.shiftright("draw", 8), F.lit(2)).cast("int").alias("turn")
    sample = texts.join(ids, F.col("id") == F.col("labelled_id")).select("id", "text", "label", turn)
    return sample, {k: n / min(n, per_class) for k, n in counts.items()}


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic regression; the last column is not penalised."""
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((weight * (np.logaddexp(0, z) - y * z)).sum() + (penalty * w * w).sum() / 2)

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = logistic(x @ w)
        slope = x.T @ (weight * (y - p)) - penalty * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step, now = np.linalg.solve(bend, slope), loss(w)
        while loss(w + step) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w
