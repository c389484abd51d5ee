"""Shared classifier utilities: the holdout split, bounded training samples and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

_FOLDS = 5
_NEWTON_STEPS = 25


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels are never trained on. Null for a null id."""
    return crc32(col("doc_id").cast("string")) % _FOLDS == 0


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `(doc_id, label)` from the binary column `label_col`, excluding held-out documents.

    Rows with a null id or a label other than 0 or 1 are dropped. Conflicting labels resolve to 1.
    """
    valid_labels = labels.filter(~is_held_out() & col(label_col).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows from an already deduplicated `df` by hash, independently of partitioning."""
    uniform_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    # Pre-filter so that the final limit does not receive `max_rows` rows from every task.
    return (
        df.filter(uniform_hash <= 2 * max_rows / max(df.count(), 1))
        .orderBy(uniform_hash)
        .limit(max_rows)
    )


def build_predictions(
    df: DataFrame, score: Column, threshold: float, **extra_cols: Column
) -> DataFrame:
    """Return `(doc_id, held_out, score, predicted)` plus `extra_cols`. `predicted` is 1 if `score >= threshold`."""
    scored = df.withColumns({"held_out": is_held_out(), "score": score, **extra_cols})
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted, *extra_cols)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method and return its coefficients."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + ridge * coefficients
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(gradient))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients
