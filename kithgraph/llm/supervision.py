"""Shared classifier utilities: label cleaning, sampling and small-scale logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` with one 0/1 label per id, dropping ids with conflicting labels."""
    valid_df = labels.select("doc_id", F.col(label_col).alias("label")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_range_df.filter("label = highest").select(
        "doc_id", F.col("label").cast("int")
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` distinct rows."""
    return df.distinct().orderBy(F.xxhash64(*df.columns), *df.columns).limit(max_rows)


def fit_logistic(signed_features: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit L2-regularized logistic regression by damped Newton steps. Each row is features times a +1/-1 label."""
    num_samples, num_features = signed_features.shape
    weights = np.zeros(num_features)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signed_features @ candidate).sum() / num_samples
            + l2_penalty / 2 * candidate @ candidate
        )

    while num_samples:
        error_probs = np.exp(-np.logaddexp(0, signed_features @ weights))
        gradient = l2_penalty * weights - signed_features.T @ error_probs / num_samples
        hessian = (
            signed_features.T * (error_probs * (1 - error_probs))
        ) @ signed_features / num_samples + l2_penalty * np.eye(num_features)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
