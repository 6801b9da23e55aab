"""Labelled documents for training, which leave one fifth of the ids out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents a model learns from at most.
TRAINING_ROWS = 40_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of every labelled document outside the held-out fifth."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out())
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))


def summed(rows: DataFrame, terms: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``terms`` (``size`` numbers) over all batches of rows; each task sends one sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += terms(batch)
        yield pa.record_batch({"total": pa.array([total], pa.list_(pa.float64()))})

    parts = rows.mapInArrow(run, "total array<double>").toArrow()["total"].to_pylist()
    return np.sum(parts, axis=0) if parts else np.zeros(size)


def training_documents(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents outside the held-out fifth.

    The sample is the rows whose ids hash lowest, so it is the same on every
    run.  It is small enough to broadcast: documents stay where they are and
    only sampled texts move.  Equal texts count once per label.
    """
    sample = training_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
            .select("text", "label").dropDuplicates())


def logistic(features: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; no penalty on a constant last column."""
    weights = np.zeros(features.shape[1])
    ridge = np.full(features.shape[1], penalty)
    if len(features) and np.ptp(features[:, -1]) == 0:
        ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (p - target) + ridge * weights
        curvature = (features * (p * (1 - p))[:, None]).T @ features + np.diag(ridge)
        change = np.linalg.solve(curvature, gradient)
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return weights
