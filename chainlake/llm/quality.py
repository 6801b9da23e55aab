"""Document quality by pairwise ranking of labelled texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.labelled import held_out, summed, training_labels
from chainlake.llm.tables import read, saved
from chainlake.llm.words import BLANKS, WordHasher, mix, slices

#: Texts of the other label that each labelled text is compared with, at least.
PARTNERS = 5
#: Pairs to learn from at least; few texts have more partners each.
PAIRS = 200_000
#: Strength of the penalty on weights, as a share of the number of pairs.
PENALTY = 5e-6
#: Score of a text at the quantile that parts low from high quality.
THRESHOLD = 0.3

#: Groups of bytes whose share of a text is a feature.
BYTE_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"|<>{}[]\\/=_",
               b"#$%&*+@^~`", b"\n", b" ")
FEATURES = 2 * len(BYTE_GROUPS) + 5


def features(texts: list[bytes | None], hasher: WordHasher) -> np.ndarray:
    """Length, byte mix, word length and repetition of each text; zeros for one without words."""
    words = hasher(texts)
    n, lengths = words.counts, np.diff(words.text_starts)
    group = np.full(256, len(BYTE_GROUPS), np.int64)
    for k, members in enumerate(BYTE_GROUPS):
        group[np.frombuffer(members, np.uint8)] = k
    kinds = len(BYTE_GROUPS) + 1
    shares = np.zeros((len(texts), kinds))
    for i, (a, b) in enumerate(zip(words.text_starts[:-1], words.text_starts[1:] - 1)):
        shares[i] = np.bincount(group[words.data[a:b]], minlength=kinds) / max(b - a, 1)

    def rate(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(n, 1)

    def distinct(keys: np.ndarray) -> np.ndarray:
        """Share of words whose key comes first in their text."""
        fresh = np.zeros(len(keys), bool)
        fresh[np.unique(mix(keys + words.owner.astype(np.uint64)), return_index=True)[1]] = True
        return rate(fresh)

    h = words.hashes
    after = np.concatenate((h[1:], h[:1])) if len(h) else h
    same = np.zeros(len(h), bool)
    same[:-1] = h[1:] == h[:-1] if len(h) else same[:-1]
    columns = [np.log1p(n), lengths / np.maximum(n, 1) / 10, rate(same), distinct(h), distinct(mix(h) + after)]
    made = np.column_stack([shares[:, :-1], np.sqrt(shares[:, :-1]), *columns])
    made[n == 0] = 0
    return made


class QualityModel:
    """A linear Bradley-Terry score with the quantile that parts low from high quality."""

    def __init__(self, middle: np.ndarray | None = None, spread: np.ndarray | None = None):
        self.middle = np.zeros(FEATURES) if middle is None else middle
        self.spread = np.ones(FEATURES) if spread is None else spread
        self.weights, self.cut = np.zeros(FEATURES), 0.0

    def scaled(self, values: np.ndarray) -> np.ndarray:
        return np.clip((values - self.middle) / self.spread, -8, 8)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """0 to 1; ``THRESHOLD`` lies at the quantile of the training texts that were marked low."""
        above = self.scaled(values) @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(above, -30, 30)))


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("features").flatten(), float).reshape(-1, FEATURES)


def _moments(batch: pa.RecordBatch) -> np.ndarray:
    """Number of texts, sums and sums of squares of the features, for each label."""
    values, label = _values(batch), np.asarray(batch.column("label"))
    return np.concatenate([np.concatenate(([len(v)], v.sum(axis=0), (v * v).sum(axis=0)))
                           for v in (values[label == 0], values[label == 1])])


def _newton_terms(model: QualityModel, typical: list[np.ndarray], partners: int):
    """Gradient, curvature and number of pairs of the loss log(1 + exp(-(better - worse))).

    Each text is paired with others of its batch; where a batch has one label
    alone, with the typical text of the other."""
    def run(batch: pa.RecordBatch) -> np.ndarray:
        values, label = model.scaled(_values(batch)), np.asarray(batch.column("label"))
        low, high = (values[label == side] if (label == side).any() else model.scaled(typical[side][None]) for side in (0, 1))
        total, turn = np.zeros(FEATURES * (FEATURES + 1) + 1), np.arange(max(len(low), len(high)))
        for k in range(partners):
            gap = high[turn % len(high)] - low[(turn + k * max(len(low) // partners, 1)) % len(low)]
            miss = 1 / (1 + np.exp(np.clip(gap @ model.weights, -30, 30)))
            total += np.concatenate((gap.T @ miss, ((gap * (miss * (1 - miss))[:, None]).T @ gap).ravel(), [len(gap)]))
        return total

    return run


def train(labelled: DataFrame) -> QualityModel:
    """Learn from all rows of ``label, features``; the rows stay with the tasks, which send sums.

    Without texts of both labels every text gets the score ``THRESHOLD``.
    """
    sums = summed(labelled, _moments, 2 * (1 + 2 * FEATURES)).reshape(2, -1)
    counts, n = sums[:, 0], sums[:, 0].sum()
    if not counts.all():
        return QualityModel()
    middle = sums[:, 1:FEATURES + 1].sum(axis=0) / n
    spread = np.sqrt(np.maximum(sums[:, FEATURES + 1:].sum(axis=0) / n - middle ** 2, 0)) + 1e-6
    model = QualityModel(middle, spread)
    typical = [s[1:FEATURES + 1] / s[0] for s in sums]
    partners = max(PARTNERS, int(PAIRS / counts.max()))
    for _ in range(40):
        total = summed(labelled, _newton_terms(model, typical, partners), FEATURES * (FEATURES + 1) + 1)
        penalty = PENALTY * total[-1]
        gradient = penalty * model.weights - total[:FEATURES]
        curvature = total[FEATURES:-1].reshape(FEATURES, FEATURES) + penalty * np.eye(FEATURES)
        change = np.linalg.solve(curvature, gradient)
        model.weights = model.weights - change
        if np.abs(change).max() < 1e-6:
            break

    def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"rank": pa.array(model.scaled(_values(batch)) @ model.weights)})

    share = float(counts[0] / n)
    model.cut = labelled.mapInArrow(ranks, "rank double").agg(F.percentile_approx("rank", share, 100_000)).first()[0]
    return model


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(BLANKS)
    for batch, texts in slices(batches):
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "same": batch.column("same"),
                               "features": pa.array(list(features(texts, hasher)), pa.list_(pa.float64()))})


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "quality": pa.array(model.scores(_values(batch)))})

    return run


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, quality`` (0 to 1) of every document; a null or empty text is scored by its zero features.

    The texts are read once, for their features.  All labelled documents
    outside the held-out fifth are learned from, equal texts once per label.
    """
    source = docs.select("doc_id", "text", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("same"))
    kind = source.schema["doc_id"].dataType.simpleString()
    made = saved(source.mapInArrow(_document_features, f"doc_id {kind}, same long, features array<double>"))
    labelled = saved(made.where("same is not null").join(training_labels(labels, "quality"), "doc_id")
                     .dropDuplicates(["same", "label"]).sortWithinPartitions("same", "label").select("label", "features"))
    return made.mapInArrow(_score(train(labelled)), f"doc_id {kind}, quality double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labels table."""
    scored = quality_scores(read(spark, root, "documents"), read(spark, root, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
