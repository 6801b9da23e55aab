"""Toxic passages by maximum-scoring segments over the words' log-odds."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainlake.llm.labelled import TRAINING_ROWS, held_out, logistic, training_documents
from chainlake.llm.tables import read, saved
from chainlake.llm.words import NON_ALPHANUMERIC, WordHasher, Words, mix, reused, slices

#: Word beginnings, in bytes, that lend evidence to rare words of the same stem.
STEMS = (4, 5)
#: Hash slots for the counts of each unit (stems of 4 and 5 bytes, whole words).
SLOTS = (1 << 18, 1 << 19, 1 << 21)
#: Weight, in documents, of what a word's stem says about it.
PRIOR = 5.0
#: What each word costs a passage.
DRIFT = 1.0

SPANS = "array<struct<start:long,end:long,score:double>>"


def _units(words: Words) -> list[np.ndarray]:
    return [(h % np.uint64(n)).astype(np.int64) for h, n in zip([*words.prefixes, words.hashes], SLOTS)]


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold each unit."""
    hasher = reused(WordHasher, NON_ALPHANUMERIC)
    counts = [np.zeros((2, n), np.int64) for n in SLOTS]
    for batch, texts in slices(batches):
        words = hasher(texts, STEMS)
        label = np.asarray(batch.column("label"), np.int64)
        for count, unit, n in zip(counts, _units(words), SLOTS):
            seen = np.unique(words.owner * n + unit)
            for side in (0, 1):
                count[side] += np.bincount(seen[label[seen // n] == side] % n, minlength=n)
    for kind, count in enumerate(counts):
        slot = np.flatnonzero(count.sum(axis=0))
        for i in range(0, len(slot), 50_000):
            part = slot[i:i + 50_000]
            yield pa.record_batch({"kind": pa.array(np.full(len(part), kind, np.int32)), "slot": pa.array(part),
                                   "clean": pa.array(count[0, part]), "toxic": pa.array(count[1, part])})


def segments(place: list[int], gain: list[float], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text in one pass.

    ``place`` are the positions of words with a ``gain`` above zero; every word
    between them costs ``drift``.  Returns ``(first, end, score)``, the
    segments that cannot be extended or shortened without losing score.
    """
    found: list[list] = []  # first word, end, total before the segment, total with it
    total, last = 0.0, 0
    for at, value in zip(place, gain):
        before = total - drift * (at - last)
        total, last = before + value, at + 1
        now = [at, at + 1, before, total]
        while True:
            i = len(found) - 1
            while i >= 0 and found[i][2] >= now[2]:
                i -= 1
            if i < 0 or found[i][3] >= now[3]:
                found.append(now)
                break
            now = [found[i][0], now[1], found[i][2], now[3]]
            del found[i:]
    return [(a, b, high - low) for a, b, low, high in found]


class Passages(NamedTuple):
    """Scoring segments of several texts, flat and in order; text ``i`` owns ``counts[i]`` of them."""

    counts: np.ndarray
    first: np.ndarray
    end: np.ndarray
    #: Every occurrence of a word counts.
    score: np.ndarray
    #: A word counts once a text, in the best segment that holds it.
    once: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The text number of each segment."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class ToxicityModel:
    """Word log-odds and the calibration of passage scores, learned from labelled texts."""

    def __init__(self, counts: list[np.ndarray], texts: np.ndarray):
        self.counts = [c.astype(np.float32) for c in counts]
        self.share = float((texts[1] + 0.5) / (texts.sum() + 1))
        self.scale, self.shift = 1.0, 0.0
        self.weights = np.zeros(4)
        self.weights[-1] = np.log(self.share / (1 - self.share))

    def gains(self, words: Words, label: np.ndarray | None = None) -> np.ndarray:
        """Log-odds of each word less the drift.

        The Dirichlet prior of a word is what its stem says, that of a stem
        what its shorter stem says.  With ``label``, each text's own
        contribution to the counts is taken out first.
        """
        chance = np.full(len(words.hashes), self.share, np.float32)
        own = None if label is None else label[words.owner]
        for count, unit in zip(self.counts, _units(words)):
            clean, toxic = count[0][unit], count[1][unit]
            if own is not None:
                clean, toxic = clean - (own == 0), toxic - (own == 1)
            chance = (toxic + PRIOR * chance) / (toxic + clean + PRIOR)
        base = np.log(self.share / (1 - self.share))
        gain = np.full(len(chance), -DRIFT)
        telling = np.flatnonzero(chance > self.share)
        p = np.minimum(chance[telling].astype(float), 1 - 1e-6)
        gain[telling] += np.log(p / (1 - p)) - base
        return gain

    def passages(self, words: Words, label: np.ndarray | None = None) -> Passages:
        """Scoring segments of each text, by word."""
        gain = self.gains(words, label)
        place = np.flatnonzero(gain > 0)
        cut = np.searchsorted(place, words.first)
        found = [segments((place[a:b] - base).tolist(), gain[place[a:b]].tolist())
                 for a, b, base in zip(cut[:-1], cut[1:], words.first[:-1])]
        counts = np.array([len(own) for own in found], np.int64)
        first, end, score = np.array([s for own in found for s in own], float).reshape(-1, 3).T
        base = np.repeat(words.first[:-1], counts)
        first, end = first.astype(np.int64) + base, end.astype(np.int64) + base
        segment = np.searchsorted(first, place, "right") - 1
        word = mix(words.hashes[place] + words.owner[place].astype(np.uint64))
        order = np.lexsort((segment, -score[segment], word))
        again = order[1:][word[order[1:]] == word[order[:-1]]]
        return Passages(counts, first, end, score,
                        score - np.bincount(segment[again], gain[place[again]], len(score)))

    def excess(self, score: np.ndarray, n: np.ndarray) -> np.ndarray:
        """How far segments exceed what clean texts of ``n`` words would hardly show."""
        return self.scale * score - self.shift - np.log(np.maximum(n, 1))

    def features(self, scores: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What the segments of each text say together; a text that repeats a word is not more toxic."""
        rows = np.zeros((len(counts), 4))
        excess = np.maximum(self.excess(scores, counts[owner]), 0)
        np.maximum.at(rows[:, 0], owner, excess)
        rows[:, 1] = np.sqrt(np.bincount(owner, excess, len(counts)))
        np.maximum.at(rows[:, 2], owner, scores)
        rows[:, 3] = 1.0
        return rows

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _segment_scores(model: ToxicityModel):
    """Scores of all segments of the labelled texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = reused(WordHasher, NON_ALPHANUMERIC)
        for batch, texts in slices(batches):
            words = hasher(texts, STEMS)
            found = model.passages(words, np.asarray(batch.column("label"), np.int64))
            best = np.zeros(len(texts))
            np.maximum.at(best, found.owner, found.once)
            ends = np.concatenate(([0], np.cumsum(found.counts)))
            yield pa.record_batch({"label": batch.column("label"), "n": pa.array(words.counts), "best": pa.array(best),
                                   "scores": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.once))})

    return run


def _features(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, n = batch.column("scores"), np.asarray(batch.column("n"))
            owner = np.repeat(np.arange(len(n)), np.asarray(scores.value_lengths()))
            rows = model.features(np.asarray(scores.flatten()), owner, n)
            yield pa.record_batch({"label": batch.column("label"), **{f"f{i}": pa.array(f) for i, f in enumerate(rows.T)}})

    return run


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents; ids of the held-out fifth are left out.

    Best segments of clean texts follow an extreme-value law whose scale and
    shift set the level of significance; a logistic curve over what exceeds it
    gives the score.  Both take a word once a text: the law does not hold for
    texts that stutter, and a few of them would hide most passages.  Without texts of both labels every text gets the same
    score.
    """
    sample = saved(training_documents(docs, labels, "toxic", rows))
    texts = np.zeros(2)
    for row in sample.groupBy("label").count().collect():
        texts[row["label"]] = row["count"]
    # Every task sends a table of all its words, so few tasks share the counting.
    table = (sample.coalesce(8).mapInArrow(_count_documents, "kind int, slot long, clean long, toxic long")
             .groupBy("kind", "slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    kind, slot = np.asarray(table["kind"]), np.asarray(table["slot"])
    counts = [np.zeros((2, n), np.int64) for n in SLOTS]
    for k, count in enumerate(counts):
        count[0, slot[kind == k]] = np.asarray(table["clean"])[kind == k]
        count[1, slot[kind == k]] = np.asarray(table["toxic"])[kind == k]
    model = ToxicityModel(counts, texts)
    if not texts.all():
        return model
    # Segments stay with the tasks; only a few numbers of each text are collected.
    scored = saved(sample.mapInArrow(_segment_scores(model), "label int, n long, best double, scores array<double>"))
    seen = scored.select("label", "n", "best").toArrow()
    label, n, best = (np.asarray(seen[name]) for name in ("label", "n", "best"))
    clean = best[(label == 0) & (n > 0)]
    # Gumbel law by moments, with the mean growing with the logarithm of the length.
    model.scale = np.pi / np.sqrt(6) / max(clean.std(), 0.25) if len(clean) else 1.0
    excess = model.scale * best - np.log(np.maximum(n, 1))
    model.shift = float(np.quantile(excess[(label == 0) & (n > 0)], 0.99)) if len(clean) else 0.0
    rows = scored.mapInArrow(_features(model), "label int, f0 double, f1 double, f2 double, f3 double").toArrow()
    model.weights = logistic(np.column_stack([np.asarray(rows[f"f{i}"]) for i in range(4)]), np.asarray(rows["label"]))
    return model


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = reused(WordHasher, NON_ALPHANUMERIC)
        for batch, texts in slices(batches):
            words = hasher(texts, STEMS)
            found = model.passages(words)
            owner, n = found.owner, words.counts
            kept = np.flatnonzero(model.excess(found.score, n[owner]) > 0)
            zero = words.text_starts[owner[kept]]
            ends = np.cumsum(np.bincount(owner[kept], minlength=len(texts)))
            spans = pa.StructArray.from_arrays(
                [pa.array(words.starts[found.first[kept]] - zero), pa.array(words.ends[found.end[kept] - 1] - zero),
                 pa.array(found.score[kept])], ["start", "end", "score"])
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["toxicity"] = pa.array(model.probabilities(model.features(found.once, owner, n)))
            columns["passages"] = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), spans)
            yield pa.record_batch(columns)

    return run


def toxic_passages(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``passages`` to every document; columns of these names are replaced.

    ``passages`` are the significant toxic stretches by UTF-8 byte.  Texts
    that are null, empty or without words have none and get the lowest score.
    """
    source = docs.drop("toxicity", "passages")
    added = source.sparkSession.createDataFrame([], f"toxicity double, passages {SPANS}").schema
    return source.mapInArrow(_score(train(docs, labels, rows)), StructType([*source.schema, *added]))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels table."""
    scored = toxic_passages(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "passages")
