"""Find benchmark passages in documents with a full-text index per block of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.fm_index import FMIndex
from chainlake.llm.tables import read, saved
from chainlake.llm.words import NON_ALPHANUMERIC, WordHasher, reused, slices

#: Benchmark text searched in one pass over the documents.
ITEM_BLOCK_BYTES = 32 << 20
#: Document text under one index.
SHARD_BYTES = 2 << 20

SPANS = "array<struct<first_word:long,end_word:long,first_byte:long,end_byte:long>>"


class Phrases:
    """The distinct windows of a block of benchmark items and the items each belongs to."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        words = WordHasher(NON_ALPHANUMERIC)([text for _, text in items])
        self.vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        owners: dict[tuple, set[int]] = {}
        for i in range(len(items)):
            own = (symbols[words.first[i]:words.first[i + 1]] + 2).tolist()
            for k in range(max(len(own) - window, 0) + 1 if own else 0):
                owners.setdefault(tuple(own[k:k + window]), set()).add(i)
        self.names = [name for name, _ in items]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.symbols = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.symbols, owners):
            row[:len(phrase)] = phrase
        self.first_item = np.concatenate(([0], np.cumsum([len(o) for o in owners.values()]))).astype(np.int64)
        self.items = np.array([i for o in owners.values() for i in sorted(o)], np.int64)

    def occurrences(self, words) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, word position)`` of every occurrence in the texts of ``words``.

        A phrase can only lie in a run of words that all occur in the
        benchmark, so the index is built over the runs that are long enough.
        """
        none = np.zeros(0, np.int64)
        if not len(words.hashes) or not len(self.lengths):
            return none, none
        place = np.searchsorted(self.vocabulary, words.hashes)
        place[place == len(self.vocabulary)] = 0
        known = self.vocabulary[place] == words.hashes
        breaks = ~known
        breaks[1:] |= ~known[:-1]
        breaks[words.first[:-1][words.counts > 0]] = True
        run = np.cumsum(breaks)
        long_runs = np.bincount(run[known], minlength=run[-1] + 1) >= self.lengths.min()
        kept = np.flatnonzero(known & long_runs[run])
        if not len(kept):
            return none, none
        # Runs are set apart by symbol 1; symbol 0 ends the text.
        gap = np.concatenate(([0], np.cumsum(run[kept][1:] != run[kept][:-1])))
        text = np.ones(len(kept) + gap[-1] + 1, np.int64)
        text[-1] = 0
        origin = np.full(len(text), -1, np.int64)
        where = np.arange(len(kept)) + gap
        text[where], origin[where] = place[kept] + 2, kept
        index = FMIndex(text, len(self.vocabulary) + 2)
        start, end = index.ranges(self.symbols, self.lengths)
        count = end - start
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start, count)
        return phrase, origin[index.locate(rows)]


def _search(phrases: Phrases):

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = reused(WordHasher, NON_ALPHANUMERIC)
        for batch, texts in slices(batches, limit=SHARD_BYTES):
            words = hasher(texts)
            phrase, at = phrases.occurrences(words)
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + phrases.lengths[phrase], -1)
            hit = np.cumsum(cover)[:-1] > 0
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                for span in spans:
                    hit[words.first[i] + span["first_word"]:words.first[i] + span["end_word"]] = True
            owner = np.searchsorted(words.first, at, "right") - 1
            size = phrases.first_item[phrase + 1] - phrases.first_item[phrase]
            entry = (np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                     + np.repeat(phrases.first_item[phrase], size))
            pairs = np.unique(np.repeat(owner, size) * len(phrases.names) + phrases.items[entry])
            found = [set(f) for f in batch.column("items").to_pylist()]
            for pair in pairs.tolist():
                name = phrases.names[pair % len(phrases.names)]
                if name is not None:
                    found[pair // len(phrases.names)].add(name)
            edge = np.zeros(len(hit), bool)
            edge[words.first[:-1][words.counts > 0]] = True
            begins = np.flatnonzero(hit & (edge | ~np.concatenate(([False], hit[:-1]))))
            ends = np.flatnonzero(hit & np.concatenate((edge[1:] | ~hit[1:], [True]))) + 1 if len(hit) else begins
            text = np.searchsorted(words.first, begins, "right") - 1
            spans: list[list[dict]] = [[] for _ in texts]
            for i, a, b in zip(text.tolist(), begins.tolist(), ends.tolist()):
                base, zero = int(words.first[i]), int(words.text_starts[i])
                spans[i].append({"first_word": a - base, "end_word": b - base,
                                 "first_byte": int(words.starts[a]) - zero, "end_byte": int(words.ends[b - 1]) - zero})
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {"n_words": pa.array(words.counts), "items": pa.array(map(sorted, found), pa.list_(pa.string())),
                        "spans": pa.array(spans, batch.schema.field("spans").type)}
            yield pa.record_batch(columns)

    return run


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    """Benchmark items in blocks of bounded size."""
    block: list[tuple[str | None, bytes]] = []
    size = 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null")
    for name, text in rows.toLocalIterator():
        block.append((name, bytes(text)))
        size += len(text)
        if size >= ITEM_BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Add ``n_words, items, spans`` to every document; columns of these names are replaced.

    ``spans`` are the merged stretches of words that lie inside an occurrence
    of a ``window``-word passage of a benchmark item, by word and by UTF-8
    byte, ready for removal; ``items`` are the ids of the items found.  An
    item of fewer words is searched whole.  Items without text or words
    are skipped, those without an id give spans only; ids given twice count
    once.  A null or empty document has no words.  Items are searched in blocks of ``ITEM_BLOCK_BYTES``.
    """
    marked = docs.drop("n_words", "items", "spans").select(
        "*", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<string>").alias("items"),
        F.array().cast(SPANS).alias("spans"))
    passes = 0
    for block in _item_blocks(items):
        if passes:
            # The pass before is computed and its phrases let go: the driver holds one block at a time.
            marked = saved(marked)
        marked = marked.mapInArrow(_search(Phrases(block, window)), marked.schema)
        passes += 1
    return marked if passes else marked.mapInArrow(_search(Phrases([], window)), marked.schema)


def judged(overlap: DataFrame, percent: int = 5) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: hit words make ``percent`` % of the text or more."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return (overlap.withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = judged(benchmark_overlap(
        read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated", "spans")
