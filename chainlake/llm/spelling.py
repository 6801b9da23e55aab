"""Group spelling variants of words by pivotal bigrams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.tables import read, saved
from chainlake.llm.words import slices

#: Letters of words; ASCII capitals are made small before.
LETTERS = "a-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 5, 3
#: How much more frequent a word's form must be.
LEAD = 2
#: Distinct words that a task counts before it hands them on.
COUNTED = 200_000
#: Bigrams in a prefix: one edit touches two of them, so one of any three is left.
PREFIX = 3

_WORD = re.compile(f"[{LETTERS}]+")
_ALPHABET = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]

Rewrite = Callable[[int | None, str], str]


def _count_words(rewrite: Rewrite | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.record_batch({"word": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})
            total.clear()
            return batch

        for batch, texts in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                own = Counter(_WORD.findall((text or b"").lower().decode()))
                for word, n in own.items():
                    total[rewrite(doc_id, word) if rewrite else word] += n
                if len(total) > COUNTED:
                    yield counted()
        yield counted()

    return run


def vocabulary(docs: DataFrame, rewrite: Rewrite | None = None) -> DataFrame:
    """``word, n``: the words of all texts with at least ``MIN_LENGTH`` letters and ``MIN_COUNT`` occurrences.

    ``rewrite(doc_id, word)`` may change a word before it is counted.  A null
    or empty text has no words; rows that repeat a doc_id all count.
    """
    counts = docs.select("doc_id", "text").mapInArrow(_count_words(rewrite), "word string, n long")
    return (counts.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= MIN_COUNT))


def _grams(word: str) -> np.ndarray:
    """The word's bigrams as numbers, by position."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64)
    place = np.where(letters < 0xC0, letters - ord("a"), letters - 0xC0 + 26)
    return place[:-1] * len(_ALPHABET) + place[1:]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(_ALPHABET) ** 2, np.int64)
    for batch in batches:
        for word in batch.column("word").to_pylist():
            np.add.at(counts, _grams(word), 1)
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"gram": pa.array(seen), "n": pa.array(counts[seen])})


def pivots(place: np.ndarray, cost: np.ndarray) -> tuple[int, int]:
    """Of bigrams at ascending places, the two that share no letter and cost least.

    One pass keeps the cheapest bigram that ended before the present one.
    """
    best = (np.inf, 0, 0)
    free, waiting = None, 0
    for i in range(len(place)):
        while waiting < i and place[waiting] <= place[i] - 2:
            if free is None or cost[waiting] < cost[free]:
                free = waiting
            waiting += 1
        if free is not None:
            best = min(best, (cost[free] + cost[i], free, i))
    return best[1], best[2]


def _index(counts: np.ndarray):
    """Prefix and pivots of each word; bigrams are ordered from rare to frequent."""
    rarity = np.empty(len(counts), np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, prefix, pivot = [], [], []
            for word in batch.column("word").to_pylist():
                gram = _grams(word)
                rank = rarity[gram]
                # Equal bigrams stay together, so the prefix is the same whichever of them moved.
                limit = np.partition(rank, PREFIX - 1)[PREFIX - 1]
                place = np.flatnonzero(rank <= limit)
                last.append(limit)
                own = [{"gram": int(gram[p]), "place": int(p)} for p in place]
                prefix.append(own)
                pivot.append([own[i] for i in pivots(place, counts[gram[place]])])
            kind = pa.list_(pa.struct([("gram", pa.int32()), ("place", pa.int32())]))
            yield pa.record_batch({"word": batch.column("word"), "n": batch.column("n"), "last": pa.array(last, pa.int64()),
                                   "prefix": pa.array(prefix, kind), "pivots": pa.array(pivot, kind)})

    return run


def near_words(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: every pair of words that differ by one inserted, deleted or replaced letter, once.

    A word's prefix is its ``PREFIX`` rarest bigrams, and two of them that
    share no letter are its pivots.  One edit spares a pivot of the word whose
    prefix ends earlier, and that bigram lies in the other word's prefix, at
    most one place off.  So pivots meet prefixes of fitting place and length,
    and what meets is compared in full.  Words have three bigrams at least.
    """
    counts = np.zeros(len(_ALPHABET) ** 2, np.int64)
    # One number for each pair of letters, whatever the number of words.
    for row in words.mapInArrow(_gram_counts, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    entry = "array<struct<gram:int,place:int>>"
    indexed = saved(words.mapInArrow(_index(counts), f"word string, n long, last long, prefix {entry}, pivots {entry}"))
    length = F.char_length("word")
    # Letters present, one bit each: an edit changes two of them at most.
    held = F.aggregate(F.split("word", ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseOR(
        F.when(c == "", F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64))))
    indexed = indexed.withColumns({"length": length, "held": held})
    shifts = F.array(*(F.struct(F.lit(a).alias("longer"), F.lit(b).alias("later"))
                       for a, b in ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))))
    probes = (indexed.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("last").alias("last_a"),
                             F.col("held").alias("held_a"), "length", F.explode("pivots").alias("g"))
              .select("*", F.inline(shifts))
              .select("a", "n_a", "last_a", "held_a", "g.gram", (F.col("g.place") + F.col("later")).alias("place"),
                      (F.col("length") + F.col("longer")).alias("length")))
    index = indexed.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("last").alias("last_b"),
                           F.col("held").alias("held_b"), "length", F.inline("prefix"))
    met = probes.join(index, ["gram", "place", "length"]).where(
        (F.col("last_a") <= F.col("last_b")) & (F.col("a") != F.col("b"))
        & (F.bit_count(F.col("held_a").bitwiseXOR(F.col("held_b"))) <= 2)
        & (F.levenshtein("a", "b", 1) == 1))
    first = F.col("a") < F.col("b")
    return met.select(*(F.when(first, F.col(x)).otherwise(F.col(y)).alias(x)
                        for x, y in (("a", "b"), ("n_a", "n_b"), ("b", "a"), ("n_b", "n_a")))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms lead; each pass doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(reached.join(onward, "root", "left"))
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return reached


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word, n, form, form_n, root, n_near`` for every row of ``words(word, n)``.

    Words are near if they differ by one edit.  A word's form is the most
    frequent near word, the first in code-point order of several, if it
    occurs ``LEAD`` times as often; the root is the last form on the way.
    """
    words = saved(words)
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("n_b").alias("n_a"),
                                          F.col("a").alias("b"), F.col("n_a").alias("n_b")))
    best = F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("form")))
    near = saved(both.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"),
                                                            F.first("n_a").alias("n"))
                 .withColumn("leads", -F.col("best.n") >= LEAD * F.col("n"))
                 .select("word", "n_near", F.when(F.col("leads"), F.col("best.form")).alias("form"),
                         F.when(F.col("leads"), -F.col("best.n")).alias("form_n")))
    roots = _roots(near.where("form is not null"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"),
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")))


def drop_letter(doc_id: int | None, word: str) -> str:
    """Leave a letter out of about one word in 97, always the same for a document and word."""
    h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    if h % 97:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1:]


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which are misspelt first."""
    return spelling_variants(vocabulary(read(spark, root, "documents"), drop_letter))
