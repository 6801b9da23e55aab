"""Near-duplicate documents by SuperMinHash signatures.

Documents are sets of word shingles.  Signatures bring similar sets together,
full sets confirm the links, and the confirmed links form groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.components import connected_components
from chainlake.llm.tables import read, saved
from chainlake.llm.words import BLANKS, WordHasher, Words, mix, reused, slices

#: Chance that two documents exactly at the threshold share no bucket.
MISS_RATE = 1 / 90_000
#: Signature slots in a band at most.
BAND_ROWS = 8
#: Text signed at a time; short texts keep a slot order for each of their shingles.
SIGNED_BYTES = 1 << 19
#: Shingles that one task links; larger families are cut.
FAMILY_SHINGLES = 2_000_000
#: Family members up to which their ids are sent to the texts instead of the texts to them.
BROADCAST_ROWS = 1_000_000

_FRACTION_BITS = np.uint64(48)
_FRACTION = np.uint64((1 << 48) - 1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, flat, with the offsets of the texts.

    A text of fewer than ``size`` words has one shingle, its whole sequence.
    """
    counts = words.counts
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate((np.zeros(1, np.int64), np.cumsum(made)))
    start = np.arange(first[-1]) - np.repeat(first[:-1], made) + np.repeat(words.first[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    shingles = length.astype(np.uint64)
    for k in range(size):
        inside = k < length
        word = words.hashes[np.where(inside, start + k, 0)] if len(words.hashes) else shingles
        shingles = np.where(inside, mix(shingles * np.uint64(0x9E3779B97F4A7C15) + word), shingles)
    for a, b in zip(first[:-1], first[1:]):
        shingles[a:b].sort()
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[first[:-1][made > 0]] = True
    kept = np.concatenate((np.zeros(1, np.int64), np.cumsum(fresh)))
    return shingles[fresh], kept[first]


def super_minhash(elements: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` integers per set.

    Every element visits the slots in its own random order; its visit number
    is the whole part of the value it offers to a slot and a random draw the
    fraction.  A set is finished once each slot holds a value that no later
    visit can beat, which for long texts is after one or two visits.
    """
    sets = len(first) - 1
    best = np.full(sets * slots, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(first))
    order = None
    swaps: list[np.ndarray] = []
    for visit in range(slots):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((visit + 1) * 0xD1B54A32D192ED03 % (1 << 64)))
        place = visit + ((draw >> _FRACTION_BITS) * np.uint64(slots - visit) >> np.uint64(16)).astype(np.int64)
        if order is None:
            # The shuffled order so far, read back from the few swaps made.
            slot = place.copy()
            for i in range(visit - 1, -1, -1):
                slot = np.where(slot == swaps[i], i, slot)
            swaps.append(place)
        else:
            row = np.arange(len(elements))
            slot = order[row, place].astype(np.int64)
            order[row, place] = order[:, visit]
        np.minimum.at(best, owner * slots + slot, (np.uint64(visit) << _FRACTION_BITS) | (draw & _FRACTION))
        open_sets = best.reshape(sets, slots).max(axis=1) >= np.uint64(visit + 1) << _FRACTION_BITS
        going = open_sets[owner]
        elements, owner = elements[going], owner[going]
        swaps = [s[going] for s in swaps]
        if order is not None:
            order = order[going]
        elif visit == 11:
            order = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
            row = np.arange(len(elements))
            for i, s in enumerate(swaps):
                order[row, s], order[row, i] = order[row, i], order[row, s]
            swaps = []
    return best.reshape(sets, slots)


def _set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit identity of each set."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0xA5A5A5A5)))))
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def band_shape(percent: int) -> tuple[int, int]:
    """Bands, and slots in each, that keep the ``MISS_RATE`` for sets sharing ``percent`` %.

    More slots bring fewer unlike sets together but ask for more bands; a band
    of several slots is shared by a fifth of the pairs at the threshold or more.
    """
    share = percent / 100
    rows = max([1, *(r for r in range(2, BAND_ROWS + 1) if share ** r >= 0.2)])
    return (math.ceil(math.log(MISS_RATE) / math.log1p(-share ** rows)) if share < 1 else 1), rows


def _signatures(shingle: int, percent: int):
    bands, rows = band_shape(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = reused(WordHasher, BLANKS)
        for batch, texts in slices(batches, limit=SIGNED_BYTES):
            sets, first = shingle_sets(hasher(texts), shingle)
            sizes = np.diff(first)
            signature = super_minhash(sets, first, bands * rows).reshape(len(texts), bands, rows)
            keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(texts), bands)).copy()
            for k in range(rows):
                keys = mix(keys + signature[:, :, k])
            offsets = np.concatenate((np.zeros(1, np.int64), np.cumsum(np.where(sizes > 0, bands, 0))))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes),
                "set_id": pa.array(_set_ids(sets, first).view(np.int64)),
                "bands": pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(keys[sizes > 0].ravel().view(np.int64)))})

    return run


def _full_sets(shingle: int):

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = reused(WordHasher, BLANKS)
        for batch, texts in slices(batches):
            sets, first = shingle_sets(hasher(texts), shingle)
            yield pa.record_batch({
                "set_id": pa.array(_set_ids(sets, first).view(np.int64)),
                **{name: batch.column(name) for name in ("own", "family", "blocks")},
                "shingles": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(sets.view(np.int64)))})

    return run


def linked_sets(elements: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """The component of each set, where sets that share ``percent`` % of their union are linked.

    Two such sets share one of their rarest elements, so candidates come from
    short lists.  A set is compared once with all its candidates; sets of the
    largest component need no comparison of their own, since every link that
    could join it to another component has its other end outside.
    """
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, value, count = np.unique(elements, return_inverse=True, return_counts=True)
    rarity = np.empty(len(count), np.int64)
    rarity[np.argsort(count, kind="stable")] = np.arange(len(count))
    ranks = rarity[value]
    order = np.lexsort((ranks, owner))
    ranks = ranks[order]
    telling = sizes - (sizes * percent + 99) // 100 + 1
    early = np.flatnonzero(np.arange(len(ranks)) - np.repeat(first[:-1], sizes) < np.repeat(telling, sizes))
    early = early[np.argsort(ranks[early], kind="stable")]
    holders, held = owner[early], ranks[early]
    component = np.arange(len(sizes))
    compared = np.zeros(len(sizes), bool)
    marked = np.zeros(len(count), bool)
    while True:
        waiting = np.flatnonzero(~compared & (component != np.bincount(component).argmax()))
        if not len(waiting):
            return component
        one = waiting[0]
        compared[one] = True
        own = ranks[first[one]:first[one + 1]]
        start = np.searchsorted(held, own[:telling[one]], "left")
        end = np.searchsorted(held, own[:telling[one]], "right")
        others = np.unique(np.concatenate([holders[i:j] for i, j in zip(start, end)]))
        others = others[(component[others] != component[one])
                        & (np.minimum(sizes[others], sizes[one]) * 100 >= np.maximum(sizes[others], sizes[one]) * percent)]
        if not len(others):
            continue
        marked[own] = True
        common = np.array([np.count_nonzero(marked[ranks[first[i]:first[i + 1]]]) for i in others])
        marked[own] = False
        linked = others[common * 100 >= (sizes[others] + sizes[one] - common) * percent]
        if len(linked):
            joined = np.unique(np.append(component[linked], component[one]))
            component[np.isin(component, joined)] = joined[0]


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.select(["set_id", "shingles"])
        lists = table["shingles"].combine_chunks()
        first = np.concatenate((np.zeros(1, np.int64), np.cumsum(lists.value_lengths().to_numpy())))
        component = linked_sets(lists.flatten().to_numpy(), first, percent)
        ids = table["set_id"].to_numpy()
        return pa.table({"a": ids[component], "b": ids})

    return run


def _families(bands: DataFrame) -> DataFrame:
    """``set_id, family``: sets that buckets tie together, directly or through others."""
    pivots = (bands.groupBy("band").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last"))
              .where("a <> last").select("band", "a"))
    ties = bands.join(pivots, "band").select("a", F.col("set_id").alias("b")).where("a <> b")
    return connected_components(ties).select(F.col("node").alias("set_id"), F.col("component").alias("family"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their sets of ``shingle``-word shingles
    share ``percent`` % of their union or more; a component is everything
    reachable over links and is named by its smallest doc_id.

    Documents with equal sets collapse to one node.  Signature bands put nodes
    into buckets, and overlapping buckets make a family.  A family's full sets
    come together once and are linked there.  A family of more than
    ``FAMILY_SHINGLES`` is cut into blocks and every pair of blocks is a task
    of its own, so that no task grows with it and no link is lost.  A pair
    exactly at ``percent`` shares no bucket with a chance of ``MISS_RATE`` at most.

    A null, empty or blank text has no shingles and is linked with nothing.
    Rows that repeat a doc_id are judged by their own texts; a row without a
    doc_id is linked only with rows of an equal set.
    """
    source = docs.select("doc_id", "text")
    marked = saved(source.mapInArrow(
        _signatures(shingle, percent), "doc_id long, n_shingles long, set_id long, bands array<long>"))
    filled = marked.where("n_shingles > 0")
    nodes = saved(filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n")))
    families = _families(filled.join(nodes, ["set_id", "doc_id"], "left_semi")
                         .select("set_id", F.explode("bands").alias("band")))

    members = nodes.where("doc_id is not null").join(families, "set_id")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n") / FAMILY_SHINGLES).cast("int").alias("blocks"))
    members = saved(members.join(blocks, "family").select("doc_id", F.col("set_id").alias("own"), "family", "blocks"))
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    block = F.pmod(F.xxhash64("own"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    links = saved(
        source.join(members, "doc_id")
        .mapInArrow(_full_sets(shingle), "set_id long, own long, family long, blocks int, shingles array<long>")
        .where("set_id = own").withColumn("block", block).withColumn("other", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .groupBy("family", "low", "high").applyInArrow(_links(percent), "a long, b long")
        .where("a <> b"))

    grouped = connected_components(links).withColumnRenamed("node", "set_id")
    named = nodes.join(grouped, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(smallest, "component").select("set_id", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (marked.drop("bands").join(labels, "set_id", "left").withColumn("component_id", own)
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the documents table whose three-word shingles agree to 85 % or more."""
    return near_duplicate_groups(read(spark, root, "documents"), shingle=3, percent=85)
