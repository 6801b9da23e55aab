"""Pack documents into training sequences with a grouping genetic algorithm."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.encoding import tokenizer_file, WordEncoder
from chainlake.llm.tables import read, saved
from chainlake.llm.words import reused, slices

#: Pieces that one island packs.
ISLAND_PIECES = 16_000
#: Islands that evolve the same pieces, and rounds after which they exchange their best packing.
ISLANDS, ROUNDS = 2, 2
POPULATION, GENERATIONS = 3, 6
#: Share of the capacity from which a bin counts as well filled.
WELL_FILLED = 0.995


class Packing:
    """Bins of item numbers, with the free room of each."""

    __slots__ = ("bins", "free")

    def __init__(self, bins: list[list[int]], free: list[int]):
        self.bins, self.free = bins, free

    def insert(self, items: list[int], sizes: list[int], capacity: int) -> None:
        """Put each item, largest first, where it leaves the least room."""
        # Bins by free room, with one bit for each room that some bin has.
        by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        rooms = 0
        for i, room in enumerate(self.free):
            if room:
                by_room[room].append(i)
                rooms |= 1 << room
        for item in sorted(items, key=sizes.__getitem__, reverse=True):
            size = sizes[item]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                at = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                self.bins[at].append(item)
            else:
                at, room = len(self.bins), capacity
                self.bins.append([item])
                self.free.append(capacity)
            room -= size
            self.free[at] = room
            if room:
                by_room[room].append(at)
                rooms |= 1 << room

    def cost(self) -> tuple[int, int]:
        """Fewer bins are better; among equals, room gathered in few bins."""
        return len(self.bins), -sum(room * room for room in self.free)


def cross(first: Packing, second: Packing, sizes: list[int], capacity: int, draw: np.random.Generator) -> Packing:
    """Inject well-filled bins of ``second`` into ``first``.

    Bins of ``first`` that share an item with an injected bin are dissolved,
    as are some poorly filled ones, and their other items are fitted anew.
    """
    limit = capacity * (1 - WELL_FILLED)
    good = [i for i, room in enumerate(second.free) if room <= limit]
    taken = [i for i, keep in zip(good, draw.random(len(good)) < 0.3) if keep]
    placed = bytearray(len(sizes))
    for i in taken:
        for item in second.bins[i]:
            placed[item] = 1
    bins, free = [list(second.bins[i]) for i in taken], [second.free[i] for i in taken]
    displaced: list[int] = []
    chance = draw.random(len(first.bins)).tolist()
    for own, room, x in zip(first.bins, first.free, chance):
        if (room > limit and x < 0.7) or any(placed[item] for item in own):
            displaced.extend(item for item in own if not placed[item])
        else:
            bins.append(list(own))
            free.append(room)
    child = Packing(bins, free)
    child.insert(displaced, sizes, capacity)
    return child


def evolve(sizes: list[int], capacity: int, seed: int, elites: list[Packing] = ()) -> Packing:
    """The best packing after some generations, starting from ``elites`` and best-fit packings."""
    draw = np.random.default_rng(seed)
    least = math.ceil(sum(sizes) / capacity)
    population = sorted(elites, key=Packing.cost)
    if population and len(population[0].bins) <= least:
        return population[0]
    while len(population) < POPULATION:
        start = Packing([], [])
        if population:
            # Some items go first in random order, which gives the population its variety.
            early = draw.permutation(len(sizes))[:len(sizes) // 4].tolist()
            for part in np.array_split(early, 4):
                start.insert(part.tolist(), sizes, capacity)
            rest = set(range(len(sizes))).difference(early)
            start.insert(sorted(rest), sizes, capacity)
        else:
            start.insert(list(range(len(sizes))), sizes, capacity)
        population.append(start)
        if len(start.bins) <= least:
            return start
    population.sort(key=Packing.cost)
    for _ in range(GENERATIONS):
        if len(population[0].bins) <= least:
            break
        a, b = draw.choice(len(population), 2, replace=False)
        population[-1:] = [cross(population[min(a, b)], population[max(a, b)], sizes, capacity, draw), population[-1]]
        population = sorted(population, key=Packing.cost)[:POPULATION]
    return population[0]


def _pieces(file: bytes, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = reused(WordEncoder, file)
        end = bytes(4)
        for batch, texts in slices(batches):
            row, piece, start, length, crc = [], [], [], [], []
            for i, coded in enumerate(encode(texts)):
                ids = memoryview(coded + end)
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    row.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64())})

    return run


def _island(capacity: int):
    """Evolve one island from the packings it was sent; each comes as the bin of every item."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        part, island = (k.as_py() for k in key)
        table = table.sort_by([("sender", "ascending"), ("number", "ascending")])
        sender = table["sender"].to_numpy()
        count = int((sender == sender[0]).sum())
        own = table.slice(0, count)
        sizes = own["length"].to_pylist()
        elites = []
        for at in range(0, len(sender), count):
            bins: dict[int, list[int]] = {}
            for item, b in enumerate(table["bin"].slice(at, count).to_pylist()):
                if b is not None:
                    bins.setdefault(b, []).append(item)
            if bins:
                elites.append(Packing(list(bins.values()), [capacity - sum(sizes[i] for i in b) for b in bins.values()]))
        best = evolve(sizes, capacity, hash((part, island, len(elites))) & 0xFFFFFFFF, elites)
        where, offset = np.zeros(count, np.int64), np.zeros(count, np.int64)
        for b, items in enumerate(best.bins):
            at = 0
            for item in items:
                where[item], offset[item] = b, at
                at += sizes[item]
        bins, room = best.cost()
        for name, values in (("bin", where), ("offset", offset), ("bins", np.full(count, bins)),
                             ("spread", np.full(count, room)), ("sender", np.full(count, island, np.int32))):
            own = own.set_column(own.schema.get_field_index(name), name, pa.array(values))
        return own

    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, file: bytes | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its ids and an end id 0, so a null or empty text is one
    token.  Only a document longer than a sequence is cut, into full pieces
    and a rest.  Returns for each piece ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``; repeated rows are packed like others.

    Full pieces are sequences of their own.  The others are dealt by hash to
    groups of about ``ISLAND_PIECES``; ``ISLANDS`` tasks evolve each group,
    pass their best packing to the next island and go on from both.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = saved(docs.select("doc_id", "text").mapInArrow(
        _pieces(file or tokenizer_file(), capacity), columns).withColumn("number", F.monotonically_increasing_id()))
    full = pieces.where(F.col("length") == capacity)
    parts = pieces.where(F.col("length") < capacity)
    groups = max(1, math.ceil(parts.count() / ISLAND_PIECES))
    none = F.lit(None).cast("long")
    state = (parts.withColumn("part", F.pmod(F.xxhash64("number"), F.lit(groups)).cast("int"))
             .withColumns({"bin": none, "offset": none, "bins": none, "spread": none, "sender": F.lit(0)})
             .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))))
    schema = (f"{columns}, number long, part int, bin long, offset long, bins long, spread long, "
              "sender int, island int")
    for turn in range(ROUNDS):
        if turn:
            state = state.withColumn("island", F.explode(F.array(
                F.col("sender"), F.pmod(F.col("sender") + 1, F.lit(ISLANDS)).cast("int"))))
        state = state.groupBy("part", "island").applyInArrow(_island(capacity), schema)
    state = saved(state)
    best = (state.groupBy("part").agg(F.min(F.struct("bins", "spread", "island")).alias("best"))
            .select("part", F.col("best.island").alias("island")))
    packed = state.join(best, ["part", "island"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.shiftleft(F.col("part").cast("long"), 32) + F.col("bin")).alias("sequence_id"), "offset")
    alone = full.select("doc_id", "piece", "start", "length", "ids_crc32",
                        (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    return pack_documents(read(spark, root, "documents"))
