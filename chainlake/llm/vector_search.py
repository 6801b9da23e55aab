"""Exact nearest vectors by inner product, dimension block by dimension block."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.llm.tables import read

#: Vectors and queries that one task holds.
CANDIDATES, QUERIES = 16_384, 2_048
#: Dimensions read between two rounds of pruning.
STEP = 16
#: Queries whose first partial sums are held at a time.
STRIP = 128


def top_in_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` best vectors of a block for each query, ties to the smaller id.

    ``vectors`` is laid out by dimension, those of most weight first.  After
    each ``STEP`` dimensions a vector's score can grow by no more than the
    product of both remaining norms; vectors that cannot reach the k-th best
    score known are dropped and the rest packed together.
    """
    size = queries.shape[1]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * size
    kind = np.float64 if largest < 1 << 52 else np.int64
    order = np.argsort(-(vectors.astype(float) ** 2).sum(axis=0), kind="stable")
    columns = np.ascontiguousarray(vectors[:, order].T.astype(kind))
    queries = queries[:, order].astype(kind)
    cuts = [*range(STEP, size, STEP), size]

    def rest(x: np.ndarray) -> np.ndarray:
        """Norms of what follows each cut, a little above the true value."""
        tail = np.cumsum((x.astype(float) ** 2)[::-1], axis=0)[::-1]
        return np.sqrt(np.vstack([*(tail[c] for c in cuts[:-1]), np.zeros(x.shape[1])])) * (1 + 1e-9)

    left, wanted = rest(columns), rest(queries.T)
    for strip in range(0, len(queries), STRIP):
        partial = queries[strip:strip + STRIP, :cuts[0]] @ columns[:cuts[0]]
        for row, score in enumerate(partial, strip):
            alive = np.flatnonzero(ids != own[row])
            score = score[alive]
            for i, cut in enumerate(cuts):
                if i:
                    score = score + queries[row, cuts[i - 1]:cut] @ columns[cuts[i - 1]:cut, alive]
                if len(alive) > k and cut < size:
                    # Whole scores of the leaders so far give the bar to reach.
                    lead = np.argpartition(-score, k - 1)[:k]
                    bar = (score[lead] + queries[row, cut:] @ columns[cut:, alive[lead]]).min()
                    kept = score + left[i, alive] * wanted[i, row] + 1e-6 * abs(float(bar)) >= bar
                    alive, score = alive[kept], score[kept]
            best = np.lexsort((ids[alive], -score))[:k]
            yield row, ids[alive[best]], score[best].astype(np.int64)


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if queries.num_rows and vectors.num_rows:
            def matrix(table: pa.Table) -> np.ndarray:
                flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                return flat.reshape(table.num_rows, -1)

            own = queries["vec_id"].to_numpy()
            for row, found, scores in top_in_block(
                    matrix(queries), own, matrix(vectors), vectors["vec_id"].to_numpy(), k):
                out[0].append(np.full(len(found), own[row]))
                out[1].append(found)
                out[2].append(scores)
        return pa.table({name: np.concatenate([np.zeros(0, np.int64), *part])
                         for name, part in zip(("query_id", "vec_id", "score"), out)})

    return run


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    Both inputs hold ``vec_id`` and an integer array ``vector``.  Vectors and
    queries are cut into blocks by a hash of the id, every pair of blocks is
    searched by one task, and only ``k`` rows per query and block go on.  A
    query meets vectors of its own length, never one of its own id.  Of
    repeated ids the smallest vector counts; null ids and null or empty
    vectors take no part.
    """
    def clean(df: DataFrame) -> DataFrame:
        return (df.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0))
                .groupBy("vec_id").agg(F.min("vector").alias("vector")))

    vectors, queries = clean(vectors), clean(queries)
    vector_blocks = max(1, math.ceil(vectors.count() / CANDIDATES))
    query_blocks = max(1, math.ceil(queries.count() / QUERIES))

    def blocks(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (df.withColumn("length", F.size("vector"))
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    keys = ["length", "query_block", "vector_block"]
    found = (blocks(queries, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys)
             .cogroup(blocks(vectors, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one, in steps of 1/256."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read(spark, root, "embeddings").where(F.col("embedding").isNotNull()).where(sound)
               .select("vec_id", whole.alias("vector")))
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
