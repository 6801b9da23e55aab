"""A Merkle manifest of a table and proofs for many of its rows at once.

Rows are the leaves of one tree per group, and the groups' roots are the
leaves of a tree above them.  A node is the SHA-256, in hex, of its one or two
children's hex digests put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.tables import numbered, read, saved

#: Levels that one task raises at a time, over blocks of 2 ** LEVELS neighbouring nodes.
LEVELS = 12
#: The tree above the groups' trees.
TOP = -1

NODES = "tree long, level int, place long, size long, node string"


def digest(*children: str) -> str:
    return sha256("".join(children).encode()).hexdigest()


def _raise(levels: int):
    """All nodes above a block of neighbours, up to ``levels`` levels or the root."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        nodes = table["node"].to_pylist()
        tree, level, first, size = (table[name][0].as_py() for name in ("tree", "level", "place", "size"))
        found = []
        for _ in range(levels):
            if size == 1:
                break
            nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
            level, first, size = level + 1, first // 2, (size + 1) // 2
            found += [(tree, level, first + i, size, node) for i, node in enumerate(nodes)]
        columns = zip(*found) if found else [[]] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["tree", "level", "place", "size", "node"])

    return run


def _grown(leaves: DataFrame, levels: int) -> DataFrame:
    """Leaves and every node above them; each pass raises all trees by ``levels`` levels."""
    layer = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "node")
    nodes, top = layer, 0
    while not (layer := layer.where((F.col("level") == top) & (F.col("size") > 1))).isEmpty():
        layer = saved(layer.groupBy("tree", F.shiftright("place", levels).alias("block")).applyInArrow(_raise(levels), NODES))
        nodes, top = nodes.unionByName(layer), top + levels
    return nodes


def merkle_nodes(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``tree, level, place, size, node`` of every tree over ``leaves(tree, trees, place, size, node)``.

    ``tree`` numbers the groups from 0, ``trees`` is their number, ``place``
    numbers a group's leaves from 0 and ``size`` is theirs.  Tree ``TOP``
    stands on the roots of the others.  ``size`` of a node is the number of
    nodes on its level, 1 for a root.
    """
    below = _grown(leaves, levels)
    trees = leaves.agg(F.max("trees")).first()[0] or 0
    roots = below.where("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                                           F.lit(trees).cast("long").alias("size"), "node")
    return below.unionByName(_grown(saved(roots), levels))


def missing_nodes(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The fewest ``(level, place)`` that, with the leaves at ``places``, give every proof of these leaves.

    Going up, a sibling that is neither given nor above a given leaf is missing.
    """
    known, level, missing = np.unique(places), 0, []
    while size > 1:
        siblings = known ^ 1
        absent = np.setdiff1d(siblings[siblings < size], known)
        missing += [(level, place) for place in absent.tolist()]
        known, level, size = np.unique(known >> 1), level + 1, (size + 1) // 2
    return missing


def _coordinates(table: pa.Table) -> pa.Table:
    """What a block of leaves has to fetch, from its own tree and the one above."""
    tree, block, size, trees = (table[name][0].as_py() for name in ("tree", "block", "size", "trees"))
    missing = [(tree, *node) for node in missing_nodes(table["place"].to_numpy(), size)]
    missing += [(TOP, *node) for node in missing_nodes(np.array([tree]), trees)]
    of, level, place = zip(*missing) if missing else ([], [], [])
    return pa.table({"tree": pa.array([tree] * len(of), pa.int64()), "block": pa.array([block] * len(of), pa.int64()),
                     "of": pa.array(of, pa.int64()), "level": pa.array(level, pa.int32()),
                     "at": pa.array(place, pa.int64())})


def _levels(nodes: dict[tuple[int, int], str], size: int) -> int:
    """Add every node that follows from the given ones; returns the root's level."""
    level, places = 0, {place for at, place in nodes if at == 0}
    while size > 1:
        for place in {place >> 1 for place in places}:
            children = (2 * place, 2 * place + 1)[:size - 2 * place]
            nodes[level + 1, place] = digest(*(nodes[level, child] for child in children))
        level, size = level + 1, (size + 1) // 2
        places = {place for at, place in nodes if at == level} if size > 1 else set()
    return level


def _steps(nodes: dict[tuple[int, int], str], place: int, size: int) -> Iterator[tuple[str | None, bool]]:
    """The sibling on each level up to the root, and whether it stands left."""
    level = 0
    while size > 1:
        yield nodes.get((level, place ^ 1)) if place ^ 1 < size else None, bool(place & 1)
        level, place, size = level + 1, place >> 1, (size + 1) // 2


def _expand(members: pa.Table, fetched: pa.Table) -> pa.Table:
    """Proofs of a block of leaves from what it fetched, and where each claimed leaf leads."""
    tree, size, trees = (members[name][0].as_py() for name in ("tree", "size", "trees"))
    own = {(0, place): node for place, node in zip(members["place"].to_pylist(), members["node"].to_pylist())}
    above: dict[tuple[int, int], str] = {}
    if fetched.num_rows:
        for of, level, place, node in zip(*(fetched[name].to_pylist() for name in ("of", "level", "at", "node"))):
            (above if of == TOP else own)[level, place] = node
    subroot = own[_levels(own, size), 0]
    above[0, tree] = subroot
    root = above[_levels(above, trees), 0]
    last = list(_steps(above, tree, trees))
    proofs, folded = [], []
    for place, node in zip(members["place"].to_pylist(), members["claimed"].to_pylist()):
        steps = [*_steps(own, place, size), *last]
        proofs.append([sibling for sibling, _ in steps if sibling])
        for sibling, left in steps:
            node = digest(node) if sibling is None else digest(sibling, node) if left else digest(node, sibling)
        folded.append(node)
    return pa.table({
        "tree": members["tree"], "place": members["place"], "leaf": members["node"],
        "subroot": pa.array([subroot] * len(folded)), "root": pa.array([root] * len(folded)),
        "proof": pa.array(proofs, pa.list_(pa.string())), "folded_root": pa.array(folded)})


def multiproofs(members: DataFrame, nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``tree, place, leaf, subroot, root, proof, folded_root`` for chosen leaves.

    ``members`` are rows of the leaves that ``nodes`` was made from, with a
    column ``claimed``: the digest to be checked.  Each block of neighbouring
    leaves works out the fewest nodes it lacks, all blocks fetch theirs in one
    join, and each derives the nodes in between and its leaves' proofs itself.
    ``proof`` lists the siblings from the leaf to the root; ``folded_root`` is
    where the claimed digest leads with them, the root if it is the leaf's.
    """
    rows = members.select("tree", "trees", "place", "size", "node", "claimed",
                          F.shiftright("place", levels).alias("block"))
    lacking = rows.groupBy("tree", "block").applyInArrow(
        _coordinates, "tree long, block long, of long, level int, at long")
    stored = nodes.select(F.col("tree").alias("of"), "level", F.col("place").alias("at"), "node")
    fetched = lacking.join(stored, ["of", "level", "at"])
    return rows.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        _expand, "tree long, place long, leaf string, subroot string, root string, proof array<string>, "
                 "folded_root string")


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, a null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def manifest_leaves(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Number ``rows(group, key, node, ...)`` as leaves of one tree per group, for ``merkle_nodes``.

    Groups stand in UTF-8 order with null first, leaves in the order of
    ``key``; rows that repeat a key stand in the order of their digests.
    """
    rows = numbered(rows, [F.col(key).asc_nulls_first(), F.col("node")], group)
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    trees = numbered(sizes, [F.col(group).asc_nulls_first()], into="tree").withColumnRenamed(group, "_group")
    rows = rows.join(trees, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
    return saved(rows.withColumn("trees", F.lit(sizes.count()).cast("long")))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document; for each seventh, by a hash of its id, the length of its text is tampered with."""
    docs = read(spark, root, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def leaf(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    n_chars = F.col("n_chars")
    rows = saved(docs.select("doc_id", "lang", leaf(n_chars).alias("node"),
                             F.when(tampered, leaf(n_chars + 1)).alias("claimed")))
    leaves = manifest_leaves(rows.withColumn("claimed", F.coalesce("claimed", "node")), "lang", "doc_id")
    proofs = multiproofs(leaves, merkle_nodes(leaves)).select(
        "tree", "place", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
    return leaves.select("tree", "place", "doc_id").join(proofs, ["tree", "place"]).drop("tree", "place")
