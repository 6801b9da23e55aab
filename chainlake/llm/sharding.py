"""Shard placement by weighted hash draws down a tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.llm.tables import read

#: Regions, racks and shards with their weights.
Tree = dict[str, dict[str, dict[int, float]]]

REGION_RACKS, RACK_SHARDS = 2, 4
#: Rows of all shards for each part that a shard is numbered in.
SLOT_ROWS = 100_000


def shard_tree(shards: int, built: int) -> Tree:
    """Shards 0 to ``shards`` - 1 of equal weight.

    The first ``built`` stand in regions of two racks of four.  Each later one
    is a region of its own, so that all rows it draws go to it and no row
    moves between older shards.
    """
    tree: Tree = {}
    for shard in range(shards):
        group, place = divmod(shard, REGION_RACKS * RACK_SHARDS)
        region = f"region-{group}" if shard < built else f"region-of-{shard}"
        rack = f"rack-{place // RACK_SHARDS}" if shard < built else "rack-0"
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _draw(key: Column, node: str, weight: float) -> Column:
    """The node's draw for this key: an even hash u in (0, 1) as ln(u) / weight; the largest wins."""
    even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.log(even) / F.lit(weight)


def _winner(key: Column, path: str, weights: dict) -> Column:
    """The child that draws highest below ``path``."""
    kept = [(name, w) for name, w in weights.items() if w > 0]
    if len(kept) == 1:
        return F.lit(kept[0][0])
    draws = [F.struct(_draw(key, f"{path}/{name}", w).alias("draw"), F.lit(name).alias("name")) for name, w in kept]
    return F.array_max(F.array(*draws))["name"]


def _case(subject: Column, branches: dict) -> Column:
    chosen = None
    for name, value in branches.items():
        chosen = F.when(subject == name, value) if chosen is None else chosen.when(subject == name, value)
    return chosen


def place(rows: DataFrame, key: str, tree: Tree, into: str) -> DataFrame:
    """Add the shard of each row as column ``into``.

    A key draws a region by the regions' total weights, then a rack in it,
    then a shard.  A node's draw depends on its own name and weight alone, so
    a changed weight moves keys only into or out of the subtrees that hold it.
    Nodes without weight get nothing.  Rows without a key share one shard.
    """
    racks = {r: {k: sum(s.values()) for k, s in own.items()} for r, own in tree.items()}
    regions = {r: sum(own.values()) for r, own in racks.items()}
    if not any(w > 0 for w in regions.values()):
        raise ValueError("a shard tree needs a shard with a weight above zero")
    value = F.col(key)
    region, rack = f"{into}_region", f"{into}_rack"
    return (rows.withColumn(region, _winner(value, "", regions))
            .withColumn(rack, _case(F.col(region), {
                r: _winner(value, r, own) for r, own in racks.items() if regions[r] > 0}))
            .withColumn(into, _case(F.concat_ws("/", region, rack), {
                f"{r}/{k}": _winner(value, f"{r}/{k}", shards)
                for r, own in tree.items() for k, shards in own.items() if racks[r][k] > 0}))
            .drop(region, rack))


def number_slots(rows: DataFrame, shard: str, key: str, into: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Shards are cut into parts by a hash of the key and each part is numbered
    by itself, after the rows of the parts before it.  A shard of any size is
    so spread over many tasks.
    """
    parts = max(4, rows.count() // SLOT_ROWS)
    cut = rows.withColumn("part", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(parts)))
    sizes = cut.groupBy(shard, "part").agg(F.count(F.lit(1)).alias("size"))
    before = (Window.partitionBy(shard).orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(shard, "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy(shard, "part").orderBy(key)
    return (cut.withColumn("row", F.row_number().over(own)).join(starts, [shard, "part"])
            .withColumn(into, F.col("start") + F.col("row") - 1).drop("part", "row", "start"))


def sharded_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place documents in ``shards`` shards by doc_id, and show where one more shard would put them.

    ``size`` is the text's UTF-8 bytes plus 16 for its header; a null text has
    no bytes.  Equal texts are placed by their own ids, so a text that repeats
    a million times still spreads evenly.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    measured = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                           F.crc32(text).alias("text_crc32"))
    placed = place(place(measured, "doc_id", shard_tree(shards, shards), "shard"),
                   "doc_id", shard_tree(shards + 1, shards), "grown_shard")
    return number_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.col("grown_shard").cast("int"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in forty shards."""
    return sharded_documents(read(spark, root, "documents"), 40)
