"""What a fall of one collateral coin does to all lending accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DROPS = tuple(range(0, 100, 10))


def lending_stress(legs: DataFrame, drops: tuple[int, ...] = DROPS) -> DataFrame:
    """Accounts that owe more than they hold, and by how much, for every
    collateral coin and every fall of its price in percent.

    ``legs`` has ``account, side, coin, value``; side is 'collateral' or 'debt'.
    A fall changes only accounts with that coin, so each of their legs adds its
    change to the state of all accounts before the fall."""
    def of(side: str):
        return F.sum(F.when(F.col("side") == side, F.col("value")).otherwise(0.0))

    account = Window.partitionBy("account")
    coins = legs.groupBy("account", "coin").agg(
        of("collateral").alias("held"), of("debt").alias("owed"), F.max(F.col("side") == "collateral").alias("pledged")) \
        .withColumn("all_held", F.sum("held").over(account)).withColumn("all_owed", F.sum("owed").over(account))
    gap = F.col("all_owed") - F.col("all_held")
    before = coins.groupBy("account").agg(F.first(gap).alias("gap")).where("gap > 0") \
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("gap"), F.lit(0.0)).alias("short")).first()

    share = F.col("drop_pct") / 100
    fallen = (F.col("all_owed") - F.col("owed") * share) - (F.col("all_held") - F.col("held") * share)
    changed = coins.withColumn("drop_pct", F.explode(F.array(*map(F.lit, drops)))).groupBy("coin", "drop_pct").agg(
        F.max("pledged").alias("pledged"), F.sum("held").alias("held"),
        F.sum((fallen > 0).cast("int") - (gap > 0).cast("int")).alias("n"),
        F.sum(F.greatest(fallen, F.lit(0.0)) - F.greatest(gap, F.lit(0.0))).alias("short"))
    return changed.where("pledged").select(
        F.col("coin").alias("coin_type"), "drop_pct", (F.lit(before["n"]) + F.col("n")).cast("bigint").alias("n_underwater"),
        (F.lit(before["short"]) + F.col("short")).alias("shortfall"), (F.col("held") * (1 - share)).alias("collateral_usd"))
