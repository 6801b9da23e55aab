"""Shared steps of the corpus operators: reading tables, cutting lineage and numbering rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.session import checkpoint_root


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later jobs read the files, so a lost executor costs no recomputation.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def numbered(df: DataFrame, order: list[Column], within: str | None = None, into: str = "place") -> DataFrame:
    """Number the rows from 0 in ``order``, anew for each value of ``within``.

    The rows are range-sorted and each sorted part continues the count of the
    parts before it, so a group of any size is numbered by many tasks.
    """
    group = [F.col(within)] if within else []
    rows = saved(df.orderBy(*group, *order).withColumn("_row", F.monotonically_increasing_id())) \
        .withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy(*group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = (Window.partitionBy(*(group or [F.lit(0)])).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(*(g.alias("_group") for g in group), F.col("_part").alias("_of"),
                         (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = [F.col("_part") == F.col("_of"), *(g.eqNullSafe(F.col("_group")) for g in group)]
    return (rows.join(parts, reduce(and_, same)).withColumn(into, F.col("_row") + F.col("_shift"))
            .select(*df.columns, into))
