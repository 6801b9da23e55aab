"""Compaction of an archive that keeps growing.

Every run reads the archive files that came since the last one and adds their
rows to the columnar copy.  A record beside the copy names the files that each
run covered, so late files are found by a listing alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chainlake.sources.lake_io import read_archive, read_json_if_any

#: The record of covered files; plain readers pass over names that begin so.
COVERED = "_covered"
#: ``since`` is the first version whose rows of the day still count; a day without files has a null file.
COVERED_DDL = "day date, version bigint, since bigint, file string, changed bigint"


def _covered(spark: SparkSession, dst: str) -> DataFrame:
    """The recorded files whose rows count."""
    record = read_json_if_any(spark, f"{dst}/{COVERED}", COVERED_DDL)
    current = record.groupBy("day").agg(F.max("since").alias("_since"))
    return record.join(current, "day").where(F.col("version") >= F.col("_since")) \
        .select("day", "version", F.col("_since").alias("since"), "file", "changed")


def read_compacted(spark: SparkSession, dst: str, schema: StructType | None = None, day_col: str = "datekey") -> DataFrame:
    """The rows of all finished runs.  ``schema`` is needed only while no run has written a row."""
    reader = spark.read.schema(StructType([*schema.fields, StructField("version", LongType())])) if schema else spark.read
    runs = _covered(spark, dst).select(F.col("day").alias("_day"), F.col("version").alias("_version")).distinct()
    rows = reader.parquet(dst)
    return rows.join(runs, (rows[day_col] == F.col("_day")) & (rows["version"] == F.col("_version")), "left_semi").drop("version")


def _unread(spark: SparkSession, src: str, dst: str, start: str, end: str, day_col: str) -> list:
    """``day, file, changed, whole`` of the files to read.

    A day that lost or changed a file is read whole; with no file left, it has one
    row without a file.  Files are listed, not opened."""
    in_range = (F.col("day") >= F.lit(start).cast("date")) & (F.col("day") < F.lit(end).cast("date"))
    here = spark.read.format("binaryFile").load(src).select(
        F.col(day_col).cast("date").alias("day"), F.col("path").alias("file"),
        F.unix_millis("modificationTime").alias("changed"), F.lit(True).alias("here")).where(in_range)
    known = _covered(spark, dst).where(in_range & F.col("file").isNotNull()) \
        .select("day", "file", "changed", F.lit(True).alias("known"))
    day = Window.partitionBy("day")
    files = here.join(known, ["day", "file", "changed"], "full") \
        .withColumn("whole", F.max(F.col("here").isNull()).over(day)) \
        .withColumn("left", F.count("here").over(day))
    return files.where((F.col("here") & (F.col("whole") | F.col("known").isNull())) | (F.col("left") == 0)) \
        .select("day", F.when(F.col("here"), F.col("file")).alias("file"), "changed", "whole").collect()


def compact_new_files(spark: SparkSession, src: str, dst: str, ddl: str, keys: list[str], start: str, end: str,
                      transform: Callable[[DataFrame], DataFrame] | None = None, day_col: str = "datekey") -> DataFrame:
    """Bring the Parquet copy of archived days [start, end) up to date and return it.

    Rows are told apart by ``keys``; the copy keeps the first that came.  Late
    files are added to their day without reading its other archive files; a day
    whose files were replaced is built anew.  Malformed lines stay in the
    archive only.  A run shows once its record is written, in one file; there is
    one writer at a time."""
    dst = dst.rstrip("/")
    unread = _unread(spark, src, dst, start, end, day_col)
    since = {r["day"]: r["since"] for r in _covered(spark, dst).select("day", "since").distinct().collect()}
    version = (read_json_if_any(spark, f"{dst}/{COVERED}", COVERED_DDL).agg(F.max("version")).first()[0] or 0) + 1
    files = [r["file"] for r in unread if r["file"] is not None]

    rows = read_archive(spark, src, ddl, day_col=day_col, files=files)
    rows = rows.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    rows = (transform(rows) if transform else rows).dropDuplicates(keys)
    if not unread:
        return read_compacted(spark, dst, rows.schema, day_col) if since else spark.createDataFrame([], rows.schema)
    added_to = sorted({r["day"] for r in unread if not r["whole"] and r["day"] in since})
    if added_to:
        stored = read_compacted(spark, dst, rows.schema, day_col).where(F.col(day_col).isin(added_to))
        rows = rows.join(stored.select(*keys), keys, "left_anti")
    rows.repartitionByRange(day_col, *keys).write.mode("overwrite").partitionBy(day_col).parquet(f"{dst}/version={version}")

    record = [(r["day"], version, version if r["whole"] else since.get(r["day"], version), r["file"], r["changed"])
              for r in unread]
    spark.createDataFrame(record, COVERED_DDL).coalesce(1).write.mode("append").json(f"{dst}/{COVERED}")
    return read_compacted(spark, dst, rows.schema, day_col)
