"""Writers of the lake: day-partitioned JSON archives, Parquet
compaction, exports, keyed topic records, upserts and appends.

Writes overwrite only the day partitions they touch (dynamic partition
overwrite), so a rerun replaces a day instead of doubling it.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainlake.sources.schemas import CHECKPOINT_DDL, EVENT_DDL, EVENT_INDEX_DDL, RAW_TRADE_DDL, TRANSACTION_DDL, UNPARSED_TRANSACTION_DDL

#: Folders of an upserted table; plain readers pass over names that begin so.
COMMITS, VERSIONS = "_commits", "_versions"
#: Value ranges of a table's files, and the width of the stretches that new rows are compared by.
RANGES, RANGE_SPAN = "_ranges", 10_000


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once, as Parquet in a fresh folder of
    the session's checkpoint root, and read it back.  Plans that use the
    result several times read the written rows (pruned to the columns each
    needs) instead of recomputing it, and its lineage ends here."""
    from chainlake.session import work_path
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_archive(df: DataFrame, path: str, day_col: str = "datekey") -> None:
    """Gzip JSON lines under ``{day_col}=YYYY-MM-DD/``; touched days are
    replaced.  Rows are clustered by day first so each day's files come
    from few tasks; adaptive execution splits a day too large for one."""
    df.hint("rebalance", F.col(day_col)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(day_col) \
        .option("compression", "gzip").json(path)


def read_json_if_any(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """JSON lines, or no rows where the folder does not exist yet."""
    try:
        return spark.read.schema(ddl).json(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def add_to_archive(rows: DataFrame, path: str, key: str, day_col: str = "datekey") -> None:
    """Add late rows to an archive as further files of their days.  Rows whose
    key the day holds already are left out, so a rerun adds nothing."""
    spark = rows.sparkSession
    days = [r[0] for r in rows.select(day_col).distinct().collect()]
    stored = read_json_if_any(spark, path, f"`{key}` string, {day_col} date").where(F.col(day_col).isin(days))
    rows.dropDuplicates([key]).join(stored, [key, day_col], "left_anti").hint("rebalance", F.col(day_col)) \
        .write.mode("append").partitionBy(day_col).option("compression", "gzip").json(path)


def read_archive(spark: SparkSession, path: str, ddl: str, days: list[str] | None = None,
                 day_col: str = "datekey", files: list[str] | None = None) -> DataFrame:
    """Read an archive with an explicit schema; malformed lines land in
    ``_corrupt_record`` instead of failing the scan.  A day list becomes a
    partition filter, so only those folders are listed and read.  ``files``
    names the only files to open."""
    schema = f"{ddl}, _corrupt_record string, {day_col} date"
    if files is not None and not files:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("mode", "PERMISSIVE").option("basePath", path) \
        .option("columnNameOfCorruptRecord", "_corrupt_record").json(files or path)
    if days:
        df = df.where(F.col(day_col).isin([F.lit(d).cast("date") for d in days]))
    return df


def read_transactions_archive(spark, path, days=None, parsed: bool = True) -> DataFrame:
    """Archived transactions.  With ``parsed=False`` nested columns are
    variants: fields that no schema names are kept, and a job takes what it
    needs with ``variant_get``."""
    return read_archive(spark, path, TRANSACTION_DDL if parsed else UNPARSED_TRANSACTION_DDL, days)


def read_checkpoints_archive(spark, path, days=None) -> DataFrame:
    return read_archive(spark, path, CHECKPOINT_DDL, days)


def read_events_archive(spark, path, days=None) -> DataFrame:
    """The flat event archive: one delivered event per line under
    ``day=YYYY-MM-DD/`` (events keep their own ``dateKey`` field)."""
    return read_archive(spark, path, EVENT_DDL, days, day_col="day")


def compact_archive(spark: SparkSession, src: str, dst: str, start: str, end: str | None = None,
                    transform=None) -> DataFrame:
    """Rewrite archived days [start, end) (or just ``start``) as Snappy
    Parquet partitioned by day, replacing exactly those days in ``dst``.
    ``transform`` shapes the rows first.  Files within a day are range
    partitioned by checkpoint so Parquet statistics prune block ranges."""
    arch = read_transactions_archive(spark, src)
    hi = end or start
    cond = (F.col("datekey") >= F.lit(start).cast("date"))
    cond = cond & ((F.col("datekey") < F.lit(hi).cast("date")) if end else
                   (F.col("datekey") == F.lit(start).cast("date")))
    rows = arch.where(cond)
    if transform is not None:
        rows = transform(rows)
    rows.repartitionByRange("datekey", "checkpoint").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("datekey") \
        .option("compression", "snappy").parquet(dst)
    return spark.read.parquet(dst).where(cond)


def write_json_export(df: DataFrame, path: str) -> DataFrame:
    """JSON lines export; returns the rows read back with the same schema."""
    df.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_raw_trades_csv(df: DataFrame, path: str) -> DataFrame:
    """Headerless gzip CSV in the 16-column raw trade layout, read back
    with that layout as an exact round trip."""
    cols = [c.split(" ")[0] for c in RAW_TRADE_DDL.split(", ")]
    df.select(*cols).write.mode("overwrite").option("header", "false") \
        .option("compression", "gzip").csv(path)
    return df.sparkSession.read.schema(RAW_TRADE_DDL).option("header", "false").csv(path)


def write_topic_records(records: DataFrame, path: str, topic: str,
                        kafka_servers: str | None = None) -> None:
    """Publish (key, value) records: to a Kafka topic when servers are
    given and the connector is on the classpath, else to a JSON file
    sink that keeps the same key and value columns."""
    kv = records.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if kafka_servers:
        kv.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers) \
            .option("topic", topic).save()
    else:
        kv.write.mode("append").json(f"{path}/{topic}")


def publish_topics(records: DataFrame, path: str, kafka_servers: str | None = None) -> None:
    """Publish (topic, key, value) records, each to its own topic: in Kafka
    when servers are given, else gzip JSON lines under ``topic=NAME/``."""
    if kafka_servers:
        records.select("topic", "key", "value").write.format("kafka") \
            .option("kafka.bootstrap.servers", kafka_servers).save()
    else:
        records.write.mode("append").partitionBy("topic").option("compression", "gzip").json(path)


def _matching(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, Column]:
    """The keys of ``rows`` and the condition to join by them; a null equals a null."""
    own = rows.select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
    return own, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))


def _committed_days(spark: SparkSession, path: str) -> DataFrame:
    """``day, version, columns`` of every committed change of a day."""
    ddl = "day string, version bigint, columns string"
    try:
        return spark.read.schema(ddl).json(f"{path}/{COMMITS}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":  # a table as it was first written
            raise
        return spark.createDataFrame([], ddl)


def read_versioned(spark: SparkSession, path: str, day_col: str) -> DataFrame:
    """The table of the last commit: for each day the folder that was written
    last, for days without a change the one the table began with."""
    commits = _committed_days(spark, path)
    last = commits.orderBy(F.col("version").desc()).select("columns").first()
    if last is None:
        begun = spark.read.option("mergeSchema", "true").parquet(path)
        return spark.read.schema(begun.schema).parquet(path)
    schema = StructType.fromJson(json.loads(last["columns"]))
    current = commits.groupBy(F.col("day").alias("_day")).agg(F.max("version").alias("_version"))
    same_day = F.col(day_col).cast("string").eqNullSafe(F.col("_day"))
    begun = spark.read.schema(schema).parquet(path).join(F.broadcast(current), same_day, "left_anti")
    changed = spark.read.schema(schema).parquet(f"{path}/{VERSIONS}") \
        .join(F.broadcast(current), same_day & (F.col("version") == F.col("_version")), "left_semi")
    return begun.unionByName(changed.drop("version"))


def _commit(days: DataFrame, path: str, version: int, schema: StructType) -> None:
    """One file appears at once or not at all, and with it the new version."""
    days.select(F.col(days.columns[0]).cast("string").alias("day"), F.lit(version).alias("version"),
                F.lit(schema.json()).alias("columns")).coalesce(1).write.mode("append").json(f"{path}/{COMMITS}")


def upsert_partitioned(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                       day_col: str) -> DataFrame:
    """Upsert by primary key into a day-partitioned Parquet table, as one
    atomic change.

    Only the days that updates touch are read and rewritten: current rows
    of those days whose key has no update stay, updates replace or add
    rows, and columns new in the updates are added (null in old rows).
    Keys are assumed to stay within one day, as event locators do.

    Rewritten days go to a folder of their own, which ``read_versioned``
    opens once the commit names it.  A run that dies before leaves the last
    version as it was, and no reader sees half of a change.  Older versions
    stay on disk.  There is one writer at a time."""
    path = path.rstrip("/")
    updates = updates.dropDuplicates(keys)
    current = read_versioned(spark, path, day_col)
    fields = {f.name: f for f in [*current.schema.fields, *updates.schema.fields]}
    touched = current.join(*_matching(updates, [day_col]), "left_semi")
    merged = touched.join(*_matching(updates, keys), "left_anti").unionByName(updates, allowMissingColumns=True)
    version = (_committed_days(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    written = f"{path}/{VERSIONS}/version={version}"
    schema = StructType(list(fields.values()))
    merged.write.mode("overwrite").partitionBy(day_col).parquet(written)
    _commit(spark.read.schema(schema).parquet(written).select(day_col).distinct(), path, version, schema)
    return read_versioned(spark, path, day_col)


def _file_ranges(spark: SparkSession, path: str, near: str) -> list[tuple[str, float | None, float | None]]:
    """``(file, lowest, highest)`` of column ``near`` for every file of a table.

    The ranges are kept beside the table; only files that came since the last
    call are read, and of these only this column."""
    index, ddl = f"{path}/{RANGES}/{near}", "file string, low double, high double"
    try:
        known = [tuple(r) for r in spark.read.schema(ddl).json(index).collect()]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":  # the first append to this table
            raise
        known = []
    files = set(spark.read.parquet(path).inputFiles())
    new = sorted(files.difference(name for name, _, _ in known))
    if new:
        # An empty file has no row to tell its name by, and none to look for.
        ranges = spark.read.option("basePath", path).parquet(*map(unquote, new)) \
            .groupBy(F.input_file_name().alias("file")) \
            .agg(F.min(near).cast("double").alias("low"), F.max(near).cast("double").alias("high"))
        found = {r[0]: tuple(r) for r in ranges.collect()}
        added = [found.get(name, (name, 1.0, 0.0)) for name in new]
        spark.createDataFrame(added, ddl).coalesce(1).write.mode("append").json(index)
        known += added
    return [entry for entry in known if entry[0] in files]


def _files_near(rows: DataFrame, path: str, near: str) -> list[str]:
    """The stored files that may hold copies of ``rows``, which agree in ``near``."""
    spark = rows.sparkSession
    spans = sorted((r[1], r[2]) for r in rows.groupBy(F.floor(F.col(near) / RANGE_SPAN)).agg(
        F.min(near).cast("double"), F.max(near).cast("double")).collect() if r[1] is not None)
    lows, highs = [low for low, _ in spans], [high for _, high in spans]

    def meets(low: float | None, high: float | None) -> bool:
        at = bisect_left(highs, low) if low is not None else len(spans)
        return at < len(spans) and lows[at] <= high

    return [unquote(name) for name, low, high in _file_ranges(spark, path, near) if meets(low, high)]


def append_new(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], near: str | None = None) -> DataFrame:
    """Append rows whose natural key is not stored yet; stored rows are
    never rewritten.  Appending the same rows twice adds nothing.

    ``near`` names a number that copies of a row share, such as the block.
    Then only stored files whose range meets that of the new rows are opened;
    without it, and for rows where it is null, the keys of all files are read."""
    path = path.rstrip("/")
    stored = spark.read.schema(rows.schema).parquet(path)
    given = rows.dropDuplicates(keys).persist()
    if near is None or not given.where(F.col(near).isNull()).isEmpty():
        fresh = given.join(*_matching(stored, keys), "left_anti")
    elif files := _files_near(given, path, near):
        fresh = given.join(*_matching(spark.read.schema(rows.schema).parquet(*files), keys), "left_anti")
    else:
        fresh = given
    if near is not None:
        fresh = fresh.repartitionByRange(near)
    fresh.write.mode("append").parquet(path)
    given.unpersist()
    return spark.read.schema(rows.schema).parquet(path)


def write_event_index(index: DataFrame, path: str) -> None:
    index.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("date_key").parquet(path)


EVENT_INDEX_SCHEMA = EVENT_INDEX_DDL
