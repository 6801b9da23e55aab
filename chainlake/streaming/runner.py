"""Stream sources, sinks and a small runner for incremental jobs.

Every query keeps its progress in a checkpoint location, so a restart
resumes after the last committed micro-batch.  Sinks are either Spark's
file sink (exactly-once through its commit log) or ``foreachBatch`` into
tables keyed by natural keys, where appending skips stored keys, so a
replayed batch adds nothing.

Tables that micro-batches compare themselves with lie in folders by span of
checkpoints (or of time).  A batch opens the folders of its own spans, so its
work follows the batch and not the history.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from functools import reduce
from operator import and_
from typing import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.session import is_local_path, local_dir

#: Checkpoints whose rows share a folder.
SPAN = 10_000

#: Keyed state on local disk with changes logged to the checkpoint, so it may outgrow memory.
KEYED_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def table_stream(spark: SparkSession, root: str, name: str, ddl: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A lake table as a file stream with an explicit schema.  A table
    stored as one file is streamed from its folder with a name filter."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_local_path(path) and os.path.isfile(local_dir(path)):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topic: str, value_ddl: str,
                 starting: str = "earliest") -> DataFrame:
    """A JSON topic as a stream: the value parsed with an explicit schema,
    the key kept as text."""
    raw = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("subscribe", topic).option("startingOffsets", starting).load()
    return raw.select(F.col("key").cast("string").alias("key"),
                      F.from_json(F.col("value").cast("string"), value_ddl).alias("v")).select("key", "v.*")


def run_to_files(stream: DataFrame, out: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None, options: dict | None = None) -> None:
    """Run a stream over everything available now into a file sink."""
    w = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.trigger(availableNow=True).start(out).awaitTermination()


def run_batches(stream: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None]) -> None:
    """Run a stream over everything available now through ``fn`` per
    micro-batch."""
    stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn) \
        .trigger(availableNow=True).start().awaitTermination()


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state by ``KEYED_STATE``."""
    before = {key: spark.conf.get(key, None) for key in KEYED_STATE}
    for key, value in KEYED_STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def span_of(number: str | Column, size: int = SPAN) -> Column:
    """The folder of a row by its checkpoint or time; -1 without one."""
    number = F.col(number) if isinstance(number, str) else number
    return F.coalesce(F.floor(number / size), F.lit(-1)).cast("long")


def spans_of(rows: DataFrame, *numbers: str | Column, size: int = SPAN) -> list[int]:
    """The spans that rows touch: a short list, one entry for ``size`` checkpoints."""
    return [r[0] for r in rows.select(F.explode(F.array(*(span_of(n, size) for n in numbers)))).distinct().collect()]


def read_spans(spark: SparkSession, path: str, spans: list[int], schema) -> DataFrame:
    """The rows of a table in the folders of these spans; no other folder is listed or read."""
    try:
        if spans:
            folders = ",".join(map(str, sorted(spans)))
            return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/span={{{folders}}}").drop("span")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":  # nothing is stored for these spans yet
            raise
    return spark.createDataFrame([], schema)


def append_keyed(batch: DataFrame, path: str, keys: list[str], number: str, spans: list[int]) -> None:
    """Append batch rows whose keys the table at ``path`` lacks; the table
    is created by the first batch.  Replays and redeliveries add nothing,
    also where a key field is null.

    ``number`` is the column that places a row in a span.  Copies of a row
    share it, so only the folders of ``spans``, the batch's own, are read."""
    stored = read_spans(batch.sparkSession, path, spans, batch.schema).select(*(F.col(k).alias(f"_{k}") for k in keys))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    batch.dropDuplicates(keys).join(stored, same, "left_anti").withColumn("span", span_of(number)) \
        .write.mode("append").partitionBy("span").parquet(path)


def read_keyed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The whole table; a table without rows has no file that tells its schema."""
    return spark.read.schema(schema).parquet(path).drop("span")
