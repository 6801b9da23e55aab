"""Streaming jobs over a lake root, each run over all available input
into fresh folders under the checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlake.session import work_path
from chainlake.streaming import jobs as sj


def stream_source(spark: SparkSession, root: str, after: int = 31010000) -> DataFrame:
    return sj.stream_source(spark, root, work_path(spark, "stream_source"), after=after)


def stream_dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    return sj.stream_dedupe_events(spark, root, work_path(spark, "stream_dedupe"))


def stream_archive(spark: SparkSession, root: str) -> DataFrame:
    return sj.stream_archive(spark, root, work_path(spark, "stream_archive"))


def stream_chain_fanout(spark: SparkSession, root: str) -> DataFrame:
    return sj.stream_chain_fanout(spark, root, work_path(spark, "stream_fanout"))


def stream_trades(spark: SparkSession, root: str) -> DataFrame:
    return sj.stream_trades(spark, root, work_path(spark, "stream_trades"))


def stream_ledgers(spark: SparkSession, root: str) -> DataFrame:
    return sj.stream_ledgers(spark, root, work_path(spark, "stream_ledgers"))


def stream_price_feed(spark: SparkSession, root: str) -> DataFrame:
    trades = work_path(spark, "trades")
    sj.stream_trades(spark, root, work_path(spark, "stream_trades")).write.parquet(trades)
    return sj.stream_price_feed(spark, work_path(spark, "stream_feed"), trades)
