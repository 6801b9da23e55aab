"""The lake's input tables, one Parquet dataset per name under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHAIN_TABLES = (
    "checkpoints", "transactions", "chain_events", "tokens", "pools", "base_tokens",
    "quote_responses", "price_feeds", "block_status", "vaults", "coin_objects",
    "clmm_positions", "protocol_markets", "protocol_positions", "receipt_coins", "lending_ledger",
)


class Lake:
    """Tables of one lake root: ``Lake(spark, root).table("pools")``.

    Reads are lazy; Catalyst prunes columns and pushes filters into the
    Parquet scan of whatever each job selects.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in CHAIN_TABLES:
            return self.table(name)
        raise AttributeError(name)
