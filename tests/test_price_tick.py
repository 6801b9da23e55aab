"""The head tick decodes only the blocks it can use; it must equal the
tick taken over the whole valued trade history."""

import os

import pytest
from pyspark.sql import functions as F


from chainlake.functions import as_long
from chainlake.operators import prices as pr
from chainlake.plans import jobs
from chainlake.sources import Lake
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_windowed_tick_equals_full_history_tick(spark, name):
    root = data_dir(name)
    lake = Lake(spark, root)
    head, head_ms = jobs._head(lake)
    full = pr.price_feed_tick(jobs._valued(spark, root), lake.tokens, head, head_ms)
    tick = jobs.price_feed_tick(spark, root)
    got, want = spark_rows(tick, tick.columns), spark_rows(full, tick.columns)
    assert len(want) > 0
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_a_wrong_checkpoint_time_changes_no_price(spark, tmp_path):
    """One early checkpoint is stamped far in the future."""
    root = data_dir("sf0.001")
    for name in os.listdir(root):
        os.symlink(os.path.join(root, name), tmp_path / name)
    checkpoints = Lake(spark, root).checkpoints
    first = checkpoints.agg(F.min(as_long("sequenceNumber"))).first()[0]
    os.unlink(tmp_path / "checkpoints.parquet")
    checkpoints.withColumn("timestampMs", F.when(
        as_long("sequenceNumber") == first, F.lit("4102444800000")).otherwise(F.col("timestampMs"))) \
        .write.parquet(str(tmp_path / "checkpoints.parquet"))
    want = jobs.price_feed_tick(spark, root)
    got = jobs.price_feed_tick(spark, str(tmp_path))
    assert sorted(map(repr, spark_rows(got, got.columns))) == sorted(map(repr, spark_rows(want, want.columns)))
