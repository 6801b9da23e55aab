"""Plan checks: no nested-loop or cartesian joins between facts, and
filters and column pruning reach the Parquet scans."""

import pytest

from chainlake.plans import jobs
from tests.conftest import data_dir

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin")
JOBS = ["value_trades", "price_feed_tick", "price_feed_history", "ledger_clmm_cetus", "build_event_index",
        "nearest_quote", "attach_gas_fee", "price_asof_stake", "positions_clmm", "checkpoint_blooms",
        "wallet_trades", "trade_legs"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_nested_loop_joins(spark, name):
    root = data_dir("sf0.001")
    text = plan(getattr(jobs, name)(spark, root))
    assert not any(b in text for b in BAD), name


def test_filters_and_pruning_reach_scan(spark):
    root = data_dir("sf0.001")
    from chainlake.operators.events import export_events_day
    from chainlake.sources import Lake
    text = plan(export_events_day(Lake(spark, root).chain_events, "2024-05-07", "0x3::validator::X"))
    assert "PushedFilters: [IsNotNull(dateKey), IsNotNull(type), EqualTo(dateKey,2024-05-07)" in text
    text = plan(jobs.checkpoint_range(spark, root))
    assert "ReadSchema: struct<id:struct<txDigest:string,eventSeq:string>,checkpoint:string" in text
