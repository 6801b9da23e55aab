"""Per-protocol jobs partition the combined jobs: every decoded swap and
ledger row appears in exactly one protocol's output."""

from collections import Counter

from chainlake.operators import trades as tr
from chainlake.plans import jobs
from chainlake.registry import SWAP_TOPICS
from chainlake.sources import Lake
from tests.conftest import data_dir

SWAP_JOBS = ["swaps_cetus", "swaps_turbos", "swaps_kriya", "swaps_flowx_v2", "swaps_flowx_v3",
             "swaps_aftermath_router", "swaps_aftermath_pool", "swaps_suiswap", "swaps_bluemove"]


def keys(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_swap_decoders_partition_all_swaps(spark):
    root = data_dir("sf0.01")
    lake = Lake(spark, root)
    assert len(SWAP_JOBS) == len(SWAP_TOPICS)
    every = keys(tr.swaps(lake.chain_events, lake.pools, lake.tokens), ["tx_hash", "log_index"])
    parts = Counter()
    for name in SWAP_JOBS:
        parts += keys(getattr(jobs, name)(spark, root), ["tx_hash", "log_index"])
    assert sum(every.values()) > 0 and parts == every


def test_ledger_jobs_partition_the_combined_ledgers(spark):
    root = data_dir("odd")
    pairs = keys(jobs.ledger_amm_pairs(spark, root), ["id"])
    split = Counter()
    for name in ["ledger_amm_flowx", "ledger_amm_bluemove", "ledger_amm_suiswap"]:
        split += keys(getattr(jobs, name)(spark, root), ["id"])
    assert split == pairs
    stake = keys(jobs.ledger_stake_protocols(spark, root), ["id", "leg"])
    split = Counter()
    for name in ["ledger_stake_cetus", "ledger_stake_scallop", "ledger_stake_kriya", "ledger_stake_aftermath"]:
        split += keys(getattr(jobs, name)(spark, root), ["id", "leg"])
    assert split == stake
    assert jobs.ledger_clmm_turbos(spark, root).where("protocol != 'TurbosFinance'").count() == 0


def test_attach_pool_keeps_every_swap_and_flags_unknown_pools(spark):
    root = data_dir("odd")
    lake = Lake(spark, root)
    out = jobs.attach_pool(spark, root).collect()
    swaps = keys(tr.swaps(lake.chain_events, lake.pools, lake.tokens), ["tx_hash", "log_index"])
    assert Counter((r.tx_hash, r.log_index) for r in out) == swaps
    known = {r.pool: r for r in lake.pools.collect()}
    for r in out:
        assert r.known_pool == (r.pool_address in known)
        if r.known_pool:
            assert r.exchange_name == known[r.pool_address].exchange_name
