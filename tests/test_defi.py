"""Position jobs over the state snapshots, against plain Python over the same rows."""

import pytest

from chainlake.plans import defi, jobs
from chainlake.sources import Lake
from tests.conftest import data_dir


def coin(text):
    address, rest = text.split("::", 1)
    return "0x" + address.removeprefix("0x").lstrip("0") + "::" + rest


def test_indexed_amounts(spark):
    root = data_dir("sf0.01")
    lake = Lake(spark, root)
    reserve = {coin(m.coin_type): m for m in lake.protocol_markets.where("protocol = 'Navi'").collect()}
    want = {}
    for p in lake.protocol_positions.where("protocol = 'Navi'").collect():
        m = reserve.get(coin(p.coin_type))
        index = int(m.supply_index if p.kind == "supply" else m.borrow_index) if m else 0
        key = (p.owner, coin(p.coin_type), p.kind)
        want[key] = want.get(key, 0) + int(p.amount) * index / 10 ** 36
    # Every balance is listed, also of 0; who owes something or only has borrows lists those.
    suppliers = {owner for owner, _, kind in want if kind == "supply"}
    borrowers = {owner for (owner, _, kind), v in want.items() if kind == "borrow" and (v > 0 or owner not in suppliers)}
    assert 0 in want.values()
    want = {k: v for k, v in want.items() if (k[2] == "borrow") == (k[0] in borrowers)}
    got = {(r.owner, r.position, "borrow" if r.type == "Borrow" else "supply"): r.tokens[0].amount
           for r in defi.positions_indexed_lending(spark, root).collect()}
    assert got == pytest.approx(want)


def test_farm_rewards(spark):
    root = data_dir("sf0.01")
    lake = Lake(spark, root)
    farm = {m.market: m for m in lake.protocol_markets.where("protocol = 'Kriya'").collect()}
    want = {}
    for p in lake.protocol_positions.where("protocol = 'Kriya' and kind = 'farm'").collect():
        m = farm.get(p.market)
        if m is None:
            want[p.position] = 0.0
            continue
        emitted = max(jobs.POSITIONS_AS_OF - int(m.last_harvest_time), 0) * int(m.reward_amount) \
            // int(m.reward_interval)
        weight = int(m.total_weight)
        unit = int(m.cumulative_unit) + (emitted * 2 ** 64 // weight if weight else 0)
        want[p.position] = int(p.stake_weight) * (unit - int(p.start_unit)) / 2 ** 64 / 1e9
    got = {r.position: r.rewards[0].amount for r in defi.positions_amm_farm(spark, root).collect()}
    assert got and got == pytest.approx({k: want[k] for k in got}, rel=1e-6, abs=1e-6)


def test_cost_basis_takes_redemptions_from_their_output(spark):
    rows = spark.createDataFrame(
        [("o", "Add", "0x0a::c::C", 4.0, 2.0, "R", 3.0, 0.0), ("o", "Remove", "R", 1.0, 0.0, "0xa::c::C", 1.5, 2.0)],
        "owner string, action string, token_input string, token_input_quality double, token_input_price double, "
        "token_output string, token_output_quality double, token_output_price double")
    assert [tuple(r) for r in defi.receipt_cost_basis(rows).collect()] == [("o", "0xa::c::C", 5.0)]
