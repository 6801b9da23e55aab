"""Falling collateral equals a plain revaluation of every account."""

import random
from collections import defaultdict

import pytest

from chainlake.operators.lending_risk import DROPS, lending_stress


def test_every_fall_of_every_collateral_coin(spark):
    rng = random.Random(8)
    legs = [(f"a{rng.randrange(40)}", rng.choice(["collateral", "collateral", "debt"]), rng.choice("ABCD"), rng.uniform(0, 100))
            for _ in range(160)]
    legs += [("idle", "collateral", "E", 0.0), ("poor", "debt", "F", 5.0)]
    rows = lending_stress(spark.createDataFrame(legs, "account string, side string, coin string, value double")).collect()
    assert {(r.coin_type, r.drop_pct) for r in rows} == {(c, d) for c in "ABCDE" for d in DROPS}
    for r in rows:
        gaps, held = defaultdict(float), 0.0
        for account, side, coin, value in legs:
            value *= 1 - r.drop_pct / 100 if coin == r.coin_type else 1
            gaps[account] += value if side == "debt" else -value
            held += value if side == "collateral" and coin == r.coin_type else 0
        under = [g for g in gaps.values() if g > 0]
        assert (r.n_underwater, r.shortfall, r.collateral_usd) == (
            len(under), pytest.approx(sum(under)), pytest.approx(held))


def test_no_accounts(spark):
    assert lending_stress(spark.createDataFrame([], "account string, side string, coin string, value double")).count() == 0
