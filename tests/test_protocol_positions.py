"""Protocol positions from hand-built state snapshots."""

import pytest

from chainlake import registry as R
from chainlake.operators import protocol_positions as pp

AS_OF = 1_700_000_000_000
A = "0xaaa::a::A"


@pytest.fixture
def market(spark):
    feed = spark.createDataFrame(
        [("f1", A, "A", "SUI", 2.0, AS_OF), ("f2", R.NATIVE_COIN, "SUI", "SUI", 1.0, AS_OF),
         ("f3", R.CETUS_COIN, "CETUS", "SUI", 0.5, AS_OF), ("f4", R.SCA_COIN, "SCA", "SUI", 4.0, AS_OF)],
        "id string, token_address string, token_symbol string, chain string, price double, timestamp bigint")
    tokens = spark.createDataFrame([("t1", A, 3)], "id string, token_address string, token_decimals int")
    return feed, tokens


def test_indexed_lending_borrows_carry_supplies(spark, market):
    feed, tokens = market
    reserves = spark.createDataFrame([(A, str(10 ** 27), str(2 * 10 ** 27))],
                                     "coin_type string, supply_index string, borrow_index string")
    balances = spark.createDataFrame(
        [("w1", A, "supply", str(5 * 10 ** 9)), ("w1", A, "borrow", str(10 ** 9)),
         ("w2", A, "supply", str(10 ** 9)), ("w2", "0xother::o::O", "supply", str(10 ** 9))], "owner string, coin_type string, side string, scaled_balance string")
    found = pp.positions_indexed_lending(balances, reserves, tokens, feed, AS_OF).collect()
    # A coin without a reserve is still held.
    unknown, = [r for r in found if r.position == "0xother::o::O"]
    assert (unknown.owner, unknown.type, unknown.value) == ("w2", "Lending", 0.0)
    rows = {(r.owner, r.type): r for r in found if r is not unknown}
    assert set(rows) == {("w1", "Borrow"), ("w2", "Lending")}
    b = rows[("w1", "Borrow")]
    assert b.tokens[0].amount == pytest.approx(2.0) and b.input[0].amount == pytest.approx(5.0)
    assert rows[("w2", "Lending")].value == pytest.approx(2.0) and b.health == 10.0
    assert b.shared_collateral == pytest.approx(10.0) and b.debt_value == pytest.approx(4.0)


def test_farm_reward_formula(spark, market):
    farms = spark.createDataFrame([("f", "1000", AS_OF - 10, "100", 5, "50")],
                                  "farm_id string, cumulative_unit string, last_harvest_time bigint, "
                                  "reward_amount string, reward_interval bigint, total_weight string")
    stakes = spark.createDataFrame([("o", "p", "f", "10", "400")],
                                   "owner string, position string, farm_id string, stake_weight string, start_unit string")
    r = pp.farm_reward(farms, stakes, AS_OF).first()
    emitted = 10 * 100 // 5
    assert r.reward_units == pytest.approx(10 * ((1000 - 400) + emitted * 2 ** 64 / 50) / 2 ** 64)


def test_receipt_spool_obligation_and_escrow(spark, market):
    feed, tokens = market
    coins = spark.createDataFrame([("o", "0xm::reserve::MarketCoin<0xaaa::a::A>", "2000"),
                                   ("o", "0xm::reserve::MarketCoin<0xaaa::a::A>", "0"),
                                   ("o", A, "5")], "owner string, coin_type string, balance string")
    markets = spark.createDataFrame([(A, 1.5)], "coin_type string, conversion_rate double")
    basis = spark.createDataFrame([("o", A, 1.0)], "owner string, coin string, cost double")
    r = pp.positions_receipt_lending(coins, markets, basis, tokens, feed, AS_OF, "::reserve::MarketCoin<").first()
    assert r.tokens[0].amount == pytest.approx(3.0) and r.value == pytest.approx(6.0)
    assert r["yield"] == pytest.approx(5.0)
    spools = spark.createDataFrame([("o", A, "1", "1000", R.NATIVE_COIN, "2000000000"), ("o", A, "0", "9", A, "1")],
                                   "owner string, coin_type string, supplied string, staked string, "
                                   "reward_coin_type string, claimable string")
    s = pp.positions_spool(spools, tokens, feed, AS_OF).collect()
    assert len(s) == 1 and s[0].value == pytest.approx(1.0 * 2.0 + 2.0 * 1.0)
    obl = spark.createDataFrame([("o", "ob", "collateral", A, "3000", 0.7), ("o", "ob", "debt", A, "1000", 0.7),
                                 ("o", "ob", "debt", A, "0", 0.7)],
                                "owner string, obligation string, side string, coin_type string, amount string, "
                                "risk_level double")
    ob = pp.positions_obligation(obl, tokens, feed, AS_OF).first()
    assert len(ob.input) == 1 and len(ob.tokens) == 1 and ob.value == pytest.approx(4.0) and ob.health == 0.7
    locks = spark.createDataFrame([("o", "k", "3000000000", 1_800_000_000)],
                                  "owner string, position string, amount string, unlock_at bigint")
    ve = pp.positions_vote_escrow(locks, feed, AS_OF).first()
    assert ve.value == pytest.approx(12.0) and ve.end_time.year == 2027


def test_dividend_stake(spark, market):
    feed, tokens = market
    locks = spark.createDataFrame([("o", "lock1", "4000000000", 1_800_000_000)],
                                  "owner string, position string, amount string, unlock_at bigint")
    divs = spark.createDataFrame([("lock1", 1, A, "1000"), ("lock1", 2, A, "500")],
                                 "position string, period int, coin_type string, amount string")
    r = pp.positions_dividend_stake(locks, divs, feed, tokens, AS_OF).first()
    assert r.tokens[0].amount == 4.0 and r.rewards[0].amount == pytest.approx(1.5)
    assert r.value == pytest.approx(4.0 * 0.5 + 1.5 * 2.0)


def test_lending_balances_from_ledger(spark, market):
    feed, tokens = market
    cols = ("owner string, action string, token_input string, token_input_quality double, "
            "token_output string, token_output_quality double")
    ledger = spark.createDataFrame([
        ("w1", "Add", A, 5.0, "", 0.0), ("w1", "Add", "0xaaa::a::A", 1.5, "", 0.0),
        ("w1", "Remove", "", 0.0, A, 2.0), ("w1", "Borrow", "", 0.0, A, 1.0),
        ("w1", "Repay", A, 0.25, "", 0.0),
        ("w2", "Add", A, 1.0, "", 0.0), ("w2", "Remove", "", 0.0, A, 1.0),
        ("w3", "Add", "", None, "", 0.0), ("w3", "Borrow", "", 0.0, R.NATIVE_COIN, 2.0)], cols)
    got = {(r.owner, r.coin_type, r.side): r.scaled_balance
           for r in pp.lending_balances_from_ledger(ledger).collect()}
    # Brute force: signed flows per (owner, coin, side) at nine decimals.
    assert got == {("w1", A, "supply"): "4500000000", ("w1", A, "borrow"): "750000000",
                   ("w3", R.NATIVE_COIN, "borrow"): "2000000000"}
    pos = pp.positions_indexed_lending(pp.lending_balances_from_ledger(ledger), None, tokens, feed, AS_OF)
    rows = {(r.owner, r.type): r for r in pos.collect()}
    assert set(rows) == {("w1", "Borrow"), ("w3", "Borrow")}
    assert rows[("w1", "Borrow")].input[0].amount == pytest.approx(4.5)
    assert rows[("w1", "Borrow")].value == pytest.approx(-0.75 * 2.0)


def test_positions_worth_nothing_are_kept(spark, market):
    feed, tokens = market
    reserves = spark.createDataFrame([(A, str(10 ** 27), str(10 ** 27))], "coin_type string, supply_index string, borrow_index string")
    balances = spark.createDataFrame(
        [("zero", A, "supply", "0"), ("owes", A, "borrow", "0"), ("both", A, "borrow", "0"), ("both", A, "supply", str(10 ** 9))],
        "owner string, coin_type string, side string, scaled_balance string")
    rows = {(r.owner, r.type): r.value for r in pp.positions_indexed_lending(balances, reserves, tokens, feed, AS_OF).collect()}
    assert rows == {("zero", "Lending"): 0.0, ("owes", "Borrow"): 0.0, ("both", "Lending"): pytest.approx(2.0)}

    pools = spark.createDataFrame([("0xlp", "pool", "100", [(A, "5000")])],
                                  "lp_type string, pool string, lp_supply string, reserves array<struct<coin_type:string,amount:string>>")
    farms = spark.createDataFrame([("f", str(2 ** 65), AS_OF, "0", 5, "50")],
                                  "farm_id string, cumulative_unit string, last_harvest_time bigint, reward_amount string, "
                                  "reward_interval bigint, total_weight string")
    stakes = spark.createDataFrame([("o", "known", "f", "0xlp", "10", "1000000000", "0", "0"), ("o", "new", "f", "0xnew", "10", "1000000000", "0", "0")],
                                   "owner string, position string, farm_id string, lp_type string, amount string, "
                                   "stake_weight string, start_unit string, lock_until string")
    farmed = {r.position: r for r in pp.positions_amm_farm(stakes, farms, pools, tokens, feed, AS_OF).collect()}
    assert farmed["known"].tokens[0].amount == pytest.approx(0.5)
    # The reward of a stake does not depend on knowing its pool.
    assert farmed["new"].tokens == [] and farmed["new"].rewards[0].amount == pytest.approx(2.0)

    staked = spark.createDataFrame([("o", "p", "0xnew", "10", "1", "2")],
                                   "owner string, position string, lp_type string, amount string, lock_start string, lock_duration string")
    rewards = spark.createDataFrame([("p", A, "3000", "0")], "position string, coin_type string, owed string, earned string")
    kept = pp.positions_cfmm_farm(staked, pools, rewards, tokens, feed, AS_OF).first()
    assert kept.tokens == [] and kept.rewards[0].amount == pytest.approx(3.0)
