"""Concentrated-liquidity valuation, stakes, cost basis and net worth."""

import math

import pytest

from chainlake.operators import positions as pos

A = "0xaaa::a::A"
B = "0xbbb::b::B"
AS_OF = 1_700_000_000_000


@pytest.fixture
def inputs(spark):
    q64 = 2 ** 64
    pools = spark.createDataFrame(
        [("p1", "pool", A, 6, B, 6, str(int(math.sqrt(1.0001 ** 5) * q64)), 5)],
        "id string, pool string, token0 string, token0_decimal int, token1 string, token1_decimal int, "
        "sqrt_price string, tick int")
    feed = spark.createDataFrame([("f1", A, "A", "SUI", 2.0, AS_OF - 1), ("f2", B, "B", "SUI", 3.0, AS_OF - 22_000_000)],
                                 "id string, token_address string, token_symbol string, chain string, "
                                 "price double, timestamp bigint")
    positions = spark.createDataFrame(
        [("o1", "below", "pool", "1000000000", 10, 20, "1000000", "0", True),
         ("o1", "inside", "pool", "1000000000", 0, 10, "0", "0", False),
         ("o2", "above", "pool", "1000000000", -20, -10, "0", "0", False),
         ("o2", "above", "pool", "1000000000", -20, -10, "0", "0", False),
         ("o3", "nopool", "other", "1", 0, 1, "0", "0", False)],
        "owner string, position string, pool string, liquidity string, tick_lower int, tick_upper int, "
        "fee_owed_a string, fee_owed_b string, is_staked boolean")
    return positions, pools, feed


def test_clmm_ranges(spark, inputs):
    rows = {r.position: r for r in pos.positions_clmm(*inputs, AS_OF).collect()}
    assert set(rows) == {"below", "inside", "above"}
    below, inside, above = rows["below"], rows["inside"], rows["above"]
    # price below the range: all token A; above: all token B
    assert below.amount_b == 0 and below.amount_a > 0 and not below.in_range and below.tag == "Farming"
    assert above.amount_a == 0 and above.amount_b > 0 and not above.in_range
    assert inside.amount_a > 0 and inside.amount_b > 0 and inside.in_range
    assert inside.lower_price <= inside.current_price <= inside.upper_price
    L = 1e9
    lo, hi, s = 1.0001 ** 0, 1.0001 ** 5, 1.0001 ** 2.5
    assert inside.amount_a == pytest.approx(math.floor(L * (1 / s - 1 / hi)) / 1e6, rel=1e-9)
    assert inside.amount_b == pytest.approx(math.floor(L * (s - lo)) / 1e6, rel=1e-9)
    # B's only feed row is more than six hours old: price 0
    assert inside.value == pytest.approx(inside.amount_a * 2.0)
    assert below.fee_a == 1.0


def test_native_stake_sums_exactly(spark):
    stakes = spark.createDataFrame([("o", "v", "18446744073709551615", None), ("o", "v", "5", "10")],
                                   "owner string, validator string, principal string, estimated_reward string")
    feed = spark.createDataFrame([("f", "0x2::sui::SUI", "SUI", "SUI", 2.0, AS_OF)],
                                 "id string, token_address string, token_symbol string, chain string, "
                                 "price double, timestamp bigint")
    r = pos.positions_native_stake(stakes, feed, AS_OF).first()
    assert r.principal == pytest.approx(18446744073.70955162)
    assert r.reward == pytest.approx(1e-8) and r.price == 2.0 and r.type == "Stake" and not r.claimable


def test_cost_basis_income_and_net_worth(spark):
    ledger = spark.createDataFrame(
        [("t1", "o", "p", "Add", A, 2.0, 1.0, B, 3.0, 2.0), ("t2", "o", "p", "Remove", A, 1.0, 4.0, B, 0.0, 2.0),
         ("t3", "o", "p", "Fee", A, 0.5, 2.0, B, 0.25, 4.0), ("t3", "o", "p", "Fee", A, 0.5, 2.0, B, 0.0, 4.0)],
        "tx_hash string, owner string, position string, action string, token_a string, token_a_quality double, "
        "token_a_price double, token_b string, token_b_quality double, token_b_price double")
    basis = {r.token: r for r in pos.position_cost_basis(ledger).collect()}
    assert basis[A].net_amount == 1.0 and basis[A].net_value == -2.0
    assert basis[B].net_amount == 3.0 and basis[B].net_value == 6.0
    gas = spark.createDataFrame([("t1", 1_000_000_000), ("t3", 2_000_000_000)], "tx_hash string, gas_raw bigint") \
        .selectExpr("tx_hash", "cast(gas_raw as decimal(20,0)) as gas_raw")
    inc = pos.position_income(ledger, gas).first()
    assert (inc.fee_a, inc.fee_b, inc.fee_usd, inc.gas_native) == (1.0, 0.25, 3.0, 3.0)
    holdings = spark.createDataFrame([("o", 1.5), ("o", 2.5), ("w", 1.0)], "owner string, quote double")
    clmm = spark.createDataFrame([("o", 10.0), ("z", 4.0)], "owner string, value double")
    nw = {r.owner: r for r in pos.wallet_net_worth(holdings, clmm).collect()}
    assert (nw["o"].total_usd, nw["o"].n_objects, nw["o"].n_positions) == (14.0, 2, 1)
    assert (nw["z"].holdings_usd, nw["w"].positions_usd) == (0.0, 0.0)


def test_lp_positions_share_every_reserve(spark):
    as_of = 1_700_000_000_000
    pools = spark.createDataFrame(
        [("two", "Kriya", "0x1::lp::LP<X>", "1000", [(A, "500000"), (B, "40")]),
         ("many", "AftermathFinance", "0x1::lp::AF", "200", [(A, "1000"), (B, "3000"), ("0xccc::c::C", "5000000000")]),
         ("empty", "Kriya", "0x1::lp::NONE", "0", [(A, "1")])],
        "pool string, exchange_name string, lp_type string, lp_supply string, reserves array<struct<coin_type:string,amount:string>>")
    held = [("o", "0x1::lp::LP<X>", "100"), ("o", "0x1::lp::LP<X>", "150"), ("w", "0x1::lp::LP<X>", "500"),
            ("o", "0x1::lp::AF", "50"), ("o", A, "7"), ("o", "0x1::lp::LP<X>", "0")]
    coins = spark.createDataFrame([(f"c{i}", *row) for i, row in enumerate(held)],
                                  "object_id string, owner string, coin_type string, balance string")
    tokens = spark.createDataFrame([("1", A, 3), ("2", B, 0)], "id string, token_address string, token_decimals int")
    feed = spark.createDataFrame([("f1", A, "A", "SUI", 2.0, as_of), ("f2", B, "B", "SUI", 10.0, as_of)],
                                 "id string, token_address string, token_symbol string, chain string, price double, timestamp bigint")
    decimals, price = {A: 3, B: 0, "0xccc::c::C": 9}, {A: 2.0, B: 10.0}
    got = {(r.owner, r.pool): r for r in pos.value_lp_positions(coins, pools, tokens, feed, as_of).collect()}
    want = {("o", "two"): 250, ("w", "two"): 500, ("o", "many"): 50}
    assert set(got) == set(want)
    for pool in pools.collect():
        for (owner, name), balance in want.items():
            if name != pool.pool:
                continue
            share = balance / int(pool.lp_supply)
            amounts = [share * int(r.amount) / 10 ** decimals[r.coin_type] for r in pool.reserves]
            r = got[owner, name]
            assert r.share == pytest.approx(share) and r.protocol == pool.exchange_name
            assert [t.token for t in r.tokens] == [x.coin_type for x in pool.reserves]
            assert [t.amount for t in r.tokens] == pytest.approx(amounts)
            assert r.value == pytest.approx(sum(a * price.get(x.coin_type, 0) for a, x in zip(amounts, pool.reserves)))
    assert {r.pool for r in pos.value_lp_positions(coins, pools, tokens, feed, as_of, "Kriya").collect()} == {"two"}


def test_position_profit_against_cost_and_against_holding(spark):
    valued = spark.createDataFrame([("o", "p", "pool", A, B, 100.0, 1.0, 2.0, 3.0, 5.0), ("o", "new", "pool", A, B, 8.0, 0.0, 0.0, 3.0, 5.0)],
                                   "owner string, position string, pool string, token0 string, token1 string, value double, "
                                   "fee_a double, fee_b double, price_a double, price_b double")
    basis = spark.createDataFrame([("o", "p", A, 10.0, 20.0), ("o", "p", B, 4.0, 50.0)],
                                  "owner string, position string, token string, net_amount double, net_value double")
    income = spark.createDataFrame([("p", 7.0, 0.5)], "position string, fee_usd double, gas_native double")
    rows = {r.position: r for r in pos.position_pnl(valued, basis, income).collect()}
    fees = 1.0 * 3.0 + 2.0 * 5.0 + 7.0
    p = rows["p"]
    assert (p.current_value, p.fees_usd, p.value_provided, p.hold_value, p.gas_native) == (100.0, fees, 70.0, 10 * 3.0 + 4 * 5.0, 0.5)
    assert (p.pnl_vs_provided, p.pnl_vs_hold) == (100 + fees - 70, 100 + fees - 50)
    assert (rows["new"].pnl_vs_provided, rows["new"].pnl_vs_hold) == (8.0, 8.0)


def test_cost_basis_of_every_kind_of_ledger(spark):
    pairs = spark.createDataFrame(
        [("o", "p", "X", "Add", A, 2.0, 3.0, "", 1.0, 1.0), ("o", "p", "X", "Remove", A, 0.5, 4.0, B, 0.0, 2.0),
         ("o", "p", "X", "Fee", A, 9.0, 1.0, B, 9.0, 1.0)],
        "owner string, position string, protocol string, action string, token_a string, token_a_quality double, "
        "token_a_price double, token_b string, token_b_quality double, token_b_price double")
    single = spark.createDataFrame(
        [("o", "q", "Y", "Add", "0x00aaa::a::A", 5.0, 2.0, "0xreceipt", 4.0, 1.0), ("o", "q", "Y", "Remove", "0xreceipt", 4.0, 1.0, "aaa::a::A", 6.0, 3.0)],
        "owner string, position string, protocol string, action string, token_input string, token_input_quality double, "
        "token_input_price double, token_output string, token_output_quality double, token_output_price double")
    legs = "array<struct<amount:double,value:double,token:string>>"
    many = spark.createDataFrame([("o", "pool", "Z", "Add", [(1.0, 7.0, A), (2.0, 8.0, B)], [])],
                                 f"owner string, pool string, protocol string, action string, token_input {legs}, token_output {legs}")
    moved = pos.provided_legs(pairs).unionByName(pos.provided_legs(single)).unionByName(pos.provided_legs(many, "pool"))
    got = {(r.protocol, r.position, r.token): (r.net_amount, r.net_value, r.n_legs) for r in pos.protocol_cost_basis(moved).collect()}
    assert got == {("X", "p", A): (1.5, 4.0, 2), ("X", "p", B): (0.0, 0.0, 1), ("Y", "q", A): (-1.0, -8.0, 2),
                   ("Z", "pool", A): (1.0, 7.0, 1), ("Z", "pool", B): (2.0, 8.0, 1)}


def test_nft_collections_rules(spark):
    from chainlake.operators.nft import nft_collections
    nfts = spark.createDataFrame(
        [("o", "0x2", "0xm::c::Fud", "Fuddies #9999", "ipfs://X"),
         ("o", "0x1", "0xm::c::Fud", "Fuddies #1", "https://img/1")],
        "owner string, object_id string, type string, name string, image_url string")
    r = nft_collections(nfts).first()
    assert r.collection_name == "Fuddies " and r.image == "https://img/1" and r.n_items == 2
    assert [i.token_id for i in r.items] == ["1", "9999"] and r.floor_price == 0.0
    one = nft_collections(nfts.where("object_id = '0x2'")).first()
    assert one.image == "https://ipfs.io/ipfs/X"
