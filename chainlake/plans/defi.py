"""DeFi position jobs over the lake's protocol state snapshots.

Every job takes ``(spark, root)`` and values the positions of all wallets
at once, at prices of the snapshot's instant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake import registry as R
from chainlake.functions import canonical_coin, raw_digits, scale_raw
from chainlake.operators import positions as pos
from chainlake.operators import protocol_positions as pp
from chainlake.operators.dims import checked_broadcast, first_per_key, token_decimals
from chainlake.operators.lending_risk import lending_stress
from chainlake.operators.prices import latest_prices
from chainlake.plans.jobs import POSITIONS_AS_OF
from chainlake.sources import Lake

MARKET_COIN = "::reserve::MarketCoin<"


def _held(lake: Lake, protocol: str, *kinds: str) -> DataFrame:
    return lake.protocol_positions.where((F.col("protocol") == protocol) & F.col("kind").isin(*kinds))


def _markets(lake: Lake, protocol: str) -> DataFrame:
    return lake.protocol_markets.where(F.col("protocol") == protocol)


def _priced_by(lake: Lake) -> tuple[DataFrame, DataFrame, int]:
    return lake.tokens, lake.price_feeds, POSITIONS_AS_OF


def _lp_positions(spark: SparkSession, root: str, exchange: str | None, kind: str) -> DataFrame:
    lake = Lake(spark, root)
    return pos.value_lp_positions(lake.receipt_coins, lake.pools, *_priced_by(lake), exchange, kind)


def positions_amm(spark: SparkSession, root: str) -> DataFrame:
    """LP coins of the spot DEX in wallets, as their share of each pool reserve."""
    return _lp_positions(spark, root, "Kriya", "AMM")


def positions_cfmm(spark: SparkSession, root: str) -> DataFrame:
    """LP coins of multi-asset pools in wallets, as their share of each pool coin."""
    return _lp_positions(spark, root, "AftermathFinance", "CFMM")


def positions_amm_farm(spark: SparkSession, root: str) -> DataFrame:
    """Farmed LP coins with the native reward accrued since they were staked."""
    lake = Lake(spark, root)
    stakes = _held(lake, "Kriya", "farm").select(
        "owner", "position", F.col("market").alias("farm_id"), F.col("coin_type").alias("lp_type"), "amount",
        "stake_weight", "start_unit", "lock_until")
    farms = _markets(lake, "Kriya").select(
        F.col("market").alias("farm_id"), "cumulative_unit", "last_harvest_time", "reward_amount",
        "reward_interval", "total_weight")
    return pp.positions_amm_farm(stakes, farms, lake.pools, *_priced_by(lake))


def positions_cfmm_farm(spark: SparkSession, root: str) -> DataFrame:
    """Staked multi-asset LP coins with claimable and earned rewards."""
    lake = Lake(spark, root)
    held = _held(lake, "AftermathFinance", "farm")
    stakes = held.select("owner", "position", F.col("coin_type").alias("lp_type"), "amount", "lock_start",
                         "lock_duration")
    return pp.positions_cfmm_farm(stakes, lake.pools, held.select("position", F.inline("rewards")),
                                  *_priced_by(lake))


def positions_dividend_stake(spark: SparkSession, root: str) -> DataFrame:
    """Governance-token locks with their dividends of all periods."""
    lake = Lake(spark, root)
    locks = _held(lake, "CETUS", "lock")
    dividends = locks.select("position", F.inline("rewards")).withColumnRenamed("owed", "amount")
    return pp.positions_dividend_stake(locks.select("owner", "position", "coin_type", "amount", "unlock_at"),
                                       dividends, lake.price_feeds, lake.tokens, POSITIONS_AS_OF)


def positions_indexed_lending(spark: SparkSession, root: str) -> DataFrame:
    """Supplies and borrows grown by their reserve's index."""
    lake = Lake(spark, root)
    balances = _held(lake, "Navi", "supply", "borrow").select(
        "owner", "coin_type", F.col("kind").alias("side"), F.col("amount").alias("scaled_balance"))
    return pp.positions_indexed_lending(balances, _markets(lake, "Navi"), *_priced_by(lake))


def receipt_cost_basis(lending_ledger: DataFrame) -> DataFrame:
    """USD paid in less USD taken out per wallet and lent coin: deposits
    count their input leg, redemptions their output leg."""
    added = F.col("action") == "Add"
    coin = F.when(added, F.col("token_input")).otherwise(F.col("token_output"))
    usd = F.when(added, F.col("token_input_quality") * F.col("token_input_price")) \
        .otherwise(-F.col("token_output_quality") * F.col("token_output_price"))
    return lending_ledger.where(F.col("action").isin("Add", "Remove")) \
        .groupBy("owner", canonical_coin(coin).alias("coin")).agg(F.sum(usd).alias("cost"))


def positions_receipt_lending(spark: SparkSession, root: str) -> DataFrame:
    """Receipt coins in wallets at their market's conversion rate, with the
    yield over what was paid for them."""
    lake = Lake(spark, root)
    basis = receipt_cost_basis(lake.lending_ledger.where(F.col("protocol") == "Scallop"))
    return pp.positions_receipt_lending(lake.receipt_coins, _markets(lake, "Scallop"), basis, *_priced_by(lake),
                                        MARKET_COIN)


def _legs(column: str, side: str) -> Column:
    return F.transform(column, lambda x: F.struct(F.lit(side).alias("side"), x["coin_type"].alias("coin_type"),
                                                  x["amount"].alias("amount")))


def lending_stress_test(spark: SparkSession, root: str) -> DataFrame:
    """Which lending accounts a fall of one collateral coin leaves owing more than they hold.

    An obligation is an account of its own; the indexed balances of a wallet
    are one account together."""
    lake = Lake(spark, root)
    prices = latest_prices(lake.price_feeds).where(F.col("chain") == R.CHAIN).select(F.col("token_address").alias("coin"), "price")
    raw = F.coalesce(raw_digits("amount"), F.lit("0"))
    legs = F.concat(_legs("collaterals", "collateral"), _legs("debts", "debt"))
    obligations = _held(lake, "Scallop", "obligation").select(F.concat(F.lit("o:"), "position").alias("account"), F.inline(legs)) \
        .withColumn("coin", canonical_coin("coin_type")).join(checked_broadcast(token_decimals(lake.tokens)), "coin", "left") \
        .select("account", "side", "coin", scale_raw(raw, F.coalesce("decimals", F.lit(9))).alias("units"))
    reserves = first_per_key(_markets(lake, "Navi").withColumn("coin", canonical_coin("coin_type")), ["coin"], ["market"]) \
        .select("coin", "supply_index", "borrow_index")
    supplied = F.col("kind") == "supply"
    index = F.when(supplied, F.col("supply_index")).otherwise(F.col("borrow_index")).try_cast("double")
    balances = _held(lake, "Navi", "supply", "borrow").withColumn("coin", canonical_coin("coin_type")) \
        .join(checked_broadcast(reserves), "coin", "left") \
        .select(F.concat(F.lit("w:"), "owner").alias("account"), F.when(supplied, "collateral").otherwise("debt").alias("side"), "coin",
                (raw.cast("double") * F.coalesce(index, F.lit(1e27)) / pp.E36).alias("units"))
    valued = obligations.unionByName(balances).join(checked_broadcast(prices), "coin", "left")
    return lending_stress(valued.select("account", "side", "coin", (F.col("units") * F.coalesce("price", F.lit(0.0))).alias("value")))


def positions_obligation_and_spool(spark: SparkSession, root: str) -> DataFrame:
    """Obligations with collaterals, debts and risk; staked spools with their
    claimable reward; vote-escrow locks."""
    lake = Lake(spark, root)
    legs = F.concat(_legs("collaterals", "collateral"), _legs("debts", "debt"))
    obligations = _held(lake, "Scallop", "obligation").select(
        "owner", F.col("position").alias("obligation"), "risk_level", F.inline_outer(legs))
    reward = F.get("rewards", F.lit(0))
    spools = _held(lake, "Scallop", "spool").select(
        "owner", "position", "coin_type", "supplied", F.col("amount").alias("staked"),
        reward["coin_type"].alias("reward_coin_type"), reward["owed"].alias("claimable"))
    locks = _held(lake, "Scallop", "lock").select("owner", "position", "coin_type", "amount", "unlock_at")
    return pos.portfolio([pp.positions_obligation(obligations, *_priced_by(lake)),
                          pp.positions_spool(spools, *_priced_by(lake)),
                          pp.positions_vote_escrow(locks, lake.price_feeds, POSITIONS_AS_OF)])


def portfolio(spark: SparkSession, root: str, stakes: DataFrame, protocol: str | None = None) -> DataFrame:
    """Every kind of DeFi position of every wallet in one wide table.

    ``stakes`` is a snapshot of native stake objects (owner, validator,
    principal, estimated_reward)."""
    lake = Lake(spark, root)
    clmm = pos.positions_clmm(lake.clmm_positions, lake.pools, lake.price_feeds, POSITIONS_AS_OF)
    native = pos.positions_native_stake(stakes, lake.price_feeds, POSITIONS_AS_OF)
    state = [job(spark, root) for job in (
        positions_amm_farm, positions_cfmm_farm, positions_dividend_stake, positions_indexed_lending,
        positions_receipt_lending, positions_obligation_and_spool)]
    return pos.portfolio([pos.clmm_as_portfolio(clmm, lake.pools), pos.stake_as_portfolio(native),
                          _lp_positions(spark, root, None, "LP"), *state], protocol)


def defi_balance_sheet(spark: SparkSession, root: str, stakes: DataFrame) -> DataFrame:
    """Assets, claimable rewards and debts in USD per wallet and protocol."""
    return pos.balance_sheet(portfolio(spark, root, stakes))
