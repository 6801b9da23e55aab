"""DeFi ledgers: 45 protocol handlers compiled to column expressions.

Each handler maps one event topic to an action with up to two legs
(token, raw amount, how to scale it, whether to price it).  All handlers
of a ledger decode in one pass over the events; legs are then scaled by
token decimals, priced by the feed at event time (backward as-of join,
6 hours), given the transaction's gas fee, and a stable id.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions import (
    as_long, canonical_coin, is_json_object, raw_digits, scale_raw, with_hex_prefix,
)
from chainlake.functions.movetypes import type_args
from chainlake.operators.dims import checked_broadcast, fence, pool_dim, token_decimals
from chainlake.operators.events import EVENT_KEY, dedupe_events, normalize_events
from chainlake.operators.prices import price_asof
from chainlake.operators.trades import attach_gas_fee, trade_id
from chainlake import registry as R

P = Callable[[str], Column]

# Payload fields read by the handlers; numbers, booleans and nested
# objects land as text (nested token structs are read by their 'name').
_TEXT_FIELDS = (
    "pool", "position", "amount_a", "amount_b", "tick_lower", "tick_upper", "tick_lower_index",
    "tick_upper_index", "reward_index", "amount", "pool_id", "amount_x", "amount_y", "lsp_minted",
    "lsp_burned", "coin_x", "coin_y", "liquidity", "token_x_name", "token_y_name",
    "token_x_amount_in", "token_y_amount_in", "token_x_amount_out", "token_y_amount_out",
    "lsp_balance", "is_added", "x_amount", "y_amount", "lsp_amount", "lp_coins_minted",
    "lp_coins_burned", "deposit_asset", "deposit_amount", "mint_asset", "mint_amount", "burn_asset",
    "burn_amount", "withdraw_asset", "withdraw_amount", "obligation", "borrow_fee", "asset",
    "spool_account_id", "rewards_type", "rewards", "validator_address", "principal_amount",
    "reward_amount", "cetus_amount", "clmm_position_id", "share", "rewarder_type", "staking_type",
    "stake_amount", "unstake_amount", "ve_sca_key", "locked_sca_amount", "farm_id",
    "staked_position_id", "staked_type", "staked_amount", "staker_address",
)
_ARRAY_FIELDS = ("types", "deposits", "withdrawn", "reward_types", "reward_amounts")
LEDGER_PAYLOAD = ", ".join([f"{f} string" for f in _TEXT_FIELDS]
                           + [f"{f} array<string>" for f in _ARRAY_FIELDS])

ZERO = "0"


@dataclass(frozen=True)
class Leg:
    """One side of a ledger row.  ``scale`` is 'pool_a' / 'pool_b' (pool
    decimals), 'token' (token table, default 9), 'fixed9', 'raw' (unscaled)
    or 'underlying' (the other leg's token decimals); ``priced`` False
    stores price 0; 'native' prices at the gas quote."""
    token: Callable[[P], Column] | None = None
    amount: Callable[[P], Column] | None = None
    scale: str = "token"
    priced: bool | str = True


@dataclass(frozen=True)
class Handler:
    name: str
    ledger: str
    protocol: str
    topic: str
    action: Callable[[P], Column] | str
    position: Callable[[P], Column]
    leg1: Leg = field(default_factory=Leg)
    leg2: Leg = field(default_factory=Leg)
    pool: Callable[[P], Column] | None = None
    pool_lookup: Callable[[P], Column] | None = None
    lp_amount: Callable[[P], Column] | None = None
    ticks: tuple[Callable[[P], Column], Callable[[P], Column]] | None = None
    input_type: str | None = None
    exact: bool = False
    sibling: str | None = None


def _name(field_name: str) -> Callable[[P], Column]:
    return lambda p: with_hex_prefix(F.get_json_object(p(field_name), "$.name"))


def _f(field_name: str) -> Callable[[P], Column]:
    return lambda p: p(field_name)


def _lit(v: str) -> Callable[[P], Column]:
    return lambda p: F.lit(v)


def _bits(field_name: str) -> Callable[[P], Column]:
    return lambda p: F.get_json_object(p(field_name), "$.bits")


def _pool_tokens() -> tuple[Callable[[P], Column], Callable[[P], Column]]:
    return (lambda p: F.col("_token0")), (lambda p: F.col("_token1"))


def _targ(i: int) -> Callable[[P], Column]:
    return lambda p: F.get(F.col("_targs"), i)


def _sibling_token() -> Callable[[P], Column]:
    return lambda p: with_hex_prefix(F.col("_sibling_pool"))


T0, T1 = _pool_tokens()
CLMM, AMM, CFMM, LENDING, STAKE = "clmm", "amm", "cfmm", "lending", "stake"
NATIVE = _lit(R.NATIVE_COIN)


def _h(*args, **kw) -> Handler:
    return Handler(*args, **kw)


HANDLERS: list[Handler] = [
    # Concentrated-liquidity positions of the first DEX (1-5).
    _h("cetus_open", CLMM, "CETUS", f"{R.CETUS_CLMM}::pool::OpenPositionEvent", "Mint", _f("position"),
       Leg(T0, _lit(ZERO), "pool_a", False), Leg(T1, _lit(ZERO), "pool_b", False), pool=_f("pool"),
       pool_lookup=_f("pool"), ticks=(_bits("tick_lower"), _bits("tick_upper"))),
    _h("cetus_add", CLMM, "CETUS", f"{R.CETUS_CLMM}::pool::AddLiquidityEvent", "Add", _f("position"),
       Leg(T0, _f("amount_a"), "pool_a"), Leg(T1, _f("amount_b"), "pool_b"), pool=_f("pool"),
       pool_lookup=_f("pool"), ticks=(_bits("tick_lower"), _bits("tick_upper"))),
    _h("cetus_remove", CLMM, "CETUS", f"{R.CETUS_CLMM}::pool::RemoveLiquidityEvent", "Remove",
       _f("position"), Leg(T0, _f("amount_a"), "pool_a"), Leg(T1, _f("amount_b"), "pool_b"),
       pool=_f("pool"), pool_lookup=_f("pool"), ticks=(_bits("tick_lower"), _bits("tick_upper"))),
    _h("cetus_fee", CLMM, "CETUS", f"{R.CETUS_CLMM}::pool::CollectFeeEvent", "Fee", _f("position"),
       Leg(T0, _f("amount_a"), "pool_a"), Leg(T1, _f("amount_b"), "pool_b"), pool=_f("pool"),
       pool_lookup=_f("pool")),
    _h("cetus_close", CLMM, "CETUS", f"{R.CETUS_CLMM}::pool::ClosePositionEvent", "Close",
       _f("position"), Leg(T0, _lit(ZERO), "pool_a", False), Leg(T1, _lit(ZERO), "pool_b", False),
       pool=_f("pool"), pool_lookup=_f("pool")),
    # Concentrated liquidity of the second DEX (6-8); the pool is the position.
    _h("turbos_mint", CLMM, "TurbosFinance", f"{R.TURBOS}::pool::MintEvent", "Mint", _f("pool"),
       Leg(T0, _f("amount_a"), "pool_a"), Leg(T1, _f("amount_b"), "pool_b"), pool=_f("pool"),
       pool_lookup=_f("pool"), ticks=(_bits("tick_lower_index"), _bits("tick_upper_index"))),
    _h("turbos_decrease", CLMM, "TurbosFinance", f"{R.TURBOS}::position_manager::DecreaseLiquidityEvent",
       "Remove", _f("pool"), Leg(T0, _f("amount_a"), "pool_a"), Leg(T1, _f("amount_b"), "pool_b"),
       pool=_f("pool"), pool_lookup=_f("pool")),
    _h("turbos_reward", CLMM, "TurbosFinance", f"{R.TURBOS}::position_manager::CollectRewardEvent",
       "Fee", _f("pool"),
       Leg(T0, lambda p: F.when(p("reward_index") == "0", p("amount")).otherwise(F.lit(ZERO)), "pool_a"),
       Leg(T1, lambda p: F.when(p("reward_index") == "0", F.lit(ZERO)).otherwise(p("amount")), "pool_b"),
       pool=_f("pool"), pool_lookup=_f("pool")),
    # Two-asset AMM liquidity (9-15).
    _h("kriya_add", AMM, "Kriya", f"{R.KRIYA}::spot_dex::LiquidityAddedEvent", "Add", _f("pool_id"),
       Leg(T0, _f("amount_x"), "pool_a"), Leg(T1, _f("amount_y"), "pool_b"), pool=_f("pool_id"),
       pool_lookup=_f("pool_id"), lp_amount=_f("lsp_minted")),
    _h("kriya_remove", AMM, "Kriya", f"{R.KRIYA}::spot_dex::LiquidityRemovedEvent", "Remove",
       _f("pool_id"), Leg(T0, _f("amount_x"), "pool_a"), Leg(T1, _f("amount_y"), "pool_b"),
       pool=_f("pool_id"), pool_lookup=_f("pool_id"), lp_amount=_f("lsp_burned")),
    _h("flowx_add", AMM, "FlowX", f"{R.FLOWX_V2}::pair::LiquidityAdded", "Add",
       lambda p: F.coalesce(F.col("_pair_lp"), F.lit("")),
       Leg(lambda p: with_hex_prefix(p("coin_x")), _f("amount_x")),
       Leg(lambda p: with_hex_prefix(p("coin_y")), _f("amount_y")),
       pool=lambda p: F.coalesce(F.col("_pair_pool"), F.lit("")), lp_amount=_f("liquidity")),
    _h("flowx_remove", AMM, "FlowX", f"{R.FLOWX_V2}::pair::LiquidityRemoved", "Remove",
       lambda p: F.coalesce(F.col("_pair_lp"), F.lit("")),
       Leg(lambda p: with_hex_prefix(p("coin_x")), _f("amount_x")),
       Leg(lambda p: with_hex_prefix(p("coin_y")), _f("amount_y")),
       pool=lambda p: F.coalesce(F.col("_pair_pool"), F.lit("")), lp_amount=_f("liquidity")),
    _h("bluemove_add", AMM, "BlueMove", f"{R.BLUEMOVE}::swap::Add_Liquidity_Pool", "Add", _f("pool_id"),
       Leg(lambda p: with_hex_prefix(p("token_x_name")), _f("token_x_amount_in")),
       Leg(lambda p: with_hex_prefix(p("token_y_name")), _f("token_y_amount_in")),
       pool=_f("pool_id"), lp_amount=_f("lsp_balance")),
    _h("bluemove_remove", AMM, "BlueMove", f"{R.BLUEMOVE}::swap::Remove_Liqidity_Pool", "Remove",
       _f("pool_id"), Leg(lambda p: with_hex_prefix(p("token_x_name")), _f("token_x_amount_out")),
       Leg(lambda p: with_hex_prefix(p("token_y_name")), _f("token_y_amount_out")),
       pool=_f("pool_id"), lp_amount=_lit(ZERO)),
    _h("suiswap_liquidity", AMM, "SuiSwap", f"{R.SUISWAP}::pool::LiquidityEvent",
       lambda p: F.when(p("is_added") == "true", "Add").otherwise("Remove"), _lit("SuiSwap"),
       Leg(_targ(0), _f("x_amount")), Leg(_targ(1), _f("y_amount")), pool=_lit("SuiSwap"),
       lp_amount=_f("lsp_amount")),
    # Multi-asset pools (16-17): legs come from parallel lists.
    _h("aftermath_deposit", CFMM, "AftermathFinance", f"{R.AFTERMATH_POOLS}::events::DepositEvent", "Add",
       _f("pool_id"), pool=_f("pool_id"), lp_amount=_f("lp_coins_minted")),
    _h("aftermath_withdraw", CFMM, "AftermathFinance", f"{R.AFTERMATH_POOLS}::events::WithdrawEvent",
       "Remove", _f("pool_id"), pool=_f("pool_id"), lp_amount=_f("lp_coins_burned")),
    # Indexed-balance lending (18-21): the token comes from a sibling pool event.
    _h("navi_deposit", LENDING, "Navi", f"{R.NAVI}::lending::DepositEvent", "Add",
       lambda p: canonical_coin(with_hex_prefix(F.col("_sibling_pool"))),
       Leg(_sibling_token(), _f("amount")), Leg(), exact=True, sibling=R.NAVI_POOL_DEPOSIT),
    _h("navi_withdraw", LENDING, "Navi", f"{R.NAVI}::lending::WithdrawEvent", "Remove",
       lambda p: canonical_coin(with_hex_prefix(F.col("_sibling_pool"))),
       Leg(), Leg(_sibling_token(), _f("amount")), exact=True, sibling=R.NAVI_POOL_WITHDRAW),
    _h("navi_borrow", LENDING, "Navi", f"{R.NAVI}::lending::BorrowEvent", "Borrow",
       lambda p: canonical_coin(with_hex_prefix(F.col("_sibling_pool"))),
       Leg(), Leg(_sibling_token(), _f("amount")), exact=True, sibling=R.NAVI_POOL_WITHDRAW),
    _h("navi_repay", LENDING, "Navi", f"{R.NAVI}::lending::RepayEvent", "Repay",
       lambda p: canonical_coin(with_hex_prefix(F.col("_sibling_pool"))),
       Leg(_sibling_token(), _f("amount")), Leg(), exact=True, sibling=R.NAVI_POOL_DEPOSIT),
    # Receipt-token lending (22-29).
    _h("scallop_mint", LENDING, "Scallop", f"{R.SCALLOP_CORE}::mint::MintEvent", "Add", _name("mint_asset"),
       Leg(_name("deposit_asset"), _f("deposit_amount")),
       Leg(_name("mint_asset"), _f("mint_amount"), "underlying", False)),
    _h("scallop_redeem", LENDING, "Scallop", f"{R.SCALLOP_CORE}::redeem::RedeemEvent", "Remove",
       _name("burn_asset"), Leg(_name("burn_asset"), _f("burn_amount"), "underlying", False),
       Leg(_name("withdraw_asset"), _f("withdraw_amount"))),
    _h("scallop_collateral_deposit", LENDING, "Scallop",
       f"{R.SCALLOP_CORE}::deposit_collateral::CollateralDepositEvent", "Collateral", _f("obligation"),
       Leg(_name("deposit_asset"), _f("deposit_amount")), Leg()),
    _h("scallop_collateral_withdraw", LENDING, "Scallop",
       f"{R.SCALLOP_CORE}::withdraw_collateral::CollateralWithdrawEvent", "CollateralWithdrawl",
       _f("obligation"), Leg(), Leg(_name("withdraw_asset"), _f("withdraw_amount"))),
    _h("scallop_borrow", LENDING, "Scallop", f"{R.SCALLOP_BORROW}::borrow::BorrowEventV2", "Borrow",
       _f("obligation"), Leg(NATIVE, _f("borrow_fee"), "fixed9", "native"),
       Leg(_name("asset"), _f("amount"))),
    _h("scallop_repay", LENDING, "Scallop", f"{R.SCALLOP_CORE}::repay::RepayEvent", "Repay",
       _f("obligation"), Leg(_name("asset"), _f("amount")), Leg()),
    _h("scallop_spool_reward", LENDING, "Scallop",
       f"{R.SCALLOP_SPOOL_REWARDS}::user::SpoolAccountRedeemRewardsEventV2", "Reward",
       _f("spool_account_id"), Leg(), Leg(_name("rewards_type"), _f("rewards"))),
    _h("scallop_incentive_reward", LENDING, "Scallop",
       f"{R.SCALLOP_INCENTIVE}::user::IncentiveAccountRedeemRewardsEventV2", "Reward",
       lambda p: F.col("sender"), Leg(), Leg(_name("rewards_type"), _f("rewards"))),
    # Native staking (30-31).
    _h("native_stake", STAKE, "Native Staking", f"{R.SYSTEM}::validator::StakingRequestEvent", "Add",
       _f("validator_address"), Leg(NATIVE, _f("amount"), "fixed9"), Leg(), input_type="Stake",
       exact=True),
    _h("native_unstake", STAKE, "Native Staking", f"{R.SYSTEM}::validator::UnstakingRequestEvent",
       "Remove", _f("validator_address"), Leg(),
       Leg(NATIVE, lambda p: (raw_digits(p("principal_amount")).cast("decimal(38,0)")
                              + raw_digits(p("reward_amount")).cast("decimal(38,0)")).cast("string"),
           "fixed9"), input_type="Stake", exact=True),
    # Token locks and LP farms of the first DEX (32-36).
    _h("cetus_convert", STAKE, "CETUS", f"{R.CETUS_LOCKING}::locking::ConvertEvent", "Stake",
       _lit(R.XCETUS_COIN), Leg(_lit(R.CETUS_COIN), _lit(ZERO)),
       Leg(_lit(R.XCETUS_COIN), _f("amount"), "fixed9", False), input_type="Token"),
    _h("cetus_redeem_lock", STAKE, "CETUS", f"{R.CETUS_LOCKING}::locking::RedeemLockEvent", "Unstake",
       _lit(R.XCETUS_COIN), Leg(_lit(R.XCETUS_COIN), _f("amount"), "fixed9", False),
       Leg(_lit(R.CETUS_COIN), _f("cetus_amount"), "fixed9"), input_type="Token"),
    _h("cetus_farm_deposit", STAKE, "CETUS", f"{R.CETUS_FARMS}::pool::DepositEvent", "Stake",
       _f("pool_id"), Leg(_f("clmm_position_id"), _f("liquidity"), "fixed9", False), Leg(),
       input_type="LP"),
    _h("cetus_farm_withdraw", STAKE, "CETUS", f"{R.CETUS_FARMS}::pool::WithdrawEvent", "Unstake",
       _f("pool_id"), Leg(_f("clmm_position_id"), _f("share"), "fixed9", False), Leg(), input_type="LP"),
    _h("cetus_farm_harvest", STAKE, "CETUS", f"{R.CETUS_FARMS}::pool::HarvestEvent", "Reward",
       _f("pool_id"), Leg(), Leg(_name("rewarder_type"), _f("amount")), input_type="LP"),
    # Receipt-lending stake pools and vote escrow (37-39).
    _h("scallop_spool_stake", STAKE, "Scallop", f"{R.SCALLOP_SPOOL}::user::SpoolAccountStakeEvent", "Add",
       _f("spool_account_id"), Leg(_name("staking_type"), _f("stake_amount"), "fixed9", False), Leg(),
       input_type="Collateral"),
    _h("scallop_spool_unstake", STAKE, "Scallop", f"{R.SCALLOP_SPOOL}::user::SpoolAccountUnstakeEvent",
       "Remove", _f("spool_account_id"), Leg(),
       Leg(_name("staking_type"), _f("unstake_amount"), "fixed9", False), input_type="Collateral"),
    _h("scallop_vesca_mint", STAKE, "Scallop", f"{R.SCALLOP_VESCA}::ve_sca::VeScaMintedEvent", "VeStake",
       _f("ve_sca_key"), Leg(_lit(R.SCA_COIN), _f("locked_sca_amount")), Leg(), input_type="Token"),
    # Spot-DEX farms (40-42): amounts are placeholders in the source protocol feed.
    _h("kriya_farm_stake", STAKE, "Kriya", f"{R.KRIYA_FARM}::farm::StakeEvent", "Stake", _f("farm_id"),
       Leg(_f("farm_id"), _lit(ZERO), "raw", False), Leg(), input_type="LP"),
    _h("kriya_farm_unstake", STAKE, "Kriya", f"{R.KRIYA_FARM}::farm::UnstakeEvent", "Unstake",
       _f("farm_id"), Leg(_f("farm_id"), _lit(ZERO), "raw", False), Leg(), input_type="LP"),
    _h("kriya_farm_claim", STAKE, "Kriya", f"{R.KRIYA_FARM}::farm::ClaimEvent", "Reward", _f("farm_id"),
       Leg(_f("farm_id"), _lit(ZERO), "raw", False), Leg(), input_type="Claim"),
    # Staked positions of the multi-asset DEX (43-45).
    _h("aftermath_staked", STAKE, "AftermathFinance", f"{R.AFTERMATH_STAKING}::events::StakedEvent",
       "Stake", _f("staked_position_id"),
       Leg(lambda p: with_hex_prefix(p("staked_type")), _f("staked_amount"), "fixed9"), Leg(),
       input_type="Token"),
    _h("aftermath_withdrew", STAKE, "AftermathFinance",
       f"{R.AFTERMATH_STAKING}::events::WithdrewPrincipalEvent", "Unstake", _f("staked_position_id"),
       Leg(lambda p: with_hex_prefix(p("staked_type")), _f("amount"), "fixed9"), Leg(),
       input_type="Token"),
    _h("aftermath_harvest", STAKE, "AftermathFinance",
       f"{R.AFTERMATH_STAKING}::events::HarvestedRewardsEvent", "Reward",
       lambda p: F.coalesce(F.col("_sibling_position"), F.lit("")),
       Leg(), Leg(lambda p: with_hex_prefix(F.col("_reward_type")), lambda p: F.col("_reward_amount")),
       input_type="Token", sibling=R.AFTERMATH_UNLOCKED),
]

HANDLERS_BY_NAME = {h.name: h for h in HANDLERS}


def handlers_of(ledger: str | None = None, protocols=None, names=None) -> list[Handler]:
    return [h for h in HANDLERS if (ledger is None or h.ledger == ledger)
            and (protocols is None or h.protocol in protocols)
            and (names is None or h.name in names)]


def _tag(handlers: list[Handler]) -> Column:
    out = None
    for h in handlers:
        cond = (F.col("event_type") == h.topic) if h.exact else F.col("event_type").startswith(h.topic)
        out = F.when(cond, h.name) if out is None else out.when(cond, h.name)
    return out


def ledger_events(chain_events: DataFrame, handlers: list[Handler]) -> DataFrame:
    """Distinct events of the given handlers, tagged, with the payload
    parsed once.  Invalid payloads are dropped (see rejected_events)."""
    e = normalize_events(chain_events)
    cond = F.lit(False)
    for h in handlers:
        cond = cond | ((F.col("event_type") == h.topic) if h.exact else F.col("event_type").startswith(h.topic))
    e = dedupe_events(e.where(cond)).withColumn("handler", _tag(handlers))
    return e.where(is_json_object("parsed_json")).withColumn("p", F.from_json("parsed_json", LEDGER_PAYLOAD))


def is_paired(event_type: str) -> Column:
    """Whether an event needs a sibling of its transaction or is such a sibling."""
    paired = F.lit(False)
    for h in HANDLERS:
        if h.sibling:
            own = F.col(event_type) == h.topic if h.exact else F.col(event_type).startswith(h.topic)
            paired = paired | own | (F.col(event_type) == h.sibling)
    return paired


def first_sibling(chain_events: DataFrame, sibling_type: str, fields: dict[str, str]) -> DataFrame:
    """Per transaction, the lowest-sequence event of an exact type and the
    named payload fields of it (the first sibling wins)."""
    s = dedupe_events(normalize_events(chain_events).where(F.col("event_type") == sibling_type))
    schema = ", ".join(f"{f} string" for f in fields)
    s = s.withColumn("_sp", F.from_json("parsed_json", schema))
    best = F.min_by(F.struct(*[F.col("_sp")[f].alias(a) for f, a in fields.items()]), F.col("event_seq"))
    return s.groupBy("tx_digest").agg(best.alias("_sib")).select(
        "tx_digest", *[F.col("_sib")[a].alias(a) for a in fields.values()])


def _case(handlers: list[Handler], pick: Callable[[Handler], Column | None], default: Column) -> Column:
    out = None
    for h in handlers:
        v = pick(h)
        if v is None:
            continue
        cond = F.col("handler") == h.name
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return default if out is None else out.otherwise(default)


def _signed32(c: Column) -> Column:
    v = as_long(c)
    return F.when(v >= 2 ** 31, v - 2 ** 32).otherwise(v).cast("int")


def decode_ledger(chain_events: DataFrame, pools: DataFrame, tokens: DataFrame,
                  handlers: list[Handler]) -> DataFrame:
    """Decode events of two-leg handlers into (action, position, legs)."""
    e = ledger_events(chain_events, handlers)
    e = e.withColumn("_targs", type_args("event_type"))

    def p(name: str) -> Column:
        return F.col("p")[name]

    if any(h.sibling == R.NAVI_POOL_DEPOSIT or h.sibling == R.NAVI_POOL_WITHDRAW for h in handlers):
        dep = first_sibling(chain_events, R.NAVI_POOL_DEPOSIT, {"pool": "_dep_pool"})
        wd = first_sibling(chain_events, R.NAVI_POOL_WITHDRAW, {"pool": "_wd_pool"})
        e = e.join(dep, "tx_digest", "left").join(wd, "tx_digest", "left")
        e = e.withColumn("_sibling_pool", _case(handlers, lambda h: F.col("_dep_pool") if h.sibling ==
                                                R.NAVI_POOL_DEPOSIT else (F.col("_wd_pool") if h.sibling ==
                                                                          R.NAVI_POOL_WITHDRAW else None),
                                                F.lit(None).cast("string")))
    else:
        e = e.withColumn("_sibling_pool", F.lit(None).cast("string"))

    pooled = [h for h in handlers if h.pool_lookup is not None]
    if pooled:
        e = e.withColumn("_pool_key", _case(handlers, lambda h: h.pool_lookup(p) if h.pool_lookup else None,
                                            F.lit(None).cast("string")))
        pd = checked_broadcast(pool_dim(pools).select(
            F.col("pool_key").alias("_pool_key"), F.col("token0").alias("_token0"),
            F.col("dec0").alias("_dec0"), F.col("token1").alias("_token1"), F.col("dec1").alias("_dec1")))
        e = e.join(pd, "_pool_key", "left")
    else:
        e = e.withColumn("_token0", F.lit(None).cast("string")).withColumn("_token1", F.lit(None).cast("string")) \
            .withColumn("_dec0", F.lit(None).cast("int")).withColumn("_dec1", F.lit(None).cast("int"))
    if any(h.name.startswith("flowx_") for h in handlers):
        pairs = checked_broadcast(pool_dim(pools).where(F.col("exchange_name") == "FlowX").select(
            F.col("token0").alias("_px"), F.col("token1").alias("_py"),
            F.col("pool_key").alias("_pair_pool"), F.col("lp_type").alias("_pair_lp"))
            .dropDuplicates(["_px", "_py"]))
        e = e.withColumn("_px", canonical_coin(with_hex_prefix(p("coin_x")))) \
            .withColumn("_py", canonical_coin(with_hex_prefix(p("coin_y"))))
        e = e.join(pairs, ["_px", "_py"], "left")
    else:
        e = e.withColumn("_pair_pool", F.lit(None).cast("string")).withColumn("_pair_lp", F.lit(None).cast("string"))
    e = e.withColumn("_sibling_position", F.lit(None).cast("string")) \
        .withColumn("_reward_type", F.lit(None).cast("string")) \
        .withColumn("_reward_amount", F.lit(None).cast("string"))

    null_s = F.lit(None).cast("string")

    def leg_cols(n: int) -> list[Column]:
        def leg(h: Handler) -> Leg:
            return h.leg1 if n == 1 else h.leg2
        token = _case(handlers, lambda h: leg(h).token(p) if leg(h).token else None, null_s)
        amount = _case(handlers, lambda h: leg(h).amount(p) if leg(h).amount else None, null_s)
        scale = _case(handlers, lambda h: F.lit(leg(h).scale) if leg(h).token else None, F.lit("none"))
        priced = _case(handlers, lambda h: F.lit(str(leg(h).priced)) if leg(h).token else None, F.lit("False"))
        return [token.alias(f"l{n}_token_raw"), amount.alias(f"l{n}_amount_raw"),
                scale.alias(f"l{n}_scale"), priced.alias(f"l{n}_priced")]

    action = _case(handlers, lambda h: h.action(p) if callable(h.action) else F.lit(h.action), null_s)
    position = _case(handlers, lambda h: h.position(p), null_s)
    pool = _case(handlers, lambda h: h.pool(p) if h.pool else None, null_s)
    lp = _case(handlers, lambda h: h.lp_amount(p) if h.lp_amount else None, null_s)
    tlo = _case(handlers, lambda h: h.ticks[0](p) if h.ticks else None, null_s)
    thi = _case(handlers, lambda h: h.ticks[1](p) if h.ticks else None, null_s)
    itype = _case(handlers, lambda h: F.lit(h.input_type) if h.input_type else None, null_s)
    protocol = _case(handlers, lambda h: F.lit(h.protocol), null_s)
    needs_pool = F.col("handler").isin(*[h.name for h in pooled]) if pooled else F.lit(False)
    needs_sibling = F.col("handler").isin(*[h.name for h in handlers if h.name.startswith("navi_")])
    e = e.select("tx_digest", "event_seq", "checkpoint", "sender", "timestamp_ms", "gas_used", "handler",
                 "_dec0", "_dec1", "_token0", needs_pool.alias("_needs_pool"),
                 needs_sibling.alias("_needs_sibling"), "_sibling_pool",
                 action.alias("action"), position.alias("position"), pool.alias("pool"),
                 lp.alias("lp_raw"), tlo.alias("tick_lower_bits"), thi.alias("tick_upper_bits"),
                 itype.alias("input_type"), protocol.alias("protocol"), *leg_cols(1), *leg_cols(2))
    e = fence(e)
    e = e.where(~F.col("_needs_pool") | F.col("_token0").isNotNull()) \
        .where(~F.col("_needs_sibling") | F.col("_sibling_pool").isNotNull())
    return _scale_legs(e, tokens)


def _scale_legs(e: DataFrame, tokens: DataFrame) -> DataFrame:
    dec = checked_broadcast(token_decimals(tokens))
    for n in (1, 2):
        # Position and farm ids stay as they are; only coin types have spellings.
        raw = F.col(f"l{n}_token_raw")
        e = e.withColumn(f"l{n}_token", F.when(raw.contains("::"), canonical_coin(raw)).otherwise(raw))
        e = e.join(dec.select(F.col("coin").alias(f"l{n}_token"), F.col("decimals").alias(f"l{n}_tdec")),
                   f"l{n}_token", "left")
    for n, other in ((1, 2), (2, 1)):
        scale = F.col(f"l{n}_scale")
        d = (F.when(scale == "pool_a", F.col("_dec0")).when(scale == "pool_b", F.col("_dec1"))
             .when(scale == "fixed9", F.lit(9)).when(scale == "raw", F.lit(0))
             .when(scale == "underlying", F.coalesce(F.col(f"l{other}_tdec"), F.lit(9)))
             .otherwise(F.coalesce(F.col(f"l{n}_tdec"), F.lit(9))))
        raw = F.coalesce(raw_digits(f"l{n}_amount_raw"), F.lit("0"))
        e = e.withColumn(f"l{n}_quality", F.when(F.col(f"l{n}_token").isNull(), F.lit(0.0))
                         .otherwise(scale_raw(raw, d)))
    return e


def price_legs(e: DataFrame, price_feeds: DataFrame, base_tokens: DataFrame, quotes: DataFrame,
               with_gas: bool = True) -> DataFrame:
    """Price both legs at event time from the feed (0 on a miss or when a
    leg is stored unpriced), and attach the gas fee and native price."""
    for n in (1, 2):
        e = price_asof(e, price_feeds, token_col=f"l{n}_token", time_col="timestamp_ms", prefix=f"_l{n}_")
    if with_gas:
        e = attach_gas_fee(e, base_tokens, quotes)
    else:
        e = e.withColumn("native_price", F.lit(0.0)).withColumn("fee", F.lit(0.0))
    for n in (1, 2):
        priced = F.col(f"l{n}_priced")
        e = e.withColumn(f"l{n}_price", F.when(priced == "True", F.col(f"_l{n}_price"))
                         .when(priced == "native", F.col("native_price")).otherwise(F.lit(0.0)))
    return e


def _common(e: DataFrame) -> list[Column]:
    return [
        trade_id(F.lit(R.CHAIN), F.col("tx_digest"), F.col("event_seq")).alias("id"),
        F.col("tx_digest").alias("tx_hash"), F.col("event_seq").cast("int").alias("log_index"),
        F.col("sender").alias("owner"), "position", "action",
        F.timestamp_millis("timestamp_ms").alias("timestamp"), F.col("checkpoint").alias("block"),
        "protocol", "fee", "native_price", F.lit(R.CHAIN).alias("chain"),
    ]


def _leg_name(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def finish_clmm(e: DataFrame) -> DataFrame:
    ticked = F.col("action").isin("Mint", "Add", "Remove")
    return e.select(*_common(e), "pool",
                    _leg_name("l1_token").alias("token_a"), F.col("l1_quality").alias("token_a_quality"),
                    F.col("l1_price").alias("token_a_price"),
                    _leg_name("l2_token").alias("token_b"), F.col("l2_quality").alias("token_b_quality"),
                    F.col("l2_price").alias("token_b_price"),
                    F.when(ticked, F.coalesce(_signed32(F.col("tick_lower_bits")), F.lit(0))).otherwise(0)
                    .cast("int").alias("ticklower"),
                    F.when(ticked, F.coalesce(_signed32(F.col("tick_upper_bits")), F.lit(0))).otherwise(0)
                    .cast("int").alias("tickupper"))


def finish_amm(e: DataFrame) -> DataFrame:
    return e.select(*_common(e), "pool",
                    _leg_name("l1_token").alias("token_a"), F.col("l1_quality").alias("token_a_quality"),
                    F.col("l1_price").alias("token_a_price"),
                    _leg_name("l2_token").alias("token_b"), F.col("l2_quality").alias("token_b_quality"),
                    F.col("l2_price").alias("token_b_price"),
                    scale_raw(F.coalesce(raw_digits("lp_raw"), F.lit("0")), F.lit(0)).alias("lp_amount"))


def finish_lending(e: DataFrame, stake: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    extra = ([F.col("input_type")] if stake else []) + [F.col(k) for k in keep]
    return e.select(*_common(e), *extra,
                    _leg_name("l1_token").alias("token_input"),
                    F.col("l1_quality").alias("token_input_quality"),
                    F.col("l1_price").alias("token_input_price"),
                    _leg_name("l2_token").alias("token_output"),
                    F.col("l2_quality").alias("token_output_quality"),
                    F.col("l2_price").alias("token_output_price"))


def two_leg_ledger(chain_events: DataFrame, pools: DataFrame, tokens: DataFrame, price_feeds: DataFrame,
                   base_tokens: DataFrame, quotes: DataFrame, handlers: list[Handler],
                   with_gas: bool = True) -> DataFrame:
    e = decode_ledger(chain_events, pools, tokens, handlers)
    return price_legs(e, price_feeds, base_tokens, quotes, with_gas)


def ledger_clmm(chain_events, pools, tokens, price_feeds, base_tokens, quotes, protocols=None,
                with_gas=True) -> DataFrame:
    """Concentrated-liquidity ledger (handlers 1-8)."""
    return finish_clmm(two_leg_ledger(chain_events, pools, tokens, price_feeds, base_tokens, quotes,
                                      handlers_of(CLMM, protocols), with_gas))


def ledger_amm(chain_events, pools, tokens, price_feeds, base_tokens, quotes, protocols=None,
               with_gas=True) -> DataFrame:
    """Two-asset AMM liquidity ledger (handlers 9-15)."""
    return finish_amm(two_leg_ledger(chain_events, pools, tokens, price_feeds, base_tokens, quotes,
                                     handlers_of(AMM, protocols), with_gas))


def ledger_lending(chain_events, pools, tokens, price_feeds, base_tokens, quotes, protocols=None,
                   with_gas=True) -> DataFrame:
    """Lending ledger (handlers 18-29)."""
    return finish_lending(two_leg_ledger(chain_events, pools, tokens, price_feeds, base_tokens, quotes,
                                         handlers_of(LENDING, protocols), with_gas))


def ledger_stake(chain_events, pools, tokens, price_feeds, base_tokens, quotes, protocols=None,
                 with_gas=True) -> DataFrame:
    """Stake ledger (handlers 30-45).  A reward harvest of the staked
    positions gives one row per reward token, keyed by a leg number."""
    hs = handlers_of(STAKE, protocols)
    simple = [h for h in hs if h.name != "aftermath_harvest"]
    out = finish_lending(two_leg_ledger(chain_events, pools, tokens, price_feeds, base_tokens, quotes,
                                        simple, with_gas), stake=True).withColumn("leg", F.lit(0))
    if any(h.name == "aftermath_harvest" for h in hs):
        out = out.unionByName(harvest_rewards(chain_events, tokens, price_feeds, base_tokens, quotes,
                                              with_gas))
    return out


def harvest_rewards(chain_events, tokens, price_feeds, base_tokens, quotes, with_gas=True) -> DataFrame:
    """Staked-position harvests: one stake row per reward token, position
    from the sibling unlock event of the transaction ('' when absent)."""
    h = HANDLERS_BY_NAME["aftermath_harvest"]
    e = ledger_events(chain_events, [h])
    sib = first_sibling(chain_events, R.AFTERMATH_UNLOCKED, {"staked_position_id": "_sibling_position"})
    e = e.join(sib, "tx_digest", "left")
    e = e.select("*", F.posexplode(F.arrays_zip(F.col("p.reward_types").alias("t"),
                                                F.col("p.reward_amounts").alias("a"))).alias("leg", "r"))
    e = e.select(
        "tx_digest", "event_seq", "checkpoint", "sender", "timestamp_ms", "gas_used", "leg",
        F.lit("Reward").alias("action"), F.coalesce("_sibling_position", F.lit("")).alias("position"),
        F.lit("Token").alias("input_type"), F.lit(h.protocol).alias("protocol"),
        F.lit(None).cast("string").alias("l1_token_raw"), F.lit(None).cast("string").alias("l1_amount_raw"),
        F.lit("none").alias("l1_scale"), F.lit("False").alias("l1_priced"),
        with_hex_prefix(F.col("r.t")).alias("l2_token_raw"), F.col("r.a").alias("l2_amount_raw"),
        F.lit("token").alias("l2_scale"), F.lit("True").alias("l2_priced"),
        F.lit(None).cast("int").alias("_dec0"), F.lit(None).cast("int").alias("_dec1"))
    e = price_legs(_scale_legs(e, tokens), price_feeds, base_tokens, quotes, with_gas)
    out = finish_lending(e, stake=True, keep=("leg",))
    return out.withColumn("id", trade_id(F.lit(R.CHAIN), F.col("tx_hash"), F.col("log_index"), F.col("leg")))


def ledger_cfmm(chain_events, tokens, price_feeds, base_tokens, quotes, with_gas=True) -> DataFrame:
    """Multi-asset pool ledger (handlers 16-17): one leg per coin in
    payload order, each scaled and priced, LP coins unscaled both ways."""
    hs = handlers_of(CFMM)
    e = ledger_events(chain_events, hs)
    is_add = F.col("handler") == "aftermath_deposit"
    amounts = F.when(is_add, F.col("p.deposits")).otherwise(F.col("p.withdrawn"))
    legs = e.select("tx_digest", "event_seq", "checkpoint", "sender", "timestamp_ms", "gas_used", "handler",
                    F.col("p.pool_id").alias("pool"),
                    F.when(is_add, F.col("p.lp_coins_minted")).otherwise(F.col("p.lp_coins_burned")).alias("lp_raw"),
                    F.posexplode_outer(F.arrays_zip(F.col("p.types").alias("t"), amounts.alias("a")))
                    .alias("i", "leg"))
    dec = checked_broadcast(token_decimals(tokens))
    legs = legs.withColumn("coin", canonical_coin(with_hex_prefix(F.col("leg.t")))) \
        .join(dec, "coin", "left") \
        .withColumn("amount", scale_raw(F.coalesce(raw_digits("leg.a"), F.lit("0")),
                                        F.coalesce("decimals", F.lit(9))))
    legs = price_asof(legs, price_feeds, token_col="coin", time_col="timestamp_ms", prefix="_")
    legs = legs.withColumn("value", F.col("amount") * F.col("_price"))
    leg_struct = F.struct(F.col("i"), F.col("amount"), F.col("value"), F.col("coin").alias("token"))
    grouped = legs.groupBy("tx_digest", "event_seq").agg(
        F.first("checkpoint").alias("checkpoint"), F.first("sender").alias("sender"),
        F.first("timestamp_ms").alias("timestamp_ms"), F.first("gas_used").alias("gas_used"),
        F.first("handler").alias("handler"), F.first("pool").alias("pool"), F.first("lp_raw").alias("lp_raw"),
        F.sort_array(F.collect_list(F.when(F.col("coin").isNotNull(), leg_struct))).alias("legs"))
    strip = F.transform("legs", lambda s: F.struct(s["amount"].alias("amount"), s["value"].alias("value"),
                                                   s["token"].alias("token")))
    empty = F.array().cast("array<struct<amount:double,value:double,token:string>>")
    is_add = F.col("handler") == "aftermath_deposit"
    g = grouped.withColumn("token_input", F.when(is_add, strip).otherwise(empty)) \
        .withColumn("token_output", F.when(is_add, empty).otherwise(strip)) \
        .withColumn("action", F.when(is_add, "Add").otherwise("Remove")) \
        .withColumn("position", F.col("pool")).withColumn("protocol", F.lit("AftermathFinance"))
    if with_gas:
        g = attach_gas_fee(g, base_tokens, quotes)
    else:
        g = g.withColumn("fee", F.lit(0.0)).withColumn("native_price", F.lit(0.0))
    return g.select(*_common(g), "pool", "token_input", "token_output",
                    scale_raw(F.coalesce(raw_digits("lp_raw"), F.lit("0")), F.lit(0)).alias("lp_amount"))


LEDGER_TABLES = ("defi_clmm_lp", "defi_amm_lp", "defi_cfmm_lp", "defi_lending", "defi_stake")


def priced_two_leg_events(chain_events, pools, tokens, price_feeds, base_tokens, quotes,
                          with_gas=True) -> DataFrame:
    """Every two-leg handler (CLMM, AMM, lending, stake) decoded, scaled,
    priced and gas-charged in one pass, tagged with its ledger."""
    hs = [h for h in HANDLERS if h.ledger != CFMM and h.name != "aftermath_harvest"]
    e = two_leg_ledger(chain_events, pools, tokens, price_feeds, base_tokens, quotes, hs, with_gas)
    return e.withColumn("_ledger", _case(hs, lambda h: F.lit(h.ledger), F.lit(None).cast("string")))


def split_ledgers(priced: DataFrame, chain_events, tokens, price_feeds, base_tokens, quotes,
                  with_gas=True) -> dict[str, DataFrame]:
    """The five ledger tables from the shared priced events (plus the
    multi-asset and per-reward-token handlers, which have their own
    shapes)."""
    def part(ledger):
        return priced.where(F.col("_ledger") == ledger)
    stake = finish_lending(part(STAKE), stake=True).withColumn("leg", F.lit(0)).unionByName(
        harvest_rewards(chain_events, tokens, price_feeds, base_tokens, quotes, with_gas))
    return {
        "defi_clmm_lp": finish_clmm(part(CLMM)),
        "defi_amm_lp": finish_amm(part(AMM)),
        "defi_cfmm_lp": ledger_cfmm(chain_events, tokens, price_feeds, base_tokens, quotes, with_gas),
        "defi_lending": finish_lending(part(LENDING)),
        "defi_stake": stake,
    }


def defi_ledgers(chain_events, pools, tokens, price_feeds, base_tokens, quotes) -> dict[str, DataFrame]:
    """All 45 handlers into the five ledgers; the two-leg handlers share
    one decoding pass."""
    priced = priced_two_leg_events(chain_events, pools, tokens, price_feeds, base_tokens, quotes)
    return split_ledgers(priced, chain_events, tokens, price_feeds, base_tokens, quotes)
