"""Swap normalisation: nine exchange decoders in one scan, USD valuation
by external quotes with a trailing-VWAP fallback, gas pricing, and the
stored-trade maintenance jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions import (
    as_long, canonical_coin, gas_total, is_json_object, raw_digits, scale_raw, with_hex_prefix,
)
from chainlake.functions.movetypes import type_args
from chainlake.operators.dims import checked_broadcast, fence, pool_dim, token_decimals
from chainlake.operators.events import EVENT_KEY, dedupe_events, normalize_events
from chainlake.operators.fallback import passed_on_prices
from chainlake.operators.quotes import attach_nearest_quote, base_token_assets, native_asset_quotes
from chainlake.registry import CHAIN, NATIVE_DECIMALS, SWAP_EXCHANGES, SWAP_TOPICS

# Union of the payload fields the swap decoders read; JSON numbers and
# booleans land as text, so one schema parses every handler's payload.
SWAP_PAYLOAD = ", ".join([f"{f} string" for f in (
    "atob", "pool", "amount_in", "amount_out", "a_to_b", "amount_a", "amount_b", "pool_id", "user",
    "coin_x", "coin_y", "amount_x_in", "amount_x_out", "amount_y_in", "amount_y_out", "sender",
    "x_for_y", "amount_x", "amount_y", "type_in", "type_out", "swapper", "issuer", "x_to_y",
    "in_amount", "out_amount")] + [f"{f} array<string>" for f in (
        "types_in", "types_out", "amounts_in", "amounts_out")])

POOL_HANDLERS = ("cetus", "turbos", "kriya", "flowx_v3")
# Blocks a trailing VWAP looks back over, and the donors it keeps per height.
VWAP_WINDOW_BLOCKS = 5
VWAP_TOP_K = 10

TRADE_COLUMNS = [
    "block", "tx_hash", "log_index", "from_token_address", "to_token_address", "sender_address",
    "origin_sender_address", "quanlity_in", "quanlity_out", "exchange_name", "timestamp",
    "pool_address", "chain",
]


def _case(handler: Column, exprs: dict[str, Column], default=None) -> Column:
    out = None
    for name, e in exprs.items():
        out = F.when(handler == name, e) if out is None else out.when(handler == name, e)
    return out.otherwise(default) if default is not None else out


def _is_true(c: Column) -> Column:
    return F.when(c.isNull(), None).otherwise(c == "true")


def _positive(c: Column) -> Column:
    return raw_digits(c).cast("decimal(21,0)") > 0


def swap_events(chain_events: DataFrame, handlers=None, dedupe: bool = True) -> DataFrame:
    """Events of the chosen swap handlers, each tagged with its handler."""
    topics = {h: SWAP_TOPICS[h] for h in (handlers or SWAP_TOPICS)}
    e = normalize_events(chain_events)
    cond = F.lit(False)
    for t in topics.values():
        cond = cond | F.col("event_type").startswith(t)
    e = e.where(cond)
    if dedupe:
        e = dedupe_events(e)
    tag = None
    for h, t in topics.items():
        tag = F.when(F.col("event_type").startswith(t), h) if tag is None \
            else tag.when(F.col("event_type").startswith(t), h)
    return e.withColumn("handler", tag)


def decode_swaps(events: DataFrame, pools: DataFrame, tokens: DataFrame) -> DataFrame:
    """Decode tagged swap events into normalised, decimal-scaled trades.

    Every handler is an expression over one parsed payload, so all nine
    decode in a single pass; pool-based handlers take tokens and decimals
    from the pool table, the others from the payload or type arguments
    with decimals from the token table (unknown or null: 9).  Rows with an
    invalid payload, a missing field or an unknown pool are dropped; see
    ``rejected_events`` for the reasons.
    """
    h = F.col("handler")
    p = F.from_json("parsed_json", SWAP_PAYLOAD)
    e = events.where(is_json_object("parsed_json")).withColumn("p", p)
    args = type_args("event_type")
    e = e.withColumn("targs", args)
    pcol = F.col("p")

    e = e.withColumn("pool_key", _case(h, {
        "cetus": pcol["pool"], "turbos": pcol["pool"], "kriya": pcol["pool_id"],
        "flowx_v3": pcol["pool_id"]}))
    pools_b = checked_broadcast(pool_dim(pools).select("pool_key", "token0", "dec0", "token1", "dec1"))
    e = e.join(pools_b, "pool_key", "left")

    kriya_forward = F.coalesce(canonical_coin(F.get(F.col("targs"), 0)) == F.col("token0"), F.lit(False))
    forward = _case(h, {
        "cetus": _is_true(pcol["atob"]),
        "turbos": _is_true(pcol["a_to_b"]),
        "kriya": kriya_forward,
        "flowx_v2": F.coalesce(_positive(pcol["amount_x_in"]), F.lit(False)),
        "flowx_v3": _is_true(pcol["x_for_y"]),
        "aftermath_router": F.lit(True),
        "aftermath_pool": F.lit(True),
        "suiswap": _is_true(pcol["x_to_y"]),
        "bluemove": F.coalesce(_positive(pcol["amount_x_in"]), F.lit(False)),
    })
    e = e.withColumn("forward", forward)
    fwd = F.col("forward")

    def pick(a: Column, b: Column) -> Column:
        return F.when(fwd, a).otherwise(b)

    raw_in = _case(h, {
        "cetus": pcol["amount_in"],
        "turbos": pick(pcol["amount_a"], pcol["amount_b"]),
        "kriya": pcol["amount_in"],
        "flowx_v2": pick(pcol["amount_x_in"], pcol["amount_y_in"]),
        "flowx_v3": pick(pcol["amount_x"], pcol["amount_y"]),
        "aftermath_router": pcol["amount_in"],
        "aftermath_pool": F.get(pcol["amounts_in"], 0),
        "suiswap": pcol["in_amount"],
        "bluemove": pick(pcol["amount_x_in"], pcol["amount_y_in"]),
    })
    raw_out = _case(h, {
        "cetus": pcol["amount_out"],
        "turbos": pick(pcol["amount_b"], pcol["amount_a"]),
        "kriya": pcol["amount_out"],
        "flowx_v2": pick(pcol["amount_y_out"], pcol["amount_x_out"]),
        "flowx_v3": pick(pcol["amount_y"], pcol["amount_x"]),
        "aftermath_router": pcol["amount_out"],
        "aftermath_pool": F.get(pcol["amounts_out"], 0),
        "suiswap": pcol["out_amount"],
        "bluemove": pick(pcol["amount_y_out"], pcol["amount_x_out"]),
    })
    # Token pair as (x, y) for symmetric handlers; (in, out) for aftermath.
    tok_x = _case(h, {
        "flowx_v2": with_hex_prefix(pcol["coin_x"]),
        "aftermath_router": with_hex_prefix(pcol["type_in"]),
        "aftermath_pool": with_hex_prefix(F.get(pcol["types_in"], 0)),
        "suiswap": F.get(F.col("targs"), 0),
        "bluemove": F.get(F.col("targs"), 0),
    }, F.col("token0"))
    tok_y = _case(h, {
        "flowx_v2": with_hex_prefix(pcol["coin_y"]),
        "aftermath_router": with_hex_prefix(pcol["type_out"]),
        "aftermath_pool": with_hex_prefix(F.get(pcol["types_out"], 0)),
        "suiswap": F.get(F.col("targs"), 1),
        "bluemove": F.get(F.col("targs"), 1),
    }, F.col("token1"))
    e = e.withColumn("raw_in", raw_digits(raw_in)).withColumn("raw_out", raw_digits(raw_out)) \
        .withColumn("tok_x", canonical_coin(tok_x)).withColumn("tok_y", canonical_coin(tok_y))
    e = e.withColumn("from_token_address", pick(F.col("tok_x"), F.col("tok_y"))) \
        .withColumn("to_token_address", pick(F.col("tok_y"), F.col("tok_x")))

    trader = _case(h, {
        "cetus": F.col("sender"), "turbos": F.col("sender"), "kriya": pcol["user"],
        "flowx_v2": pcol["user"], "flowx_v3": pcol["sender"], "aftermath_router": pcol["swapper"],
        "aftermath_pool": pcol["issuer"], "suiswap": F.col("sender"), "bluemove": F.col("sender"),
    })
    pool_address = _case(h, {
        "cetus": pcol["pool"], "turbos": pcol["pool"], "kriya": pcol["pool_id"],
        "flowx_v2": F.lit("FlowX"), "flowx_v3": pcol["pool_id"],
        "aftermath_router": F.lit("AftermathFinance"), "aftermath_pool": pcol["pool_id"],
        "suiswap": F.lit("SuiSwap"), "bluemove": pcol["pool_id"],
    })
    is_pool = h.isin(*POOL_HANDLERS)
    e = e.select(
        "tx_digest", "event_seq", "checkpoint", "timestamp_ms", "gas_used", "handler", "forward",
        "raw_in", "raw_out", "from_token_address", "to_token_address", "token0", "dec0", "dec1",
        trader.alias("origin_sender_address"), pool_address.alias("pool_address"),
        F.when(h == "bluemove", pcol["user"]).otherwise(F.lit("")).alias("sender_address"),
        is_pool.alias("is_pool"))
    e = fence(e)
    ok = (fwd.isNotNull() & F.col("raw_in").isNotNull() & F.col("raw_out").isNotNull()
          & F.col("from_token_address").isNotNull() & F.col("to_token_address").isNotNull()
          & (~F.col("is_pool") | F.col("token0").isNotNull()))
    e = e.where(ok)

    dec = checked_broadcast(token_decimals(tokens))
    e = e.join(dec.select(F.col("coin").alias("from_token_address"), F.col("decimals").alias("dec_from")),
               "from_token_address", "left") \
        .join(dec.select(F.col("coin").alias("to_token_address"), F.col("decimals").alias("dec_to")),
              "to_token_address", "left")
    default_dec = F.lit(NATIVE_DECIMALS)
    dec_in = F.when(F.col("is_pool"), pick(F.col("dec0"), F.col("dec1"))) \
        .otherwise(F.coalesce(F.col("dec_from"), default_dec))
    dec_out = F.when(F.col("is_pool"), pick(F.col("dec1"), F.col("dec0"))) \
        .otherwise(F.coalesce(F.col("dec_to"), default_dec))
    exchange = _case(h, {k: F.lit(v) for k, v in SWAP_EXCHANGES.items()})
    return e.select(
        F.col("checkpoint").alias("block"),
        F.col("tx_digest").alias("tx_hash"),
        F.col("event_seq").cast("int").alias("log_index"),
        "from_token_address", "to_token_address", "sender_address", "origin_sender_address",
        scale_raw("raw_in", dec_in).alias("quanlity_in"),
        scale_raw("raw_out", dec_out).alias("quanlity_out"),
        exchange.alias("exchange_name"),
        F.timestamp_millis("timestamp_ms").alias("timestamp"),
        "pool_address",
        F.lit(CHAIN).alias("chain"),
        "handler", "timestamp_ms", "gas_used",
    )


def swaps(chain_events: DataFrame, pools: DataFrame, tokens: DataFrame, handlers=None,
          dedupe: bool = True) -> DataFrame:
    """Decoded trades of the chosen handlers straight from the event topic."""
    return decode_swaps(swap_events(chain_events, handlers, dedupe), pools, tokens)


def _vwap(donors: DataFrame, token_col: str, qty_col: str, window_blocks: int, top_k: int) -> DataFrame:
    """Trailing VWAP per (token, height h): the top_k latest donors with
    block in (h - window_blocks, h], ordered by block descending, digest,
    sequence.  Each donor is copied to the window_blocks heights it
    serves, so this is an equi-grouping with no range join."""
    d = donors.select(F.col(token_col).alias("token"), "block", "tx_hash", "log_index",
                      "amount_usd", F.col(qty_col).alias("qty"))
    d = d.withColumn("h", F.explode(F.sequence(F.col("block"), F.col("block") + (window_blocks - 1))))
    w = Window.partitionBy("token", "h").orderBy(F.col("block").desc(), "tx_hash", "log_index")
    d = d.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= top_k)
    return d.groupBy("token", "h").agg(
        F.try_divide(F.sum("amount_usd"), F.sum("qty")).alias("vwap"),
        F.count(F.lit(1)).alias("n_donors"))


def trailing_vwap(trades: DataFrame, side: str = "out", window_blocks: int = VWAP_WINDOW_BLOCKS,
                  top_k: int = VWAP_TOP_K) -> DataFrame:
    """Fallback unit price per token and block from valued trades on one
    side: 'out' prices the bought token by usd / quantity out, 'in' the
    sold token by usd / quantity in."""
    donors = trades.where(F.col("amount_usd") > 0)
    if side == "out":
        return _vwap(donors, "to_token_address", "quanlity_out", window_blocks, top_k)
    return _vwap(donors, "from_token_address", "quanlity_in", window_blocks, top_k)


def quote_value(trades: DataFrame, base_tokens: DataFrame, quotes: DataFrame) -> DataFrame:
    """First two valuation rules: a sold base token is worth quantity in
    times its nearest quote; else a bought base token, quantity out times
    its quote.  A base token with no quote is worth 0 and does not fall
    through.  Adds ``base_side`` ('in', 'out' or null) and ``quote_usd``."""
    base = checked_broadcast(base_token_assets(base_tokens))
    t = trades.join(base.select(F.col("coin").alias("from_token_address"), F.col("asset_id").alias("a_in")),
                    "from_token_address", "left") \
        .join(base.select(F.col("coin").alias("to_token_address"), F.col("asset_id").alias("a_out")),
              "to_token_address", "left")
    t = t.withColumn("base_side", F.when(F.col("a_in").isNotNull(), "in")
                     .when(F.col("a_out").isNotNull(), "out")) \
        .withColumn("quote_asset", F.coalesce("a_in", "a_out"))
    t = attach_nearest_quote(t, quotes, asset_col="quote_asset", time_col="timestamp_ms")
    price = F.coalesce(F.col("quote_price"), F.lit(0.0))
    usd = F.when(F.col("base_side") == "in", F.col("quanlity_in") * price) \
        .when(F.col("base_side") == "out", F.col("quanlity_out") * price)
    return t.withColumn("quote_usd", usd).drop("a_in", "a_out", "quote_asset", "quote_price", "quote_ms")


def apply_fallback(quoted: DataFrame, donors: DataFrame, window_blocks: int = VWAP_WINDOW_BLOCKS,
                   top_k: int = VWAP_TOP_K) -> DataFrame:
    """Value trades without a base token: bought-side VWAP × quantity out,
    else sold-side VWAP × quantity in, else 0; quote-valued trades keep
    their quote value."""
    v_out = trailing_vwap(donors, "out", window_blocks, top_k).select(
        F.col("token").alias("to_token_address"), F.col("h").alias("block"), F.col("vwap").alias("vwap_out"))
    v_in = trailing_vwap(donors, "in", window_blocks, top_k).select(
        F.col("token").alias("from_token_address"), F.col("h").alias("block"), F.col("vwap").alias("vwap_in"))
    t = quoted.join(v_out, ["to_token_address", "block"], "left") \
        .join(v_in, ["from_token_address", "block"], "left")
    by_out = F.col("quanlity_out") * F.col("vwap_out")
    by_in = F.col("quanlity_in") * F.col("vwap_in")
    quoted_side = F.col("base_side").isNotNull()
    usd = F.when(quoted_side, F.col("quote_usd")) \
        .when(F.col("vwap_out").isNotNull(), by_out) \
        .when(F.col("vwap_in").isNotNull(), by_in).otherwise(F.lit(0.0))
    rule = F.when(F.col("base_side") == "in", "quote_in").when(F.col("base_side") == "out", "quote_out") \
        .when(F.col("vwap_out").isNotNull(), "vwap_out").when(F.col("vwap_in").isNotNull(), "vwap_in") \
        .otherwise("none")
    return t.withColumn("amount_usd", usd).withColumn("value_rule", rule).drop("vwap_out", "vwap_in")


def value_trades(trades: DataFrame, base_tokens: DataFrame, quotes: DataFrame,
                 window_blocks: int = VWAP_WINDOW_BLOCKS, top_k: int = VWAP_TOP_K,
                 materialize: bool = False) -> DataFrame:
    """USD value of every decoded swap (one hop: VWAP donors are the
    quote-valued trades, so the result does not depend on arrival order).

    The quote-valued trades are read three times (as trades and as donors
    of both sides).  With ``materialize`` (for whole-history runs) they are
    written once as a table in the session's checkpoint folder, so the
    decoding upstream runs once and a lost executor re-reads the written
    rows instead of re-decoding; small inputs (a tick's window, a stream's
    micro-batch) are cheaper to recompute."""
    quoted = quote_value(trades, base_tokens, quotes)
    if materialize and not quoted.isStreaming:
        from chainlake.sources.lake_io import materialize
        quoted = materialize(quoted, "quoted-trades")
    donors = quoted.where(F.col("base_side").isNotNull()) \
        .withColumn("amount_usd", F.col("quote_usd"))
    return apply_fallback(quoted, donors, window_blocks, top_k)


def attach_gas_fee(df: DataFrame, base_tokens: DataFrame, quotes: DataFrame,
                   time_col: str = "timestamp_ms", gas_col: str = "gas_used") -> DataFrame:
    """native_price = nearest native quote to the row's time (0 without
    quotes); fee = all gas entries (rebate added) / 1e9 × that price,
    repeated on every row of a transaction.  The native series is one
    asset's quotes: windowing it alone is a single ordered pass over a
    table that grows with time (288 points a day), not with events."""
    from chainlake.operators.temporal import nearest_asof_series
    nq = native_asset_quotes(base_tokens, quotes).groupBy("timestamp_ms") \
        .agg(F.max("price").alias("_np"))
    d = df.withColumn("_gas_raw", gas_total(gas_col))
    out = nearest_asof_series(d, nq, left_time=time_col, right_time="timestamp_ms", carry=["_np"])
    price = F.coalesce(F.col("_np"), F.lit(0.0))
    return out.withColumn("gas_raw", F.col("_gas_raw")) \
        .withColumn("native_price", price) \
        .withColumn("fee", F.col("_gas_raw").cast("double") / 1e9 * price) \
        .drop("_gas_raw", "_np", "_match_t")


def trade_id(chain: Column, tx_hash: Column, log_index: Column, leg: Column | None = None) -> Column:
    """Stable id from the natural key, so reruns and redeliveries collide."""
    parts = [chain, tx_hash, log_index.cast("string")] + ([leg.cast("string")] if leg is not None else [])
    return F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 32)


STORED_TRADE_COLUMNS = ["id"] + TRADE_COLUMNS + ["amount_usd", "fee", "native_price"]


def build_trades(chain_events: DataFrame, pools: DataFrame, tokens: DataFrame, base_tokens: DataFrame,
                 quotes: DataFrame, handlers=None, dedupe: bool = True, materialize: bool = False) -> DataFrame:
    """The whole swap indexer: route, decode, value, price gas, and give
    each trade its stable id."""
    decoded = swaps(chain_events, pools, tokens, handlers, dedupe)
    valued = value_trades(decoded, base_tokens, quotes, materialize=materialize)
    gassed = attach_gas_fee(valued, base_tokens, quotes)
    return gassed.withColumn("id", trade_id(F.col("chain"), F.col("tx_hash"), F.col("log_index"))) \
        .select(*STORED_TRADE_COLUMNS, "timestamp_ms", "value_rule")


def trade_legs(trades: DataFrame) -> DataFrame:
    """Two unit-price legs per valued trade: the sold token at usd / in and
    the bought token at usd / out; a zero-quantity leg is skipped."""
    legs = F.array(
        F.struct(F.col("from_token_address").alias("token_address"), F.lit("in").alias("side"),
                 F.col("quanlity_in").alias("quantity")),
        F.struct(F.col("to_token_address").alias("token_address"), F.lit("out").alias("side"),
                 F.col("quanlity_out").alias("quantity")),
    )
    t = trades.where(F.col("amount_usd") > 0).select(
        "tx_hash", "log_index", "block", "timestamp_ms", "amount_usd", F.explode(legs).alias("leg"))
    return t.where(F.col("leg.quantity") > 0).select(
        "tx_hash", "log_index", "block", "timestamp_ms", F.col("leg.token_address").alias("token_address"),
        F.col("leg.side").alias("side"),
        (F.col("amount_usd") / F.col("leg.quantity")).alias("unit_price"), "amount_usd")


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One stored trade per (tx_hash, log_index): highest USD value, then
    lowest id."""
    w = Window.partitionBy("tx_hash", "log_index").orderBy(F.col("amount_usd").desc_nulls_last(),
                                                           F.col("id").asc_nulls_last())
    return trades.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def resume_points(trades: DataFrame, cutoff: int, default_live: int = 10000,
                  default_backfill: int = 0) -> DataFrame:
    """Where an indexer restarts: the highest stored block, and the
    highest stored block below the backfill cutoff."""
    return trades.agg(
        F.coalesce(F.max("block"), F.lit(default_live).cast("bigint")).alias("live_from"),
        F.coalesce(F.max(F.when(F.col("block") < cutoff, F.col("block"))),
                   F.lit(default_backfill).cast("bigint")).alias("backfill_from"),
    )


def rejected_events(chain_events: DataFrame, pools: DataFrame, routes: dict[str, tuple[str, str | None]],
                    sibling_types: dict[str, str]) -> DataFrame:
    """Routed events a handler cannot turn into rows, with the first
    reason: 'bad_payload' (not a JSON object), 'unknown_pool' (the named
    payload field is not a pool id) or 'missing_sibling' (no event of the
    required exact type in the transaction).

    ``routes`` maps a topic prefix to (kind, payload pool field or None);
    ``sibling_types`` maps a topic prefix to its required sibling type."""
    e = normalize_events(chain_events)
    cond = F.lit(False)
    for t in routes:
        cond = cond | F.col("event_type").startswith(t)
    e = dedupe_events(e.where(cond))
    pool_field = None
    for t, (_, fld) in routes.items():
        if fld is None:
            continue
        v = F.get_json_object("parsed_json", f"$.{fld}")
        pool_field = F.when(F.col("event_type").startswith(t), v) if pool_field is None \
            else pool_field.when(F.col("event_type").startswith(t), v)
    sib_needed = None
    for t, sib in sibling_types.items():
        sib_needed = F.when(F.col("event_type").startswith(t), F.lit(sib)) if sib_needed is None \
            else sib_needed.when(F.col("event_type").startswith(t), F.lit(sib))
    e = e.withColumn("_pool", pool_field if pool_field is not None else F.lit(None).cast("string")) \
        .withColumn("_needs_pool", F.lit(False))
    for t, (_, fld) in routes.items():
        if fld is not None:
            e = e.withColumn("_needs_pool", F.col("_needs_pool") | F.col("event_type").startswith(t))
    e = e.withColumn("_sib", sib_needed if sib_needed is not None else F.lit(None).cast("string"))
    known = checked_broadcast(pools.select(F.col("pool").alias("_pool"), F.lit(True).alias("_known"))
                              .dropDuplicates(["_pool"]))
    e = e.join(known, "_pool", "left")
    present = normalize_events(chain_events).where(F.col("event_type").isin(*set(sibling_types.values()))) \
        .select("tx_digest", F.col("event_type").alias("_sib"), F.lit(True).alias("_has_sib")).distinct()
    e = e.join(present, ["tx_digest", "_sib"], "left")
    reason = (F.when(~is_json_object("parsed_json"), "bad_payload")
              .when(F.col("_needs_pool") & F.col("_known").isNull(), "unknown_pool")
              .when(F.col("_sib").isNotNull() & F.col("_has_sib").isNull(), "missing_sibling"))
    return e.select("tx_digest", "event_seq", "event_type", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def propagate_fallback(decoded: DataFrame, base_tokens: DataFrame, quotes: DataFrame,
                       tolerance: float = 1e-9, window_blocks: int = VWAP_WINDOW_BLOCKS,
                       top_k: int = VWAP_TOP_K) -> DataFrame:
    """Multi-hop trailing-VWAP valuation: trades valued by quote or fallback
    donate to the next, until no trade's value changes by more than
    ``tolerance`` of itself.

    A trade has no say in the price that values it, which would only delay
    the result.  ``round`` is the round of hops in which nothing changes any
    more, the same on every row."""
    from chainlake.session import checkpoint_root
    checkpoint_root(decoded.sparkSession)
    quoted = quote_value(decoded, base_tokens, quotes).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    is_open = F.col("base_side").isNull()
    prices = passed_on_prices(quoted.select(
        F.col("_row").alias("row"), "block", "tx_hash", "log_index", F.col("from_token_address").alias("sold"),
        F.col("to_token_address").alias("bought"), F.col("quanlity_in").alias("quantity_in"),
        F.col("quanlity_out").alias("quantity_out"), is_open.alias("open"), F.col("quote_usd").alias("usd")),
        tolerance, window_blocks, top_k)
    rounds = (prices.agg(F.max("hops")).first()[0] or 0) + 1
    by_quote = quoted.where(~is_open).withColumns({
        "amount_usd": F.col("quote_usd"), "value_rule": F.concat(F.lit("quote_"), "base_side")})
    quantity = F.when(F.col("value_rule") == "vwap_out", F.col("quanlity_out")).otherwise(F.col("quanlity_in"))
    by_trades = quoted.where(is_open).join(prices.withColumnRenamed("row", "_row").drop("hops"), "_row", "left") \
        .withColumn("amount_usd", F.when(F.col("value_rule").isNull(), 0.0).otherwise(quantity * F.col("unit_price"))) \
        .withColumn("value_rule", F.coalesce("value_rule", F.lit("none"))).drop("unit_price")
    return by_quote.unionByName(by_trades).drop("_row").withColumn("round", F.lit(rounds))
