"""Profit per trader and token at average cost, over trades in chain order.

A trader's position changes with every trade, but what a stretch of trades
does to any position is a small summary.  Trades are summarised by span of
blocks, and only the summaries of a trader are followed in order, so one
trader's trades spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks whose trades of one trader and token are summarised by one task.
SPAN_BLOCKS = 10_000

#: Held quantities below this share of what was traded are rounding, not a position.
DUST = 1e-12

_KEYS = ["trader", "token"]
_EFFECTS = ["keep", "cost", "gain_per_cost", "gain", "bought", "sold", "unmatched", "n_trades"]
_TEXT, _NUMBER, _COUNT = pa.string(), pa.float64(), pa.int64()
SUMMARY = pa.schema([("trader", _TEXT), ("token", _TEXT), ("span", _COUNT), *((name, _NUMBER) for name in _EFFECTS[:-1]),
                     ("n_trades", _COUNT)])
PROFIT = pa.schema([("trader", _TEXT), ("token", _TEXT), *((name, _NUMBER) for name in (
    "bought", "sold", "unmatched", "held", "cost", "realised")), ("n_trades", _COUNT)])


def _ddl(schema: pa.Schema) -> str:
    names = {_TEXT: "string", _NUMBER: "double", _COUNT: "long"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def trader_legs(trades: DataFrame) -> DataFrame:
    """``trader, token, block, tx_hash, log_index, side, quantity, value``: what each valued trade sold and bought.

    Trades without a value, a trader or a token have no part in a profit.  A
    swap of a token for itself sells before it buys."""
    legs = F.array(
        F.struct(F.lit(0).alias("side"), F.col("from_token_address").alias("token"), F.col("quanlity_in").alias("quantity")),
        F.struct(F.lit(1).alias("side"), F.col("to_token_address").alias("token"), F.col("quanlity_out").alias("quantity")))
    return (trades.where((F.col("amount_usd") > 0) & F.col("origin_sender_address").isNotNull())
            .select(F.col("origin_sender_address").alias("trader"), "block", "tx_hash", "log_index", F.col("amount_usd").alias("value"), F.inline(legs))
            .where((F.col("quantity") > 0) & F.col("token").isNotNull()))


def held_before(legs: DataFrame) -> DataFrame:
    """Add ``span`` and ``held``: the quantity a trader holds of a token before each trade.

    A sale takes what is held at most, so holdings are the running sum of
    buys less sales, raised by the lowest value that sum had below zero.  Both
    come from windows over spans, joined to windows inside a span."""
    change = F.when(F.col("side") == 1, F.col("quantity")).otherwise(-F.col("quantity"))
    inside = Window.partitionBy(*_KEYS, "span").orderBy("block", "tx_hash", "log_index", "side")
    legs = (legs.withColumn("span", F.coalesce(F.floor(F.col("block") / SPAN_BLOCKS), F.lit(-1)).cast("long"))
            .withColumn("change", change)
            .withColumn("sum", F.sum("change").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("low", F.min("sum").over(inside.rowsBetween(Window.unboundedPreceding, -1))))
    spans = legs.groupBy(*_KEYS, "span").agg(F.sum("change").alias("total"), F.min("sum").alias("lowest"))
    earlier = Window.partitionBy(*_KEYS).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (spans.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0.0)))
             .withColumn("floor", F.least(F.coalesce(F.min(F.col("before") + F.col("lowest")).over(earlier), F.lit(0.0)),
                                          F.lit(0.0)))
             .select(*_KEYS, "span", "before", "floor"))
    low = F.least("floor", F.coalesce(F.col("before") + F.col("low"), F.lit(0.0)))
    return (legs.join(spans, [*_KEYS, "span"])
            .withColumn("held", F.greatest(F.col("before") + F.col("sum") - F.col("change") - low, F.lit(0.0)))
            .drop("change", "sum", "low", "before", "floor"))


def _by_key(keys: list[str], columns: list[str], summary: Callable[[list[tuple]], dict], schema: pa.Schema):
    """One row for each run of rows with equal keys; groups may be tiny, so a task takes them from one stream."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            names = [batch.column(name).to_pylist() for name in (*keys, *columns)]
            yield from zip(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(rows(batches), key=lambda row: row[:len(keys)])
        made = (dict(zip(keys, key)) | summary([row[len(keys):] for row in group]) for key, group in groups)
        while part := list(islice(made, 10_000)):
            yield pa.RecordBatch.from_pylist(part, schema)

    return run


def _summary(rows: list[tuple]) -> dict:
    """What a span of trades does to any cost c: it becomes keep * c + cost, and the gain is gain_per_cost * c + gain."""
    keep, cost, gain_per_cost, gain, totals, unmatched = 1.0, 0.0, 0.0, 0.0, [0.0, 0.0], 0.0
    for side, quantity, value, held in rows:
        totals[side] += quantity
        if side:
            cost += value
            continue
        matched = min(quantity, held)
        unmatched += quantity - matched
        if matched <= 0:
            continue
        share = matched / held
        gain += value * matched / quantity - cost * share
        gain_per_cost -= keep * share
        left = 0.0 if held - matched <= DUST * held else 1 - share
        keep, cost = keep * left, cost * left
    return {"keep": keep, "cost": cost, "gain_per_cost": gain_per_cost, "gain": gain,
            "bought": totals[1], "sold": totals[0], "unmatched": unmatched, "n_trades": len(rows)}


def _followed(rows: list[tuple]) -> dict:
    """The summaries of one trader and token, one after the other."""
    rows = [dict(zip(_EFFECTS, row)) for row in rows]
    cost = gain = 0.0
    for r in rows:
        gain += r["gain_per_cost"] * cost + r["gain"]
        cost = r["keep"] * cost + r["cost"]
    total = {name: math.fsum(r[name] for r in rows) for name in ("bought", "sold", "unmatched")}
    held = total["bought"] - total["sold"] + total["unmatched"]
    held = held if held > DUST * total["bought"] else 0.0
    return {**total, "held": held, "cost": cost if held else 0.0, "realised": gain,
            "n_trades": sum(r["n_trades"] for r in rows)}


def trader_pnl(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Realised and open profit of every trader and token.

    Every purchase adds its USD value to the cost of what is held; a sale
    takes a like share of quantity and cost, and its value less that cost is
    ``realised``.  What a trader sells beyond the trades' purchases came from
    elsewhere at an unknown cost: it is ``unmatched`` and makes no profit.
    ``open_profit`` is what is ``held`` at the token's price, null without
    one, less its ``cost``.  ``prices`` has ``token_address, price``."""
    keys = [*_KEYS, "span"]
    summaries = (held_before(trader_legs(trades)).repartition(*keys)
                 .sortWithinPartitions(*keys, "block", "tx_hash", "log_index", "side")
                 .mapInArrow(_by_key(keys, ["side", "quantity", "value", "held"], _summary, SUMMARY), _ddl(SUMMARY)))
    followed = (summaries.repartition(*_KEYS).sortWithinPartitions(*keys)
                .mapInArrow(_by_key(_KEYS, _EFFECTS, _followed, PROFIT), _ddl(PROFIT)))
    priced = followed.join(prices.select(F.col("token_address").alias("token"), "price"), "token", "left")
    open_profit = F.when(F.col("held") > 0, F.col("held") * F.col("price") - F.col("cost")).otherwise(0.0)
    return priced.withColumn("open_profit", open_profit).select(
        "trader", "token", "n_trades", "bought", "sold", "unmatched", "held", "cost", "realised", "price", "open_profit")
