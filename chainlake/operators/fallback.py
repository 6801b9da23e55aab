"""Prices that pass on from trade to trade, in chain order.

A price comes from trades of the same and a few earlier blocks.  So a span of
blocks is settled by one task in one go, and spans only wait for what the last
trades before them are worth.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks whose trades are settled by one task.
SPAN_BLOCKS = 10_000

PRICES = "row long, span long, edge boolean, value_rule string, unit_price double, usd double, hops int"
_COLUMNS = ("row", "block", "tx_hash", "log_index", "sold", "bought", "quantity_in", "quantity_out", "open", "before",
            "edge", "usd", "hops")


class Price(NamedTuple):
    unit: float
    #: Fallback prices between this one and a quote.
    hops: int


class _Donors:
    """Valued trades by block, side and token."""

    def __init__(self, window_blocks: int, top_k: int):
        self.window_blocks, self.top_k = window_blocks, top_k
        self.blocks: dict[int, dict] = {}

    def add(self, block: int, trades: list[dict]) -> None:
        for old in [b for b in self.blocks if b <= block - self.window_blocks]:
            del self.blocks[old]
        given = self.blocks.setdefault(block, defaultdict(list))
        for t in trades:
            if t["usd"] and t["usd"] > 0:
                for side, quantity in (("sold", "quantity_in"), ("bought", "quantity_out")):
                    order = (t["tx_hash"] or "", t["log_index"] or 0)
                    given[side, t[side]].append((order, t["usd"], t[quantity] or 0.0, t["hops"]))

    def price(self, side: str, token: str, block: int) -> Price | None:
        """USD by quantity of the latest trades that sold or bought the token."""
        latest: list[tuple] = []
        for b in range(block, block - self.window_blocks, -1):
            if b in self.blocks and len(latest) < self.top_k:
                latest += sorted(self.blocks[b].get((side, token), ()))
        latest = latest[:self.top_k]
        quantity = sum(t[2] for t in latest)
        return Price(sum(t[1] for t in latest) / quantity, 1 + max(t[3] for t in latest)) if quantity else None


def _settle_block(block: int, waiting: list[dict], donors: _Donors) -> None:
    """Value the open trades of a block: first those that earlier or quoted trades can price, then those that these can."""
    while waiting:
        valued, rest = [], []
        for token, trades in groupby(sorted(waiting, key=lambda t: t["bought"]), key=lambda t: t["bought"]):
            trades = list(trades)
            bought = donors.price("bought", token, block)
            sold = [None if bought else donors.price("sold", t["sold"], block) for t in trades]
            if not bought:
                # Without another source, the token is worth what its buyers gave for it.
                known = [(t, p) for t, p in zip(trades, sold) if p and t["quantity_in"] and t["quantity_out"]]
                if known:
                    bought = Price(sum(t["quantity_in"] * p.unit for t, p in known) / sum(t["quantity_out"] for t, _ in known),
                                   max(p.hops for _, p in known))
            for t, p in zip(trades, sold):
                rule, quantity, price = ("vwap_out", "quantity_out", bought) if bought else ("vwap_in", "quantity_in", p)
                if price:
                    t |= {"value_rule": rule, "unit_price": price.unit, "hops": price.hops,
                          "usd": (t[quantity] or 0.0) * price.unit}
                (valued if price else rest).append(t)
        donors.add(block, valued)
        if not valued:
            return
        waiting = rest


def _settle(window_blocks: int, top_k: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        donors, settled = _Donors(window_blocks, top_k), []
        rows = table.select(_COLUMNS).sort_by("block").to_pylist()
        for block, trades in groupby(rows, key=lambda t: t["block"]):
            trades = list(trades)
            waiting = [t for t in trades if t["open"] and not t["before"]]
            donors.add(block, [t for t in trades if not t["open"] or t["before"]])
            _settle_block(block, waiting, donors)
            settled += [t for t in waiting if "value_rule" in t]
        names = ("row", "edge", "value_rule", "unit_price", "usd", "hops")
        columns = {name: [t[name] for t in settled] for name in names}
        types = {"row": pa.int64(), "edge": pa.bool_(), "value_rule": pa.string(), "unit_price": pa.float64(),
                 "usd": pa.float64(), "hops": pa.int32()}
        made = {name: pa.array(columns[name], types[name]) for name in names}
        span = pa.array([key[0].as_py()] * len(settled), pa.int64())
        return pa.table({"row": made["row"], "span": span, **{n: made[n] for n in names[1:]}})

    return run


def passed_on_prices(trades: DataFrame, tolerance: float, window_blocks: int, top_k: int,
                     span_blocks: int = SPAN_BLOCKS) -> DataFrame:
    """``row, value_rule, unit_price, hops`` of every open trade that other trades can price.

    ``trades`` has ``row`` (unique), ``block, tx_hash, log_index, sold,
    bought, quantity_in, quantity_out, open`` and the ``usd`` of trades that
    are not open.  Spans are settled side by side; those whose preceding
    trades turn out to be worth something else are settled again.  Each pass
    makes at least one more span of a chain of prices final."""
    reach = window_blocks - 1
    span = F.floor(F.col("block") / span_blocks)
    trades = trades.where("block is not null and sold is not null and bought is not null") \
        .withColumns({"span": span, "edge": F.floor((F.col("block") + reach) / span_blocks) > span})
    before = trades.where("edge").withColumn("before", F.lit(True)) \
        .withColumn("span", F.explode(F.sequence(F.col("span") + 1, F.floor((F.col("block") + reach) / span_blocks))))
    copies = trades.withColumn("before", F.lit(False)).unionByName(before)

    def settled(rows: DataFrame) -> DataFrame:
        return rows.groupBy("span").applyInArrow(_settle(window_blocks, top_k), PRICES)

    prices = settled(copies.withColumn("hops", F.lit(0))).checkpoint()
    known = prices.where("false").select("row", "usd", "hops")
    while True:
        edges = prices.where("edge").select("row", "usd", "hops").checkpoint()
        moved = edges.join(known.select("row", F.col("usd").alias("was")), "row", "full_outer") \
            .where(~F.coalesce(F.abs(F.col("usd") - F.col("was")) <= tolerance * F.abs("usd"), F.lit(False))).select("row")
        again = before.join(moved, "row", "left_semi").select("span").distinct().checkpoint()
        if again.isEmpty():
            return prices.select("row", "value_rule", "unit_price", "hops")
        rows = copies.join(again, "span", "left_semi") \
            .join(edges.select("row", F.col("usd").alias("edge_usd"), "hops"), "row", "left") \
            .withColumns({"usd": F.coalesce("usd", "edge_usd"), "hops": F.coalesce("hops", F.lit(0))})
        prices = prices.join(again, "span", "left_anti").unionByName(settled(rows)).checkpoint()
        known = edges
