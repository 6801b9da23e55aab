"""Move type strings such as 'pkg::pool::Pool<A, B<C, D>>'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_type(c) -> Column:
    """Text before the first '<', or all of it."""
    return F.substring_index(_col(c), "<", 1)


def _inner(c: Column) -> Column:
    start = F.instr(c, "<")
    last_close = F.length(c) - F.instr(F.reverse(c), ">") + 1
    end = F.when(F.instr(c, ">") > 0, last_close).otherwise(F.length(c) + 1)
    return c.substr(start + 1, end - start - 1)


def type_args(c) -> Column:
    """Arguments inside the outermost '<...>', split only at commas of
    bracket depth one and trimmed; nested arguments stay whole.  No '<'
    gives an empty list."""
    c = _col(c)
    inner = _inner(c)
    empty = F.array().cast("array<string>")

    def step(acc, ch):
        at_top = (ch == ",") & (acc["d"] == 0)
        depth = (F.when(ch == "<", acc["d"] + 1)
                 .when(ch == ">", acc["d"] - 1).otherwise(acc["d"]))
        return F.when(at_top, F.struct(acc["d"].alias("d"), F.lit("").alias("cur"),
                                       F.array_append(acc["out"], F.trim(acc["cur"])).alias("out"))) \
            .otherwise(F.struct(depth.alias("d"), F.concat(acc["cur"], ch).alias("cur"),
                                acc["out"].alias("out")))

    chars = F.split(inner, "")
    split_args = F.aggregate(
        chars,
        F.struct(F.lit(0).alias("d"), F.lit("").alias("cur"), empty.alias("out")),
        step,
        lambda acc: F.array_append(acc["out"], F.trim(acc["cur"])),
    )
    return F.when(F.instr(c, "<") == 0, empty).otherwise(split_args)


def type_arg(c, i: int) -> Column:
    """The i-th (0-based) type argument, or null."""
    return F.get(type_args(c), i)
