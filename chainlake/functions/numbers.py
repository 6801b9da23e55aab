"""Wire numbers arrive as digit strings; these expressions parse them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_long(c) -> Column:
    """The text as a 64-bit integer, or null unless it is plain digits."""
    return F.regexp_extract(_col(c), r"^(-?[0-9]+)$", 1).try_cast("bigint")


def as_int(c) -> Column:
    return F.regexp_extract(_col(c), r"^(-?[0-9]+)$", 1).try_cast("int")


def positive_long(c) -> Column:
    """Epoch-millisecond times: a positive integer, else null."""
    v = as_long(c)
    return F.when(v > 0, v)


def valid_day(c) -> Column:
    """A 'YYYY-MM-DD' text that names a real calendar day, as a date."""
    c = _col(c)
    d = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(c.rlike(DAY_TEXT) & (F.date_format(d, "yyyy-MM-dd") == c), d)


def raw_digits(c) -> Column:
    """A raw u64 amount: digits with an optional trailing 'n'; else null."""
    return F.nullif(F.regexp_extract(_col(c), r"^([0-9]+)n?$", 1), F.lit(""))


def scale_raw(raw, decimals) -> Column:
    """raw / 10^decimals as a double.

    The value is parsed once from the decimal text 'raw' + 'e-' + decimals,
    so it is the correctly rounded double of the exact quotient and never
    overflows a long, whatever the raw width.
    """
    raw = _col(raw)
    decimals = _col(decimals)
    return F.concat(raw, F.lit("e-"), decimals.cast("string")).try_cast("double")


def gas_total(gas_map) -> Column:
    """Sum of every gas entry as a 20-digit decimal, the storage rebate
    added as the chain reports it (not subtracted)."""
    gas_map = _col(gas_map)
    return F.aggregate(
        F.map_values(gas_map),
        F.lit(0).cast("decimal(20,0)"),
        lambda acc, x: (acc + F.coalesce(as_long(x).cast("decimal(20,0)"),
                                         F.lit(0).cast("decimal(20,0)"))).cast("decimal(20,0)"),
    )


def net_gas(gas_map) -> Column:
    """Computation plus storage cost minus the storage rebate."""
    gas_map = _col(gas_map)

    def part(key):
        return F.coalesce(as_long(gas_map[key]).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))

    return (part("computationCost") + part("storageCost") - part("storageRebate")).cast("decimal(21,0)")


def is_json_object(c) -> Column:
    """True when the text is a well-formed JSON object."""
    return F.json_object_keys(_col(c)).isNotNull()
