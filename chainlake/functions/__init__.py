"""Column expressions shared by every job: number parsing, coin types,
Move type strings, JSON checks and bloom-filter key hashing."""

from chainlake.functions.coins import canonical_coin, with_hex_prefix
from chainlake.functions.movetypes import base_type, type_args
from chainlake.functions.numbers import (
    as_int, as_long, gas_total, is_json_object, positive_long, raw_digits,
    scale_raw, valid_day,
)

__all__ = [
    "as_int", "as_long", "base_type", "canonical_coin", "gas_total", "is_json_object",
    "positive_long", "raw_digits", "scale_raw", "type_args", "valid_day", "with_hex_prefix",
]
