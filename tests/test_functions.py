import pytest
from pyspark.sql import functions as F

from chainlake.functions import as_long, canonical_coin, gas_total, raw_digits, scale_raw, type_args
from chainlake.functions.numbers import net_gas


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    ("0x0002::sui::SUI", "0x2::sui::SUI"),
    ("0x2::sui::SUI", "0x2::sui::SUI"),
    ("2::sui::SUI", "0x2::sui::SUI"),
    ("0000::a::B", "0x0::a::B"),
    ("0x000", "0x0"),
    ("0x00ab::m::T<0x0002::sui::SUI>", "0xab::m::T<0x0002::sui::SUI>"),
    ("0xABC::m::T", "0xABC::m::T"),
    ("0xzz::m::T", "0xzz::m::T"),
    ("", ""),
    (None, None),
])
def test_canonical_coin(spark, raw, expected):
    assert one(spark, canonical_coin("x"), raw) == expected
    # applying it twice equals once
    assert one(spark, canonical_coin(canonical_coin("x")), raw) == expected


@pytest.mark.parametrize("t,base,args", [
    ("0x1::pool::Pool<0x2::sui::SUI, 0x3::a::B>", "0x1::pool::Pool", ["0x2::sui::SUI", "0x3::a::B"]),
    ("0x1::w::W<0x2::x::X<0x3::a::A, 0x4::b::B>>", "0x1::w::W", ["0x2::x::X<0x3::a::A, 0x4::b::B>"]),
    ("0x1::p::P<A, B<C, D>, E>", "0x1::p::P", ["A", "B<C, D>", "E"]),
    ("0x2::coin::Coin", "0x2::coin::Coin", []),
])
def test_type_args(spark, t, base, args):
    from chainlake.functions import base_type
    assert one(spark, type_args("x"), t) == args
    assert one(spark, base_type("x"), t) == base


def test_numbers(spark):
    assert one(spark, as_long("x"), "n/a") is None
    assert one(spark, as_long("x"), "31000000") == 31000000
    assert one(spark, raw_digits("x"), "123n") == "123"
    assert one(spark, raw_digits("x"), "") is None
    # the largest u64 scales without overflow
    assert one(spark, scale_raw("x", F.lit(9)), "18446744073709551615") == pytest.approx(18446744073.709551615)
    assert one(spark, scale_raw("x", F.lit(0)), "5") == 5.0


def test_gas_totals(spark):
    df = spark.createDataFrame([({"computationCost": "6170000", "storageCost": "11377200",
                                  "storageRebate": "10932372", "nonRefundableStorageFee": "110428"},)],
                               "g map<string,string>")
    row = df.select(gas_total("g").alias("raw"), net_gas("g").alias("net")).first()
    assert int(row["raw"]) == 28_590_000
    assert int(row["net"]) == 6_614_828
