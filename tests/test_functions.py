"""Scalar expressions: multiplier parsing, signed quantities, day ranges, gain rounding."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from stockledger.functions import day_range, holding_gain, multiplier_value, signed_quantity

CASES = [("1", 1), ("-1.9", -1), (" 2 ", 2), ("+1", 1), ("-1.0", -1), ("x", None), ("", None),
         ("1e2", None), ("3000000000", None), (None, None), ("1.", None), (" -1", -1),
         ("2147483647", 2147483647), ("-2147483649", None), ("0.5", 0)]


def test_multiplier_values(spark):
    df = spark.createDataFrame([(m,) for m, _ in CASES], "m string")
    got = [r[0] for r in df.select(multiplier_value("m")).collect()]
    assert got == [v for _, v in CASES]


def test_signed_quantity_is_exact(spark):
    df = spark.createDataFrame([(decimal.Decimal("1.125"), "-1"), (None, "1"),
                                (decimal.Decimal("2.5"), "x")],
                               "quantity decimal(15,3), multiplier string")
    out = df.select(signed_quantity().alias("q"))
    assert out.schema["q"].dataType.simpleString() == "decimal(26,3)"
    assert [r[0] for r in out.collect()] == [decimal.Decimal("-1.125"), None, None]


def test_day_range_validation():
    assert day_range("2024-02-01", "2024-02-01") == (dt.date(2024, 2, 1), dt.date(2024, 2, 1))
    with pytest.raises(ValueError):
        day_range("2024-02-02", "2024-02-01")
    with pytest.raises(ValueError):
        day_range("2024-02-30", "2024-03-01")


@pytest.mark.parametrize("step,gain", [("0.125", "0.13"), ("-0.125", "-0.13")])
def test_gain_rounds_half_away_from_zero(spark, step, gain):
    df = spark.createDataFrame(
        [(decimal.Decimal("10"), decimal.Decimal("10") + decimal.Decimal(step), decimal.Decimal("10"),
          decimal.Decimal("1"))],
        "c decimal(15,4), nc decimal(15,4), np decimal(15,4), u decimal(15,3)")
    got = df.select(holding_gain(F.col("c"), F.col("nc"), F.col("np"), F.col("u"))).first()[0]
    assert got == decimal.Decimal(gain)


def test_gain_nulls(spark):
    rows = [(None, "11", "10", "5"), ("10", None, None, "5"), ("10", "11", "10", None),
            ("10", "10", "9", "5")]
    df = spark.createDataFrame(rows, "c string, nc string, np string, u string").select(
        *[F.col(c).cast("decimal(15,4)").alias(c) for c in ("c", "nc", "np")],
        F.col("u").cast("decimal(15,3)").alias("u"))
    got = [r[0] for r in df.select(holding_gain(F.col("c"), F.col("nc"), F.col("np"),
                                                F.col("u"))).collect()]
    assert got == [0, 0, None, 0]


def test_multiplier_with_a_line_break_is_no_number(spark):
    row = spark.range(1).select(multiplier_value(F.lit("1\n")).alias("v")).first()
    assert row["v"] is None
