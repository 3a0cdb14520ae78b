import pytest
from pyspark.sql import functions as F

from varzea.functions import exact_sum, int_text_fractional, to_float, to_int

# (text, integer rule, float rule)
CAST_VECTORS = [
    ("1", 1, 1.0),
    ("1.0", 1, 1.0),
    ("1.9", 1, 1.9),
    ("-1.9", -1, -1.9),
    (".5", 0, 0.5),
    ("5.", 5, 5.0),
    ("1e2", None, 100.0),
    (" 7 ", 7, 7.0),
    ("0293", 293, 293.0),
    ("+3", 3, 3.0),
    ("2147483647", 2147483647, 2147483648.0),
    ("2147483648", None, 2147483648.0),
    ("-2147483648", -2147483648, -2147483648.0),
    ("NA", None, None),
    ("", None, None),
    ("1,5", None, None),
    ("+", None, None),
    ("1.2.3", None, None),
    ("1d", None, None),
    ("0x10", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_number_rules(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in CAST_VECTORS], "s string")
        got = df.select("s", to_int("s").alias("i"), to_float("s").alias("f")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for row, (text, want_int, want_float) in zip(got, CAST_VECTORS):
        assert row.s == text
        assert row.i == want_int, text
        if want_float is None:
            assert row.f is None, text
        else:
            assert row.f == pytest.approx(want_float, rel=1e-6), text


def test_special_float_spellings(spark):
    df = spark.createDataFrame([("NaN",), ("Infinity",), ("-inf",), ("nan ",)], "s string")
    got = [r.f for r in df.select(to_float("s", "double").alias("f")).collect()]
    assert got[0] != got[0] and got[3] != got[3]
    assert got[1] == float("inf") and got[2] == float("-inf")


def test_fractional_flag(spark):
    df = spark.createDataFrame([("1.9",), ("1.0",), ("2",), ("NA",), ("1.05",)], "s string")
    got = [r.x for r in df.select(int_text_fractional("s").alias("x")).collect()]
    assert got == [True, False, False, False, True]


def test_exact_sum_is_order_independent(spark):
    values = [0.1] * 10 + [-0.1] * 10 + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for parts in (1, 3, 7):
        total = df.repartition(parts).agg(exact_sum("x").alias("t")).first().t
        assert total == 0.0
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "x double").agg(exact_sum("x").alias("t")).first().t
    assert nan != nan
