"""Price reading: the strip rule and the decimal-mark (locale) rule."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickflow.functions.prices import locale_price, read_price, strip_price

CASES = [
    # text, strip, locale
    ("100.50", "100.50", "100.50"),
    ("1,234.56", "1234.56", "1234.56"),
    ("£12.00", "12.00", "12.00"),
    ("1'234.50", "1234.50", "1234.50"),
    ("1,234", "1234", "1234"),
    ("30,00", "3000", "30.00"),
    ("1.234,56", "1.23456", "1234.56"),
    ("1 234,56", "123456", "1234.56"),
    ("1.234", "1.234", "1234"),
    ("1.234.567", None, "1234567"),
    ("-5.00", "5.00", "-5.00"),
    ("kr. 100", "0.10", "100"),
    ("", None, None),
    ("N/A", None, None),
    (".", None, None),
    (None, None, None),
]


def _dec(x):
    return None if x is None else Decimal(x)


def test_strip_and_locale(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "p string")
    rows = df.select(strip_price(F.col("p")).alias("s"), locale_price(F.col("p")).alias("l")).collect()
    for (text, strip, loc), row in zip(CASES, rows):
        assert row.s == _dec(strip), (text, row.s)
        assert row.l == _dec(loc), (text, row.l)


def test_unknown_mode():
    with pytest.raises(ValueError):
        read_price(F.lit("1"), "guess")


def test_a_price_beyond_the_type_is_an_error(spark):
    huge = spark.createDataFrame([("9" * 19,)], "price string")
    with pytest.raises(Exception, match="price out of range"):
        huge.select(read_price(F.col("price"))).collect()
