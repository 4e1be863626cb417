"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kassa.functions import (
    account_prefix,
    account_side,
    char_fixed,
    currency_class,
    fx_convert,
    parse_date_dmy,
    parse_date_iso,
    parse_key,
    round_four_places,
    round_thousands,
    varchar_truncate,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()[0]


def test_parse_key_accepts_whole_decimals(spark):
    assert one(spark, parse_key, "17") == 17
    assert one(spark, parse_key, "17.0") == 17
    assert one(spark, parse_key, " 17") == 17
    assert one(spark, parse_key, None) is None


def test_parse_key_rejects_fractions(spark):
    with pytest.raises(Exception):
        one(spark, parse_key, "17.5")


def test_dates_padding_optional(spark):
    assert one(spark, parse_date_iso, "2024-3-5") == dt.datetime(2024, 3, 5)
    assert one(spark, parse_date_iso, "2024-03-05") == dt.datetime(2024, 3, 5)
    assert one(spark, parse_date_dmy, "31.1.2024") == dt.datetime(2024, 1, 31)


def test_impossible_date_fails(spark):
    with pytest.raises(PySparkException):
        one(spark, parse_date_iso, "2024-02-31")


def test_text_cuts(spark):
    assert one(spark, lambda c: varchar_truncate(c, 3), "0840") == "084"
    assert one(spark, lambda c: varchar_truncate(c, 3), " ab") == " ab"
    assert one(spark, lambda c: char_fixed(c, 1), "") == " "
    assert one(spark, lambda c: char_fixed(c, 1), "АБ") == "А"


def test_report_rounding(spark):
    def units(v):
        return one(spark, round_thousands, Decimal(v), "v decimal(38,12)")

    def total(v):
        return one(spark, round_four_places, Decimal(v), "v decimal(38,12)")

    assert units("2500") == Decimal("2")      # ties to even
    assert units("3500") == Decimal("4")
    assert units("-2500") == Decimal("-2")
    assert total("0.05") == Decimal("0.0001")   # in thousands, ties away from zero
    assert total("-0.05") == Decimal("-0.0001")


def test_fx_convert_defaults_rate_to_one(spark):
    df = spark.createDataFrame([(Decimal("10.5000"), None), (Decimal("2.0000"), Decimal("3.5"))],
                               "a decimal(19,4), r decimal(16,8)")
    got = [r[0] for r in df.select(fx_convert("a", "r")).collect()]
    assert got == [Decimal("10.5"), Decimal("7.0")]


def test_classification(spark):
    rows = spark.createDataFrame([("643", "A", Decimal(30102810000010001001)),
                                  ("   ", "P", Decimal(4081781000001)),
                                  (None, "А", None)],
                                 "code string, side string, num decimal(20,0)")
    got = rows.select(currency_class("code"), account_side("side"),
                      account_prefix("num")).collect()
    assert [tuple(r) for r in got] == [("local", "1", "30102"), ("foreign", "2", "40817"),
                                       (None, "2", None)]
