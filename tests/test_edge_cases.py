"""Hand-made edge cases of the column rules (made-up rows, built here)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from renewscope.functions.dates import completed_years, parse_day_first
from renewscope.functions.text import clean_conviction_code, new_business_id, renewal_id
from renewscope.operators.top1 import nulls_last, top1


def test_completed_years_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2021, 2, 28)),
                                (dt.date(2000, 2, 29), dt.date(2021, 3, 1)),
                                (None, dt.date(2021, 3, 1))], "b date, e date")
    got = [r[0] for r in df.select(completed_years("b", "e")).collect()]
    assert got == [20, 21, None]


def test_day_first_dates(spark):
    df = spark.createDataFrame([("31/12/1980",), ("1/2/1980",), (" 3/4/1999 ",), ("1980-02-01",),
                                ("31/02/2020",), ("junk",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_day_first("t")).collect()]
    assert got == [dt.date(1980, 12, 31), dt.date(1980, 2, 1), dt.date(1999, 4, 3), None,
                   None, None, None]


def test_ids(spark):
    df = spark.createDataFrame([("123", "123"), ("123", "12345678901"), ("12345678901", "0")],
                               "rn string, nb string")
    got = [tuple(r) for r in df.select(renewal_id(F.col("rn")), new_business_id(F.col("nb")))
           .collect()]
    assert got == [("0000000123", "0000000123"), ("0000000123", "2345678901"),
                   ("12345678901", "0000000000")]


def test_conviction_codes(spark):
    df = spark.createDataFrame([("SP30",), ("SP 30 - 2",), ("DR10-1",), (None,)], "c string")
    got = [r[0] for r in df.select(clean_conviction_code(F.col("c"))).collect()]
    assert got == ["SP30", "SP30", "DR10", None]


def test_top1_ignores_input_order_and_puts_null_last(spark):
    rows = [("p", 2, "b"), ("p", 1, None), ("p", 1, "z"), ("p", 1, "a"), ("q", 5, None)]
    for ordering in (rows, list(reversed(rows))):
        df = spark.createDataFrame(ordering, "k string, ts int, sub string")
        got = {r.k: (r.ts, r.sub) for r in
               top1(df, ["k"], [F.col("ts"), *nulls_last(F.col("sub"))]).collect()}
        assert got == {"p": (1, "a"), "q": (5, None)}


def test_floored_costs_match(spark):
    df = spark.createDataFrame([(Decimal("100.10"), Decimal("100.90"))],
                               "a decimal(12,2), b decimal(12,2)")
    assert df.select((F.floor("a") == F.floor("b")).alias("x")).first().x
