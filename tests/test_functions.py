"""Tests comparing column expressions with Python's built-in conversions."""

import math
import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfscore.functions.dates import utc_day, parse_utc_datetime, utc_month, utc_week
from shelfscore.functions.numbers import (
    decade,
    rating_bound,
    rounded_mean,
    to_int,
    year_value,
)
from shelfscore.functions.text import (
    WHITESPACE,
    author_names,
    fold_accents,
    search_text,
    squeeze,
    strip,
)
from tests.support import utc_time, make_df, collect_rows


@pytest.fixture
def check(spark):
    def check_cases(column_fn, cases, input_type="string"):
        input_df = make_df(spark, [(value,) for value in cases], f"value {input_type}")
        results = [
            result
            for (result,) in collect_rows(input_df.select(column_fn(F.col("value"))))
        ]
        assert dict(zip(cases, results)) == cases

    return check_cases


def test_rounded_mean_matches_python_for_all_small_totals(spark):
    counts_df = spark.range(1, 201).select(F.col("id").alias("count"))
    totals_df = counts_df.withColumn(
        "total", F.explode(F.sequence(-F.col("count"), 5 * F.col("count")))
    )
    for count, total, mean in collect_rows(
        totals_df.withColumn("mean", rounded_mean("total", "count"))
    ):
        assert mean == round(total / count, 2), (total, count)


def test_rounded_mean_handles_large_and_null_totals(spark):
    totals_df = make_df(
        spark,
        [(2**40 + 1, 8), (10**13 * 107, 10**13 * 40), (None, 0)],
        "total bigint, count bigint",
    )
    assert collect_rows(totals_df.select(rounded_mean("total", "count"))) == [
        (round((2**40 + 1) / 8, 2),),
        (2.67,),
        (None,),
    ]


def test_whitespace_matches_unicode_property():
    separators = "\x1c\x1d\x1e\x1f"
    assert set(WHITESPACE + separators) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }


def test_strip_and_search_text(check):
    check(
        strip,
        {
            f"{WHITESPACE}a \t b{WHITESPACE}": "a \t b",
            WHITESPACE: "",
            "\u200ba": "\u200ba",
            None: None,
        },
    )
    check(
        search_text,
        {
            text: text.lower().strip()
            for text in (" JOHN\xa0", "GARCÍA", "İSTANBUL", "ΟΔΥΣΣΕΥΣ")
        },
    )
    check(squeeze, {"\u3000Two \t\xa0RIVERS ": "two rivers"})


def test_author_names(check):
    check(
        author_names,
        {
            "Ana Ruiz , ANA RUIZ,,\xa0,Lee  Park": ["ana ruiz", "lee  park"],
            "": [],
            None: None,
        },
    )


def test_fold_accents(check):
    check(
        fold_accents,
        {
            "garcía": "garcia",
            "garci\u0301a": "garcia",
            "łukasz ǿre": "lukasz ore",
            "й 한": "и 한",
        },
    )


def test_to_int(check):
    check(
        to_int,
        {"+04": 4, " -7\xa0": -7, f"{WHITESPACE}1{WHITESPACE}": 1, "0" * 30 + "5": 5},
    )
    check(
        to_int, {"2147483647": 2**31 - 1, "-2147483648": -(2**31), "2147483648": None}
    )
    check(
        to_int,
        dict.fromkeys(["4.0", "4.", "", "+", "1 2", "1_0", "４", "4d", "1e1", None]),
    )


def test_year_value_ignores_digit_grouping(check):
    check(
        year_value,
        {
            "2.004": 2004,
            "2,004": 2004,
            "2004.0": 20040,
            ". 2004 ,": 2004,
            ".": None,
            "200x": None,
        },
    )


def test_rating_bound(spark, check):
    check(
        rating_bound,
        {"3,6": 3.6, " 4.\xa0": 4.0, ".5": 0.5, "+4E-1": 0.4, "1e999": math.inf},
    )
    check(rating_bound, {"INF": math.inf, "-Infinity": -math.inf, "+inf": math.inf})
    check(
        rating_bound,
        dict.fromkeys(
            ["", ".", "4d", "4f", "0x1p2", "1,2,3", "e1", "4e", "high", "４", "infinit"]
        ),
    )
    check(
        lambda text: F.isnan(rating_bound(text)),
        {"nan": True, "-NaN": True, "+NAN": True},
    )


def test_decade(check):
    check(
        decade,
        {2004: 2000, 2010: 2010, 0: 0, -5: -10, -10: -10, 2**31 - 1: 2147483640},
        "int",
    )


def test_date_functions_use_utc(check):
    check(
        utc_day,
        {utc_time(): date(2024, 1, 1), utc_time(microseconds=-1): date(2023, 12, 31)},
        "timestamp",
    )
    check(
        utc_day,
        {parse_utc_datetime("1969-12-31T23:59:59.9"): date(1969, 12, 31)},
        "timestamp",
    )
    check(
        utc_week,
        {
            utc_time(days=7): date(2024, 1, 8),
            utc_time(days=7, seconds=-1): date(2024, 1, 1),
        },
        "timestamp",
    )
    check(
        utc_month,
        {
            utc_time(days=31): date(2024, 2, 1),
            utc_time(days=31, seconds=-1): date(2024, 1, 1),
        },
        "timestamp",
    )
    assert (
        parse_utc_datetime("2024-01-01")
        == parse_utc_datetime("2024-01-01T02:00+02:00")
        == utc_time()
    )
