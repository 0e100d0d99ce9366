"""Tests for column expressions on boundary values. All names and malformed strings are synthetic."""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from bondmill.functions.categories import age_band
from bondmill.functions.dates import (
    date_range,
    month_range,
    parse_day_first_date,
    parse_iso_date,
)
from bondmill.functions.draws import RowRandomGenerator
from bondmill.functions.interest import annual_yield, solve_annuity_growth, monthly_rate
from bondmill.functions.money import format_brazilian, mean_half_even
from bondmill.functions.text import (
    WHITE_SPACE,
    clean_text,
    comparable_text,
    parse_number,
)


def evaluate_expression(spark, expression, values, dtype="string") -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
    return dict(
        zip(values, (row[0] for row in df.select(expression(col("x"))).collect()))
    )


def test_whitespace_matches_unicode_definition():
    separators = {
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c)[0] == "Z"
    }
    assert set(WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_clean_text_trims_only_outer_whitespace_and_preserves_null(spark):
    expected = {
        "\t a  b\xa0\n": "a  b",
        " \t": None,
        "": None,
        None: None,
        "nan": "nan",
        "à": "à",
    }
    assert evaluate_expression(spark, clean_text, expected) == expected


def test_comparable_text_normalizes_whitespace_case_and_unicode_but_keeps_accents(
    spark,
):
    decomposed = unicodedata.normalize("NFD", " JOSÉ\t\xa0Lima ")
    expected = {decomposed: "josé lima", "Jose Lima": "jose lima", None: "", " ": ""}
    assert evaluate_expression(spark, comparable_text, expected) == expected


@pytest.mark.parametrize(
    "kind, expected",
    [
        (
            "int",
            {
                " 007": 7,
                "-3": -3,
                "+3": None,
                "1.0": None,
                "2147483648": None,
                "٣": None,
            },
        ),
        (
            "decimal(12,2)",
            {
                "0.005": Decimal("0.01"),
                "-0.005": Decimal("-0.01"),
                "1." + "0" * 60: Decimal("1.00"),
                "9999999999.995": None,
                "12,50": None,
                "1e2": None,
                ".5": None,
            },
        ),
    ],
)
def test_parse_number_returns_null_for_malformed_or_out_of_range_input(
    spark, kind, expected
):
    assert (
        evaluate_expression(spark, lambda text: parse_number(text, kind), expected)
        == expected
    )


def test_date_parsers_require_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 00:00",
        "2024-02",
        "0000-01-01",
        "29/02/2024",
        "",
        None,
    ]
    expected = {"\xa02024-02-29\n": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    assert evaluate_expression(spark, parse_iso_date, expected) == expected
    invalid_dates = [
        "31/02/2024",
        "1/2/2024",
        " 01/02/2024",
        "01/02/2024\n",
        "01/02/0000",
    ]
    expected = {"01/02/2024": date(2024, 2, 1), **dict.fromkeys(invalid_dates)}
    assert evaluate_expression(spark, parse_day_first_date, expected) == expected


def test_date_and_month_ranges_are_null_when_start_is_after_end(spark):
    end = lit(date(2024, 3, 1))
    starts = [date(2024, 2, 29), date(2024, 4, 1), None]
    days = evaluate_expression(
        spark, lambda start: date_range(start, end), starts, "date"
    )
    months = evaluate_expression(
        spark, lambda start: month_range(start, end), starts, "date"
    )
    assert list(days.values()) == [[date(2024, 2, 29), date(2024, 3, 1)], None, None]
    assert list(months.values()) == [[date(2024, 2, 1), date(2024, 3, 1)], None, None]


def test_age_band_upper_bounds_are_inclusive(spark):
    expected = {
        -1: "18–25",
        25: "18–25",
        26: "26–35",
        45: "36–45",
        60: "46–60",
        61: "60+",
        None: None,
    }
    assert evaluate_expression(spark, age_band, expected, "int") == expected


def test_brazilian_number_format(spark):
    expected = {
        Decimal("1234.5"): "1.234,50",
        Decimal("-1234567"): "-1.234.567,00",
        Decimal(0): "0,00",
    }
    assert (
        evaluate_expression(
            spark, lambda number: format_brazilian(number, 2), expected, "decimal(22,2)"
        )
        == expected
    )


@pytest.mark.parametrize("rows, expected", [(2, "0.00"), (2_000_001, "0.01")])
def test_mean_half_even_distinguishes_exact_ties_from_near_ties(spark, rows, expected):
    amounts_df = spark.range(rows).selectExpr(
        "CAST((1 - id % 2) / 100 AS decimal(12,2)) AS x"
    )
    assert amounts_df.agg(mean_half_even("x")).first()[0] == Decimal(expected)


def test_annual_yield_compounds_monthly_rate_and_rounds_half_away_from_zero(spark):
    assert (
        1 + evaluate_expression(spark, monthly_rate, [12.0], "double")[12.0]
    ) ** 12 == pytest.approx(1.12)
    expected = {
        12.0: Decimal("0.12"),
        10.00005: Decimal("0.100001"),
        -0.00005: Decimal("-0.000001"),
    }
    assert evaluate_expression(spark, annual_yield, expected, "double") == expected


def test_annuity_growth_solver_converges_for_extreme_inputs(spark):
    cases = [
        (n, multiple)
        for n in (1, 2, 3, 48, 600, 119_988)
        for multiple in (
            1e-12,
            0.01,
            1.0,
            30.0,
            1e20,
            *(n * (1 + d) for d in (0.0, 1e-13, -1e-9, 1e-6)),
        )
    ]
    df = spark.createDataFrame(cases, "n int, multiple double")
    for n, multiple, growth in df.select(
        "*", solve_annuity_growth(col("n"), col("multiple"))
    ).collect():
        assert math.fsum(growth**k for k in range(1, n + 1)) == pytest.approx(
            multiple, rel=1e-10, abs=0
        )


def test_samples_match_weights_and_random_streams_are_independent(spark):
    rng = RowRandomGenerator(1, "id")
    samples_df = spark.range(40_000).select(
        rng.weighted_choice("status", {"a": 75, "b": 25}), rng.integer("coin", 0, 1)
    )
    counts = Counter(map(tuple, samples_df.collect()))
    expected = {("a", 0): 15_000, ("a", 1): 15_000, ("b", 0): 5_000, ("b", 1): 5_000}
    assert counts == pytest.approx(expected, rel=0.05)
