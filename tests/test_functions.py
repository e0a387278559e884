"""Tests for column functions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cubeloom.functions import periods
from cubeloom.functions.text import to_sql_literals, normalized_name_key
from cubeloom.functions.values import is_blank_or_zero, parse_number, round_half_up
from cubeloom.sources.scratch import create_local_dataframe


def assert_maps(
    spark, column: Column, expected: dict, input_type: str = "string"
) -> None:
    input_df = create_local_dataframe(
        spark, [(value,) for value in expected], f"x {input_type}"
    )
    assert dict(input_df.select("x", column).collect()) == expected


def test_parse_number_accepts_only_finite_decimal_literals(spark):
    valid = {
        "12": 12.0,
        " 12.5 ": 12.5,
        "1.25E+03": 1250.0,
        "+.5": 0.5,
        "3.": 3.0,
        "-1e-2": -0.01,
    }
    # Synthetic malformed values.
    invalid = [
        "12,5",
        "12d",
        "1f",
        "NaN",
        "inf",
        "0x1p3",
        "1e999",
        "9" * 400,
        "1\n",
        "\t1",
        "1_0",
        ".",
    ]
    assert_maps(spark, parse_number("x"), valid | dict.fromkeys([*invalid, "", None]))


def test_parse_number_normalizes_negative_zero(spark):
    assert_maps(spark, parse_number("x").cast("string"), {"-0": "0.0", "-0.0e3": "0.0"})


def test_detects_blank_and_zero_values(spark):
    blank_or_zero = dict.fromkeys([None, "", "  ", "0", "-0.00", " 0e9 "], True)
    assert_maps(
        spark,
        is_blank_or_zero("x"),
        blank_or_zero | dict.fromkeys(["0.004", "n/a", "0,0", "\t"], False),
    )


def test_ties_round_away_from_zero_despite_floating_point_error(spark):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        0.125: 0.13,
        2.674999: 2.67,
        1e9 + 0.125: 1e9 + 0.13,
    }
    assert_maps(
        spark, round_half_up("x", 2), expected | {0.004: 0.0, None: None}, "double"
    )


def test_period_grains(spark):
    known = {
        "2025-06": "month",
        "2025-06_YTD": "ytd",
        "2025-Q4": "quarter",
        "2025": "year",
    }
    other = dict.fromkeys(
        ["2025-13", "2025/06", "2025-06\n", "2025-Q5", "2025_YTD", None], "other"
    )
    assert_maps(
        spark,
        periods.grain("x"),
        known | {"All Months": "all", "~": "technical"} | other,
    )


def test_month_arithmetic_crosses_year_boundary(spark):
    months_df = create_local_dataframe(spark, [("2024-12",), ("2025-01",)], "x string")
    next_months_df = months_df.withColumn("i", periods.month_index("x")).select(
        periods.month_code("i + 1")
    )
    assert [month for (month,) in next_months_df.collect()] == ["2025-01", "2025-02"]


def test_month_of_date_returns_null_for_invalid_dates(spark):
    invalid = dict.fromkeys(
        ["2025-02-29", "2025-3-1", "01/03/2025", "2025-03-01 ", "", None]
    )
    assert_maps(spark, periods.month_of_date("x"), {"2024-02-29": "2024-02"} | invalid)


def test_sql_literals_round_trip_special_characters(spark):
    strings = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "{0}",
        "line\nbreak",
        "\\u0041",
        "%_",
        "é😀",
        "",
    ]
    assert (
        spark.range(1).select(expr(f"array({to_sql_literals(*strings)})")).first()[0]
        == strings
    )


def test_name_key_normalizes_case_spaces_and_unicode_but_preserves_accents(spark):
    expected = {
        " CONGÉS ": "congés",
        "Conge\N{COMBINING ACUTE ACCENT}s": "congés",
        "Conges": "conges",
    }
    assert_maps(spark, normalized_name_key("x"), expected | {None: None})
