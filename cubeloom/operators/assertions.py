"""Declarative column-level data quality tests, evaluated in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cubeloom.functions.text import to_sql_literals


@dataclass(frozen=True)
class ColumnTest:
    """A named column test. ``offence`` is a SQL predicate for failing rows and is never null."""

    name: str
    column: str
    offence: str


def not_null(column: str) -> ColumnTest:
    """Build a test that the column contains no nulls. Empty strings pass."""
    return ColumnTest("not_null", column, f"{column} IS NULL")


def accepted_values(column: str, *values: str) -> ColumnTest:
    """Build a test that the column contains only the given values or null."""
    condition = (
        f"({column} IS NOT NULL AND {column} NOT IN ({to_sql_literals(*values)}))"
    )
    return ColumnTest("accepted_values", column, condition)


def fails_any_test(tests: Sequence[ColumnTest]) -> str:
    """Return a SQL predicate matching rows that fail at least one test."""
    return "(" + " OR ".join(test.offence for test in tests) + ")"


def run_tests(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return one row per test: ``column_name``, ``test_name``, ``n_failures`` and ``n_rows``."""
    stack_args = ", ".join(
        f"{to_sql_literals(test.column, test.name)}, count_if({test.offence})"
        for test in tests
    )
    return df.selectExpr(
        f"stack({len(tests)}, {stack_args}) AS (column_name, test_name, n_failures)",
        "count(*) AS n_rows",
    )


def get_failing_rows(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return rows that fail any test, with the failures listed in a ``failed_tests`` array."""
    failure_exprs = ", ".join(
        f"if({test.offence}, {to_sql_literals(f'{test.name}({test.column})')}, NULL)"
        for test in tests
    )
    return df.filter(fails_any_test(tests)).selectExpr(
        "*", f"array_compact(array({failure_exprs})) AS failed_tests"
    )
