"""Transform cube extract rows into facts, cells and lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cubeloom.axes import (
    COORDINATES,
    LINE_KEYS,
    MEASURE_AXIS,
    SERIES_KEYS,
    TECHNICAL_MEMBER,
)
from cubeloom.functions.text import to_sql_literals
from cubeloom.functions.values import parse_number
from cubeloom.operators.frames import repartition_by_size, union_all

HAS_COORDINATES = " AND ".join(f"{axis} IS NOT NULL" for axis in COORDINATES)
HAS_REAL_PERIOD = f"periode <> {to_sql_literals(TECHNICAL_MEMBER)}"

COORDINATE_SCHEMA = ", ".join(f"{axis} string" for axis in COORDINATES)
FACT_SCHEMA = f"{COORDINATE_SCHEMA}, value_raw string, value_num double"

_MAX_FILTER_VALUES = 1000


def with_numeric_value(df: DataFrame) -> DataFrame:
    """Add ``value_num`` if it is missing by parsing the raw value (null if not numeric)."""
    if "value_num" in df.columns:
        return df
    return df.withColumn("value_num", parse_number("value_raw"))


def to_facts(df: DataFrame) -> DataFrame:
    """Build the long-format fact table: all rows with a real period, plus ``value_num``."""
    return with_numeric_value(df.filter(HAS_REAL_PERIOD))


def filter_with_coordinates(df: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Keep rows with all six coordinates, optionally filter by measure, and add ``value_num``."""
    measure_filter = (
        f"{MEASURE_AXIS} IN ({to_sql_literals(*measures)}) AND " if measures else ""
    )
    return with_numeric_value(df.filter(measure_filter + HAS_COORDINATES))


def measures_to_scan(required_measures: DataFrame) -> list[str]:
    """Collect the distinct measures of a single-column DataFrame for use as a scan filter.

    If there are too many, return an empty list so that all measures are scanned.
    """
    names = [
        name
        for (name,) in required_measures.dropna()
        .distinct()
        .take(_MAX_FILTER_VALUES + 1)
    ]
    return names if len(names) <= _MAX_FILTER_VALUES else []


def to_cells(df: DataFrame, partition_keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Deduplicate by coordinates, keeping the maximum value and dropping non-numeric cells.

    The result is hash-partitioned by ``partition_keys``.
    """
    partitioned = repartition_by_size(df, *partition_keys)
    cells = partitioned.groupBy(*COORDINATES).agg(expr("max(value_num) AS value_num"))
    return cells.filter("value_num IS NOT NULL")


def pivot_aggregates(measures: Mapping[str, str]) -> list[Column]:
    """Return aggregates that pivot measures into columns and deduplicate in the same shuffle."""
    return [
        expr(
            f"max(value_num) FILTER (WHERE {MEASURE_AXIS} = {to_sql_literals(measure)}) AS {column}"
        )
        for column, measure in measures.items()
    ]


def unpivot_measures(
    lines: DataFrame, measures: Mapping[str, str], *extra_columns: str
) -> DataFrame:
    """Unpivot non-null measure columns into cells, reversing :func:`pivot_aggregates`."""
    stack_args = ", ".join(
        f"{to_sql_literals(measure)}, {column}" for column, measure in measures.items()
    )
    stack_expr = f"stack({len(measures)}, {stack_args}) AS ({MEASURE_AXIS}, value_num)"
    return lines.selectExpr(*LINE_KEYS, stack_expr, *extra_columns).filter(
        "value_num IS NOT NULL"
    )


def member_counts(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``axis`` and non-null ``member_name``, scanning one column per axis."""
    members = union_all(
        df.selectExpr(f"{to_sql_literals(axis)} AS axis", f"{axis} AS member_name")
        for axis in axes
    )
    counts = members.groupBy("axis", "member_name").agg(expr("count(*) AS n_rows"))
    return counts.filter("member_name IS NOT NULL")
