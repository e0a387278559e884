"""Validated aggregations and an additivity check for planned ones."""

import datetime
import logging
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cubeloom.axes import LABEL_COLUMNS, MEASURE_AXIS, MEMBER_AXES, TECHNICAL_MEMBER
from cubeloom.cube import Cube, Source
from cubeloom.functions.derived import IS_OVERPRODUCTION
from cubeloom.functions.periods import MONTH_PATTERN, is_month
from cubeloom.functions.text import to_sql_literals
from cubeloom.measures import (
    DERIVED_RATIOS,
    LEVEL_MEASURES,
    YEAR_PERIOD_MEASURES,
    YTD_PERIOD_MEASURES,
    PRODUCTION,
    RATES,
)
from cubeloom.operators.cells import HAS_REAL_PERIOD, filter_with_coordinates
from cubeloom.operators.joins import lookup_join
from cubeloom.plans.versions.selection import get_default_version
from cubeloom.sources.scratch import create_local_dataframe

log = logging.getLogger(__name__)

_SLICE_AXES = ("periode", "version_fpm", MEASURE_AXIS)


class Aggregation(NamedTuple):
    """A planned aggregation: its grouping axes (period, version, measure) and base-cell filter."""

    group_by: Sequence[str]
    base_cells_only: bool = False


COMMON_AGGREGATIONS = {
    "period": Aggregation(["periode"]),
    "measure": Aggregation(["periode", MEASURE_AXIS]),
    "version": Aggregation(["periode", "version_fpm"]),
    "both": Aggregation(_SLICE_AXES),
    "base": Aggregation(_SLICE_AXES, base_cells_only=True),
}


def governed_question(
    spark: SparkSession,
    source: Source,
    measure: str = PRODUCTION,
    first_month: str = "2025-01",
    last_month: str = "2025-12",
    axis: str = "imputation",
    as_of: str = "2025-06-15",
    version: str | None = None,
) -> DataFrame:
    """Sum one measure of one version over a range of months, per labelled leaf of an axis.

    ``version`` defaults to the version in effect on ``as_of`` and is included in every row.
    Totals and overproduction are excluded. Raises ``ValueError`` if the request would sum multiple
    measures, multiple versions, rates, or a running total over multiple months. A derived running
    total or forecast is read from the month's year-to-date period or year.
    """
    require_summable(measure, axis)
    _validate_month_range(version, first_month, last_month)
    if measure in LEVEL_MEASURES and first_month != last_month:
        raise ValueError(
            f"{measure} is a state at the end of a month; ask for a single month"
        )
    cube = Cube.open(spark, source)
    version = version or get_default_version(
        cube, datetime.date.fromisoformat(str(as_of))
    )
    log.info("Summing %s in version %s", measure, version)

    cells = cube.on_leaves(cube.cells(measure)).filter(
        (col("version_fpm") == version)
        & _build_period_filter(measure, first_month, last_month)
        & ~expr(IS_OVERPRODUCTION)
    )
    totals = cells.groupBy(axis, "version_fpm").agg(
        expr("sum(value_num) AS total"),
        expr("int(count(DISTINCT periode)) AS n_months"),
    )
    return lookup_join(
        totals, cube.members(axis, LABEL_COLUMNS[axis]), [axis]
    ).selectExpr(
        axis, "version_fpm", f"{LABEL_COLUMNS[axis]} AS label", "total", "n_months"
    )


def require_summable(measure: str, axis: str) -> None:
    """Raise ``ValueError`` unless the measure is additive along the axis."""
    if not isinstance(measure, str):
        raise ValueError("name exactly one measure: measures have different units")
    if measure in (*RATES, *DERIVED_RATIOS):
        raise ValueError(
            f"{measure} is a rate and has no sum; divide one sum by another instead"
        )
    if axis not in MEMBER_AXES:
        raise ValueError(f"the axis must be one of {MEMBER_AXES}, not {axis!r}")


def _build_period_filter(measure: str, first_month: str, last_month: str) -> Column:
    if measure in YTD_PERIOD_MEASURES:
        return col("periode") == f"{last_month}_YTD"
    if measure in YEAR_PERIOD_MEASURES:
        return col("periode") == last_month[:4]
    return is_month("periode") & col("periode").between(first_month, last_month)


def _validate_month_range(
    version: str | None, first_month: str, last_month: str
) -> None:
    if not isinstance(version, str | None):
        raise ValueError("name at most one version: each restates the same months")
    months = (first_month, last_month)
    if (
        not all(re.fullmatch(MONTH_PATTERN, month) for month in months)
        or first_month > last_month
    ):
        raise ValueError(
            f"{first_month!r} to {last_month!r} is no range of YYYY-MM months"
        )


def additivity_guard(
    spark: SparkSession,
    source: Source,
    requests: Mapping[str, Aggregation] | None = None,
) -> DataFrame:
    """For each planned aggregation, count the groups that would mix measures, versions or levels.

    A group mixes levels if it contains both a total on any member axis and a detail cell.
    The cube is scanned once, regardless of the number of requests.
    """
    requests = requests or COMMON_AGGREGATIONS
    group_flags = (
        _get_slice_levels(Cube.open(spark, source))
        .selectExpr(
            "*",
            f"inline(array({', '.join(map(_build_group_key_sql, requests.items()))}))",
        )
        .filter("has_base OR NOT base_cells_only")
        .groupBy("request", *(f"by_{axis}" for axis in _SLICE_AXES))
        .agg(
            expr(f"min({MEASURE_AXIS}) <> max({MEASURE_AXIS}) AS measures"),
            expr("min(version_fpm) <> max(version_fpm) AS versions"),
            expr(
                "bool_or(has_total AND NOT base_cells_only) AND bool_or(has_detail) AS levels"
            ),
        )
    )
    request_names = create_local_dataframe(
        spark, [(name,) for name in requests], "request string"
    )
    return (
        group_flags.unionByName(request_names, allowMissingColumns=True)
        .groupBy("request")
        .agg(
            expr("count(measures) AS n_groups"),
            expr("count_if(measures) AS n_mixed_measures"),
            expr("count_if(versions) AS n_mixed_versions"),
            expr("count_if(levels) AS n_mixed_levels"),
            expr("count_if(measures OR versions OR levels) = 0 AS is_safe"),
        )
    )


def _build_group_key_sql(request: tuple[str, Aggregation]) -> str:
    name, (group_by, base_cells_only) = request
    if not set(group_by) <= set(_SLICE_AXES):
        raise ValueError(f"request {name!r} may only group by {_SLICE_AXES}")
    keys_sql = ", ".join(
        f"if({axis in group_by}, {axis}, NULL) AS by_{axis}" for axis in _SLICE_AXES
    )
    return f"struct({to_sql_literals(name)} AS request, {base_cells_only} AS base_cells_only, {keys_sql})"


def _get_slice_levels(cube: Cube) -> DataFrame:
    """Flag the cell levels present per period, version and measure. Duplicates have no effect."""
    rows = filter_with_coordinates(cube.rows).filter(HAS_REAL_PERIOD)
    for axis in MEMBER_AXES:
        node_flags = cube.names(axis).selectExpr(axis, f"is_node AS {axis}_is_node")
        rows = cube.attach(rows, axis, node_flags)
    is_total = " OR ".join(f"{axis}_is_node IS TRUE" for axis in MEMBER_AXES)
    is_leaf_cell = " AND ".join(
        f"{axis}_is_node IS FALSE AND {axis} <> {to_sql_literals(TECHNICAL_MEMBER)}"
        for axis in MEMBER_AXES
    )
    return (
        rows.filter("value_num IS NOT NULL")
        .groupBy(*_SLICE_AXES)
        .agg(
            expr(f"bool_or({is_total}) AS has_total"),
            expr(f"bool_or(NOT ({is_total})) AS has_detail"),
            (expr(f"bool_or({is_leaf_cell})") & is_month("periode")).alias("has_base"),
        )
    )
