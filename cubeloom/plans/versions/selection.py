"""Effective version selection and version lineage."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, last

from cubeloom.cube import Cube, Source
from cubeloom.operators import closure
from cubeloom.operators.joins import lookup_join


def get_default_version(cube: Cube, as_of: datetime.date) -> str | None:
    """Return the latest Production version whose closing month is not after that of ``as_of``."""
    latest = (
        cube.members("version_fpm", "type_version", "currentmonth")
        .filter(f"type_version = 'Production' AND currentmonth <= '{as_of:%Y-%m}'")
        .orderBy(desc("currentmonth"), desc("version_fpm"))
        .first()
    )
    return latest.version_fpm if latest else None


def current_version(spark: SparkSession, source: Source) -> DataFrame:
    """Return the effective Production version for each calendar month, and the latest overall.

    Calendar months and closing months are merged into one row per month code, and the closing
    version is then forward-filled.
    """
    cube = Cube.open(spark, source)
    closing_versions = (
        cube.dimension("version_fpm")
        .filter(
            "type_version = 'Production' AND child <> '' AND currentmonth IS NOT NULL"
        )
        .selectExpr(
            "currentmonth AS as_of_month", "child AS version", "false AS is_listed"
        )
    )
    months = cube.calendar().selectExpr("periode", "NULL", "true")
    running_window = Window.orderBy("as_of_month")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_version = last("version", ignorenulls=True)
    return (
        closing_versions.union(months)
        .groupBy("as_of_month")
        .agg(expr("max(version) AS version"), expr("bool_or(is_listed) AS is_listed"))
        .withColumns(
            {
                "current_version": last_version.over(running_window),
                "latest_version": last_version.over(unbounded_window),
            }
        )
        .filter("is_listed")
        .drop("version", "is_listed")
    )


def version_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each version's ancestors, including itself, with their row counts."""
    cube = Cube.open(spark, source)
    versions = cube.members("version_fpm", "previousfpm", "type_version")
    edges = versions.filter("previousfpm <> ''").selectExpr(
        "'versions' AS dimension", "version_fpm AS parent", "previousfpm AS child"
    )
    lineage = (
        closure.transitive_closure(edges)
        .selectExpr(
            "ancestor AS version_fpm", "descendant AS ancestor", "depth AS n_steps"
        )
        .unionByName(
            versions.selectExpr(
                "version_fpm", "version_fpm AS ancestor", "0 AS n_steps"
            )
        )
    )
    ancestor_types = versions.selectExpr(
        "version_fpm AS ancestor", "type_version AS ancestor_type"
    )
    row_counts = cube.rows.groupBy(expr("version_fpm AS ancestor")).agg(
        expr("count(*) AS ancestor_rows")
    )
    lineage_with_types = lookup_join(lineage, ancestor_types, ["ancestor"], "inner")
    return lookup_join(lineage_with_types, row_counts, ["ancestor"]).fillna(
        {"ancestor_rows": 0}
    )
