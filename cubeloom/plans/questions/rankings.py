"""Rankings computed from a single stored period and version.

Rows are summed as exported, without deduplication, so the results match the equivalent SQL query
on the fact table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cubeloom.axes import MEMBER_AXES, TECHNICAL_MEMBER
from cubeloom.cube import Cube, Source
from cubeloom.functions.derived import IS_OVERPRODUCTION
from cubeloom.functions.text import to_sql_literals
from cubeloom.functions.values import round_half_up
from cubeloom.measures import PRODUCTION, REGIE_DAYS
from cubeloom.operators.cells import filter_with_coordinates
from cubeloom.operators.ranking import rank_descending


def production_by_resource(
    spark: SparkSession,
    source: Source,
    version: str = "FPM_2025_06",
    periode: str = "2025",
) -> DataFrame:
    """Rank staff by production. People with the same full name are grouped into one row."""
    cube = Cube.open(spark, source)
    amounts = cube.on_leaves(_aggregate_slice(cube, PRODUCTION, version, periode))
    names = (
        cube.dimension("ressource")
        .selectExpr("child AS ressource", "nom_complet")
        .distinct()
    )
    amounts_with_names = cube.attach(
        amounts.filter(f"NOT {IS_OVERPRODUCTION}"), "ressource", names, "inner"
    )
    return _rank_totals(amounts_with_names, "nom_complet", "production_eur")


def regie_days_by_project(
    spark: SparkSession,
    source: Source,
    version: str = "FPM_2025_06",
    periode: str = "2025",
    bu: str = "BU Énergie & Réseaux",
) -> DataFrame:
    """Rank a business unit's time-and-materials projects by days produced."""
    cube = Cube.open(spark, source)
    projects = (
        cube.dimension("imputation")
        .filter(
            f"is_projet = '1' AND forfait_regie = 'Régie' AND bu = {to_sql_literals(bu)}"
        )
        .selectExpr("child AS imputation", "name AS projet")
        .distinct()
    )
    days = cube.attach(
        _aggregate_slice(cube, REGIE_DAYS, version, periode),
        "imputation",
        projects,
        "inner",
    )
    return _rank_totals(cube.on_leaves(days), "projet", "jours_produits")


def ytd_production_by_organisation(
    spark: SparkSession,
    source: Source,
    version: str = "FPM_2025_06",
    periode: str = "2025-06_YTD",
    excluded: Sequence[str] = ("Total Groupe", "Ombrelac Conseil", TECHNICAL_MEMBER),
) -> DataFrame:
    """Rank organisations by the production stored in a year-to-date period.

    Consolidated organisations are ranked alongside their units unless listed in ``excluded``.
    """
    cube = Cube.open(spark, source)
    amounts = _aggregate_slice(cube, PRODUCTION, version, periode).filter(
        ~col("organisation").isin(*excluded)
    )
    leaf_amounts = cube.on_leaves(amounts, ["imputation", "ressource"])
    return _rank_totals(leaf_amounts, "organisation", "production_ytd_eur")


def _aggregate_slice(cube: Cube, measure: str, version: str, periode: str) -> DataFrame:
    return (
        filter_with_coordinates(cube.rows, [measure])
        .filter(
            f"version_fpm = {to_sql_literals(version)} AND periode = {to_sql_literals(periode)}"
        )
        .groupBy(*MEMBER_AXES)
        .agg(expr("sum(value_num) AS amount"))
    )


def _rank_totals(amounts: DataFrame, label_column: str, total_column: str) -> DataFrame:
    totals = amounts.groupBy(label_column).agg(
        round_half_up("sum(amount)", 2).alias(total_column)
    )
    return rank_descending(totals, total_column)
