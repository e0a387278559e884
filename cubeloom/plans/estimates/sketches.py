"""Distinct counts, quantiles and heavy hitters in bounded memory per group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from cubeloom.axes import MEASURE_AXIS, MEMBER_AXES
from cubeloom.cube import Cube, Source
from cubeloom.measures import BOOKED_DAYS, MONTHLY_RATE
from cubeloom.operators import closure
from cubeloom.operators.cells import HAS_COORDINATES, HAS_REAL_PERIOD, member_counts
from cubeloom.operators.joins import lookup_join

# Both sketches have a standard error of about 1% at these sizes.
_THETA_LOG_ENTRIES = 13
_HLL_LOG_BUCKETS = 14
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1000


def approx_cube_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct imputations, resources and series per version and measure.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect estimates.
    """
    rows = Cube.open(spark, source).rows.filter(
        f"{HAS_COORDINATES} AND {HAS_REAL_PERIOD}"
    )
    return rows.groupBy("version_fpm", MEASURE_AXIS).agg(
        expr("count(*) AS n_rows"),
        _distinct_estimate("imputation").alias("approx_imputations"),
        _distinct_estimate("ressource").alias("approx_ressources"),
        _distinct_estimate(*MEMBER_AXES).alias("approx_series"),
    )


def _distinct_estimate(*columns: str) -> Column:
    return theta_sketch_estimate(
        theta_sketch_agg(xxhash64(*columns), _THETA_LOG_ENTRIES)
    )


def approx_staff_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct people booking days per project, client and portfolio.

    Distinct counts are not additive, but sketches are mergeable: an HLL sketch is built per leaf
    and merged into each of its ancestors.
    """
    cube = Cube.open(spark, source)
    group_keys = ("version_fpm", "annee")
    leaf_sketches = (
        cube.base_cells(BOOKED_DAYS, ressource=cube.persons())
        .filter("value_num > 0")
        .groupBy(*group_keys, "imputation")
        .agg(hll_sketch_agg("ressource", _HLL_LOG_BUCKETS).alias("persons"))
    )
    ancestors = closure.transitive_closure(cube.edges("imputation")).selectExpr(
        "descendant AS imputation", "ancestor AS node"
    )
    return (
        lookup_join(leaf_sketches, ancestors, ["imputation"], "inner")
        .groupBy(*group_keys, "node")
        .agg(hll_sketch_estimate(hll_union_agg("persons")).alias("approx_persons"))
    )


def approx_rate_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of the monthly day rate per job title."""
    cube = Cube.open(spark, source)
    group_keys = ("version_fpm", "annee", "poste")
    quantiles = percentile_approx("value_num", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        cube.base_cells(MONTHLY_RATE, ressource=cube.persons("poste"))
        .filter("value_num > 0")
        .groupBy(*group_keys)
        .agg(expr("count(*) AS n_rates"), quantiles.alias("band"))
        .selectExpr(
            *group_keys, "n_rates", "band[0] AS p10", "band[1] AS p50", "band[2] AS p90"
        )
    )


def heavy_members(
    spark: SparkSession, source: Source, percent: float = 1.0
) -> DataFrame:
    """Return the projects, units and resources with at least ``percent`` of the cube's rows.

    The counts are exact: with map-side aggregation, counting costs no more than a sketch.
    """
    rows = Cube.open(spark, source).rows
    return (
        member_counts(rows, MEMBER_AXES)
        .withColumn("total_rows", rows.selectExpr("count(*)").scalar())
        .filter(col("n_rows") * 100 >= col("total_rows") * percent)
        .withColumnRenamed("n_rows", "approx_rows")
    )
