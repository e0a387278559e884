"""Plausibility checks for values that are well formed but probably incorrect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cubeloom import measures
from cubeloom.axes import LINE_KEYS, MEASURE_AXIS
from cubeloom.cube import Cube, Source
from cubeloom.functions.periods import month_of_date
from cubeloom.functions.text import to_sql_literals
from cubeloom.functions.values import round_half_up
from cubeloom.operators.joins import lookup_join
from cubeloom.operators.ranking import median_absolute_deviations
from cubeloom.sources.scratch import materialize

_IDENTITY_MEASURES = {
    "margin": measures.MARGIN,
    "regie_margin": measures.REGIE_MARGIN,
    "fixed_price_margin": measures.FIXED_PRICE_MARGIN,
    "billed": measures.REGIE_PRODUCTION,
    "billed_days": measures.REGIE_DAYS,
    "selling_rate": measures.MONTHLY_RATE,
    "cost": measures.BOUGHT_COST,
    "bought_days": measures.BOUGHT_DAYS,
    "buying_rate": measures.MONTHLY_BUYING_RATE,
}
# Stored measures derivable from others on the same line. A null result skips the check.
_IDENTITIES = {
    "margin": "coalesce(regie_margin + fixed_price_margin, regie_margin, fixed_price_margin)",
    "billed": "billed_days * selling_rate",
    "cost": "bought_days * buying_rate",
}


def broken_identities(
    spark: SparkSession, source: Source, tolerance: float = 1.0
) -> DataFrame:
    """Return base cells that differ from their recomputed value by more than ``tolerance`` euros.

    The margin must equal the sum of its two components, and a billed or purchased amount must equal
    days times the monthly rate. A mismatch means that one cell was edited without the others.
    """
    stack_args = ", ".join(
        f"{to_sql_literals(_IDENTITY_MEASURES[name])}, {name}, {formula}"
        for name, formula in _IDENTITIES.items()
    )
    return (
        Cube.open(spark, source)
        .base_lines(_IDENTITY_MEASURES)
        .selectExpr(
            *LINE_KEYS,
            f"stack({len(_IDENTITIES)}, {stack_args}) AS ({MEASURE_AXIS}, stored_value, implied_value)",
        )
        .withColumn("difference", round_half_up("stored_value - implied_value", 2))
        .filter(F.abs("difference") > tolerance)
    )


def bookings_outside_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return days booked in months entirely outside the project or employment date range."""
    cube = Cube.open(spark, source)
    prefixes = {"imputation": "project", "ressource": "employment"}
    bookings = cube.base_cells(
        measures.BOOKED_DAYS,
        **{
            axis: _get_leaves_with_date_range(cube, axis, prefix)
            for axis, prefix in prefixes.items()
        },
    )
    stack_args = ", ".join(
        f"'before_{prefix}', periode < {prefix}_first, {prefix}_start, "
        f"'after_{prefix}', periode > {prefix}_last, {prefix}_end"
        for prefix in prefixes.values()
    )
    return (
        bookings.filter("value_num > 0")
        .selectExpr(
            *LINE_KEYS,
            "value_num",
            f"stack(4, {stack_args}) AS (reason, is_crossed, limit_date)",
        )
        .filter("is_crossed")
        .selectExpr(*LINE_KEYS, "reason", "value_num AS booked_days", "limit_date")
    )


def _get_leaves_with_date_range(cube: Cube, axis: str, prefix: str) -> DataFrame:
    month_bounds = {
        f"{prefix}_first": month_of_date("start_date"),
        f"{prefix}_last": month_of_date("end_date"),
    }
    return (
        cube.leaves(axis, "start_date", "end_date")
        .withColumns(month_bounds)
        .withColumnsRenamed(
            {"start_date": f"{prefix}_start", "end_date": f"{prefix}_end"}
        )
    )


def day_rate_outliers(
    spark: SparkSession, source: Source, mad_threshold: float = 5.0
) -> DataFrame:
    """Return monthly rates that are outliers for their job title, e.g. a misplaced decimal point.

    Distance from the median is measured in median absolute deviations (MAD), which are robust to
    outliers. Both medians are exact.
    """
    cube = Cube.open(spark, source)
    peer_keys = ["version_fpm", "poste"]
    rates = materialize(
        cube.base_cells(measures.MONTHLY_RATE, ressource=cube.persons("poste"))
        .filter("value_num > 0")
        .selectExpr(*LINE_KEYS, "poste", "value_num AS tjm")
    )
    peer_stats = median_absolute_deviations(rates, "tjm", peer_keys).filter("mad > 0")
    return (
        lookup_join(rates, peer_stats, peer_keys, "inner", nulls_match=True)
        .filter(expr("abs(tjm - median)") > col("mad") * mad_threshold)
        .withColumnsRenamed({"median": "peer_median", "mad": "peer_mad"})
    )
