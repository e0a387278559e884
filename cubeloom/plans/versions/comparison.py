"""Comparisons between versions. Values are aligned by key and never summed across versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from cubeloom.axes import LINE_KEYS, MEASURE_AXIS, MEMBER_AXES
from cubeloom.cube import Cube, Source
from cubeloom.functions.periods import month_index, months_of_year
from cubeloom.functions.text import is_one_of
from cubeloom.functions.values import round_half_up, total
from cubeloom.measures import PRODUCED_DAYS, PRODUCTION, REGIE_DAYS, REGIE_PRODUCTION
from cubeloom.operators.comparison import align_versions
from cubeloom.operators.frames import explode_distinct_months
from cubeloom.operators.joins import lookup_join
from cubeloom.sources.scratch import materialize

_CELL_KEY = ("periode", *MEMBER_AXES)


def version_delta(
    spark: SparkSession, source: Source, measure: str = PRODUCTION
) -> DataFrame:
    """Compare each base cell of a measure with the same cell in the version's predecessor."""
    cube = Cube.open(spark, source)
    pairs = _get_predecessors(cube)
    paired_versions = pairs.selectExpr("explode(array(version_fpm, other_version))")
    pairs = _exclude_versions(pairs, cube.empty_versions(paired_versions, measure))
    cells = align_versions(cube.monthly_rows(measure), pairs, _CELL_KEY, ["value_num"])
    change_type = """CASE
        WHEN value_num_other IS NULL THEN 'added'
        WHEN value_num_this IS NULL THEN 'removed'
        WHEN delta = 0 THEN 'same'
        ELSE 'changed'
    END"""
    return (
        cube.on_leaves(
            cells.filter("coalesce(value_num_this, value_num_other) IS NOT NULL")
        )
        .withColumn("delta", round_half_up(_build_delta_sql("value_num"), 2))
        .selectExpr(
            *LINE_KEYS,
            "other_version AS previousfpm",
            "value_num_this AS value_now",
            "value_num_other AS value_before",
            "delta",
            f"{change_type} AS change_type",
        )
    )


def revision_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down a version's change in time-and-materials production, per unit, for its own year.

    The new work, lost work, volume, rate and other effects sum to the total change. Volume is the
    change in days at the previous rate; 'other' is the change on lines with missing or zero days.
    """
    cube = Cube.open(spark, source)
    lines = cube.base_lines({"eur": REGIE_PRODUCTION, "days": REGIE_DAYS}).filter(
        "eur IS NOT NULL"
    )
    delta_sql = "eur_this - eur_other"
    has_rate = "eur_this IS NOT NULL AND days_this <> 0 AND days_other <> 0"
    effects = {
        "before_eur": "eur_other",
        "new_eur": "if(eur_other IS NULL, eur_this, NULL)",
        "lost_eur": "if(eur_this IS NULL, -eur_other, NULL)",
        "volume_eur": "volume",
        "rate_eur": f"{delta_sql} - volume",
        "other_eur": f"if(volume IS NULL, {delta_sql}, NULL)",
        "now_eur": "eur_this",
    }
    volume_sql = f"if({has_rate}, try_divide((days_this - days_other) * eur_other, days_other), NULL)"
    # Include a version only if both it and its predecessor have lines in at least one unit.
    version_window = "OVER (PARTITION BY version_fpm)"
    return (
        align_versions(
            lines,
            _get_predecessors(cube, "annee"),
            _CELL_KEY,
            ["eur", "days"],
            scope=["annee"],
        )
        .selectExpr("*", f"{volume_sql} AS volume")
        .groupBy("version_fpm", "organisation")
        .agg(
            *(total(amount, 4).alias(name) for name, amount in effects.items()),
            expr("count(eur_this) AS n_this"),
            expr("count(eur_other) AS n_other"),
        )
        .selectExpr(
            "*",
            f"least(sum(n_this) {version_window}, sum(n_other) {version_window}) AS n_fewer",
        )
        .filter("n_fewer > 0")
        .drop("n_this", "n_other", "n_fewer")
    )


def restated_months(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the cells that a Production version changed in months its predecessor had closed.

    Rows are passed directly to the comparison, which also resolves duplicates, and only the cells
    that differ are then validated against the dimensions. Versions with no base cells are
    excluded; only versions that contribute no cells to the diff need that emptiness check.
    """
    cube = Cube.open(spark, source)
    closing_months = cube.members("version_fpm", "currentmonth").toDF(
        "other_version", "closed_through"
    )
    closed_months = materialize(
        _get_predecessors(cube, "annee", "type_version")
        .filter("type_version = 'Production'")
        .join(closing_months, "other_version")
        .withColumn("periode", explode(months_of_year("annee")))
        .filter("periode <= closed_through")
    )
    changed_cells = align_versions(
        cube.monthly_rows(),
        closed_months,
        [*_CELL_KEY, MEASURE_AXIS],
        ["value_num"],
        scope=["periode"],
    ).filter("NOT value_num_this <=> value_num_other")
    restated = materialize(
        cube.on_leaves(changed_cells)
        .groupBy("version_fpm", "other_version", "periode", MEASURE_AXIS)
        .agg(
            expr("count_if(value_num_other IS NULL) AS n_added"),
            expr("count_if(value_num_this IS NULL) AS n_removed"),
            expr("count_if(value_num_this <> value_num_other) AS n_changed"),
            total(_build_delta_sql("value_num"), 2).alias("net_change"),
        )
    )
    unpivot_sql = (
        "stack(2, version_fpm, n_added, other_version, n_removed) AS (side, n_alone)"
    )
    possibly_empty_versions = (
        restated.selectExpr(unpivot_sql, "n_changed")
        .groupBy("side")
        .agg(expr("sum(n_alone + n_changed) AS n_cells"))
        .filter("n_cells = 0")
        .select("side")
    )
    return _exclude_versions(
        restated, cube.empty_versions(possibly_empty_versions)
    ).drop("other_version")


def simulation_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each simulation's production with the Production version of the same month."""
    cube = Cube.open(spark, source)
    keys = ("periode", "imputation")
    totals = materialize(_aggregate_production(cube, *keys))
    versions = cube.members("version_fpm", "type_version", "currentmonth").join(
        totals.select("version_fpm").distinct(), "version_fpm", "left_semi"
    )
    pairs = versions.filter("type_version = 'Simulation'").join(
        _get_closing_versions(versions), "currentmonth"
    )
    return align_versions(totals, pairs, keys, ["eur"]).select(
        "version_fpm",
        *keys,
        expr("other_version AS baseline_version"),
        expr("coalesce(eur_this, 0D) AS simulated_eur"),
        expr("coalesce(eur_other, 0D) AS baseline_eur"),
        round_half_up(_build_delta_sql("eur"), 2).alias("gap_eur"),
    )


def forecast_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute production forecast error against closed-month actuals, by unit and months ahead."""
    cube = Cube.open(spark, source)
    keys = ("periode", "imputation", "organisation")
    totals = materialize(_aggregate_production(cube, *keys))
    versions = (
        cube.closing_versions()
        .filter("type_version = 'Production'")
        .join(totals.select("version_fpm").distinct(), "version_fpm", "left_semi")
    )
    forecasts = materialize(
        versions.withColumn(
            "periode",
            explode_distinct_months(cube.dimension("version_fpm"), "currentmonth"),
        )
        .filter("periode > currentmonth")
        .withColumn("horizon", month_index("periode") - month_index("currentmonth"))
        .join(
            _get_closing_versions(versions).withColumnRenamed(
                "currentmonth", "periode"
            ),
            "periode",
        )
    )
    forecast_vs_actual = align_versions(
        totals, forecasts, keys, ["eur"], scope=["periode"], carry=["horizon"]
    )
    return (
        forecast_vs_actual.groupBy("organisation", "horizon")
        .agg(
            expr("count(*) AS n_points"),
            total("eur_this").alias("forecast_eur"),
            total("eur_other").alias("actual_eur"),
            total(f"abs({_build_delta_sql('eur')})", 2).alias("abs_error_eur"),
        )
        .selectExpr("*", "try_divide(abs_error_eur, actual_eur) AS error_rate")
    )


def closed_month_actuals(spark: SparkSession, source: Source) -> DataFrame:
    """Build a time series of actual production, taking each month from the version that closed it.

    Every version restates many months, so use this to track production over several years
    without double counting.
    """
    cube = Cube.open(spark, source)
    closing_versions = _get_closing_versions(cube.closing_versions()).toDF(
        "periode", "version_fpm"
    )
    closed_rows = lookup_join(
        cube.rows, closing_versions, ["version_fpm", "periode"], "left_semi"
    )
    measures = {"production_eur": PRODUCTION, "produced_days": PRODUCED_DAYS}
    return (
        cube.with_tables(cube_analyse=closed_rows)
        .base_lines(measures)
        .groupBy("periode", "version_fpm", "imputation", "organisation")
        .agg(*(total(name, 2).alias(name) for name in measures))
    )


def period_over_period(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each imputation's monthly production month over month and year over year.

    The period dimension defines the prior periods; a month without production stays null.
    """
    cube = Cube.open(spark, source)
    prior_periods = cube.members("periode", "previousmonth", "previousyear")
    # Each (version, imputation) map has one entry per month, so the calendar bounds its size.
    monthly_map_sql = """map_from_entries(
        collect_list(struct(periode, eur)) OVER (PARTITION BY version_fpm, imputation)
    )"""
    return (
        lookup_join(
            _aggregate_production(cube, "imputation", "periode"),
            prior_periods,
            ["periode"],
        )
        .selectExpr("*", f"{monthly_map_sql} AS by_month")
        .selectExpr(
            "version_fpm",
            "imputation",
            "periode",
            "eur AS production_eur",
            "by_month[previousmonth] AS previous_month_eur",
            "by_month[previousyear] AS previous_year_eur",
            "try_divide(eur, by_month[previousmonth]) AS month_ratio",
            "try_divide(eur, by_month[previousyear]) AS year_ratio",
        )
    )


def _build_delta_sql(column: str) -> str:
    return f"zeroifnull({column}_this) - zeroifnull({column}_other)"


def _get_predecessors(cube: Cube, *attributes: str) -> DataFrame:
    versions = cube.members("version_fpm", "previousfpm", *attributes).dropna(
        subset="previousfpm"
    )
    return versions.withColumnRenamed("previousfpm", "other_version")


def _exclude_versions(pairs: DataFrame, versions: list[str]) -> DataFrame:
    return pairs.filter(
        ~is_one_of("version_fpm", versions) & ~is_one_of("other_version", versions)
    )


def _get_closing_versions(versions: DataFrame) -> DataFrame:
    """Return the Production version that closes each month, as ``other_version``."""
    return (
        versions.filter("type_version = 'Production'")
        .groupBy("currentmonth")
        .agg(expr("max(version_fpm) AS other_version"))
    )


def _aggregate_production(cube: Cube, *keys: str) -> DataFrame:
    cells = cube.base_cells(PRODUCTION)
    return cells.groupBy("version_fpm", *keys).agg(expr("sum(value_num) AS eur"))
