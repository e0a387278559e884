"""Staffing reports on utilisation, rates, headcount and assignments across projects and units."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, try_divide

from cubeloom import measures
from cubeloom.axes import LEAVE
from cubeloom.cube import Cube, Source
from cubeloom.functions import derived
from cubeloom.functions.periods import month_code, month_index, month_of_date
from cubeloom.functions.text import to_sql_literals
from cubeloom.functions.values import round_half_up, total
from cubeloom.operators.components import connected_components
from cubeloom.operators.frames import year_to_date_window
from cubeloom.operators.joins import frequent_values, lookup_join
from cubeloom.sources.scratch import materialize

_YEAR_KEY = ("version_fpm", "annee")
_UNIT_MONTH_KEY = ("version_fpm", "periode", "organisation")


def team_day_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each unit's average day rate as total production / total days, not a mean of rates."""
    metrics = {
        "production_eur": measures.PRODUCTION,
        "produced_days": measures.PRODUCED_DAYS,
    }
    keys = (*_YEAR_KEY, "organisation")
    return (
        Cube.open(spark, source)
        .base_lines(metrics)
        .filter(f"NOT {derived.IS_OVERPRODUCTION}")
        .groupBy(*keys)
        .agg(
            *(total(name).alias(name) for name in metrics),
            expr("count(DISTINCT ressource) AS n_resources"),
        )
        .selectExpr(
            *keys,
            *metrics,
            "try_divide(production_eur, produced_days) AS day_rate",
            "n_resources",
        )
    )


def team_utilisation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each unit's monthly and year-to-date utilisation and count its overbooked people."""
    cube = Cube.open(spark, source)
    days_per_person = (
        cube.base_cells(measures.USED_DAYS, ressource=cube.persons())
        .groupBy(*_UNIT_MONTH_KEY, "annee", "ressource")
        .agg(expr("sum(value_num) AS days"))
    )
    is_overbooked = round_half_up("days", 2) > col("working_days")
    ytd_window = year_to_date_window("version_fpm", "organisation")
    return (
        lookup_join(
            days_per_person,
            cube.calendar().filter("working_days IS NOT NULL"),
            ["periode"],
            "inner",
        )
        .groupBy(*_UNIT_MONTH_KEY, "annee")
        .agg(
            expr("sum(days) AS used_days"),
            expr("count(*) AS n_persons"),
            expr("sum(working_days) AS capacity_days"),
            count_if(is_overbooked).alias("n_overbooked"),
        )
        .select(
            *_UNIT_MONTH_KEY,
            "used_days",
            "n_persons",
            "capacity_days",
            expr("used_days / capacity_days AS utilisation"),
            (
                F.sum("used_days").over(ytd_window)
                / F.sum("capacity_days").over(ytd_window)
            ).alias("utilisation_ytd"),
            "n_overbooked",
        )
    )


def person_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly booked, produced and adjusted days, theoretical value and rate per person."""
    cube = Cube.open(spark, source)
    lines = cube.base_lines(
        {
            "produced": measures.PRODUCED_DAYS,
            "jours_imputes": measures.BOOKED_DAYS,
            "jours_produits_regie": measures.REGIE_DAYS,
            "prod_val_regie": measures.REGIE_PRODUCTION,
            "tjm_mensuel": measures.MONTHLY_RATE,
            "tjm_annuel": measures.ANNUAL_RATE,
        },
        every_line=True,
        imputation=cube.leaves("imputation", "forfait_regie"),
        ressource=cube.persons(),
    )
    return (
        lines.withColumns(
            {
                "jours_produits_redresses": derived.adjusted_days(),
                "tjm": derived.selling_rate(),
            }
        )
        .withColumn("worth", derived.theoretical_production())
        .groupBy(*_YEAR_KEY, "ressource")
        .agg(
            total("jours_imputes").alias("booked_days"),
            total("produced").alias("produced_days"),
            total("jours_produits_redresses").alias("adjusted_days"),
            total("worth").alias("theoretical_eur"),
        )
        .withColumn(
            "theoretical_rate",
            try_divide("theoretical_eur", round_half_up("adjusted_days", 2)),
        )
    )


def absences_by_person(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's yearly leave days and peak month, breaking ties by earliest month."""
    cube = Cube.open(spark, source)
    return (
        cube.base_cells(measures.ABSENCE_DAYS, ressource=cube.persons())
        .filter(f"imputation = {to_sql_literals(LEAVE)}")
        .groupBy(*_YEAR_KEY, "ressource", "periode")
        .agg(expr("sum(value_num) AS days"), total("value_num", 2).alias("compared"))
        .groupBy(*_YEAR_KEY, "ressource")
        .agg(
            expr("sum(days) AS absence_days"),
            expr("int(count(*)) AS n_months"),
            expr("min_by(periode, struct(-compared, periode)) AS peak_month"),
        )
    )


def headcount_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Return each unit's monthly headcount, joiners, leavers and year-to-date average FTE."""
    cube = Cube.open(spark, source)
    persons = cube.persons("start_date", "end_date").select(
        "ressource",
        month_of_date("start_date").alias("joined"),
        month_of_date("end_date").alias("departed"),
    )
    ytd_window = year_to_date_window("version_fpm", "organisation")
    return (
        cube.base_cells(measures.HEADCOUNT, ressource=persons)
        .filter("value_num > 0")
        .groupBy(*_UNIT_MONTH_KEY, "annee", "ressource", "joined", "departed")
        .agg(expr("sum(value_num) AS fte"))
        .groupBy(*_UNIT_MONTH_KEY, "annee")
        .agg(
            expr("sum(fte) AS fte"),
            expr("count(*) AS n_persons"),
            expr("count_if(joined = periode) AS n_joiners"),
            expr("count_if(departed = periode) AS n_leavers"),
        )
        .withColumn("average_fte_ytd", avg("fte").over(ytd_window))
        .drop("annee")
    )


def bench_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of consecutive months in which a person is on the payroll with no produced days."""
    cube = Cube.open(spark, source)
    # Gaps and islands: month index minus row number is constant across consecutive months.
    row_number_sql = (
        "row_number() OVER (PARTITION BY version_fpm, ressource ORDER BY month)"
    )
    return (
        compute_workload(cube, cube.persons())
        .filter("is_idle")
        .withColumn("month", month_index("periode"))
        .selectExpr("*", f"month - {row_number_sql} AS run")
        .groupBy("version_fpm", "ressource", "run")
        .agg(
            month_code("min(month)").alias("first_month"),
            month_code("max(month)").alias("last_month"),
            expr("int(count(*)) AS n_months"),
        )
        .drop("run")
    )


def unstaffed_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return days planned on open positions and the number of idle people, per job title."""
    cube = Cube.open(spark, source)
    return (
        compute_workload(cube, cube.resources("poste"))
        .groupBy("version_fpm", "periode", "poste")
        .agg(
            expr("sum(days) FILTER (WHERE is_open_position) AS open_days"),
            expr("count(days) FILTER (WHERE is_open_position) AS n_positions"),
            expr(
                "count_if(is_person AND is_idle AND poste IS NOT NULL) AS n_idle_persons"
            ),
        )
        .filter("n_positions > 0")
    )


def compute_workload(cube: Cube, resources: DataFrame) -> DataFrame:
    """Sum positive produced ``days`` and flag ``is_idle`` per version, month and resource row."""
    lines = cube.base_lines(
        {"fte": measures.HEADCOUNT, "produced": measures.PRODUCED_DAYS},
        ressource=resources,
    )
    return lines.groupBy("version_fpm", "periode", *resources.columns).agg(
        expr("sum(produced) FILTER (WHERE produced > 0) AS days"),
        expr("count_if(fte > 0) > 0 AND count_if(produced > 0) = 0 AS is_idle"),
    )


def cross_unit_staffing(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each unit's work on other units' projects, with the net balance to recharge."""
    cube = Cube.open(spark, source)
    metrics = {"lent_days": measures.PRODUCED_DAYS, "lent_eur": measures.PRODUCTION}
    lines = cube.base_lines(
        metrics,
        imputation=cube.leaves("imputation", "bu").filter("bu <> ''"),
        ressource=cube.persons(),
    )
    sign = "if(lender < borrower, 1, -1)"
    unit_pair_window = (
        "PARTITION BY version_fpm, annee, sort_array(array(lender, borrower))"
    )
    return (
        lines.filter("organisation <> bu")
        .groupBy(*_YEAR_KEY, expr("organisation AS lender"), expr("bu AS borrower"))
        .agg(
            *(total(name).alias(name) for name in metrics),
            expr("count(DISTINCT ressource) AS n_persons"),
        )
        .selectExpr(
            "*", f"{sign} * sum({sign} * lent_eur) OVER ({unit_pair_window}) AS net_eur"
        )
        .withColumn("net_eur", round_half_up("net_eur", 2))
    )


def staffing_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of people who share projects, labelled by their lowest member code.

    Each team member is linked only to the project's lowest-coded member rather than pairwise, so
    the number of edges grows linearly with team size.
    """
    cube = Cube.open(spark, source)
    assignments = materialize(
        cube.base_cells(measures.PRODUCED_DAYS, ressource=cube.persons())
        .filter("value_num > 0")
        .selectExpr(*_YEAR_KEY, "imputation", "ressource")
        .distinct()
    )
    anchors = assignments.groupBy(*_YEAR_KEY, "imputation").agg(
        expr("min(ressource) AS anchor")
    )
    assignments_with_anchor = lookup_join(
        assignments, anchors, [*_YEAR_KEY, "imputation"], "inner"
    )
    edges = assignments_with_anchor.selectExpr(
        *_YEAR_KEY, "ressource AS a", "anchor AS b"
    )
    components = connected_components(edges, _YEAR_KEY).withColumnRenamed(
        "node", "ressource"
    )

    persons = assignments_with_anchor.groupBy(*_YEAR_KEY, "ressource").agg(
        expr("count_if(ressource = anchor) AS n_anchored")
    )
    pool_members = lookup_join(
        persons, components, [*_YEAR_KEY, "ressource"]
    ).selectExpr(
        *_YEAR_KEY,
        "ressource",
        "coalesce(component, ressource) AS pool_id",
        "n_anchored",
    )
    pool_members = materialize(pool_members)
    pool_sizes = pool_members.groupBy(*_YEAR_KEY, "pool_id").agg(
        expr("count(*) AS n_persons"), expr("sum(n_anchored) AS n_imputations")
    )
    get_hot_keys = partial(frequent_values, pool_members, "pool_id")
    return lookup_join(
        pool_members,
        pool_sizes,
        ["pool_id", *_YEAR_KEY],
        "inner",
        hot_values=get_hot_keys,
    ).drop("n_anchored")
