"""Recommend people for open positions.

A person's affinity with an imputation is based on four types of *evidence*: having worked on it,
for its client or for its owning unit, or just having the required job title. Each type is scored
from who actually joined which imputation in the last closed quarter.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from cubeloom.cube import Cube, Source
from cubeloom.functions.periods import month_index
from cubeloom.functions.text import to_sql_literals
from cubeloom.functions.values import total
from cubeloom.measures import HEADCOUNT, PRODUCED_DAYS
from cubeloom.operators.joins import lookup_join
from cubeloom.session import run_concurrently
from cubeloom.sources.scratch import materialize

_TRAINING_MONTHS = 3
_AFFINITY_KEY = ("evidence", "subject", "poste")
_AFFINITY_STACK_SQL = """stack(4, 'project', imputation, 'client', client_id, 'unit', bu, 'title', poste)
    AS (evidence, subject)"""


def staffing_recommendations(
    spark: SparkSession,
    source: Source,
    version: str = "FPM_2025_09",
    n_proposals: int = 3,
    max_planned_days: float = 5.0,
) -> DataFrame:
    """Return the top available employees for each open position planned on an imputation.

    A candidate has the position's job title, is on the payroll in the month the work starts and
    has at most ``max_planned_days`` planned in it. ``score`` is the historical selection rate of
    the candidate's strongest evidence type; ties are broken by fewest planned days.

    Positions are never cross joined with candidates. A score is the maximum over a few affinities,
    so the overall top N are among the top N of each affinity key, and only those are joined.
    """
    lines = materialize(_get_staffing_lines(Cube.open(spark, source), version))
    scores, candidates = run_concurrently(
        spark,
        lambda: materialize(_compute_evidence_scores(lines)),
        lambda: materialize(_candidates(lines, max_planned_days, n_proposals)),
    )
    position_columns = ("position", "imputation", "poste", "first_month", "open_days")
    open_positions = (
        lines.filter("is_open_position AND days > 0 AND months_ahead > 0")
        .groupBy(
            expr("ressource AS position"), "imputation", "poste", "client_id", "bu"
        )
        .agg(expr("min(periode) AS first_month"), total("days", 2).alias("open_days"))
        .selectExpr(*position_columns, _AFFINITY_STACK_SQL)
    )
    matches = lookup_join(
        open_positions, candidates, [*_AFFINITY_KEY, "first_month"], "inner"
    )
    ranking_window = Window.partitionBy("position", "imputation").orderBy(
        desc("score"), "planned_days", "ressource"
    )
    return (
        lookup_join(matches, scores, ["evidence"])
        .groupBy(*position_columns, "ressource", "planned_days")
        .agg(expr("max(struct(coalesce(score, 0D) AS score, evidence)) AS best"))
        .selectExpr("* EXCEPT (best)", "best.evidence", "best.score")
        .withColumn("ranking", row_number().over(ranking_window))
        .filter(col("ranking") <= n_proposals)
    )


def _get_staffing_lines(cube: Cube, version: str) -> DataFrame:
    lines = cube.base_lines(
        {"days": PRODUCED_DAYS, "fte": HEADCOUNT},
        imputation=cube.leaves("imputation", "client_id", "bu"),
        ressource=cube.resources("poste").filter("poste <> ''"),
    ).filter(f"version_fpm = {to_sql_literals(version)}")
    return lookup_join(
        lines, cube.closing_versions(), ["version_fpm"], "inner"
    ).withColumn("months_ahead", month_index("periode") - month_index("currentmonth"))


def _get_past_affinities(lines: DataFrame, months_ago: int) -> DataFrame:
    """Return each person's affinities as of ``months_ago`` months before the closing month.

    A job title affinity does not require any days worked.
    """
    return (
        lines.filter("is_person")
        .selectExpr("*", _AFFINITY_STACK_SQL)
        .filter(f"evidence = 'title' OR (days > 0 AND months_ahead <= {-months_ago})")
        .filter("subject <> ''")
        .selectExpr("ressource", *_AFFINITY_KEY)
        .distinct()
    )


def _compute_evidence_scores(lines: DataFrame) -> DataFrame:
    """Compute each evidence type's smoothed selection rate among the people who already had it."""
    new_assignments = (
        lines.filter(
            f"is_person AND days > 0 AND months_ahead BETWEEN {-_TRAINING_MONTHS} AND 0"
        )
        .groupBy("ressource", "imputation", "poste", "client_id", "bu")
        .agg(expr("min(months_ahead) AS since"))
        .filter(f"since > {-_TRAINING_MONTHS}")
        .selectExpr(
            "ressource", "poste", _AFFINITY_STACK_SQL, "1 AS n_seats", "0 AS has_tie"
        )
    )
    past_affinities = _get_past_affinities(lines, _TRAINING_MONTHS).selectExpr(
        "*", "0 AS n_seats", "1 AS has_tie"
    )
    return (
        new_assignments.unionByName(past_affinities)
        .groupBy("ressource", *_AFFINITY_KEY)
        .agg(expr("sum(n_seats) AS n_seats"), expr("max(has_tie) AS has_tie"))
        .groupBy(*_AFFINITY_KEY)
        .agg(
            expr("sum(n_seats * has_tie) AS n_chosen"),
            expr("double(sum(n_seats)) * sum(has_tie) AS n_eligible"),
        )
        .groupBy("evidence")
        .agg(expr("(sum(n_chosen) + 1) / (sum(n_eligible) + 2) AS score"))
    )


def _candidates(
    lines: DataFrame, max_planned_days: float, n_proposals: int
) -> DataFrame:
    """Return the available people with the fewest planned days per affinity key and month.

    Spark applies the top-N limit on the map side.
    """
    available = (
        lines.filter("is_person AND months_ahead > 0")
        .groupBy("ressource", expr("periode AS first_month"))
        .agg(
            total("greatest(days, 0)", 2).alias("planned_days"), expr("max(fte) AS fte")
        )
        .filter((col("fte") > 0) & (col("planned_days") <= max_planned_days))
    )
    workload_window = Window.partitionBy(*_AFFINITY_KEY, "first_month").orderBy(
        "planned_days", "ressource"
    )
    return (
        lookup_join(_get_past_affinities(lines, 0), available, ["ressource"], "inner")
        .withColumn("place", row_number().over(workload_window))
        .filter(col("place") <= n_proposals)
    )
