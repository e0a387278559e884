"""Predict the outcome of a version's forecast for the next quarter.

Both models train on the quarterly forecasts of earlier versions, labeled with the actuals that
later versions recorded. To avoid data leakage, they use only the versions that existed at forecast
time. ``outcome_version`` is reported alongside the predictions for evaluation only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeloom import measures
from cubeloom.axes import MEMBER_AXES
from cubeloom.cube import Cube, Source
from cubeloom.functions.periods import month_index
from cubeloom.functions.text import to_sql_literals
from cubeloom.functions.values import round_half_up, total
from cubeloom.operators.joins import lookup_join
from cubeloom.plans.models.fitting import (
    predict_with_logistic_regression,
    predict_with_ridge_regression,
)
from cubeloom.sources.scratch import create_local_dataframe, materialize

MONTHS_PER_QUARTER = 3
_IN_NEXT_QUARTER = f"month - closing BETWEEN 1 AND {MONTHS_PER_QUARTER}"
_IN_CLOSED_QUARTER = f"closing - month BETWEEN 0 AND {MONTHS_PER_QUARTER - 1}"
_CELL_KEY = ("month", *MEMBER_AXES)


def forecast_correction_model(
    spark: SparkSession,
    source: Source,
    version: str = "FPM_2025_06",
    closed_month: str = "2025-06",
    outcome_version: str = "FPM_2025_09",
) -> DataFrame:
    """Correct each production forecast cell for the three months after ``closed_month``.

    The model predicts the actual-to-forecast ratio from the forecast horizon, the contract and
    resource types, the unit, and the imputation's forecast error in the last closed month.
    Weighting by the squared forecast makes this a least-squares fit in euros.
    """
    cube = Cube.open(spark, source)
    cells = cube.base_cells(
        measures.PRODUCTION,
        imputation=cube.leaves("imputation", "forfait_regie"),
        ressource=cube.resources("sous_traitant"),
    )
    facts_as_of = materialize(_get_facts_as_of(cube, cells, version, closed_month))
    actuals = facts_as_of.filter("is_record AND month = closing").selectExpr(
        *_CELL_KEY, "value_num AS actual"
    )
    closed_months = actuals.selectExpr("month").distinct()
    forecasts = facts_as_of.filter(_IN_NEXT_QUARTER).selectExpr(
        "*", "month - closing AS months_ahead"
    )
    past_forecasts = materialize(
        lookup_join(
            lookup_join(
                forecasts.filter("is_record"), closed_months, ["month"], "inner"
            ),
            actuals,
            _CELL_KEY,
        )
    )
    forecast_errors = _compute_historical_forecast_errors(past_forecasts)

    train_df = lookup_join(
        past_forecasts, forecast_errors, ["closing", "imputation"]
    ).selectExpr(
        "*",
        "try_divide(zeroifnull(actual), value_num) AS label",
        "value_num * value_num AS weight",
    )
    scoring_df = lookup_join(
        forecasts.filter("is_planner"), forecast_errors, ["closing", "imputation"]
    )
    features = ["months_ahead", "organisation", "forfait_regie", "sous_traitant"]
    features += ["is_open_position", "fixed_price_record", "other_record"]
    predictions = predict_with_ridge_regression(
        train_df.filter("weight > 0"), scoring_df, features, untrained=1.0
    )

    join_keys = ("periode", *MEMBER_AXES)
    outcome = cube.cells(measures.PRODUCTION).filter(
        f"version_fpm = {to_sql_literals(outcome_version)}"
    )
    return lookup_join(
        predictions, outcome.selectExpr(*join_keys, "value_num AS actual"), join_keys
    ).select(
        *join_keys,
        F.expr("value_num AS forecast_eur"),
        F.expr("coalesce(actual, 0D) AS actual_eur"),
        round_half_up("value_num * greatest(prediction, 0)", 2).alias("predicted_eur"),
    )


def _compute_historical_forecast_errors(past_forecasts: DataFrame) -> DataFrame:
    """Compute each imputation's relative one-month-ahead forecast error as of each monthly close.

    Errors persist on fixed-price work but rarely on other work, so each gets its own feature.
    """
    error_sql = _clip_feature("try_divide(zeroifnull(sum(actual)), sum(value_num)) - 1")
    return (
        past_forecasts.filter("months_ahead = 1 AND NOT is_open_position")
        .groupBy(F.expr("month AS closing"), "imputation")
        .agg(
            F.expr(
                f"if(bool_or(forfait_regie = 'Forfait'), {error_sql}, 0) AS fixed_price_record"
            ),
            F.expr(
                f"if(bool_or(forfait_regie = 'Forfait'), 0, {error_sql}) AS other_record"
            ),
        )
    )


def loss_risk_model(
    spark: SparkSession,
    source: Source,
    version: str = "FPM_2025_06",
    closed_month: str = "2025-06",
    outcome_version: str = "FPM_2025_09",
) -> DataFrame:
    """Predict the probability that a fixed-price imputation makes a loss in the next quarter.

    The features are the planned margin rate, the margin rate of the closed months, the ratio of
    earned to booked days to date, and whether the imputation is new.
    """
    cube = Cube.open(spark, source)
    lines = cube.base_lines(
        {
            "margin": measures.FIXED_PRICE_MARGIN,
            "production": measures.PRODUCTION,
            "earned": measures.PRODUCED_DAYS,
            "booked": measures.BOOKED_DAYS,
        }
    )
    is_closed = "month <= closing"
    feature_exprs = {
        "planned_rate": _clip_feature(
            _build_ratio_sql("margin", "production", _IN_NEXT_QUARTER)
        ),
        "closed_rate": _clip_feature(
            _build_ratio_sql("margin", "production", is_closed)
        ),
        "earned_gap": _clip_feature(
            f"{_build_ratio_sql('earned', 'booked', is_closed)} - 1"
        ),
        "is_new": f"double(count_if({is_closed}) = 0)",
    }
    snapshots = materialize(
        _get_facts_as_of(
            cube, lines.filter("margin IS NOT NULL"), version, closed_month
        )
        .groupBy("closing", "is_record", "is_planner", "imputation")
        .agg(
            F.expr(f"bool_or({_IN_NEXT_QUARTER}) AS is_running"),
            total(f"if({_IN_NEXT_QUARTER}, margin, NULL)", 2).alias("planned_margin"),
            total(f"if({_IN_CLOSED_QUARTER}, margin, NULL)", 2).alias("made"),
            *(F.expr(f"{expr} AS {name}") for name, expr in feature_exprs.items()),
        )
    )
    labels = snapshots.filter("is_record").selectExpr(
        f"closing - {MONTHS_PER_QUARTER} AS closing", "imputation", "made < 0 AS lost"
    )
    past_snapshots = snapshots.filter("is_record AND is_running").join(
        labels.select("closing").distinct(), "closing", "left_semi"
    )
    train_df = lookup_join(
        past_snapshots, labels, ["closing", "imputation"]
    ).selectExpr(*feature_exprs, "double(lost IS TRUE) AS label")
    scoring_df = snapshots.filter("is_planner AND is_running")
    predictions = predict_with_logistic_regression(
        materialize(train_df), scoring_df, list(feature_exprs)
    )
    losses = _compute_quarter_losses(cube, outcome_version, closed_month)
    return lookup_join(predictions, losses, ["imputation"]).selectExpr(
        "imputation",
        "planned_margin",
        "lost IS TRUE AS made_loss",
        "round(probability, 6) AS risk",
    )


def _compute_quarter_losses(cube: Cube, version: str, closed_month: str) -> DataFrame:
    return (
        cube.base_cells(measures.FIXED_PRICE_MARGIN)
        .filter(f"version_fpm = {to_sql_literals(version)}")
        .filter(
            (
                month_index("periode") - month_index(to_sql_literals(closed_month))
            ).between(1, MONTHS_PER_QUARTER)
        )
        .groupBy("imputation")
        .agg((total("value_num", 2) < 0).alias("lost"))
    )


def _get_facts_as_of(
    cube: Cube, facts: DataFrame, version: str, closed_month: str
) -> DataFrame:
    """Return the facts that existed when ``version`` closed its month, with month indexes.

    ``month`` is the fact's month and ``closing`` is its version's closing month. ``is_planner``
    flags ``version``, and ``is_record`` the Production version of record for each closed month.
    """
    versions_of_record = (
        cube.closing_versions()
        .filter(
            f"type_version = 'Production' AND currentmonth <= {to_sql_literals(closed_month)}"
        )
        .groupBy("currentmonth")
        .agg(F.expr("max(version_fpm) AS version_fpm"))
    )
    forecast_version = create_local_dataframe(
        cube.spark, [(closed_month, version)], versions_of_record.schema.toDDL()
    )
    versions = (
        versions_of_record.selectExpr("*", "true AS is_record")
        .union(forecast_version.selectExpr("*", "false"))
        .groupBy("version_fpm", month_index("currentmonth").alias("closing"))
        .agg(
            F.expr("max(is_record) AS is_record"),
            F.expr("NOT min(is_record) AS is_planner"),
        )
    )
    facts_with_month = facts.withColumn("month", month_index("periode"))
    return lookup_join(facts_with_month, versions, ["version_fpm"], "inner")


def _build_ratio_sql(numerator: str, denominator: str, month_filter: str) -> str:
    sums = (
        f"sum({name}) FILTER (WHERE {month_filter})"
        for name in (numerator, denominator)
    )
    return f"try_divide({', '.join(sums)})"


def _clip_feature(feature_sql: str) -> str:
    """Clip to [-1, 1] so a ratio with a tiny denominator cannot dominate a fit; null becomes 0."""
    return f"least(greatest(zeroifnull({feature_sql}), -1), 1)"
