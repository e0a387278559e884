"""Predict day rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cubeloom.cube import Cube, Source
from cubeloom.functions.text import to_sql_literals
from cubeloom.measures import MONTHLY_RATE, PRODUCED_DAYS
from cubeloom.operators.joins import lookup_join
from cubeloom.plans.models.fitting import predict_with_ridge_regression
from cubeloom.sources.scratch import materialize

# Hold out a fifth of the people from training to evaluate the model.
_IS_HOLDOUT = "right(ressource, 1) IN ('0', '5')"
# Huber threshold: a rate with a larger log-scale residual may be a typo and is down-weighted.
_TYPICAL_ERROR = 0.25
# Shrink each client's premium toward zero with this pseudo-count of zero-premium assignments.
_PREMIUM_PRIOR = 1


def day_rate_model(
    spark: SparkSession, source: Source, version: str = "FPM_2025_06"
) -> DataFrame:
    """Return the predicted and known day rate for each assignment of a person to an imputation.

    The model is multiplicative: a log-linear regression fits the factors for job title, unit and
    billing, and its residuals give each client's premium or discount. All known rates outside the
    holdout set are used for training; the Huber loss keeps data entry errors from dominating.
    """
    assignments = materialize(_get_assignment_rates(Cube.open(spark, source), version))
    label_sql = "if(held_out, NULL, ln(known_rate)) AS label"
    rows = assignments.selectExpr("*", label_sql, "1D AS weight")
    features = ["title", "organisation", "sous_traitant", "forfait_regie"]
    predictions = predict_with_ridge_regression(
        rows.filter("label IS NOT NULL"), rows, features, 0.0, huber=_TYPICAL_ERROR
    )
    huber_weight_sql = f"nvl2(label, {_TYPICAL_ERROR}D / greatest(abs(label - prediction), {_TYPICAL_ERROR}D), 0)"
    premium_sql = f"sum({huber_weight_sql} * (label - prediction)) / (sum({huber_weight_sql}) + {_PREMIUM_PRIOR})"
    premiums = predictions.groupBy("client_id").agg(expr(premium_sql).alias("premium"))
    return lookup_join(predictions, premiums, ["client_id"]).selectExpr(
        "ressource",
        "imputation",
        "known_rate",
        "held_out",
        "greatest(round(exp(prediction + zeroifnull(premium)), 2), 0.01D) AS predicted_rate",
    )


def _get_assignment_rates(cube: Cube, version: str) -> DataFrame:
    """Return each assignment's exact median rate, which is cheap with one rate per month and unit."""
    lines = cube.base_lines(
        {"days": PRODUCED_DAYS, "rate": MONTHLY_RATE},
        imputation=cube.leaves("imputation", "client_id", "forfait_regie"),
        ressource=cube.persons("poste", "sous_traitant"),
    )
    return (
        lines.filter(f"version_fpm = {to_sql_literals(version)}")
        .groupBy(
            "ressource",
            "imputation",
            "client_id",
            "forfait_regie",
            "poste",
            "sous_traitant",
        )
        .agg(
            expr("median(if(rate > 0, rate, NULL)) AS known_rate"),
            expr("min(organisation) FILTER (WHERE days IS NOT NULL) AS organisation"),
        )
        .filter("organisation IS NOT NULL")
        .selectExpr("*", "lower(trim(poste)) AS title", f"{_IS_HOLDOUT} AS held_out")
    )
