"""Segment people by workload mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cubeloom.axes import MEASURE_AXIS
from cubeloom.cube import Cube, Source
from cubeloom.functions.text import to_sql_literals
from cubeloom.measures import ABSENCE_DAYS, BOOKED_DAYS
from cubeloom.session import map_in_parallel
from cubeloom.sources.scratch import materialize

SHARE_COLUMNS = ["regie_share", "forfait_share", "other_share", "absence_share"]
# K-means can converge to a poor local optimum, so fit several seeds and keep the best model.
_SEEDS = range(3)


def workload_segments(
    spark: SparkSession,
    source: Source,
    version: str = "FPM_2025_09",
    first_month: str = "2025-01",
    last_month: str = "2025-09",
    n_segments: int = 4,
) -> DataFrame:
    """Cluster people by their shares of time and materials, fixed price, other work and leave."""
    cube = Cube.open(spark, source)
    category_sql = f"""CASE
        WHEN {MEASURE_AXIS} = {to_sql_literals(ABSENCE_DAYS)} THEN 'absence_share'
        WHEN forfait_regie = 'Régie' THEN 'regie_share'
        WHEN forfait_regie = 'Forfait' THEN 'forfait_share'
        ELSE 'other_share'
    END"""
    cells = cube.base_cells(
        BOOKED_DAYS,
        ABSENCE_DAYS,
        imputation=cube.leaves("imputation", "forfait_regie"),
        ressource=cube.persons(),
    )
    share_exprs = [
        f"sum(if(kind = '{name}', days, 0)) / sum(days) AS {name}"
        for name in SHARE_COLUMNS
    ]
    shares = materialize(
        cells.filter(f"version_fpm = {to_sql_literals(version)} AND value_num > 0")
        .filter(
            f"periode BETWEEN {to_sql_literals(first_month)} AND {to_sql_literals(last_month)}"
        )
        .selectExpr("ressource", "value_num AS days", f"{category_sql} AS kind")
        .groupBy("ressource")
        .agg(*map(expr, share_exprs))
        # Sort so that a given seed picks the same initial centroids in every run.
        .sortWithinPartitions("ressource")
    )
    return _assign_segments(shares, n_segments)


def _assign_segments(shares: DataFrame, n_segments: int) -> DataFrame:
    assembler = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features")
    if len(shares.take(2)) < 2:
        return shares.withColumn("segment", lit(0))
    features_df = assembler.transform(shares)
    estimators = [KMeans(k=n_segments, seed=seed, tol=0.005) for seed in _SEEDS]
    models = map_in_parallel(
        shares.sparkSession, lambda estimator: estimator.fit(features_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).selectExpr(
        *shares.columns, "prediction AS segment"
    )
