"""Streaming ingestion of cube extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cubeloom.functions.values import total
from cubeloom.operators.cells import (
    HAS_COORDINATES,
    HAS_REAL_PERIOD,
    with_numeric_value,
)
from cubeloom.streaming.runner import Pace, StreamJob


def stream_cube_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Append incoming cube files to the fact table exactly once, recording each row's outcome.

    The ``cube_rows`` table is partitioned by ``outcome``: valid facts are ``loaded``, rows with a
    missing coordinate or non-numeric value are ``quarantined`` with a reason, and rows without a
    valid period are ``dropped``. A single sink commits all three atomically, so each file is read
    once. Returns row counts and checksums of the stored data per version and outcome.
    """
    job = StreamJob(spark, source, target, pace)
    reason_expr = f"""CASE
        WHEN ({HAS_REAL_PERIOD}) IS NOT TRUE THEN 'no_period'
        WHEN NOT ({HAS_COORDINATES}) THEN 'null_coordinate'
        WHEN value_num IS NULL THEN 'not_a_number'
    END"""
    outcome_expr = (
        "nvl2(reason, if(reason = 'no_period', 'dropped', 'quarantined'), 'loaded')"
    )
    df = with_numeric_value(job.read("cube_analyse")).withColumn(
        "reason", expr(reason_expr)
    )
    stored_df = job.append(
        "cube_rows", df.withColumn("outcome", expr(outcome_expr)), "outcome"
    )
    return stored_df.groupBy("version_fpm", "outcome").agg(
        expr("count(*) AS n_rows"), total("abs(value_num)").alias("checksum")
    )
