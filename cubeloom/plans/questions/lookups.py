"""Lookup queries for cell labels, available measures and working days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from cubeloom.axes import LABEL_COLUMNS, MEASURE_AXIS
from cubeloom.cube import Cube, Source
from cubeloom.functions.periods import is_month
from cubeloom.functions.values import total
from cubeloom.operators.cells import HAS_REAL_PERIOD

_LABEL_COLUMNS = {
    "version_fpm": "version_label",
    "imputation": "imputation_label",
    "organisation": "organisation_label",
    "ressource": "ressource_label",
    MEASURE_AXIS: "measure_label",
}


def labelled_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return every cell with its member labels, falling back to the code if a label is missing."""
    cube = Cube.open(spark, source)
    labels = {
        axis: cube.members(axis, LABEL_COLUMNS[axis]).withColumnRenamed(
            LABEL_COLUMNS[axis], column
        )
        for axis, column in _LABEL_COLUMNS.items()
    }
    cells = cube.cells_with(**labels).filter(HAS_REAL_PERIOD)
    return cells.withColumns(
        {
            column: expr(f"if({column} <> '', {column}, {axis})")
            for axis, column in _LABEL_COLUMNS.items()
        }
    )


def measure_catalogue(spark: SparkSession, source: Source) -> DataFrame:
    """List every measure in the fact table or the dimension, with its row count and coverage."""
    cube = Cube.open(spark, source)
    usage = (
        cube.rows.filter(f"{HAS_REAL_PERIOD} AND {MEASURE_AXIS} IS NOT NULL")
        .groupBy(MEASURE_AXIS, "version_fpm", "periode")
        .agg(expr("count(*) AS n_rows"))
        .withColumn("month", when(is_month("periode"), col("periode")))
    )
    dimension_measures = (
        cube.names(MEASURE_AXIS)
        .filter("is_listed")
        .selectExpr(
            MEASURE_AXIS, "if(is_node, 'C', 'N') AS member_type", "0L AS n_rows"
        )
    )
    return (
        usage.unionByName(dimension_measures, allowMissingColumns=True)
        .groupBy(MEASURE_AXIS)
        .agg(
            expr("max(member_type) AS member_type"),
            expr("sum(n_rows) AS n_rows"),
            expr("count(DISTINCT version_fpm) AS n_versions"),
            expr("min(month) AS first_month"),
            expr("max(month) AS last_month"),
        )
    )


def annual_working_days(spark: SparkSession, source: Source) -> DataFrame:
    """Sum working days per year, counting each month once even if it has multiple parents."""
    months = Cube.open(spark, source).calendar()
    return months.groupBy(expr("left(periode, 4) AS annee")).agg(
        total("working_days").alias("working_days"),
        expr("int(count(*)) AS n_months"),
        expr("int(count_if(working_days IS NULL)) AS n_months_missing"),
    )
