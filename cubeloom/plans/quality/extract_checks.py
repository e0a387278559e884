"""Data quality checks on the structure of an extract, run before it is loaded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, expr

from cubeloom.axes import COORDINATES, MEASURE_AXIS, SERIES_KEYS, dimension_table_name
from cubeloom.cube import Cube, Source
from cubeloom.functions.periods import grain
from cubeloom.functions.text import to_sql_literals, normalized_name_key
from cubeloom.operators.cells import HAS_COORDINATES, member_counts, with_numeric_value
from cubeloom.operators.frames import repartition_by_size, union_all
from cubeloom.operators.joins import lookup_join
from cubeloom.sources.schemas import DIMENSIONS
from cubeloom.sources.scratch import materialize

_MEMBER_KEY = ("axis", "member_name")


def cube_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, invalid values and members of a raw extract per version and period grain."""
    slice_stats = (
        with_numeric_value(Cube.open(spark, source).rows)
        .groupBy(
            "version_fpm", grain("periode").alias("grain"), "imputation", MEASURE_AXIS
        )
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"count_if(NOT ({HAS_COORDINATES})) AS n_null_coordinates"),
            expr("count_if(value_num IS NULL) AS n_not_number"),
            expr("count_if(value_num = 0) AS n_zero"),
            expr("max(length(value_raw)) AS max_value_length"),
        )
    )
    count_columns = ("n_rows", "n_null_coordinates", "n_not_number", "n_zero")
    return slice_stats.groupBy("version_fpm", "grain").agg(
        *(expr(f"sum({name}) AS {name}") for name in count_columns),
        expr("count(DISTINCT imputation) AS n_imputations"),
        expr(f"count(DISTINCT {MEASURE_AXIS}) AS n_measures"),
        expr("max(max_value_length) AS max_value_length"),
    )


def orphan_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return members used in the facts but missing from their dimension, with a suggested match.

    A suggestion differs from the orphan only in surrounding spaces, Unicode normalization or case.
    """
    cube = Cube.open(spark, source)
    dimension_members = union_all(
        cube.dimension(axis)
        .filter("child <> ''")
        .selectExpr(
            f"{to_sql_literals(axis)} AS axis",
            "child AS member_name",
            "true AS is_listed",
        )
        for axis in COORDINATES
    )
    members = materialize(
        member_counts(cube.rows, COORDINATES)
        .unionByName(dimension_members, allowMissingColumns=True)
        .groupBy(*_MEMBER_KEY)
        .agg(expr("sum(n_rows) AS n_rows"), expr("count(is_listed) > 0 AS is_listed"))
        .withColumn("spelling", normalized_name_key("member_name"))
    )
    suggestions = (
        members.filter("is_listed")
        .groupBy("axis", "spelling")
        .agg(expr("min(member_name) AS suggestion"))
    )
    orphans = lookup_join(
        members.filter("NOT is_listed"), suggestions, ["axis", "spelling"]
    )
    return orphans.selectExpr(*_MEMBER_KEY, "n_rows", "suggestion")


def duplicate_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return coordinates with duplicate rows, flagging those whose numeric values conflict.

    A single shuffle partitions the rows by series. Rows are counted first, so values are parsed
    and compared only for duplicates.
    """
    rows = repartition_by_size(Cube.open(spark, source).rows, *SERIES_KEYS)
    # Sorting is fastest when the leading key has high cardinality.
    cell_window = Window.partitionBy(*reversed(SERIES_KEYS), "periode", MEASURE_AXIS)
    return (
        with_numeric_value(
            rows.withColumn("copies", count("*").over(cell_window)).filter("copies > 1")
        )
        .groupBy(*COORDINATES)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT value_num) AS n_values"),
            expr("min(value_num) AS min_value"),
            expr("max(value_num) AS max_value"),
        )
        .selectExpr("*", "n_values > 1 AS is_conflict")
    )


def attribute_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return conflicting member attributes, with the number of fact rows a join would duplicate."""
    cube = Cube.open(spark, source)
    conflicts = (
        union_all(_get_attribute_values(cube, axis) for axis in COORDINATES)
        .groupBy("dimension", *_MEMBER_KEY, "attribute_name")
        .agg(
            expr(
                "int(count(DISTINCT value) + sign(count_if(value IS NULL))) AS n_values"
            )
        )
        .filter("n_values > 1")
    )
    return lookup_join(
        conflicts, member_counts(cube.rows, COORDINATES), _MEMBER_KEY
    ).selectExpr(
        "dimension",
        "member_name",
        "attribute_name",
        "n_values",
        "coalesce(n_rows, 0) AS n_cube_rows",
    )


def _get_attribute_values(cube: Cube, axis: str) -> DataFrame:
    schema = DIMENSIONS[dimension_table_name(axis)]
    stack_args = ", ".join(
        f"{to_sql_literals(name)}, {f'string({name} + 0D)' if name in schema.types else name}"
        for name in schema.attributes
    )
    return (
        cube.dimension(axis)
        .filter("child <> ''")
        .selectExpr(
            f"{to_sql_literals(dimension_table_name(axis))} AS dimension",
            f"{to_sql_literals(axis)} AS axis",
            "child AS member_name",
            f"stack({len(schema.attributes)}, {stack_args}) AS (attribute_name, value)",
        )
    )
