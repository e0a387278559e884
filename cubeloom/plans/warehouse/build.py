"""Full warehouse build and data quality tests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cubeloom.cube import Cube, Source
from cubeloom.functions.text import to_sql_literals
from cubeloom.operators.assertions import run_tests
from cubeloom.operators.frames import union_all
from cubeloom.plans.warehouse.tables import (
    LOADED_TABLES,
    TABLES,
    TESTS,
    WIDE_TABLE,
    compute_table,
)
from cubeloom.session import map_in_parallel
from cubeloom.sources.warehouse import Warehouse


def warehouse_build(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build the eight tables from the seven extracts, test them, and summarize each table.

    Test failures are reported but do not stop the build; ``gated_build`` is the strict variant.
    """
    warehouse = Warehouse.open(spark, schema, location)
    build_tables(Cube.open(spark, source), warehouse)
    return union_all(_summarize_table(name, warehouse.table(name)) for name in TABLES)


def data_tests(spark: SparkSession, source: Source | Warehouse) -> DataFrame:
    """Run every declared test and count its failing rows, in one scan per table.

    For a warehouse, the stored tables are tested. For extracts, the tables are computed and
    tested without being written.
    """
    return union_all(
        run_tests(df, TESTS[name]).selectExpr(
            f"{to_sql_literals(name)} AS table_name",
            "column_name",
            "test_name",
            "n_failures",
            "n_failures = 0 AS passed",
        )
        for name, df in get_tables(spark, source).items()
    )


def build_tables(cube: Cube, warehouse: Warehouse) -> None:
    """Overwrite all tables. Every extract is opened and validated before the first write."""
    loaded_tables = _compute_tables(cube, LOADED_TABLES, by_version=True)
    publish = partial(warehouse.publish, regroup=False)
    map_in_parallel(
        cube.spark, lambda name: publish(name, loaded_tables[name]), loaded_tables
    )
    publish(
        WIDE_TABLE, compute_table(WIDE_TABLE, cube, warehouse.table, by_version=True)
    )


def ensure_warehouse(spark: SparkSession, source: Source | Warehouse) -> Warehouse:
    """Return ``source`` if it is a warehouse; otherwise build a scratch one from its extracts."""
    if isinstance(source, Warehouse):
        return source
    warehouse = Warehouse.open(spark)
    build_tables(Cube.open(spark, source), warehouse)
    return warehouse


def get_tables(spark: SparkSession, source: Source | Warehouse) -> dict[str, DataFrame]:
    """Return the eight tables by name, read from a warehouse or computed lazily from extracts."""
    if isinstance(source, Warehouse):
        return {name: source.table(name) for name in TABLES}
    return _compute_tables(Cube.open(spark, source), TABLES)


def _compute_tables(
    cube: Cube, names: tuple[str, ...], by_version: bool = False
) -> dict[str, DataFrame]:
    compute = partial(compute_table, cube=cube, by_version=by_version)
    tables = map_in_parallel(cube.spark, compute, names)
    return dict(zip(names, tables, strict=True))


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    return run_tests(df, TESTS[name]).selectExpr(
        f"{to_sql_literals(name)} AS table_name",
        "max(n_rows) AS n_rows",
        f"{len(df.columns)} AS n_columns",
        "int(count(*)) AS n_tests",
        "int(count_if(n_failures > 0)) AS n_failed_tests",
    )
