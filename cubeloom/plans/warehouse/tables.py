"""Definitions and data quality tests for the eight warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cubeloom.axes import STORAGE_ORDER
from cubeloom.cube import Cube
from cubeloom.operators.assertions import accepted_values, not_null
from cubeloom.operators.cells import to_facts
from cubeloom.operators.frames import fits_one_task
from cubeloom.operators.measure_numbers import (
    MEASURE_NO,
    decode_measures,
    encode_measures,
)
from cubeloom.operators.members import with_member_type
from cubeloom.operators.placement import TASK_COLUMN, TaskPlacement, Sizes
from cubeloom.plans.warehouse.wide_table import build_wide_table
from cubeloom.sources.extracts import ExtractError
from cubeloom.sources.schemas import DIMENSIONS
from cubeloom.sources.warehouse import Warehouse, clustered

FACT_TABLE = "analyse"
WIDE_TABLE = "analyse_calc"

# The loaded tables each come from one extract; the wide table is computed from four of them.
LOADED_TABLES = (FACT_TABLE, *DIMENSIONS)
WIDE_INPUTS = (FACT_TABLE, "dim_imputation", "dim_periode", "dim_version_fpm")
TABLES = (*LOADED_TABLES, WIDE_TABLE)

TESTS = {
    FACT_TABLE: (
        not_null("periode"),
        not_null("version_fpm"),
        not_null("indicateurs_analyse"),
    ),
    WIDE_TABLE: (not_null("periode"), not_null("version_fpm"), not_null("imputation")),
    **dict.fromkeys(DIMENSIONS, (not_null("child"), accepted_values("type", "C", "N"))),
}


def compute_table(
    name: str,
    cube: Cube,
    read_built: Callable[[str], DataFrame] | None = None,
    by_version: bool = False,
    sizes: Sizes | None = None,
) -> DataFrame:
    """Compute one table. The wide table reads its inputs through ``read_built``, if given.

    With ``by_version``, rows are clustered by version before derived columns widen them, so no
    repartitioning is needed on write. Passing the fact table's ``sizes`` avoids an extra scan.
    """
    if name == FACT_TABLE:
        return to_facts(
            _cluster_by_version(cube.rows, sizes) if by_version else cube.rows
        )
    if name in DIMENSIONS:
        return with_member_type(cube.table(name))
    if read_built is None:
        return build_wide_table(to_facts(cube.rows), cube, by_version, sizes)
    inputs = {table: read_built(table) for table in WIDE_INPUTS}
    return build_wide_table(
        inputs.pop(FACT_TABLE), cube.with_tables(**inputs), by_version, sizes
    )


def read_warehouse_cube(warehouse: Warehouse, fact_table: str = FACT_TABLE) -> Cube:
    """Return a cube backed by the warehouse tables, usable as a ``source`` in place of extracts.

    ``fact_table`` may name another long-format warehouse table, such as ``analyse_recalculated``.
    """

    def read_table(name: str) -> DataFrame:
        if name == "cube_analyse":
            return warehouse.table(fact_table)
        if name in DIMENSIONS:
            return warehouse.table(name).drop("type")
        raise ExtractError(
            f"{name} is not part of the warehouse; run this job on the extracts"
        )

    return Cube(warehouse.spark, read_table)


def _cluster_by_version(df: DataFrame, sizes: Sizes | None) -> DataFrame:
    """Cluster an extract by version and measure, in partitions small enough to sort in memory.

    Spark's rebalancing never subdivides one map task's output for a version, which can be as
    large as an entire input split.
    """
    if fits_one_task(df):
        return clustered(df)
    sizes = sizes or Sizes.of(df)
    partitioned_df = (
        TaskPlacement(encode_measures(df, sizes.measures), sizes)
        .rows()
        .drop(TASK_COLUMN)
    )
    version_key, *secondary_keys = STORAGE_ORDER
    sorted_df = partitioned_df.sortWithinPartitions(
        version_key, MEASURE_NO, *secondary_keys
    )
    return decode_measures(sorted_df, sizes.measures)
