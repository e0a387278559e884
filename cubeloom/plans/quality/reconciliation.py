"""Reconciliation of exported totals against their base cells."""

from pyspark.sql import DataFrame, SparkSession

from cubeloom.axes import COORDINATES, MEASURE_AXIS
from cubeloom.cube import Cube, Source
from cubeloom.functions.values import round_half_up
from cubeloom.operators.cells import filter_with_coordinates, measures_to_scan, to_cells
from cubeloom.operators.totals import TOTALLED_AXES, base_factors, sum_into
from cubeloom.session import run_concurrently
from cubeloom.sources.scratch import materialize

_TOLERANCE = 0.005


def totals_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each stored period, unit or resource total with the weighted sum of its base cells.

    A mismatch means that the total is stale or that base cells are missing from the export.
    """
    cube = Cube.open(spark, source)
    totals = to_cells(
        filter_with_coordinates(cube.on_any_node(cube.rows, TOTALLED_AXES))
    )
    stored_totals, factors = run_concurrently(
        spark,
        lambda: materialize(cube.on_leaves(totals, ["imputation"])),
        lambda: base_factors(cube.edges(*TOTALLED_AXES)),
    )
    base_cells = cube.base_cells(*measures_to_scan(stored_totals.select(MEASURE_AXIS)))
    base_cells = base_cells.selectExpr(*COORDINATES, "value_num AS parts")
    return (
        sum_into(
            stored_totals, base_cells, factors, ["parts"], cube.hot_members("ressource")
        )
        .withColumnRenamed("value_num", "stored_value")
        .withColumns(
            {
                "recomputed_value": round_half_up("zeroifnull(parts)", 4),
                "difference": round_half_up("stored_value - zeroifnull(parts)", 4),
            }
        )
        .selectExpr("* EXCEPT (parts)", f"abs(difference) < {_TOLERANCE}D AS agrees")
    )
