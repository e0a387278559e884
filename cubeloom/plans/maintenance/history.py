"""The audit trail of edited cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cubeloom.axes import COORDINATES
from cubeloom.cube import Cube, Source
from cubeloom.operators.cells import with_numeric_value
from cubeloom.operators.frames import union_all
from cubeloom.operators.joins import lookup_join
from cubeloom.operators.timeline import validity_spans
from cubeloom.operators.writes import to_writes
from cubeloom.sources.scratch import materialize
from cubeloom.sources.tables import store_table


def cell_history(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    entries_per_task: int = 10_000,
) -> DataFrame:
    """Store each edited cell's value history with validity intervals (SCD Type 2).

    The initial state is the exported value, or null if the cell is not in the export. Intervals
    have no gaps or overlaps, and a no-op write does not start a new one. To handle skew, a cell
    with more than ``entries_per_task`` writes is split across several tasks.
    """
    cube = Cube.open(spark, source)
    deduplicated_writes = materialize(
        to_writes(cube.updates)
        .groupBy(*COORDINATES, expr("entered_at AS valid_from"))
        .agg(expr("max_by(value_num, update_id) AS value_num"))
    )
    edited_keys = deduplicated_writes.selectExpr(*COORDINATES)
    exported = with_numeric_value(
        lookup_join(cube.rows, edited_keys, COORDINATES, "left_semi")
    )
    initial_states = (
        union_all([edited_keys, exported], fill_missing=True)
        .groupBy(*COORDINATES)
        .agg(expr("max(value_num) AS value_num"))
    )
    skewed_keys = (
        edited_keys.groupBy(*COORDINATES)
        .count()
        .filter(col("count") > entries_per_task)
    )
    states = union_all([deduplicated_writes, initial_states], fill_missing=True)
    return store_table(
        validity_spans(states, COORDINATES, materialize(skewed_keys)),
        target,
        "cell_history",
    )
