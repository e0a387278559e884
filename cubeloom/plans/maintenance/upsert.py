"""Upsert logged cell updates into the stored cube."""

from pyspark.sql import DataFrame, SparkSession

from cubeloom.axes import COORDINATES, SERIES_KEYS, STORAGE_ORDER
from cubeloom.cube import Cube, Source
from cubeloom.operators import writes
from cubeloom.operators.cells import HAS_REAL_PERIOD
from cubeloom.plans.maintenance.export_record import load_once
from cubeloom.session import run_concurrently
from cubeloom.sources.schemas import LAYOUTS
from cubeloom.sources.scratch import materialize, new_scratch_path
from cubeloom.sources.tables import KeyedTable


def cube_upsert(
    spark: SparkSession, source: Source, target: str | None = None, reload: bool = False
) -> DataFrame:
    """Merge the update log into the stored cube, initialized from the export; return its cells.

    A cell's latest write inserts, updates or deletes it. Stored totals are not recomputed. An
    export other than the one loaded is rejected, unless ``reload`` is set to rebuild from it.
    """
    cube = Cube.open(spark, source)
    folder = target or new_scratch_path(spark, "cube")
    stored_cube = StoredCube(spark, folder)
    load_once(cube.rows, folder, lambda: stored_cube.load(cube.cells()), reload)
    stored_cube.merge(cube.updates)
    return stored_cube.cells()


class StoredCube:
    """A table of cells that tracks the last write applied to each.

    This makes merges commutative and idempotent: updates may arrive in any order, in any number
    of batches and any number of times.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            f"{folder}/cells",
            writes.CELL_SCHEMA,
            STORAGE_ORDER,
            series=SERIES_KEYS,
        )
        quarantine_schema = LAYOUTS["cube_updates"].schema().add("reason", "string")
        self.quarantine = KeyedTable(
            spark, f"{folder}/rejected_updates", quarantine_schema, ["update_id"]
        )

    def load(self, cells: DataFrame) -> None:
        """Overwrite the table with exported cells."""
        self.table.replace(writes.to_baseline_cells(cells.filter(HAS_REAL_PERIOD)))

    def merge(self, updates: DataFrame) -> None:
        """Apply a batch of updates, writing only the cells that it changes."""
        flagged_updates = updates.withColumn("reason", writes.rejection_reason())
        latest_writes, _ = run_concurrently(
            updates.sparkSession,
            lambda: materialize(
                writes.get_latest_writes(updates.filter(HAS_REAL_PERIOD))
            ),
            lambda: self.quarantine.upsert(
                flagged_updates.filter("reason IS NOT NULL").distinct()
            ),
        )
        stored_cells = self.table.read_matching(
            latest_writes.selectExpr(*COORDINATES), "update_id IS NOT NULL"
        )
        unapplied = materialize(
            writes.filter_unapplied_writes(latest_writes, stored_cells)
        )
        if not unapplied.isEmpty():
            self.table.upsert(unapplied)

    def cells(self) -> DataFrame:
        """Return the non-null cells, with ``last_update_id`` for those set by an update."""
        populated = self.table.read().filter("value_num IS NOT NULL")
        return populated.selectExpr(
            *COORDINATES, "value_num", "update_id AS last_update_id"
        )
