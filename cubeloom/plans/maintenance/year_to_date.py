"""A stored table of running totals, refreshed incrementally from cell updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cubeloom.axes import COORDINATES, MEASURE_AXIS, MEMBER_AXES, SERIES_KEYS
from cubeloom.cube import Cube, Source
from cubeloom.functions.periods import is_month
from cubeloom.functions.values import round_half_up
from cubeloom.measures import BOOKED_DAYS, REGIE_DAYS, REGIE_PRODUCTION
from cubeloom.operators import writes
from cubeloom.operators.frames import year_to_date_window
from cubeloom.operators.joins import lookup_join
from cubeloom.plans.maintenance.export_record import load_once
from cubeloom.sources.scratch import materialize, new_scratch_path
from cubeloom.sources.tables import KeyedTable, store_table

ACCUMULATED_MEASURES = (REGIE_PRODUCTION, REGIE_DAYS, BOOKED_DAYS)
_YTD_PARTITION_KEYS = ("version_fpm", MEASURE_AXIS, *MEMBER_AXES, "annee")


def ytd_incremental_refresh(
    spark: SparkSession, source: Source, target: str | None = None, reload: bool = False
) -> DataFrame:
    """Apply the update log to the stored year-to-date table; return the rows that changed.

    An export other than the one loaded is rejected, unless ``reload`` is set to rebuild from it.
    """
    cube = Cube.open(spark, source)
    folder = target or new_scratch_path(spark, "ytd")
    totals = RunningTotals(spark, folder)
    load_once(cube.rows, folder, lambda: totals.load(cube.cells()), reload)
    return totals.refresh(cube.updates)


class RunningTotals:
    """Monthly cells with ``ytd``, the year-to-date total of their series."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{writes.CELL_SCHEMA}, annee string, ytd double"
        self.table = KeyedTable(
            spark, f"{folder}/ytd", schema, (*_YTD_PARTITION_KEYS, "periode")
        )
        self._folder = folder

    def load(self, cells: DataFrame) -> None:
        """Build the table in full from exported cells."""
        self.table.replace(_with_ytd(_filter_in_scope(writes.to_baseline_cells(cells))))

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Recompute only the series and years that have writes, and upsert the changed rows.

        The changes are written to ``ytd_changes`` before the table is updated, so if a run fails
        between the two steps, the retry publishes the same changes again.
        """
        latest_writes = materialize(_filter_in_scope(writes.get_latest_writes(updates)))
        before = materialize(
            self.table.read_matching(latest_writes.selectExpr(*_YTD_PARTITION_KEYS))
        )
        after = _with_ytd(writes.apply_writes(before.drop("ytd"), latest_writes))
        changed_cells = materialize(_find_changed_cells(before, after))
        change_records = store_table(
            _to_change_records(changed_cells), self._folder, "ytd_changes"
        )
        if not changed_cells.isEmpty():
            self.table.upsert(changed_cells.select(before.columns))
        return change_records

    def cells(self) -> DataFrame:
        """Return the non-null cells with their running total."""
        populated = self.table.read().filter("value_num IS NOT NULL")
        return populated.selectExpr(*COORDINATES, "value_num", "ytd")


def _filter_in_scope(cells: DataFrame) -> DataFrame:
    monthly = cells.filter(
        col(MEASURE_AXIS).isin(*ACCUMULATED_MEASURES) & is_month("periode")
    )
    return monthly.selectExpr("*", "left(periode, 4) AS annee")


def _with_ytd(cells: DataFrame) -> DataFrame:
    running_total = F.sum("value_num").over(
        year_to_date_window(*SERIES_KEYS, MEASURE_AXIS)
    )
    rounded_or_null = round_half_up("nvl2(value_num, ytd, NULL)", 2)
    return cells.withColumn("ytd", running_total).withColumn("ytd", rounded_or_null)


def _find_changed_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changed cells. A left join suffices: ``after`` keeps cleared cells as tombstones."""
    old_values = before.selectExpr(
        *COORDINATES, "struct(value_num, ytd, update_id) AS old"
    )
    return (
        lookup_join(after, old_values, COORDINATES)
        .withColumn(
            "is_visible", expr("NOT (value_num <=> old.value_num AND ytd <=> old.ytd)")
        )
        .filter("is_visible OR NOT update_id <=> old.update_id")
    )


def _to_change_records(changed_cells: DataFrame) -> DataFrame:
    change_type_sql = "nvl2(old.value_num, nvl2(value_num, 'update', 'delete'), 'insert') AS change_type"
    return changed_cells.filter("is_visible").selectExpr(
        *COORDINATES, change_type_sql, "value_num", "ytd"
    )
