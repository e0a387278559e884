"""Streaming jobs that maintain the latest values of edited cells and the derived totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cubeloom.axes import COORDINATES, LINE_KEYS, MEASURE_AXIS
from cubeloom.cube import Cube
from cubeloom.functions.periods import is_month
from cubeloom.functions.values import round_half_up
from cubeloom.measures import PRODUCTION
from cubeloom.operators.joins import lookup_join
from cubeloom.operators.writes import latest_write_agg, to_writes
from cubeloom.sources.scratch import materialize
from cubeloom.sources.tables import KeyedTable
from cubeloom.streaming.runner import Pace, StreamJob

_UNIT_MONTH_KEY = ("version_fpm", "periode", "organisation")
_CELL_KEY = (*_UNIT_MONTH_KEY, "imputation", "ressource")
_LINE_SCHEMA = ", ".join(f"{axis} string" for axis in LINE_KEYS)


def stream_latest_cells(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Upsert each edited cell's latest write into ``latest_cells``. Cleared cells have a null value."""
    job = StreamJob(spark, source, target, pace)
    detail_cols = ("value_num", "update_id", "entered_at", "author")
    latest_df = (
        job.once_each(
            to_writes(job.read("cube_updates")).selectExpr(*COORDINATES, *detail_cols)
        )
        .groupBy(*COORDINATES)
        .agg(latest_write_agg("value_num", "author"), expr("count(*) AS n_writes"))
        .selectExpr(
            *COORDINATES, *(f"latest.{name}" for name in detail_cols), "n_writes"
        )
    )
    return job.upsert("latest_cells", latest_df, list(COORDINATES))


def stream_live_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Maintain monthly production totals per unit as planners overwrite and clear cells.

    The first run initializes the state from the export. Duplicate or stale writes cannot change
    a cell's latest write, so no deduplication is needed.
    """
    job = StreamJob(spark, source, target, pace)
    state = _ProductionState(job, Cube.open(spark, source))
    state.open()
    latest_df = (
        to_writes(job.read("cube_updates"))
        .filter((col(MEASURE_AXIS) == PRODUCTION) & is_month("periode"))
        .groupBy(*LINE_KEYS)
        .agg(latest_write_agg("value_num"))
        .selectExpr(*LINE_KEYS, "coalesce(latest.value_num, 0D) AS live")
    )
    writer = latest_df.writeStream.outputMode("update")
    job.run(
        "live_totals", writer.foreachBatch(lambda batch_df, _: state.post(batch_df))
    )
    return state.totals.read().select(
        *_UNIT_MONTH_KEY,
        round_half_up("exported", 2).alias("exported_eur"),
        round_half_up("exported + change", 2).alias("live_eur"),
        "n_edited_cells",
    )


class _ProductionState:
    """State tables for exported cells, edited cells with their exported values, and their totals."""

    def __init__(self, job: StreamJob, cube: Cube):
        self._cube = cube
        schema = f"{_LINE_SCHEMA}, exported double"
        self._exported = KeyedTable(
            job.spark, job.path("exported_cells"), schema, _CELL_KEY
        )
        self._edited = KeyedTable(
            job.spark, job.path("edited_cells"), f"{schema}, live double", _CELL_KEY
        )
        self.totals = KeyedTable(
            job.spark,
            job.path("live_totals"),
            "version_fpm string, periode string, organisation string,"
            " exported double, change double, n_edited_cells bigint",
            _UNIT_MONTH_KEY,
        )

    def open(self) -> None:
        """Initialize the exported cells and their totals, unless a previous run already did."""
        if self.totals.exists():
            return
        cells_df = self._cube.base_cells(PRODUCTION).selectExpr(
            *LINE_KEYS, "value_num AS exported"
        )
        self._exported.replace(cells_df)
        totals_df = (
            self._exported.read()
            .groupBy(*_UNIT_MONTH_KEY)
            .agg(expr("sum(exported) AS exported"))
        )
        self.totals.replace(
            totals_df.selectExpr("*", "0D AS change", "0L AS n_edited_cells")
        )

    def post(self, batch_df: DataFrame) -> None:
        """Upsert cells with a new ``live`` value and recompute the affected totals.

        Totals are recomputed from the edited cells rather than incremented, so applying a batch
        is idempotent. Only the unit-months in the batch are read, and exported values are looked
        up only for cells edited for the first time.
        """
        batch_df = materialize(batch_df)
        existing_df = self._edited.read_matching(batch_df.selectExpr(*_CELL_KEY)).drop(
            "live"
        )
        batch_df = materialize(
            lookup_join(self._cube.on_leaves(batch_df), existing_df, _CELL_KEY)
        )
        first_edits_df = batch_df.filter("exported IS NULL").drop("exported")
        exported_df = self._exported.read_matching(
            first_edits_df.selectExpr(*_CELL_KEY)
        )
        first_edits_df = lookup_join(first_edits_df, exported_df, _CELL_KEY).fillna(
            {"exported": 0.0}
        )
        edits_df = batch_df.filter("exported IS NOT NULL").unionByName(first_edits_df)
        self._edited.upsert(edits_df.selectExpr(*LINE_KEYS, "exported", "live"))

        affected_keys_df = batch_df.selectExpr(*_UNIT_MONTH_KEY)
        recomputed_df = (
            self._edited.read_matching(affected_keys_df)
            .groupBy(*_UNIT_MONTH_KEY)
            .agg(
                expr("sum(live - exported) AS change"),
                expr("count(*) AS n_edited_cells"),
            )
        )
        baseline_df = self.totals.read_matching(affected_keys_df).selectExpr(
            *_UNIT_MONTH_KEY, "exported"
        )
        self.totals.upsert(
            lookup_join(recomputed_df, baseline_df, _UNIT_MONTH_KEY).selectExpr(
                *_UNIT_MONTH_KEY,
                "coalesce(exported, 0D) AS exported",
                "change",
                "n_edited_cells",
            )
        )
