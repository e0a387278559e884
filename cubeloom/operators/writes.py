"""Convert the cell update log into cell changes.

A *write* is a logged update with six non-null coordinates and a numeric or blank value. A blank or
zero value clears the cell. Conflicts are resolved by last-write-wins: the latest ``entered_at``,
with ties broken by the highest ``update_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif, struct, when

from cubeloom.axes import COORDINATES
from cubeloom.functions.values import is_blank, parse_number
from cubeloom.operators.cells import COORDINATE_SCHEMA, HAS_COORDINATES
from cubeloom.operators.joins import lookup_join

# A cell with the timestamp and id of its last applied write.
CELL_SCHEMA = (
    f"{COORDINATE_SCHEMA}, entered_at timestamp, update_id bigint, value_num double"
)

_MERGE_CONDITION = " AND ".join(f"stored.{axis} = new.{axis}" for axis in COORDINATES)


def rejection_reason() -> Column:
    """Return the reason an update is rejected, or null if it is a valid write."""
    is_unparseable = ~is_blank("value_raw") & parse_number("value_raw").isNull()
    return when(expr(f"NOT ({HAS_COORDINATES})"), "null_coordinate").when(
        is_unparseable, "not_a_number"
    )


def to_writes(updates: DataFrame) -> DataFrame:
    """Return valid writes with ``value_num`` (null clears the cell), without deduplicating."""
    new_value = nullif(parse_number("value_raw"), lit(0.0))
    is_valid = expr(HAS_COORDINATES) & (
        is_blank("value_raw") | parse_number("value_raw").isNotNull()
    )
    return updates.filter(is_valid).withColumn("value_num", new_value)


def latest_write_agg(*columns: str) -> Column:
    """Aggregate the latest write's timestamp, id and ``columns`` into the struct ``latest``."""
    return F.max(struct("entered_at", "update_id", *columns)).alias("latest")


def get_latest_writes(updates: DataFrame) -> DataFrame:
    """Return the latest write per cell: coordinates, ``entered_at``, ``update_id``, ``value_num``."""
    per_cell = (
        to_writes(updates).groupBy(*COORDINATES).agg(latest_write_agg("value_num"))
    )
    return per_cell.selectExpr(*COORDINATES, "latest.*")


def to_baseline_cells(cells: DataFrame) -> DataFrame:
    """Convert exported cells to the :func:`get_latest_writes` schema; any write supersedes them."""
    return cells.selectExpr(
        *COORDINATES,
        "cast(NULL AS timestamp) AS entered_at",
        "cast(NULL AS bigint) AS update_id",
        "value_num",
    )


def filter_unapplied_writes(latest_writes: DataFrame, cells: DataFrame) -> DataFrame:
    """Keep the writes that are newer than their cell's last applied write, if it has one."""
    is_stale = (
        "(stored.entered_at, stored.update_id) >= (new.entered_at, new.update_id)"
    )
    edited_cells = cells.filter("update_id IS NOT NULL").alias("stored")
    return latest_writes.alias("new").join(
        edited_cells, expr(f"{_MERGE_CONDITION} AND {is_stale}"), "left_anti"
    )


def apply_writes(cells: DataFrame, latest_writes: DataFrame) -> DataFrame:
    """Upsert the latest writes into cells that track their last applied write.

    A cleared cell is kept as a tombstone with a null value, so that a late-arriving older write
    cannot restore it. Two anti joins are used instead of a full outer join because they let Spark
    broadcast a small batch of writes and avoid shuffling the cells.
    """
    unapplied = filter_unapplied_writes(latest_writes, cells)
    return lookup_join(
        cells, unapplied.selectExpr(*COORDINATES), COORDINATES, "left_anti"
    ).unionByName(unapplied)
