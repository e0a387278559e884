"""Small DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import collect_set, explode

from cubeloom.functions.periods import is_month

# About a million rows of a compressed cube extract, which one task can aggregate without spilling.
TASK_BYTES = 4 * 2**20
# Up to this many partitions, Spark by default writes shuffle output without holding it in memory.
_STREAMED_PARTITIONS = 200


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null if ``fill_missing``."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def hash_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition across all shuffle partitions, ahead of a step that fans out rows.

    Adaptive execution coalesces partitions by their current size, ignoring later growth.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition into :func:`task_count` partitions, ahead of a high-cardinality aggregation.

    Otherwise Spark first runs a partial aggregation that uses memory in proportion to the input
    split and spills, while barely reducing the number of rows shuffled.
    """
    return df.repartition(task_count(df), *keys)


def task_count(df: DataFrame) -> int:
    """Return a task count of one per :data:`TASK_BYTES` scanned and at least one per core.

    The count is capped at 200 or the session's shuffle partition count, whichever is greater.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_tasks = max(scanned_bytes(df) // TASK_BYTES + 1, cores)
    return min(target_tasks, max(shuffle_partitions(df), _STREAMED_PARTITIONS))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether a single task could aggregate or sort ``df`` without spilling."""
    return scanned_bytes(df) <= TASK_BYTES


def scanned_bytes(df: DataFrame) -> int:
    """Return the stored size of the source tables of ``df``. Joins do not inflate it."""
    plan_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(plan_leaves.apply(i).stats().sizeInBytes())
        for i in range(plan_leaves.size())
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def year_window(*keys: str) -> WindowSpec:
    """Return a window over one series and year: a dozen rows, regardless of table size."""
    return Window.partitionBy(*keys, "annee")


def year_to_date_window(*keys: str) -> WindowSpec:
    """Return a window over one series from January through the current period."""
    return (
        year_window(*keys).orderBy("periode").rowsBetween(Window.unboundedPreceding, 0)
    )


def year_to_go_window(*keys: str) -> WindowSpec:
    """Return a window over one series from the next period through December."""
    return (
        year_window(*keys).orderBy("periode").rowsBetween(1, Window.unboundedFollowing)
    )


def explode_distinct_months(df: DataFrame, column: str) -> Column:
    """Return an expression that expands each row over the distinct month codes in ``column``.

    Only valid months are collected, which bounds the size of the array.
    """
    return explode(df.filter(is_month(column)).agg(collect_set(column)).scalar())
