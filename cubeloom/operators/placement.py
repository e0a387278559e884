"""Assign each series of a large cube to a fixed partition until it is written."""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)

from cubeloom.axes import MEASURE_AXIS, MEMBER_AXES
from cubeloom.operators.frames import task_count
from cubeloom.operators.joins import fits_broadcast, lookup_join

TASK_COLUMN = "_task"

# The largest versions get their own partition ranges; the rest are hashed across all partitions.
_PLACED_VERSIONS = 1000
# With this many measures tracked, no other can account for more than 0.5% of the facts.
_LISTED_MEASURES = 200
_HASH_STEPS = 2**20


class Sizes(NamedTuple):
    """Fact counts for the largest versions and measures, in descending order.

    They affect only how data is shuffled, never the results.
    """

    versions: dict[str, int]
    measures: dict[str, int]

    @classmethod
    def of(cls, facts: DataFrame) -> "Sizes":
        """Count facts per version and measure in a single scan."""
        return cls.from_counts(facts.groupBy("version_fpm", MEASURE_AXIS).count())

    @classmethod
    def from_counts(cls, counts: DataFrame) -> "Sizes":
        """Aggregate sizes from a DataFrame with a ``count`` per version and measure."""
        members = counts.unpivot(
            "count", ["version_fpm", MEASURE_AXIS], "axis", "member"
        ).dropna()
        totals = members.groupBy("axis", "member").agg(expr("sum(count) AS size"))
        ranked = totals.orderBy(desc("size"), "axis", "member")
        largest = ranked.take(_PLACED_VERSIONS + _LISTED_MEASURES)
        versions = [
            (member, size) for axis, member, size in largest if axis != MEASURE_AXIS
        ]
        measures = [
            (member, size) for axis, member, size in largest if axis == MEASURE_AXIS
        ]
        return cls(dict(versions[:_PLACED_VERSIONS]), dict(measures[:_LISTED_MEASURES]))


class TaskPlacement:
    """Partition facts evenly by series, with each version spanning as few partitions as possible.

    Unlike range partitioning, this stores each row's partition ID in :data:`TASK_COLUMN`.
    Aggregations and windows that include this column in their keys need no further shuffle, and a
    dimension can be co-partitioned with the facts instead of reshuffling the facts.

    If ``sizes`` is not provided, it is computed by scanning the facts.
    """

    def __init__(self, facts: DataFrame, sizes: Sizes | None = None):
        position = _series_position(sizes or Sizes.of(facts))
        self._n_tasks = task_count(facts)
        self._facts = facts.select(
            (position * self._n_tasks).cast("int").alias(TASK_COLUMN), "*"
        )

    def rows(self) -> DataFrame:
        """Return the facts, repartitioned by their assigned partition ID."""
        return self._in_tasks(self._facts)

    def attach(self, df: DataFrame, axis: str, lookup: DataFrame) -> DataFrame:
        """Left-join ``df`` to ``lookup`` on one axis, preserving the partitioning of ``df``.

        ``df`` must derive from :meth:`rows`. If ``lookup`` is too large to broadcast, each
        partition receives only the members that its facts reference.
        """
        if fits_broadcast(lookup):
            return lookup_join(df, lookup, [axis])
        referenced = lookup_join(
            self._facts.select(TASK_COLUMN, axis).distinct(), lookup, [axis], "inner"
        )
        joined = df.join(
            self._in_tasks(referenced).hint("shuffle_hash"), [TASK_COLUMN, axis], "left"
        )
        return joined.select(*df.columns, *lookup.drop(axis).columns)

    def _in_tasks(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_tasks, col(TASK_COLUMN))


def _series_position(sizes: Sizes) -> Column:
    """Hash each series into [0, 1), giving each version a range proportional to its row count."""
    version_counts = dict(sorted(sizes.versions.items()))
    n_rows = sum(version_counts.values())
    shares = [count / n_rows for count in version_counts.values()]
    versions = lit(list(version_counts)).cast("array<string>")
    # Index 0 is reserved for versions without a dedicated range.
    index = coalesce(array_position(versions, col("version_fpm")), lit(0))
    start = lit([0.0, *accumulate(shares, initial=0.0)])[index]
    length = lit([1.0, *shares])[index]
    return start + length * pmod(xxhash64(*MEMBER_AXES), _HASH_STEPS) / _HASH_STEPS
