"""Warehouse build with quality gates: a table that fails its tests blocks downstream tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cubeloom.axes import MEASURE_AXIS
from cubeloom.cube import Cube, Source
from cubeloom.operators.assertions import get_failing_rows, fails_any_test
from cubeloom.operators.frames import task_count
from cubeloom.operators.placement import Sizes
from cubeloom.plans.warehouse.tables import (
    FACT_TABLE,
    LOADED_TABLES,
    TESTS,
    WIDE_TABLE,
    WIDE_INPUTS,
    compute_table,
)
from cubeloom.session import map_in_parallel
from cubeloom.sources.files import FileSystem
from cubeloom.sources.scratch import create_local_dataframe, materialize
from cubeloom.sources.tables import StoredTable, store_table
from cubeloom.sources.warehouse import Warehouse

_OUTCOME_SCHEMA = "table_name string, status string, n_rows bigint, n_bad_rows bigint"
_SUCCESS_STATUSES = ("pass", "rebuilt", "kept")
# Bad fact rows may share the same null keys and skew a single task. They are shuffled with the
# valid rows only if they could grow a task by no more than this fraction.
_MAX_BAD_ROW_RATIO_PER_TASK = 0.1


class Outcome(NamedTuple):
    """Result of a run for one table: 'pass', 'fail', 'skipped', 'kept' or 'rebuilt'."""

    table_name: str
    status: str
    n_rows: int | None = None
    n_bad_rows: int | None = None


def gated_build(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build with quality gates, then restart with the bad rows quarantined; report both runs."""
    build = GatedBuild(
        Cube.open(spark, source), Warehouse.open(spark, schema, location)
    )
    runs = {1: build.run(), 2: build.restart()}
    report = [
        (run_no, *outcome) for run_no, outcomes in runs.items() for outcome in outcomes
    ]
    return create_local_dataframe(spark, report, f"run_no int, {_OUTCOME_SCHEMA}")


class GatedBuild:
    """Manages the initial run and the restart of a gated build.

    Each table's outcome is persisted under the warehouse location as soon as it is known, so
    :meth:`restart` also works from another process and after a crash.
    """

    def __init__(self, cube: Cube, warehouse: Warehouse):
        self._cube = cube
        self._warehouse = warehouse
        self._spark = cube.spark
        self._builds = f"{warehouse.location}/_builds"
        self._files = FileSystem(cube.spark, self._builds)
        self._build_no = max(map(int, self._files.names_in(self._builds)), default=0)
        self.quarantine_folder = f"{warehouse.location}/_quarantine"
        # Statistics from the fact table tests. Safe to reuse: a cube pins its initial file listing.
        self._n_good_facts: int | None = None
        self._sizes: Sizes | None = None

    def run(self) -> list[Outcome]:
        """Start a new build: write each table, including its bad rows, and test it."""
        self._build_no += 1
        self._files.make_folder(f"{self._builds}/{self._build_no}")
        outcomes = self._for_loaded_tables(self._write_and_test)
        if all(outcomes[name].status == "pass" for name in WIDE_INPUTS):
            return [*outcomes.values(), self._write_and_test(WIDE_TABLE)]
        return [*outcomes.values(), self._record(Outcome(WIDE_TABLE, "skipped"))]

    def restart(self) -> list[Outcome]:
        """Resume the last build: keep successful tables and rebuild the others without bad rows."""
        outcomes = self._for_loaded_tables(self._keep_or_rebuild)
        return [*outcomes.values(), self._keep_or_rebuild(WIDE_TABLE)]

    def _for_loaded_tables(self, step: Callable[[str], Outcome]) -> dict[str, Outcome]:
        outcomes = map_in_parallel(self._spark, step, LOADED_TABLES)
        return {outcome.table_name: outcome for outcome in outcomes}

    def _write_and_test(self, name: str) -> Outcome:
        is_bad = fails_any_test(TESTS[name])
        # Skip the shuffle if the fact table has bad rows, since the restart will rewrite it.
        should_cluster = (
            name != FACT_TABLE
            or compute_table(name, self._cube).filter(is_bad).isEmpty()
        )
        df = self._compute(name, by_version=should_cluster)
        published_df = self._warehouse.publish(name, df, regroup=False)
        if name == FACT_TABLE:
            n_rows, n_bad = self._test_facts(published_df, is_bad)
        else:
            n_rows, n_bad = published_df.selectExpr(
                "count(*)", f"count_if{is_bad}"
            ).first()
        return self._record(Outcome(name, "fail" if n_bad else "pass", n_rows, n_bad))

    def _test_facts(self, facts: DataFrame, is_bad: str) -> tuple[int, int]:
        """Count total and bad fact rows, caching size statistics for later steps in one scan."""
        groups = facts.groupBy("version_fpm", MEASURE_AXIS, expr(f"{is_bad} AS is_bad"))
        counts = materialize(groups.count())
        totals = dict(counts.groupBy("is_bad").sum("count").collect())
        self._n_good_facts = totals.get(False, 0)
        self._sizes = Sizes.from_counts(counts.filter("NOT is_bad"))
        return sum(totals.values()), totals.get(True, 0)

    def _keep_or_rebuild(self, name: str) -> Outcome:
        last_outcome = self._status(name).read().first()
        if last_outcome and last_outcome.status in _SUCCESS_STATUSES:
            return Outcome(name, "kept", last_outcome.n_rows, 0)
        df, tests = self._compute(name), TESTS[name]
        is_bad = fails_any_test(tests)

        def quarantine(candidate_df: DataFrame) -> int:
            return store_table(
                get_failing_rows(candidate_df, tests), self.quarantine_folder, name
            ).count()

        if name != FACT_TABLE or (
            last_outcome
            and _is_within_bad_row_threshold(Outcome(*last_outcome), task_count(df))
        ):
            n_bad = self._warehouse.publish_except(name, df, is_bad, quarantine)
        else:
            n_bad = quarantine(df)
            self._warehouse.publish(name, df.filter(f"NOT {is_bad}"), regroup=False)
        return self._record(Outcome(name, "rebuilt", self._rebuilt_size(name), n_bad))

    def _rebuilt_size(self, name: str) -> int:
        if name == FACT_TABLE and self._n_good_facts is not None:
            return self._n_good_facts
        return self._warehouse.table(name).count()

    def _compute(self, name: str, by_version: bool = True) -> DataFrame:
        return compute_table(
            name, self._cube, self._warehouse.table, by_version, self._sizes
        )

    def _record(self, outcome: Outcome) -> Outcome:
        outcome_df = create_local_dataframe(self._spark, [outcome], _OUTCOME_SCHEMA)
        self._status(outcome.table_name).replace(outcome_df)
        return outcome

    def _status(self, name: str) -> StoredTable:
        return StoredTable(
            self._spark, f"{self._builds}/{self._build_no}/{name}", _OUTCOME_SCHEMA
        )


def _is_within_bad_row_threshold(outcome: Outcome, n_tasks: int) -> bool:
    return outcome.n_bad_rows <= _MAX_BAD_ROW_RATIO_PER_TASK * outcome.n_rows / n_tasks
