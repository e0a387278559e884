"""Check that table updates are idempotent and independent of batching and arrival order."""

import pytest
from pyspark.sql import DataFrame

from cubeloom import Cube, measures
from cubeloom.definitions import load_sql_definitions
from cubeloom.plans.maintenance.history import cell_history
from cubeloom.plans.maintenance.refresh import VersionedFacts, refresh_version
from cubeloom.plans.maintenance.upsert import StoredCube, cube_upsert
from cubeloom.plans.maintenance.year_to_date import (
    RunningTotals,
    ytd_incremental_refresh,
)
from cubeloom.sources.tables import KeyedTable
from tests.support import (
    assert_same_rows,
    make_cell,
    make_entry,
    collect_sorted_rows,
    run_sql,
    stored_rows,
)


def make_out_of_order_batches(cube: Cube) -> list[DataFrame]:
    """Return two overlapping batches, each containing both old and new updates."""
    return [
        cube.updates.filter(f"update_id % 3 <> {remainder}") for remainder in (0, 1)
    ]


def test_batched_merges_match_single_merge(spark, unruly, tmp_path):
    cube = Cube.open(spark, unruly)
    stored_cube = StoredCube(spark, str(tmp_path))
    stored_cube.load(cube.cells())
    for batch_df in make_out_of_order_batches(cube):
        stored_cube.merge(batch_df)
    assert_same_rows(
        stored_cube.cells().toArrow(),
        run_sql(unruly, load_sql_definitions()["cube_upsert"]),
    )


def test_interrupted_merge_leaves_cells_unchanged_and_completes_on_retry(
    spark, extracts, tmp_path, monkeypatch
):
    updates = [
        make_entry(1, 0, 5),
        make_entry(2, 1, "5,5"),
        make_entry(2, 1, "5,5"),
        make_entry(3, 2, 6, periode=None),
    ]
    input_dir = extracts(cube_analyse=[make_cell(1)], cube_updates=updates)
    stored_cube = StoredCube(spark, str(tmp_path))
    stored_cube.load(Cube.open(spark, input_dir).cells())

    original_commit = KeyedTable._commit

    def fail_patch_commit(table: KeyedTable, commit_dir: str) -> None:
        if commit_dir.endswith("patch"):
            raise InterruptedError
        original_commit(table, commit_dir)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_commit", fail_patch_commit)
        cube_upsert(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(stored_cube.cells(), "value_num", "last_update_id") == [
        (1, None)
    ]

    merged_df = cube_upsert(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(merged_df, "value_num", "last_update_id") == [(5, 1)]
    rejected_rows = collect_sorted_rows(
        stored_cube.quarantine.read(), "update_id", "reason"
    )
    assert rejected_rows == [(2, "not_a_number"), (3, "null_coordinate")]


def test_incremental_running_totals_match_full_rebuild(spark, unruly, tmp_path):
    cube = Cube.open(spark, unruly)
    refreshed = RunningTotals(spark, str(tmp_path / "refreshed"))
    refreshed.load(cube.cells())
    for batch_df in make_out_of_order_batches(cube):
        refreshed.refresh(batch_df)

    rebuilt = RunningTotals(spark, str(tmp_path / "rebuilt"))
    rebuilt.load(
        spark.createDataFrame(run_sql(unruly, load_sql_definitions()["cube_upsert"]))
    )
    assert_same_rows(refreshed.cells().toArrow(), rebuilt.cells().toArrow())
    assert refreshed.refresh(cube.updates).isEmpty()


def test_cell_history_is_unchanged_when_hot_keys_are_split(spark, unruly):
    history_df = cell_history(spark, unruly, entries_per_task=3)
    assert_same_rows(
        history_df.toArrow(), run_sql(unruly, load_sql_definitions()["cell_history"])
    )


def test_refresh_version_overwrites_only_target_partition(spark, extracts, tmp_path):
    other_versions = [None, "", "V2", "v1"]
    facts = VersionedFacts(spark, str(tmp_path))
    old_export_dir = extracts(
        cube_analyse=[
            make_cell(1, version_fpm=name) for name in ("V1", "V1", *other_versions)
        ]
    )
    facts.load(Cube.open(spark, old_export_dir).rows)
    original_files = sorted(facts.table.read(other_versions).inputFiles())

    new_export_dir = extracts(
        cube_analyse=[make_cell(-7, version_fpm="V1"), make_cell(9, version_fpm="V2")]
    )
    for _ in range(2):
        checksums_df = refresh_version(spark, new_export_dir, str(tmp_path), "V1")
        assert collect_sorted_rows(
            checksums_df, "version_fpm", "n_rows", "checksum", "replaced"
        ) == [
            (None, 1, 1, False),
            ("", 1, 1, False),
            ("V1", 1, 7, True),
            ("V2", 1, 1, False),
            ("v1", 1, 1, False),
        ]
    assert sorted(facts.table.read(other_versions).inputFiles()) == original_files


@pytest.mark.parametrize(
    ("job", "table", "n_written"),
    [(cube_upsert, "cells", 1), (ytd_incremental_refresh, "ytd", 2)],
)
def test_update_writes_only_changed_rows(
    spark, extracts, tmp_path, job, table, n_written
):
    cells = [
        make_cell(1, measures.BOOKED_DAYS, periode=month, ressource=person)
        for month in ("2025-02", "2025-03", "2025-04")
        for person in ("R1", "R2")
    ]
    update = make_entry(1, 0, 5, measure=measures.BOOKED_DAYS)
    input_dir = extracts(cube_analyse=cells, cube_updates=[update])
    for _ in range(2):
        job(spark, input_dir, str(tmp_path))
        assert stored_rows(tmp_path / table) == len(cells) + n_written


def test_upsert_from_different_export_requires_reload(spark, extracts, tmp_path):
    cube_upsert(spark, extracts(cube_analyse=[make_cell(1)]), str(tmp_path))
    new_export_dir = extracts(cube_analyse=[make_cell(22)])
    with pytest.raises(ValueError, match="another export"):
        cube_upsert(spark, new_export_dir, str(tmp_path))
    assert collect_sorted_rows(
        cube_upsert(spark, new_export_dir, str(tmp_path), reload=True), "value_num"
    ) == [(22,)]


def test_refresh_version_with_no_rows_requires_allow_empty(spark, extracts, tmp_path):
    refresh_version(
        spark,
        extracts(cube_analyse=[make_cell(1, version_fpm="V1")]),
        str(tmp_path),
        "V1",
    )
    wrong_export_dir = extracts(cube_analyse=[make_cell(2, version_fpm="V2")])
    with pytest.raises(ValueError, match="no row of V1"):
        refresh_version(spark, wrong_export_dir, str(tmp_path), "V1")
    assert VersionedFacts(spark, str(tmp_path)).table.read().count() == 1
    assert refresh_version(
        spark, wrong_export_dir, str(tmp_path), "V1", allow_empty=True
    ).isEmpty()
