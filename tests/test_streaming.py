"""Streaming jobs match batch results across restarts, replays, redelivery and out-of-order data."""

import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cubeloom.definitions import load_sql_definitions
from cubeloom.jobs import discover_jobs
from cubeloom.streaming.activity import read_stored_sessions, stream_edit_sessions
from cubeloom.streaming.ingest import stream_cube_ingest
from cubeloom.streaming.live_cube import stream_latest_cells
from cubeloom.streaming.runner import Pace
from tests.support import (
    assert_same_rows,
    make_cell,
    make_entry,
    append_extract_file,
    collect_sorted_rows,
    run_sql,
    to_arrow,
    to_arrow_with_source_headers,
    write_extracts,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


def delete_last_commit(target: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in target.glob("_checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, unruly_rows, tmp_path, name
):
    extract_name = "cube_analyse" if name == "stream_cube_ingest" else "cube_updates"
    rows = random.Random(2).sample(
        unruly_rows[extract_name], len(unruly_rows[extract_name])
    )
    source = write_extracts(tmp_path / "in", unruly_rows | {extract_name: rows[::2]})
    target = tmp_path / "out"

    STREAMING_JOBS[name](spark, source, str(target))
    delete_last_commit(target)
    append_extract_file(source, extract_name, rows[1::2])
    result_df = STREAMING_JOBS[name](spark, source, str(target))
    assert_same_rows(result_df.toArrow(), run_sql(source, load_sql_definitions()[name]))


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_late_event_merges_two_sessions(spark, extracts, tmp_path, horizon):
    source = extracts(
        cube_updates=[
            make_entry(1, 10, 1),
            make_entry(2, 70, 1),
            make_entry(3, 100.001, 1),
        ]
    )
    append_extract_file(
        source,
        "cube_updates",
        [make_entry(4, 40, 1, imputation="P2"), make_entry(1, 10, 1)],
    )
    settings_before = spark.conf.getAll
    trigger_config = Pace(files_per_batch=1, redelivered_within=horizon)
    sessions_df = stream_edit_sessions(spark, source, str(tmp_path), trigger_config)
    assert collect_sorted_rows(sessions_df, "n_updates", "n_imputations") == [
        (1, 1),
        (3, 2),
    ]
    assert spark.conf.getAll == settings_before


@contextmanager
def polling(spark, stream: Callable, source: str, target: Path) -> Iterator[tuple]:
    """Run a streaming job in a background thread and stop it on exit.

    Yield a function that blocks until all available files are processed, and the job's future.
    """
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream, spark, source, str(target), Pace(None, "1 second"))
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            yield query.processAllAvailable, future
        finally:
            query.stop()


def test_polling_stream_processes_new_files_until_stopped(spark, extracts, tmp_path):
    source = extracts(cube_updates=[make_entry(1, 0, 1)])
    with polling(spark, stream_latest_cells, source, tmp_path) as (
        process_all_available,
        future,
    ):
        process_all_available()
        append_extract_file(source, "cube_updates", [make_entry(2, 1, 5)])
        process_all_available()
    assert collect_sorted_rows(future.result(), "value_num", "n_writes") == [(5, 2)]


def test_sessions_are_readable_while_stream_is_running(spark, extracts, tmp_path):
    source = extracts(
        cube_updates=[make_entry(1, 0, 1), make_entry(2, 20, 1), make_entry(3, 90, 1)]
    )
    with polling(spark, stream_edit_sessions, source, tmp_path) as (
        process_all_available,
        _,
    ):
        process_all_available()
        assert collect_sorted_rows(
            read_stored_sessions(spark, str(tmp_path)), "n_updates"
        ) == [(1,), (2,)]


def test_ingest_from_empty_directory_accepts_both_header_styles(spark, tmp_path):
    source = tmp_path / "in"
    (source / "cube_analyse.parquet").mkdir(parents=True)
    with polling(spark, stream_cube_ingest, str(source), tmp_path / "out") as (
        process_all_available,
        future,
    ):
        append_extract_file(
            source,
            "cube_analyse",
            to_arrow_with_source_headers(
                "cube_analyse", [make_cell(2), make_cell(None)]
            ),
        )
        append_extract_file(
            source, "cube_analyse", [make_cell(3), make_cell(9, periode="~")]
        )
        process_all_available()
    counts = collect_sorted_rows(future.result(), "outcome", "n_rows", "checksum")
    assert counts == [("dropped", 1, 9), ("loaded", 2, 5), ("quarantined", 1, 0)]

    append_extract_file(
        source,
        "cube_analyse",
        to_arrow("cube_analyse", [make_cell(4)]).drop_columns("value_raw"),
    )
    with pytest.raises(StreamingQueryException, match="lacks the column #Value"):
        stream_cube_ingest(spark, str(source), str(tmp_path / "out"))
