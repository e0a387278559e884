"""Tests for extract readers and table storage."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cubeloom.operators.frames import scanned_bytes
from cubeloom.sources.extracts import ExtractError, read_extract
from cubeloom.sources.schemas import CUBE
from cubeloom.sources.scratch import (
    create_local_dataframe,
    materialize,
    new_scratch_path,
    run_with_scratch_cleanup,
)
from cubeloom.sources.tables import (
    KeyedTable,
    MissingTableError,
    PartitionedTable,
    StoredTable,
)
from tests.support import (
    make_cell,
    append_extract_file,
    get_physical_plan,
    collect_sorted_rows,
    stored_rows,
    to_arrow,
    to_arrow_with_source_headers,
)

PAIR_SCHEMA = "key string, n int"
MONTHLY_SCHEMA = "key string, month int, n int"


def test_source_headers_are_mapped_in_any_order(spark, tmp_path):
    source_dir = tmp_path / "with space"
    source_dir.mkdir()
    headers = list(CUBE.headers.values())
    extract = (
        to_arrow("cube_analyse", [make_cell(5)])
        .rename_columns(headers)
        .select(headers[::-1])
    )
    pq.write_table(extract, source_dir / "cube_analyse.parquet")
    assert read_extract(
        spark, str(source_dir), "cube_analyse"
    ).first().asDict() == make_cell(5)


def test_read_extract_falls_back_to_csv_without_parquet(spark, tmp_path):
    (tmp_path / "taux_tj.csv").write_text(
        'tjm,poste,annee\n500,"Lead, ""senior""",2025\nn/a,B,2025\n'
    )
    rates_df = read_extract(spark, str(tmp_path), "taux_tj")
    assert collect_sorted_rows(rates_df) == [
        ("B", "2025", None),
        ('Lead, "senior"', "2025", 500.0),
    ]


def test_error_names_missing_extract_or_column(spark, tmp_path):
    with pytest.raises(ExtractError, match="cube_analyse is missing"):
        read_extract(spark, str(tmp_path), "cube_analyse")
    incomplete_extract = to_arrow("cube_analyse", [make_cell(5)]).drop_columns(
        "value_raw"
    )
    pq.write_table(incomplete_extract, tmp_path / "cube_analyse.parquet")
    with pytest.raises(ExtractError, match="#Value"):
        read_extract(spark, str(tmp_path), "cube_analyse")


def test_read_extract_accepts_mixed_headers_but_rejects_missing_columns(
    spark, tmp_path
):
    for value in (1, None):
        append_extract_file(tmp_path, "cube_analyse", [make_cell(value)])
    uniform_header_df = read_extract(spark, str(tmp_path), "cube_analyse").filter(
        "periode = '2025'"
    )
    assert "EqualTo(periode,2025)" in get_physical_plan(uniform_header_df)

    append_extract_file(
        tmp_path,
        "cube_analyse",
        to_arrow_with_source_headers(
            "cube_analyse", [make_cell(2), make_cell(3, periode=None)]
        ),
    )
    mixed_header_rows = collect_sorted_rows(
        read_extract(spark, str(tmp_path), "cube_analyse"), "value_raw", "periode"
    )
    assert mixed_header_rows == [
        (None, "2025-03"),
        ("1", "2025-03"),
        ("2", "2025-03"),
        ("3", None),
    ]

    append_extract_file(
        tmp_path,
        "cube_analyse",
        to_arrow("cube_analyse", [make_cell(4)]).drop_columns("value_raw"),
    )
    with pytest.raises(ExtractError, match="#Value"):
        read_extract(spark, str(tmp_path), "cube_analyse")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('disk on fire')) AS id"
            )
        )
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [(0,), (1,)]

    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(table.read()) == [(10,), (11,)]
    assert [Path(folder).name for folder in table.superseded_folders()][
        0
    ] == "00000001-full"
    assert not set(table.superseded_folders()) & set(table.live_folders())


def test_replace_partitions_overwrites_only_listed_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), PAIR_SCHEMA, "key")
    long_key = "é/=" * 200
    table.replace(
        create_local_dataframe(
            spark, [(None, 1), ("", 2), ("a", 3), ("A", 4), (long_key, 5)], PAIR_SCHEMA
        )
    )
    table.replace_partitions(
        create_local_dataframe(spark, [("", 20), ("new", 6)], PAIR_SCHEMA),
        ["", "a", "new"],
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 1),
        ("", 20),
        ("A", 4),
        ("new", 6),
        (long_key, 5),
    ]
    assert collect_sorted_rows(table.read([None, "a", long_key])) == [
        (None, 1),
        (long_key, 5),
    ]
    assert (
        sum(map(stored_rows, table.superseded_folders())) == stored_rows(tmp_path) - 5
    )

    with pytest.raises(ValueError, match="other values"):
        table.replace_partitions(
            create_local_dataframe(spark, [("A", 0)], PAIR_SCHEMA), ["new"]
        )
    assert collect_sorted_rows(table.read(["A", "new"])) == [("A", 4), ("new", 6)]


def test_upserts_keep_latest_row_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"], max_patches=1)
    assert collect_sorted_rows(table.read()) == []
    for batch in (
        [("a", 1), (None, 1), ("b", 1)],
        [(None, 2)],
        [("a", None)],
        [("c", 4), (None, 4)],
    ):
        table.upsert(create_local_dataframe(spark, batch, PAIR_SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (None, 4),
        ("a", None),
        ("b", 1),
        ("c", 4),
    ]
    assert len(table.live_folders()) == 2
    lookup_keys_df = create_local_dataframe(
        spark, [("a",), ("c",), ("c",), ("d",), (None,)], "key string"
    )
    assert collect_sorted_rows(table.read_matching(lookup_keys_df)) == [
        ("a", None),
        ("c", 4),
    ]
    assert collect_sorted_rows(table.read_matching(lookup_keys_df.limit(0))) == []


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("loaded_keys", [[], [None, "", "a", "b"]])
def test_bucketed_table_keeps_latest_row(
    spark, tmp_path, settings, loaded_keys, adaptive
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": adaptive,
        }
    )
    path = str(tmp_path / "with space")
    tables_before = spark.catalog.listTables()

    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, path, MONTHLY_SCHEMA, ["key", "month"], max_patches=2, series=["key"]
        )

    initial_rows = [(key, month, 0) for key in loaded_keys for month in (None, 1, 2)]
    first_df, *remaining_dfs = (
        create_local_dataframe(spark, chunk, MONTHLY_SCHEMA)
        for chunk in (initial_rows[:5], initial_rows[5:])
    )
    open_table().replace(first_df, remaining_dfs)
    latest_by_key = {row[:2]: row for row in initial_rows}
    for batch in ([(None, None, 1), ("c", 1, 1)], [("c", 1, None)], [("", 2, 3)], []):
        open_table().upsert(create_local_dataframe(spark, batch, MONTHLY_SCHEMA))
        latest_by_key |= {row[:2]: row for row in batch}
        result_df = open_table().read()
        assert Counter(collect_sorted_rows(result_df)) == Counter(
            latest_by_key.values()
        )
        assert dict(result_df.groupBy("key").count().collect()) == Counter(
            key for key, _ in latest_by_key
        )
        assert result_df.filter("key = 'a'").count() == sum(
            key == "a" for key, _ in latest_by_key
        )
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize("series_at_load", [[], ["key"]])
def test_table_with_too_few_or_no_buckets_is_repartitioned(
    spark, tmp_path, settings, monkeypatch, series_at_load
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table_args = (spark, str(tmp_path), MONTHLY_SCHEMA, ["key", "month"])
    KeyedTable(*table_args, series=series_at_load).replace(
        create_local_dataframe(spark, [("a", 1, 0)], MONTHLY_SCHEMA)
    )
    table = KeyedTable(*table_args, series=["key"])
    table.upsert(
        create_local_dataframe(spark, [("a", 1, 1), ("b", 1, 1)], MONTHLY_SCHEMA)
    )
    monkeypatch.setattr(
        "cubeloom.operators.frames.TASK_BYTES", scanned_bytes(table.read()) // 200
    )
    assert (
        "200), REPARTITION_BY_NUM"
        in get_physical_plan(table.read()).partition("Union")[0]
    )
    assert collect_sorted_rows(table.read()) == [("a", 1, 1), ("b", 1, 1)]


def test_filtered_lookup_never_returns_overwritten_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"])
    table.replace(
        create_local_dataframe(spark, [("a", 1), ("b", 1), ("c", None)], PAIR_SCHEMA)
    )
    lookup_keys_df = create_local_dataframe(
        spark, [("a",), ("b",), ("c",)], "key string"
    )
    assert collect_sorted_rows(table.read_matching(lookup_keys_df, "n > 1")) == []
    table.upsert(create_local_dataframe(spark, [("a", None), ("c", 2)], PAIR_SCHEMA))
    assert collect_sorted_rows(table.read_matching(lookup_keys_df, "n > 0")) == [
        ("b", 1),
        ("c", 2),
    ]


@pytest.mark.parametrize(
    ("n_probes", "pushed"), [(2, "In(n, "), (600, "LessThanOrEqual(n,1198)")]
)
def test_lookup_keys_are_pushed_down_to_scan(
    spark, tmp_path, settings, n_probes, pushed
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    table = KeyedTable(spark, str(tmp_path), "n long", ["n"])
    table.replace(spark.range(5000).toDF("n"))
    matched_df = table.read_matching(spark.range(0, 2 * n_probes, 2).toDF("n"))
    assert matched_df.count() == n_probes
    assert pushed in get_physical_plan(matched_df)


def test_job_cleanup_deletes_only_its_own_intermediate_files(spark):
    materialized_dfs = [materialize(spark.range(3))]

    def run_job():
        for _ in range(2):
            materialized_dfs.append(
                materialize(materialized_dfs[-1].selectExpr("id + 1 AS id"))
            )
        return materialized_dfs[-1]

    assert collect_sorted_rows(run_with_scratch_cleanup(run_job)) == [(2,), (3,), (4,)]
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in materialized_dfs]
    assert [file.exists() for file in files] == [True, False, True]


def test_cluster_requires_shared_checkpoint_directory():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_path(mock_spark, "stage").startswith("hdfs:///shared/cubeloom-")

    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        new_scratch_path(mock_spark, "stage")
