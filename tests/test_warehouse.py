"""Tests for warehouse exports, builds, quality gates, queries and documentation."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from cubeloom.definitions import load_sql_definitions
from cubeloom.operators import frames
from cubeloom.plans.reports.staffing import team_day_rate
from cubeloom.plans.warehouse.adhoc import adhoc_sql
from cubeloom.plans.warehouse.build import data_tests, warehouse_build
from cubeloom.plans.warehouse.documentation import catalog_columns, table_previews
from cubeloom.plans.warehouse.export import cube_export
from cubeloom.plans.warehouse.gates import gated_build
from cubeloom.plans.warehouse.loading import (
    load_cube,
    load_cube_csv,
    load_dim_ressource,
)
from cubeloom.sources.extracts import ExtractError
from cubeloom.sources.schemas import CUBE
from cubeloom.sources.tables import StoredTable
from tests.support import (
    assert_same_rows,
    make_cell,
    append_extract_file,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def exported(spark, unruly, tmp_path_factory) -> str:
    export_dir = str(tmp_path_factory.mktemp("export"))
    cube_export(spark, unruly, export_dir)
    return export_dir


def test_load_overwrites_catalog_table(spark, extracts, tmp_path):
    relative_location = os.path.relpath(tmp_path)
    for value in (1, 2):
        load_cube(
            spark,
            extracts(cube_analyse=[make_cell(value)]),
            "reloaded",
            relative_location,
        )
        assert collect_sorted_rows(
            spark.sql("SELECT value_num FROM reloaded.analyse")
        ) == [(value,)]


def test_load_does_not_overwrite_table_with_different_schema(spark, extracts):
    spark.sql("CREATE SCHEMA shared")
    spark.range(3).write.saveAsTable("shared.dim_ressource")
    with pytest.raises(ValueError, match="other columns"):
        load_dim_ressource(spark, extracts(), "shared")
    assert spark.table("shared.dim_ressource").count() == 3


def test_build_writes_nothing_when_extract_is_missing(spark, tmp_path):
    append_extract_file(tmp_path / "in", "cube_analyse", [make_cell(1)])
    with pytest.raises(ExtractError, match="dim_periode"):
        warehouse_build(
            spark, str(tmp_path / "in"), "incomplete", str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_export_overwrites_previous_output_but_not_its_input(spark, extracts, tmp_path):
    append_extract_file(tmp_path, "cube_analyse", [make_cell(1)])
    cube_export(
        spark,
        extracts(cube_analyse=[make_cell(" 2 "), make_cell("-0"), make_cell("")]),
        str(tmp_path),
    )
    extract_df = spark.read.parquet(str(tmp_path / "cube_analyse.parquet"))
    assert extract_df.columns == list(CUBE.headers.values())
    assert collect_sorted_rows(extract_df, "#Value") == [(" 2 ",)]
    with pytest.raises(ValueError, match="read from"):
        cube_export(spark, str(tmp_path), str(tmp_path))


def test_malformed_csv_lines_are_quarantined(spark, extracts, tmp_path):
    # Synthetic CSV lines, one with an unclosed quote.
    csv_lines = [
        ",".join(CUBE.headers.values()),
        '2025-01,V,"P,1",U,R,M,7',
        '2025-01,"V,P,U,R,M,7',
        " ",
    ]
    rows = [
        {
            "line_id": line_no,
            "file_name": "a.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(csv_lines, start=1)
    ]
    load_cube_csv(spark, extracts(cube_csv=rows), "from_csv", str(tmp_path))
    assert collect_sorted_rows(spark.table("from_csv.analyse_csv")) == [
        ("2025-01", "V", "P,1", *"URM7", 7.0)
    ]
    quarantined_rows = collect_sorted_rows(
        spark.table("from_csv.analyse_csv_quarantine")
    )
    assert quarantined_rows == [("a.csv", 3, csv_lines[2], "malformed")]


def test_adhoc_sql_uses_single_file_scan(spark, exported):
    assert get_physical_plan(adhoc_sql(spark, exported)).count("FileScan") == 1


def test_tables_are_clustered_by_version_for_row_group_skipping(
    spark, test_data, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    warehouse_build(spark, str(test_data / "sf0.001"), "by_version", str(tmp_path))
    for table_name in ("analyse", "analyse_calc"):
        arrow_tables = [
            pq.read_table(path) for path in (tmp_path / table_name).rglob("*.parquet")
        ]
        versions_per_file = [
            table["version_fpm"].drop_null().to_pylist() for table in arrow_tables
        ]
        [matching_file_versions] = [
            versions for versions in versions_per_file if "FPM_2025_06" in versions
        ]
        assert matching_file_versions == sorted(matching_file_versions)
        assert len(matching_file_versions) < sum(map(len, versions_per_file)) / 2


@pytest.mark.parametrize(
    ("n_good", "n_bad"), [(4000, 2), (10, 10), (10, 0), (0, 2), (0, 0)]
)
def test_gated_build_loads_valid_facts_and_quarantines_invalid_facts(
    spark, extracts, tmp_path, monkeypatch, n_good, n_bad
):
    valid_rows = [
        make_cell(1, imputation=f"P{i % 7}" if i % 7 else None) for i in range(n_good)
    ]
    invalid_rows = [
        make_cell(1, version_fpm=None) if i % 2 else make_cell(None, None)
        for i in range(n_bad)
    ]
    source_dir = extracts(
        cube_analyse=[*valid_rows, *invalid_rows, make_cell(1, periode=None)]
    )
    monkeypatch.setattr(frames, "TASK_BYTES", 500)
    report_df = gated_build(spark, source_dir, location=str(tmp_path))
    assert_same_rows(
        report_df.toArrow(), run_sql(source_dir, load_sql_definitions()["gated_build"])
    )
    fact_df = StoredTable(spark, f"{tmp_path}/analyse").read()
    assert fact_df.columns == [*CUBE.columns, "value_num"]
    assert Counter(collect_sorted_rows(fact_df)) == Counter(
        (*row.values(), 1.0) for row in valid_rows
    )
    quarantine_df = StoredTable(
        spark, f"{tmp_path}/_quarantine/analyse", CUBE.schema()
    ).read()
    assert Counter(collect_sorted_rows(quarantine_df)) == Counter(
        tuple(row.values()) for row in invalid_rows
    )
