"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from cubeloom.jobs import discover_jobs
from tests.support import get_physical_plan

JOBS = discover_jobs()


@pytest.fixture
def plan(spark, test_data, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    return lambda name: get_physical_plan(JOBS[name](spark, str(test_data / "sf0.001")))


def find_cube_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "cube_analyse" in line
    ]


def test_wide_table_uses_one_scan_two_shuffles_and_one_window(plan):
    wide_plan = plan("analyse_calc_build")
    assert len(find_cube_scans(wide_plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(.*ressource#", wide_plan)) == 2
    assert wide_plan.count("Window [") == 1


@pytest.mark.parametrize(
    "name",
    ["governed_question", "fixed_price_backlog", "team_utilisation", "revision_bridge"],
)
def test_cube_is_scanned_once_with_predicate_pushdown(plan, name):
    [scan] = find_cube_scans(plan(name))
    pushed_filters = scan.partition("PushedFilters")[2]
    assert re.search(r"(In|EqualTo)\(indicateurs_analyse", pushed_filters)
    if name in ("governed_question", "fixed_price_backlog"):
        assert "EqualTo(version_fpm,FPM_2025_06)" in pushed_filters


def test_member_counts_prune_each_scan_to_one_column(plan):
    read_schemas = [
        scan.partition("ReadSchema")[2]
        for scan in find_cube_scans(plan("attribute_conflicts"))
    ]
    assert [schema.count(":string") for schema in read_schemas] == [1] * 6
