"""Check business rules and version comparisons against hand-calculated values."""

import pytest

from cubeloom import measures as m
from cubeloom.plans.reports.staffing import bench_streaks
from cubeloom.plans.versions.comparison import restated_months, revision_bridge
from tests.support import make_cell, collect_sorted_rows, version

FIXED_PRICE_ATTRIBUTES = {"forfait_regie": "Forfait"}
APRIL = "FPM_2025_04"
MAY = "FPM_2025_05"
JUNE = "FPM_2025_06"
VERSION_CHAIN = [version("2025-04"), version("2025-05", APRIL), version("2025-06", MAY)]


def test_revision_bridge_decomposes_change_into_five_effects(spark, extracts):
    values_by_version = {
        MAY: {"2025-01": (1000, 2), "2025-02": (70, 1), "2025-04": (5, 0)},
        JUNE: {"2025-01": (1800, 3), "2025-03": (40, 1), "2025-04": (8, 1)},
    }
    rows = [
        make_cell(value, measure, version_fpm=name, periode=month)
        for name, values_by_month in values_by_version.items()
        for month, values in values_by_month.items()
        for measure, value in zip(
            (m.REGIE_PRODUCTION, m.REGIE_DAYS), values, strict=True
        )
    ]
    bridge_df = revision_bridge(
        spark, extracts(cube_analyse=rows, dim_version_fpm=VERSION_CHAIN)
    )
    assert collect_sorted_rows(bridge_df) == [
        (JUNE, "U1", 1075, 40, -70, 500, 300, 3, 1848)
    ]


def test_restated_months_skips_versions_without_base_cells(spark, extracts):
    rows = [
        make_cell(1, version_fpm=APRIL, ressource="unlisted"),
        make_cell(2, version_fpm=MAY),
        make_cell(3, version_fpm=JUNE, periode="2025-12"),
    ]
    restated_df = restated_months(
        spark, extracts(cube_analyse=rows, dim_version_fpm=VERSION_CHAIN)
    )
    assert collect_sorted_rows(restated_df) == [
        (JUNE, "2025-03", m.PRODUCTION, 0, 1, 0, -2)
    ]


def test_bench_streak_crosses_year_boundary(spark, extracts):
    months = ("2024-11", "2024-12", "2025-01", "2025-02", "2025-03")
    rows = [make_cell(1, m.HEADCOUNT, periode=month) for month in months]
    rows += [
        make_cell(4, m.PRODUCED_DAYS, periode="2025-02"),
        make_cell(0, m.PRODUCED_DAYS),
    ]
    streaks = collect_sorted_rows(
        bench_streaks(spark, extracts(cube_analyse=rows)), "first_month", "n_months"
    )
    assert streaks == [("2024-11", 3), ("2025-03", 1)]
