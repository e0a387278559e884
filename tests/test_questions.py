"""Tests for version selection and request validation in ``governed_question``."""

import pytest

from cubeloom import measures
from cubeloom.plans.questions.governed import governed_question
from tests.support import make_cell, member, collect_sorted_rows, version


@pytest.fixture
def folder(extracts) -> str:
    simulation = version("2025-06", child="Simulated", type_version="Simulation")
    amount_by_version = {"FPM_2025_05": 5, "FPM_2025_06": 6, "Simulated": 7}
    return extracts(
        cube_analyse=[
            make_cell(amount, version_fpm=name, ressource=resource)
            for name, amount in amount_by_version.items()
            for resource in ("R1", "Surproduction", "Team")
        ],
        dim_version_fpm=[version("2025-05"), version("2025-06"), simulation],
        dim_ressource=[
            member("R1", "Team", nom_complet="Someone"),
            member("Surproduction", "Team"),
        ],
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"as_of": "2025-05-31"}, [("R1", "FPM_2025_05", "Someone", 5, 1)]),
        ({"as_of": "2030-01-01"}, [("R1", "FPM_2025_06", "Someone", 6, 1)]),
        ({"version": "Simulated"}, [("R1", "Simulated", "Someone", 7, 1)]),
        ({"as_of": "2025-04-30"}, []),
    ],
)
def test_selects_and_reports_single_version(spark, folder, options, expected):
    assert (
        collect_sorted_rows(
            governed_question(spark, folder, axis="ressource", **options)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"measure": [measures.PRODUCTION, measures.BUDGET]}, "one measure"),
        ({"measure": measures.MONTHLY_RATE}, "is a rate"),
        ({"measure": measures.DAY_RATE}, "is a rate"),
        ({"measure": measures.THEORETICAL_RATE}, "is a rate"),
        ({"measure": measures.HEADCOUNT}, "single month"),
        ({"measure": measures.PRODUCTION_TO_DATE}, "single month"),
        ({"version": ("FPM_2025_05", "FPM_2025_06")}, "one version"),
        ({"axis": "version_fpm"}, "axis"),
        ({"first_month": "2025"}, "range"),
        ({"first_month": "2026-01"}, "range"),
    ],
)
def test_rejects_invalid_requests(spark, folder, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        governed_question(spark, folder, **options)
