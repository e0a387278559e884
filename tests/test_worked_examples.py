"""Check consolidations, finance reports and derived totals against hand-calculated values."""

import pytest
from cubeloom import measures as m
from cubeloom.plans.quality.reconciliation import totals_reconciliation
from cubeloom.plans.reports import finance
from cubeloom.plans.warehouse.adhoc import adhoc_sql
from tests.support import make_cell, member, collect_sorted_rows


@pytest.fixture
def calendar_with_days(extracts) -> str:
    """Write extracts where March has a day-level child but also three booked days of its own."""
    days_by_period = {"2025-03": 3, "2025-04": 4, "2025": 7}
    return extracts(
        cube_analyse=[
            make_cell(value, m.BOOKED_DAYS, periode=period)
            for period, value in days_by_period.items()
        ],
        dim_periode=[
            member("2025-03", "2025"),
            member("2025-04", "2025"),
            member("2025-03-14", "2025-03"),
        ],
    )


def test_month_with_children_reconciles(spark, calendar_with_days):
    reconciliation_df = totals_reconciliation(spark, calendar_with_days)
    expected = [("2025", 7, True), ("2025-03", 3, True)]
    assert (
        collect_sorted_rows(reconciliation_df, "periode", "recomputed_value", "agrees")
        == expected
    )


def test_reconciliation_detects_stale_total(spark, extracts):
    amounts = {"U1": 10, "U2": 6, "Group": 16}
    source_dir = extracts(
        cube_analyse=[
            make_cell(amount, organisation=unit) for unit, amount in amounts.items()
        ],
        dim_organisation=[member("U1", "Group"), member("U2", "Group", "0.5")],
    )
    columns = ("stored_value", "recomputed_value", "difference", "agrees")
    assert collect_sorted_rows(totals_reconciliation(spark, source_dir), *columns) == [
        (16, 13, 3, False)
    ]


def test_finance_reports(spark, extracts):
    lot_measures = {
        m.PRODUCTION: 300,
        m.FIXED_PRICE_MARGIN: -30,
        m.BOUGHT_DAYS: 2,
        m.BOUGHT_COST: 200,
    }
    project_attributes = {"is_projet": "1", "bu": "U1"}
    source_dir = extracts(
        cube_analyse=[
            make_cell(500),
            make_cell(200, periode="2025-04"),
            make_cell(400, m.BUDGET),
            make_cell(70, m.REGIE_MARGIN),
            *(
                make_cell(value, measure, imputation="lot", ressource="ext")
                for measure, value in lot_measures.items()
            ),
        ],
        dim_imputation=[
            member("P1", client_id="big", **project_attributes),
            member("P2", client_id="small", **project_attributes),
            member("lot", "P2", client_id="small", **project_attributes),
        ],
        dim_ressource=[member("R1"), member("ext", sous_traitant="1")],
    )
    margins = collect_sorted_rows(
        finance.project_margin(spark, source_dir), "project", "margin_rate", "ranking"
    )
    assert margins == [("P1", 0.1, 1), ("P2", -0.1, 2)]
    variances = collect_sorted_rows(
        finance.budget_variance(spark, source_dir),
        "periode",
        "variance_ytd",
        "attainment",
    )
    assert variances == [("2025-03", 100, 1.25), ("2025-04", 300, None)]
    shares = collect_sorted_rows(
        finance.client_concentration(spark, source_dir), "client_id", "cumulative_share"
    )
    assert shares == [("big", 0.7), ("small", 1)]
    spend_df = finance.subcontracting_spend(spark, source_dir)
    assert collect_sorted_rows(
        spend_df, "client_id", "buying_rate", "resale_ratio"
    ) == [("small", 100, 1.5)]


@pytest.fixture
def mixed_billing(extracts) -> str:
    """Write extracts for a time-and-materials project and a fixed-price project with two lots."""
    lot_measures = {
        m.BOOKED_DAYS: 4,
        m.MONTHLY_RATE: 100,
        m.PRODUCED_DAYS: 5,
        m.PRODUCTION: 700,
        m.FIXED_PRICE_PROGRESS: 99,
        m.FIXED_PRICE_PROGRESS_DAYS: 3,
    }
    measures_by_imputation = {
        "P1": {m.REGIE_PRODUCTION: 1000, m.REGIE_DAYS: 2},
        "F": {m.FIXED_PRICE_PROGRESS: 600},
        "L1": lot_measures,
    }
    fixed_price_edges = [("F", "1"), ("L1", "F"), ("L2", "F")]
    return extracts(
        cube_analyse=[
            make_cell(value, measure, periode="2025-06", imputation=imputation)
            for imputation, measure_values in measures_by_imputation.items()
            for measure, value in measure_values.items()
        ],
        dim_imputation=[
            member("P1", "1", "0.5", forfait_regie="Régie"),
            *(member(*edge, forfait_regie="Forfait") for edge in fixed_price_edges),
        ],
    )
