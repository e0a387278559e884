"""Check the wide table's business rules against hand-calculated values."""

from cubeloom import measures
from cubeloom.plans.warehouse.wide_table import analyse_calc_build
from tests.support import make_cell, member, collect_sorted_rows


def test_billing_type_determines_days_production_and_daily_rate(spark, extracts):
    measure_values = {
        measures.REGIE_PRODUCTION: 900,
        measures.REGIE_DAYS: 2,
        measures.BOOKED_DAYS: 3,
        measures.ANNUAL_RATE: 500,
    }
    billing_types = {"billed": "Régie", "blank": "", "fixed": "Forfait"}
    source_dir = extracts(
        cube_analyse=[
            make_cell(value, measure, imputation=imputation, ressource=resource)
            for imputation in (*billing_types, "unlisted")
            for resource in ("R1", "Surproduction")
            for measure, value in measure_values.items()
        ],
        dim_imputation=[
            member(name, forfait_regie=billing_type)
            for name, billing_type in billing_types.items()
        ],
    )
    derived_columns = (
        "jours_produits_redresses",
        "production_theorique",
        "tjm_theorique",
    )
    assert collect_sorted_rows(
        analyse_calc_build(spark, source_dir),
        "imputation",
        "ressource",
        *derived_columns
    ) == [
        ("billed", "R1", 2, 900, 450),
        ("billed", "Surproduction", 2, 900, 450),
        ("blank", "R1", 2, 900, 450),
        ("blank", "Surproduction", 2, 900, 450),
        ("fixed", "R1", 3, 1500, 500),
        ("fixed", "Surproduction", 3, None, None),
        ("unlisted", "R1", 2, 1000, 500),
        ("unlisted", "Surproduction", 2, None, None),
    ]


def test_ytd_totals_skip_missing_months_and_reset_each_year(spark, extracts):
    days_by_period = {
        "2024-12": 7,
        "2025-02": 10,
        "2025-04": 5,
        "2025": 99,
        "2025-04_YTD": 99,
        "~": 99,
    }
    rows = [
        make_cell(value, measures.REGIE_DAYS, periode=period)
        for period, value in days_by_period.items()
    ]
    rows += [
        make_cell(1, "Unknown", periode="2025-01"),
        make_cell(4, measures.REGIE_DAYS, periode="2025-04"),
    ]
    wide_df = analyse_calc_build(spark, extracts(cube_analyse=rows))
    columns = (
        "periode",
        "jours_produits_regie_ytd",
        "marge_ht_ytd",
        "taux_utilisation_ytd",
    )
    assert collect_sorted_rows(wide_df, *columns) == [
        ("2024-12", 7, 0, None),
        ("2025-01", None, 0, None),
        ("2025-02", 10, 0, 10 / 40),
        ("2025-04", 15, 0, 15 / 60),
    ]


def test_dimension_join_fans_out_only_on_conflicting_attributes(spark, extracts):
    source_dir = extracts(
        cube_analyse=[
            make_cell(1, imputation="agreed"),
            make_cell(1, imputation="disputed"),
        ],
        dim_imputation=[
            *(member("agreed", parent, bu="U1") for parent in "AB"),
            *(member("disputed", parent, bu=parent) for parent in "AB"),
        ],
    )
    actual = collect_sorted_rows(
        analyse_calc_build(spark, source_dir), "imputation", "bu"
    )
    assert actual == [("agreed", "U1"), ("disputed", "A"), ("disputed", "B")]


def test_strict_mode_returns_one_row_per_valid_month(spark, extracts):
    amounts = {"2025-01": 100, "2025-02": 100, "2025-Q1": 200, "2025-13": 1}
    source_dir = extracts(
        cube_analyse=[
            make_cell(amount, measures.REGIE_PRODUCTION, periode=period)
            for period, amount in amounts.items()
        ],
        dim_imputation=[
            member("P1", "A", name="First"),
            member("P1", "B", name="Second"),
        ],
    )
    default_df, strict_df = (
        analyse_calc_build(spark, source_dir, strict) for strict in (False, True)
    )
    assert default_df.count() == 2 * len(amounts)
    assert strict_df.columns == default_df.columns
    assert collect_sorted_rows(
        strict_df, "periode", "imputation_name", "prod_val_regie_ytd"
    ) == [
        ("2025-01", "Second", 100),
        ("2025-02", "Second", 200),
    ]
