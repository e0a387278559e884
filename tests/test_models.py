"""Check that models outperform their baselines on held-out data without data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from cubeloom import Cube, measures
from cubeloom.plans.models.outlook import forecast_correction_model, loss_risk_model
from cubeloom.plans.models.pricing import day_rate_model
from cubeloom.plans.models.recommendations import staffing_recommendations
from cubeloom.plans.models.segments import SHARE_COLUMNS, workload_segments
from cubeloom.session import map_in_parallel
from tests.support import run_reference_query, make_cell, member, collect_sorted_rows

LATER_OR_SIMULATED = "version_fpm > 'FPM_2025_06'"

# Reference query for each model: all expected rows and columns except the last, the prediction.
KNOWN_COLUMNS = {
    forecast_correction_model: """
        SELECT periode, imputation, organisation, ressource,
            max(v) FILTER (version_fpm = 'FPM_2025_06') AS forecast_eur,
            coalesce(max(v) FILTER (version_fpm = 'FPM_2025_09'), 0) AS actual_eur
        FROM base WHERE measure = 'Production (€ HT)' AND periode BETWEEN '2025-07' AND '2025-09'
        GROUP BY ALL HAVING forecast_eur IS NOT NULL
    """,
    loss_risk_model: """
        SELECT imputation, round(sum(v) FILTER (version_fpm = 'FPM_2025_06'), 2) AS planned_margin,
            round(sum(if(version_fpm = 'FPM_2025_09', v, 0)), 2) < 0 AS made_loss
        FROM base WHERE measure = 'Marge HT Forfait' AND periode BETWEEN '2025-07' AND '2025-09'
        GROUP BY ALL HAVING planned_margin IS NOT NULL
    """,
    day_rate_model: """
        SELECT ressource, imputation,
            median(v) FILTER (measure = 'TJM Mensuel' AND v > 0) AS known_rate,
            ressource[-1] IN ('0', '5') AS held_out
        FROM base WHERE version_fpm = 'FPM_2025_06' AND ressource IN (FROM persons)
        GROUP BY ALL HAVING bool_or(measure = 'Jours produits (J/H)')
    """,
    workload_segments: """
        SELECT ressource,
            sum(if(kind = 'Régie', v, 0)) / sum(v) AS regie_share,
            sum(if(kind = 'Forfait', v, 0)) / sum(v) AS forfait_share,
            sum(if(kind IN ('Régie', 'Forfait', 'leave'), 0, v)) / sum(v) AS other_share,
            sum(if(kind = 'leave', v, 0)) / sum(v) AS absence_share
        FROM (
            SELECT *, if(measure = 'Jours absences', 'leave', forfait_regie) AS kind
            FROM base JOIN imputations USING (imputation)
        )
        WHERE version_fpm = 'FPM_2025_09' AND periode BETWEEN '2025-01' AND '2025-09' AND v > 0
            AND measure IN ('Jours_imputés', 'Jours absences') AND ressource IN (FROM persons)
        GROUP BY ALL
    """,
}


@pytest.fixture(scope="module")
def folder(test_data) -> str:
    return str(test_data / "sf0.1")


def sort_rows(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(list(df.columns), ignore_index=True)


def assert_complete(model, result_df: pd.DataFrame, input_dir: str) -> None:
    expected_df = sort_rows(run_reference_query(input_dir, KNOWN_COLUMNS[model]))
    assert len(expected_df) > 0
    pd.testing.assert_frame_equal(sort_rows(result_df).iloc[:, :-1], expected_df)
    assert np.isfinite(result_df.iloc[:, -1]).all()


def run_with_leakage_check(
    spark, model, input_dir: str, holdout_filter: str
) -> pd.DataFrame:
    """Return the model output, asserting that perturbing held-out rows changes no prediction."""
    cube = Cube.open(spark, input_dir)
    perturbed_df = cube.rows.withColumn(
        "value_raw", expr(f"if({holdout_filter}, '77777', value_raw)")
    )
    result_df, perturbed_result_df = map_in_parallel(
        spark,
        lambda source: sort_rows(model(spark, source).toPandas()),
        [cube, cube.with_tables(cube_analyse=perturbed_df)],
    )
    assert_complete(model, result_df, input_dir)
    pd.testing.assert_series_equal(
        result_df.iloc[:, -1], perturbed_result_df.iloc[:, -1], rtol=1e-9
    )
    return result_df


@pytest.mark.parametrize("model", KNOWN_COLUMNS)
def test_models_predict_every_row_on_dirty_data(spark, unruly, model):
    assert_complete(model, model(spark, unruly).toPandas(), unruly)


def test_forecast_correction_reduces_error(spark, folder):
    result_df = run_with_leakage_check(
        spark, forecast_correction_model, folder, LATER_OR_SIMULATED
    )
    baseline_errors, model_errors = (
        result_df[name] - result_df.actual_eur
        for name in ("forecast_eur", "predicted_eur")
    )
    assert np.linalg.norm(model_errors) <= 0.8 * np.linalg.norm(baseline_errors)


def test_loss_risk_model_meets_auc_threshold(spark, folder):
    result_df = run_with_leakage_check(
        spark, loss_risk_model, folder, LATER_OR_SIMULATED
    )
    assert result_df.risk.between(0, 1).all()
    positive_scores, negative_scores = (
        result_df.risk[result_df.made_loss == label].to_numpy()
        for label in (True, False)
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.85


def test_day_rate_model_beats_median_baseline_on_holdout(spark, folder):
    holdout_filter = "ressource RLIKE '[05]$' OR ressource = 'Total Ressources' OR length(periode) <> 7"
    result_df = run_with_leakage_check(spark, day_rate_model, folder, holdout_filter)
    assert (result_df.predicted_rate > 0).all()
    holdout_df = result_df[result_df.held_out]
    train_median = result_df.known_rate[~result_df.held_out].median()
    mae = (holdout_df.known_rate - holdout_df.predicted_rate).abs().mean()
    assert mae <= 0.5 * (holdout_df.known_rate - train_median).abs().mean()


def test_segments_explain_most_of_the_variance(spark, folder):
    result_df = workload_segments(spark, folder).toPandas()
    assert_complete(workload_segments, result_df, folder)
    assert set(result_df.segment) == {0, 1, 2, 3}
    features_df = result_df[SHARE_COLUMNS]
    inertia = (
        np.square(
            features_df - features_df.groupby(result_df.segment).transform("mean")
        )
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.2 * np.square(features_df - features_df.mean()).to_numpy().sum()


def test_recommendations_match_brute_force_ranking(spark, folder):
    all_pairs_sql = """
        WITH lines AS (
            FROM base JOIN imputations USING (imputation) JOIN resources USING (ressource)
            WHERE version_fpm = 'FPM_2025_09' AND poste <> '' AND v > 0
        ),
        work AS (FROM lines WHERE measure = 'Jours produits (J/H)'),
        openings AS (
            SELECT ressource AS position, imputation, client_id, bu, poste, min(periode) AS periode
            FROM work WHERE ressource IN (FROM open_positions) AND work.periode > '2025-09'
            GROUP BY ALL
        ),
        available AS (
            SELECT ressource, poste, periode,
                round(sum(if(measure = 'Jours produits (J/H)', v, 0)), 2) AS planned_days
            FROM lines WHERE ressource IN (FROM persons)
            GROUP BY ALL HAVING bool_or(measure = 'Effectif mensuel') AND planned_days <= 5
        )
        SELECT DISTINCT position, o.imputation, a.ressource, planned_days, unnest([
            if(w.imputation = o.imputation, 'project', 'title'),
            if(w.client_id = nullif(o.client_id, ''), 'client', 'title'),
            if(w.bu = nullif(o.bu, ''), 'unit', 'title'),
            'title'
        ]) AS evidence
        FROM openings o JOIN available a USING (poste, periode)
        LEFT JOIN work w ON w.ressource = a.ressource AND w.periode <= '2025-09'
    """
    opening_keys = ["position", "imputation"]
    result_df = (
        staffing_recommendations(spark, folder)
        .toPandas()
        .sort_values([*opening_keys, "ranking"])
    )
    scores = result_df.groupby("evidence").score.first()
    assert scores.idxmin() == "title"

    pairs_df = run_reference_query(folder, all_pairs_sql)
    pairs_df["penalty"] = -pairs_df.evidence.map(scores)
    ranked_df = pairs_df.sort_values(
        [*opening_keys, "penalty", "planned_days", "ressource"]
    )
    expected_df = (
        ranked_df.drop_duplicates([*opening_keys, "ressource"])
        .groupby(opening_keys)
        .head(3)
    )
    columns = [*opening_keys, "ressource", "evidence"]
    assert (
        result_df[columns].to_numpy().tolist()
        == expected_df[columns].to_numpy().tolist()
    )


def test_available_candidate_with_client_experience_ranks_first(spark, extracts):
    titles = dict.fromkeys(
        ["knows client", "busy", "stranger", "departed", "chosen"], "Analyst"
    )
    titles |= {"other title": "Architect", "no title": None}
    assignments = [
        ("knows client", "old", "2025-01", 5),
        ("busy", "old", "2025-01", 5),
        ("busy", "old", "2025-07", 20),
        ("stranger", "old", "2025-01", "n/a"),
        ("chosen", "old", "2025-01", 5),
        ("chosen", "recent", "2025-05", 5),
        ("other title", "old", "2025-01", 5),
        ("vacancy", "new", "2025-07", 10),
    ]
    on_payroll = set(titles) - {"departed", "chosen"}
    input_dir = extracts(
        cube_analyse=[
            *(
                make_cell(
                    days,
                    measures.PRODUCED_DAYS,
                    ressource=resource,
                    imputation=project,
                    periode=month,
                )
                for resource, project, month, days in assignments * 2
            ),
            *(
                make_cell(1, measures.HEADCOUNT, ressource=resource, periode="2025-07")
                for resource in on_payroll
            ),
            make_cell(1, measures.HEADCOUNT, ressource="departed"),
        ],
        dim_imputation=[
            member("P1"),
            *(member(p, client_id="K") for p in ("old", "recent", "new")),
        ],
        dim_ressource=[
            member("vacancy", "RessourcesFutures", poste="Analyst"),
            *(member(name, poste=title) for name, title in titles.items()),
        ],
    )
    recommendations_df = staffing_recommendations(
        spark, input_dir, version="FPM_2025_06"
    )
    assert collect_sorted_rows(
        recommendations_df, "ranking", "ressource", "evidence"
    ) == [
        (1, "knows client", "client"),
        (2, "stranger", "title"),
    ]


def test_models_fall_back_without_training_data(spark, extracts):
    measure_names = (
        measures.PRODUCTION,
        measures.PRODUCED_DAYS,
        measures.FIXED_PRICE_MARGIN,
    )
    rows = [make_cell(8, measure, periode="2025-07") for measure in measure_names]
    rows.append(make_cell(3, measures.BOOKED_DAYS, version_fpm="FPM_2025_09"))
    input_dir = extracts(cube_analyse=rows)
    assert collect_sorted_rows(
        forecast_correction_model(spark, input_dir), "predicted_eur"
    ) == [(8,)]
    assert collect_sorted_rows(loss_risk_model(spark, input_dir), "risk") == [(0.5,)]
    assert collect_sorted_rows(day_rate_model(spark, input_dir), "predicted_rate") == [
        (1,)
    ]
    assert collect_sorted_rows(workload_segments(spark, input_dir), "segment") == [(0,)]


def test_day_rate_model_fits_large_rate_differences_within_job_title(spark, extracts):
    rate_by_unit = {"cheap": 150, "dear": 1200}
    unit_by_person = {f"{unit}{i}": unit for unit in rate_by_unit for i in range(12)}
    input_dir = extracts(
        cube_analyse=[
            make_cell(rate_by_unit[unit], measure, ressource=person, organisation=unit)
            for person, unit in unit_by_person.items()
            for measure in (measures.PRODUCED_DAYS, measures.MONTHLY_RATE)
        ],
        dim_ressource=[member(person, poste="Analyst") for person in unit_by_person],
        dim_organisation=[member(unit) for unit in rate_by_unit],
    )
    result_df = day_rate_model(spark, input_dir).toPandas()
    assert len(result_df) == len(unit_by_person)
    assert np.allclose(result_df.predicted_rate, result_df.known_rate, rtol=0.05)
