"""Tests that sketch estimates stay within their error bounds."""

import bisect

import pandas as pd
import pytest

from cubeloom import Cube
from cubeloom.plans.estimates import sketches
from tests.support import run_reference_query, collect_sorted_rows


def join_on_shared_columns(
    estimates_df: pd.DataFrame, exact_df: pd.DataFrame
) -> pd.DataFrame:
    """Join on all shared columns and assert that the rows match one-to-one."""
    joined_df = estimates_df.merge(exact_df, validate="one_to_one")
    assert len(joined_df) == len(estimates_df) == len(exact_df)
    return joined_df


def assert_close(estimate: pd.Series, exact: pd.Series) -> None:
    assert ((estimate - exact).abs() <= (0.05 * exact).clip(lower=1)).all()


def test_cube_cardinality(spark, any_cube):
    exact_sql = """
        SELECT version_fpm, indicateurs_analyse, count(*) AS n_rows,
            count(DISTINCT imputation) AS imputations, count(DISTINCT ressource) AS ressources,
            count(DISTINCT (imputation, organisation, ressource)) AS series
        FROM facts WHERE COLUMNS(* EXCLUDE (value_raw, value_num)) IS NOT NULL GROUP BY ALL
    """
    estimates_df = sketches.approx_cube_cardinality(spark, any_cube)
    joined_df = join_on_shared_columns(
        estimates_df.toPandas(), run_reference_query(any_cube, exact_sql)
    )
    for name in ("imputations", "ressources", "series"):
        assert_close(joined_df[f"approx_{name}"], joined_df[name])


def test_high_cardinality_estimates_are_unaffected_by_duplicates_and_row_order(
    spark, extracts
):
    facts_df = spark.range(200_000).selectExpr(
        *(
            f"'x' AS {dimension}"
            for dimension in ("periode", "version_fpm", "organisation")
        ),
        "'x' AS indicateurs_analyse",
        "string(id % 50000) AS imputation",
        "string(id DIV 10) AS ressource",
    )
    cube = Cube.open(spark, extracts())
    baseline, with_duplicates = (
        collect_sorted_rows(
            sketches.approx_cube_cardinality(
                spark, cube.with_tables(cube_analyse=variant_df)
            ),
            "approx_imputations",
            "approx_ressources",
            "approx_series",
        )
        for variant_df in (
            facts_df.coalesce(1),
            facts_df.union(facts_df).repartition(5),
        )
    )
    assert baseline == with_duplicates
    assert baseline[0] == pytest.approx((50_000, 20_000, 200_000), rel=0.05)


def test_staff_reach(spark, any_cube):
    exact_sql = """
        SELECT version_fpm, annee, ancestor AS node, count(DISTINCT ressource) AS n_persons
        FROM base JOIN reach ON dimension = 'dim_imputation' AND descendant = imputation
        WHERE measure = 'Jours_imputés' AND v > 0 AND depth > 0 AND ressource IN (FROM persons)
        GROUP BY ALL
    """
    joined_df = join_on_shared_columns(
        sketches.approx_staff_reach(spark, any_cube).toPandas(),
        run_reference_query(any_cube, exact_sql),
    )
    assert_close(joined_df.approx_persons, joined_df.n_persons)


def test_rate_quantiles(spark, any_cube):
    exact_sql = """
        SELECT version_fpm, annee, poste, count(*) AS n_rates, list(v ORDER BY v) AS rates
        FROM base JOIN resources USING (ressource)
        WHERE measure = 'TJM Mensuel' AND v > 0 AND ressource IN (FROM persons)
        GROUP BY ALL
    """
    joined_df = join_on_shared_columns(
        sketches.approx_rate_quantiles(spark, any_cube).toPandas(),
        run_reference_query(any_cube, exact_sql),
    )
    for row in joined_df.itertuples():
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = bisect.bisect_left(row.rates, value) + 1
            max_rank = bisect.bisect(row.rates, value)
            tolerance = 0.01 * row.n_rates + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.n_rates <= max_rank + tolerance
            )
