"""Finance reports on margins, budgets, clients and backlog."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr

from cubeloom import measures
from cubeloom.cube import Cube, Source
from cubeloom.functions.derived import IS_FIXED_PRICE, gross_margin
from cubeloom.functions.periods import month_number
from cubeloom.functions.text import to_sql_literals
from cubeloom.functions.values import round_half_up, total
from cubeloom.operators.frames import year_window, year_to_date_window
from cubeloom.operators.joins import lookup_join
from cubeloom.operators.ranking import rank_descending, with_rank_and_cumulative_sum
from cubeloom.sources.scratch import materialize

_MARGIN_MEASURES = {
    "marge_ht_regie": measures.REGIE_MARGIN,
    "marge_ht_forfait": measures.FIXED_PRICE_MARGIN,
}


def project_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Sum yearly production and margin per project, including lots, and rank by margin per unit."""
    cube = Cube.open(spark, source)
    stored_measures = {"production_eur": measures.PRODUCTION, **_MARGIN_MEASURES}
    margins = (
        cube.base_lines(stored_measures, imputation=_map_leaves_to_projects(cube))
        .withColumn("marge_ht", gross_margin())
        .groupBy("version_fpm", "annee", "project", "bu")
        .agg(*(total(name, 2).alias(name) for name in (*stored_measures, "marge_ht")))
        .selectExpr("*", "try_divide(marge_ht, production_eur) AS margin_rate")
    )
    return rank_descending(margins, "marge_ht", ["version_fpm", "annee", "bu"])


def _map_leaves_to_projects(cube: Cube) -> DataFrame:
    """Map each lot to its parent project with the lowest code, and other leaves to themselves."""
    projects = (
        cube.members("imputation", "is_projet", "bu")
        .filter("is_projet = '1'")
        .selectExpr("imputation AS parent", "bu")
    )
    edges = cube.dimension("imputation").selectExpr("parent", "child AS imputation")
    parent_projects = (
        lookup_join(edges, projects, ["parent"], "inner")
        .groupBy("imputation")
        .agg(expr("min(struct(parent, bu)) AS owner"))
    )
    leaves = cube.leaves("imputation", "is_projet", "bu").filter("is_projet = '1'")
    return materialize(
        lookup_join(leaves, parent_projects, ["imputation"]).selectExpr(
            "imputation",
            "coalesce(owner.parent, imputation) AS project",
            "nvl2(owner, owner.bu, bu) AS bu",
        )
    )


def budget_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly production with budget for every imputation budgeted in that year."""
    keys = ("version_fpm", "imputation")
    monthly_totals = (
        Cube.open(spark, source)
        .base_lines({"budget": measures.BUDGET, "production": measures.PRODUCTION})
        .groupBy(*keys, "annee", "periode")
        .agg(
            total("budget").alias("budget_eur"),
            total("production").alias("production_eur"),
            expr("count(budget) AS n_budgets"),
        )
        .selectExpr("*", "production_eur - budget_eur AS gap")
    )
    window_columns = {
        "n_budgets": F.sum("n_budgets").over(year_window(*keys)),
        "gap_ytd": F.sum("gap").over(year_to_date_window(*keys)),
    }
    return (
        monthly_totals.withColumns(window_columns)
        .filter("n_budgets > 0")
        .select(
            *keys,
            "periode",
            "budget_eur",
            "production_eur",
            round_half_up("gap", 2).alias("variance_eur"),
            round_half_up("gap_ytd", 2).alias("variance_ytd"),
            expr("try_divide(production_eur, budget_eur) AS attainment"),
        )
    )


def subcontracting_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Sum subcontracted days, cost, open commitments and resale value per unit, client and year."""
    cube = Cube.open(spark, source)
    metrics = {
        "bought_days": measures.BOUGHT_DAYS,
        "cost_eur": measures.BOUGHT_COST,
        "committed_eur": measures.BOUGHT_COMMITTED,
        "production_eur": measures.PRODUCTION,
    }
    keys = ("version_fpm", "annee", "organisation", "client_id")
    lines = cube.base_lines(
        metrics,
        imputation=cube.leaves("imputation", "client_id"),
        ressource=cube.leaves("ressource", "sous_traitant").filter(
            "sous_traitant = '1'"
        ),
    )
    return (
        lines.groupBy(*keys)
        .agg(
            *(total(name).alias(name) for name in metrics),
            expr("count(DISTINCT ressource) AS n_subcontractors"),
        )
        .selectExpr(
            *keys,
            *metrics,
            "try_divide(cost_eur, bought_days) AS buying_rate",
            "try_divide(production_eur, cost_eur) AS resale_ratio",
            "n_subcontractors",
        )
    )


def client_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank clients by yearly production, with their share and cumulative share (including ties)."""
    year_keys = ["version_fpm", "annee"]
    client_totals = (
        _get_client_production(Cube.open(spark, source))
        .groupBy(*year_keys, "client_id")
        .agg(total("value_num", 2).alias("production_eur"))
        .filter("production_eur > 0")
    )
    return with_rank_and_cumulative_sum(
        client_totals, "production_eur", year_keys
    ).selectExpr(
        *client_totals.columns,
        "ranking",
        "production_eur / group_sum AS share",
        "sum_at_or_above / group_sum AS cumulative_share",
    )


def production_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares trend to each client's closed months and forecast the next month.

    Requires at least three closed months. Months are numbered 1 to n, so the fit has a closed form
    based on two sums, and months without production count as 0 without gap filling.
    """
    cube = Cube.open(spark, source)
    versions = (
        cube.closing_versions()
        .withColumn("n_months", month_number("currentmonth"))
        .filter("type_version = 'Production' AND n_months >= 3")
        .selectExpr("version_fpm", "left(currentmonth, 4) AS annee", "n_months")
    )
    mean_month = "(n_months + 1) / 2"
    sum_squared_deviations = "n_months * (n_months * n_months - 1) / 12"
    keys = ("version_fpm", "client_id", "n_months")
    return (
        lookup_join(
            _get_client_production(cube), versions, ["version_fpm", "annee"], "inner"
        )
        .withColumn("month", month_number("periode"))
        .filter("month <= n_months")
        .groupBy(*keys)
        .agg(
            expr(
                f"sum((month - {mean_month}) * value_num) / ({sum_squared_deviations}) AS rise"
            ),
            expr("sum(value_num) / n_months AS level"),
        )
        .select(
            *keys,
            round_half_up("rise", 4).alias("slope"),
            round_half_up(f"level - rise * {mean_month}", 4).alias("intercept"),
            round_half_up(f"level + rise * {mean_month}", 4).alias("next_month_eur"),
        )
    )


def _get_client_production(cube: Cube) -> DataFrame:
    client_leaves = cube.leaves("imputation", "client_id").filter("client_id <> ''")
    return cube.base_cells(measures.PRODUCTION, imputation=client_leaves)


def management_report(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate production, days and margin by unit, billing type and quarter, with all subtotals.

    ``level_no`` is the grouping ID, a bitmask of which of the three columns are rolled up. It
    distinguishes a subtotal from a null billing type.
    """
    cube = Cube.open(spark, source)
    stored_measures = {
        "production_eur": measures.PRODUCTION,
        "produced_days": measures.PRODUCED_DAYS,
    }
    metrics = (*stored_measures, "marge_ht")
    year_keys = ("version_fpm", "annee")
    breakdown_keys = ("organisation", "forfait_regie", "quarter_no")
    quarter_no = ceil(month_number("periode") / 3).cast("int")
    details = (
        cube.base_lines(
            stored_measures | _MARGIN_MEASURES,
            imputation=cube.leaves("imputation", "forfait_regie"),
        )
        .withColumns({"marge_ht": gross_margin(), "quarter_no": quarter_no})
        .groupBy(*year_keys, *breakdown_keys)
        .agg(*(expr(f"sum({name}) AS {name}") for name in metrics))
    )
    grouping_sets = [
        (*year_keys, *subset)
        for size in range(4)
        for subset in combinations(breakdown_keys, size)
    ]
    return (
        details.groupingSets(grouping_sets, *year_keys, *breakdown_keys)
        .agg(
            expr("int(grouping_id()) AS level_no"),
            *(total(name, 2).alias(name) for name in metrics),
        )
        .selectExpr(*year_keys, "level_no", *breakdown_keys, *metrics)
    )


def fixed_price_backlog(
    spark: SparkSession, source: Source, version: str = "FPM_2025_06"
) -> DataFrame:
    """Return the backlog of every active fixed-price project, including its direct children."""
    cube = Cube.open(spark, source)
    metrics = {
        "remaining_eur": measures.FIXED_PRICE_REMAINING,
        "remaining_days": measures.FIXED_PRICE_REMAINING_DAYS,
    }
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in metrics]
    leaf_totals = (
        cube.base_lines(metrics)
        .filter(f"version_fpm = {to_sql_literals(version)}")
        .groupBy(expr("imputation AS child"))
        .agg(*sum_exprs, expr("max(periode) AS last_month"))
    )
    dimension = cube.dimension("imputation")
    rollup_mapping = dimension.selectExpr(
        "child", "explode(array(child, parent)) AS imputation"
    ).distinct()
    backlog = (
        lookup_join(leaf_totals, rollup_mapping, ["child"], "inner")
        .groupBy("imputation")
        .agg(*sum_exprs, expr("max(last_month) AS last_month"))
    )
    flagged_dimension = dimension.selectExpr(
        "*", f"{IS_FIXED_PRICE} AND is_actif = '1' AS is_running"
    )
    projects = (
        cube.with_tables(dim_imputation=flagged_dimension)
        .members("imputation", "name", "client_name", "is_running")
        .filter("is_running")
        .drop("is_running")
    )
    return lookup_join(projects, backlog, ["imputation"]).fillna(0.0, list(metrics))
