"""The wide monthly table ``analyse_calc``: stored measures as columns, plus derived ones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from cubeloom.axes import (
    LINE_KEYS,
    MEASURE_AXIS,
    SERIES_KEYS,
    STORAGE_ORDER,
    dimension_table_name,
)
from cubeloom.cube import Cube, Source
from cubeloom.functions import derived
from cubeloom.functions.periods import is_month
from cubeloom.measures import WIDE_MEASURES
from cubeloom.operators.cells import pivot_aggregates, to_facts
from cubeloom.operators.frames import fits_one_task, year_window, task_count
from cubeloom.operators.joins import fits_broadcast, lookup_join
from cubeloom.operators.measure_numbers import (
    MEASURE_NO,
    decode_measures,
    encode_measures,
)
from cubeloom.operators.placement import TASK_COLUMN, TaskPlacement, Sizes

# Dimension attributes to join, as a mapping of output column to dimension column.
_IMPUTATION_ATTRIBUTES = {
    "forfait_regie": "forfait_regie",
    "is_projet": "is_projet",
    "bu": "bu",
    "cdp": "cdp",
    "client_id": "client_id",
    "client_name": "client_name",
    "imputation_name": "name",
}
_VERSION_ATTRIBUTES = {
    "fpm_annee": "annee",
    "fpm_mois": "mois",
    "fpm_alias": "alias",
    "fpm_currentmonth": "currentmonth",
    "previousfpm": "previousfpm",
    "nextfpm": "nextfpm",
    "fpm_type": "type_version",
}

# Measures that also get a year-to-date total, named <measure>_ytd.
_CUMULATIVE_MEASURES = (
    "prod_val_regie",
    "jours_produits_regie",
    "jours_imputes",
    "jours_consommes",
    "jours_produits_redresses",
    "marge_ht",
    "marge_ht_regie",
)


def analyse_calc_build(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Build the 64-column wide table that most forecast analyses start from.

    Each row covers one period and series. It contains the 27 stored measures, imputation and
    version attributes, rates, adjusted days, margin, theoretical production, utilisation and
    year-to-date totals.

    By default, all seven-character period codes are kept, including quarters, and a member with
    conflicting dimension rows produces one row per variant. With ``strict``, there is one row
    per calendar month and series, using the maximum value of each attribute.
    """
    cube = Cube.open(spark, source)
    facts_df = to_facts(cube.rows)
    if strict:
        facts_df = facts_df.filter(is_month("periode"))
        cube = _deduplicate_members(cube)
    return build_wide_table(facts_df, cube)


def monthly_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the 27 stored measures to one row per period and series, without derived columns."""
    return pivot_measures(to_facts(Cube.open(spark, source).rows))


def build_wide_table(
    facts_df: DataFrame,
    cube: Cube,
    by_version: bool = False,
    sizes: Sizes | None = None,
) -> DataFrame:
    """Build the wide table from the long-format fact table and the dimensions of ``cube``.

    With ``by_version``, the output is clustered by version, ready to be written. Passing
    precomputed ``sizes`` avoids an extra scan of the fact table.
    """
    wide_df = _pivot_and_join_attributes(facts_df, cube, by_version, sizes).withColumns(
        {
            "marge_ht": derived.gross_margin(),
            "tjm": derived.selling_rate(),
            "tjm_achete": derived.buying_rate(),
            "jours_produits_redresses": derived.adjusted_days(),
        }
    )
    ratios = {
        "production_theorique": derived.theoretical_production(),
        "tjm_theorique": derived.theoretical_rate(),
        "taux_utilisation": expr(
            "try_divide(jours_produits_et_absences, jours_ouvres)"
        ),
        "taux_utilisation_ytd": expr(
            "try_divide(jours_produits_redresses_ytd, jours_ouvres_ytd)"
        ),
    }
    return (
        _with_running_totals(wide_df)
        .withColumns(ratios)
        .drop("jours_ouvres_ytd", TASK_COLUMN)
    )


def pivot_measures(facts_df: DataFrame) -> DataFrame:
    """Pivot the facts whose period code has seven characters.

    This matches months as well as quarters such as ``2025-Q1``. Quarters sort after months, so
    they do not affect monthly running totals. Totals and unlisted members are kept.
    """
    grouped = facts_df.filter("length(periode) = 7").groupBy(
        *LINE_KEYS, *_get_partition_key(facts_df)
    )
    return grouped.agg(*pivot_aggregates(WIDE_MEASURES))


def _get_partition_key(df: DataFrame) -> list[str]:
    """Return the extra grouping key that avoids a shuffle, if any. It never splits a series."""
    return [TASK_COLUMN] if TASK_COLUMN in df.columns else []


def _pivot_and_join_attributes(
    facts_df: DataFrame, cube: Cube, by_version: bool, sizes: Sizes | None
) -> DataFrame:
    """Pivot the facts and join each member's distinct attribute sets.

    A member with conflicting attributes fans out to one row per variant, instead of one variant
    being chosen silently. ``attribute_conflicts`` lists such members.

    Attributes account for most of the row size, so rows are partitioned by series before the
    joins. Large cubes are partitioned before the pivot, which would otherwise buffer and spill
    everything a task has scanned.
    """
    imputations_df = _get_distinct_attributes(
        cube, "imputation", _IMPUTATION_ATTRIBUTES
    )
    versions_df = _get_distinct_attributes(cube, "version_fpm", _VERSION_ATTRIBUTES)
    working_days_df = _get_distinct_attributes(
        cube, "periode", {"jours_ouvres": "jours_ouvres"}
    )
    if fits_one_task(facts_df) and fits_broadcast(imputations_df):
        wide_df = _repartition_by_series(pivot_measures(facts_df), by_version)
        wide_df = cube.attach(wide_df, "imputation", imputations_df)
    else:
        placement = TaskPlacement(_prepare_pivot_input(facts_df), sizes)
        partitioned_df = decode_measures(placement.rows(), WIDE_MEASURES.values())
        wide_df = placement.attach(
            pivot_measures(partitioned_df), "imputation", imputations_df
        )
    wide_df = lookup_join(wide_df, versions_df, ["version_fpm"])
    dated_df = wide_df.selectExpr(
        "*", "left(periode, 4) AS annee", "right(periode, 2) AS mois"
    )
    return lookup_join(
        dated_df, working_days_df.filter("jours_ouvres > 0"), ["periode"]
    )


def _prepare_pivot_input(facts_df: DataFrame) -> DataFrame:
    """Encode the measures and select only the columns needed for the pivot.

    Facts for other measures are kept with null values so that their output rows still exist.
    The keys that change least between stored rows come last, so they compress as a single run.
    """
    masked_columns = {
        MEASURE_AXIS: lit(None).cast("string"),
        "value_num": when(isnotnull(MEASURE_NO), col("value_num")),
    }
    encoded_df = encode_measures(facts_df, WIDE_MEASURES.values()).withColumns(
        masked_columns
    )
    return encoded_df.select(MEASURE_NO, *reversed(STORAGE_ORDER), "value_num")


def _repartition_by_series(df: DataFrame, by_version: bool) -> DataFrame:
    """Repartition a small cube by series, or by version if ``by_version`` is set."""
    if not by_version:
        return df.repartition(task_count(df), *SERIES_KEYS)
    return df.repartitionByRange(task_count(df), "version_fpm")


def _deduplicate_members(cube: Cube) -> Cube:
    attributes_by_axis = {
        "imputation": _IMPUTATION_ATTRIBUTES.values(),
        "version_fpm": _VERSION_ATTRIBUTES.values(),
        "periode": ["jours_ouvres"],
    }
    tables = {
        dimension_table_name(axis): cube.members(axis, *attributes).withColumnRenamed(
            axis, "child"
        )
        for axis, attributes in attributes_by_axis.items()
    }
    return cube.with_tables(**tables)


def _get_distinct_attributes(
    cube: Cube, axis: str, attributes: dict[str, str]
) -> DataFrame:
    select_exprs = (
        f"{attribute} AS {column}" for column, attribute in attributes.items()
    )
    return cube.dimension(axis).selectExpr(f"child AS {axis}", *select_exprs).distinct()


def _with_running_totals(df: DataFrame) -> DataFrame:
    """Add year-to-date totals for each series.

    Missing months contribute nothing, including working days. Attributes break ties between rows
    of the same period.
    """
    ytd_window = (
        year_window(*SERIES_KEYS, *_get_partition_key(df))
        .orderBy(
            "periode", *_IMPUTATION_ATTRIBUTES, *_VERSION_ATTRIBUTES, "jours_ouvres"
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {
            f"{name}_ytd": F.sum(name).over(ytd_window)
            for name in (*_CUMULATIVE_MEASURES, "jours_ouvres")
        }
    )
