"""Compute exact ranks, cumulative shares and medians without sorting a whole group in one task.

Equal values are aggregated first. The distinct values are then bucketed into narrow bands. Each
band is sorted independently, and only the band totals are accumulated across the group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cubeloom.operators.joins import lookup_join
from cubeloom.sources.scratch import materialize

# Each log-scale band is about 0.1% wide, so amounts up to a billion fall into about 20,000 bands.
_BANDS_PER_E_FOLD = 1024


def rank_descending(
    df: DataFrame, column: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``ranking``, the descending rank per group, with gaps after ties. Nulls tie for last."""
    return with_rank_and_cumulative_sum(df, column, group_keys).drop(
        "sum_at_or_above", "group_sum"
    )


def with_rank_and_cumulative_sum(
    df: DataFrame, column: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``ranking``, ``sum_at_or_above`` (sum of equal or greater values) and ``group_sum``."""
    df = materialize(df)
    value_totals = df.groupBy(*group_keys, column).agg(
        expr("count(*) AS n"), expr(f"sum({column}) AS amount")
    )
    ranks = _with_running_totals(
        value_totals, group_keys, f"-{column}", ["n", "amount"]
    ).selectExpr(
        *group_keys,
        column,
        "int(n_so_far - n + 1) AS ranking",
        "amount_so_far AS sum_at_or_above",
        "amount_in_group AS group_sum",
    )
    return lookup_join(df, ranks, [*group_keys, column], nulls_match=True)


def histogram(df: DataFrame, column: str, group_keys: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each group and distinct ``value``."""
    return df.groupBy(*group_keys, expr(f"{column} AS value")).agg(
        expr("count(*) AS n")
    )


def medians(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` per group from a :func:`histogram` with no null values."""
    middle_values = _with_running_totals(counts, group_keys, "value", ["n"]).filter(
        "2 * n_so_far >= n_in_group AND 2 * (n_so_far - n) <= n_in_group"
    )
    return middle_values.groupBy(*group_keys).agg(
        expr("(min(value) + max(value)) / 2 AS median")
    )


def median_absolute_deviations(
    df: DataFrame, column: str, group_keys: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` and median absolute deviation (``mad``) per group."""
    counts = materialize(histogram(df, column, group_keys))
    keys_with_median = [*group_keys, "centre"]
    group_medians = medians(counts, group_keys).withColumnRenamed("median", "centre")
    deviations = (
        lookup_join(counts, group_medians, group_keys, nulls_match=True)
        .groupBy(*keys_with_median, expr("abs(value - centre) AS value"))
        .agg(expr("sum(n) AS n"))
    )
    median_deviations = medians(materialize(deviations), keys_with_median)
    return median_deviations.selectExpr(
        *group_keys, "centre AS median", "median AS mad"
    )


def _with_running_totals(
    df: DataFrame, group_keys: Sequence[str], order_by: str, sum_columns: Sequence[str]
) -> DataFrame:
    """Add running totals (``<column>_so_far``) and group totals (``<column>_in_group``).

    ``order_by`` must be unique within each group.
    """
    band_expr = (
        f"signum({order_by}) * floor(log1p(abs({order_by})) * {_BANDS_PER_E_FOLD})"
    )
    banded = df.selectExpr("*", f"{band_expr} AS _band")
    band_keys = [*group_keys, "_band"]
    band_window = f"PARTITION BY {', '.join(band_keys)} ORDER BY {order_by}"
    partition_clause = f"PARTITION BY {', '.join(group_keys)}" if group_keys else ""
    window_prefix = f"{partition_clause} ORDER BY _band NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND"
    offsets = (
        banded.groupBy(*band_keys)
        .agg(*(expr(f"sum({name}) AS {name}") for name in sum_columns))
        .selectExpr(
            *band_keys,
            *(
                f"sum({name}) OVER ({window_prefix} 1 PRECEDING) AS _before_{name}"
                for name in sum_columns
            ),
            *(
                f"sum({name}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {name}_in_group"
                for name in sum_columns
            ),
        )
    )
    band_running_totals = banded.selectExpr(
        "*",
        *(
            f"sum({name}) OVER ({band_window}) AS _within_{name}"
            for name in sum_columns
        ),
    )
    return lookup_join(
        band_running_totals, offsets, band_keys, nulls_match=True
    ).selectExpr(
        *df.columns,
        *(
            f"coalesce(_before_{name}, 0) + _within_{name} AS {name}_so_far"
            for name in sum_columns
        ),
        *(f"{name}_in_group" for name in sum_columns),
    )
