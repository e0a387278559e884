"""Align the values of two forecast versions for comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cubeloom.axes import MEMBER_AXES
from cubeloom.operators.frames import repartition_by_size
from cubeloom.operators.joins import lookup_join


def align_versions(
    df: DataFrame,
    version_pairs: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    scope: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Match the rows of each ``version_fpm`` to those of its ``other_version`` on ``keys``.

    Each value column becomes ``<column>_this`` and ``<column>_other``, null on the side that lacks
    the key. Duplicates resolve to the maximum value. ``scope`` lists additional columns of
    ``version_pairs``, such as a year, that restrict which rows a pair compares. ``carry`` lists
    columns of ``version_pairs`` to pass through to the result.

    This is equivalent to a full outer self-join but takes one scan and one shuffle: each row is
    replicated for every comparison that involves its version.
    """
    pair_sides = version_pairs.selectExpr(
        "version_fpm AS compared",
        "other_version",
        *scope,
        *carry,
        "stack(2, version_fpm, true, other_version, false) AS (side_version, is_this)",
    ).withColumnRenamed("side_version", "version_fpm")
    side_filters = {"this": "is_this", "other": "NOT is_this"}
    joined = lookup_join(df, pair_sides, ["version_fpm", *scope], "inner")
    partition_keys = [key for key in keys if key in MEMBER_AXES] or keys
    return (
        repartition_by_size(joined, "compared", *partition_keys)
        .groupBy(expr("compared AS version_fpm"), "other_version", *carry, *keys)
        .agg(
            *(
                expr(f"max({column}) FILTER (WHERE {condition}) AS {column}_{side}")
                for column in value_columns
                for side, condition in side_filters.items()
            )
        )
    )
