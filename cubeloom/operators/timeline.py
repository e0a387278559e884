"""Build validity spans from timestamped values without sorting a hot key's history in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cubeloom.operators.joins import lookup_join
from cubeloom.sources.scratch import materialize

_SLICE_SECONDS = 3600


def validity_spans(
    history: DataFrame, keys: Sequence[str], crowded: DataFrame
) -> DataFrame:
    """Build numbered validity spans (SCD Type 2) from the value history of each key.

    ``history`` has one row per key and ``valid_from``, with a ``value_num``. Null timestamps sort
    first, and consecutive equal values are merged into one span. The result adds ``state_no``
    (starting at 1) and ``valid_to`` (null for the last span).

    ``crowded`` lists the hot keys, which have too many values for one task. Their histories are
    split into hourly slices, which are then merged using one summary row per slice.
    """
    if crowded.isEmpty():
        return _spans_within_partition(history, keys)
    slice_keys = [*keys, "is_crowded", "slice"]
    slice_expr = f"floor(unix_seconds(valid_from) / {_SLICE_SECONDS})"
    flagged = lookup_join(
        history, crowded.selectExpr(*keys, "true AS is_crowded"), keys, nulls_match=True
    )
    sliced = flagged.selectExpr("*", f"if(is_crowded, {slice_expr}, NULL) AS slice")
    spans = materialize(_spans_within_partition(sliced, slice_keys))
    hot_key_spans = spans.filter("is_crowded")
    merged_spans = (
        lookup_join(
            hot_key_spans,
            _slice_boundaries(hot_key_spans, keys),
            [*keys, "slice"],
            "inner",
            nulls_match=True,
        )
        .filter("state_no > n_carried")
        .selectExpr(
            *keys,
            "int(n_before + state_no - n_carried) AS state_no",
            "value_num",
            "valid_from",
            "coalesce(valid_to, next_after_slice) AS valid_to",
        )
    )
    return merged_spans.unionByName(
        spans.filter("is_crowded IS NULL").drop("is_crowded", "slice")
    )


def _spans_within_partition(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY valid_from)"
    is_unchanged = (
        f"row_number() {window} > 1 AND value_num <=> lag(value_num) {window}"
    )
    return (
        history.selectExpr("*", f"{is_unchanged} AS repeats")
        .filter("NOT repeats")
        .selectExpr(
            *keys,
            f"row_number() {window} AS state_no",
            "value_num",
            "valid_from",
            f"lead(valid_from) {window} AS valid_to",
        )
    )


def _slice_boundaries(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the span number offset and next span start for each slice in which a span starts.

    ``n_carried`` is 1 if the slice's first value continues the previous span, otherwise 0.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY slice NULLS FIRST)"
    is_continuation = f"row_number() {window} > 1 AND opening <=> lag(closing) {window}"
    return (
        spans.groupBy(*keys, "slice")
        .agg(
            expr("count(*) AS n_values"),
            expr("max(value_num) FILTER (WHERE state_no = 1) AS opening"),
            expr("max(value_num) FILTER (WHERE valid_to IS NULL) AS closing"),
            expr("min(valid_from) AS first_time"),
            expr("min(valid_to) AS second_time"),
        )
        .selectExpr("*", f"int({is_continuation}) AS n_carried")
        .selectExpr("*", "n_values - n_carried AS n_spans")
        .filter("n_spans > 0")
        .selectExpr(
            *keys,
            "slice",
            "n_carried",
            f"sum(n_spans) {window} - n_spans AS n_before",
            f"lead(if(n_carried = 1, second_time, first_time)) {window} AS next_after_slice",
        )
    )
