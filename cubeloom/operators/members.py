"""Members, attributes and edges of a parent/child dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from cubeloom.functions.values import parse_number
from cubeloom.operators.joins import frequent_values, lookup_join


def names(
    dimension: DataFrame, attributes: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty member name that occurs as a child or as a parent.

    Columns: ``member``, ``is_listed`` (occurs as a child), ``is_node`` (occurs as a parent) and
    the attributes. A member has one row per parent, and those rows may conflict. Deduplicating to
    the maximum of each attribute guarantees that a join never fans out facts.
    """
    unpivoted = dimension.selectExpr(
        *by, *attributes, "stack(2, child, true, parent, false) AS (member, as_child)"
    )
    return (
        unpivoted.filter("member <> ''")
        .groupBy(*by, "member")
        .agg(
            expr("bool_or(as_child) AS is_listed"),
            expr("bool_or(NOT as_child) AS is_node"),
            *(
                expr(f"max(if(as_child, {name}, NULL)) AS {name}")
                for name in attributes
            ),
        )
    )


def edges(df: DataFrame) -> DataFrame:
    """Return the distinct hierarchy edges: ``dimension``, ``parent``, ``child``, ``weight``.

    The weight defaults to 1 if an edge has no parseable weight.
    """
    return (
        df.filter("parent <> '' AND child <> ''")
        .groupBy("dimension", "parent", "child")
        .agg(coalesce(F.max(parse_number("weight")), lit(1.0)).alias("weight"))
    )


def with_member_type(dimension: DataFrame) -> DataFrame:
    """Add ``type``: 'C' (consolidated) if the row's child is also a parent, otherwise 'N'."""
    parents = dimension.filter("parent <> ''").selectExpr(
        "parent AS child", "'C' AS type"
    )
    joined = lookup_join(
        dimension,
        parents.distinct(),
        ["child"],
        hot_values=lambda: frequent_values(dimension, "child"),
    )
    return joined.withColumn("type", expr("coalesce(type, 'N')"))
