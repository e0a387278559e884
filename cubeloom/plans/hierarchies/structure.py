"""Flatten and audit the parent/child dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from cubeloom.axes import COORDINATES, MEMBER_AXES
from cubeloom.cube import Cube, Source
from cubeloom.functions.values import parse_number
from cubeloom.operators import closure, members
from cubeloom.operators.frames import union_all
from cubeloom.operators.joins import lookup_join
from cubeloom.sources.scratch import materialize
from cubeloom.sources.tables import store_table


def hierarchy_closure(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store a closure table pairing each dimension member with itself and all its descendants.

    Filter on an ancestor to get its subtree, and on ``is_leaf`` to get the members to sum.
    """
    rows = materialize(Cube.open(spark, source).hierarchy_rows(*COORDINATES))
    all_members = members.names(rows, by=["dimension"]).selectExpr(
        "dimension", "member AS descendant", "NOT is_node AS is_leaf"
    )
    self_pairs = all_members.selectExpr(
        "dimension", "descendant AS ancestor", "descendant", "0 AS depth", "is_leaf"
    )
    descendants = lookup_join(
        closure.transitive_closure(members.edges(rows)),
        all_members,
        ["dimension", "descendant"],
    )
    return store_table(self_pairs.unionByName(descendants), target, "hierarchy_closure")


def hierarchy_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return every root-to-leaf path of the three member axes, with its weight."""
    rows = Cube.open(spark, source).hierarchy_rows(*MEMBER_AXES)
    flagged = rows.selectExpr("*", "parent <> '' AS has_parent")
    all_members = members.names(flagged, ["has_parent"], by=["dimension"])
    paths = closure.enumerate_paths(
        all_members.filter("has_parent IS NOT TRUE"), members.edges(rows)
    )
    leaves = all_members.filter("NOT is_node").selectExpr(
        "dimension", "member AS descendant"
    )
    return lookup_join(paths, leaves, ["dimension", "descendant"], "inner").selectExpr(
        "dimension",
        "concat_ws(' > ', ancestor, below) AS path",
        "ancestor AS root",
        "descendant AS leaf",
        "size(below) AS depth",
        "factor + 0D AS path_weight",
    )


def hierarchy_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find the members that would break or inflate a roll-up, one row per finding.

    The findings are 'cycle', 'unlisted_parent', 'multi_parent', 'repeated_edge' and 'bad_weight'.
    """
    rows = materialize(Cube.open(spark, source).hierarchy_rows(*COORDINATES))
    cycles = closure.find_cycle_members(members.edges(rows)).selectExpr(
        "*", "'cycle' AS finding"
    )
    unlisted_parents = (
        members.names(rows, by=["dimension"])
        .filter("NOT is_listed")
        .selectExpr("dimension", "member", "'unlisted_parent' AS finding")
    )
    findings = union_all([cycles, unlisted_parents, _edge_findings(rows)])
    return findings.withColumnRenamed("member", "member_name")


def _edge_findings(rows: DataFrame) -> DataFrame:
    findings_sql = """array(
        if(count(*) > 1, 'multi_parent', NULL),
        if(max(n_rows) > 1, 'repeated_edge', NULL),
        if(bool_or(n_weights < n_rows), 'bad_weight', NULL)
    )"""
    return (
        rows.filter("parent <> '' AND child <> ''")
        .groupBy("dimension", "child", "parent")
        .agg(
            expr("count(*) AS n_rows"), count(parse_number("weight")).alias("n_weights")
        )
        .groupBy("dimension", "child")
        .agg(expr(f"{findings_sql} AS findings"))
        .selectExpr(
            "dimension",
            "child AS member",
            "explode(array_compact(findings)) AS finding",
        )
    )
