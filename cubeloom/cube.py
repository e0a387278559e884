"""Access to the cube's tables and the base views shared by all analyses."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cubeloom.axes import (
    LINE_KEYS,
    MEMBER_AXES,
    NO_RESOURCE,
    OPEN_POSITIONS,
    OVERPRODUCTION,
    SERIES_KEYS,
    TECHNICAL_MEMBER,
    dimension_table_name,
)
from cubeloom.functions.periods import is_month
from cubeloom.functions.text import is_one_of, to_sql_literals
from cubeloom.operators import members
from cubeloom.operators.cells import filter_with_coordinates, pivot_aggregates, to_cells
from cubeloom.operators.frames import task_count, union_all
from cubeloom.operators.joins import (
    HotValues,
    fits_broadcast,
    frequent_values,
    lookup_join,
)
from cubeloom.sources.extracts import read_extract


class Cube:
    """Lazy access to a cube export, its dimensions and related tables.

    An export mixes rollups with detail rows, contains duplicates and references members missing
    from the dimensions, so summing its rows double-counts. The *base cells* are safe to sum:
    one value per month, version, measure and leaf of the three member axes.
    """

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(read_table)
        self._hot_members = cache(lambda axis: frequent_values(self.rows, axis))

    @classmethod
    def open(cls, spark: SparkSession, source: "Source") -> "Cube":
        """Open a cube from the extract directory ``source``, or return an existing cube as is."""
        if isinstance(source, Cube):
            return source
        return cls(spark, partial(read_extract, spark, str(source)))

    def with_tables(self, **tables: DataFrame) -> "Cube":
        """Return a copy of the cube with some tables overridden, e.g. with newer facts."""
        return Cube(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )

    @property
    def rows(self) -> DataFrame:
        """The raw long-format export: six coordinate columns and ``value_raw``."""
        return self.table("cube_analyse")

    @property
    def updates(self) -> DataFrame:
        """The change log of cell updates not yet included in the export."""
        return self.table("cube_updates")

    def dimension(self, axis: str) -> DataFrame:
        """Return the raw parent/child dimension table for an axis."""
        return self.table(dimension_table_name(axis))

    def hierarchy_rows(self, *axes: str) -> DataFrame:
        """Union ``parent``, ``child`` and ``weight`` across axes, tagged with ``dimension``."""
        return union_all(
            self.dimension(axis).selectExpr(
                f"{to_sql_literals(dimension_table_name(axis))} AS dimension",
                "parent",
                "child",
                "weight",
            )
            for axis in axes
        )

    def edges(self, *axes: str) -> DataFrame:
        """Return the distinct weighted hierarchy edges of the given axes."""
        return members.edges(self.hierarchy_rows(*axes))

    def names(self, axis: str, *attributes: str) -> DataFrame:
        """Return all child and parent members with ``is_listed``, ``is_node`` and attributes."""
        return members.names(self.dimension(axis), attributes).withColumnRenamed(
            "member", axis
        )

    def members(self, axis: str, *attributes: str) -> DataFrame:
        """Return one row per listed member, with the maximum value of each attribute."""
        return (
            self.names(axis, *attributes)
            .filter("is_listed")
            .selectExpr(axis, *attributes)
        )

    def leaves(self, axis: str, *attributes: str) -> DataFrame:
        """Return the leaf members of an axis, excluding the technical placeholder."""
        return (
            self.names(axis, *attributes)
            .filter(_is_leaf(axis))
            .selectExpr(axis, *attributes)
        )

    def resources(self, *attributes: str) -> DataFrame:
        """Return the leaf resources with ``is_open_position`` and ``is_person`` flags."""
        flagged = self.dimension("ressource").selectExpr(
            "*", f"parent <=> {to_sql_literals(OPEN_POSITIONS)} AS is_open_position"
        )
        is_not_placeholder = (
            f"member NOT IN ({to_sql_literals(OVERPRODUCTION, NO_RESOURCE)})"
        )
        return (
            members.names(flagged, [*attributes, "is_open_position"])
            .filter(_is_leaf("member"))
            .selectExpr(
                "member AS ressource",
                *attributes,
                "is_open_position",
                f"{is_not_placeholder} AND NOT is_open_position AS is_person",
            )
        )

    def persons(self, *attributes: str) -> DataFrame:
        """Return the resources that are real people."""
        return (
            self.resources(*attributes)
            .filter("is_person")
            .selectExpr("ressource", *attributes)
        )

    def closing_versions(self, *attributes: str) -> DataFrame:
        """Return versions that close a valid month, with ``currentmonth`` and ``type_version``."""
        versions = self.members(
            "version_fpm", "currentmonth", "type_version", *attributes
        )
        return versions.filter(is_month("currentmonth"))

    def calendar(self) -> DataFrame:
        """Return ``periode`` and ``working_days`` (null unless positive) for each listed month."""
        months = self.members("periode", "jours_ouvres").filter(is_month("periode"))
        return months.selectExpr(
            "periode", "if(jours_ouvres > 0, jours_ouvres, NULL) AS working_days"
        )

    def attach(
        self, facts: DataFrame, axis: str, table: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join facts to a lookup table on one axis, mitigating skew from its hot keys."""
        return lookup_join(facts, table, [axis], how, hot_values=self.hot_members(axis))

    def hot_members(self, axis: str) -> HotValues:
        """Return a callable that computes and caches the hot keys of an axis on first call."""
        return partial(self._hot_members, axis)

    def on_leaves(
        self,
        facts: DataFrame,
        axes: Sequence[str] = MEMBER_AXES,
        **overrides: DataFrame,
    ) -> DataFrame:
        """Filter facts to the leaf members of the given axes.

        A table in ``overrides``, keyed by axis name, replaces that axis's leaves: it determines
        which members are kept and adds its columns in the same join.
        """
        for axis in axes:
            table = overrides[axis] if axis in overrides else self.leaves(axis)
            facts = self.attach(facts, axis, table, "inner")
        return facts

    def on_any_node(self, facts: DataFrame, axes: Sequence[str]) -> DataFrame:
        """Filter to facts that are rollups on at least one of the given axes."""
        flags = [f"on_{axis}_node" for axis in axes]
        for axis, flag in zip(axes, flags, strict=True):
            parents = self.dimension(axis).filter("parent <> ''")
            nodes = parents.selectExpr(
                f"parent AS {axis}", f"true AS {flag}"
            ).distinct()
            facts = self.attach(facts, axis, nodes)
        return facts.filter(" OR ".join(flags)).drop(*flags)

    def cells(self, *measures: str) -> DataFrame:
        """Return coordinates and ``value_num`` for the measures (default all), rollups included."""
        return to_cells(filter_with_coordinates(self.rows, measures))

    def cells_with(self, **tables: DataFrame) -> DataFrame:
        """Left-join all cells to lookup tables, each passed under the name of its join axis.

        The cells are shuffled once, regardless of dimension size. Member-axis tables that are too
        large to broadcast are first joined to the distinct member combinations, which are far
        fewer than the cells. That result is then co-partitioned with the cells and joined back.
        """
        rows = filter_with_coordinates(self.rows)
        cells = to_cells(rows, MEMBER_AXES)
        lookup_columns = [
            name for axis, table in tables.items() for name in table.drop(axis).columns
        ]
        columns = cells.columns + lookup_columns
        member_axes = (axis for axis in MEMBER_AXES if axis in tables)
        if large_axes := [
            axis for axis in member_axes if not fits_broadcast(tables[axis])
        ]:
            combinations = rows.select(*MEMBER_AXES).distinct()
            for axis in large_axes:
                combinations = self.attach(combinations, axis, tables.pop(axis))
            copartitioned = combinations.repartition(task_count(rows), *MEMBER_AXES)
            cells = cells.join(
                copartitioned.hint("shuffle_hash"), list(MEMBER_AXES), "left"
            )
        for axis, table in tables.items():
            cells = self.attach(cells, axis, table)
        return cells.select(*columns)

    def monthly_rows(self, *measures: str) -> DataFrame:
        """Return month-grain rows with complete coordinates and ``value_num``, not deduplicated."""
        return filter_with_coordinates(self.rows, measures).filter(is_month("periode"))

    def base_cells(self, *measures: str, **overrides: DataFrame) -> DataFrame:
        """Return base cells with ``value_num`` and ``annee``. See `on_leaves` for ``overrides``."""
        return self._as_base(to_cells(self.monthly_rows(*measures)), overrides)

    def base_lines(
        self,
        measures: Mapping[str, str],
        *,
        every_line: bool = False,
        **overrides: DataFrame,
    ) -> DataFrame:
        """Pivot base cells to one row per month and series, with a column per ``measures`` entry.

        A line is kept if it has a cell for one of these measures, or for any measure when
        ``every_line`` is set.
        """
        rows = (
            self.monthly_rows() if every_line else self.monthly_rows(*measures.values())
        )
        lines = rows.groupBy(*LINE_KEYS).agg(
            *pivot_aggregates(measures),
            expr("bool_or(value_num IS NOT NULL) AS has_cell"),
        )
        return self._as_base(lines.filter("has_cell").drop("has_cell"), overrides)

    def empty_versions(self, candidates: DataFrame, *measures: str) -> list[str]:
        """Return the candidate versions that have no base cells for the measures (default all).

        ``candidates`` is a small single-column DataFrame. Its values are collected and pushed
        down as a scan filter, so the files of all other versions are skipped.
        """
        versions = [name for (name,) in candidates.dropna().distinct().collect()]
        if not versions:
            return []
        series = (
            self.monthly_rows(*measures)
            .filter(is_one_of("version_fpm", versions))
            .groupBy(*SERIES_KEYS)
            .agg(expr("bool_or(value_num IS NOT NULL) AS has_cell"))
        )
        non_empty = (
            self.on_leaves(series.filter("has_cell")).select("version_fpm").distinct()
        )
        return sorted(set(versions) - {name for (name,) in non_empty.collect()})

    def _as_base(
        self, monthly: DataFrame, overrides: Mapping[str, DataFrame]
    ) -> DataFrame:
        return self.on_leaves(monthly, **overrides).selectExpr(
            "*", "left(periode, 4) AS annee"
        )


# Job input: an extract directory or an already opened cube.
Source = str | Cube


def _is_leaf(member_column: str) -> str:
    return f"NOT is_node AND {member_column} <> {to_sql_literals(TECHNICAL_MEMBER)}"
