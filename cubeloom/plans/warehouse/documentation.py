"""Generated table documentation for the users and tools that query the warehouse."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from cubeloom.cube import Source
from cubeloom.functions.text import to_sql_literals
from cubeloom.operators.frames import union_all
from cubeloom.plans.warehouse.build import ensure_warehouse, get_tables
from cubeloom.session import map_in_parallel
from cubeloom.sources.files import FileSystem
from cubeloom.sources.scratch import create_local_dataframe
from cubeloom.sources.warehouse import Warehouse

_LISTING_SCHEMA = "table_name string, column_no int, column_name string, data_type string, table_rows bigint"


def catalog_columns(
    spark: SparkSession, source: Source | Warehouse, target: str | None = None
) -> DataFrame:
    """List every column of the stored tables with its type and its table's row count.

    Also writes ``schema=<schema>/table=<table>/columns.md`` for each table, and ``schemas.md``
    with the number of tables per schema, into ``target`` or the warehouse's ``_docs`` folder.
    """
    warehouse = ensure_warehouse(spark, source)
    tables = get_tables(spark, warehouse)
    row_counts = union_all(
        df.selectExpr(f"{to_sql_literals(name)} AS name", "count(*) AS n")
        for name, df in tables.items()
    )
    column_metadata, pages = [], defaultdict(list)
    for name, n_rows in row_counts.collect():
        pages[name] += [f"# {warehouse.schema}.{name}", "", f"{n_rows} rows", ""]
        for column_no, (column, data_type) in enumerate(tables[name].dtypes, start=1):
            column_metadata.append((name, column_no, column, data_type, n_rows))
            pages[name].append(f"{column_no}. `{column}`: {data_type}")

    docs = _DocsFolder(warehouse, target)
    docs.write_per_table("columns.md", pages)
    docs.write(
        "schemas.md",
        (f"- {name}: {n} tables" for name, n in count_tables_per_schema(spark)),
    )
    return create_local_dataframe(spark, column_metadata, _LISTING_SCHEMA)


def table_previews(
    spark: SparkSession,
    source: Source | Warehouse,
    target: str | None = None,
    n_rows: int = 10,
) -> DataFrame:
    """Return up to ``n_rows`` rows of each stored table as JSON objects, including null fields.

    Also writes them to ``schema=<schema>/table=<table>/preview.jsonl``, next to ``columns.md``.
    """
    warehouse = ensure_warehouse(spark, source)
    tables = get_tables(spark, warehouse)

    def collect_preview(df: DataFrame) -> list[str]:
        json_col = to_json(struct("*"), {"ignoreNullFields": "false"})
        return [row_json for (row_json,) in df.select(json_col).take(n_rows)]

    previews = dict(
        zip(
            tables,
            map_in_parallel(spark, collect_preview, tables.values()),
            strict=True,
        )
    )
    _DocsFolder(warehouse, target).write_per_table("preview.jsonl", previews)
    preview_rows = [
        (name, row_no, row_json)
        for name, lines in previews.items()
        for row_no, row_json in enumerate(lines, 1)
    ]
    return create_local_dataframe(
        spark, preview_rows, "table_name string, row_no int, row_json string"
    )


def count_tables_per_schema(spark: SparkSession) -> list[tuple[str, int]]:
    """Return the number of tables in each schema of the current catalog."""
    schemas = sorted(name for (name,) in spark.sql("SHOW SCHEMAS").collect())
    tables_per_schema = (
        spark.sql("SHOW TABLES IN IDENTIFIER(?)", [name]).collect() for name in schemas
    )
    return [
        (name, sum(not table.isTemporary for table in tables))
        for name, tables in zip(schemas, tables_per_schema, strict=True)
    ]


class _DocsFolder:
    """Output directory for the generated documentation."""

    def __init__(self, warehouse: Warehouse, target: str | None):
        self._schema = warehouse.schema
        self._root = target or f"{warehouse.location}/_docs"
        self._files = FileSystem(warehouse.spark, self._root)

    def write(self, path: str, lines: Iterable[str]) -> None:
        self._files.write_text(
            f"{self._root}/{path}", "".join(f"{line}\n" for line in lines)
        )

    def write_per_table(self, file_name: str, pages: dict[str, list[str]]) -> None:
        for table, lines in pages.items():
            self.write(f"schema={self._schema}/table={table}/{file_name}", lines)
