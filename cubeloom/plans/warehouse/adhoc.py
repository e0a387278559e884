"""Ad hoc SQL queries over the warehouse tables."""

import re
import uuid

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cubeloom.cube import Cube, Source
from cubeloom.plans.warehouse.tables import TABLES, compute_table
from cubeloom.sources.warehouse import Warehouse

ROWS_PER_SLICE = """
SELECT version_fpm, periode, indicateurs_analyse, count(*) AS n_rows
FROM analyse
GROUP BY ALL
ORDER BY n_rows DESC, version_fpm NULLS LAST, periode NULLS LAST, indicateurs_analyse NULLS LAST
"""

# Queries written for other engines derive the current period code with strftime, which Spark lacks.
# Map each supported directive to the equivalent Spark datetime pattern.
_STRFTIME_DIRECTIVES = {
    "Y": "yyyy",
    "y": "yy",
    "m": "MM",
    "-m": "M",
    "d": "dd",
    "-d": "d",
    "j": "DDD",
}


def adhoc_sql(
    spark: SparkSession,
    source: Source | Warehouse,
    statement: str = ROWS_PER_SLICE,
    page_size: int = 100,
) -> DataFrame:
    """Return the first page of a query's result, with row numbers and the total row count.

    The query runs once: each result partition emits its first page and its row count.
    If ``source`` is extracts rather than a warehouse, referenced tables are computed on the fly.
    """
    result = _run_query(spark, source, statement)
    renamed = result.toDF(*(f"column_{i}" for i in range(len(result.columns))))
    with_row_ids = renamed.selectExpr(
        "monotonically_increasing_id() AS place", "struct(*) AS fields"
    )
    # The lower 33 bits of the id hold the row index within its partition.
    page_candidates = (
        with_row_ids.withColumn(
            "place", expr(f"if(place % {1 << 33} < {page_size}, place, NULL)")
        )
        .groupBy("place")
        .agg(
            expr("collect_list(nvl2(place, fields, NULL)) AS kept"),
            expr("count(*) AS size"),
        )
    )
    page = page_candidates.selectExpr(
        "row_number() OVER (ORDER BY place NULLS LAST) AS row_no",
        "kept",
        "sum(size) OVER () AS total_rows",
    ).filter(col("row_no") <= page_size)
    flattened = page.selectExpr("row_no", "inline(kept)", "total_rows")
    return flattened.toDF("row_no", *result.columns, "total_rows")


def _run_query(
    spark: SparkSession, source: Source | Warehouse, statement: str
) -> DataFrame:
    """Run a query that references warehouse tables by qualified or unqualified name.

    The statement is wrapped in a subquery, so Spark rejects anything that could modify a table.
    """
    query = statement.strip().rstrip(";")
    tokens = set(re.findall(r"\w+", query.lower()))
    if "strftime" in tokens:
        _define_strftime(spark)
    views = {}
    try:
        for name, df in _get_referenced_tables(spark, source, tokens).items():
            views[name] = f"{name}_{uuid.uuid4().hex}"
            df.createTempView(views[name])
        ctes = ", ".join(f"{name} AS (TABLE {view})" for name, view in views.items())
        return spark.sql(f"{ctes and f'WITH {ctes}'} SELECT * FROM (\n{query}\n)")
    except ParseException as error:
        raise ValueError(
            f"the statement is not a single read-only query: {error}"
        ) from error
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def _get_referenced_tables(
    spark: SparkSession, source: Source | Warehouse, tokens: set[str]
) -> dict[str, DataFrame]:
    if not isinstance(source, Warehouse):
        cube = Cube.open(spark, source)
        return {name: compute_table(name, cube) for name in TABLES if name in tokens}
    existing_tables = source.table_names()
    # If the warehouse is empty, request every table so the first lookup raises an actionable error.
    requested_tables = (
        sorted(tokens & {*TABLES, *existing_tables}) if existing_tables else TABLES
    )
    return {name: source.table(name) for name in requested_tables}


def _define_strftime(spark: SparkSession) -> None:
    """Register a SQL ``strftime`` that substitutes directives and leaves other text unchanged."""
    format_sql = "replace(pattern, '%%', chr(0))"
    for directive, spark_pattern in _STRFTIME_DIRECTIVES.items():
        format_sql = f"replace({format_sql}, '%{directive}', date_format(day, '{spark_pattern}'))"
    error_sql = "raise_error('strftime does not know a directive in ' || pattern)"
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION strftime(day DATE, pattern STRING) RETURNS STRING
        RETURN if(contains({format_sql}, '%'), {error_sql}, replace({format_sql}, chr(0), '%'))"""
    )
