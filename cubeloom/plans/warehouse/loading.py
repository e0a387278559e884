"""Load individual extracts into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cubeloom.cube import Cube, Source
from cubeloom.functions.text import to_sql_literals
from cubeloom.operators.frames import union_all
from cubeloom.plans.warehouse.tables import FACT_TABLE, compute_table
from cubeloom.session import map_in_parallel
from cubeloom.sources.csv_lines import UNREADABLE_STATUSES, parse_lines
from cubeloom.sources.schemas import CUBE
from cubeloom.sources.scratch import materialize
from cubeloom.sources.warehouse import Warehouse

SMALL_DIMENSIONS = (
    "dim_periode",
    "dim_version_fpm",
    "dim_organisation",
    "dim_indicateurs_analyse",
)


def load_cube(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Overwrite the long-format fact table ``analyse`` from the cube extract and return it.

    Only rows without a valid period are dropped. A non-numeric value keeps its raw text and
    gets a null ``value_num``, so no value can fail the load.
    """
    return _load_table(spark, source, schema, location, FACT_TABLE)


def load_dim_imputation(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Overwrite the project dimension, marking each member as consolidated ('C') or leaf ('N')."""
    return _load_table(spark, source, schema, location, "dim_imputation")


def load_dim_ressource(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Overwrite the staff dimension, marking each member as consolidated ('C') or leaf ('N')."""
    return _load_table(spark, source, schema, location, "dim_ressource")


def load_small_dimensions(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Overwrite the period, version, organisation and measure dimensions.

    The tables keep all their attributes; the result contains only their common columns.
    """
    cube = Cube.open(spark, source)
    warehouse = Warehouse.open(spark, schema, location)

    def load_dimension(name: str) -> DataFrame:
        published_df = warehouse.publish(name, compute_table(name, cube))
        return published_df.selectExpr(
            f"{to_sql_literals(name)} AS dimension", "parent", "child", "weight", "type"
        )

    return union_all(map_in_parallel(spark, load_dimension, SMALL_DIMENSIONS))


def load_cube_csv(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Load CSV extracts and return every input line with its load status.

    Parsed rows go to ``analyse_csv``, which has the columns of ``analyse``. Malformed lines and
    all lines of a file without the cube's header go to ``analyse_csv_quarantine``.
    """
    cube = Cube.open(spark, source)
    warehouse = Warehouse.open(spark, schema, location)
    lines = materialize(parse_lines(cube.table("cube_csv")))
    fact_columns = (*CUBE.columns, "value_num")
    rejected_lines = lines.filter(
        f"status IN ({to_sql_literals(*UNREADABLE_STATUSES)})"
    )
    tables = {
        "analyse_csv": lines.filter("status = 'loaded'").selectExpr(*fact_columns),
        "analyse_csv_quarantine": rejected_lines.select(
            "file_name", "line_no", "line_text", "status"
        ),
    }
    map_in_parallel(spark, lambda name: warehouse.publish(name, tables[name]), tables)
    return lines.selectExpr("line_id", "status", *fact_columns)


def _load_table(
    spark: SparkSession,
    source: Source,
    schema: str | None,
    location: str | None,
    name: str,
) -> DataFrame:
    df = compute_table(name, Cube.open(spark, source))
    return Warehouse.open(spark, schema, location).publish(name, df)
