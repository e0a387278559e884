"""The fact table, partitioned by version so that each version can be refreshed independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cubeloom.axes import MEASURE_AXIS
from cubeloom.cube import Cube, Source
from cubeloom.functions.values import total
from cubeloom.operators.cells import FACT_SCHEMA, to_facts
from cubeloom.sources.tables import PartitionedTable


def refresh_version(
    spark: SparkSession,
    source: Source,
    target: str,
    version: str,
    allow_empty: bool = False,
) -> DataFrame:
    """Replace one version of the fact table in ``target`` with its rows in the extracts.

    If the extracts have no rows for that version, raise a ``ValueError``, or empty the partition
    when ``allow_empty`` is set.
    """
    facts = VersionedFacts(spark, target)
    facts.replace_version(version, Cube.open(spark, source).rows, allow_empty)
    return facts.checksums(version)


class VersionedFacts:
    """The long-format fact table with one partition per forecast version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = PartitionedTable(
            spark, f"{folder}/facts", FACT_SCHEMA, "version_fpm"
        )

    def load(self, export: DataFrame) -> None:
        """Replace the whole table with the rows of an export."""
        self.table.replace(to_facts(export))

    def replace_version(
        self, version: str, export: DataFrame, allow_empty: bool = False
    ) -> None:
        """Overwrite one version's partition from the export without touching other partitions."""
        rows = to_facts(export.filter(col("version_fpm") == version))
        if not allow_empty and rows.isEmpty():
            raise ValueError(
                f"the export has no row of {version}; allow_empty would empty it"
            )
        self.table.replace_partitions(rows, [version])

    def checksums(self, replaced_version: str) -> DataFrame:
        """Return the row count and sum of absolute values per version and measure, for comparison."""
        return (
            self.table.read()
            .groupBy("version_fpm", MEASURE_AXIS)
            .agg(expr("count(*) AS n_rows"), total("abs(value_num)").alias("checksum"))
            .withColumn("replaced", col("version_fpm").eqNullSafe(replaced_version))
        )
