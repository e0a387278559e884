"""Hash-bucketed Parquet directories that can be grouped without a shuffle."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cubeloom.functions.text import to_sql_literals
from cubeloom.session import CONCURRENT_WRITER_SETTINGS, session_defaults
from cubeloom.sources.files import FileSystem

_BUCKET_COUNT_MARKER = "_BUCKETS_"


class BucketedFolder:
    """A directory bucketed by ``keys`` that can also be read as plain Parquet.

    ``n_buckets`` is stored in a marker file, and is 0 for a directory written without bucketing.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._path = self._files.absolute(path)
        self._keys = keys
        markers = [
            name
            for name in self._files.names_in(path)
            if name.startswith(_BUCKET_COUNT_MARKER)
        ]
        self.n_buckets = (
            int(markers[0].removeprefix(_BUCKET_COUNT_MARKER)) if markers else 0
        )

    def append(self, df: DataFrame, n_buckets: int, codec: str) -> None:
        """Append rows in order, one file per task and bucket. The first call sets ``n_buckets``."""
        self.n_buckets = self.n_buckets or n_buckets
        self._files.write_text(
            f"{self._path}/{_BUCKET_COUNT_MARKER}{self.n_buckets}", ""
        )
        with (
            self._as_table(
                df.schema, f"OPTIONS (compression {to_sql_literals(codec)})"
            ) as table,
            session_defaults(self._spark, CONCURRENT_WRITER_SETTINGS),
        ):
            df.write.insertInto(table)

    def read(self, schema: StructType) -> DataFrame:
        """Read rows, partitioned like ``repartition(n_buckets, *keys)`` if the query needs it."""
        with self._as_table(schema) as table:
            return self._spark.table(table)

    @contextmanager
    def _as_table(self, schema: StructType, options: str = "") -> Iterator[str]:
        """Temporarily register the directory as an external table.

        Spark only reads bucketing metadata from the catalog. Dropping an external table does not
        delete its files.
        """
        table = f"spark_catalog.default.cubeloom_{uuid.uuid4().hex}"
        self._spark.sql(
            f"""CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet {options}
            CLUSTERED BY ({", ".join(self._keys)}) INTO {self.n_buckets} BUCKETS
            LOCATION {to_sql_literals(self._path)}"""
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")
