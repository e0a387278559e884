"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new numbered directory and becomes visible once its commit marker is written.
Committed directories are immutable, so a job can read a table while overwriting it, and in-flight
readers keep a consistent snapshot. Concurrent writers are not supported.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from cubeloom.operators.frames import repartition_by_size, task_count, union_all
from cubeloom.operators.joins import fits_broadcast, lookup_join
from cubeloom.session import CONCURRENT_WRITER_SETTINGS, session_defaults
from cubeloom.sources.buckets import BucketedFolder
from cubeloom.sources.files import FileSystem
from cubeloom.sources.scratch import create_local_dataframe, new_scratch_path

T = TypeVar("T")

_COMMIT_MARKER = "_COMMITTED"
_FULL = "full"
_PATCH = "patch"
_SPLIT = "split"
_MAX_PROBES = 500
# Spark estimates the size of the keys from file sizes, but they are many times larger in memory.
_KEY_GROWTH = 16
# Size each bucket at half of a task's capacity to leave headroom for its share of the patches.
_BUCKETS_PER_TASK = 2


class MissingTableError(LookupError):
    """Raised when reading a table that has not been written yet."""


class StoredTable:
    """A table that is fully overwritten on each write.

    If ``schema`` is provided, reading a table that does not exist yet returns an empty DataFrame.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = FileSystem(spark, path)

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self.live_folders())

    def replace(self, df: DataFrame, extra_dfs: Iterable[DataFrame] = ()) -> None:
        """Overwrite the table with ``df`` and any ``extra_dfs``.

        The DataFrames are written sequentially and committed atomically.
        """
        folder = self._write(df, _FULL)
        for extra_df in extra_dfs:
            self._save(extra_df.select(*df.columns), folder, "append")
        self._commit(folder)

    def replace_except(
        self, df: DataFrame, condition: str, handle_excluded: Callable[[DataFrame], T]
    ) -> T:
        """Like :meth:`replace`, but exclude the rows that match a SQL condition.

        Included and excluded rows are written to separate directories in a single pass.
        ``handle_excluded`` receives the excluded rows before the commit, and its result is returned.
        """
        staging_path = self._next_folder(_SPLIT)
        writer = _create_writer(
            df.withColumn("is_aside", expr(f"({condition}) IS TRUE"))
        )
        with session_defaults(self.spark, CONCURRENT_WRITER_SETTINGS):
            writer.partitionBy("is_aside").parquet(staging_path)
        self.schema = df.schema
        excluded_path = f"{staging_path}/is_aside=true"
        included_path = f"{staging_path}/is_aside=false"
        result = handle_excluded(
            self._scan([excluded_path] if self._files.exists(excluded_path) else [])
        )
        if self._files.exists(included_path):
            folder = self._next_folder(_FULL)
            self._files.move(included_path, folder)
            self._commit(folder)
        else:
            self.replace(df.limit(0))
        return result

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self.live_folders())

    def live_folders(self) -> list[str]:
        """Return the committed directories in the current snapshot, newest first."""
        live = []
        for name in reversed(self._folder_names()):
            if self._files.exists(f"{self.path}/{name}/{_COMMIT_MARKER}"):
                live.append(f"{self.path}/{name}")
                if name.endswith(_FULL):
                    break
        return live

    def superseded_folders(self) -> list[str]:
        """Return directories that predate the current snapshot, which a retention job may delete."""
        oldest_live = min(self.live_folders(), default="")
        folders = (f"{self.path}/{name}" for name in self._folder_names())
        return [folder for folder in folders if folder < oldest_live]

    def _folder_names(self) -> list[str]:
        return [name for name in self._files.names_in(self.path) if name[:8].isdigit()]

    def _next_folder(self, kind: str) -> str:
        last_version = max((int(name[:8]) for name in self._folder_names()), default=0)
        return f"{self.path}/{last_version + 1:08d}-{kind}"

    def _write(self, df: DataFrame, kind: str) -> str:
        folder = self._next_folder(kind)
        self._save(df, folder)
        self.schema = df.schema
        return folder

    def _save(self, df: DataFrame, folder: str, mode: str = "error") -> None:
        _create_writer(df).parquet(folder, mode)

    def _commit(self, folder: str) -> None:
        self._files.write_text(f"{folder}/{_COMMIT_MARKER}", "")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if self.schema is not None:
            return self.spark.read.schema(self.schema).parquet(*folders)
        if not folders:
            raise MissingTableError(f"no table has been written to {self.path}")
        return self.spark.read.parquet(*folders)


class PartitionedTable(StoredTable):
    """A table partitioned by one column, with atomic overwrites of selected partitions.

    Partition directories are named by a hash of the value, because Spark's default naming
    conflates null with the empty string and fails on very long values.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, column: str
    ):
        super().__init__(spark, path, schema)
        self.column = column

    def read(self, values: Iterable[str | None] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partition values."""
        latest_folders = {
            name: folders[0] for name, folders in self._partition_folders().items()
        }
        selected = latest_folders if values is None else self._folders_of(values)
        return self._scan(
            [folder for name, folder in latest_folders.items() if name in selected]
        )

    def superseded_folders(self) -> list[str]:
        """Return obsolete writes and overwritten partitions, which a retention job may delete."""
        overwritten = [
            path for _, *older in self._partition_folders().values() for path in older
        ]
        return sorted(super().superseded_folders() + overwritten)

    def replace_partitions(self, df: DataFrame, values: Iterable[str | None]) -> None:
        """Overwrite the given partitions with ``df``, leaving all other partitions unchanged."""
        folder = self._write(df, _PATCH)
        written = {
            name for name in self._files.names_in(folder) if name.startswith("part=")
        }
        expected = self._folders_of(values)
        if written - expected:
            raise ValueError(
                f"the rows hold other values of {self.column} than those to replace"
            )
        for empty_partition in expected - written:
            self._files.make_folder(f"{folder}/{empty_partition}")
        self._commit(folder)

    def _partition_folders(self) -> dict[str, list[str]]:
        """Map each partition to its directories, newest first."""
        folders_by_partition = {}
        for folder in self.live_folders():
            for name in self._files.names_in(folder):
                if name.startswith("part="):
                    folders_by_partition.setdefault(name, []).append(f"{folder}/{name}")
        return folders_by_partition

    def _save(self, df: DataFrame, folder: str, mode: str = "error") -> None:
        writer = _create_writer(df.withColumn("part", xxhash64(self.column)))
        with session_defaults(self.spark, CONCURRENT_WRITER_SETTINGS):
            writer.partitionBy("part").parquet(folder, mode)

    def _folders_of(self, values: Iterable[str | None]) -> set[str]:
        df = create_local_dataframe(
            self.spark, [(value,) for value in values], "value string"
        )
        return {
            f"part={digest}" for (digest,) in df.select(xxhash64("value")).collect()
        }


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, optimized for frequent small upserts.

    An upsert writes only the changed rows as a patch, and reads return the latest row per key.
    After ``max_patches`` upserts, the next one compacts the table into a single directory. Files
    are sorted by key, so a filter on the leading key column skips most of each file.

    ``series`` is an optional high-cardinality subset of the keys and must not change for a table.
    Shuffles co-locate the rows of a series, which improves compression. The table is also bucketed
    by these columns, so reads shuffle only the patches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_patches: int = 32,
        series: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.max_patches = max_patches
        self.series = series

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows idempotently. Keys must be unique within ``df``."""
        folders = self.live_folders()
        if len(folders) > self.max_patches:
            self.replace(self._newest([df, *self._layers(folders)]))
        else:
            self._commit(self._write(df, _PATCH))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        folders = self.live_folders()
        layers = self._layers(folders)
        if self.series and len(folders) > 1:
            base_folder = BucketedFolder(self.spark, folders[-1], self.series)
            if base_folder.n_buckets >= task_count(union_all(layers)):
                layers[-1] = base_folder.read(layers[-1].schema)
                return self._newest(layers, base_folder.n_buckets)
        return self._newest(layers)

    def read_matching(
        self, keys_df: DataFrame, condition: str | None = None
    ) -> DataFrame:
        """Return the current rows that match ``keys_df``, whose columns are a subset of the keys.

        Lookup keys are pushed down as IN filters, or as range filters if there are many, so a small
        batch scans little data. ``keys_df`` is evaluated several times, and null keys never match.

        Rows must also satisfy the optional SQL ``condition``. It is applied to the base layer before
        the join, and the join is skipped if no base rows remain and there are no patches.
        """
        *patches, base_df = self._layers(self.live_folders())
        if condition:
            base_df = base_df.filter(condition)
            if not patches and base_df.isEmpty():
                return base_df.limit(0)
        key_cols = keys_df.columns
        sample = keys_df.take(_MAX_PROBES + 1)
        if len(sample) <= _MAX_PROBES:
            filters = [
                col(name).isin(list({row[name] for row in sample})) for name in key_cols
            ]
        else:
            ranges = keys_df.agg(
                *(array(F.min(name), F.max(name)) for name in key_cols)
            ).first()
            filters = [
                col(name).between(*bounds)
                for name, bounds in zip(key_cols, ranges, strict=True)
            ]
        layers = (
            layer.filter(reduce(operator.and_, filters))
            for layer in (*patches, base_df)
        )
        keys_df = keys_df.distinct()
        matched_df = self._newest(
            [lookup_join(layer, keys_df, key_cols, "left_semi") for layer in layers]
        )
        return matched_df.filter(condition) if condition else matched_df

    def _save(self, df: DataFrame, folder: str, mode: str = "error") -> None:
        if self.series and folder.endswith(_FULL):
            # Spark skips this shuffle if the input already has the same partitioning.
            sorted_df = repartition_by_size(df, *self.series).sortWithinPartitions(
                *self.keys
            )
            buckets = BucketedFolder(self.spark, folder, self.series)
            buckets.append(
                sorted_df, _BUCKETS_PER_TASK * task_count(df), _get_codec(df)
            )
        else:
            _create_writer(df.sortWithinPartitions(*self.keys)).parquet(folder, mode)

    def _layers(self, folders: Sequence[str]) -> list[DataFrame]:
        return [self._scan([folder]) for folder in folders] or [self._scan([])]

    def _newest(self, layers: list[DataFrame], n_buckets: int = 0) -> DataFrame:
        """Merge ``layers``, ordered newest first, keeping the latest row for each key.

        The base layer is by far the largest, so it is anti-joined against the patch keys if they
        can be broadcast. Otherwise the patches are repartitioned to match its ``n_buckets``, and
        the base layer is shuffled only if it is not bucketed.
        """
        *patches, base_df = layers
        if not patches:
            return base_df
        updates_df = patches[0]
        if len(patches) > 1:
            versioned_df = union_all(
                patch.selectExpr(*self.keys, "struct(*) AS _row", f"{age} AS _age")
                for age, patch in enumerate(patches)
            )
            updates_df = versioned_df.groupBy(*self.keys).agg(
                expr("min_by(_row, _age) AS _row")
            )
            updates_df = updates_df.select("_row.*")
        patch_keys_df = union_all(patch.selectExpr(*self.keys) for patch in patches)
        if fits_broadcast(patch_keys_df, _KEY_GROWTH):
            unchanged_df = lookup_join(
                base_df, patch_keys_df, self.keys, "left_anti", nulls_match=True
            )
            return unchanged_df.unionByName(updates_df)
        if n_buckets:
            updates_df = updates_df.repartition(n_buckets, *self.series)
        combined_df = union_all(
            layer.withColumn("_age", lit(age))
            for age, layer in enumerate((updates_df, base_df))
        )
        if not n_buckets:
            combined_df = repartition_by_size(combined_df, *(self.series or self.keys))
        return (
            combined_df.withColumn(
                "_least_age", F.min("_age").over(Window.partitionBy(*self.keys))
            )
            .filter("_age = _least_age")
            .select(*base_df.columns)
        )


def store_table(df: DataFrame, target: str | None, name: str) -> DataFrame:
    """Overwrite table ``name`` under ``target``, or a scratch directory if unset, and read it back."""
    spark = df.sparkSession
    table = StoredTable(spark, f"{target or new_scratch_path(spark, 'tables')}/{name}")
    table.replace(df)
    return table.read()


def _create_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option("compression", _get_codec(df))


def _get_codec(df: DataFrame) -> str:
    """Return the Parquet compression codec set on the session, defaulting to Zstandard."""
    return (
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
    )
