"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cubeloom.session import is_single_machine
from cubeloom.sources.files import FileSystem

_intermediate_paths: ContextVar[list[str]] = ContextVar("own_steps")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's directory under ``spark.checkpoint.dir``."""
    app_dir = f"cubeloom-{spark.sparkContext.applicationId}"
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{app_dir}/{label}-{uuid.uuid4().hex}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="cubeloom-")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage and reading it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``,
    it also gives Spark accurate size statistics for planning downstream joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    _intermediate_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def run_with_scratch_cleanup(job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job that ends by materializing its result, then delete its intermediate outputs.

    Only directories that :func:`materialize` created during this call, in this thread, are deleted.
    """
    paths: list[str] = []
    token = _intermediate_paths.set(paths)
    try:
        result_df = job()
    finally:
        _intermediate_paths.reset(token)
    for path in paths[:-1]:
        FileSystem(result_df.sparkSession, path).delete(path)
    _intermediate_paths.get([]).extend(paths[-1:])
    return result_df


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], ddl: str
) -> DataFrame:
    """Convert a few Python rows to a DataFrame that is evaluated without Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
