"""Batch and streaming readers for the planning system's extracts."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from cubeloom.functions.text import to_sql_literals
from cubeloom.sources.files import FileSystem, get_input_files
from cubeloom.sources.schemas import LAYOUTS

# Spark reads a column missing from a Parquet file as null, unless it has a default. These sentinel
# defaults are outside the range of real values, so they distinguish missing columns from nulls.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffffabsent'",
    "double": "1.797E308D",
    "bigint": "9223372036854775806L",
    "timestamp": "TIMESTAMP '9999-12-30 23:59:59.999998Z'",
}


class ExtractError(ValueError):
    """Raised when an extract is missing or lacks a declared column."""


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, or else ``<name>.csv``, with declared types and canonical names.

    The extract may be one file or a directory of part files. Columns may use source headers or
    canonical names, in any order, and this may vary between Parquet files. Undeclared columns are
    ignored, and a file missing a declared column raises :class:`ExtractError`.
    """
    for suffix, read in (("parquet", _read_parquet), ("csv", _read_csv)):
        try:
            return read(spark, f"{folder}/{name}.{suffix}", name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    raise ExtractError(
        f"extract {name} is missing: no {name}.parquet or {name}.csv in {folder}"
    )


def stream_extract(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``<folder>/<name>.parquet``, with canonical names.

    Each file may use source headers or canonical names. A file with a missing column fails the
    stream before its micro-batch is committed, so it is reprocessed once it has been fixed.
    """
    path = f"{folder}/{name}.parquet"
    if not FileSystem(spark, folder).exists(path):
        raise ExtractError(f"extract {name} is missing: no {name}.parquet in {folder}")
    aliases = _get_column_aliases(spark, name)
    reader = spark.readStream.schema(_build_alias_schema(aliases))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    df = reader.parquet(f"{folder}/{{{name}.parquet}}")
    return df.select(*(_coalesce_aliases(name, fields) for fields in aliases))


def _read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    layout = LAYOUTS[name]
    df = spark.read.schema(layout.schema()).parquet(path)
    files = get_input_files(df)
    if not files:
        return df
    stored_names = _resolve_stored_names(
        name, FileSystem(spark, path).parquet_columns(files[0])
    )
    first_file_aliases = [
        [_with_default(field, field.name)] for field in layout.schema(stored_names)
    ]
    if len(files) > 1 and _find_file_missing_column(spark, path, first_file_aliases):
        return _read_mixed_headers(spark, path, name)
    if stored_names == layout.columns:
        return df
    return (
        spark.read.schema(layout.schema(stored_names))
        .parquet(path)
        .toDF(*layout.columns)
    )


def _read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    df = spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    layout = LAYOUTS[name]
    schema = layout.schema(_resolve_stored_names(name, df.columns))
    typed_df = df.select(
        *(df[f"`{field.name}`"].try_cast(field.dataType) for field in schema)
    )
    return typed_df.toDF(*layout.columns)


def _read_mixed_headers(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files whose column names differ. This prevents predicate pushdown."""
    aliases = _get_column_aliases(spark, name)
    if invalid_file := _find_file_missing_column(spark, path, aliases):
        columns = FileSystem(spark, path).parquet_columns(invalid_file)
        raise ExtractError(
            f"{invalid_file} lacks the columns {_find_missing_headers(name, columns)}"
        )
    df = spark.read.schema(_build_alias_schema(aliases)).parquet(path)
    return df.select(*(_coalesce_aliases(name, fields) for fields in aliases))


def _find_file_missing_column(
    spark: SparkSession, path: str, aliases: list[list[StructField]]
) -> str | None:
    """Return the path of a file that is missing every alias of some column, or None.

    Parquet statistics let Spark skip most valid files without scanning them.
    """
    df = spark.read.schema(_build_alias_schema(aliases)).parquet(path)
    any_missing = " OR ".join(
        " AND ".join(map(_is_column_missing, fields)) for fields in aliases
    )
    invalid_row = df.filter(any_missing).select("_metadata.file_path").first()
    return invalid_row and invalid_row.file_path


def _get_column_aliases(spark: SparkSession, name: str) -> list[list[StructField]]:
    """Return fields for each column's canonical name and, if distinct to Spark, its header."""
    layout = LAYOUTS[name]
    normalize_case = (
        str if spark.conf.get("spark.sql.caseSensitive") == "true" else str.lower
    )
    names = {
        column: (
            (column,)
            if normalize_case(column) == normalize_case(header)
            else (column, header)
        )
        for column, header in layout.headers.items()
    }
    return [
        [_with_default(field, alias) for alias in names[field.name]]
        for field in layout.schema()
    ]


def _with_default(field: StructField, alias: str) -> StructField:
    metadata = {
        "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
    }
    return StructField(alias, field.dataType, metadata=metadata)


def _build_alias_schema(aliases: list[list[StructField]]) -> StructType:
    return StructType([field for fields in aliases for field in fields])


def _is_column_missing(field: StructField) -> str:
    return f"`{field.name}` <=> {field.metadata['EXISTS_DEFAULT']}"


def _coalesce_aliases(name: str, fields: list[StructField]) -> Column:
    branches = " ".join(
        f"WHEN NOT {_is_column_missing(field)} THEN `{field.name}`" for field in fields
    )
    error_message = to_sql_literals(
        f"a file of extract {name} lacks the column {fields[-1].name}"
    )
    return expr(f"CASE {branches} ELSE raise_error({error_message}) END").alias(
        fields[0].name
    )


def _resolve_stored_names(name: str, columns: list[str]) -> list[str]:
    if missing := _find_missing_headers(name, columns):
        raise ExtractError(
            f"extract {name} lacks the columns {missing}; it has {columns}"
        )
    return [
        canonical if canonical in columns else header
        for canonical, header in LAYOUTS[name].headers.items()
    ]


def _find_missing_headers(name: str, columns: list[str]) -> list[str]:
    headers = LAYOUTS[name].headers
    return [
        header
        for canonical, header in headers.items()
        if not {canonical, header} & set(columns)
    ]
