"""Export the cube in the planning system's extract format."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cubeloom.cube import Cube, Source
from cubeloom.functions.text import to_sql_literals
from cubeloom.functions.values import is_blank_or_zero
from cubeloom.operators.frames import union_all
from cubeloom.sources.files import FileSystem, get_input_files
from cubeloom.sources.schemas import DIMENSIONS, LAYOUTS
from cubeloom.sources.scratch import new_scratch_path

# Write dimensions first so that readers of the new cube can resolve its members.
EXPORT_ORDER = (*DIMENSIONS, "cube_analyse")


def cube_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the cube and its dimensions as seven Parquet extracts with the source headers.

    Blank and zero cells are filtered out of the cube; nothing else is dropped or altered. A rerun
    swaps in each new extract once it is fully written and archives the previous one under
    ``_superseded``. Returns a summary of the extracts as read back from storage.
    """
    cube = Cube.open(spark, source)
    target = target or new_scratch_path(spark, "export")
    summaries = []
    for step_no, name in enumerate(EXPORT_ORDER, start=1):
        source_df = cube.table(name).selectExpr(*LAYOUTS[name].columns)
        export_df = (
            source_df
            if name in DIMENSIONS
            else source_df.filter(~is_blank_or_zero("value_raw"))
        )
        written_df = _write_extract(
            export_df.toDF(*LAYOUTS[name].headers.values()), target, name
        )
        combined_df = written_df.selectExpr("true AS is_written").union(
            source_df.selectExpr("false")
        )
        summaries.append(
            combined_df.selectExpr(
                f"{to_sql_literals(name)} AS extract_name",
                f"{step_no} AS step_no",
                "count_if(is_written) AS n_rows",
                "count_if(NOT is_written) - count_if(is_written) AS n_dropped",
                f"{to_sql_literals(written_df.columns[0])} AS first_header",
                f"{to_sql_literals(written_df.columns[-1])} AS last_header",
            )
        )
    return union_all(summaries)


def _write_extract(df: DataFrame, target: str, name: str) -> DataFrame:
    spark = df.sparkSession
    fs = FileSystem(spark, target)
    path = f"{target}/{name}.parquet"
    if fs.exists(path):
        input_files = get_input_files(df)
        if input_files and fs.holds(path, input_files[0]):
            raise ValueError(
                f"cannot export {name} over the extract that it is read from"
            )
        archive_path = f"{target}/_superseded/{name}-{uuid.uuid4().hex}"
        df.write.parquet(f"{archive_path}.incoming")
        fs.move(path, archive_path)
        fs.move(f"{archive_path}.incoming", path)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
