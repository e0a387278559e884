"""Strict parsing of cube CSV extracts that arrive as one row per line.

Spark's CSV reader applies one column order to all files and silently repairs broken quoting.
In these extracts the column order varies between files, and malformed lines must be reported
rather than repaired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_replace

from cubeloom.axes import TECHNICAL_MEMBER
from cubeloom.functions.text import to_sql_literals
from cubeloom.operators.cells import with_numeric_value
from cubeloom.operators.joins import frequent_values, lookup_join
from cubeloom.sources.schemas import CUBE

# A field is either fully quoted, with inner quotes doubled, or has no commas or quotes. Possessive
# quantifiers keep matching linear and avoid a stack overflow on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_VALID_LINE_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(CUBE.columns) - 1}}}\z"
)

UNREADABLE_STATUSES = ("no_header", "malformed")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` to every line and populate the fact table columns for 'loaded' lines.

    The status is the first match among 'no_header' (the file does not start with the cube's
    headers), 'header', 'blank', 'malformed', 'excluded' (null or technical period) and 'loaded'.
    """
    split_df = lookup_join(
        lines_df,
        _get_header_positions(lines_df),
        ["file_name"],
        hot_values=lambda: frequent_values(lines_df, "file_name"),
    ).withColumn("fields", _split_fields("line_text"))
    parsed_df = split_df.withColumns(
        {
            name: expr(_unquote_field(f"element_at(fields, at.{name})"))
            for name in CUBE.columns
        }
    ).withColumn(
        "status",
        expr(f"""CASE
                WHEN at IS NULL THEN 'no_header'
                WHEN line_no = 1 THEN 'header'
                WHEN trim(line_text) = '' THEN 'blank'
                WHEN fields IS NULL THEN 'malformed'
                WHEN periode IS NULL OR periode = {to_sql_literals(TECHNICAL_MEMBER)} THEN 'excluded'
                ELSE 'loaded'
            END"""),
    )
    fact_exprs = (
        f"if(status = 'loaded', {name}, NULL) AS {name}" for name in CUBE.columns
    )
    return with_numeric_value(
        parsed_df.selectExpr(*lines_df.columns, "status", *fact_exprs)
    )


def _get_header_positions(lines_df: DataFrame) -> DataFrame:
    """Return a struct ``at`` of 1-based cube column positions for each file with a valid header."""
    headers_df = (
        lines_df.filter("line_no = 1")
        .withColumn("header", regexp_replace("line_text", "^\N{BYTE ORDER MARK}", ""))
        .withColumn("fields", _split_fields("header"))
        .withColumn(
            "names", expr(f"transform(fields, field -> {_unquote_field('field')})")
        )
    )
    positions = ", ".join(
        f"int(array_position(names, {to_sql_literals(header)})) AS {name}"
        for name, header in CUBE.headers.items()
    )
    return (
        headers_df.selectExpr("file_name", "line_id", f"struct({positions}) AS at")
        .filter(" AND ".join(f"at.{name} > 0" for name in CUBE.columns))
        .groupBy("file_name")
        .agg(expr("min_by(at, line_id) AS at"))
    )


def _split_fields(line_col: str) -> Column:
    """Split a CSV line into fields, keeping their quotes. Malformed lines yield null."""
    return expr(f"""CASE WHEN {line_col} RLIKE r'{_VALID_LINE_PATTERN}'
            THEN regexp_extract_all({line_col} || ',', r'({_FIELD_PATTERN}),')
        END""")


def _unquote_field(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')"""
