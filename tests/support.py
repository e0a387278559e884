"""Test helpers for building small cubes and comparing results."""

import datetime
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cubeloom.definitions import with_shared_ctes
from cubeloom.measures import PRODUCTION
from cubeloom.sources.schemas import LAYOUTS

Record = dict[str, Any]

START = datetime.datetime(2025, 6, 2, 8, tzinfo=datetime.timezone.utc)


def make_cell(
    value: Any, measure: str | None = PRODUCTION, **coordinates: str | None
) -> Record:
    """Build a cube row. Omitted coordinates default to those of a typical base cell."""
    return {
        "periode": "2025-03",
        "version_fpm": "FPM_2025_06",
        "imputation": "P1",
        "organisation": "U1",
        "ressource": "R1",
        "indicateurs_analyse": measure,
        "value_raw": None if value is None else str(value),
    } | coordinates


def make_entry(
    update_id: int,
    offset_minutes: float,
    value: Any,
    author: str | None = "R1",
    **cell_kwargs,
) -> Record:
    """Build an entry log row, entered and saved ``offset_minutes`` after ``START``."""
    timestamp = START + datetime.timedelta(minutes=offset_minutes)
    audit_fields = {
        "update_id": update_id,
        "entered_at": timestamp,
        "saved_at": timestamp,
        "author": author,
    }
    return audit_fields | make_cell(value, **cell_kwargs)


def member(
    child: str | None, parent: str | None = "", weight: str = "1.0", **attributes
) -> Record:
    """Build a dimension row."""
    return {"parent": parent, "child": child, "weight": weight, **attributes}


def version(
    month: str, previous_version: str | None = None, **attributes: Any
) -> Record:
    """Build the dimension row for the Production version that closes ``month``."""
    month_start = datetime.datetime.strptime(month, "%Y-%m").replace(
        tzinfo=datetime.timezone.utc
    )
    defaults = {
        "currentmonth": month,
        "currentmonthvalue1": month_start.timestamp(),
        "annee": month[:4],
        "type_version": "Production",
        "previousfpm": previous_version,
    }
    return member(f"FPM_{month.replace('-', '_')}") | defaults | attributes


def to_arrow(table_name: str, rows: Iterable[Record]) -> pa.Table:
    """Convert rows to an Arrow table with the input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(LAYOUTS[table_name].schema())
    )


def to_arrow_with_source_headers(table_name: str, rows: Iterable[Record]) -> pa.Table:
    """Convert rows like ``to_arrow``, using the source planning system's column names."""
    return to_arrow(table_name, rows).rename_columns(LAYOUTS[table_name].headers)


def stored_rows(folder: Path | str) -> int:
    """Count the rows in all Parquet files under a folder, including stale files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


def write_extracts(folder: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write each input table as a single-file directory. Tables not in ``tables`` are empty."""
    for table_name in LAYOUTS:
        append_extract_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_extract_file(
    folder: Path | str, table_name: str, rows: Iterable[Record] | pa.Table
) -> None:
    """Add a file to an extract atomically, so a running stream never reads a partial file."""
    extract_dir = Path(folder) / f"{table_name}.parquet"
    extract_dir.mkdir(parents=True, exist_ok=True)
    staging_path = extract_dir / "_landing"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else to_arrow(table_name, rows), staging_path
    )
    staging_path.rename(extract_dir / f"{len(list(extract_dir.iterdir())):04d}.parquet")


def run_sql(folder: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the extracts in a folder."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in LAYOUTS:
            path = Path(folder) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')")
        return conn.sql(statement).to_arrow_table()


def run_reference_query(folder: Path | str, query: str) -> pd.DataFrame:
    """Run a DuckDB query that can reference the shared CTEs from the SQL definitions."""
    return run_sql(folder, with_shared_ctes(query)).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-10, atol=1e-7
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
