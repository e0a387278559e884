"""Lookup joins that tolerate skewed join keys.

Nothing here forces a broadcast. Spark broadcasts a side whose estimated or measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cubeloom.functions.text import to_sql_literals
from cubeloom.operators.frames import shuffle_partitions
from cubeloom.sources.files import get_input_files

# With this many values salted, no other value can account for more than 0.5% of the rows.
_MAX_HOT_VALUES = 200
# Approximate number of files sampled from a large table to find hot values.
_INSPECTED_FILES = 500
# Salts are hashed to partitions, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 8

HotValues = Callable[[], Sequence[str]]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    hot_values: HotValues | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup``, keeping the columns of ``rows`` first and in order.

    The join uses copies of the join keys. Otherwise a downstream aggregation or window would
    inherit the partitioning by key, which leaves a hot key in one task and also prevents adaptive
    execution from splitting it.

    ``hot_values`` returns the frequent values of the first key. It is called only if ``lookup`` is
    too large to broadcast; rows with those values are then salted across all shuffle partitions.
    """
    temp_columns = []
    if hot_values and not fits_broadcast(lookup):
        rows, lookup = _salt(rows, lookup, keys[0], hot_values())
        keys, temp_columns = [*keys, "_salt"], ["_salt"]
    left = rows.selectExpr("*", *(f"{key} AS _probe_{key}" for key in keys))
    right = lookup.withColumnsRenamed({key: f"_match_{key}" for key in keys})
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(f"_probe_{key} {equality_op} _match_{key}" for key in keys)
    temp_columns += [f"_{side}_{key}" for side in ("probe", "match") for key in keys]
    return left.join(right, expr(condition), how).drop(*temp_columns)


def fits_broadcast(df: DataFrame, growth_factor: int = 1) -> bool:
    """Return whether the estimated size times ``growth_factor`` fits the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() * growth_factor
        <= threshold
    )


def frequent_values(rows: DataFrame, column: str) -> list[str]:
    """Return the most frequent values of a string column.

    They affect only partitioning, never results, so for a table with many files it is enough to
    sample a few hundred.
    """
    stride = len(get_input_files(rows)) // _INSPECTED_FILES
    if stride > 1:
        # File metadata is only available for rows read directly from a single table.
        with suppress(AnalysisException):
            rows = rows.filter(f"pmod(hash(_metadata.file_path), {stride}) = 0")
    counts = rows.filter(f"{column} IS NOT NULL").groupBy(column).count()
    return [
        row[column]
        for row in counts.orderBy(desc("count"), column).take(_MAX_HOT_VALUES)
    ]


def _salt(
    rows: DataFrame, lookup: DataFrame, key: str, hot_values: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt rows with a hot or null key, and replicate their matching lookup rows once per salt.

    The salt is a hash of the row, so it is deterministic across task retries. Doubles are excluded
    from the hash because the low-order bits of a sum may differ between attempts.
    """
    n_salts = _SALTS_PER_PARTITION * shuffle_partitions(rows)
    is_hot = f"{key} IS NULL OR {key} IN ({to_sql_literals(*hot_values) or 'NULL'})"
    hash_columns = ", ".join(
        f"`{name}`" for name, dtype in rows.dtypes if dtype != "double"
    )
    return (
        rows.selectExpr(
            "*",
            f"if({is_hot}, int(pmod(xxhash64({hash_columns}), {n_salts})), 0) AS _salt",
        ),
        lookup.selectExpr(
            "*", f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0))) AS _salt"
        ),
    )
