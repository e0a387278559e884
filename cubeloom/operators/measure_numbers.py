"""Dictionary-encode long measure names as integers while facts are shuffled and sorted."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, map_from_arrays, when

from cubeloom.axes import MEASURE_AXIS

MEASURE_NO = "_measure_no"


def encode_measures(facts: DataFrame, names: Collection[str]) -> DataFrame:
    """Replace the given measure names with order-preserving codes in :data:`MEASURE_NO`.

    Other measures keep their name and get a null code. Names are searched in the order given.
    """
    sorted_names = sorted(names)
    code_by_name = map_from_arrays(
        lit(list(names)).cast("array<string>"),
        lit([sorted_names.index(name) for name in names]).cast("array<int>"),
    )
    encoded = facts.withColumn(MEASURE_NO, code_by_name[col(MEASURE_AXIS)])
    return encoded.withColumn(MEASURE_AXIS, when(isnull(MEASURE_NO), col(MEASURE_AXIS)))


def decode_measures(facts: DataFrame, names: Collection[str]) -> DataFrame:
    """Restore measure names encoded by :func:`encode_measures` with the same ``names``."""
    decoded_name = lit(sorted(names)).cast("array<string>")[col(MEASURE_NO)]
    return facts.withColumn(MEASURE_AXIS, coalesce(MEASURE_AXIS, decoded_name)).drop(
        MEASURE_NO
    )
