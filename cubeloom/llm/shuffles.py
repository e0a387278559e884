"""Skew handling and shuffle file cleanup for corpus jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from cubeloom.operators.frames import shuffle_partitions
from cubeloom.sources.scratch import materialize

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and let Spark clean up its shuffle files.

    This bounds a job's local disk usage by its largest step instead of the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES, None)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return materialize(df)
    finally:
        if previous_value is None:
            conf.unset(_RELEASE_SHUFFLES)
        else:
            conf.set(_RELEASE_SHUFFLES, previous_value)


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup table with one row per join key.

    Every key is salted, and lookup rows are replicated only for the salts seen with their key.
    The salt is a hash of ``salt_by``, so it is stable across task retries. ``df`` is read twice.
    """
    df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(shuffle_partitions(df))))
    replicated_df = df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    return df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")
