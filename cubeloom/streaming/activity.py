"""Planner activity monitoring: hourly counts, edit sessions and closed-month alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from cubeloom.axes import MEASURE_AXIS
from cubeloom.cube import Cube
from cubeloom.functions.periods import is_month, month_index
from cubeloom.functions.values import is_blank_or_zero
from cubeloom.operators.joins import frequent_values, lookup_join
from cubeloom.operators.writes import to_writes
from cubeloom.sources.scratch import materialize
from cubeloom.sources.tables import KeyedTable
from cubeloom.streaming.runner import Pace, StreamJob

_MICROS_PER_MINUTE = 60_000_000
LATE_AFTER_MICROS = 24 * 60 * _MICROS_PER_MINUTE
SESSION_GAP_MICROS = 30 * _MICROS_PER_MINUTE

_SESSION_KEY = ("author", "session_start")
_SESSION_SCHEMA = """
    author string, session_start timestamp, session_end timestamp,
    n_updates bigint, n_imputations bigint
"""


def stream_hourly_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Count updates and clears per unit and event-time hour.

    Updates saved more than a day after they were entered are counted separately as late.
    """
    job = StreamJob(spark, source, target, pace)
    is_late = expr(
        f"unix_micros(saved_at) - unix_micros(entered_at) > {LATE_AFTER_MICROS}"
    )
    updates_df = job.read("cube_updates").select(
        "update_id",
        "entered_at",
        "organisation",
        is_late.alias("is_late"),
        is_blank_or_zero("value_raw").alias("clears"),
    )
    counts_df = (
        job.once_each(updates_df)
        .groupBy(window("entered_at", "1 hour"), "organisation")
        .agg(
            expr("count_if(NOT is_late) AS n_updates"),
            expr("count_if(NOT is_late AND clears) AS n_clears"),
            expr("count_if(is_late) AS n_late"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    return job.upsert("hourly_activity", counts_df, ["window_start", "organisation"])


def stream_edit_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Sessionize each author's updates, splitting on inactivity gaps longer than 30 minutes.

    Updates are pre-aggregated per author into 30-minute slots, which are too short to contain a
    session gap, and the slots are then merged into sessions. This lets a late update merge two
    sessions by filling a slot, and avoids skew from authors who import in bulk. Each micro-batch
    updates the session table, which :func:`read_stored_sessions` can read at any time.
    """
    job = StreamJob(spark, source, target, pace)
    keys = ["author", "slot", "imputation"]
    updates_df = job.read("cube_updates").select(
        "update_id", "entered_at", "author", "imputation"
    )
    slots_df = (
        job.once_each(updates_df.filter("author IS NOT NULL"))
        .withColumn(
            "slot", expr(f"floor(unix_micros(entered_at) / {SESSION_GAP_MICROS})")
        )
        .groupBy(*keys)
        .agg(
            expr("min(entered_at) AS first_entry"),
            expr("max(entered_at) AS last_entry"),
            expr("count(*) AS n_updates"),
        )
    )
    slot_table = KeyedTable(spark, job.path("session_slots"), slots_df.schema, keys)
    session_table = _get_session_table(spark, job.target)

    def upsert_sessions(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df)
        slot_table.upsert(batch_df)
        authors_df = batch_df.select("author")
        sessions_df = _sessionize(slot_table.read_matching(authors_df))
        session_table.upsert(
            _diff_sessions(session_table.read_matching(authors_df), sessions_df)
        )

    job.run(
        "session_slots",
        slots_df.writeStream.outputMode("update").foreachBatch(upsert_sessions),
    )
    return read_stored_sessions(spark, job.target)


def read_stored_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Read the sessions written by :func:`stream_edit_sessions`. Safe to call while it runs."""
    return _get_session_table(spark, target).read().filter("session_end IS NOT NULL")


def _get_session_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(spark, f"{target}/sessions", _SESSION_SCHEMA, _SESSION_KEY)


def _diff_sessions(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return new and changed sessions, plus a tombstone for each session merged into another."""
    previous_counts_df = previous_df.selectExpr(*_SESSION_KEY, "n_updates AS n_before")
    joined_df = current_df.join(previous_counts_df, list(_SESSION_KEY), "full")
    return joined_df.filter("NOT n_updates <=> n_before").drop("n_before")


def _sessionize(slots_df: DataFrame) -> DataFrame:
    over_clause = "OVER (PARTITION BY author ORDER BY slot)"
    gap_expr = f"unix_micros(opened) - unix_micros(lag(closed) {over_clause})"
    session_numbers_df = (
        slots_df.groupBy("author", "slot")
        .agg(expr("min(first_entry) AS opened"), expr("max(last_entry) AS closed"))
        .selectExpr(
            "author", "slot", f"{gap_expr} > {SESSION_GAP_MICROS} AS follows_pause"
        )
        .selectExpr(
            "author", "slot", f"count_if(follows_pause) {over_clause} AS session_no"
        )
    )
    return (
        lookup_join(slots_df, session_numbers_df, ["author", "slot"], "inner")
        .groupBy("author", "session_no")
        .agg(
            expr("min(first_entry) AS session_start"),
            expr("max(last_entry) AS session_end"),
            expr("sum(n_updates) AS n_updates"),
            expr("count(DISTINCT imputation) AS n_imputations"),
        )
        .drop("session_no")
    )


def stream_closed_month_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Append an alert, addressed to the project manager, for each write to a closed month.

    In a Production version, a month is closed if it precedes the version's closing month.
    """
    job = StreamJob(spark, source, target, pace)
    cube = Cube.open(spark, source)
    versions_df = cube.closing_versions().filter("type_version = 'Production'")
    alert_cols = (
        "update_id",
        "author",
        "version_fpm",
        "periode",
        "imputation",
        MEASURE_AXIS,
        "value_num",
    )
    months_back = month_index("currentmonth") - month_index("periode")
    monthly_writes_df = to_writes(job.read("cube_updates")).filter(is_month("periode"))
    backdated_df = (
        lookup_join(monthly_writes_df, versions_df, ["version_fpm"], "inner")
        .filter("periode < currentmonth")
        .select(*alert_cols, months_back.alias("months_back"))
    )
    alerts_df = lookup_join(
        job.once_each(backdated_df),
        cube.members("imputation", "cdp"),
        ["imputation"],
        hot_values=lambda: frequent_values(cube.updates, "imputation"),
    )
    return job.append("alerts", alerts_df)
