"""Skew-handling operators match the reference results and distribute hot keys across tasks."""

import datetime
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from cubeloom.definitions import load_sql_definitions
from cubeloom.jobs import discover_jobs
from cubeloom.operators.components import _small_star
from cubeloom.operators.joins import frequent_values, lookup_join
from cubeloom.operators.ranking import (
    median_absolute_deviations,
    with_rank_and_cumulative_sum,
)
from cubeloom.operators.timeline import validity_spans
from cubeloom.sources.scratch import create_local_dataframe
from tests.support import (
    START,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    key_expr = (
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN string(id) ELSE 'hot' END AS key"
    )
    fact_df = spark.range(0, 60_000, numPartitions=8).selectExpr("id", key_expr)
    lookup_df = spark.range(30_000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS label"
    )
    return fact_df, lookup_df


def test_small_table_is_broadcast_without_hot_key_detection(skewed):
    joined_df = lookup_join(
        *skewed, ["key"], hot_values=lambda: pytest.fail("not needed")
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_salting_distributes_hot_key_and_preserves_result(skewed, settings):
    fact_df, lookup_df = skewed
    settings(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    joined_df = lookup_join(
        fact_df, lookup_df, ["key"], hot_values=lambda: frequent_values(fact_df, "key")
    )
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 60_000 / 4
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(lookup_df, "key", "left"), "id", "key", "label"
    )


def test_hot_key_detection_samples_input_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cubeloom.operators.joins._INSPECTED_FILES", 20)
    keys_df = spark.range(0, 160, numPartitions=40).selectExpr(
        "if(id % 4 = 0, id, -1) || '' AS key"
    )
    keys_df.write.parquet(str(tmp_path / "keys"))
    parquet_df = spark.read.parquet(str(tmp_path / "keys"))
    hot_keys = frequent_values(parquet_df, "key")
    assert hot_keys[0] == "-1"
    aggregated_df = parquet_df.groupBy("key").agg(F.max("key"))
    assert len(hot_keys) < len(frequent_values(aggregated_df, "key")) == 41


def test_skewed_join_is_split_despite_aggregation_on_join_key(skewed, settings):
    settings(
        NO_BROADCAST
        | {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    sums_df = (
        lookup_join(*skewed, ["key"]).groupBy("key").agg(F.sum("id"), F.sum("label"))
    )
    sums_df.collect()
    assert "skew=true" in get_physical_plan(sums_df)


def test_small_star_splits_high_degree_node_across_tasks(spark, settings):
    settings(
        NO_BROADCAST
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_node_expr = "60000 + if(id % 6 = 0, id, 0) AS a"
    edges_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        skewed_node_expr, "id AS b"
    )
    result_df = _small_star(edges_df.withColumn("is_moved", lit(False)), [])
    assert len(result_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "name",
    [
        "analyse_calc_build",
        "person_scorecard",
        "load_cube_csv",
        "stream_closed_month_alerts",
    ],
)
def test_jobs_match_reference_sql_with_broadcast_disabled(
    spark, unruly, settings, name
):
    settings(NO_BROADCAST)
    result_df = discover_jobs()[name](spark, unruly)
    assert_same_rows(result_df.toArrow(), run_sql(unruly, load_sql_definitions()[name]))
    assert "Broadcast" not in get_physical_plan(result_df)


@pytest.fixture(scope="module")
def samples() -> list[tuple]:
    rng = random.Random(5)
    scales = [0, 1e-4, 1, 1, 1e3, 1e12]
    groups = rng.choices(["a", "b", None], k=500)
    rows = [(group, rng.randint(-40, 40) * rng.choice(scales)) for group in groups]
    return [
        *((group, float(value)) for group, value in rows),
        ("one", 3.0),
        ("two", 1.0),
        ("two", 2.0),
    ]


def test_rank_and_cumulative_sum_per_group(spark, samples):
    rows = [*samples, ("a", None), ("a", None)]
    actual = with_rank_and_cumulative_sum(
        create_local_dataframe(spark, rows, "team string, x double"), "x", ["team"]
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        group_values = [x for team, x in samples if team == row.team]
        assert row.ranking == 1 + sum(row.x is None or x > row.x for x in group_values)
        assert row.group_sum == pytest.approx(sum(group_values))
        if row.x is not None:
            assert row.sum_at_or_above == pytest.approx(
                sum(x for x in group_values if x >= row.x)
            )


def test_median_and_mad_are_exact(spark, samples):
    result_df = median_absolute_deviations(
        create_local_dataframe(spark, samples, "team string, x double"), "x", ["team"]
    )
    expected = {}
    for group in {team for team, _ in samples}:
        group_values = [x for team, x in samples if team == group]
        median = statistics.median(group_values)
        expected[group] = (
            median,
            statistics.median(abs(x - median) for x in group_values),
        )
    assert {row.team: (row.median, row.mad) for row in result_df.collect()} == expected


def test_validity_spans_are_merged_across_time_slices(spark):
    rng = random.Random(11)
    rows, expected = [], []
    for key in range(20):
        minutes = sorted(rng.sample(range(600), rng.randrange(40)))
        timestamps = [
            None,
            *(START + datetime.timedelta(minutes=minute) for minute in minutes),
        ]
        history = [
            (rng.choice([None, 1.0, 1.0, 2.0]), timestamp) for timestamp in timestamps
        ]
        rows += [(key, *state) for state in history]
        changes = [
            state
            for i, state in enumerate(history)
            if i == 0 or state[0] != history[i - 1][0]
        ]
        end_times = [timestamp for _, timestamp in changes[1:]] + [None]
        expected += [
            (key, i + 1, *changes[i], end_time) for i, end_time in enumerate(end_times)
        ]
    history_df = create_local_dataframe(
        spark, rows, "key int, value_num double, valid_from timestamp"
    )
    spans_df = validity_spans(history_df, ["key"], crowded=spark.range(15).toDF("key"))
    actual = spans_df.orderBy("key", "state_no").toArrow().to_pylist()
    assert [tuple(row.values()) for row in actual] == expected
