"""Use small cubes to test the optimizations that limit disk and memory usage at scale."""

import re
import uuid
from collections import Counter
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest

from cubeloom import Cube, measures
from cubeloom.axes import STORAGE_ORDER
from cubeloom.definitions import load_sql_definitions
from cubeloom.jobs import discover_jobs
from cubeloom.operators import frames
from cubeloom.plans.maintenance.refresh import VersionedFacts
from cubeloom.plans.warehouse.tables import FACT_TABLE, WIDE_TABLE, compute_table
from cubeloom.sources.tables import StoredTable
from tests.support import (
    assert_same_rows,
    make_cell,
    member,
    get_physical_plan,
    run_sql,
    write_extracts,
)

JOBS = discover_jobs()


@pytest.fixture
def plans_run(spark, unruly, settings) -> Callable[..., list[str]]:
    """Return a job runner that captures each query's final physical plan, including writes."""
    settings(
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_latest_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    def run_job(name: str, input_dir: str = unruly) -> list[str]:
        spark.range(1).collect()
        marker_id = next(iter_latest_executions()).executionId()
        plans = []
        JOBS[name](spark, input_dir).collect()
        for execution in iter_latest_executions():
            if execution.executionId() <= marker_id:
                break
            plans.append(
                execution.physicalPlanDescription().partition("== Initial Plan ==")[0]
            )
        return plans

    return run_job


def measure_write_stage_memory(spark, job: Callable[[], object]) -> list[int]:
    """Run a job and return the peak execution memory of each stage that wrote rows."""
    tracker = spark.sparkContext.statusTracker()
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        spark.range(1).collect()
        job()
        spark.range(1).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    # Streaming queries use their own job group, so select jobs by ID between the two marker jobs.
    job_ids = tracker.getJobIdsForGroup(group_id)
    status_store = spark._jsc.sc().statusStore()
    job_infos = (
        tracker.getJobInfo(job_id) for job_id in range(min(job_ids), max(job_ids))
    )
    stages = (
        status_store.lastStageAttempt(stage_id)
        for info in job_infos
        for stage_id in info.stageIds
    )
    return [stage.peakExecutionMemory() for stage in stages if stage.outputRecords()]


def assert_shuffled_before_grouping(plan: str) -> None:
    """Assert that the cube scan feeds a shuffle with no aggregation or sort in between."""
    above_scan, scan_match, _ = plan.partition("FileScan parquet [periode#")
    _, shuffle_match, scan_stage = above_scan.rpartition("Exchange hashpartitioning")
    assert scan_match and shuffle_match
    assert not re.search(r"Aggregate|Sort ", scan_stage)


def test_reading_large_upsert_shuffles_once_by_series(spark, unruly, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    merged_df = JOBS["cube_upsert"](spark, unruly)
    [partition_keys] = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", get_physical_plan(merged_df)
    )
    assert "ressource" in partition_keys and "periode" not in partition_keys
    assert_same_rows(
        merged_df.toArrow(), run_sql(unruly, load_sql_definitions()["cube_upsert"])
    )


def test_initial_upsert_shuffles_exported_cells_once(plans_run, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = plans_run("cube_upsert")
    [load_plan] = [
        plan for plan in plans if re.search(r"RelationCommand \S*/cells/\d+-full", plan)
    ]
    assert (
        load_plan.count("Exchange") == 1 and load_plan.count("Sort [version_fpm#") == 1
    )
    [read_plan] = [plan for plan in plans if "Window [" in plan]
    assert (
        "Exchange" not in read_plan.partition("Union")[0]
        and "Bucketed: true" in read_plan
    )
    assert sum("Exchange hashpartitioning(periode#" in plan for plan in plans) == 1


def test_gated_build_shuffles_facts_once_and_computes_wide_table_once(plans_run):
    plans = plans_run("gated_build")
    assert sum("Window [" in plan for plan in plans) == 1
    fact_plans = [
        plan for plan in plans if re.search(r"Command \S*warehouse-\w+/analyse/", plan)
    ]
    assert sorted("Exchange" in plan for plan in fact_plans) == [False, True]


def test_gated_build_scans_facts_only_to_write_and_validate(
    plans_run, extracts, monkeypatch
):
    rows = [make_cell(i, ressource=f"R{i}") for i in range(8000)] + [
        make_cell(1, version_fpm=None)
    ]
    monkeypatch.setattr(frames, "TASK_BYTES", 8000)
    plans = plans_run("gated_build", extracts(cube_analyse=rows))
    scans = re.findall(r"FileScan parquet (\S*?)\[(\S*)\]", "".join(plans))
    assert sum(table.endswith(".analyse") for table, _ in scans) == 2
    assert sum("TakeOrdered" in plan for plan in plans) == 1
    [wide_plan] = [
        plan
        for plan in plans
        if re.search(r"Command \S*warehouse-\w+/analyse_calc/", plan)
    ]
    assert "Window [" in wide_plan and "Sort " not in wide_plan.partition("Window [")[0]


def test_mostly_invalid_facts_are_filtered_before_shuffle(plans_run, extracts):
    rows = [make_cell(1)] + [{"periode": "2025-03"}] * 100
    plans = plans_run("gated_build", extracts(cube_analyse=rows))
    fact_plans = [
        plan for plan in plans if re.search(r"Command \S*warehouse-\w+/analyse/", plan)
    ]
    assert "IsNotNull(version_fpm)" in fact_plans[0].partition("Exchange")[2]


def test_duplicate_detection_shuffles_once_before_aggregation(plans_run):
    [plan] = [plan for plan in plans_run("duplicate_cells") if "Aggregate" in plan]
    assert plan.count("Exchange") == 1
    assert_shuffled_before_grouping(plan)


def test_fact_write_partitions_by_version_without_sorting(spark, unruly, tmp_path):
    facts = VersionedFacts(spark, str(tmp_path))
    export_df = Cube.open(spark, unruly).rows
    original_conf = spark.conf.getAll
    assert measure_write_stage_memory(spark, lambda: facts.load(export_df)) == [0]
    assert spark.conf.getAll == original_conf


def test_labelled_cells_partition_count_scales_with_input_size(
    spark, unruly, monkeypatch
):
    input_bytes = frames.scanned_bytes(Cube.open(spark, unruly).rows)
    for n_splits in (80, 160):
        monkeypatch.setattr(frames, "TASK_BYTES", input_bytes // n_splits)
        plan = get_physical_plan(JOBS["labelled_cells"](spark, unruly))
        assert_shuffled_before_grouping(plan)
        [n_partitions] = re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
        assert int(n_partitions) > n_splits


def test_versions_are_shuffled_once_before_comparison(plans_run):
    [plan] = [plan for plan in plans_run("restated_months") if "is_this" in plan]
    assert plan.count("Exchange hashpartitioning(compared#") == 1
    assert_shuffled_before_grouping(plan)


def test_stream_ingest_partitions_by_outcome_without_sorting(spark, unruly):
    original_conf = spark.conf.getAll
    assert measure_write_stage_memory(
        spark, lambda: JOBS["stream_cube_ingest"](spark, unruly)
    ) == [0]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "name", ["warehouse_build", "catalog_columns", "table_previews"]
)
def test_build_shuffles_before_adding_columns(plans_run, name):
    plans = plans_run(name)
    [wide_plan] = [plan for plan in plans if "Window [" in plan]
    last_stage = re.split(r"Exchange \w+partitioning", wide_plan)[0]
    assert "Window [" in last_stage and last_stage.count("BroadcastHashJoin") == 3
    [fact_plan] = [plan for plan in plans if "REBALANCE" in plan]
    assert "AS value_num" in fact_plan.partition("Exchange")[0]


def find_shuffles_above_scan(plan: str, column: str) -> list[str]:
    """Return the shuffle nodes downstream of the single scan that reads ``column``."""
    shuffles_per_scan, path = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [
            (node_depth, node) for node_depth, node in path if node_depth < depth
        ] + [(depth, line)]
        if re.search(rf"FileScan parquet \S*\b{column}#", line):
            shuffles_per_scan.append([node for _, node in path if " Exchange " in node])
    [shuffles] = shuffles_per_scan
    return shuffles


@pytest.fixture
def many_members(tmp_path, unruly_rows, settings) -> str:
    """Write the dirty test cube with project and resource dimensions too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    names = [uuid.uuid5(uuid.NAMESPACE_OID, str(i)).hex for i in range(5000)]
    label_columns = {"dim_imputation": "name", "dim_ressource": "nom_complet"}
    large_dimensions = {
        table: unruly_rows[table]
        + [member(name, **{label_column: name}) for name in names]
        for table, label_column in label_columns.items()
    }
    return write_extracts(tmp_path, unruly_rows | large_dimensions)


def test_cells_are_shuffled_once_if_labels_are_too_large_to_broadcast(
    spark, many_members
):
    labelled_df = JOBS["labelled_cells"](spark, many_members)
    assert (
        len(find_shuffles_above_scan(get_physical_plan(labelled_df), "value_raw")) == 1
    )
    assert_same_rows(
        labelled_df.toArrow(),
        run_sql(many_members, load_sql_definitions()["labelled_cells"]),
    )


def test_facts_are_shuffled_once_if_projects_are_too_large_to_broadcast(
    spark, many_members
):
    name = "analyse_calc_build"
    wide_df = JOBS[name](spark, many_members)
    assert len(find_shuffles_above_scan(get_physical_plan(wide_df), "value_raw")) == 1
    assert_same_rows(
        wide_df.toArrow(), run_sql(many_members, load_sql_definitions()[name])
    )


def test_skewed_version_in_single_file_is_written_by_multiple_tasks(
    spark, extracts, tmp_path, monkeypatch
):
    row_counts = {"FPM_2025_04": 1000, "FPM_2025_05": 6000, "FPM_2025_06": 1000}
    rows = [
        make_cell(i, version_fpm=name, ressource=f"R{i}")
        for name, n_rows in row_counts.items()
        for i in range(n_rows)
    ]
    monkeypatch.setattr(frames, "TASK_BYTES", 8000)
    JOBS["warehouse_build"](
        spark, extracts(cube_analyse=rows), "large_version", str(tmp_path)
    )
    for table in ("analyse", "analyse_calc"):
        paths = (tmp_path / table).rglob("*.parquet")
        versions_per_file = [
            pq.read_table(path)["version_fpm"].to_pylist() for path in paths
        ]
        assert (
            Counter(name for versions in versions_per_file for name in versions)
            == row_counts
        )
        assert all(
            versions == sorted(versions) and len(versions) < len(rows) / 4
            for versions in versions_per_file
        )
        assert sum(len(set(versions)) > 1 for versions in versions_per_file) < len(
            row_counts
        )


@pytest.mark.parametrize("versions", [[], [None], [None, "", "A", "B", "B"]])
def test_preserves_rows_of_versions_without_dedicated_partitions(
    spark, extracts, settings, monkeypatch, versions
):
    rows = [make_cell(1, measures.REGIE_DAYS, version_fpm=name) for name in versions]
    input_dir = extracts(cube_analyse=rows)
    name = "analyse_calc_build"
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("cubeloom.operators.placement._PLACED_VERSIONS", 1)
    assert_same_rows(
        JOBS[name](spark, input_dir).toArrow(),
        run_sql(input_dir, load_sql_definitions()[name]),
    )


@pytest.mark.parametrize("name", ["catalog_columns", "table_previews"])
def test_large_build_pivots_facts_after_single_shuffle(plans_run, monkeypatch, name):
    monkeypatch.setattr(frames, "TASK_BYTES", 8000)
    [wide_plan] = [plan for plan in plans_run(name) if "Window [" in plan]
    [shuffle] = find_shuffles_above_scan(wide_plan, "value_num")
    scan_stage = wide_plan.partition(shuffle)[2].partition("FileScan")[0]
    assert not re.search(r"Aggregate|Sort ", scan_stage)


def measure_max_shuffle_bytes(df) -> int:
    """Execute ``df`` and return its largest uncompressed shuffle size. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    shuffle_sizes = []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffle_sizes.append(node.metrics().apply("dataSize").value())
    return max(shuffle_sizes)


@pytest.mark.parametrize("table", [FACT_TABLE, WIDE_TABLE])
def test_large_build_does_not_shuffle_measure_names(
    spark, extracts, settings, monkeypatch, table
):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(frames, "TASK_BYTES", 500)
    shuffle_sizes = set()
    for measure in (measures.ANNUAL_RATE, measures.USED_DAYS, "x", "x" * 100):
        cube = Cube.open(
            spark, extracts(cube_analyse=[make_cell(i, measure) for i in range(100)])
        )
        shuffle_sizes.add(
            measure_max_shuffle_bytes(compute_table(table, cube, by_version=True))
        )
    assert len(shuffle_sizes) == 1


@pytest.mark.parametrize("n_listed", [0, 3, 200])
def test_preserves_measures_with_or_without_dictionary_encoding(
    spark, unruly, monkeypatch, n_listed
):
    monkeypatch.setattr(frames, "TASK_BYTES", 8000)
    monkeypatch.setattr("cubeloom.operators.placement._LISTED_MEASURES", n_listed)
    cube = Cube.open(spark, unruly)
    partitioned_df = compute_table(FACT_TABLE, cube, by_version=True)
    assert_same_rows(
        partitioned_df.toArrow(), compute_table(FACT_TABLE, cube).toArrow()
    )


def test_edge_case_measure_names_are_written_sorted_without_row_loss(
    spark, extracts, tmp_path, monkeypatch
):
    # Synthetic measure names; none maps to a column in the wide table.
    names = ["é", "é", "e\u0301", "it's", "", None, " ", "\U0001f600", "\uffee", "Z\n"]
    rows = [make_cell(1, name, ressource=f"R{i}") for i in range(20) for name in names]
    monkeypatch.setattr(frames, "TASK_BYTES", 500)
    JOBS["warehouse_build"](spark, extracts(cube_analyse=rows), location=str(tmp_path))
    file_tables = [
        pq.read_table(path) for path in (tmp_path / FACT_TABLE).rglob("*.parquet")
    ]
    stored_names = [
        name
        for table in file_tables
        for name in table["indicateurs_analyse"].to_pylist()
    ]
    assert Counter(stored_names) == Counter(names * 20)
    sort_keys = [(axis, "ascending") for axis in STORAGE_ORDER]
    assert all(
        table.drop_null() == table.drop_null().sort_by(sort_keys)
        for table in file_tables
    )
    assert StoredTable(spark, str(tmp_path / WIDE_TABLE)).read().count() == 20
