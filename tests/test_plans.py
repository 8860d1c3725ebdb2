"""Query plan checks for large inputs: scans, shuffles and avoiding recomputation."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from hairline import runtime
from hairline.models.registry import load_production_model
from hairline.operators import timeseries
from hairline.operators.sampling import ClassDraw
from hairline.queries import dataset, feedback, monitoring, replies, runs, scoring
from hairline.sources.inputs import read_table
from hairline.sources.table import Table
from tests.support.tables import create_files_df


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Simulate large inputs by disabling small-input repartitioning and automatic broadcast joins."""
    monkeypatch.setattr(runtime, "_SCAN_BYTES_PER_TASK", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def nodes(capsys):
    """Return a function that lists physical plan node descriptions, optionally filtered by node type."""

    def get_plan_nodes(df, node_pattern=""):
        df.explain("formatted")
        return re.findall(
            rf"^\(\d+\) ({node_pattern}.*?)\n\n",
            capsys.readouterr().out,
            re.MULTILINE | re.DOTALL,
        )

    return get_plan_nodes


@pytest.mark.parametrize(
    "query",
    [
        dataset.invalid_images,
        dataset.manifest_check,
        dataset.dimension_histogram,
        scoring.sampled_accuracy,
    ],
    ids=lambda query: query.__name__,
)
def test_images_are_read_once_and_never_shuffled(spark, tiny_tables, nodes, query):
    result_df = query(spark, tiny_tables)
    assert "".join(nodes(result_df)).count("read_picture(") == 1
    assert not any("content#" in exchange for exchange in nodes(result_df, "Exchange"))


def test_large_join_side_prunes_rows_with_bloom_filter_before_compute(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(runtime, "_MAX_BLOOM_WORDS", 256)
    compute_inputs = []
    left_df = spark.range(10_000)
    right_df = spark.range(0, 10_000, 10)
    assert (
        runtime.compute_and_join(
            left_df, lambda df: compute_inputs.append(df) or df, right_df, "id"
        ).count()
        == 1000
    )
    assert 1000 <= compute_inputs[0].count() < 1200


def test_score_filter_does_not_evaluate_udf_twice(spark, tiny_tables, nodes):
    assert (
        len(nodes(scoring.flag_corrections(spark, tiny_tables), "ArrowEvalPython")) == 1
    )


@pytest.mark.parametrize(
    "query",
    [dataset.class_distribution, feedback.feedback_gate],
    ids=["classes", "gate"],
)
def test_count_queries_prune_binary_columns(spark, tiny_tables, nodes, query):
    scans = nodes(query(spark, tiny_tables), "Scan parquet")
    assert scans and not any("binary" in scan for scan in scans)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (monitoring.memory_usage, 2),
        (monitoring.disk_io_rate, 3),
        (monitoring.requests_last_hour, 4),
    ],
    ids=["memory", "disk", "last hour"],
)
def test_panel_query_pushes_down_filters_and_has_no_joins(
    spark, tiny_tables, nodes, query, shuffles
):
    result_df = query(spark, tiny_tables)
    (scan,), exchanges = nodes(result_df, "Scan parquet"), nodes(result_df, "Exchange")
    assert re.search(r"PushedFilters: .*(EqualTo|In)\(metric", scan)
    assert len(exchanges) == shuffles and re.search(
        r"hashpartitioning\((at|slot|_groupingexpression)#", exchanges[0]
    )
    assert not nodes(result_df, r"\w*(?:Join|Product)")


@pytest.mark.parametrize(("count", "tasks"), [(4_000_000, 10), (40_000_000, 100)])
def test_rollup_scales_partitions_with_input_and_shuffles_before_aggregating(
    spark, nodes, count, tasks
):
    series_exprs = (
        "string(id % 2) AS metric",
        "string(id % 3) AS job",
        "string(id % 5) AS instance",
    )
    samples_df = spark.range(count).selectExpr(
        *series_exprs,
        "map('cpu', string(id % 7)) AS labels",
        "timestamp_seconds(id) AS ts",
        "double(id) AS reading",
    )
    plan_nodes = nodes(
        timeseries.counter_slots(samples_df, timeseries.Grid().slot()),
        r"(?:Exchange|\w+Aggregate|Sort)",
    )
    assert plan_nodes[0].startswith("Exchange")
    assert all(
        f", {tasks}), " in node for node in plan_nodes if node.startswith("Exchange")
    )


@pytest.mark.parametrize(
    "query",
    [
        dataset.ordered_batches,
        dataset.epoch_shuffle,
        replies.per_batch_metrics,
        runs.run_test_trend,
    ],
    ids=lambda query: query.__name__,
)
def test_ordering_windows_are_partitioned_by_bucket(spark, tiny_tables, nodes, query):
    windows = [
        node
        for node in nodes(query(spark, tiny_tables), "Window")
        if re.search("path#|started_at#", node)
    ]
    assert windows and all(
        "windowspecdefinition(bucket#" in window for window in windows
    )


def test_group_limit_is_applied_before_shuffle(spark, tiny_tables, nodes):
    limits = nodes(replies.prediction_preview(spark, tiny_tables), "WindowGroupLimit")
    assert any("Partial" in limit for limit in limits)


def test_stratified_sample_filters_without_shuffle(spark, tiny_tables, nodes):
    files_df = read_table(spark, tiny_tables, "raw_images").withColumn("label", lit(0))
    assert not nodes(
        files_df.filter(*ClassDraw(files_df, "test").among_first([7, 7])),
        r"\w*Exchange",
    )


def test_file_pruning_scans_only_files_with_matching_rows(spark, tmp_path):
    spark.range(40).repartitionByRange(4, "id").write.parquet(str(tmp_path / "a table"))
    filtered_df = runtime.filter_with_file_pruning(
        spark.read.parquet(str(tmp_path / "a table")), col("id") % 100 == 3
    )
    for pruned_file in sorted((tmp_path / "a table").glob("part-*"))[1:]:
        pruned_file.write_bytes(
            b"made-up damage, which a scan of this file would trip over"
        )
    assert (
        filtered_df.collect()
        == runtime.filter_with_file_pruning(
            spark.range(40), col("id") % 100 == 3
        ).collect()
        == [(3,)]
    )


def test_table_read_broadcasts_only_small_change_sets(
    spark, new_workspace, nodes, monkeypatch
):
    raw_table = new_workspace(
        raw=create_files_df(spark, {"positive/a": b"1", "positive/b": b"2"})
    ).raw
    raw_table.delete(create_files_df(spark, {"positive/a": b""}))
    assert nodes(raw_table.read(), "BroadcastHashJoin") and not nodes(
        raw_table.read(), "Exchange"
    )
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1)
    assert not nodes(raw_table.read(), "Broadcast")


def test_join_side_is_broadcast_only_when_measured_size_is_within_limit(
    spark, nodes, monkeypatch
):
    left_df = spark.range(100)
    keys_df = spark.range(10)
    for broadcast_limit, expected_join in (
        (1000, "BroadcastHashJoin"),
        (100, "SortMergeJoin"),
    ):
        monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_limit)
        result_df = runtime.compute_and_join(
            left_df, lambda df: df.withColumn("twice", df.id * 2), keys_df, "id"
        )
        assert nodes(
            left_df.join(runtime.materialise_join_side(keys_df), "id"), expected_join
        ) and nodes(result_df, expected_join)
        assert sorted(result_df.collect()) == [(i, 2 * i) for i in range(10)]


def test_task_retries_do_not_duplicate_rows(spark, location):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    table = Table(location, "id bigint", ["id"])
    assert (
        table.append(spark.range(50_000).mapInArrow(fail_first_attempt, "id bigint"))
        == table.read().count()
        == 50_000
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime._get_local_checkpoint_dir(SimpleNamespace(master="yarn"))
