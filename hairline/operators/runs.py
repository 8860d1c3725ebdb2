"""Views of the training runs and their metric log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnan,
    isnull,
    lag,
    map_from_entries,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from hairline.functions.encoding import is_json_object, json_number_entries
from hairline.operators.evaluation import METRICS
from hairline.operators.ranking import ROWS_PER_BUCKET, range_bucket
from hairline.runtime import materialise, with_expensive_column

EPOCH_METRICS = tuple(
    f"{split}_{metric}" for split in ("train", "val") for metric in METRICS
)
TREND_METRICS = ("test_loss", "test_accuracy", "test_f1_score")
# Deduplication order: keep the most recently logged reading, breaking ties by the larger value.
READING_ORDER = ("logged_at", "reading")


def latest_readings(metric_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return logged_at and reading of the latest entry for each key, ignoring NaN readings."""
    latest = (
        metric_log.filter(~isnan("reading"))
        .groupBy(*keys)
        .agg(F.max(struct(*READING_ORDER)).alias("latest"))
    )
    return latest.select(*keys, "latest.*")


def _pivot_metric_columns(metric_names: Sequence[str]) -> list[Column]:
    return [
        expr(f"max(reading) FILTER (WHERE metric = '{name}') AS {name}")
        for name in metric_names
    ]


def build_epoch_table(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Pivot readings to one row per run and epoch, joined with the run's parameters.

    Expects one reading per run, step and metric.
    """
    by_epoch = readings.filter(col("metric").isin(*EPOCH_METRICS)).groupBy(
        "run_id", "step"
    )
    pivoted = by_epoch.agg(*_pivot_metric_columns(EPOCH_METRICS))
    return pivoted.join(runs, "run_id", "left").select(
        "run_id", "step", "epochs", "lr", *EPOCH_METRICS
    )


def find_invalid_metrics_files(runs: DataFrame) -> DataFrame:
    problem = when(isnull("metrics_json"), "missing").otherwise("broken")
    return runs.filter(~is_json_object(col("metrics_json"))).select(
        "run_id", problem.alias("problem")
    )


def merge_metrics(runs: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Merge each run's metrics file with its latest logged test metrics. Logged values take precedence."""
    entries = runs.select(
        "run_id",
        posexplode(json_number_entries(col("metrics_json"))).alias("place", "member"),
    )
    by_metric = entries.groupBy("run_id", col("member.name").alias("metric"))
    file_metrics = by_metric.agg(max_by("member.number", "place").alias("filed"))
    logged_metrics = latest_readings(
        metric_log.filter(col("metric").startswith("test_")), ["run_id", "metric"]
    )
    merged = file_metrics.join(
        logged_metrics.join(runs, "run_id", "left_semi"), ["run_id", "metric"], "full"
    )
    return merged.selectExpr(
        "run_id",
        "metric",
        "coalesce(reading, filed) AS reading",
        "if(logged_at IS NULL, 'file', 'log') AS origin",
    )


def build_metrics_maps(runs: DataFrame, merged_metrics: DataFrame) -> DataFrame:
    """Return run_id and a map of metric name to reading for each run."""
    metrics_map = map_from_entries(
        sort_array(collect_list(struct("metric", "reading")))
    )
    run_metrics = runs.join(
        merged_metrics.groupBy("run_id").agg(metrics_map.alias("metrics")),
        "run_id",
        "left",
    )
    return run_metrics.selectExpr("run_id", "coalesce(metrics, map()) AS metrics")


def f1_trend(
    runs: DataFrame, metric_log: DataFrame, runs_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Return each tested run with its F1 change from the previous run and the running best F1, by start time.

    Runs are range-partitioned into buckets. Each bucket needs only the last run and best score of earlier buckets.
    """
    sort_keys = ("started_at", "run_id")
    readings = latest_readings(
        metric_log.filter(col("metric").isin(*TREND_METRICS)), ["run_id", "metric"]
    )
    results = (
        readings.groupBy("run_id")
        .agg(*_pivot_metric_columns(TREND_METRICS))
        .filter("test_f1_score IS NOT NULL")
    )
    tested_runs = materialise(runs.select(*sort_keys).join(results, "run_id"))
    run_struct = struct(*sort_keys, "test_f1_score")
    bucketed = with_expensive_column(
        tested_runs, "bucket", range_bucket(tested_runs, sort_keys, runs_per_bucket)
    )

    # One row per bucket, so at most MAX_BUCKETS rows are sorted in a single partition and broadcast.
    cross_bucket_window = Window.orderBy("bucket")
    bucket_stats = bucketed.groupBy("bucket").agg(
        F.max(run_struct).alias("last"), F.max("test_f1_score").alias("best")
    )
    preceding_stats = bucket_stats.select(
        "bucket",
        lag("last").over(cross_bucket_window).alias("last_before"),
        F.max("best")
        .over(cross_bucket_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("best_before"),
    )
    bucket_window = Window.partitionBy("bucket").orderBy(*sort_keys)
    previous_run = coalesce(lag(run_struct).over(bucket_window), "last_before")
    return bucketed.join(broadcast(preceding_stats), "bucket").select(
        "run_id",
        "started_at",
        *TREND_METRICS,
        previous_run["run_id"].alias("previous_run_id"),
        (col("test_f1_score") - previous_run["test_f1_score"]).alias("f1_change"),
        greatest(F.max("test_f1_score").over(bucket_window), "best_before").alias(
            "best_f1"
        ),
    )
