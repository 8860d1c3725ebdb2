"""Training run history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hairline.operators import runs
from hairline.plans import history
from hairline.plans.workspace import Workspace
from hairline.sources.files import Location
from hairline.sources.inputs import read_table

# Avoid isnan: DuckDB evaluates it using Parquet min/max statistics, which exclude NaN.
NON_NAN_METRICS_SQL = "SELECT * FROM run_metrics WHERE reading::VARCHAR NOT LIKE '%nan'"

LATEST_TEST_METRICS_SQL = f"""
SELECT run_id, metric, first(reading ORDER BY logged_at DESC, reading DESC) AS logged
FROM ({NON_NAN_METRICS_SQL}) JOIN training_runs USING (run_id) WHERE starts_with(metric, 'test_') GROUP BY ALL
"""


def _read_runs_and_metrics(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "training_runs"), read_table(
        spark, folder, "run_metrics"
    )


def metrics_file_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each run's latest test metrics into the metrics file written during training."""
    return history.merge_metrics_files(
        *_read_runs_and_metrics(spark, folder), Location.scratch(spark, "metrics-files")
    )


MERGED_METRICS_SQL = f"""
WITH documents AS (
    SELECT run_id, if(json_valid(metrics_json), metrics_json, 'null')::JSON AS document FROM training_runs
), members AS (
    SELECT run_id, member.key AS metric,
        last(if(member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(member.value AS DOUBLE), NULL)
            ORDER BY member.id) AS filed
    FROM documents, LATERAL json_each(document) AS member WHERE json_type(document) = 'OBJECT' GROUP BY ALL
)
SELECT run_id, metric, coalesce(logged, filed) AS reading, if(logged IS NULL, 'file', 'log') AS origin
FROM members FULL JOIN ({LATEST_TEST_METRICS_SQL}) USING (run_id, metric)
"""


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the metric log to one row per run and epoch, joined with the run's parameters."""
    runs_df, metrics_df = _read_runs_and_metrics(spark, folder)
    return runs.build_epoch_table(
        history.upsert_readings(Workspace.scratch(spark, "run-history"), metrics_df),
        runs_df,
    )


EPOCH_TABLE_SQL = f"""
SELECT run_id, step, epochs, lr, {", ".join(f"max(kept) FILTER (metric = '{m}') AS {m}" for m in runs.EPOCH_METRICS)}
FROM (
    SELECT run_id, step, metric, first(reading ORDER BY logged_at DESC, reading DESC) AS kept FROM ({NON_NAN_METRICS_SQL})
    WHERE regexp_full_match(metric, '(train|val)_(loss|accuracy|precision|recall|f1_score)')
    GROUP BY ALL
) LEFT JOIN training_runs USING (run_id)
GROUP BY ALL
"""


def run_test_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's test metrics and the change in F1 score from the previous run."""
    return runs.f1_trend(*_read_runs_and_metrics(spark, folder))


F1_TREND_SQL = f"""
WITH results AS (
    SELECT run_id, started_at, max(logged) FILTER (metric = 'test_loss') AS test_loss,
        max(logged) FILTER (metric = 'test_accuracy') AS test_accuracy,
        max(logged) FILTER (metric = 'test_f1_score') AS test_f1_score
    FROM ({LATEST_TEST_METRICS_SQL}) JOIN training_runs USING (run_id) GROUP BY ALL
)
SELECT *, lag(run_id) OVER runs AS previous_run_id, test_f1_score - lag(test_f1_score) OVER runs AS f1_change,
    max(test_f1_score) OVER runs AS best_f1
FROM results WHERE test_f1_score IS NOT NULL WINDOW runs AS (ORDER BY started_at, run_id)
"""
