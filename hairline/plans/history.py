"""Jobs that deduplicate and merge training run metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hairline.operators import runs
from hairline.plans.workspace import Workspace
from hairline.runtime import materialise, run_concurrently
from hairline.sources.files import Location
from hairline.sources.inputs import SCHEMAS
from hairline.sources.table import Table
from hairline.sources.writers import report_rejected_rows, write_and_read_json


def upsert_readings(workspace: Workspace, log_entries: DataFrame) -> DataFrame:
    """Upsert a batch of metric log entries into a table keyed by run, step and metric, and return the table."""
    table = Table(
        workspace.root / "readings",
        SCHEMAS["run_metrics"],
        ["run_id", "step", "metric"],
    )
    table.upsert_newer(runs.latest_readings(log_entries, table.key), runs.READING_ORDER)
    return table.read()


def merge_metrics_files(
    training_runs: DataFrame, log_entries: DataFrame, target: Location
) -> DataFrame:
    """Write each run's merged metrics as a JSON line, report unreadable files, and return the merged entries."""
    merged = materialise(runs.merge_metrics(training_runs, log_entries))
    invalid_files = runs.find_invalid_metrics_files(training_runs)
    run_concurrently(
        target.spark,
        lambda: write_and_read_json(
            runs.build_metrics_maps(training_runs, merged), target / "metrics"
        ),
        lambda: report_rejected_rows(
            invalid_files, target / "unreadable", "metrics files are missing or broken"
        ),
    )
    return merged
