"""Tests that streaming results match batch results despite out-of-order rows, restarts and replayed micro-batches."""

import hashlib
import json
from unittest import mock

import pytest
from pyspark.sql.streaming import DataStreamWriter
from hairline.operators import panels
from hairline.queries import monitoring as monitoring_queries
from hairline.queries.feedback import DRAIN_OUTCOMES_SQL, INTAKE_OUTCOMES_SQL
from hairline.sources.inputs import read_table, read_table_stream
from hairline.streaming import monitoring
from tests.support.odd_rows import odd_tables
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    append_stream_file,
    run_sql,
)


@pytest.fixture
def replay(spark, tmp_path):
    """Stream rows from three files, failing right after the second micro-batch so it is reprocessed on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped for the test")

        return original_foreach_batch(writer, process_then_fail)

    def run_with_restart(table_name, start_query, rows=None):
        rows = rows or odd_tables()[table_name]
        first_end = len(rows) // 3
        second_end = len(rows) - 9
        append_stream_file(tmp_path, table_name, rows[:first_end])
        append_stream_file(tmp_path, table_name, rows[first_end:second_end])
        with mock.patch.object(
            DataStreamWriter, "foreachBatch", foreach_batch_with_failure
        ):
            with pytest.raises(Exception, match="stopped for the test"):
                start_query(
                    read_table_stream(
                        spark, str(tmp_path), table_name, files_per_batch=1
                    )
                ).awaitTermination()
        append_stream_file(tmp_path, table_name, rows[second_end:])
        start_query(
            read_table_stream(spark, str(tmp_path), table_name, files_per_batch=1)
        ).awaitTermination()

    return run_with_restart


def assert_matches_sql(result_df, sql, folder):
    assert_same_rows(result_df, run_sql(sql, folder).to_pylist())


SQL_BY_PANEL = {
    panels.CPU_USAGE: monitoring_queries.CPU_USAGE_SQL,
    panels.HTTP_REQUEST_RATE: monitoring_queries.HTTP_REQUEST_RATE_SQL,
    panels.MEMORY_USAGE: monitoring_queries.MEMORY_USAGE_SQL,
    panels.REQUESTS_LAST_HOUR: monitoring_queries.REQUESTS_LAST_HOUR_SQL,
}


@pytest.mark.parametrize("panel", SQL_BY_PANEL, ids=lambda panel: panel.name)
def test_late_samples_update_panel(replay, new_workspace, odd, panel):
    live_panel = monitoring.LivePanel(new_workspace(), panel)
    reordered_samples = sorted(
        odd_tables()["metric_samples"], key=lambda row: row[2] in panel.metrics
    )
    replay("metric_samples", live_panel.start, reordered_samples)
    assert_matches_sql(live_panel.table.read(), SQL_BY_PANEL[panel], odd)
    assert next(live_panel.table.commits()).rows < live_panel.table.read().count()


def test_backfill_updates_panel(replay, new_workspace, odd, monkeypatch):
    monkeypatch.setattr(monitoring, "_MAX_NAMED_HOURS", 0)
    live_panel = monitoring.LivePanel(new_workspace(), panels.MEMORY_USAGE)
    replay("metric_samples", live_panel.start)
    assert_matches_sql(
        live_panel.table.read(), monitoring_queries.MEMORY_USAGE_SQL, odd
    )
