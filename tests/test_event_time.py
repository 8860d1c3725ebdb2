"""Tests for watermarked streams: output, state eviction and late data reporting."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from hairline.operators.panels import (
    DASHBOARD_PANELS,
    DISK_BUSY,
    DISK_IO_RATE,
    dashboard_points,
)
from hairline.runtime import session_settings
from hairline.sources.inputs import read_table, read_table_stream
from hairline.streaming.event_time import (
    WatermarkedDashboard,
    WatermarkedRates,
    WatermarkedIntake,
)
from tests.support.odd_rows import make_request_body
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    append_stream_file,
    collect_by_key,
    collect_dicts,
)

HOUR_SECONDS = 3600
METRICS = sorted({metric for panel in DASHBOARD_PANELS for metric in panel.metrics})


def sample(second, value=None, metric=DISK_BUSY):
    return (
        "host:9100",
        "node",
        metric,
        [("device", "sda")],
        timestamp_at(second),
        second % 1000 if value is None else value,
    )


def make_dashboard_samples(seconds):
    """Build one series per dashboard metric, with a counter reset every 1,000 seconds."""
    labels = [("mode", "idle")]
    return [
        ("host:80", "node", name, labels, timestamp_at(second), 1 + second % 1000)
        for second in seconds
        for name in METRICS
    ]


def make_feedback_request(request_id, second, body=None):
    return (
        request_id,
        timestamp_at(second),
        None,
        "/feedback/",
        body or make_request_body(b"picture", correct_label=1),
        None,
    )


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@pytest.fixture
def catch_up(spark, tmp_path):
    """Return a function that starts or restarts a streaming job and processes each input batch as a micro-batch."""

    def run_stream(job, table, *batches, transform=lambda df: df):
        for rows in batches:
            append_stream_file(tmp_path, table, rows)
        # The file source orders files by modification time, so set distinct times to avoid ties.
        for mtime, path in enumerate(
            sorted((tmp_path / f"{table}.parquet").iterdir()), 1
        ):
            os.utime(path, (mtime, mtime))
        query = job.start(
            transform(read_table_stream(spark, str(tmp_path), table, files_per_batch=1))
        )
        query.awaitTermination()
        return query

    return run_stream


def test_closed_windows_match_batch_and_are_evicted_from_state(
    spark, new_workspace, catch_up, tmp_path
):
    job = WatermarkedRates(new_workspace())
    state_sizes = []
    for start in range(0, 3 * HOUR_SECONDS, HOUR_SECONDS):
        rows = [sample(second) for second in range(start, start + HOUR_SECONDS, 15)]
        noise_rows = [
            *rows[:9],
            sample(start + 30, -1.0),
            sample(start + 45, 5000.0),
            sample(9 * HOUR_SECONDS, float("nan")),
        ]
        state_sizes.append(
            count_state_rows(
                catch_up(
                    job,
                    "metric_samples",
                    [*rows, *noise_rows, sample(9 * HOUR_SECONDS, 1, "other")],
                )
            )
        )
    expected_df = DISK_IO_RATE.points(
        read_table(spark, str(tmp_path), "metric_samples")
    )
    assert_same_rows(
        job.rates().drop("n_samples"),
        expected_df.filter(col("eval_at") < timestamp_at(3 * HOUR_SECONDS - 615)),
    )
    assert state_sizes == [15, 15, 15] and job.late_samples().isEmpty()


@pytest.mark.parametrize("back_to_back", [True, False])
def test_late_sample_counts_only_in_open_windows(new_workspace, catch_up, back_to_back):
    """A window closes only once a sample's event time is strictly greater than its end plus the watermark delay."""
    job = WatermarkedRates(
        new_workspace(),
        "jobs:total",
        window=timedelta(minutes=2),
        delay=timedelta(seconds=300),
    )
    batches = [[10, 20, 70, 360], [30, 360.000001], [40, 60, 60.000001], [2000]]
    batches = [
        [sample(second, metric="jobs:total") for second in seconds]
        for seconds in batches
    ]
    for batch_group in [batches] if back_to_back else zip(batches):
        catch_up(job, "metric_samples", *batch_group)
    sample_counts = {
        eval_at: row["n_samples"]
        for eval_at, row in collect_by_key(job.rates(), "eval_at").items()
    }
    assert sample_counts == {
        timestamp_at(60): 3,
        timestamp_at(120): 7,
        timestamp_at(180): 2,
        timestamp_at(420): 2,
    }
    assert sorted(row["ts"] for row in collect_dicts(job.late_samples())) == [
        timestamp_at(40),
        timestamp_at(60),
    ]


def test_higher_session_shuffle_partitions_do_not_add_state_stores(
    spark, new_workspace, catch_up
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        query = catch_up(
            WatermarkedRates(new_workspace()),
            "metric_samples",
            [sample(10), sample(20)],
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    assert {
        operator.numShufflePartitions for operator in query.lastProgress.stateOperators
    } == {8}


def test_watermarked_dashboard_matches_batch_with_bounded_state(
    spark, new_workspace, catch_up, tmp_path
):
    dashboard = WatermarkedDashboard(new_workspace())
    for seconds in (
        range(0, 2 * HOUR_SECONDS, 25),
        range(2 * HOUR_SECONDS + 420, 4 * HOUR_SECONDS, 60),
    ):
        query = catch_up(
            dashboard,
            "metric_samples",
            make_dashboard_samples([*seconds, *seconds[::7]]),
        )
        assert count_state_rows(query) == 11 * len(METRICS)
    batch_df = dashboard_points(read_table(spark, str(tmp_path), "metric_samples"))
    expected = [
        row
        for row in collect_dicts(batch_df)
        if row["eval_at"] < timestamp_at(4 * HOUR_SECONDS - 660)
    ]
    assert (
        len({row["panel"] for row in expected}) == 9
        and dashboard.late_samples().isEmpty()
    )
    assert_same_rows(dashboard.points(), expected)

    # Corrupt the first hour's files to verify partition pruning: querying the last hour must not read them.
    for file in min(
        (tmp_path / "workspace").glob("closed_minutes/late=false/hour=*")
    ).glob("*.parquet"):
        file.write_bytes(b"garbled")
    eval_times = [
        timestamp_at(second)
        for second in range(3 * HOUR_SECONDS, 3 * HOUR_SECONDS + 1801, 300)
    ]
    points_df = dashboard.points(eval_times[0], eval_times[-1], timedelta(minutes=5))
    assert_same_rows(
        points_df, [row for row in expected if row["eval_at"] in eval_times]
    )


def test_sample_in_closed_window_is_reported_late_without_changing_points(
    new_workspace, catch_up
):
    dashboard = WatermarkedDashboard(new_workspace(), delay=timedelta(minutes=5))
    seconds_by_batch = [[10, 20, 70, 361], [50, 60, 110], [2000]]
    batches = (
        [sample(second, metric="feedbacks_total") for second in seconds]
        for seconds in seconds_by_batch
    )
    catch_up(dashboard, "metric_samples", *batches)
    values_by_time = {
        eval_at: row["value"]
        for eval_at, row in collect_by_key(
            dashboard.points(end=timestamp_at(180)), "eval_at"
        ).items()
    }
    assert values_by_time == {
        timestamp_at(60): 20,
        timestamp_at(120): 110,
        timestamp_at(180): 110,
    }
    late_samples = sorted(
        (row["ts"], row["label_text"])
        for row in collect_dicts(dashboard.late_samples())
    )
    assert late_samples == [
        (timestamp_at(50), "device=sda"),
        (timestamp_at(60), "device=sda"),
    ]
    with pytest.raises(ValueError, match="whole number of minutes"):
        dashboard.points(step=timedelta(seconds=90))


def test_feedback_is_deduplicated_before_reaching_state_store(new_workspace, catch_up):
    intake = WatermarkedIntake(new_workspace())
    query = catch_up(
        intake,
        "api_requests",
        [*[make_feedback_request(1, 0)] * 25_000, make_feedback_request(2, 1)],
    )
    operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    dropped_counts = [
        operator.customMetrics["numDroppedDuplicateRows"]
        for operator in operators
        if "dedupe" in operator.operatorName
    ]
    assert dropped_counts and sum(dropped_counts) == 0 and intake.size() == 2


def test_intake_deduplicates_across_restarts_and_evicts_expired_ids(
    new_workspace, catch_up
):
    intake = WatermarkedIntake(new_workspace(), horizon=timedelta(hours=2))
    assert intake.accepted().isEmpty()
    catch_up(
        intake,
        "api_requests",
        [
            make_feedback_request(1, 0),
            make_feedback_request(1, 0),
            make_feedback_request(2, 10),
            make_feedback_request(3, 20, "{"),
        ],
    )
    catch_up(
        intake,
        "api_requests",
        [
            make_feedback_request(2, 10),
            make_feedback_request(3, 20, "{"),
            make_feedback_request(4, 5),
            make_feedback_request(5, 9 * HOUR_SECONDS),
        ],
    )
    query = catch_up(
        intake,
        "api_requests",
        [
            make_feedback_request(1, 0),
            make_feedback_request(6, 7 * HOUR_SECONDS),
            make_feedback_request(7, 7 * HOUR_SECONDS + 1e-6),
        ],
    )

    assert sorted(row.id for row in intake.accepted().collect()) == [1, 2, 4, 5, 7]
    assert collect_dicts(intake.refused()) == [
        {"request_id": 3, "received_at": timestamp_at(20), "refusal": "bad_body"}
    ]
    assert collect_dicts(intake.missed()) == [
        {"request_id": 6, "received_at": timestamp_at(7 * HOUR_SECONDS)}
    ]
    assert (
        count_state_rows(query) == 2
        and "FileSink" in query.lastProgress.sink.description
    )


def test_failed_micro_batch_is_written_exactly_once_after_restart(
    new_workspace, catch_up
):
    workspace = new_workspace()
    intake = WatermarkedIntake(workspace)

    def inject_failure(df):
        return df.filter(
            "if(request_id = 3, raise_error('stopped for the test'), true)"
        )

    with pytest.raises(Exception, match="stopped for the test"):
        catch_up(
            intake,
            "api_requests",
            [make_feedback_request(1, 0)],
            [
                make_feedback_request(1, 0),
                make_feedback_request(2, 1),
                make_feedback_request(3, 2),
            ],
            transform=inject_failure,
        )
    # Simulate an uncommitted file left behind by a task in the failed attempt.
    part_file = next(Path(workspace.root.path).rglob("part-*.parquet"))
    part_file.with_name("part-uncommitted.parquet").write_bytes(part_file.read_bytes())
    catch_up(intake, "api_requests")
    assert sorted(row.id for row in intake.accepted().collect()) == [1, 2, 3]
