"""Watermarked event-time streams with bounded state and append-only output.

They rely only on Spark's state store and exactly-once file sink. Rows that arrive behind the watermark cannot be
counted, so they are written to the same sink, marked as late. The other streams keep the full history and update
their results instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    least,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hairline.functions.times import HOUR, MINUTE, SECOND, ceil_to, floor_to
from hairline.operators.exposition import label_text
from hairline.operators.joins import get_shuffle_partitions
from hairline.operators.panels import (
    DASHBOARD_PANELS,
    DISK_BUSY,
    LINE_KEYS,
    is_dashboard_sample,
    dashboard_points_from_slots,
)
from hairline.operators.requests import FEEDBACK_ROUTE, parsed_feedback
from hairline.operators.timeseries import (
    SERIES_KEYS,
    SUMMARY_SCHEMA,
    Grid,
    finite_samples,
    increases_from_sample_lists,
    summarize_sample_lists,
)
from hairline.plans.workspace import Workspace
from hairline.runtime import (
    create_local_df,
    session_settings,
    configure_for_large_rows,
    cast_to_schema,
)
from hairline.sources.id_log import IdLog
from hairline.sources.inputs import SCHEMAS
from hairline.sources.queues import get_oldest_rows
from hairline.streaming.batches import trigger

# By default Spark filters late rows by the previous micro-batch's watermark, so results would depend on whether
# a no-data batch ran in between. These streams do not chain stateful operators, so they can use the current watermark.
_CURRENT_WATERMARK_CONFIG = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}
# The state partition count is fixed when the checkpoint is created, at which point the cluster may still be starting.
_MIN_STATE_PARTITIONS = 8
_MICROSECOND = timedelta(microseconds=1)
_MAX_WINDOW = max(panel.window for panel in DASHBOARD_PANELS)


def _format_interval(duration: timedelta) -> str:
    if duration < timedelta(0) or duration.microseconds:
        raise ValueError(f"{duration} is no whole number of seconds from 0.")
    return f"{duration // timedelta(seconds=1)} seconds"


def _get_late_rows(
    watermarked_df: DataFrame,
    event_time_col: str,
    deadline: Column,
    *columns: Column | str,
) -> DataFrame:
    """Select `columns` from rows that arrive once the watermark has reached their `deadline`, in epoch microseconds.

    Only stateful functions can access the watermark. This one stores no state, so rows can be grouped by any hash.
    """

    def filter_late_rows(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[
                batch["due"] <= 1000 * state.getCurrentWatermarkMs(), schema.names
            ]

    schema = watermarked_df.select(*columns).schema
    # Spark needs the event-time column's watermark metadata. Use a dummy value, since pandas can't represent every year.
    watermark_col = timestamp_micros(lit(0)).alias(
        "mark", metadata=watermarked_df.schema[event_time_col].metadata
    )
    bucket = pmod(
        xxhash64(*schema.names), get_shuffle_partitions(watermarked_df.sparkSession)
    )
    groups = (
        watermarked_df.select(*columns, deadline.alias("due"), watermark_col)
        .withColumn("share", bucket)
        .groupBy("share")
    )
    return groups.applyInPandasWithState(
        filter_late_rows, schema, "unused int", "append", GroupStateTimeout.NoTimeout
    )


def _watermark_samples(samples: DataFrame, delay: str) -> DataFrame:
    """Return the finite samples with a watermark on the event-time column `moment`."""
    valid_df = finite_samples(samples).dropna(subset="at")
    # Shifting samples back one microsecond turns Spark's [start, end) windows into (start, end].
    return valid_df.withColumn("moment", timestamp_micros(col("at") - 1)).withWatermark(
        "moment", delay
    )


def _deduplicate_within_partitions(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate keys within each partition, before the shuffle.

    Streaming deduplication has no map-side step and would send all duplicates of a key to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_keys = set()
        for batch in batches:
            new_key_indices = {
                value: index
                for index, value in enumerate(batch[key].to_pylist())
                if value not in seen_keys
            }
            seen_keys.update(new_key_indices)
            yield batch.take(pa.array(list(new_key_indices.values()), pa.int64()))

    configure_for_large_rows(df.sparkSession)
    return df.mapInArrow(deduplicate_batches, df.schema)


class _Sink:
    """A Parquet sink that writes a stream's results and its late rows in the same commit."""

    def __init__(
        self, workspace: Workspace, name: str, schema: str, *partition_by: str
    ):
        self._folder = workspace.root / name
        self._checkpoint = workspace.root / "streams" / name
        self._schema = f"{schema}, late boolean"
        self._partition_by = ["late", *partition_by]

    def start(
        self, on_time_df: DataFrame, late: DataFrame, interval: str | None
    ) -> StreamingQuery:
        """Start the streaming query.

        Each state store writes files in every micro-batch, so their number scales with cores, not history size.
        """
        spark = on_time_df.sparkSession
        state_partitions = min(
            get_shuffle_partitions(spark),
            max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS),
        )
        combined_df = on_time_df.withColumn("late", lit(False)).unionByName(
            late.withColumn("late", lit(True)), True
        )
        writer = (
            cast_to_schema(combined_df, self._schema)
            .writeStream.partitionBy(self._partition_by)
            .trigger(**trigger(interval))
        )
        with session_settings(
            spark,
            _CURRENT_WATERMARK_CONFIG
            | {"spark.sql.shuffle.partitions": str(state_partitions)},
        ):
            return writer.start(
                self._folder.path, "parquet", checkpointLocation=self._checkpoint.path
            )

    def read(self, late: bool) -> DataFrame:
        spark = self._folder.spark
        if not self._folder.exists():
            return create_local_df(spark, [], self._schema)
        return (
            spark.read.schema(self._schema)
            .parquet(self._folder.path)
            .where(col("late") == late)
        )


class WatermarkedRates:
    """Per-series counter rates over a sliding window, emitted each minute as the window closes.

    A window closes once a sample more than `delay` past its end has arrived. A sample contributes to those of its
    windows that are still open when it arrives. State holds only the samples of open windows.
    """

    def __init__(
        self,
        workspace: Workspace,
        metric: str = DISK_BUSY,
        window: timedelta = timedelta(minutes=5),
        delay: timedelta = timedelta(minutes=10),
    ):
        self._metric = metric
        self._window = window // _MICROSECOND
        self._delay = _format_interval(delay)
        if self._window <= 0 or self._window % MINUTE:
            raise ValueError("The window must be a whole number of minutes.")
        key_schema = ", ".join(f"{column} string" for column in LINE_KEYS)
        schema = f"{key_schema}, eval_at timestamp, n_samples bigint, rate double, ts timestamp, reading double"
        self._sink = _Sink(
            workspace,
            f"closed_rates/{metric.replace(':', '-')}_{self._window // MINUTE}m",
            schema,
        )

    def start(self, samples: DataFrame, interval: str | None = None) -> StreamingQuery:
        watermarked_df = _watermark_samples(
            samples.where(col("metric") == self._metric), self._delay
        )
        windows = watermarked_df.groupBy(
            F.window("moment", f"{self._window // MINUTE} minutes", "1 minute"),
            *SERIES_KEYS,
        )
        windowed_df = windows.agg(collect_set(struct("at", "reading")).alias("listed"))
        key_cols = "job", "instance", label_text().alias("label_text")
        rates_df = increases_from_sample_lists(
            windowed_df.withColumn("t", unix_micros("window.end")), self._window
        ).select(
            *key_cols,
            timestamp_micros("t").alias("eval_at"),
            col("samples").alias("n_samples"),
            (col("increase") / (self._window / SECOND)).alias("rate"),
        )
        late_df = _get_late_rows(
            watermarked_df,
            "moment",
            ceil_to(col("at"), MINUTE),
            *key_cols,
            "at",
            "reading",
        )
        return self._sink.start(
            rates_df, late_df.withColumn("ts", timestamp_micros("at")), interval
        )

    def rates(self) -> DataFrame:
        """Return one row per series and closed window with at least two distinct sample timestamps."""
        return self._sink.read(late=False).select(
            *LINE_KEYS, "eval_at", "n_samples", "rate"
        )

    def late_samples(self) -> DataFrame:
        """Return the samples that arrived after at least one of their windows had closed."""
        return self._sink.read(late=True).select(*LINE_KEYS, "ts", "reading")


class WatermarkedDashboard:
    """All nine dashboard panels, computed from one stream that never reads its own output. Published points are final.

    The stream aggregates each series into one-minute tumbling windows and writes one summary per window once a sample
    more than `delay` past its end has arrived. State therefore holds each pending sample once, regardless of the
    panels' window sizes, and files are added only as windows close, regardless of the trigger interval. A sample that
    arrives after its window has closed is recorded as late.
    """

    def __init__(self, workspace: Workspace, delay: timedelta = timedelta(minutes=10)):
        self._delay = _format_interval(delay)
        sample_schema = finite_samples(
            create_local_df(workspace.spark, [], SCHEMAS["metric_samples"])
        ).schema
        sample_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in sample_schema
        )
        self._sink = _Sink(
            workspace,
            "closed_minutes",
            f"{sample_ddl}, slot bigint, {SUMMARY_SCHEMA}, hour bigint",
            "hour",
        )

    def start(self, samples: DataFrame, interval: str | None = None) -> StreamingQuery:
        watermarked_df = _watermark_samples(
            samples.where(is_dashboard_sample()), self._delay
        )
        windows = watermarked_df.groupBy(F.window("moment", "1 minute"), *SERIES_KEYS)
        windowed_df = windows.agg(collect_set(struct("at", "reading")).alias("listed"))
        summaries_df = summarize_sample_lists(
            windowed_df.withColumn("slot", unix_micros("window.end")), "slot"
        )
        window_end = ceil_to(col("at"), MINUTE)
        late_df = _get_late_rows(
            watermarked_df, "moment", window_end, *SERIES_KEYS, "at", "reading"
        ).withColumn("slot", window_end)
        dfs_with_hour = (
            df.withColumn("hour", floor_to(col("slot"), HOUR))
            for df in (summaries_df, late_df)
        )
        return self._sink.start(*dfs_with_hour, interval)

    def points(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        step: timedelta = timedelta(minutes=1),
    ) -> DataFrame:
        """Return the dashboard points from `start` to `end` inclusive, up to the latest non-empty closed window.

        Only the hourly partitions within the lookback range of these points are read.
        """
        grid = Grid(step // _MICROSECOND)
        if grid.step <= 0 or grid.step % MINUTE:
            raise ValueError("The step must be a whole number of minutes.")
        summaries_df = self._sink.read(late=False)
        if start:
            summaries_df = summaries_df.where(
                col("hour") > unix_micros(lit(start)) - _MAX_WINDOW - HOUR
            )
        latest_window_end = timestamp_micros(
            lit(summaries_df.agg(F.max("slot")).first()[0]).cast("bigint")
        )
        effective_end = least(latest_window_end, lit(end).cast("timestamp"))
        points_df = dashboard_points_from_slots(
            summaries_df.where(col("hour") <= unix_micros(effective_end)), grid
        )
        return points_df.where(
            col("eval_at").between(start, effective_end)
            if start
            else col("eval_at") <= effective_end
        )

    def late_samples(self) -> DataFrame:
        """Return the samples excluded from all points because they arrived after their window had closed."""
        derived_cols = label_text().alias("label_text"), timestamp_micros("at").alias(
            "ts"
        )
        return self._sink.read(late=True).select(
            "metric", "job", "instance", *derived_cols, "reading"
        )


class WatermarkedIntake:
    """Feedback ingestion that deduplicates requests in Spark's state store, so it never reads its own output.

    A request ID stays in state until requests newer by `horizon` have arrived. A request already older than that on
    arrival can't be distinguished from a duplicate, so it is recorded as late for batch ingestion to backfill.

    Also implements Queue: promotion reads batches of accepted feedback and logs their IDs next to the sink.
    """

    def __init__(self, workspace: Workspace, horizon: timedelta = timedelta(days=1)):
        self._horizon = _format_interval(horizon)
        schema = "request_id bigint, received_at timestamp, image_data binary, label int, refusal string"
        self._sink = _Sink(workspace, "recent_intake", schema)
        self._promoted = IdLog(
            workspace.root / "recent_intake_promoted", "id bigint", "id"
        )

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        feedback_df = requests.where(col("route") == FEEDBACK_ROUTE).select(
            "request_id", "received_at", "route", "body"
        )
        feedback_df = _deduplicate_within_partitions(
            feedback_df, "request_id"
        ).withWatermark("received_at", self._horizon)
        parsed_df = parsed_feedback(
            feedback_df.dropDuplicatesWithinWatermark(["request_id"])
        )
        received_micros = unix_micros("received_at")
        late_df = _get_late_rows(
            feedback_df,
            "received_at",
            received_micros,
            "request_id",
            received_micros.alias("at"),
        )
        return self._sink.start(
            parsed_df,
            late_df.withColumn("received_at", timestamp_micros("at")),
            interval,
        )

    def accepted(self) -> DataFrame:
        """Return the valid feedback records in the feedback queue's schema."""
        valid_df = self._sink.read(late=False).where("refusal IS NULL")
        return valid_df.selectExpr(
            "request_id AS id", "image_data", "label", "received_at AS created_at"
        )

    def refused(self) -> DataFrame:
        return (
            self._sink.read(late=False)
            .where("refusal IS NOT NULL")
            .select("request_id", "received_at", "refusal")
        )

    def missed(self) -> DataFrame:
        """Return `request_id` and `received_at` for requests whose deliveries all arrived late."""
        late_df = (
            self._sink.read(late=True).select("request_id", "received_at").distinct()
        )
        return late_df.join(self._sink.read(late=False), "request_id", "left_anti")

    def size(self) -> int:
        return self.read().count()

    def oldest(self, limit: int) -> DataFrame:
        return get_oldest_rows(self.read(), limit)

    def read(self) -> DataFrame:
        return self.accepted().join(self._promoted.read(), "id", "left_anti")

    def delete(self, keys: DataFrame, tag: str = "") -> int:
        return self._promoted.append_new(keys.select("id"))
