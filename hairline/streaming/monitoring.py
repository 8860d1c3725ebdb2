"""Streaming queries over metric scrapes and metric samples."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from hairline.functions.times import HOUR, MINUTE, ceil_to, floor_to
from hairline.operators.exposition import parse_scrapes
from hairline.operators.panels import Panel, latest_samples
from hairline.operators.timeseries import Grid, is_finite
from hairline.plans.workspace import Workspace
from hairline.runtime import (
    create_local_df,
    materialise,
    materialise_join_side,
    run_concurrently,
)
from hairline.sources.inputs import SCHEMAS
from hairline.sources.table import Table
from hairline.streaming.batches import start_foreach_batch

_MAX_NAMED_HOURS = 48


def get_latest_samples_table(workspace: Workspace) -> Table:
    schema = "job string, instance string, metric string, label_text string, sampled_at timestamp, reading double"
    return Table(
        workspace.root / "latest_samples",
        schema,
        ["job", "instance", "metric", "label_text"],
    )


def stream_latest_samples(
    workspace: Workspace, scrapes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest finite sample of each series into the latest samples table. State is one row per series."""
    table = get_latest_samples_table(workspace)
    latest_df = latest_samples(parse_scrapes(scrapes))
    return start_foreach_batch(
        latest_df,
        workspace,
        "latest_samples",
        lambda batch_df, _: table.upsert(batch_df),
        interval,
        "update",
    )


class LivePanel:
    """An incrementally updated panel table that matches the batch result over all samples, in any arrival order.

    A late sample can change any point whose window contains it, so samples are retained, partitioned by hour.
    Each micro-batch recomputes only the affected points, using only the relevant hours and targets.
    Duplicate samples do not change any point, so replaying a micro-batch is idempotent.
    """

    def __init__(self, workspace: Workspace, panel: Panel):
        self._workspace = workspace
        self._panel = panel
        self._targets = [key for key in panel.keys if key != "label_text"]
        self._history = workspace.root / f"{panel.name}_samples"
        schema = panel.points(
            create_local_df(workspace.spark, [], SCHEMAS["metric_samples"])
        ).schema
        schema_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        self.table = Table(
            workspace.root / panel.name, schema_ddl, [*panel.keys, "eval_at"]
        )

    def start(self, samples: DataFrame, interval: str | None = None) -> StreamingQuery:
        panel_samples = samples.filter(self._panel.shows() & is_finite())
        return start_foreach_batch(
            panel_samples,
            self._workspace,
            self._panel.name,
            lambda batch_df, _: self._add(batch_df),
            interval,
        )

    def _add(self, batch_df: DataFrame) -> None:
        if self._history.exists():
            self._keep(batch_df)
            self.table.upsert(self._revised_points(batch_df))
        else:
            points_df = self._panel.points(batch_df)
            run_concurrently(
                self._workspace.spark,
                lambda: self._keep(batch_df),
                lambda: self.table.upsert(points_df),
            )

    def _keep(self, batch_df: DataFrame) -> None:
        with_hour_df = batch_df.withColumn("hour", floor_to(unix_micros("ts"), HOUR))
        with_hour_df.write.mode("append").partitionBy("hour").parquet(
            self._history.path
        )

    def _revised_points(self, batch_df: DataFrame) -> DataFrame:
        window = self._panel.window
        slot = ceil_to(unix_micros("ts"), MINUTE)
        batch_slots = materialise(
            batch_df.select(*self._targets, slot.alias("slot")).distinct()
        )
        affected_points = (
            Grid().expand(batch_slots, window).select(*self._targets, "t").distinct()
        )
        window_slots = expr(f"sequence(t - {window - MINUTE}, t, {MINUTE})")
        required_slots = affected_points.select(
            *self._targets, explode(window_slots).alias("slot")
        )
        required_slots = materialise_join_side(required_slots.distinct())
        samples = (
            self._read_slots(required_slots)
            .withColumn("slot", slot)
            .join(required_slots, required_slots.columns, "left_semi")
        )
        affected_points = materialise_join_side(
            affected_points.select(
                *self._targets, timestamp_micros("t").alias("eval_at")
            )
        )
        return self._panel.points(samples).join(
            affected_points, affected_points.columns, "left_semi"
        )

    def _read_slots(self, slots: DataFrame) -> DataFrame:
        """Read the stored samples covering these slots.

        A small number of hourly partitions is read by explicit path; a backfill scans its entire time range.
        """
        spark = self._workspace.spark
        hours = explode(
            array(floor_to(col("slot") - 1, HOUR), floor_to(col("slot"), HOUR))
        )
        hour_ranges = (
            slots.select("slot", hours.alias("hour"))
            .groupBy("hour")
            .agg(F.min("slot") - MINUTE, F.max("slot"))
        )
        if (
            len(collected_ranges := hour_ranges.take(_MAX_NAMED_HOURS + 1))
            > _MAX_NAMED_HOURS
        ):
            history_df = spark.read.schema(
                f"{SCHEMAS['metric_samples']}, hour bigint"
            ).parquet(self._history.path)
            return history_df.filter(
                col("hour").between(
                    *hour_ranges.agg(F.min("hour"), F.max("hour")).first()
                )
            ).drop("hour")
        hour_ranges = [
            row
            for row in collected_ranges
            if (self._history / f"hour={row.hour}").exists()
        ]
        if not hour_ranges:
            return create_local_df(spark, [], SCHEMAS["metric_samples"])
        partition_paths = [
            (self._history / f"hour={row.hour}").path for row in hour_ranges
        ]
        time_filters = (
            expr(f"ts BETWEEN timestamp_micros({start}) AND timestamp_micros({end})")
            for _, start, end in hour_ranges
        )
        return (
            spark.read.schema(SCHEMAS["metric_samples"])
            .parquet(*partition_paths)
            .filter(reduce(operator.or_, time_filters))
        )
