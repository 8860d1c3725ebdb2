"""Monitoring dashboard panels and reports on their underlying counters."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from hairline.functions.times import HOUR, MINUTE, SECOND, floor_to
from hairline.operators import timeseries
from hairline.operators.exposition import label_text
from hairline.operators.requests import COUNTER_NAMES
from hairline.operators.timeseries import SERIES_KEYS, Grid
from hairline.runtime import materialise

DISK_BUSY = "node_disk_io_time_seconds_total"
CPU_TIME = "node_cpu_seconds_total"
HTTP_REQUESTS = "promhttp_metric_handler_requests_total"
MEMORY_AVAILABLE = "node_memory_MemAvailable_bytes"
MEMORY_TOTAL = "node_memory_MemTotal_bytes"

# (inclusive lower bound, colour) pairs in ascending order. Values below the first bound are green.
MEMORY_THRESHOLDS = ((50, "yellow"), (75, "orange"), (100, "red"))
COUNTER_THRESHOLDS = ((80, "red"),)

LINE_KEYS = ("job", "instance", "label_text")


@dataclass(frozen=True)
class Panel:
    """A dashboard panel: a sample filter and the aggregation that turns time slots into data points.

    Each point is keyed by `keys` and eval_at. `value` names the column to plot.
    """

    name: str
    metrics: tuple[str, ...]
    window: int
    keys: tuple[str, ...]
    value: str
    evaluate: Callable[[DataFrame, Grid, int], DataFrame]
    roll_up: Callable[[DataFrame, Column], DataFrame] = timeseries.counter_slots
    label_filter: str = "true"

    def shows(self) -> Column:
        return col("metric").isin(*self.metrics) & expr(self.label_filter)

    def title(self) -> Column:
        """Return the dashboard title. Each service counter gets its own panel, named after the metric."""
        return (col("metric") if "metric" in self.keys else lit(self.name)).alias(
            "panel"
        )

    def line(self) -> list[Column]:
        """Return the LINE_KEYS columns, using an empty string for keys the panel aggregates away."""
        return [
            col(column) if column in self.keys else lit("").alias(column)
            for column in LINE_KEYS
        ]

    def points(self, samples_df: DataFrame, grid: Grid = Grid()) -> DataFrame:
        return self.evaluate(
            self.roll_up(samples_df.filter(self.shows()), grid.slot()),
            grid,
            self.window,
        )


def _eval_at() -> Column:
    return timestamp_micros("t").alias("eval_at")


def _line_key_columns() -> list[Column | str]:
    return ["job", "instance", label_text().alias("label_text")]


def _rate_per_series(slots: DataFrame, grid: Grid, window: int) -> DataFrame:
    rate = col("increase") / (window / SECOND)
    return timeseries.increases(slots, grid, window).select(
        *_line_key_columns(), _eval_at(), rate.alias("rate")
    )


def _increase_per_job(slots: DataFrame, grid: Grid, window: int) -> DataFrame:
    by_job = timeseries.increases(slots, grid, window).groupBy("job", _eval_at())
    return by_job.agg(count("*").alias("n_series"), F.sum("increase").alias("requests"))


def _rate_per_job(slots: DataFrame, grid: Grid, window: int) -> DataFrame:
    rate = col("requests") / (window / SECOND)
    return (
        _increase_per_job(slots, grid, window).withColumn("rate", rate).drop("requests")
    )


def _cpu_usage_per_host(slots: DataFrame, grid: Grid, window: int) -> DataFrame:
    by_host = timeseries.instant_rates(slots, grid, window).groupBy(
        "instance", _eval_at()
    )
    return by_host.agg(
        count("*").alias("n_series"), (100 - 100 * avg("rate")).alias("cpu_pct")
    )


def _memory_usage_percent(slots: DataFrame, grid: Grid, window: int) -> DataFrame:
    """Compute memory usage in percent, pairing the two gauges in a single aggregation to avoid a join."""

    def latest_value(metric: str) -> Column:
        return max_by("last", when(col("metric") == metric, col("slot")))

    by_host = grid.expand(slots, window).groupBy("job", "instance", "label_set", "t")
    gauges_df = by_host.agg(
        latest_value(MEMORY_AVAILABLE).alias("available"),
        latest_value(MEMORY_TOTAL).alias("total"),
    )
    paired_df = gauges_df.filter("available IS NOT NULL AND total IS NOT NULL")
    return paired_df.select(
        *_line_key_columns(),
        _eval_at(),
        expr("100 * (1 - try_divide(available, total)) AS memory_pct"),
    )


def _latest_value_per_series(slots: DataFrame, grid: Grid, window: int) -> DataFrame:
    sample_cols = (
        timestamp_micros("last_at").alias("sampled_at"),
        col("last").alias("reading"),
    )
    return timeseries.latest_values(slots, grid, window).select(
        "metric", *_line_key_columns(), _eval_at(), *sample_cols
    )


DISK_IO_RATE = Panel(
    "disk_io_rate", (DISK_BUSY,), 5 * MINUTE, LINE_KEYS, "rate", _rate_per_series
)
REQUESTS_LAST_HOUR = Panel(
    "requests_last_hour",
    (HTTP_REQUESTS,),
    HOUR,
    ("job",),
    "requests",
    _increase_per_job,
)
HTTP_REQUEST_RATE = Panel(
    "http_request_rate", (HTTP_REQUESTS,), MINUTE, ("job",), "rate", _rate_per_job
)
CPU_USAGE = Panel(
    name="cpu_usage",
    metrics=(CPU_TIME,),
    label_filter="try_element_at(labels, 'mode') = 'idle'",
    window=5 * MINUTE,
    keys=("instance",),
    value="cpu_pct",
    evaluate=_cpu_usage_per_host,
)
MEMORY_USAGE = Panel(
    name="memory_usage",
    metrics=(MEMORY_AVAILABLE, MEMORY_TOTAL),
    window=5 * MINUTE,
    keys=LINE_KEYS,
    value="memory_pct",
    evaluate=_memory_usage_percent,
    roll_up=timeseries.gauge_slots,
)
SERVICE_COUNTERS = Panel(
    name="service_counters",
    metrics=COUNTER_NAMES,
    window=5 * MINUTE,
    keys=("metric", *LINE_KEYS),
    value="reading",
    evaluate=_latest_value_per_series,
    roll_up=timeseries.gauge_slots,
)
DASHBOARD_PANELS = (
    DISK_IO_RATE,
    CPU_USAGE,
    REQUESTS_LAST_HOUR,
    HTTP_REQUEST_RATE,
    MEMORY_USAGE,
    SERVICE_COUNTERS,
)


def is_dashboard_sample() -> Column:
    """Return a predicate matching samples used by at least one panel."""
    return reduce(operator.or_, (panel.shows() for panel in DASHBOARD_PANELS))


def dashboard_points(samples_df: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Compute panel, LINE_KEYS, eval_at and value for every data point in a single scan of the samples."""
    return dashboard_points_from_slots(
        materialise(
            timeseries.counter_slots(
                samples_df.filter(is_dashboard_sample()), grid.slot()
            )
        ),
        grid,
    )


def dashboard_points_from_slots(slots: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Compute dashboard_points from samples already rolled up into the grid's time slots."""

    def evaluate_panel(panel: Panel) -> DataFrame:
        points_df = panel.evaluate(
            slots.filter(col("metric").isin(*panel.metrics)), grid, panel.window
        )
        return points_df.select(
            panel.title(), *panel.line(), "eval_at", col(panel.value).alias("value")
        )

    return reduce(DataFrame.unionByName, map(evaluate_panel, DASHBOARD_PANELS)).filter(
        "value IS NOT NULL"
    )


def summarize_lines(points_df: DataFrame) -> DataFrame:
    """Compute the dashboard legend statistics, with one row per plotted line in each panel."""
    return points_df.groupBy("panel", *LINE_KEYS).agg(
        count("*").alias("points"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        F.max("eval_at").alias("last_at"),
        max_by("value", "eval_at").alias("latest_value"),
    )


def threshold_colour(value: Column, thresholds: Sequence[tuple[float, str]]) -> Column:
    return coalesce(
        *(
            when(value >= lower_bound, colour)
            for lower_bound, colour in reversed(thresholds)
        ),
        lit("green"),
    )


def latest_samples(samples_df: DataFrame) -> DataFrame:
    """Return sampled_at and reading of the latest finite sample per metric and LINE_KEYS. Supports streaming input."""
    latest_sample = F.max(
        struct(timestamp_micros("at").alias("sampled_at"), "reading")
    ).alias("newest")
    latest_df = (
        timeseries.finite_samples(samples_df)
        .groupBy(*_line_key_columns(), "metric")
        .agg(latest_sample)
    )
    return latest_df.select("job", "instance", "metric", "label_text", "newest.*")


def last_values(samples_df: DataFrame) -> DataFrame:
    """Return the latest value and its threshold colour for the memory gauge and the service counters."""
    counters_df = latest_samples(samples_df.filter(SERVICE_COUNTERS.shows()))
    counters_df = counters_df.selectExpr(
        "metric AS panel", *LINE_KEYS, "reading AS latest_value"
    )
    memory_df = MEMORY_USAGE.points(samples_df).filter("memory_pct IS NOT NULL")
    memory_df = memory_df.groupBy(
        lit(MEMORY_USAGE.name).alias("panel"), *LINE_KEYS
    ).agg(max_by("memory_pct", "eval_at").alias("latest_value"))
    value = col("latest_value")
    return counters_df.withColumn(
        "band", threshold_colour(value, COUNTER_THRESHOLDS)
    ).unionByName(
        memory_df.withColumn("band", threshold_colour(value, MEMORY_THRESHOLDS))
    )


def _increase_per_minute(samples_df: DataFrame) -> DataFrame:
    return timeseries.with_cross_slot_growth(
        timeseries.counter_slots(samples_df, floor_to(col("at"), MINUTE))
    )


def counter_resets(samples_df: DataFrame) -> DataFrame:
    """Compute each counter's reset count and its total increase, adjusted for resets."""
    per_minute_df = _increase_per_minute(
        samples_df.filter(col("metric").endswith("_total"))
    )
    totals_df = per_minute_df.groupBy(*SERIES_KEYS).agg(
        F.sum("samples").alias("n_samples"),
        F.sum("resets").alias("n_resets"),
        timestamp_micros(F.max("last_reset_at")).alias("last_reset_at"),
        F.sum("growth").alias("total_growth"),
    )
    return totals_df.select(
        "metric",
        *_line_key_columns(),
        "n_samples",
        "n_resets",
        "last_reset_at",
        "total_growth",
    )


def hourly_failures(samples_df: DataFrame) -> DataFrame:
    """Count failed and flagged predictions per replica and UTC hour.

    Failures are computed as requests minus successes because the service never increments its failure counter.
    """
    metric_by_column = {
        "requests": "inference_requests_total",
        "successes": "successful_predictions_total",
        "feedbacks": "feedbacks_total",
    }
    per_minute_df = _increase_per_minute(
        samples_df.filter(col("metric").isin(*metric_by_column.values()))
    )
    by_hour = per_minute_df.groupBy(
        "instance", timestamp_micros(floor_to(col("slot"), HOUR)).alias("hour_start")
    )
    sums = (
        expr(f"sum(if(metric = '{metric}', growth, 0)) AS {name}")
        for name, metric in metric_by_column.items()
    )
    hourly_df = by_hour.agg(*sums)
    failures = col("requests") - col("successes")
    return hourly_df.withColumns(
        {"failures": failures, "failure_share": try_divide(failures, col("requests"))}
    )
