"""Counter and gauge arithmetic over metric samples.

A series is identified by metric, job, instance and label set. Panels are evaluated at each multiple t
of a step, over the samples in (t - window, t].

Samples are first pre-aggregated into *slots*: one row per series and short time bucket. This work is
partitioned by time as well as by series, so a high-volume series causes no task skew, and downstream
per-series operations see one row per slot regardless of the sample count. Windows are assigned by
exploding slots, never by a range join. Times are epoch microseconds until a result is returned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
)

from hairline.functions.times import MINUTE, SECOND, ceil_to
from hairline.operators.exposition import label_set
from hairline.runtime import with_expensive_column

SERIES_KEYS = ("metric", "job", "instance", "label_set")
# Per-slot aggregates required by the panels.
SUMMARY_SCHEMA = (
    "samples bigint, first_at bigint, first double, last_at bigint, last double, "
    "second_last_at bigint, second_last double, lost double, resets bigint"
)
# A sample takes a few bytes in a file or a shuffle, but about 200 bytes in a task that groups or sorts it.
_SAMPLES_PER_TASK = 400_000


@dataclass(frozen=True)
class Grid:
    """Evenly spaced evaluation times. Windows are whole minutes, so a slot never crosses a window boundary."""

    step: int = MINUTE

    @property
    def slot_width(self) -> int:
        return math.gcd(self.step, MINUTE)

    def slot(self) -> Column:
        """Return the end of the slot (end - width, end] that contains a sample."""
        return ceil_to(col("at"), self.slot_width)

    def times(self, start: Column, end: Column) -> Column:
        """Return the evaluation times in [start, end) as an array."""
        first_time = ceil_to(start, self.step)
        return when(
            first_time < end, sequence(first_time, end - 1, lit(self.step))
        ).otherwise(array())

    def expand(self, slots: DataFrame, window: int) -> DataFrame:
        """Explode each slot into one row per evaluation time `t` whose window contains it."""
        return slots.withColumn(
            "t", explode(self.times(col("slot"), col("slot") + window))
        )


def is_finite(column_name: str = "reading") -> Column:
    return (col(column_name) > -math.inf) & (col(column_name) < math.inf)


def finite_samples(samples: DataFrame) -> DataFrame:
    """Return the series keys, `at` and reading of each sample with a finite reading."""
    return samples.filter(is_finite()).select(
        "metric",
        "job",
        "instance",
        label_set().alias("label_set"),
        unix_micros("ts").alias("at"),
        "reading",
    )


def gauge_slots(samples: DataFrame, slot: Column) -> DataFrame:
    """Return the latest sample (last_at, last) per series and slot, breaking timestamp ties by the larger reading."""
    latest = F.max(struct(col("at").alias("last_at"), col("reading").alias("last")))
    slots = (
        finite_samples(samples)
        .groupBy(slot.alias("slot"), *SERIES_KEYS)
        .agg(latest.alias("newest"))
    )
    return slots.select("slot", *SERIES_KEYS, "newest.*")


def counter_slots(samples: DataFrame, slot: Column) -> DataFrame:
    """Return the gauge_slots columns plus counter aggregates: first and second-to-last samples, growth and resets.

    A reset is a reading lower than the previous one; `lost` sums the readings immediately before each reset.

    Samples are counted first so that larger inputs get more partitions rather than larger ones. They are repartitioned
    before deduplication: nearly all are distinct, so map-side aggregation would buffer everything a scan task reads.
    """
    n_tasks = max(
        samples.sparkSession.sparkContext.defaultParallelism,
        math.ceil(samples.count() / _SAMPLES_PER_TASK),
    )
    partitioned = finite_samples(samples).repartition(n_tasks, "at", *SERIES_KEYS)
    deduped = (
        partitioned.groupBy("at", *SERIES_KEYS)
        .agg(F.max("reading").alias("reading"))
        .withColumn("slot", slot)
    )
    slot_window = Window.partitionBy("slot", *SERIES_KEYS).orderBy("at")
    lagged = deduped.repartition(n_tasks, "slot", *SERIES_KEYS).withColumns(
        {
            "before_at": lag("at").over(slot_window),
            "before": lag("reading").over(slot_window),
        }
    )
    agg_exprs = (
        "count(*) AS samples",
        "min(at) AS first_at",
        "min_by(reading, at) AS first",
        "max(at) AS last_at",
        "max_by(reading, at) AS last",
        "max(before_at) AS second_last_at",
        "max_by(before, at) AS second_last",
        "coalesce(sum(if(reading < before, reading, reading - before)), 0) AS growth",
        "sum(if(reading < before, before, 0)) AS lost",
        "count_if(reading < before) AS resets",
        "max(at) FILTER (WHERE reading < before) AS last_reset_at",
    )
    return lagged.groupBy("slot", *SERIES_KEYS).agg(*map(expr, agg_exprs))


def _with_adjacent_slots(slots: DataFrame) -> DataFrame:
    """Add the previous slot's last sample (before_at, before) and next_slot within each series."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("slot")
    return slots.withColumns(
        {
            "before_at": lag("last_at").over(series_window),
            "before": lag("last").over(series_window),
            "next_slot": lead("slot").over(series_window),
        }
    )


def _slot_valid_until(window: int) -> Column:
    return least("next_slot", col("slot") + window)


def _explode_latest_slots(
    slots_with_next: DataFrame, grid: Grid, window: int
) -> DataFrame:
    """Explode each slot into one row per time `t` at which it is its series' latest slot in the window."""
    return slots_with_next.withColumn(
        "t", explode(grid.times(col("slot"), _slot_valid_until(window)))
    )


def latest_values(slots: DataFrame, grid: Grid, window: int) -> DataFrame:
    """Return the latest sample (last_at, last) in the window for each series and t."""
    return _explode_latest_slots(_with_adjacent_slots(slots), grid, window).select(
        *SERIES_KEYS, "t", "last_at", "last"
    )


def instant_rates(slots: DataFrame, grid: Grid, window: int) -> DataFrame:
    """Return the per-second rate between the window's last two samples for each series and t."""
    sample_pairs = _with_adjacent_slots(slots).withColumns(
        {
            "from_at": coalesce("second_last_at", "before_at"),
            "start": coalesce("second_last", "before"),
        }
    )
    latest_pairs = _explode_latest_slots(sample_pairs, grid, window).filter(
        col("from_at") > col("t") - window
    )
    rate = expr("if(last < start, last, last - start)") / (
        expr("last_at - from_at") / SECOND
    )
    return latest_pairs.select(*SERIES_KEYS, "t", rate.alias("rate"))


def increases(slots: DataFrame, grid: Grid, window: int) -> DataFrame:
    """Return the counter increase over the full window for each series and t with at least two samples.

    The delta between the first and last sample is corrected for resets and extrapolated to the window boundaries.
    A gap of at least 1.1 average sample intervals means that the series starts or ends there, so extrapolation
    is limited to half an interval. The start is never extrapolated past the point where the counter would be 0.
    """
    windows = (
        grid.expand(slots, window)
        if window == grid.slot_width
        else _merge_slots(slots, grid, window)
    )
    return _extrapolate_increase(windows, window).drop("samples")


def summarize_sample_lists(df: DataFrame, time_col: str) -> DataFrame:
    """Compute the SUMMARY_SCHEMA columns per series and time from `listed`, an unordered array of (at, reading)."""
    # Readings followed by a lower one, i.e. the last value before each counter reset.
    pre_reset_readings = (
        "filter(listed.reading, (this, place) -> get(listed, place + 1).reading < this)"
    )
    summary_exprs = (
        "size(listed) AS samples",
        "listed[0].at AS first_at",
        "listed[0].reading AS first",
        "element_at(listed, -1).at AS last_at",
        "element_at(listed, -1).reading AS last",
        "try_element_at(listed, -2).at AS second_last_at",
        "try_element_at(listed, -2).reading AS second_last",
        f"aggregate({pre_reset_readings}, 0D, (so_far, reading) -> so_far + reading) AS lost",
        f"size({pre_reset_readings}) AS resets",
    )
    ordered = with_expensive_column(df, "ordered", sort_array("listed"))
    deduped = expr(
        "filter(ordered, (sample, place) -> sample.at IS DISTINCT FROM get(ordered, place + 1).at)"
    )
    return with_expensive_column(ordered, "listed", deduped).selectExpr(
        *SERIES_KEYS, time_col, *summary_exprs
    )


def increases_from_sample_lists(windows: DataFrame, window: int) -> DataFrame:
    """Compute each window's increase and `samples` count from `listed`, an unordered array of (at, reading)."""
    return _extrapolate_increase(summarize_sample_lists(windows, "t"), window)


def _extrapolate_increase(windows: DataFrame, window: int) -> DataFrame:
    def limit_gap(gap: str) -> Column:
        # Scale to whole numbers because 1.1 is not exactly representable as a double.
        return expr(
            f"if(10D * ({gap}) * (samples - 1) >= 11D * span, span / (samples - 1) / 2, {gap})"
        )

    return (
        windows.filter("samples >= 2")
        .withColumns(
            {"rise": expr("last - first + lost"), "span": expr("last_at - first_at")}
        )
        .withColumns(
            {
                "lead_in": limit_gap(f"first_at - t + {window:d}"),
                "lead_out": limit_gap("t - last_at"),
            }
        )
        .withColumn(
            "lead_in",
            expr(
                "if(rise > 0 AND first >= 0, least(lead_in, span * first / rise), lead_in)"
            ),
        )
        .selectExpr(
            *SERIES_KEYS,
            "t",
            "samples",
            "rise * (span + lead_in + lead_out) / span AS increase",
        )
    )


def _merge_slots(slots: DataFrame, grid: Grid, window: int) -> DataFrame:
    """Aggregate each window using only its earliest slot, its latest slot and any slots with a reset.

    For a steady counter, each slot is therefore exploded into two rows, however many windows contain it.
    """
    running_count = F.sum("samples").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("slot")
    )
    slot = col("slot")
    valid_until = _slot_valid_until(window)
    needed_from = expr(
        f"if(resets > 0 OR first < before, slot, before_at + {window:d})"
    )
    times = concat(
        grid.times(slot, valid_until),
        grid.times(greatest(valid_until, needed_from), slot + window),
    )
    exploded = (
        _with_adjacent_slots(slots)
        .withColumn("so_far", running_count)
        .withColumn("t", explode(times))
    )
    flagged = exploded.withColumn(
        "oldest", expr(f"before_at IS NULL OR before_at <= t - {window:d}")
    )
    agg_exprs = (
        "max(so_far) - min(so_far - samples) AS samples",
        "min(first_at) AS first_at",
        "min_by(first, slot) AS first",
        "max(last_at) AS last_at",
        "max_by(last, slot) AS last",
        "sum(lost + if(NOT oldest AND first < before, before, 0)) AS lost",
    )
    return flagged.groupBy(*SERIES_KEYS, "t").agg(*map(expr, agg_exprs))


def with_cross_slot_growth(slots: DataFrame) -> DataFrame:
    """Update growth, resets and last_reset_at with the change since the series' previous slot, regardless of age."""
    is_reset = expr("coalesce(first < before, false)")
    return _with_adjacent_slots(slots).withColumns(
        {
            "growth": expr(
                "growth + coalesce(if(first < before, first, first - before), 0)"
            ),
            "resets": col("resets") + is_reset.cast("int"),
            "last_reset_at": coalesce("last_reset_at", when(is_reset, col("first_at"))),
        }
    )
