"""Exact row numbering that scales to groups of any size.

A window partitioned by class or split would sort a third of the data in one task. Instead, the sort order is
split into buckets; rows are numbered within each bucket and offset by the row count of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    from_json,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from hairline.runtime import broadcast_if_small, with_expensive_column

_BUCKET_BITS = 13
MAX_BUCKETS = 1 << _BUCKET_BITS
ROWS_PER_BUCKET = 4096

# Oversample to limit skew: with one sampled key per bucket, the largest would be about ten times the average.
_SAMPLES_PER_BUCKET = 4
_OFFSET_ROW_BYTES = 64
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def shuffle_key(namespace: str, seed: int, *columns: Column | str) -> Column:
    """Hash the columns into a seeded, deterministic random sort key. Different namespaces give independent orders."""
    return xxhash64(lit(f"{namespace}:{seed}"), *columns)


def hash_bucket(key: Column) -> Column:
    """Return an order-preserving bucket ID for a shuffle_key. Hashes are uniform, so the high bits suffice."""
    return shiftright(key, 64 - _BUCKET_BITS)


def range_bucket(
    df: DataFrame, order_cols: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET
) -> Column:
    """Return a bucket ID for any ascending order by binary search over fewer than MAX_BUCKETS sampled boundaries.

    The sample only affects load balancing. Boundaries are embedded in the plan as a literal, so retried tasks see
    the same buckets. They cover all sort columns, so a hot value in the leading column is also split across buckets.
    """
    sort_key = struct(*order_cols)
    keys_df = df.select(sort_key.alias("key"))
    sample_df = keys_df.sample(min(1.0, _SAMPLES_PER_BUCKET / rows_per_bucket), seed=0)
    sample_df = sample_df.orderBy(xxhash64("key")).limit(
        _SAMPLES_PER_BUCKET * (MAX_BUCKETS - 1)
    )
    boundary_keys = F.filter(
        sort_array(collect_list("key")),
        lambda _, index: (index + 1) % _SAMPLES_PER_BUCKET == 0,
    )
    n_boundaries, boundaries_json = sample_df.agg(
        size(boundary_keys), to_json(boundary_keys, _MICROSECOND_TIMESTAMP_OPTIONS)
    ).first()
    boundaries = sort_array(
        from_json(
            lit(boundaries_json),
            ArrayType(keys_df.schema["key"].dataType),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
    )

    def binary_search_step(bucket: Column, stride: Column) -> Column:
        return when(
            try_element_at(boundaries, bucket + stride) <= sort_key, bucket + stride
        ).otherwise(bucket)

    strides = [1 << bit for bit in range(n_boundaries.bit_length(), -1, -1)]
    return aggregate(lit(strides), lit(0), binary_search_step)


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    max_groups: int | None = None,
) -> DataFrame:
    """Add a one-based row_no and the group size, group_rows.

    `order_cols` must define a total order, and `bucket` must be non-decreasing in that order.
    The input is scanned twice. With a known bound on the number of groups, it is shuffled only once.
    """
    partition_cols = ["bucket", *group_cols]
    bucketed_df = with_expensive_column(df, "bucket", bucket)
    # This window runs over one row per bucket, so each group has at most MAX_BUCKETS rows.
    running_window = Window.partitionBy(*group_cols).orderBy("bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*partition_cols)
        .agg(count("*").alias("size"))
        .select(
            *partition_cols,
            (F.sum("size").over(running_window) - col("size")).alias("rows_before"),
            F.sum("size").over(group_window).alias("group_rows"),
        )
    )
    if max_groups is not None:
        offsets_df = broadcast_if_small(
            offsets_df, max_groups * MAX_BUCKETS * _OFFSET_ROW_BYTES
        )
    row_no = col("rows_before") + F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    return bucketed_df.join(offsets_df, partition_cols).select(
        *df.columns, row_no.alias("row_no"), "group_rows"
    )


def with_range_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    max_groups: int | None = None,
) -> DataFrame:
    """Apply with_row_numbers using range buckets, for sort keys with an unknown distribution.

    The input is scanned three times, so pass a table or a checkpointed DataFrame.
    """
    return with_row_numbers(
        df,
        group_cols,
        order_cols,
        range_bucket(df, [*group_cols, *order_cols]),
        max_groups,
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first n rows per group, ranked in `slot`. Spark pushes the limit down ahead of the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("slot", row_number).filter(col("slot") <= n)
