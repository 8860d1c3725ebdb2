"""Assign manifest rows to the batches a data loader would produce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from hairline.operators.ranking import (
    hash_bucket,
    with_range_row_numbers,
    shuffle_key,
    with_row_numbers,
)
from hairline.operators.sampling import SEED

BATCH_SIZE = 32
MANIFEST_ORDER = ("line_no", "path")


def _batch_no(batch_size: int) -> Column:
    """Return the zero-based batch number, or null for rows in an incomplete final batch."""
    return expr(
        f"if(row_no <= group_rows - group_rows % {batch_size:d}, (row_no - 1) div {batch_size:d}, NULL)"
    )


def assign_ordered_batches(
    manifest_df: DataFrame,
    group_cols: Sequence[str],
    batch_size: int = BATCH_SIZE,
    max_groups: int | None = None,
) -> DataFrame:
    """Add row_no and batch_no in manifest order within each group."""
    numbered_df = with_range_row_numbers(
        manifest_df, group_cols, MANIFEST_ORDER, max_groups
    )
    return numbered_df.withColumn("batch_no", _batch_no(batch_size)).drop("group_rows")


def assign_shuffled_batches(
    manifest_df: DataFrame,
    epochs: Sequence[int],
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Replicate each row per epoch and add row_no and batch_no, shuffling each epoch independently."""
    exploded_df = manifest_df.withColumn("epoch", explode(lit(list(epochs))))
    keyed_df = exploded_df.withColumn(
        "draw", shuffle_key("epoch", seed, "epoch", "path")
    )
    numbered_df = with_row_numbers(
        keyed_df, ["epoch"], ["draw", "path"], hash_bucket(col("draw")), len(epochs)
    )
    return numbered_df.withColumn("batch_no", _batch_no(batch_size)).drop(
        "draw", "group_rows"
    )
