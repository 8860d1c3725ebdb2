"""Seeded, exact-size sampling per class: samples, class caps and the stratified split."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, row_number, struct, when

from hairline.functions.labels import LABELS, map_label
from hairline.operators.ranking import top_n_per_group, hash_bucket, shuffle_key
from hairline.runtime import create_local_df

SEED = 42


class ClassDraw:
    """Selects the first k files of each class in a seeded random order.

    Selecting the first k requires only the k-th key, not a full ranking. A histogram of the keys (at most
    MAX_BUCKETS rows per class) identifies the bucket containing it, and only that bucket is sorted.
    Sampling is then a plain filter, so image data is never shuffled or joined.
    """

    def __init__(self, files: DataFrame, purpose: str, seed: int = SEED):
        path_hash = shuffle_key(purpose, seed, "path")
        self.key = struct(path_hash.alias("hash"), col("path"))
        self._keys = files.select(
            "label", hash_bucket(path_hash).alias("bucket"), self.key.alias("key")
        )
        self._histogram = sorted(
            self._keys.groupBy("label", "bucket").count().collect()
        )
        self.sizes = [
            sum(count for row_label, _, count in self._histogram if row_label == label)
            for label in LABELS
        ]

    def class_size(self) -> Column:
        return map_label(col("label"), self.sizes).cast("bigint")

    def among_first(self, *quotas: Sequence[int]) -> list[Column]:
        """Return one predicate per quota (a count k per label) that selects the first k files of each class."""
        cutoffs = {
            (label, quota[label])
            for quota in quotas
            for label in LABELS
            if 0 < quota[label] < self.sizes[label]
        }
        cutoff_keys = self._keys_at(cutoffs)

        def in_quota(label: int, count: int) -> Column:
            return (
                self.key <= cutoff_keys[label, count]
                if (label, count) in cutoffs
                else lit(count > 0)
            )

        return [
            map_label(col("label"), [in_quota(label, quota[label]) for label in LABELS])
            for quota in quotas
        ]

    def _keys_at(self, ranks: set[tuple[int, int]]) -> dict[tuple[int, int], Column]:
        if not ranks:
            return {}
        positions = {self._place(label, rank): (label, rank) for label, rank in ranks}
        candidates = (
            self._keys.filter(
                col("bucket").isin([bucket for _, bucket, _ in positions])
            )
            .withColumn(
                "place",
                row_number().over(Window.partitionBy("label", "bucket").orderBy("key")),
            )
            .filter(
                col("place").isin(
                    [rank_in_bucket for _, _, rank_in_bucket in positions]
                )
            )
        )
        keys = {
            (row.label, row.bucket, row.place): row.key for row in candidates.collect()
        }
        return {
            rank: struct(
                lit(keys[pos].hash).cast("bigint").alias("hash"),
                lit(keys[pos].path).alias("path"),
            )
            for pos, rank in positions.items()
        }

    def _place(self, label: int, rank: int) -> tuple[int, int, int]:
        """Convert a rank within a class to (label, bucket, rank within that bucket)."""
        for row_label, bucket, count in self._histogram:
            if row_label == label:
                if rank <= count:
                    return label, bucket, rank
                rank -= count
        raise ValueError("The rank lies beyond the class.")


def allocate_proportional_quotas(sizes: Sequence[int], total: int) -> list[int]:
    """Allocate `total` across classes by size using the largest remainder method. Ties go to the lower label."""
    allocations = [divmod(size * total, sum(sizes) or 1) for size in sizes]
    unallocated = total - sum(base_quota for base_quota, _ in allocations)
    rounded_up_labels = sorted(
        range(len(sizes)), key=lambda label: -allocations[label][1]
    )[:unallocated]
    return [
        base_quota + (label in rounded_up_labels)
        for label, (base_quota, _) in enumerate(allocations)
    ]


def split_quotas(
    sizes: Sequence[int], val: float, test: float
) -> tuple[list[int], list[int]]:
    """Return the train and val quotas per class. Val and test are held out together, then split from each other."""
    val_frac = Fraction(str(val))
    test_frac = Fraction(str(test))
    if min(val_frac, test_frac) < 0 or not 0 < val_frac + test_frac < 1:
        raise ValueError(
            "The shares of val and test must not be negative and must sum to between 0 and 1."
        )
    n_holdout = math.ceil(sum(sizes) * (val_frac + test_frac))
    train = allocate_proportional_quotas(sizes, sum(sizes) - n_holdout)
    holdout = [size - quota for size, quota in zip(sizes, train)]
    return train, allocate_proportional_quotas(
        holdout, n_holdout - math.ceil(n_holdout * test_frac / (val_frac + test_frac))
    )


def split_name(sampler: ClassDraw, val: float = 0.1, test: float = 0.1) -> Column:
    """Assign train, val or test in exact proportions per class. Few files change split as the dataset grows."""
    train_quotas, val_quotas = split_quotas(sampler.sizes, val, test)
    in_train, in_train_or_val = sampler.among_first(
        train_quotas, [sum(pair) for pair in zip(train_quotas, val_quotas)]
    )
    return when(in_train, "train").when(in_train_or_val, "val").otherwise("test")


def sample_per_class(files: DataFrame, count: int = 9, seed: int = SEED) -> DataFrame:
    """Sample up to `count` random files from each class for a contact sheet.

    Sampling reads only paths. The sampled files are then fetched with a path filter, so the scan can skip most content.
    """
    sort_keys = [shuffle_key("samples", seed, "path"), "path"]
    sampled = top_n_per_group(
        files.select("label", "path"), ["label"], sort_keys, count
    )
    class_sizes = files.groupBy("label").agg(F.count("*").alias("class_files"))
    sampled_rows = [
        row.asDict() for row in sampled.join(broadcast(class_sizes), "label").collect()
    ]
    path_filter = reduce(
        operator.or_, (col("path") == row["path"] for row in sampled_rows), lit(False)
    )
    metadata = create_local_df(
        files.sparkSession,
        sampled_rows,
        "label int, slot int, class_files bigint, path string",
    )
    contents = files.filter(path_filter).select("path", "content")
    return contents.join(broadcast(metadata), "path").select(
        *metadata.columns, "content"
    )
