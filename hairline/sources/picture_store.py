"""A copy of an image dataset, bucketed by path so that manifest joins never shuffle image data.

A manifest lists nearly every image, so pruning doesn't help, and a large manifest can't be broadcast. With bucketing,
only the narrow manifest rows are shuffled to the tasks that read their buckets. One store serves any number of manifests.

The store is updated incrementally. New and changed images are appended to their buckets, and removed images are
recorded as tombstones. Promoting a hundred images therefore copies only those hundred, regardless of dataset size.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    input_file_name,
    lit,
    md5,
)

from hairline.runtime import compute_and_join, get_input_bytes, materialise
from hairline.sources.catalog import create_table_if_not_exists
from hairline.sources.files import Location
from hairline.sources.writers import (
    IMAGE_CONTENT_COLUMN,
    get_current_snapshot,
    new_edition,
    store_parquet,
)

_SCHEMA = "path string, content binary, content_md5 string, stored_by int"
_VERSION_KEYS = ["path", "content_md5"]
_TOMBSTONE_SCHEMA = "outdated_path string, outdated_md5s array<string>"
_TOMBSTONE_FOLDER = "_outdated"
_BUCKETS_FILE = "_BUCKETS"
_BUCKET_BYTES_RANGE = range(256 << 10, 1 << 30)
# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000
_MAX_FILES = 200_000


def _table_name(snapshot: Location) -> str:
    return f"pictures_{hashlib.sha256(snapshot.address().encode()).hexdigest()[:24]}"


def _add_storage_metadata(files: DataFrame, write_id: int) -> DataFrame:
    return files.select(
        "path",
        "content",
        md5("content").alias("content_md5"),
        lit(write_id).alias("stored_by"),
    )


def _write(rows: DataFrame, snapshot: Location, num_buckets: int, mode: str) -> None:
    """Write the rows to the snapshot's bucketed table.

    Each task writes one file per bucket, which avoids a shuffle. The rows are repartitioned by bucket first
    only if the write would otherwise produce more than _MAX_FILES files.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    rows = (
        rows.coalesce(cores)
        if cores * num_buckets <= _MAX_FILES
        else rows.repartition(num_buckets, "path")
    )
    writer = rows.write.bucketBy(num_buckets, "path").options(
        **IMAGE_CONTENT_COLUMN.parquet_options()
    )
    writer.saveAsTable(_table_name(snapshot), "parquet", mode, path=snapshot.address())


class ImageStore:
    def __init__(self, location: Location):
        self.location = location

    def exists(self) -> bool:
        return (get_current_snapshot(self.location) / _BUCKETS_FILE).exists()

    def fill(self, files: DataFrame) -> ImageStore:
        """Run a full load, replacing the store's contents with `files`."""
        cores = files.sparkSession.sparkContext.defaultParallelism
        size = get_input_bytes(files)
        num_buckets = min(
            max(
                min(cores, 1 + size // _BUCKET_BYTES_RANGE.start),
                size // _BUCKET_BYTES_RANGE.stop,
            ),
            _MAX_BUCKETS,
        )
        with new_edition(self.location) as snapshot:
            _write(
                _add_storage_metadata(files, 1), snapshot, num_buckets, "errorifexists"
            )
            (snapshot / _BUCKETS_FILE).write(str(num_buckets))
        return self

    def update(self, files: DataFrame, recent: DataFrame | None = None) -> ImageStore:
        """Sync the store to match `files`, copying only the image versions that are not already stored.

        `recent` is an optional subset of `files` written since the last completed update. Only the path is read for
        the other files. An interrupted update must be retried before the store is read; retries create no duplicates.

        Falls back to a full load once the accumulated changes outnumber the images in the last full load, or have
        produced too many data files. This keeps the bucket count proportional to the dataset size.
        """
        if not self.exists():
            return self.fill(files)
        stored_df = self._held()
        aggs = (
            count_if(col("stored_by") == 1),
            count("*"),
            count_distinct("file"),
            F.max("stored_by"),
        )
        base_count, row_count, file_count, last_write_id = (
            stored_df.withColumn("file", input_file_name()).agg(*aggs).first()
        )

        recent = _add_storage_metadata(
            files if recent is None else recent, (last_write_id or 1) + 1
        )
        incoming_keys = materialise(recent.select(_VERSION_KEYS))
        unchanged_paths = files.select("path").join(incoming_keys, "path", "left_anti")
        live_keys = (
            self.listing()
            .select(_VERSION_KEYS)
            .join(unchanged_paths, "path", "left_semi")
            .union(incoming_keys)
        )
        stale_keys = materialise(
            stored_df.select(_VERSION_KEYS).join(live_keys, _VERSION_KEYS, "left_anti")
        )
        paths_to_copy = materialise(
            incoming_keys.join(stored_df, _VERSION_KEYS, "left_anti").select("path")
        )
        new_count = paths_to_copy.count()
        if (
            row_count - base_count + new_count + stale_keys.count() > base_count
            or file_count > 2 * _MAX_FILES
        ):
            return self.fill(files)

        snapshot = get_current_snapshot(self.location)
        if new_count:
            _write(
                compute_and_join(recent, lambda df: df, paths_to_copy, "path"),
                snapshot,
                self._buckets(),
                "append",
            )
        by_path = stale_keys.groupBy(col("path").alias("outdated_path"))
        store_parquet(
            by_path.agg(collect_set("content_md5").alias("outdated_md5s")),
            snapshot / _TOMBSTONE_FOLDER,
        )
        return self

    def read(self) -> DataFrame:
        """Return the path and content of each current image."""
        return self._current().select("path", "content")

    def listing(self) -> DataFrame:
        """Return path, content_md5 and stored_by (1 for the last full load, incremented by each appending update)."""
        return self._current().drop("content")

    def listed(self, manifest: DataFrame) -> DataFrame:
        """Inner join the manifest with the image content. A shuffle hash join avoids sorting the images."""
        return self.read().join(manifest.hint("shuffle_hash"), "path")

    def _buckets(self) -> int:
        return int((get_current_snapshot(self.location) / _BUCKETS_FILE).read_text())

    def _held(self) -> DataFrame:
        """Return the full bucketed table, including tombstoned images."""
        if not self.exists():
            raise FileNotFoundError(f"{self.location} holds no picture store.")
        snapshot = get_current_snapshot(self.location)
        create_table_if_not_exists(
            _table_name(snapshot),
            snapshot,
            _SCHEMA,
            f"CLUSTERED BY (path) INTO {self._buckets()} BUCKETS",
        )
        return snapshot.spark.table(_table_name(snapshot))

    def _current(self) -> DataFrame:
        stored_df = self._held()
        tombstone_dir = get_current_snapshot(self.location) / _TOMBSTONE_FOLDER
        if (tombstone_snapshot := get_current_snapshot(tombstone_dir)) is tombstone_dir:
            return stored_df
        tombstones = stored_df.sparkSession.read.schema(_TOMBSTONE_SCHEMA).parquet(
            tombstone_snapshot.path
        )
        # Using the checksum as a second join key would make Spark shuffle the images on both keys.
        is_deleted = expr(
            "path = outdated_path AND array_contains(outdated_md5s, content_md5)"
        )
        return stored_df.join(tombstones.hint("shuffle_hash"), is_deleted, "left_anti")
