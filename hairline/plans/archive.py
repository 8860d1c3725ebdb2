"""A versioned archive of the raw dataset that deduplicates file content and can restore any version.

Storage is plain, append-only Parquet:

- contents/pack=ID: content_md5 and content. Each push adds a pack with the content not yet stored.
- listings/NUMBER: a version's files, each with the pack that holds its content.
- versions/NUMBER: a version's summary. Written last as the commit marker; without it the version doesn't exist.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, lit, raise_error, when

from hairline.operators.joins import salted_join
from hairline.operators.versioning import summarize_listing, with_checksums
from hairline.runtime import (
    create_local_df,
    materialise,
    materialise_join_side,
    cast_to_schema,
)
from hairline.sources.files import Location
from hairline.sources.inputs import FILE_SCHEMA
from hairline.sources.writers import (
    IMAGE_CONTENT_COLUMN,
    get_current_snapshot,
    store_parquet,
    write_parquet,
)

_CONTENTS_SCHEMA = "content_md5 string, content binary, pack string"
_LISTING_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content_md5 string, pack string, stored_by int"


def _verify_checksums(files: DataFrame) -> DataFrame:
    """Add a lazy check that raises on read if content is missing or doesn't match its content_md5."""
    error = raise_error(
        format_string(
            "The content of %s is missing or doesn't match its checksum.", "path"
        )
    )
    return files.withColumn(
        "content",
        when(expr("md5(content) = content_md5"), col("content")).otherwise(error),
    )


class Archive:
    """A content-addressed archive with versions numbered from 1. Assumes a single writer at a time."""

    def __init__(self, root: Location):
        self.spark = root.spark
        self._contents, self._listings, self._versions = (
            root / name for name in ("contents", "listings", "versions")
        )

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if the archive is empty."""
        return self._versions.count_numbered()

    def summary(self, version: int) -> dict:
        """Return a version's summary: version, nfiles, total_bytes and fingerprint."""
        if not 1 <= version <= self.latest_version():
            raise LookupError(f"The archive has no version {version}.")
        return json.loads(self._versions.numbered(version - 1).read_text())

    def listing(self, version: int) -> DataFrame:
        """Return a version's file listing. stored_by is the first version with the same content, under any path."""
        self.summary(version)
        snapshot = get_current_snapshot(self._listings.numbered(version - 1))
        return self.spark.read.schema(f"{_LISTING_SCHEMA}, is_new boolean").parquet(
            snapshot.path
        )

    def contents(self) -> DataFrame:
        if not self._contents.exists():
            return create_local_df(self.spark, [], _CONTENTS_SCHEMA)
        return self.spark.read.schema(_CONTENTS_SCHEMA).parquet(self._contents.path)

    def push(self, files: DataFrame) -> int:
        """Archive the files as a new version, unless they match the latest one, and return their version number.

        An interrupted push commits no version. The next push reuses any content it already stored.
        """
        files = files if "content_md5" in files.columns else with_checksums(files)
        listing = materialise(
            files.select("path", "modified_at", "size_bytes", "content_md5")
        )
        summary = summarize_listing(listing).first().asDict()
        latest = self.latest_version()
        if latest and self.summary(latest)["fingerprint"] == summary["fingerprint"]:
            return latest
        unique_files = materialise(
            listing.groupBy("content_md5").agg(F.min("path").alias("path"))
        )
        self._store_missing(files, listing, unique_files)
        self._write_listing(listing, unique_files.select("content_md5"), latest + 1)
        self._versions.numbered(latest).publish(
            json.dumps({"version": latest + 1, **summary})
        )
        return latest + 1

    def restore(self, version: int, target: Location) -> DataFrame:
        """Restore a version to a new folder as a file table that any job can use as a raw dataset, and return it.

        Only the required packs are read. Any missing or corrupt content fails the whole restore.
        """
        listing = self.listing(version)
        packs = [row.pack for row in listing.select("pack").distinct().collect()]
        contents = self.contents().filter(col("pack").isin(packs)).drop("pack")
        files = _verify_checksums(salted_join(listing, contents, "content_md5", "left"))
        write_parquet(
            cast_to_schema(files, FILE_SCHEMA), target, bulky=IMAGE_CONTENT_COLUMN
        )
        return self.spark.read.schema(FILE_SCHEMA).parquet(target.path)

    def _store_missing(
        self, files: DataFrame, listing: DataFrame, unique_files: DataFrame
    ) -> None:
        """Write content that is not yet archived to a new pack.

        The first push stores nearly every file and later pushes nearly none, so the image data is joined
        with the smaller path list: a semi join on the missing paths or an anti join on the skipped ones.
        """
        missing_paths = materialise(
            unique_files.join(self.contents(), "content_md5", "left_anti").select(
                "path"
            )
        )
        if not (missing_count := missing_paths.count()):
            return
        if 2 * missing_count <= listing.count():
            files = files.join(
                materialise_join_side(missing_paths), "path", "left_semi"
            )
        else:
            skipped_paths = listing.select("path").join(
                missing_paths, "path", "left_anti"
            )
            files = files.join(
                materialise_join_side(skipped_paths), "path", "left_anti"
            )
        pack = _verify_checksums(files).select("content_md5", "content")
        write_parquet(
            pack,
            self._contents / f"pack={uuid.uuid4().hex}",
            bulky=IMAGE_CONTENT_COLUMN,
        )

    def _write_listing(
        self, listing: DataFrame, checksums: DataFrame, version: int
    ) -> None:
        """Write a version's listing with pack and stored_by. Only the is_new partition of earlier listings is read."""
        origins = [checksums.withColumn("stored_by", lit(version))]
        origins += [
            self.listing(earlier).filter("is_new").select(origins[0].columns)
            for earlier in range(1, version)
        ]
        first_seen = (
            reduce(DataFrame.union, origins)
            .groupBy("content_md5")
            .agg(F.min("stored_by").alias("stored_by"))
        )
        lookup = materialise(
            first_seen.join(
                self.contents().select("content_md5", "pack"), "content_md5"
            )
        )
        joined = salted_join(listing, lookup, "content_md5", "left").withColumn(
            "is_new", col("stored_by") == version
        )
        store_parquet(joined, self._listings.numbered(version - 1), ["is_new"])
