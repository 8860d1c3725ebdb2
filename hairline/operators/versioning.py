"""Fingerprints and diffs of file listings (path, content_md5, size_bytes)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    count,
    expr,
    isnull,
    md5,
    octet_length,
    substring,
    when,
)


def with_checksums(files: DataFrame) -> DataFrame:
    """Compute content_md5 and size_bytes from the content column."""
    return files.withColumns(
        {
            "content_md5": md5("content"),
            "size_bytes": octet_length("content").cast("bigint"),
        }
    )


def summarize_listing(listing: DataFrame, *group_cols: str) -> DataFrame:
    """Return nfiles, total_bytes and a fingerprint of the (path, content_md5) pairs, overall or per group.

    Each pair is hashed and the hashes are summed, so the result is order-independent and allows partial aggregation.
    """
    hashed = listing.select(
        *group_cols, "size_bytes", md5(concat("content_md5", "path")).alias("pair")
    )
    hash_sums = (
        F.sum(conv(substring("pair", start, 16), 16, 10).cast("decimal(28, 0)"))
        for start in (1, 17)
    )
    return hashed.groupBy(*group_cols).agg(
        count("*").alias("nfiles"),
        expr("coalesce(sum(size_bytes), 0) AS total_bytes"),
        md5(concat_ws(":", count("*"), *hash_sums)).alias("fingerprint"),
    )


def diff_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the added, deleted and modified paths. Modifications are detected by checksum only."""
    before = old.selectExpr("path", "content_md5 AS old_md5", "size_bytes AS old_size")
    after = new.selectExpr("path", "content_md5 AS new_md5", "size_bytes AS new_size")
    change_type = (
        when(isnull("old_md5"), "added")
        .when(isnull("new_md5"), "deleted")
        .otherwise("modified")
    )
    changed = before.join(after, "path", "full").filter(
        "old_md5 IS DISTINCT FROM new_md5"
    )
    return changed.select(
        "path",
        change_type.alias("change_type"),
        "old_md5",
        "old_size",
        "new_md5",
        "new_size",
    )
