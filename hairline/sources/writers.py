"""Writers for job outputs that are fully replaced on each run: Parquet, JSON Lines and text reports.

Each run writes a new numbered snapshot under the output directory, and readers use the latest complete
snapshot. An interrupted job therefore leaves the previous snapshot current, and existing files in the
directory are never deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    md5,
    regexp_replace,
    url_decode,
    url_encode,
    when,
)

from hairline.runtime import create_local_df, observe_metrics, configure_for_large_rows
from hairline.sources.files import Location

log = logging.getLogger(__name__)

_COMPLETE_MARKER = "_COMPLETE"
_LONG_NAMES_TABLE = "_long_names/table"
_MAX_NAME_LENGTH = 72
# Uncompressed sizes.
_ROW_GROUP_BYTES = 8 << 20
_MAX_FILE_BYTES = 4 << 30


def _list_snapshots(output: Location) -> list[str]:
    return sorted(filter(str.isdecimal, output.names()), key=int, reverse=True)


@contextmanager
def new_edition(output: Location) -> Iterator[Location]:
    """Yield a new snapshot directory and commit it as the current output if the block exits without an error."""
    snapshot = output / f"{max(map(int, _list_snapshots(output)), default=0) + 1:06d}"
    yield snapshot
    (snapshot / _COMPLETE_MARKER).write()


def get_current_snapshot(output: Location) -> Location:
    """Return the latest complete snapshot, falling back to the directory itself for externally written data."""
    return next(
        (
            output / name
            for name in _list_snapshots(output)
            if (output / name / _COMPLETE_MARKER).exists()
        ),
        output,
    )


class LargeColumn(NamedTuple):
    """Write settings for a column, such as picture.rgb, whose values are far larger than Parquet's defaults assume."""

    column: str
    usual_bytes: int
    zstd_level: int = 1

    def parquet_options(self) -> dict:
        return {
            # Keep row groups small, since readers decode thousands of rows from a row group at once.
            "parquet.block.row.count.limit": max(
                1, _ROW_GROUP_BYTES // self.usual_bytes
            ),
            "parquet.page.size.row.check.min": 1,
            # With statistics enabled, the writer would keep every row group's min and max values in memory.
            f"parquet.column.statistics.enabled#{self.column}": False,
            f"parquet.enable.dictionary#{self.column}": False,
            "maxRecordsPerFile": max(1, _MAX_FILE_BYTES // self.usual_bytes),
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": self.zstd_level,
        }


IMAGE_CONTENT_COLUMN = LargeColumn("content", 8 << 10)


def write_parquet(
    rows: DataFrame,
    folder: Location,
    partition_by: Sequence[str] = (),
    bulky: LargeColumn | None = None,
) -> None:
    """Write the rows as Parquet to a new directory."""
    writer = rows.write.partitionBy(*partition_by)
    if bulky:
        configure_for_large_rows(rows.sparkSession)
        writer.options(**bulky.parquet_options())
    writer.parquet(folder.path)


def store_parquet(
    rows: DataFrame,
    output: Location,
    partition_by: Sequence[str] = (),
    bulky: LargeColumn | None = None,
) -> DataFrame:
    """Replace the output with a Parquet snapshot and return a DataFrame that reads from it."""
    with new_edition(output) as snapshot:
        write_parquet(rows, snapshot, partition_by, bulky)
    return (
        output.spark.read.schema(rows.schema)
        .parquet(snapshot.path)
        .select(*rows.columns)
    )


def write_and_read_json(
    rows: DataFrame, output: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the output with a JSON Lines snapshot and return a DataFrame that reads from it."""
    with new_edition(output) as snapshot:
        rows.write.partitionBy(*partition_by).json(
            snapshot.path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        )
    return (
        output.spark.read.schema(rows.schema).json(snapshot.path).select(*rows.columns)
    )


def write_lines(lines: DataFrame, output: Location) -> None:
    """Replace the output with UTF-8 text, rebalancing partitions to avoid small or oversized part files."""
    with new_edition(output) as snapshot:
        lines.hint("rebalance").write.text(snapshot.path)


def report_rejected_rows(
    rejected_df: DataFrame, output: Location, description: str
) -> None:
    """Write a job's rejected rows as JSON Lines and log a warning if there are any."""
    rejected_df, metrics = observe_metrics(rejected_df, count=count("*"))
    with new_edition(output) as snapshot:
        rejected_df.write.json(snapshot.path)
    if metrics.get["count"]:
        log.warning("%d %s, see %s", metrics.get["count"], description, snapshot)


def write_text_reports(lines: DataFrame, partition_col: str, output: Location) -> None:
    """Replace the output with text reports from the `line` column, one directory per `partition_col` value.

    Values too long for a directory name are replaced by their hash and recorded in a lookup table.
    """
    is_too_long = length(url_encode(partition_col)) > _MAX_NAME_LENGTH
    report_name = when(is_too_long, concat(lit("~"), md5(partition_col))).otherwise(
        url_encode(partition_col)
    )
    reports_df = lines.withColumn("report", concat(report_name, lit(".txt")))
    observed_df, metrics = observe_metrics(reports_df, hashed=count_if(is_too_long))
    with new_edition(output) as snapshot:
        observed_df.select(
            col("report").alias(partition_col), "line"
        ).write.partitionBy(partition_col).text(snapshot.path)
        if metrics.get["hashed"]:
            write_parquet(
                reports_df.filter(is_too_long)
                .select("report", partition_col)
                .distinct(),
                snapshot / _LONG_NAMES_TABLE,
            )


def read_text_reports(output: Location, partition_col: str) -> DataFrame:
    """Read the output of `write_text_reports`, returning each line with its original partition value."""
    spark = output.spark
    snapshot = get_current_snapshot(output)
    if not snapshot.matches(f"{partition_col}=*"):
        return create_local_df(spark, [], f"{partition_col} string, line string")
    lines = (
        spark.read.schema(f"line string, {partition_col} string")
        .text(snapshot.path)
        .withColumnRenamed(partition_col, "report")
    )
    partition_value = url_decode(regexp_replace("report", r"\.txt\z", ""))
    if (snapshot / _LONG_NAMES_TABLE).exists():
        lines = lines.join(
            spark.read.parquet((snapshot / _LONG_NAMES_TABLE).path), "report", "left"
        )
        partition_value = coalesce(partition_col, partition_value)
    return lines.select(partition_value.alias(partition_col), "line")
