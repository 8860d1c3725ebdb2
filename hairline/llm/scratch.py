"""Materialize intermediate tables in shared storage.

Tables are written as Parquet rather than checkpointed so that Spark knows their actual size and only
broadcasts those below the session's broadcast threshold.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hairline.sources.files import Location

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _materialize(rows: DataFrame, location: Location) -> DataFrame:
    """Write rows to Parquet and read them back. Upstream shuffle files are never reused, so delete them immediately."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(location.path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(location.path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a result depends on. Its files are kept until the application exits."""
    return _materialize(rows, Location.until_exit(rows.sparkSession, "corpus") / "rows")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like `stored` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with Location.temporary(spark, "corpus") as temp_dir:
        yield lambda rows: _materialize(rows, temp_dir / str(next(table_ids)))
