"""Readers for image datasets stored as individual files or as a table of files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, substr, timestamp_millis

from hairline.functions.jvm import JavaSource, call_udf, flat_map
from hairline.runtime import create_local_df, materialise, observe_metrics
from hairline.sources.files import Location
from hairline.sources.inputs import FILE_SCHEMA

_RAW_FILES_SOURCE = JavaSource("LooseFiles")
_LISTING_SCHEMA = "address string, is_folder boolean, millis bigint, size_bytes bigint"
_NAME_SAMPLE_SIZE = 8
_BYTES_PER_TASK = 128 << 20
# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 64 << 10


def read_images(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Return one row per file from a DataFrame of files, a Parquet table of files or a directory tree."""
    if isinstance(source, DataFrame):
        return source
    location = Location(spark, source)
    sample_names = (
        location.some_names(_NAME_SAMPLE_SIZE) if location.is_folder() else ()
    )
    if any(name.endswith(".parquet") for name in (location.path, *sample_names)):
        return spark.read.schema(FILE_SCHEMA).parquet(location.path)
    return read_folder(location)


def read_folder(root: Location) -> DataFrame:
    """Recursively read every file under `root`, regardless of name or size, with paths relative to `root`.

    The listing is distributed and breadth-first. One task streams each directory's entry names, and the metadata
    lookups are spread across all tasks. A file is opened only if its content column is used.
    """
    if not root.is_folder():
        raise FileNotFoundError(f"{root} is no folder.")
    spark = root.spark
    cores = root.spark.sparkContext.defaultParallelism
    reader = _RAW_FILES_SOURCE.instance()
    reader.configure(spark._jsc.hadoopConfiguration())
    dirs = create_local_df(spark, [{"address": root.address()}], "address string")
    dir_count = 1
    levels = []
    total_cost = 0
    file_cost = col("size_bytes") + _FILE_OPEN_COST_BYTES
    while dir_count:
        entries = flat_map(
            dirs.repartition(min(dir_count, cores)), reader, _LISTING_SCHEMA
        )
        entries = flat_map(
            entries.repartition(cores, "address"), reader.describer(), _LISTING_SCHEMA
        )
        entries, observation = observe_metrics(
            entries, folders=count_if("is_folder"), work=F.sum(file_cost)
        )
        levels.append(materialise(entries))
        dirs = levels[-1].filter("is_folder")
        dir_count = observation.get["folders"]
        total_cost += observation.get["work"] or 0
    files = (
        reduce(DataFrame.union, levels)
        .filter("NOT is_folder")
        .repartition(max(cores, total_cost // _BYTES_PER_TASK))
    )
    return files.select(
        substr("address", lit(len(root.address().rstrip("/")) + 2)).alias("path"),
        timestamp_millis("millis").alias("modified_at"),
        "size_bytes",
        call_udf(
            "read_file", reader, "binary", col("address"), col("size_bytes")
        ).alias("content"),
    )
