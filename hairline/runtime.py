"""Spark session setup, checkpointing, and size-aware join and partitioning helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

import pyarrow as pa
from py4j.java_gateway import JavaClass
from pyspark import SparkContext, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 << 20
LARGE_ROW_CONFIG = {
    # Each task holds several off-heap copies of an Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Without this, a partitioned write first sorts and spills each task's entire output.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

_SCAN_BYTES_PER_TASK = 128 << 20
_MIN_BYTES_PER_TASK = 256 << 10
_MIN_TASKS = 16
_FIELD_OVERHEAD_BYTES = 16
_MAX_FILTER_FILES = 10_000
# Maximum number of 64-bit words in a Bloom filter, which caps its broadcast size at 32 MB.
_MAX_BLOOM_WORDS = 1 << 21
_checkpoint_dir_lock = threading.Lock()


def build_session(
    name: str = "hairline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. The defaults don't affect results, so any session will work."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Without this, a long-running stream accumulates the checkpoints of every micro-batch.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | dict(settings or {}))
        .getOrCreate()
    )


def configure_for_large_rows(spark: SparkSession) -> None:
    """Apply LARGE_ROW_CONFIG without overriding values already set on the session. Results are unaffected."""
    for name, value in LARGE_ROW_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream started inside the block keeps the overrides."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_jvm_class(name: str) -> JavaClass:
    """Look up a JVM class, for APIs PySpark doesn't expose: the file system, image decoders and JDBC transactions."""
    return getattr(SparkContext._jvm, name)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. It is shared by all executors and survives their loss."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_checkpoint_dir(sc))
    return configured_dir or sc.getCheckpointDir()


def _get_local_checkpoint_dir(sc: SparkContext) -> str:
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="hairline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next action, without a second pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def total_bytes(columns: Iterable[str]) -> Column:
    """Return an aggregate expression that estimates the in-memory broadcast size of the columns."""
    columns = list(columns)
    row_bytes = octet_length(concat_ws("", *columns)) + _FIELD_OVERHEAD_BYTES * len(
        columns
    )
    return coalesce(F.sum(row_bytes), lit(0))


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size is within the threshold, otherwise a sort-merge join."""
    return broadcast(rows) if size_bytes <= MAX_BROADCAST_BYTES else rows.hint("merge")


def _materialise_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    rows, observation = observe_metrics(rows, size=total_bytes(rows.columns))
    return materialise(rows), observation.get["size"]


def materialise_join_side(rows: DataFrame) -> DataFrame:
    """Materialise one side of a join and broadcast it if it is small, to avoid shuffling the other side."""
    return broadcast_if_small(*_materialise_with_size(rows))


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose key may be in `lookup_df`, and the rest. A broadcast Bloom filter avoids shuffling them."""
    word_index = pmod(xxhash64(key), _MAX_BLOOM_WORDS)
    mask = expr(" | ".join(f"shiftleft(1L, hash({seed}, {key}))" for seed in range(3)))
    bloom = lookup_df.groupBy(word_index.alias("bloom_word")).agg(
        bit_or(mask).alias("bloom_bits")
    )
    may_match = (word_index == col("bloom_word")) & (
        mask.bitwiseAND(col("bloom_bits")) == mask
    )
    return rows.join(broadcast(bloom), may_match, "left_semi"), rows.join(
        broadcast(bloom), may_match, "left_anti"
    )


def compute_and_join(
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    lookup_df: DataFrame,
    key: str,
) -> DataFrame:
    """Inner join `transform(rows)` with `lookup_df` without shuffling the large input rows.

    A small `lookup_df` is broadcast and joined first, so only matching rows are transformed. Otherwise the rows
    are pruned with a Bloom filter and transformed map-side, and only the results are shuffled.
    """
    lookup_df, size_bytes = _materialise_with_size(lookup_df)
    if size_bytes <= MAX_BROADCAST_BYTES:
        return transform(rows.join(broadcast(lookup_df), key))
    return transform(split_by_bloom_filter(rows, lookup_df, key)[0]).join(
        lookup_df.hint("merge"), key
    )


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's source files and checkpoints."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    Spark sizes partitions by bytes, but a megabyte of images takes seconds to process. An input whose scan
    already uses every core is returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = get_input_bytes(rows)
    if input_bytes >= cores * _SCAN_BYTES_PER_TASK:
        return rows
    return rows.repartition(
        min(cores, max(_MIN_TASKS, input_bytes // _MIN_BYTES_PER_TASK))
    )


def filter_with_file_pruning(rows: DataFrame, condition: Column) -> DataFrame:
    """Apply `rows.where(condition)`, optimised for a selective predicate on the narrow columns of large rows.

    A first pass over those columns finds the files that contain a match, so the full scan can skip the rest.
    """
    try:
        file_path = rows.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return rows.where(condition)
    matches = [
        row[0]
        for row in rows.where(condition)
        .select(file_path)
        .distinct()
        .take(_MAX_FILTER_FILES)
    ]
    return rows.where(
        condition & file_path.isin(matches)
        if len(matches) < _MAX_FILTER_FILES
        else condition
    )


def filter_by_key_range(history: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter `history` to the min/max key range of `rows`, so the scan can skip files outside that range."""
    return history.where(col(key).between(*rows.agg(F.min(key), F.max(key)).first()))


def with_expensive_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like withColumn, but evaluate the expression only once per row.

    Catalyst inlines an expression into every filter that references it, unless it is a generator's output.
    """
    return rows.withColumn(name, explode(array(value)))


@cache
def parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def cast_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns and cast them to its types."""
    fields = parse_schema(schema)
    return rows.selectExpr(
        *(f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, without requiring a Python worker."""
    struct = parse_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
