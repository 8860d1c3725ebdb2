"""Batch and streaming readers for the service's tables. Explicit schemas avoid schema inference on each read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hairline.runtime import parse_schema
from hairline.sources.files import Location

FILE_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content binary"

SCHEMAS = {
    "raw_images": FILE_SCHEMA,
    "staged_images": FILE_SCHEMA,
    "tracked_files": "path string, content_md5 string, size_bytes bigint",
    "split_manifest": "path string, label int, split_name string, line_no bigint",
    "feedback_images": "id bigint, image_data binary, label int, created_at timestamp",
    "api_requests": (
        "request_id bigint, received_at timestamp, instance string, route string, body string, model_status int"
    ),
    "model_versions": (
        "model_version bigint, run_id string, stage string, "
        "conv1_weight array<float>, conv1_bias array<float>, conv2_weight array<float>, conv2_bias array<float>, "
        "conv3_weight array<float>, conv3_bias array<float>, fc1_weight array<float>, fc1_bias array<float>, "
        "bn_weight array<float>, bn_bias array<float>, bn_mean array<float>, bn_var array<float>, "
        "fc2_weight array<float>, fc2_bias array<float>"
    ),
    "model_replies": "call_id bigint, run_id string, path string, called_at timestamp, http_status int, reply string",
    "training_runs": "run_id string, started_at timestamp, epochs int, lr double, metrics_json string",
    "run_metrics": "run_id string, step int, metric string, reading double, logged_at timestamp",
    "metric_scrapes": "scrape_id bigint, ts timestamp, job string, instance string, body string",
    "metric_samples": (
        "instance string, job string, metric string, labels map<string, string>, ts timestamp, reading double"
    ),
}

_MICRO_BATCH_BYTES_PER_CORE = 512 << 20


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read BASE_DIR/NAME.parquet, which may be a single file or a directory with any partitioning."""
    schema = parse_schema(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(f"{base_dir}/{name}.parquet")
        .select(schema.names)
    )


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in micro-batches of bounded size."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return spark.readStream.option(
        "maxBytesPerTrigger", cores * _MICRO_BATCH_BYTES_PER_CORE
    )


def read_table_stream(
    spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read BASE_DIR/NAME.parquet as a file stream."""
    schema = parse_schema(SCHEMAS[name])
    location = Location(spark, base_dir) / f"{name}.parquet"
    # The streaming file source rejects a single file unless its path is a glob pattern.
    path = location.path if location.is_folder() else f"{base_dir}/{{{name}.parquet}}"
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(path)
        .select(schema.names)
    )
