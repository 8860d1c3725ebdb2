"""Queries that convert images to pixels, tensors, payloads and requests, then summarise the written output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, from_json, isnotnull, struct

from hairline.functions.labels import is_in_folder
from hairline.functions.pictures import split_channels, pixel_summary
from hairline.functions.pixels import IMAGE_SIZE
from hairline.functions.tensors import (
    nested_rms,
    nested_shape,
    parse_json_payload,
    tensor_summary,
)
from hairline.plans import exports, ingest, publishing
from hairline.plans.preprocess import ProcessedSet
from hairline.plans.workspace import Workspace
from hairline.queries.dataset import LANDING_ROOT
from hairline.runtime import materialise, with_expensive_column
from hairline.sources.files import Location
from hairline.sources.inputs import read_table
from hairline.sources.manifests import read_manifests

SAMPLE_FOLDER = "test_samples"


def _read_unlabelled_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_images").filter(
        is_in_folder(SAMPLE_FOLDER)
    )


def _summarise_images(pictures: DataFrame, *keys: str) -> DataFrame:
    summary_df = pictures.withColumn("summary", pixel_summary(col("picture")))
    mean_cols = split_channels("summary.means", "mean")
    return summary_df.select(
        *keys, "picture.width", "picture.height", *mean_cols, "summary.middle_row"
    )


def preprocess_images(spark: SparkSession, folder: str) -> DataFrame:
    """Build the processed dataset by converting every valid labelled image to 120x120 RGB."""
    processed = ProcessedSet(Workspace.scratch(spark, "preprocess", folder, "raw"))
    processed.rebuild()
    return _summarise_images(processed.pictures(), "path", "label")


def publish_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the download, then overwrite it with the raw dataset. Summarise the published files after each run."""
    workspace = Workspace.scratch(spark, "training-set")
    ingest.load_download(
        workspace, read_table(spark, folder, "staged_images"), LANDING_ROOT
    )
    target = workspace.root / "published"

    def publish_and_summarise(run_no: int, raw_df: DataFrame) -> DataFrame:
        publishing.publish_training_set(raw_df, target)
        pixels_df = spark.read.parquet((target / publishing.PROCESSED_FOLDER).path)
        means_df = pixels_df.select(
            "path",
            "label",
            pixel_summary(struct("width", "height", "rgb")).means.alias("means"),
        )
        manifest_df = read_manifests(spark, target.path)
        counts_df = manifest_df.groupBy("split_name", "label").agg(
            count("*").alias("class_rows")
        )
        summary_df = means_df.join(
            manifest_df.join(broadcast(counts_df), ["split_name", "label"]),
            ["path", "label"],
            "left",
        )
        mean_level_expr = "(means[0] + means[1] + means[2]) / 3 AS mean_level"
        columns = (
            f"{run_no:d} AS run_no",
            "path",
            "label",
            "split_name",
            "class_rows",
            mean_level_expr,
        )
        return materialise(summary_df.selectExpr(*columns))

    return publish_and_summarise(1, workspace.raw.read()).union(
        publish_and_summarise(2, read_table(spark, folder, "raw_images"))
    )


def decode_rgb(spark: SparkSession, folder: str) -> DataFrame:
    """Decode feedback images at their original size. Invalid images are retained with null statistics."""
    uploads_df = read_table(spark, folder, "feedback_images")
    summary_df = _summarise_images(
        exports.export_pixels(uploads_df, Location.scratch(spark, "pixels")), "id"
    )
    is_valid = isnotnull("width").alias("valid")
    return (
        uploads_df.select("id")
        .join(summary_df, "id", "left")
        .select("id", is_valid, *summary_df.columns[1:])
    )


def training_tensors(spark: SparkSession, folder: str) -> DataFrame:
    """Export the images listed in the manifests as normalised tensors, partitioned by split."""
    manifest_df, images_df = (
        read_table(spark, folder, name) for name in ("split_manifest", "raw_images")
    )
    tensors_df = exports.export_training_tensors(
        manifest_df, images_df, Location.scratch(spark, "tensors")
    )
    return tensors_df.withColumn("summary", tensor_summary(col("tensor"), 3)).select(
        "path",
        "split_name",
        "label",
        "summary.n_values",
        *split_channels("summary.rms", "rms"),
        "summary.middle_row",
    )


def gray_tensors(spark: SparkSession, folder: str) -> DataFrame:
    """Convert unlabelled images to grayscale tensors with values in [0, 1]."""
    tensors_df = exports.export_gray_tensors(
        _read_unlabelled_files(spark, folder), Location.scratch(spark, "gray-tensors")
    )
    summary_df = tensors_df.withColumn("summary", tensor_summary(col("tensor"), 1))
    return summary_df.selectExpr(
        "file_name",
        "summary.n_values",
        "summary.means[0] AS mean_gray",
        "summary.middle_row",
    )


def scoring_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Export unlabelled images as JSON payloads for a model server, then parse and summarise them."""
    payloads_df = exports.export_payloads(
        _read_unlabelled_files(spark, folder), Location.scratch(spark, "payloads")
    )
    parsed_df = with_expensive_column(
        payloads_df, "nested", parse_json_payload(col("payload"), "inputs")
    )
    return with_expensive_column(parsed_df, "rms", nested_rms(col("nested"))).select(
        "file_name",
        nested_shape(col("nested")).alias("shape"),
        *split_channels("rms", "rms"),
        col("nested")[0][0][IMAGE_SIZE // 2].alias("middle_row"),
    )


def request_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export unlabelled images as prediction requests and read back each request's encoded image."""
    requests_df = exports.export_requests(
        _read_unlabelled_files(spark, folder), Location.scratch(spark, "requests")
    )
    return requests_df.select(
        "file_name", from_json("body", "image string")["image"].alias("image")
    )


REQUEST_IMAGES_SQL = r"""
SELECT split_part(path, '/', 2) AS file_name, to_base64(content) AS image
FROM staged_images WHERE regexp_full_match(path, 'test_samples/[^/]*\.(?i:jpg|jpeg|png)')
"""
