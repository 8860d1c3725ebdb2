"""Image dataset profiling: file inventory, class distribution, size statistics and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bround,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    percentile_approx,
    sequence,
    when,
)

from hairline.functions import labels
from hairline.functions.decoding import image_format, is_valid_image, read_image_header
from hairline.runtime import repartition_small_input, with_expensive_column

HISTOGRAM_BINS = 20
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# (title, profile_dataset column) for each line of the profile report, in output order.
REPORT_LINES = (
    ("Total Samples", "total_samples"),
    ("Positive Samples", "positive_samples"),
    ("Negative Samples", "negative_samples"),
    ("Positive/Negative Ratio", "class_ratio"),
    ("Avg Width", "avg_width"),
    ("Avg Height", "avg_height"),
    ("Min Width", "min_width"),
    ("Max Width", "max_width"),
    ("Min Height", "min_height"),
    ("Max Height", "max_height"),
)

_DIMENSIONS = ("width", "height")


def with_sizes(files_df: DataFrame) -> DataFrame:
    """Set size_bytes from the content length, and add width and height from the image header."""
    headers_df = with_expensive_column(files_df, "header", read_image_header())
    dimension_cols = {dim: col("header")[dim] for dim in _DIMENSIONS}
    return headers_df.withColumns(
        {"size_bytes": octet_length("content").cast("bigint"), **dimension_cols}
    ).drop("header")


def build_inventory(files_df: DataFrame) -> DataFrame:
    """List every file with its label, extension, format and image dimensions."""
    return (
        with_sizes(files_df)
        .withColumn("label", labels.label_from_folder())
        .select(
            "path",
            labels.file_name().alias("file_name"),
            "label",
            labels.class_name(col("label")).alias("class_name"),
            labels.extension().alias("extension"),
            labels.has_image_extension().alias("listed"),
            "size_bytes",
            image_format().alias("image_format"),
            *_DIMENSIONS,
        )
    )


def invalid_content_reason() -> Column:
    """Classify undecodable content as empty, not_image or damaged."""
    return (
        when(octet_length("content") == 0, "empty")
        .when(image_format() == "other", "not_image")
        .otherwise("damaged")
    )


def validate_class_files(files_df: DataFrame) -> DataFrame:
    """Return each class file's path, label and rejection reason, which is null if it is usable for training."""
    reason = when(~is_valid_image(), invalid_content_reason()).when(
        ~labels.has_image_extension(), "extension"
    )
    return with_expensive_column(
        repartition_small_input(labels.class_files(files_df)), "reason", reason
    ).select("path", "label", "reason")


def find_invalid_manifest_rows(
    manifest_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Return manifest rows whose file is missing or invalid.

    Files are validated before the join, so the join does not shuffle image content.
    """
    validation_df = repartition_small_input(files_df).select(
        "path", is_valid_image().alias("valid")
    )
    return filter_unloadable_rows(manifest_df.join(validation_df, "path", "left"))


def filter_unloadable_rows(validated_df: DataFrame) -> DataFrame:
    """Return unloadable manifest rows with the reason. Expects a `valid` column that is null for missing files."""
    problem = when(col("valid").isNull(), "missing").otherwise("invalid")
    return validated_df.filter("valid IS NOT TRUE").select(
        "path", "split_name", "line_no", "label", problem.alias("problem")
    )


def class_distribution(files_df: DataFrame) -> DataFrame:
    """Count files per class and assign bar chart positions by descending count, with the lower label first on ties."""
    counts_df = labels.class_files(files_df).agg(
        *(count_if(col("label") == label).alias(f"n{label}") for label in labels.LABELS)
    )
    ranked_df = counts_df.selectExpr(
        "stack(2, 0, n0, if(n0 >= n1, 1, 2), 1, n1, if(n0 >= n1, 2, 1)) AS (label, n_files, bar)"
    )
    class_name = labels.class_name(col("label")).alias("class_name")
    return ranked_df.filter("n_files > 0").select(
        "label", class_name, "n_files", col("bar").alias("bar_position")
    )


def _size_statistics() -> list[Column]:
    return [
        expr("coalesce(sum(size_bytes), 0) AS total_bytes"),
        count("width").alias("n_sized"),
        *(
            expr(f"int(sum({dim}) div nullif(count({dim}), 0)) AS avg_{dim}")
            for dim in _DIMENSIONS
        ),
        *(
            expr(f"{agg_func}({dim}) AS {agg_func}_{dim}")
            for dim in _DIMENSIONS
            for agg_func in ("min", "max")
        ),
    ]


def profile_classes(files_df: DataFrame) -> DataFrame:
    """Compute file counts and size statistics per class, rounding means down. Supports streaming input."""
    sizes_df = with_sizes(labels.class_files(files_df))
    return sizes_df.groupBy("label").agg(
        count("*").alias("n_files"), *_size_statistics()
    )


def profile_dataset(files_df: DataFrame) -> DataFrame:
    """Summarise the labelled dataset in one row. The class ratio treats an empty negative class as one file."""
    totals_df = with_sizes(labels.class_files(files_df)).agg(
        count("*").alias("total_samples"),
        expr("count_if(label = 1) AS positive_samples"),
        expr("count_if(label = 0) AS negative_samples"),
        *_size_statistics(),
    )
    ratio = col("positive_samples") / (greatest("negative_samples", lit(1)) + 1e-5)
    return totals_df.withColumn("class_ratio", bround(ratio, 2))


def format_report_lines() -> Column:
    """Format a profile_dataset row as "title: value" lines. Dimensions are omitted if no file has them."""
    lines = (
        concat(lit(f"{title}: "), col(column).cast("string"))
        for title, column in REPORT_LINES
    )
    return array_compact(array(*lines))


def dimension_histogram(files_df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute width and height histograms with equal-width bins from min to max, including empty bins.

    The files are scanned once; later steps operate on file counts per distinct size.
    """
    unpivoted_df = with_sizes(labels.class_files(files_df)).unpivot(
        [], list(_DIMENSIONS), "dimension", "pixels"
    )
    counts_df = (
        unpivoted_df.filter("pixels IS NOT NULL")
        .groupBy("dimension", "pixels")
        .agg(count("*").alias("files"))
    )
    dimension_window = Window.partitionBy("dimension")
    min_pixels = F.min("pixels").over(dimension_window)
    max_pixels = F.max("pixels").over(dimension_window)
    margin = when(min_pixels == max_pixels, 0.5).otherwise(0.0)
    return (
        counts_df.withColumns(
            {"low": min_pixels - margin, "span": max_pixels - min_pixels + 2 * margin}
        )
        .withColumn(
            "own_bin",
            expr(f"least(floor((pixels - low) * {bins:d} / span), {bins - 1:d})"),
        )
        .withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
        .groupBy("dimension", "bin_no", "low", "span")
        .agg(expr("sum(if(own_bin = bin_no, files, 0)) AS n_files"))
        .selectExpr(
            "dimension",
            "bin_no",
            f"low + bin_no * span / {bins:d} AS lower_edge",
            f"low + (bin_no + 1) * span / {bins:d} AS upper_edge",
            "n_files",
        )
    )


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    *exact_aggs: Column,
) -> DataFrame:
    """Compute the exact aggregates and one pNN column per percentile, using sketches merged across tasks."""
    quantiles = percentile_approx(
        value_col, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    quantile_cols = {
        f"p{pct:02d}": col("quantiles")[index] for index, pct in enumerate(percentiles)
    }
    return (
        df.groupBy(*group_cols)
        .agg(*exact_aggs, quantiles.alias("quantiles"))
        .withColumns(quantile_cols)
        .drop("quantiles")
    )


def size_quantiles(files_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles of file size, width and height per class."""
    unpivoted_df = with_sizes(labels.class_files(files_df)).unpivot(
        "label", ["size_bytes", *_DIMENSIONS], "measure", "value"
    )
    exact_aggs = (
        count("*").alias("n_files"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    non_null_df = unpivoted_df.filter("value IS NOT NULL")
    return approximate_quantiles(
        non_null_df, ["label", "measure"], "value", (25, 50, 75, 99), *exact_aggs
    )
