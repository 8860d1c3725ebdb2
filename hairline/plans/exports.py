"""Export images for downstream consumers as pixels, tensors, payloads or request bodies.

Each job writes its full output, then reads it back and returns it. Images are decoded after any join or
shuffle, because a tensor is a hundred times the size of its source file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from hairline.functions.decoding import decode_picture
from hairline.functions.encoding import to_base64
from hairline.functions.labels import file_name, has_image_extension
from hairline.functions.pixels import IMAGE_SIZE
from hairline.functions.tensors import (
    VALUE_TYPE,
    colour_tensor,
    gray_tensor,
    to_json_payload,
)
from hairline.operators.profiling import filter_unloadable_rows
from hairline.runtime import repartition_small_input, with_expensive_column
from hairline.sources.files import Location
from hairline.sources.manifests import read_manifests
from hairline.sources.picture_store import ImageStore
from hairline.sources.writers import LargeColumn, report_rejected_rows, store_parquet

PAYLOAD_KEYS = ("inputs", "instances")

_TYPICAL_PICTURE_BYTES = 256 << 10
_JSON_NUMBER_BYTES = 12
# A channel has at most 256 distinct values, which repeat in short sequences. From this level up, zstd compares several
# match candidates per sequence; higher levels are slower and barely improve compression.
_TENSOR_ZSTD_LEVEL = 5


def _decode_valid_pictures(files: DataFrame, content_col: str = "content") -> DataFrame:
    return with_expensive_column(files, "picture", decode_picture(content_col)).filter(
        "picture IS NOT NULL"
    )


def export_pixels(uploads: DataFrame, target: Location) -> DataFrame:
    """Export `id` and `picture` for each valid image in the feedback queue, at its original resolution."""
    images = _decode_valid_pictures(
        repartition_small_input(uploads), "image_data"
    ).select("id", "picture")
    return store_parquet(
        images, target, bulky=LargeColumn("picture.rgb", _TYPICAL_PICTURE_BYTES)
    )


def export_training_tensors(
    manifests: DataFrame | str,
    files: ImageStore | DataFrame,
    target: Location,
    size: int = IMAGE_SIZE,
) -> DataFrame:
    """Export `path`, `label` and `tensor` for manifest images, partitioned by `split_name`. Report unloadable rows.

    A DataFrame of files is first loaded into a temporary store. Pass an ImageStore to reuse it across manifests.
    """
    if not isinstance(files, ImageStore):
        files = ImageStore(Location.until_exit(target.spark, "pictures")).fill(files)
    manifest = read_manifests(target.spark, manifests)
    images = _decode_valid_pictures(files.listed(manifest))
    tensors = images.select(
        "path",
        "split_name",
        "label",
        colour_tensor(col("picture"), size).alias("tensor"),
    )
    large_column = LargeColumn(
        "tensor", VALUE_TYPE.itemsize * 3 * size**2, _TENSOR_ZSTD_LEVEL
    )
    stored = store_parquet(tensors, target / "tensors", ["split_name"], large_column)

    loaded = stored.select("path", lit(True).alias("valid"))
    file_validity = (
        files.read().select("path").join(loaded, "path", "left").fillna(False)
    )
    rejected_rows = filter_unloadable_rows(manifest.join(file_validity, "path", "left"))
    report_rejected_rows(
        rejected_rows,
        target / "problems",
        "manifest rows have a missing or invalid file",
    )
    return stored


def export_gray_tensors(
    files: DataFrame, target: Location, size: int = IMAGE_SIZE
) -> DataFrame:
    """Export `file_name` and a grayscale `tensor` for each valid image."""
    tensor = gray_tensor(col("picture"), size)
    tensors = _decode_valid_pictures(repartition_small_input(files)).select(
        file_name().alias("file_name"), tensor.alias("tensor")
    )
    return store_parquet(
        tensors, target, bulky=LargeColumn("tensor", VALUE_TYPE.itemsize * size**2)
    )


def export_payloads(
    files: DataFrame,
    target: Location,
    payload_key: str = "inputs",
    size: int = IMAGE_SIZE,
) -> DataFrame:
    """Export `file_name` and a model server JSON `payload` in NCHW (batch, channel, row, column) layout."""
    if payload_key not in PAYLOAD_KEYS:
        raise ValueError(
            f"A model server takes its tensor as {' or '.join(PAYLOAD_KEYS)}, not {payload_key!r}."
        )
    payload = to_json_payload(col("picture"), payload_key, size)
    payloads = _decode_valid_pictures(repartition_small_input(files)).select(
        file_name().alias("file_name"), payload.alias("payload")
    )
    return store_parquet(
        payloads, target, bulky=LargeColumn("payload", _JSON_NUMBER_BYTES * 3 * size**2)
    )


def export_requests(files: DataFrame, target: Location) -> DataFrame:
    """Export `file_name` and a prediction request `body` per file with an image extension. Content is not validated."""
    body = to_json(struct(to_base64(col("content")).alias("image")))
    requests = files.filter(has_image_extension()).select(
        file_name().alias("file_name"), body.alias("body")
    )
    return store_parquet(requests, target)
