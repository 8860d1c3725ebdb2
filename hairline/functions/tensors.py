"""Column functions for building and parsing model inputs.

A *tensor* is a binary value of little-endian float32s in CHW layout, which a data loader can read
with numpy.frombuffer. This is several times faster to write to Parquet than an array of floats.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    flatten,
    from_json,
    lit,
    sqrt,
    struct,
    to_json,
    transform,
)

from hairline.functions.arrow import apply_scalar_udf
from hairline.functions.pictures import apply_image_udf
from hairline.functions.pixels import (
    IMAGE_SIZE,
    SERVING_FILTER,
    TRAINING_FILTER,
    Resizer,
    normalise,
    to_gray,
)

VALUE_TYPE = np.dtype("<f4")

_NESTED_TENSOR_SCHEMA = "array<array<array<array<float>>>>"


def _to_tensor_bytes(values: np.ndarray) -> bytes:
    return np.asarray(values, VALUE_TYPE).tobytes()


def colour_tensor(
    image: Column, size: int = IMAGE_SIZE, resample: str = TRAINING_FILTER
) -> Column:
    """Resize and normalise the image into an RGB tensor."""
    resize = Resizer(size, resample)

    def to_tensor(planes: np.ndarray) -> bytes:
        return _to_tensor_bytes(normalise(resize(planes)))

    return apply_image_udf("colour_tensor", image, "binary", lambda: to_tensor)


def gray_tensor(
    image: Column, size: int = IMAGE_SIZE, resample: str = TRAINING_FILTER
) -> Column:
    """Convert the image to greyscale, then resize it and scale it to 0..1."""
    resize = Resizer(size, resample)

    def to_tensor(planes: np.ndarray) -> bytes:
        return _to_tensor_bytes(resize(to_gray(planes)) / 255)

    return apply_image_udf("gray_tensor", image, "binary", lambda: to_tensor)


def to_json_payload(
    image: Column,
    field_name: str,
    size: int = IMAGE_SIZE,
    resample: str = SERVING_FILTER,
) -> Column:
    """Serialize the image's colour_tensor as a JSON object with one field holding nested arrays in NCHW layout."""
    resize = Resizer(size, resample)

    def to_nested_list(planes: np.ndarray) -> list:
        return [[list(channel) for channel in normalise(resize(planes))]]

    return to_json(
        struct(
            apply_image_udf(
                "nested_tensor", image, _NESTED_TENSOR_SCHEMA, lambda: to_nested_list
            ).alias(field_name)
        )
    )


def parse_json_payload(payload: Column, field_name: str) -> Column:
    """Parse the nested arrays from a payload produced by to_json_payload."""
    return from_json(payload, f"{field_name} {_NESTED_TENSOR_SCHEMA}")[field_name]


def nested_shape(nested: Column) -> Column:
    return array(
        F.size(nested), F.size(nested[0]), F.size(nested[0][0]), F.size(nested[0][0][0])
    )


def nested_rms(nested: Column) -> Column:
    """Return the root mean square of each channel of the first image in the batch."""

    def rms(values: Column) -> Column:
        return sqrt(
            aggregate(values, lit(0.0), lambda acc, x: acc + x * x) / F.size(values)
        )

    return transform(nested[0], lambda channel: rms(flatten(channel)))


def tensor_summary(tensor: Column, channels: int) -> Column:
    """Return the element count, per-channel mean and root mean square, and the channels' concatenated middle rows."""

    def summarise(tensor_bytes: bytes) -> dict:
        values = np.frombuffer(tensor_bytes, VALUE_TYPE).reshape(channels, -1)
        size = math.isqrt(values.shape[1])
        return {
            "n_values": values.size,
            "means": values.mean(axis=1, dtype=np.float64),
            "rms": np.sqrt(np.square(values).mean(axis=1, dtype=np.float64)),
            "middle_row": values.reshape(channels, size, size)[:, size // 2].ravel(),
        }

    summary_schema = "struct<n_values: int, means: array<double>, rms: array<double>, middle_row: array<float>>"
    return apply_scalar_udf("tensor_summary", tensor, summary_schema, lambda: summarise)
