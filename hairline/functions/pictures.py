"""Column functions for decoded images. Null input returns null."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col

from hairline.functions.arrow import apply_scalar_udf
from hairline.functions.decoding import IMAGE_SCHEMA
from hairline.functions.pixels import (
    IMAGE_SIZE,
    TRAINING_FILTER,
    Resizer,
    iter_planes,
    to_rgb_bytes,
)

CHANNELS = ("red", "green", "blue")


def apply_image_udf(
    name: str,
    image: Column,
    data_type: str,
    func_factory: Callable[[], Callable[[np.ndarray], Any]],
) -> Column:
    """Like apply_scalar_udf, but for a function that takes an image's channel planes (a CHW array)."""
    return apply_scalar_udf(name, image, data_type, func_factory, iter_planes)


def resize_image(
    image: Column, size: int = IMAGE_SIZE, resample: str = TRAINING_FILTER
) -> Column:
    """Resize the image to a square of the given size."""
    resize = Resizer(size, resample)

    def to_resized_struct(planes: np.ndarray) -> dict:
        return {"width": size, "height": size, "rgb": to_rgb_bytes(resize(planes))}

    return apply_image_udf("resized", image, IMAGE_SCHEMA, lambda: to_resized_struct)


def pixel_summary(image: Column) -> Column:
    """Return the mean intensity of each channel and the middle row as interleaved RGB values, left to right."""

    def summarise(planes: np.ndarray) -> dict:
        return {
            "means": planes.reshape(3, -1).mean(axis=1, dtype=np.float64),
            "middle_row": planes[:, planes.shape[1] // 2].T.astype(np.int32).ravel(),
        }

    summary_schema = "struct<means: array<double>, middle_row: array<int>>"
    return apply_image_udf("pixel_summary", image, summary_schema, lambda: summarise)


def split_channels(array_col: str, prefix: str) -> list[Column]:
    """Split a three-element array into the columns PREFIX_red, PREFIX_green and PREFIX_blue."""
    return [
        col(array_col)[index].alias(f"{prefix}_{channel}")
        for index, channel in enumerate(CHANNELS)
    ]
