"""NumPy operations on a single image, used inside Arrow UDFs.

An image is represented as *planes*: a float32 array in CHW layout with integer values in 0..255.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

IMAGE_SIZE = 120
TRAINING_FILTER = "bicubic"
SERVING_FILTER = "bilinear"

# ImageNet means and standard deviations of the red, green and blue channels.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)
# ITU-R BT.601 weights for converting RGB to greyscale.
LUMA_WEIGHTS = (0.299, 0.587, 0.114)

# Slightly above 0.5, so that float32 error can't make an exact half round down.
_ROUNDING_OFFSET = np.float32(0.5001)
# Maximum support radius of the resampling kernels, in pixels.
_KERNEL_RADIUS = 2
_BAND_PIXELS = 24
_WEIGHTS_CACHE_SIZE = 256


def _triangle_kernel(distance: np.ndarray) -> np.ndarray:
    return np.maximum(0, 1 - distance)


def _cubic_kernel(distance: np.ndarray) -> np.ndarray:
    """Evaluate Keys' cubic convolution kernel with a = -0.5."""
    inner = (1.5 * distance - 2.5) * distance**2 + 1
    outer = ((2.5 - 0.5 * distance) * distance - 4) * distance + 2
    return np.where(distance < 1, inner, np.where(distance < 2, outer, 0))


FILTERS = {"bilinear": _triangle_kernel, "bicubic": _cubic_kernel}


def _floor_and_clip(values: np.ndarray) -> np.ndarray:
    values += _ROUNDING_OFFSET
    return np.clip(np.floor(values, out=values), 0, 255, out=values)


class Resizer:
    """Resizes planes to a square, ignoring aspect ratio, by matrix multiplication: width first, then height."""

    def __init__(self, size: int, resample: str):
        self._size = size
        self._kernel = FILTERS[resample]
        self._known_bands: dict[int, list] = {}

    def __call__(self, planes: np.ndarray) -> np.ndarray:
        channels, height, width = planes.shape
        if width != self._size:
            rows = planes.reshape(-1, width)
            resized_rows = np.empty((channels * height, self._size), np.float32)
            for dst, src, weights in self._bands(width):
                np.matmul(rows[:, src], weights.T, out=resized_rows[:, dst])
            planes = _floor_and_clip(resized_rows).reshape(channels, height, self._size)
        if height != self._size:
            resized = np.empty((channels, self._size, self._size), np.float32)
            for dst, src, weights in self._bands(height):
                np.matmul(weights, planes[:, src], out=resized[:, dst])
            planes = _floor_and_clip(resized)
        return planes

    def _bands(self, length: int) -> list[tuple[slice, slice, np.ndarray]]:
        """Return the cached (destination slice, source slice, weights) for each band of output pixels."""
        if length not in self._known_bands:
            if len(self._known_bands) >= _WEIGHTS_CACHE_SIZE:
                self._known_bands.clear()
            starts = range(0, self._size, _BAND_PIXELS)
            self._known_bands[length] = [
                self._band(length, slice(start, start + _BAND_PIXELS))
                for start in starts
            ]
        return self._known_bands[length]

    def _band(self, length: int, dst: slice) -> tuple[slice, slice, np.ndarray]:
        """Compute one band's source slice and weights. The kernel is widened when downsampling to avoid aliasing."""
        scale = length / self._size
        centres = (np.arange(self._size)[dst] + 0.5) * scale
        kernel_scale = max(scale, 1)
        src = slice(
            max(0, int(centres[0] - _KERNEL_RADIUS * kernel_scale)),
            int(centres[-1] + _KERNEL_RADIUS * kernel_scale) + 1,
        )
        weights = self._kernel(
            np.abs(np.arange(length)[src] + 0.5 - centres[:, None]) / kernel_scale
        )
        return (
            dst,
            src,
            (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32),
        )


def iter_planes(pictures: pa.StructArray) -> Iterator[np.ndarray | None]:
    """Lazily yield the planes of each (width, height, rgb) struct, so only one image is unpacked at a time."""
    widths, heights, rgb_values = pictures.flatten()
    for width, height, rgb in zip(widths.to_pylist(), heights.to_pylist(), rgb_values):
        if width is None:
            yield None
        else:
            interleaved = np.frombuffer(rgb.as_buffer(), np.uint8).reshape(
                height, width, 3
            )
            yield interleaved.transpose(2, 0, 1).astype(np.float32, order="C")


def to_rgb_bytes(planes: np.ndarray) -> bytes:
    """Serialize planes as interleaved 8-bit RGB in row-major order."""
    return np.stack(planes.astype(np.uint8), axis=-1).tobytes()


def to_gray(planes: np.ndarray) -> np.ndarray:
    """Convert RGB planes to a single greyscale plane, rounded to integer values."""
    return _floor_and_clip(np.float32(LUMA_WEIGHTS) @ planes.reshape(3, -1)).reshape(
        1, *planes.shape[1:]
    )


def normalise(planes: np.ndarray) -> np.ndarray:
    """Normalise each channel for model input: (value / 255 - mean) / std."""
    means, stds = np.float32([CHANNEL_MEANS, CHANNEL_STDS])[:, :, None, None]
    tensor = planes * (1 / (255 * stds))
    tensor -= means / stds
    return tensor
