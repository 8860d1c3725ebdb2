"""The contrast profile: a compact feature vector describing dark marks on a surface, for linear models.

A crack is darker than its surroundings, covers a few percent of the image, spans most rows or most
columns and, unlike a joint, isn't straight. The profile measures these properties independently of
crack position and surface brightness, which a linear model could not learn from raw pixels.
"""

from __future__ import annotations

import numpy as np

# Quantiles of darkness over the whole image, darkest first.
AREA_QUANTILES = (
    0.0,
    0.005,
    0.01,
    0.02,
    0.03,
    0.04,
    0.06,
    0.09,
    0.15,
    0.25,
    0.75,
    0.98,
)
# Quantiles of the maximum darkness per row (or column), darkest first.
LINE_QUANTILES = (0.5, 0.85)
# Spans, in cells, used to detect bends in the darkest path.
BEND_SPANS = (3, 6)
PROFILE_LENGTH = len(AREA_QUANTILES) + 2 * len(LINE_QUANTILES) + len(BEND_SPANS)

_GRID_SIZE = 40
_TYPICAL_DARKNESS = 0.25
# Smaller offsets are grid quantisation noise; larger ones are jumps to a different mark.
_LEAST_BEND, _GREATEST_BEND = 2, 8


def _descending_quantiles(
    values: np.ndarray, quantiles: tuple[float, ...]
) -> np.ndarray:
    descending = np.sort(values, axis=None)[::-1]
    return descending[[int(quantile * values.size) for quantile in quantiles]]


def _relative_darkness(gray: np.ndarray) -> np.ndarray:
    """Downsample to a coarse grid and return each cell's darkness relative to the median."""
    cell_size = max(1, gray.shape[-1] // _GRID_SIZE)
    num_cells = gray.shape[-1] // cell_size
    ones = np.ones(cell_size, np.float32)
    strip_sums = ones @ gray[
        0, : num_cells * cell_size, : num_cells * cell_size
    ].reshape(num_cells, cell_size, -1)
    cell_sums = (strip_sums.reshape(-1, cell_size) @ ones).reshape(
        num_cells, num_cells
    ) + cell_size * cell_size
    return 1 - cell_sums / _descending_quantiles(cell_sums, (0.5,))


def _bend_fraction(path: np.ndarray, span: int) -> float:
    offsets = np.abs(path[2 * span :] - 2 * path[span:-span] + path[: -2 * span])
    return np.count_nonzero(
        (offsets >= _LEAST_BEND) & (offsets <= _GREATEST_BEND)
    ) / len(path)


def contrast_profile(gray: np.ndarray) -> np.ndarray:
    """Compute the profile of a square grayscale image. Values lie in [-1, 1], so they need no further scaling."""
    darkness = _relative_darkness(gray)
    line_levels = [
        _descending_quantiles(darkness.max(axis=axis), LINE_QUANTILES)
        for axis in (0, 1)
    ]
    cross_axis = int(line_levels[1][0] >= line_levels[0][0])
    darkest_path = darkness.argmax(axis=cross_axis)
    levels = np.concatenate(
        [
            _descending_quantiles(darkness, AREA_QUANTILES),
            line_levels[cross_axis],
            line_levels[1 - cross_axis],
        ],
        dtype=np.float64,
    )
    return np.append(
        np.tanh(levels / _TYPICAL_DARKNESS),
        [_bend_fraction(darkest_path, span) for span in BEND_SPANS],
    )
