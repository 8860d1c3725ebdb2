"""A k^2-tree (k = 2) over one tile of a sparse matrix, with a dual-tree traversal to pair cells in the same column."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np

_ALL_ZERO = -1
_PAIRS_PER_BATCH = 1 << 15
# A quadrant's index is 2 * row_half + column_half. These are the pairs of quadrants that cover the same columns.
_OURS, _THEIRS = np.array(
    [
        (2 * row_a + col, 2 * row_b + col)
        for row_a, row_b, col in product((0, 1), repeat=3)
    ]
).T


class QuadTree:
    """A tree in which each level splits its nodes into four quadrants. An empty quadrant of any size is a leaf.

    Each level is a bitmap with four bits per node, and the rank of a set bit is the child's index on the next level.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, height: int):
        """Build the tree from the coordinates of distinct cells in a square of side 2 ** height (at least 2)."""
        nodes, n_nodes = np.zeros(len(rows), np.int64), 1
        self.levels = []
        for bit in reversed(range(height)):
            quadrants = 4 * nodes + 2 * (rows >> bit & 1) + (columns >> bit & 1)
            occupied = np.zeros(4 * n_nodes, bool)
            occupied[quadrants] = True
            children = np.where(
                occupied, occupied.cumsum(dtype=np.int32) - 1, _ALL_ZERO
            )
            if bit == 0:
                children[quadrants] = np.arange(len(rows))
            self.levels.append(children.reshape(n_nodes, 4))
            nodes = children[quadrants]
            n_nodes = int(occupied.sum())

    def column_pairs(self, other: QuadTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of input indices for the cell pairs that share a column across two trees of equal height.

        Nodes covering the same columns are traversed together and pruned as soon as either reaches an empty quadrant.
        Pairing a tree with itself yields each unordered pair of distinct cells once.
        """
        root = np.zeros(1, np.int32)
        stack = [(0, root, root)]
        while stack:
            level, left, right = stack.pop()
            is_distinct = (left != right) | (other is not self)
            if level == len(self.levels):
                yield left[is_distinct], right[is_distinct]
                continue
            left = self.levels[level][left][:, _OURS]
            right = other.levels[level][right][:, _THEIRS]
            mask = (
                (left != _ALL_ZERO)
                & (right != _ALL_ZERO)
                & (is_distinct[:, None] | (_OURS <= _THEIRS))
            )
            left, right = left[mask], right[mask]
            for start in range(0, len(left), _PAIRS_PER_BATCH):
                batch = slice(start, start + _PAIRS_PER_BATCH)
                stack.append((level + 1, left[batch], right[batch]))
