"""A vantage-point tree over the vectors of one task, with batched query traversal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Relative tolerance: bounds are relaxed by this fraction of their input distances to absorb rounding errors.
_ROUNDING_TOLERANCE = 1e-11
_NUM_VANTAGE_CANDIDATES = 8
_VANTAGE_SAMPLE_SIZE = 128
_LEAF_SIZE = 256
_QUERY_BATCH_SIZE = 1024
_MAX_BATCH_ELEMENTS = 1 << 20
_SENTINEL_ID = np.iinfo(np.int64).max


def _euclidean_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances, summing in component order so a given pair always yields the same result."""
    return np.sqrt(np.square(points - others).cumsum(axis=-1)[..., -1])


class VantageTree:
    """A binary tree in which each node splits its points at their median distance from a vantage point.

    Nodes use heap numbering: the root is 1, and node n has its near child at 2n and its far child at 2n + 1.
    The tree partitions the whole space, so points not seen during construction also map to a leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.splits: dict[int, tuple[np.ndarray, float]] = {}
        rng = np.random.default_rng(0)
        # Tied distances can unbalance the splits, so cap the node number to bound the depth.
        max_split_node = 16 * len(points) // leaf_size
        stack = [(1, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) <= leaf_size or node > max_split_node:
                continue
            candidates, sample = (
                points[rng.choice(indices, count)]
                for count in (_NUM_VANTAGE_CANDIDATES, _VANTAGE_SAMPLE_SIZE)
            )
            vantage = candidates[
                _euclidean_distances(candidates[:, None], sample).var(axis=1).argmax()
            ].copy()
            distances = _euclidean_distances(points[indices], vantage)
            if len(below_max := distances[distances < distances.max()]):
                radius = min(float(np.median(distances)), float(below_max.max()))
                self.splits[node] = vantage, radius
                stack += [
                    (2 * node, indices[distances <= radius]),
                    (2 * node + 1, indices[distances > radius]),
                ]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        leaves = np.ones(len(points), np.int64)
        stack = [(1, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if node in self.splits and len(indices):
                vantage, radius = self.splits[node]
                is_near = _euclidean_distances(points[indices], vantage) <= radius
                stack += [
                    (2 * node, indices[is_near]),
                    (2 * node + 1, indices[~is_near]),
                ]
        return leaves

    def leaves_in_reach(
        self, queries: np.ndarray, search_radii: np.ndarray, factor: float
    ) -> Iterator[tuple]:
        """Yield each leaf with the indices of the queries that may have a neighbour in it.

        By the triangle inequality, any point across a split is at least |distance to the vantage - radius| away.
        That subtree is pruned if this lower bound, multiplied by factor, exceeds the query's search radius.
        The caller may shrink search_radii in place during iteration.
        """
        stack = [(1, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, indices, lower_bounds = stack.pop()
            in_range = ~(factor * lower_bounds > search_radii[indices])
            indices = indices[in_range]
            lower_bounds = lower_bounds[in_range]
            if not len(indices):
                continue
            if node not in self.splits:
                yield node, indices
                continue
            vantage, radius = self.splits[node]
            distances = _euclidean_distances(queries[indices], vantage)
            for child, gap in (
                (2 * node, distances - radius),
                (2 * node + 1, radius - distances),
            ):
                stack.append(
                    (
                        child,
                        indices,
                        np.fmax(
                            lower_bounds,
                            gap - _ROUNDING_TOLERANCE * (distances + radius),
                        ),
                    )
                )


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = values.argsort(kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _offsets_within_runs(lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


class ShardSearch:
    """Batched k-nearest-neighbour search over one shard. Duplicate vectors are stored as one point with multiple ids.

    `compared` counts the (query, point) pairs evaluated.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        vector_bytes = (
            np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        )
        _, unique_idx, point_idx = np.unique(
            vector_bytes, return_index=True, return_inverse=True
        )
        point_idx, self._ids = np.unique(np.stack([point_idx, ids]), axis=1)
        self._id_starts = point_idx.searchsorted(np.arange(len(unique_idx) + 1))
        self._points, self._k = vectors[unique_idx], k
        self._tree = VantageTree(self._points, _LEAF_SIZE)
        self._leaves = _group_indices_by_value(self._tree.leaves_of(self._points))
        self.compared = 0

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        search_radii: np.ndarray,
        factor: float,
    ) -> list[np.ndarray]:
        """Return the query index, neighbour id and distance of each match within the query's search radius."""
        search_radii = search_radii.copy()
        top_k = np.full((len(queries), self._k), np.nan), np.full(
            (len(queries), self._k), _SENTINEL_ID
        )

        def scan_leaf(leaf: int, indices: np.ndarray) -> None:
            for start in range(0, len(indices), _QUERY_BATCH_SIZE):
                batch = indices[start : start + _QUERY_BATCH_SIZE]
                query_idx, distances, ids = self._within_reach(
                    self._leaves[leaf], queries[batch], search_radii[batch]
                )
                not_self = ids != query_ids[batch[query_idx]]
                self._keep_best(
                    top_k,
                    batch[query_idx[not_self]],
                    distances[not_self],
                    ids[not_self],
                )
                search_radii[batch] = np.fmin(search_radii[batch], top_k[0][batch, -1])

        query_leaves = self._tree.leaves_of(queries)
        for leaf, indices in _group_indices_by_value(query_leaves).items():
            scan_leaf(leaf, indices)
        for leaf, indices in self._tree.leaves_in_reach(queries, search_radii, factor):
            scan_leaf(leaf, indices[query_leaves[indices] != leaf])
        filled = ~np.isnan(top_k[0])
        return [filled.nonzero()[0], top_k[1][filled], top_k[0][filled]]

    def _within_reach(
        self, indices: np.ndarray, queries: np.ndarray, search_radii: np.ndarray
    ) -> list[np.ndarray]:
        """Prune most pairs with a matrix product, then compute exact distances for the remaining candidates."""
        self.compared += len(indices) * len(queries)
        points = self._points[indices]
        shifted_queries = queries - points[0]
        shifted_points = points - points[0]
        sq_norms = np.square(shifted_queries).sum(axis=1)[:, None] + np.square(
            shifted_points
        ).sum(axis=1)
        approx_sq = sq_norms - 2 * shifted_queries @ shifted_points.T
        error = _ROUNDING_TOLERANCE * sq_norms
        limit = np.square(search_radii)
        if len(indices) > self._k and np.isinf(limit).any():
            limit = np.fmin(
                limit, np.partition(approx_sq + error, self._k, axis=1)[:, self._k]
            )
        query_idx, point_idx = np.nonzero(~(approx_sq - error > limit[:, None]))
        chunks = np.array_split(
            np.arange(len(query_idx)),
            1 + len(query_idx) * queries.shape[1] // _MAX_BATCH_ELEMENTS,
        )
        distances = np.concatenate(
            [
                _euclidean_distances(
                    queries[query_idx[chunk]], points[point_idx[chunk]]
                )
                for chunk in chunks
            ]
        )
        # Ties are broken by smallest id, so each point needs only its first k ids, plus one in case of a self-match.
        starts = self._id_starts[indices[point_idx]]
        ends = self._id_starts[indices[point_idx] + 1]
        id_counts = np.minimum(ends - starts, self._k + 1) * (
            distances <= search_radii[query_idx]
        )
        ids = self._ids[starts.repeat(id_counts) + _offsets_within_runs(id_counts)]
        return [query_idx.repeat(id_counts), distances.repeat(id_counts), ids]

    def _keep_best(
        self,
        top_k: tuple[np.ndarray, np.ndarray],
        query_idx: np.ndarray,
        *matches: np.ndarray,
    ) -> None:
        """Merge matches (distance, id) into each query's sorted top-k list. Empty slots are NaN, which sorts last."""
        updated_idx, match_counts = np.unique(query_idx, return_counts=True)
        distances, ids = (
            np.append(current[updated_idx], new) for current, new in zip(top_k, matches)
        )
        order = np.lexsort(
            (ids, distances, np.append(updated_idx.repeat(self._k), query_idx))
        )
        top_idx = order[_offsets_within_runs(match_counts + self._k) < self._k].reshape(
            -1, self._k
        )
        top_k[0][updated_idx], top_k[1][updated_idx] = distances[top_idx], ids[top_idx]
