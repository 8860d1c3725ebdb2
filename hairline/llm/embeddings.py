"""Near-duplicate vector detection using a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots. Each pair among the first few pivots is the key of a
posting list; lists keyed by a single pivot would grow with the table. Two vectors in a list are candidates if their
signatures share enough pivots, and candidates are verified by exact cosine similarity.

Candidate generation uses signatures only, and only vectors that have a candidate are fetched. Long lists are split
into blocks, each pair of blocks is processed as a separate tile, and a tile emits one row per vector.

Vectors that share a dominant direction would all rank the pivots similarly, so they are mean-centered before their
signatures are computed. Verification always uses the uncentered vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode_outer,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sign,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hairline.llm.graphs import find_local_roots, connected_components
from hairline.llm.scratch import Materializer, stored, working_tables
from hairline.operators.joins import salted_join
from hairline.runtime import configure_for_large_rows

THRESHOLD = 0.95

_PIVOT_BITS = 16
_MIN_PIVOTS = 256
_MAX_PIVOT_VALUES = 1 << 23
# Keep pivots well separated; otherwise noise would determine how nearby vectors rank them.
_MAX_PIVOT_COSINE = 0.8
_SCORES_PER_BATCH = 1 << 22
# Apply mean-centering when the average cosine similarity of unrelated vectors reaches this value.
_CENTERING_THRESHOLD = 0.25
_NUM_PROBES = 1024
_MAX_LISTED_PIVOTS = 20
_TARGET_RECALL = 0.97


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    A signature has `described` pivots, of which the first `listed` form posting list keys. Candidates must have at
    least `shared` pivots in common.

    Pivots are fitted on a sample of 8 * sqrt(n) of the n vectors, capped at max_pivots vectors and 32 MB, plus at most
    the same number of probe vectors.

    With the defaults, recall is about 99% for pairs with a cosine similarity of exactly 0.95. Mean-centering moves
    such pairs apart, so when it applies, signatures are extended until recall on synthetic pairs reaches 97%.
    """

    described: int = 16
    listed: int = 8
    shared: int = 5
    max_pivots: int = 1 << _PIVOT_BITS
    block_size: int = 512
    seed: int = 42

    def __post_init__(self):
        if (
            not 2
            <= self.listed
            <= self.described
            <= self.max_pivots
            <= 1 << _PIVOT_BITS
        ):
            raise ValueError(
                f"Needs 2 <= listed <= described <= max_pivots <= {1 << _PIVOT_BITS}."
            )


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension as L2-normalized rows, rescaling first so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        yield int(dim), row_indices, _to_unit_matrix(vectors.take(row_indices)).astype(
            np.float32
        )


def _select_diverse_pivots(sample: np.ndarray) -> np.ndarray:
    pivots, count = np.empty_like(sample), 0
    for vector in sample:
        if (pivots[:count] @ vector).max(initial=-1) < _MAX_PIVOT_COSINE:
            pivots[count] = vector
            count += 1
    return pivots[:count]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
        min=np.finfo(np.float32).tiny
    )


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's k nearest pivots, nearest first."""

    def top_k(scores: np.ndarray) -> np.ndarray:
        indices = np.argpartition(scores, -k, axis=1)[:, -k:]
        return np.take_along_axis(
            indices, np.argsort(-np.take_along_axis(scores, indices, 1), axis=1), 1
        ).astype(np.int32)

    chunks = np.array_split(
        vectors, math.ceil(len(vectors) * len(pivots) / _SCORES_PER_BATCH)
    )
    return np.vstack([top_k(chunk @ pivots.T) for chunk in chunks])


class _PivotModel(NamedTuple):
    """The centering offset and fitted pivots for each vector dimension in the sample."""

    fitted: dict[int, tuple[np.ndarray, np.ndarray]]
    wanted: int
    index: PivotIndex

    def count(self, dim: int) -> int:
        return max(min(self.wanted, _MAX_PIVOT_VALUES // dim), self.index.described)

    def describe(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's signature, adding random pivots if the sample provided too few."""
        dim = unit_vectors.shape[1]
        center, sampled_pivots = self.fitted.get(dim, (0, unit_vectors[:0]))
        shape = (self.count(dim) - len(sampled_pivots), dim)
        random_pivots = _l2_normalize(
            np.random.default_rng(self.index.seed).standard_normal(shape, np.float32)
        )
        return _nearest_pivots(
            unit_vectors - center,
            np.vstack([sampled_pivots, random_pivots]),
            self.index.described,
        )

    def fitted_on(self, sample: np.ndarray, threshold: float) -> _PivotModel:
        """Return a copy of the model with pivots added for the sample's dimension.

        Centering is skipped if the mean is small, or if no signature length would then reach the target recall.
        """
        dim, mean = sample.shape[1], sample.mean(axis=0)
        pivot_sample = sample[: self.count(dim)]
        probes = sample[-_NUM_PROBES:]
        if (
            len(sample) >= _MIN_PIVOTS
            and mean @ mean >= _CENTERING_THRESHOLD
            and 0 < threshold <= 1
        ):
            centered_model = self._replace(
                fitted=self.fitted
                | {
                    dim: (
                        mean,
                        _select_diverse_pivots(_l2_normalize(pivot_sample - mean)),
                    )
                }
            )
            if index := centered_model._long_enough(probes, threshold):
                return centered_model._replace(index=index)
        return self._replace(
            fitted=self.fitted | {dim: (0 * mean, _select_diverse_pivots(pivot_sample))}
        )

    def _long_enough(self, probes: np.ndarray, threshold: float) -> PivotIndex | None:
        """Return the index with the shortest signatures that reach the target recall, or None if there is none.

        Recall is measured by pairing each probe with a copy perturbed, along a direction in which the data varies,
        to a cosine similarity of `threshold`.
        """
        deltas = np.roll(probes, 1, axis=0) - np.roll(probes, 2, axis=0)
        orthogonal = _l2_normalize(
            deltas - (deltas * probes).sum(axis=1, keepdims=True) * probes
        )
        perturbed = threshold * probes + math.sqrt(1 - threshold**2) * orthogonal
        extended_model = self._replace(
            index=_extend_index(self.index, _MAX_LISTED_PIVOTS)
        )
        matches = (
            extended_model.describe(probes)[:, :, None]
            == extended_model.describe(perturbed)[:, None]
        )
        for index in (
            _extend_index(self.index, num_listed)
            for num_listed in range(_MAX_LISTED_PIVOTS + 1)
        ):
            listed_overlap, total_overlap = (
                matches[:, :k, :k].sum(axis=(1, 2))
                for k in (index.listed, index.described)
            )
            if (
                np.mean((listed_overlap >= 2) & (total_overlap >= index.shared))
                >= _TARGET_RECALL
            ):
                return index
        return None


def _extend_index(index: PivotIndex, num_listed: int) -> PivotIndex:
    extra_pivots = min(
        max(num_listed - index.listed, 0), index.max_pivots - index.described
    )
    return replace(
        index,
        listed=index.listed + extra_pivots,
        described=index.described + extra_pivots,
    )


def _fit_pivots(vectors: DataFrame, threshold: float, index: PivotIndex) -> _PivotModel:
    num_vectors, max_dim = vectors.agg(
        F.count("*"), coalesce(F.max("length"), lit(1))
    ).first()
    model = _PivotModel(
        {}, min(max(8 * math.isqrt(num_vectors), _MIN_PIVOTS), index.max_pivots), index
    )
    sample_size = model.count(max_dim) + min(model.count(max_dim), _NUM_PROBES)
    sample_hash = xxhash64(lit(index.seed), "digest")
    sample = (
        vectors.filter(pmod(sample_hash, num_vectors + 1) < 2 * sample_size)
        .orderBy(sample_hash)
        .limit(sample_size)
    )
    for _, _, matrix in _group_by_dimension(
        sample.select("vector").toArrow()["vector"].combine_chunks()
    ):
        model = model.fitted_on(matrix, threshold)
    return model


def _assign_pivots(vectors: DataFrame, model: _PivotModel) -> DataFrame:
    """Return the node, length and pivots (signature) of each vector."""
    fitted_broadcast = vectors.sparkSession.sparkContext.broadcast(model.fitted)
    base_model = model._replace(fitted={})

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, row_indices, matrix in _group_by_dimension(batch["vector"]):
                signatures = base_model._replace(
                    fitted=fitted_broadcast.value
                ).describe(matrix)
                yield batch.select(["node", "length"]).take(row_indices).append_column(
                    "pivots", pa.array(list(signatures))
                )

    schema = "node bigint, length int, pivots array<int>"
    return vectors.select("node", "length", "vector").mapInArrow(
        compute_signatures, schema
    )


def _find_oversized_lists(
    postings: DataFrame, index: PivotIndex, store: Materializer
) -> DataFrame:
    """Return key, cover, open_blocks and blocks for each posting list larger than one block.

    Two vectors that share an `earlier` pivot are compared in another list. Vectors with the most common such pivot
    (`cover`) therefore get their own blocks after the open blocks and need not be compared with each other here.
    As a result, a dense cluster is tiled roughly once.
    """
    sizes = store(
        postings.groupBy("key")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > index.block_size)
    )
    members = salted_join(postings, sizes, "key").select(
        "key", "size", explode_outer("earlier").alias("cover")
    )
    cover_counts = members.groupBy("key", "size", "cover").agg(
        F.count("cover").alias("covered")
    )
    best_cover = cover_counts.groupBy("key", "size").agg(
        F.max(struct("covered", "cover")).alias("best")
    )
    open_blocks, covered_blocks = (
        ceil(expr(count_expr) / index.block_size)
        for count_expr in ("size - best.covered", "best.covered")
    )
    return store(
        best_cover.select(
            "key",
            "best.cover",
            open_blocks.alias("open_blocks"),
            (open_blocks + covered_blocks).alias("blocks"),
        )
    )


def _build_tiled_postings(
    signatures: DataFrame, index: PivotIndex, store: Materializer
) -> DataFrame:
    """Build postings keyed by dimension and pivot pair. Two rows in a tile are compared if their sides sum to 0."""
    position_pairs = expr(
        f"inline(array({', '.join(map(str, combinations(range(index.listed), 2)))})) AS (low, high)"
    )
    with_listed = signatures.withColumn(
        "listed", sort_array(F.slice("pivots", 1, index.listed))
    )
    postings = with_listed.select("*", position_pairs).selectExpr(
        *("node", "pivots"),
        f"shiftleft(shiftleft(bigint(length), {_PIVOT_BITS}) + listed[low], {_PIVOT_BITS}) + listed[high] AS key",
        "array_remove(slice(listed, 1, high), listed[low]) AS earlier",
    )
    with_block_counts = salted_join(
        postings, _find_oversized_lists(postings, index, store), "key", "left"
    )
    block = expr(
        "if(array_contains(earlier, cover), open_blocks + pmod(xxhash64(node), blocks - open_blocks), "
        "pmod(xxhash64(node), open_blocks))"
    )
    with_block = with_block_counts.fillna({"blocks": 1, "open_blocks": 1}).withColumn(
        "block", block
    )
    block_pairs = with_block.selectExpr(
        "*",
        "explode(sequence(0, if(block < open_blocks, blocks, open_blocks) - 1)) AS other",
    )
    tile = least("block", "other") * col("blocks") + greatest("block", "other")
    side = sign(col("other") - col("block")).cast("tinyint")
    return block_pairs.select(
        "key", tile.alias("tile"), side.alias("side"), "node", "pivots"
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    changes = np.diff(batch["key"].to_numpy()) | np.diff(batch["tile"].to_numpy())
    return np.append(0, np.flatnonzero(changes) + 1)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_start = _tile_starts(batch)[-1]
        pending = [batch[last_start:]]
        if last_start:
            yield batch[:last_start]
    yield from pending


def _map_tiles(
    postings: DataFrame, func: Callable[[pa.RecordBatch, int], pa.RecordBatch], schema
) -> DataFrame:
    """Call func(tiles, tile_size) on batches of tiles of equal size and vector dimension, since most tiles are tiny."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            starts = _tile_starts(batch)
            tile_sizes = np.diff(starts, append=len(batch))
            dims = batch["key"].to_numpy()[starts] >> 2 * _PIVOT_BITS
            for tile_size, dim in set(zip(tile_sizes.tolist(), dims.tolist())):
                if tile_size > 1:
                    row_indices = starts[
                        (tile_sizes == tile_size) & (dims == dim), None
                    ] + np.arange(tile_size)
                    yield func(batch.take(row_indices.ravel()), tile_size)

    return (
        postings.repartition("key", "tile")
        .sortWithinPartitions("key", "tile")
        .mapInArrow(process_partition, schema)
    )


def _candidates(tiles: pa.RecordBatch, tile_size: int, index: PivotIndex) -> np.ndarray:
    """Return a boolean mask of candidate pairs, indexed by [tile, i, j] with i < j.

    To avoid duplicates, a pair is only marked in the posting list of its two lowest shared listed pivots.
    """
    pivots = (
        tiles["pivots"].flatten().to_numpy().reshape(-1, tile_size, index.described)
    )
    keys, sides = (
        tiles[name].to_numpy().reshape(-1, tile_size, 1) for name in ("key", "side")
    )
    low_pivot, high_pivot = np.divmod(keys % (1 << 2 * _PIVOT_BITS), 1 << _PIVOT_BITS)
    # Reindex each tile's pivots from 0 to keep its incidence matrix narrow.
    local_ids = np.unique(
        pivots + (np.arange(len(pivots)) << _PIVOT_BITS)[:, None, None],
        return_inverse=True,
    )[1]
    local_ids -= local_ids.min(axis=(1, 2), keepdims=True)

    def count_shared(mask: np.ndarray | bool) -> np.ndarray:
        incidence = np.zeros((len(pivots), tile_size, local_ids.max() + 1), np.float32)
        np.put_along_axis(incidence, local_ids, mask, axis=2)
        return incidence @ incidence.mT

    is_earlier = (
        (pivots < high_pivot)
        & (pivots != low_pivot)
        & (np.arange(index.described) < index.listed)
    )
    return np.triu(
        (count_shared(True) >= index.shared)
        & (count_shared(is_earlier) == 0)
        & (sides + sides.mT == 0),
        1,
    )


def _verify_candidates(
    vectors: DataFrame, threshold: float, index: PivotIndex, store: Materializer
) -> DataFrame:
    """For each tile in which a node has matches, return the number of matching rows and the lowest reachable node."""
    model = _fit_pivots(vectors, threshold, index)
    index = model.index

    def filter_candidates(tiles: pa.RecordBatch, tile_size: int) -> pa.RecordBatch:
        pair_mask = _candidates(tiles, tile_size, index)
        return tiles.filter((pair_mask | pair_mask.mT).any(axis=2).ravel())

    def verify(tiles: pa.RecordBatch, tile_size: int) -> pa.RecordBatch:
        unit_vectors = _to_unit_matrix(tiles["vector"]).reshape(
            len(tiles) // tile_size, tile_size, -1
        )
        tile_ids, *positions = np.nonzero(
            _candidates(tiles, tile_size, index)
            & (unit_vectors @ unit_vectors.mT >= threshold)
        )
        row_indices = tile_ids * tile_size + np.stack(positions)
        edges = tiles["node"].to_numpy()[row_indices]
        nodes, roots = find_local_roots(edges)
        match_counts = np.bincount(
            nodes.searchsorted(edges.ravel()),
            tiles["copies"].to_numpy()[row_indices[::-1].ravel()],
        )
        return pa.record_batch(
            [nodes, roots, match_counts.astype(np.int64)], ["node", "root", "n_links"]
        )

    postings = _build_tiled_postings(
        store(_assign_pivots(vectors, model)), index, store
    )
    candidates = store(_map_tiles(postings, filter_candidates, postings.schema))
    with_vectors = candidates.join(vectors.select("node", "vector", "copies"), "node")
    return store(
        _map_tiles(with_vectors, verify, "node bigint, root bigint, n_links bigint")
    )


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = THRESHOLD,
    index: PivotIndex = PivotIndex(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and return the ID, n_links, component_id and kept for every row.

    Two rows match if the index retrieves them as candidates and their cosine similarity is >= threshold. n_links is
    the row's number of matches, and component_id is the smallest ID in its connected component. kept is true if that
    is the row's own ID, and is always false for a null ID.

    Identical vectors, including duplicate rows, always match and are indexed once. A vector that is null, empty or
    all zeros, or has a null or non-finite element, matches nothing. Vectors of different dimensions never match.
    Other columns are ignored, and empty input produces empty output.
    """
    configure_for_large_rows(df.sparkSession)
    vector = col(vector_column)
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    digest = when(
        is_valid,
        struct(*(xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))),
    )
    keyed = df.select(
        col(id_column).alias("label"), digest.alias("digest"), vector.alias("vector")
    )
    deduplicated = (
        keyed.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("label").alias("label"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .withColumns({"node": monotonically_increasing_id(), "length": size("vector")})
    )
    with working_tables(df.sparkSession) as store:
        vectors = store(deduplicated)
        verified = _verify_candidates(vectors, threshold, index, store)
        components = connected_components(
            vectors.drop("vector"), verified.select("node", "root"), store
        )
        match_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        assignments = stored(
            components.join(match_counts, "node", "left").select(
                "digest", "component", "copies", "n_links"
            )
        )
    component = coalesce("component", "label")
    return salted_join(keyed, assignments, "digest", "left").select(
        col("label").alias(id_column),
        (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        (component == col("label")).eqNullSafe(True).alias("kept"),
    )
