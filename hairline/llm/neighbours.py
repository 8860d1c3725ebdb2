"""Euclidean k-nearest-neighbour search using one vantage-point tree per shard.

A small tree, fitted on a sample, partitions the space into *cells*, and every vector is assigned to one. An oversized
cell is deduplicated, then split into several shards if it is still too large. A query first searches its own cell,
which gives an upper bound on the distance to its k-th neighbour. It then probes only the cells within that radius.
Queries are cogrouped with shards in blocks of bounded size.

Both cell selection and the per-shard trees prune by the triangle inequality, relaxed by the same approximation factor.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_remove,
    arrow_udf,
    ceil,
    col,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from hairline.llm.scratch import Materializer, stored, working_tables
from hairline.llm.vantage_tree import ShardSearch, VantageTree
from hairline.operators.joins import salted_join
from hairline.operators.ranking import top_n_per_group
from hairline.runtime import (
    create_local_df,
    split_by_bloom_filter,
    configure_for_large_rows,
)
from hairline.sources.files import Location

# The partition tree is fitted on at most this many vector components (32 MB) and retains only a fraction of them.
MAX_SAMPLE_VALUES = 1 << 22

_SAMPLES_PER_CELL = 32
# A cell key holds the vector dimension in its high bits and the leaf id in this many low bits.
_LEAF_BITS = 32
_TILE_KEYS = ("cell", "shard", "block")
_SPLITS_SCHEMA = "length int, node bigint, vantage array<double>, radius double"
# Commit marker, written last. Contains the shard size.
_SAVED_MARKER = "_SAVED"
_NEIGHBOURS_SCHEMA = "query bigint, query_id bigint, id bigint, distance double"


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select id and vector from the valid rows. Float vectors aren't cast to double, which halves every shuffle."""
    df = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    if df.schema["vector"].dataType.simpleString() != "array<float>":
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    min_value = array_min("vector")
    max_value = array_max("vector")
    # Spark orders NaN above infinity, and array_contains returns null if there is no match and the array has a null.
    is_finite = (max_value < math.inf) & ~array_contains("vector", -math.inf)
    return df.filter(
        isnotnull("id") & is_finite & ((min_value != 0) | (max_value != 0))
    )


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each dimension, yield the row indices and a float64 matrix of the vectors with that dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, pc.list_flatten(vectors.take(indices)).to_numpy().astype(
            np.float64
        ).reshape(-1, dimension)


def _fit_partition_trees(df: DataFrame) -> dict[int, dict]:
    """Fit a tree per sampled dimension. Splits are plain values, so executors can read them without this package.

    Both the number of cells and their size grow with the square root of the row count.
    """
    row_count, max_dimension = df.agg(F.count("*"), F.max(size("vector"))).first()
    sample_size = min(
        _SAMPLES_PER_CELL * math.isqrt(row_count) // 8,
        MAX_SAMPLE_VALUES // (max_dimension or 1),
    )
    sample_hash = pmod(xxhash64("id", "vector"), lit(max(row_count, 1)))
    sample = (
        df.filter(sample_hash < 2 * sample_size)
        .orderBy(sample_hash, "id")
        .limit(sample_size)
        .toArrow()["vector"]
    )
    return {
        points.shape[1]: VantageTree(points, _SAMPLES_PER_CELL).splits
        for _, points in _group_by_dimension(sample)
    }


def _get_tree(trees: Broadcast, points: np.ndarray) -> tuple[VantageTree, int]:
    """Return the tree for these points and the cell key of its leaf 0. An unsampled dimension has a single cell."""
    tree = VantageTree(points[:0], 1)
    tree.splits = trees.value.get(points.shape[1], {})
    return tree, points.shape[1] << _LEAF_BITS


def _assign_cell(trees: Broadcast) -> Column:
    def find_cell(vectors: pa.Array) -> pa.Array:
        cells = np.zeros(len(vectors), np.int64)
        for indices, points in _group_by_dimension(vectors):
            tree, base_key = _get_tree(trees, points)
            cells[indices] = base_key + tree.leaves_of(points)
        return pa.array(cells)

    return arrow_udf(find_cell, "bigint")("vector")


def _cells_within_radius(trees: Broadcast, factor: float) -> Column:
    def find_cells_to_probe(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        probes = [np.zeros((2, 0), np.int64)]
        for indices, points in _group_by_dimension(vectors):
            tree, base_key = _get_tree(trees, points)
            for leaf, members in tree.leaves_in_reach(
                points, radii.to_numpy()[indices], factor
            ):
                probes.append(
                    np.stack([indices[members], np.full(len(members), base_key + leaf)])
                )
        query_indices, cells = np.hstack(probes)
        offsets = np.append(
            0, np.bincount(query_indices, minlength=len(vectors)).cumsum()
        )
        return pa.ListArray.from_arrays(
            np.int32(offsets), cells[query_indices.argsort()]
        )

    return arrow_udf(find_cells_to_probe, "array<bigint>")("vector", "reach")


def _search_tile(k: int, factor: float, shard: pa.Table, block: pa.Table) -> pa.Table:
    query_indices, ids, distances = (
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
        np.zeros(0),
    )
    if len(shard) and len(block):
        ((_, points),), ((_, queries),) = _group_by_dimension(
            shard["vector"]
        ), _group_by_dimension(block["vector"])
        search = ShardSearch(shard["id"].to_numpy(), points, k)
        query_indices, ids, distances = search.nearest(
            block["query_id"].to_numpy(), queries, block["reach"].to_numpy(), factor
        )
    query_columns = {
        name: block[name].take(query_indices) for name in ("query", "query_id")
    }
    return pa.table(query_columns | {"id": ids, "distance": distances})


class VectorIndex:
    """A nearest-neighbour index that assigns each vector to a cell once and can then be searched repeatedly.

    A candidate or query row is skipped if its id is null, or if its vector is null, empty, all zeros or has a null or
    non-finite component. Vectors of different dimensions are never neighbours. Candidates with the same id and vector
    are deduplicated. Other columns are ignored, and empty input on either side gives no rows.

    A task holds about `shard_numbers` vector components of candidates, and as many of queries. The sample of at most
    MAX_SAMPLE_VALUES components only determines the cell boundaries: every row is indexed.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_numbers: int = 1 << 22,
    ):
        configure_for_large_rows(vectors.sparkSession)
        self._columns = (id_column, vector_column)
        self._shard_numbers = shard_numbers
        valid_vectors = _select_valid_vectors(vectors, *self._columns)
        self._trees = vectors.sparkSession.sparkContext.broadcast(
            _fit_partition_trees(valid_vectors)
        )
        self._rows = stored(valid_vectors.withColumn("cell", _assign_cell(self._trees)))

    def extended(self, vectors: DataFrame) -> VectorIndex:
        """Return a new index with these vectors added. The cells are reused, so no existing row is read or moved.

        All guarantees of `nearest` still hold. If the new vectors are distributed differently, a rebuild prunes better.
        """
        new_rows = _select_valid_vectors(vectors, *self._columns).withColumn(
            "cell", _assign_cell(self._trees)
        )
        index = copy.copy(self)
        index._rows = self._rows.unionByName(stored(new_rows))
        return index

    def save(self, folder: str) -> None:
        """Write the index as Parquet to a new folder, so that other applications can load it."""
        target = Location(self._rows.sparkSession, folder)
        if target.names():
            raise FileExistsError(f"{folder} isn't empty.")
        splits = (
            {
                "length": dimension,
                "node": node,
                "vantage": vantage.tolist(),
                "radius": radius,
            }
            for dimension, tree in self._trees.value.items()
            for node, (vantage, radius) in tree.items()
        )
        create_local_df(target.spark, splits, _SPLITS_SCHEMA).coalesce(1).write.parquet(
            (target / "splits").path
        )
        self._rows.write.parquet((target / "rows").path)
        (target / _SAVED_MARKER).publish(str(self._shard_numbers))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> VectorIndex:
        """Load a saved index, which returns the same results as before. The column names apply to future inputs."""
        source, trees = Location(spark, folder), {}
        if (shard_numbers := (source / _SAVED_MARKER).read_text()) is None:
            raise FileNotFoundError(f"{folder} holds no complete index.")
        for dimension, node, vantage, radius in (
            spark.read.schema(_SPLITS_SCHEMA)
            .parquet((source / "splits").path)
            .collect()
        ):
            trees.setdefault(dimension, {})[node] = np.array(vantage), radius
        configure_for_large_rows(spark)
        index = cls.__new__(cls)
        index._columns, index._shard_numbers = (id_column, vector_column), int(
            shard_numbers
        )
        index._trees, index._rows = spark.sparkContext.broadcast(
            trees
        ), spark.read.parquet((source / "rows").path)
        return index

    def nearest(
        self, queries: DataFrame, k: int = 10, factor: float = 1.0
    ) -> DataFrame:
        """Return query_id, rank (from 1), neighbour_id and distance for the k nearest candidates of each query row.

        A candidate with the query's id is excluded as a self-match. Ties are broken by the smaller id. Duplicate query
        rows each get their own results. Distances are exact, in double precision, regardless of the factor.

        A factor of 1 gives an exact search. A larger one prunes a branch unless it could contain a point `factor` times
        closer than the current k-th result, so no neighbour is more than `factor` times as far as the true one of its rank.
        """
        if k < 1 or not 1 <= factor < math.inf:
            raise ValueError(
                "k must be positive, and the factor finite and at least 1."
            )
        valid_queries = _select_valid_vectors(
            queries, *self._columns
        ).withColumnRenamed("id", "query_id")
        valid_queries = valid_queries.withColumn("home", _assign_cell(self._trees))
        with working_tables(queries.sparkSession) as store:
            valid_queries = store(
                valid_queries.withColumn("query", monotonically_increasing_id())
            )
            search = partial(
                self._search,
                self._candidates(k, store),
                k=k,
                factor=factor,
                store=store,
            )
            own_cell_matches = search(
                valid_queries.withColumns(
                    {"cells": array("home"), "reach": lit(math.inf)}
                )
            )
            own_cell_matches = store(
                top_n_per_group(own_cell_matches, ["query"], ["distance", "id"], k)
            )

            radii = own_cell_matches.filter(col("slot") == k).selectExpr(
                "query", "distance AS reach"
            )
            bounded_queries = valid_queries.join(
                radii.hint("shuffle_hash"), "query", "left"
            ).fillna({"reach": math.inf})
            other_cells = array_remove(
                _cells_within_radius(self._trees, factor), col("home")
            )
            matches = own_cell_matches.drop("slot").unionByName(
                search(store(bounded_queries.withColumn("cells", other_cells)))
            )
            ranked = top_n_per_group(matches, ["query"], ["distance", "id"], k)
            return stored(
                ranked.selectExpr(
                    "query_id", "slot AS rank", "id AS neighbour_id", "distance"
                )
            )

    def recall(
        self, queries: DataFrame, factors: Sequence[float], k: int = 10
    ) -> dict[float, float]:
        """Return recall@k for each approximation factor, or 1 if the queries have no true neighbours.

        Run this on a small sample of queries to tune the factor.
        """
        join_keys = ["query_id", "neighbour_id"]
        ground_truth = self.nearest(queries, k).select(join_keys)
        total = max(ground_truth.count(), 1)
        miss_counts = (
            ground_truth.join(
                self.nearest(queries, k, factor), join_keys, "left_anti"
            ).count()
            for factor in factors
        )
        return {
            factor: 1 - count / total for factor, count in zip(factors, miss_counts)
        }

    def _parts(self) -> Column:
        """Return an aggregate expression for the number of tasks needed to hold a cell's rows."""
        return ceil(F.count("*") * shiftright("cell", _LEAF_BITS) / self._shard_numbers)

    def _candidates(self, k: int, store: Materializer) -> DataFrame:
        """Return the indexed rows, dropping duplicate vectors in oversized cells that can't appear in any result.

        Ties go to the smaller id and a query excludes only its own id, so only the first k + 1 ids of a vector matter.
        Otherwise, every query near a heavily duplicated vector would probe all the shards that hold its duplicates.
        """
        oversized_cells = store(
            self._rows.groupBy("cell")
            .agg(self._parts().alias("shards"))
            .filter("shards > 1")
        )
        if oversized_cells.isEmpty():
            return self._rows
        maybe_oversized_rows, other_rows = split_by_bloom_filter(
            self._rows, oversized_cells, "cell"
        )
        deduplicated = top_n_per_group(
            maybe_oversized_rows.distinct(), ["cell", "vector"], ["id"], k + 1
        )
        return other_rows.unionByName(store(deduplicated.drop("slot")))

    def _search(
        self,
        candidates: DataFrame,
        queries: DataFrame,
        k: int,
        factor: float,
        store: Materializer,
    ) -> DataFrame:
        """Search every shard of each query's `cells`, returning rows of _NEIGHBOURS_SCHEMA."""
        probes = queries.select(
            "query", "query_id", "vector", "reach", explode("cells").alias("cell")
        )
        num_parts = self._parts()
        shard_counts = candidates.groupBy("cell").agg(num_parts.alias("shards"))
        layout = store(
            shard_counts.join(
                probes.groupBy("cell").agg(num_parts.alias("blocks")).hint("merge"),
                "cell",
            )
        )

        def assign_tiles(
            df: DataFrame, key: str, own_part: str, other_part: str
        ) -> DataFrame:
            """Hash each row to one partition of its own side and replicate it to every partition of the other."""
            partitioned = salted_join(df, layout, "cell").withColumn(
                own_part, pmod(xxhash64(key), f"{own_part}s")
            )
            replicated = partitioned.withColumn(
                other_part, explode(sequence(lit(0), col(f"{other_part}s") - 1))
            )
            return replicated.select(
                [col(name).alias(name) for name in (*df.columns, own_part, other_part)]
            )

        shards = assign_tiles(candidates, "id", "shard", "block")
        blocks = assign_tiles(probes, "query_id", "block", "shard")
        tiles = shards.groupBy(*_TILE_KEYS).cogroup(blocks.groupBy(*_TILE_KEYS))
        return tiles.applyInArrow(
            lambda shard, block: _search_tile(k, factor, shard, block),
            _NEIGHBOURS_SCHEMA,
        )
