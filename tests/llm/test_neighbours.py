import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hairline.llm.neighbours import VectorIndex
from hairline.llm.queries import PRUNING_FACTOR, nearest_vectors
from hairline.llm.scratch import stored
from hairline.llm.vantage_tree import ShardSearch, VantageTree
from tests.llm.corpus import create_df, to_row_counter, with_clashing_columns
from tests.support.settings import without_broadcasts
from tests.support.tables import read_parquet_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_neighbours(candidates, queries, k):
    """Return the brute-force k nearest neighbours as a Counter of (query_id, rank, id, distance)."""

    def filter_valid(rows):
        non_null = (
            (key, tuple(vector))
            for key, vector in rows
            if key is not None and vector and None not in vector
        )
        return [
            (key, vector)
            for key, vector in non_null
            if any(vector) and all(map(math.isfinite, vector))
        ]

    neighbours = Counter()
    candidates = set(filter_valid(candidates))
    for query_id, query in filter_valid(queries):
        eligible = (
            (key, vector)
            for key, vector in candidates
            if key != query_id and len(vector) == len(query)
        )
        nearest = sorted(
            (round(math.dist(query, vector), 9), key) for key, vector in eligible
        )[:k]
        neighbours.update(
            (query_id, rank, key, distance)
            for rank, (distance, key) in enumerate(nearest, 1)
        )
    return neighbours


def round_distances(df):
    return Counter(
        (*row[:3], round(row[3], 9)) for row in to_row_counter(df).elements()
    )


def recall(actual, expected):
    actual, expected = (
        {(query_id, key) for query_id, _, key, _ in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def make_low_rank_vectors(count, rank, seed=0):
    """Generate 32-dimensional vectors with intrinsic dimension `rank`, far from the origin like many embeddings."""
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, rank)) @ rng.normal(size=(rank, 32)) + 10


def search_shard(points, query_ids, k, factor):
    search = ShardSearch(np.arange(len(points)), points, k)
    _, ids, distances = search.nearest(
        query_ids, points[query_ids], np.full(len(query_ids), np.inf), factor
    )
    return (
        ids.reshape(len(query_ids), -1),
        distances.reshape(len(query_ids), -1),
        search.compared,
    )


@settings(max_examples=25, deadline=None)
@given(st.integers(2, 1500), st.integers(1, 4), st.integers(1, 12), st.integers(0, 99))
def test_pruning_factor_one_is_exact_with_tied_distances(count, dimensions, k, seed):
    points = (
        np.random.default_rng(seed).integers(1, 9, (count, dimensions)).astype(float)
    )
    query_ids = np.arange(0, count, 50)
    distances = np.linalg.norm(points[query_ids, None] - points, axis=2)
    distances[np.arange(len(query_ids)), query_ids] = np.inf
    expected = distances.argsort(kind="stable")[:, : min(k, count - 1)]
    assert search_shard(points, query_ids, k, 1)[0].tolist() == expected.tolist()


@pytest.mark.parametrize("directions", [2, 4, 8, 32])
def test_higher_factor_prunes_more_within_approximation_bound(directions):
    points = make_low_rank_vectors(30_000, directions)
    query_ids = np.arange(0, 30_000, 100)
    exact_ids, exact_distances, exact_comparisons = search_shard(
        points, query_ids, 10, 1
    )
    ids, distances, comparisons = search_shard(points, query_ids, 10, PRUNING_FACTOR)
    assert (distances <= PRUNING_FACTOR * exact_distances).all()
    assert (ids[:, :, None] == exact_ids[:, None]).any(axis=2).mean() >= 0.95
    assert (
        comparisons
        < exact_comparisons
        <= len(points) * len(query_ids) * (0.15 if directions <= 4 else 1)
    )


def test_queries_visit_few_leaves_of_tree_fitted_on_sample():
    points = make_low_rank_vectors(50_000, 3)
    tree = VantageTree(points[:4096], 32)
    query_ids = np.arange(0, 50_000, 250)
    radii = search_shard(points, query_ids, 10, 1)[1][:, -1]
    visits = sum(
        len(leaf_queries)
        for _, leaf_queries in tree.leaves_in_reach(points[query_ids], radii, 1)
    )
    assert len(tree.splits) == 127 and visits < 8 * len(query_ids)


@pytest.mark.parametrize("shard_numbers", [1 << 22, 3000])
def test_exact_search_matches_brute_force_for_any_shard_size(spark, shard_numbers):
    """A third of the rows have the same vector."""
    points = make_low_rank_vectors(1500, 3)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    with without_broadcasts(spark):
        index = VectorIndex(create_df(spark, rows, SCHEMA), shard_numbers=shard_numbers)
        assert round_distances(
            index.nearest(create_df(spark, rows[::4], SCHEMA), k=5)
        ) == reference_neighbours(rows, rows[::4], 5)


def test_approximate_search_recall(spark):
    rows = list(enumerate(make_low_rank_vectors(6000, 4).tolist()))
    neighbours_df = VectorIndex(create_df(spark, rows, SCHEMA)).nearest(
        create_df(spark, rows[::50], SCHEMA), factor=PRUNING_FACTOR
    )
    assert (
        recall(
            round_distances(neighbours_df), reference_neighbours(rows, rows[::50], 10)
        )
        >= 0.95
    )


def test_deduplicating_vectors_across_shards_preserves_results(spark):
    """One (id, vector) row is also duplicated, and must not displace other ids from the top k."""
    distinct_rows = list(enumerate(make_low_rank_vectors(30, 3).tolist(), 5000))
    rows = [
        *distinct_rows,
        *((key, distinct_rows[0][1]) for key in [*range(2000), *[0] * 50]),
    ]
    index = VectorIndex(create_df(spark, rows, SCHEMA), shard_numbers=3200)
    queries = rows[:40] + rows[2000:2001]
    assert index._candidates(3, stored).count() == len(distinct_rows) + 3
    assert round_distances(
        index.nearest(create_df(spark, queries, SCHEMA), k=3)
    ) == reference_neighbours(rows, queries, 3)


def test_reported_recall_matches_recall_against_brute_force(spark):
    rows = list(enumerate(make_low_rank_vectors(2000, 6).tolist()))
    index = VectorIndex(create_df(spark, rows, SCHEMA))
    queries_df = create_df(spark, rows[::50], SCHEMA)
    expected = recall(
        round_distances(index.nearest(queries_df, factor=20)),
        reference_neighbours(rows, rows[::50], 10),
    )
    assert (
        index.recall(queries_df, [20]) == {20: pytest.approx(expected)}
        and expected < 0.95
    )


def test_save_and_load_preserves_results_under_aggressive_pruning(spark, tmp_path):
    rows = [
        *enumerate(make_low_rank_vectors(2000, 6).tolist()),
        (-1, [1.0]),
        (-2, [3.0]),
    ]
    index = VectorIndex(create_df(spark, rows, SCHEMA), shard_numbers=9000)
    queries_df = create_df(spark, rows[::50], SCHEMA)
    with pytest.raises(FileNotFoundError):
        VectorIndex.load(spark, str(tmp_path))
    index.save(str(tmp_path))
    with pytest.raises(FileExistsError):
        index.save(str(tmp_path))
    loaded_index = VectorIndex.load(
        spark, str(tmp_path), id_column="key", vector_column="point"
    )
    actual = round_distances(
        loaded_index.nearest(queries_df.toDF("key", "point"), factor=20)
    )
    assert (
        actual
        == round_distances(index.nearest(queries_df, factor=20))
        != reference_neighbours(rows, rows[::50], 10)
    )


@pytest.mark.parametrize("earlier", [0, 700])
def test_saved_index_stays_exact_after_appending_rows(spark, tmp_path, earlier):
    """Appended rows include a different distribution, duplicates, a different dimension and a null vector."""
    existing_rows = list(
        enumerate(make_low_rank_vectors(700, 3).astype(np.float32).tolist())
    )[:earlier]
    new_rows = [
        *enumerate(make_low_rank_vectors(300, 3, seed=1).tolist(), 1000),
        *existing_rows[:40],
        (-1, [1.0]),
        (-2, [2.0]),
        (-3, None),
    ]
    VectorIndex(
        create_df(spark, existing_rows, "vec_id bigint, embedding array<float>")
    ).save(str(tmp_path))
    index = VectorIndex.load(spark, str(tmp_path))
    queries = existing_rows[::20] + new_rows[::20] + new_rows[-3:]
    neighbours_df = index.extended(create_df(spark, new_rows, SCHEMA)).nearest(
        create_df(spark, queries, SCHEMA), k=4
    )
    assert round_distances(neighbours_df) == reference_neighbours(
        existing_rows + new_rows, queries, 4
    )
    assert index._rows.count() == earlier


def test_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [5.0, 5.0]),
        (2, [1.0, -0.0]),
        (-3, [0.0, 1.0]),
        (4, [0.0, -1.0]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (10, [math.inf, 1.0]),
        (11, [1.0, -math.inf]),
        (12, [1.0] * 3),
        (13, [2.0] * 3),
        (14, [1.0] * 5000),
    ]
    rows += [((1 << 63) - 1, [1e-200, 0.0]), (-(1 << 63), [2.0**100, 0.0])]
    vectors_df = with_clashing_columns(
        create_df(spark, rows, SCHEMA), "vector", "cell", "query", "rank", "distance"
    )
    assert round_distances(
        VectorIndex(vectors_df).nearest(vectors_df)
    ) == reference_neighbours(rows, rows, 10)


def test_empty_tables(spark):
    empty_df = create_df(spark, [], SCHEMA)
    vectors_df = create_df(spark, [(1, [1.0]), (2, [2.0])], SCHEMA)
    assert (
        VectorIndex(empty_df).nearest(vectors_df).count()
        == VectorIndex(vectors_df).nearest(empty_df).count()
        == 0
    )


def test_query_recall_against_brute_force(spark, large_tables):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(large_tables, "embeddings")
    ]
    expected = reference_neighbours(
        rows, [row for row in rows if row[0] % 100 == 0], 10
    )
    actual = round_distances(nearest_vectors(spark, large_tables))
    assert {row[:2] for row in actual} == {row[:2] for row in expected} and recall(
        actual, expected
    ) >= 0.99
