"""Shared helpers for near-duplicate search: size-bounded blocking of an inverted index, and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    pmod,
    xxhash64,
)

from hairline.llm.scratch import Materializer
from hairline.llm.text import to_numpy_batches
from hairline.operators.joins import salted_join

EDGE_SCHEMA = "node bigint, root bigint"

_LINKS_IN_MEMORY = 1 << 19


def assign_blocks(
    postings: DataFrame, block_size: int, store: Materializer
) -> DataFrame:
    """Hash-partition each key's nodes into blocks of at most roughly block_size, adding `blocks` and `block`."""
    block_counts = postings.groupBy("key").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    with_block_counts = salted_join(
        postings, store(block_counts.filter("blocks > 1")), "key", "left"
    ).fillna({"blocks": 1})
    return with_block_counts.withColumn("block", pmod(xxhash64("node"), "blocks"))


def find_local_roots(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given a 2 x n array of edge endpoints, return the distinct nodes and the smallest node reachable from each."""
    nodes, node_indices = np.unique(ends, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return nodes, nodes[roots]


def _to_star_edges(edge_batches: list[np.ndarray]) -> np.ndarray:
    star_edges = np.stack(find_local_roots(np.hstack(edge_batches)))
    return star_edges[:, star_edges[0] != star_edges[1]]


def reduce_to_spanning_edges(
    edge_batches: Iterable[Iterable[np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce a task's edges to fewer EDGE_SCHEMA rows than it has nodes, so a cluster's pairs are never shuffled."""
    buffer, num_buffered = [], 0
    for ends in edge_batches:
        buffer.append(np.stack(ends))
        num_buffered += buffer[-1].shape[1]
        if num_buffered > _LINKS_IN_MEMORY:
            buffer = [_to_star_edges(buffer)]
            num_buffered = buffer[0].shape[1]
            if num_buffered > _LINKS_IN_MEMORY // 2:
                yield pa.record_batch(list(buffer.pop()), ["node", "root"])
                num_buffered = 0
    if num_buffered:
        yield pa.record_batch(list(_to_star_edges(buffer)), ["node", "root"])


def _find_roots(edges: DataFrame, store: Materializer) -> DataFrame:
    """Return (node, root) for every node that is connected to a smaller node.

    Each iteration reattaches a node and its smaller neighbors to its grandparent, which halves path lengths. A node
    has at most one such neighbor per batch of edges, and a high-degree root is only ever used as a join key.
    """
    while True:
        reduced_edges = edges.hint("rebalance", "root").mapInArrow(
            lambda batches: reduce_to_spanning_edges(to_numpy_batches(batches)),
            EDGE_SCHEMA,
        )
        nodes = store(
            reduced_edges.groupBy("node").agg(
                F.min("root").alias("root"), collect_set("root").alias("smaller")
            )
        )
        with_grandparent = salted_join(
            nodes,
            nodes.selectExpr("node AS root", "root AS grandparent"),
            "root",
            "left",
        )
        if with_grandparent.filter(
            "grandparent IS NOT NULL OR size(smaller) > 1"
        ).isEmpty():
            return nodes.select("node", "root")
        edges = with_grandparent.select(
            explode(
                array_append(array_remove("smaller", col("root")), col("node"))
            ).alias("node"),
            coalesce("grandparent", "root").alias("root"),
        )


def connected_components(
    nodes: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    """Add a `component` column holding the smallest label in each node's connected component.

    `nodes` must have a `label` column and a unique `node` column. `edges` must match EDGE_SCHEMA.
    """
    members = store(
        nodes.join(_find_roots(edges, store), "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    components = store(members.groupBy("root").agg(F.min("label").alias("component")))
    return salted_join(members, components, "root").drop("root")
