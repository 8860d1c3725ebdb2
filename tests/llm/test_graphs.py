import random
from collections import Counter
from itertools import pairwise

import numpy as np

from hairline.llm import graphs
from hairline.llm.scratch import working_tables
from tests.llm.corpus import create_df, reference_component_ids, to_row_counter


def test_spanning_edges_preserve_connectivity_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(graphs, "_LINKS_IN_MEMORY", 40)
    edge_batches = np.random.default_rng(0).integers(-150, 150, (12, 2, 15))
    spanning_edges = np.hstack(
        [
            [column.to_numpy() for column in batch.columns]
            for batch in graphs.reduce_to_spanning_edges(edge_batches)
        ]
    )
    nodes, roots = graphs.find_local_roots(spanning_edges)
    edges = {frozenset(edge) for edge in np.hstack(edge_batches).T.tolist()}
    assert roots.tolist() == reference_component_ids(
        nodes.tolist(), lambda i, j: {nodes[i], nodes[j]} in edges
    )


def test_path_and_star_components_are_found_across_tasks(spark, monkeypatch):
    """Task-local edge reduction is disabled so that the distributed iterations do all the merging."""
    monkeypatch.setattr(graphs, "_LINKS_IN_MEMORY", 0)
    path = random.Random(0).sample(range(-40, 40), 80)
    edges = [*pairwise(path), *((500, leaf) for leaf in range(100, 160)), (7000, 7000)]
    nodes_df = create_df(
        spark,
        ((node, -node) for node in [*path, *range(100, 160), 500, 7000]),
        "node long, label long",
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        with working_tables(spark) as store:
            components_df = graphs.connected_components(
                nodes_df, create_df(spark, edges, graphs.EDGE_SCHEMA), store
            )
            assert to_row_counter(components_df, "component") == Counter(
                {(-39,): 80, (-500,): 61, (-7000,): 1}
            )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
