"""Prefix trie of conversations, measuring what prefix caching or tree-structured training would save.

The trie is built from text digests computed before any shuffle. Spark range-partitions the conversations, and each
task builds the trie of its range with union-find. Only nodes along a range's two boundaries can extend into another
range. Adjacent contracted forests are merged with a bounded fan-in until one remains. This avoids skew: a greeting
that opens a third of all conversations is spread over a third of the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    greatest,
    length,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema

from hairline.llm.prefix_forest import (
    BRANCH_SCHEMA,
    ENDING_SCHEMA,
    STUB_SCHEMA,
    TrieNode,
    build_forest,
)
from hairline.llm.scratch import Materializer, stored, working_tables
from hairline.llm.text import content_hash, text_or_empty
from hairline.operators.joins import salted_join, get_shuffle_partitions
from hairline.runtime import get_input_bytes, parse_schema, configure_for_large_rows

# Exactly one of the three structs is non-null in each row.
_FOREST_SCHEMA = (
    f"range int, branch {BRANCH_SCHEMA}, ending {ENDING_SCHEMA}, stub {STUB_SCHEMA}"
)
_PATH_BYTES_PER_RANGE = 64 << 20
_DIGESTS_PER_BATCH = 4096


class PrefixTrie(NamedTuple):
    """A trie in which each node is a distinct prefix of turns, and its members are the conversations with that prefix.

    nodes has one row per node, including the root at depth 0: conv_id (its smallest member) and depth, which form its
    key; parent_conv_id; n_convs; n_children; n_leaves (childless nodes in its subtree, including itself); and
    saved_tokens, the sum over that subtree of (n_convs - 1) times the size of each node's last turn.

    endings has a node's conv_id and depth, plus conv_ids: the members that end there, in ascending order. A node with
    very many such members spans several rows with non-overlapping id ranges.

    turns has the conv_id and depth of every non-root node, plus the role and text of its last turn. Shared turns are
    therefore stored once, and restore_turns reconstructs every conversation from the three tables.
    """

    nodes: DataFrame
    endings: DataFrame
    turns: DataFrame


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Aggregate (conv_id, turn, digest, size) rows into one (conv_id, path, sizes) row per conversation."""
    steps = turns.select("conv_id", struct("turn", "digest", "size").alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids, allowMissingColumns=True)
    sorted_steps = sort_array(collect_list("step"))
    grouped = (
        steps.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(sorted_steps.alias("steps"))
    )
    path = unhex(
        array_join(transform("steps.digest", lambda digest: F.hex(digest)), "")
    )
    return grouped.select(
        "conv_id", path.alias("path"), col("steps.size").alias("sizes")
    )


def _to_forest_batches(
    schema: pa.Schema, range_id: int, **rows_by_kind: list[tuple]
) -> Iterator[pa.RecordBatch]:
    for kind, rows in rows_by_kind.items():
        null_columns = {field.name: pa.nulls(len(rows), field.type) for field in schema}
        yield pa.RecordBatch.from_pydict(
            null_columns | {"range": [range_id] * len(rows), kind: rows}, schema
        )


def _build_range_forest(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Build the forest of a sorted range, merging each batch with the stubs of earlier batches to bound memory use."""
    stubs, range_id = [], 0
    for batch in filter(len, batches):
        range_id = batch["range"][0].as_py()
        inputs = [
            TrieNode(*stub, was_stub=True) for stub in sorted(stubs, key=itemgetter(0))
        ]
        for conv_id, path, sizes in zip(
            *(batch[name].to_pylist() for name in ("conv_id", "path", "sizes"))
        ):
            inputs.append(
                TrieNode(
                    path,
                    [0, *accumulate(sizes)],
                    conv_id,
                    1,
                    may_be_first=True,
                    ends=[conv_id],
                )
            )
        nodes = list(build_forest(inputs, complete=False))
        stubs = [node.as_stub() for node in nodes if node.is_open]
        branches = [node.as_branch() for node in nodes if not node.is_open]
        endings = [node.as_ending() for node in nodes if node.ends]
        yield from _to_forest_batches(schema, range_id, branch=branches, ending=endings)
    yield from _to_forest_batches(schema, range_id, stub=stubs)


def _merge_ranges(
    forests: DataFrame, fan_in: int, complete: bool, schema: pa.Schema
) -> DataFrame:
    """Merge the stubs of each group of fan_in adjacent ranges into one forest."""

    def merge(group: pa.Table) -> pa.Table:
        inputs = sorted(
            (TrieNode(**stub, was_stub=True) for stub in group["stub"].to_pylist()),
            key=attrgetter("path"),
        )
        nodes = list(build_forest(inputs, complete))
        stubs = [node.as_stub() for node in nodes if node.is_open]
        branches = [node.as_branch() for node in nodes if not node.is_open]
        return pa.Table.from_batches(
            _to_forest_batches(
                schema, group["range"][0].as_py(), branch=branches, stub=stubs
            )
        )

    stubs = forests.where("stub IS NOT NULL").selectExpr(
        f"int(range DIV {fan_in:d}) AS range", "stub"
    )
    return stubs.groupBy("range").applyInArrow(merge, _FOREST_SCHEMA)


def _resolve_conv_id(
    df: DataFrame, ref_column: str, lookup: DataFrame, id_column: str
) -> DataFrame:
    """Resolve a node reference to its conv_id, looking it up by key if the node was still open when referenced."""
    known = df.where(f"{ref_column}.key IS NULL").withColumn(
        id_column, col(f"{ref_column}.conv_id")
    )
    pending = df.where(f"{ref_column}.key IS NOT NULL").withColumn(
        "merged_key", col(f"{ref_column}.key")
    )
    resolved = salted_join(
        pending,
        lookup.selectExpr("key AS merged_key", f"conv_id AS {id_column}"),
        "merged_key",
    )
    return known.unionByName(resolved.drop("merged_key")).drop(ref_column)


def _expand_branches(branches: DataFrame) -> DataFrame:
    """Explode each non-branching chain into one row per node. All share the members and leaves of its deepest node."""
    chain_length = greatest(F.size("totals") - 1, lit(1))
    chains = branches.withColumns(
        {"run": chain_length, "total": element_at("totals", -1)}
    )
    return chains.select(
        "*", posexplode(F.slice("totals", 1, chain_length)).alias("step", "before")
    ).selectExpr(
        "conv_id",
        "depth - run + step + 1 AS depth",
        "if(step = 0, parent_conv_id, conv_id) AS parent_conv_id",
        "n_convs",
        "if(step = run - 1, n_children, 1) AS n_children",
        "greatest(n_leaves, 1) AS n_leaves",
        "saved + (n_convs - 1) * (total - before) AS saved_tokens",
    )


def _join_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Get each node's last turn from its smallest member. Turns are numbered using digests, so texts shuffle once."""
    depth = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy("turn", "digest"))
        .cast("bigint")
    )
    last_turns = turns.select("conv_id", depth.alias("depth"), "digest").join(
        nodes, ["conv_id", "depth"], "left_semi"
    )
    texts = turns.select("conv_id", "digest", "role", "text").dropDuplicates(
        ["conv_id", "digest"]
    )
    return last_turns.join(texts, ["conv_id", "digest"]).select(
        "conv_id", "depth", "role", "text"
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    size_column: str | None = None,
    fan_in: int = 64,
) -> PrefixTrie:
    """Build a PrefixTrie from one row per turn. `conversations` may list ids that have no turns.

    Turns are equal if their role and full text match, treating null as empty. A turn's size comes from size_column
    (null counts as 0), which must agree for equal turns, and defaults to the text length in code points. Turns are
    ordered by turn_column, nulls first, with ties broken by digest, so input order never matters. Duplicate rows count
    as separate turns. Rows with a null id and all other columns are ignored. An input with no conversations produces
    no nodes, not even a root.

    Each conversation must fit in a task's memory, at about 100 bytes per turn regardless of text length.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    spark = turns.sparkSession
    configure_for_large_rows(spark)
    schema = to_arrow_schema(parse_schema(_FOREST_SCHEMA))
    conv_id = col(id_column).cast("bigint").alias("conv_id")
    size = (
        coalesce(size_column, lit(0))
        if size_column
        else length(text_or_empty(text_column))
    )
    text_cols = text_or_empty(role_column).alias("role"), text_or_empty(
        text_column
    ).alias("text")
    turns = turns.select(
        conv_id,
        col(turn_column).alias("turn"),
        *text_cols,
        size.cast("bigint").alias("size"),
    )
    turns = turns.withColumn(
        "digest", content_hash(concat_ws(":", length("role"), "role", "text"))
    )

    with working_tables(spark) as store:
        paths = store(
            _build_paths(turns, conversations and conversations.select(conv_id))
        )
        n_ranges = max(
            get_shuffle_partitions(spark),
            get_input_bytes(paths) // _PATH_BYTES_PER_RANGE,
        )
        sorted_paths = paths.repartitionByRange(
            n_ranges, "path", "conv_id"
        ).sortWithinPartitions("path", "conv_id")
        ranges = sorted_paths.withColumn("range", spark_partition_id())
        forests = [
            stored(
                ranges.mapInArrow(
                    lambda batches: _build_range_forest(batches, schema), _FOREST_SCHEMA
                )
            )
        ]
    while len(forests) == 1 or n_ranges > 1:
        n_ranges = -(-n_ranges // fan_in)
        forests.append(
            stored(_merge_ranges(forests[-1], fan_in, n_ranges == 1, schema))
        )

    branches = (
        reduce(DataFrame.union, forests).where("branch IS NOT NULL").select("branch.*")
    )
    lookup = stored(branches.where("key IS NOT NULL").select("key", "conv_id"))
    endings = _resolve_conv_id(
        forests[0].where("ending IS NOT NULL").select("ending.*"),
        "node",
        lookup,
        "conv_id",
    )
    nodes = _expand_branches(
        _resolve_conv_id(branches, "parent", lookup, "parent_conv_id")
    )
    return PrefixTrie(
        nodes,
        endings.select("conv_id", "depth", "conv_ids"),
        _join_last_turns(nodes, turns),
    )


def _compute_lineages(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Compute the `lineage` of each conv_id in nodes: the conv_ids on its path from the root, with their start depths.

    Logs that repeat the history with every request have a new conv_id at each turn, so this uses pointer jumping.
    """
    chains = nodes.where("depth > 0").groupBy("conv_id")
    chains = chains.agg(
        F.min("depth").alias("top"), F.min("parent_conv_id").alias("above")
    )
    initial_lineage = "array(struct(conv_id AS name, top)) AS lineage"
    lineages = store(
        chains.selectExpr(
            "conv_id", "if(top > 1, above, NULL) AS above", initial_lineage
        )
    )
    while not (pending := lineages.where("above IS NOT NULL")).isEmpty():
        ancestors = lineages.selectExpr(
            "conv_id AS above", "above AS beyond", "lineage AS upper"
        )
        extended = salted_join(pending, ancestors, "above").selectExpr(
            "conv_id", "beyond", "concat(upper, lineage)"
        )
        lineages = store(lineages.where("above IS NULL").union(extended))
    return lineages


def restore_turns(trie: PrefixTrie) -> DataFrame:
    """Invert build_prefix_trie, returning conv_id, turn (0-based), role and text using only the trie's three tables.

    A null role or text is restored as an empty string, and a conversation without turns produces no rows. The joins
    are salted, so a widely shared turn is spread across many tasks.
    """
    end_depth = "coalesce(get(lineage, i + 1).top - 1, depth) AS foot"
    chains = f"inline(transform(lineage, (run, i) -> struct(run.name AS name, run.top AS top, {end_depth})))"
    with working_tables(trie.nodes.sparkSession) as store:
        members = store(
            trie.endings.where("depth > 0").selectExpr(
                "conv_id", "depth", "explode(conv_ids) AS member"
            )
        )
        paths = salted_join(
            members, _compute_lineages(trie.nodes, store), "conv_id"
        ).selectExpr("member", chains)
        steps = paths.selectExpr(
            "member", "name AS conv_id", "explode(sequence(top, foot)) AS depth"
        )
        steps = stored(steps.selectExpr("member", "struct(conv_id, depth) AS node"))
    texts = stored(
        trie.turns.selectExpr("struct(conv_id, depth) AS node", "role", "text")
    )
    return salted_join(steps, texts, "node").selectExpr(
        "member AS conv_id", "node.depth - 1 AS turn", "role", "text"
    )


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Return conv_id, depth and ends_sha256: the SHA-256 of the ids that end at a node, ascending and comma-separated.

    One hash can't be split across tasks, so the ids are serialized before the shuffle and only streamed through it.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        columns = ("conv_id", "depth", "listed")
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[name].to_pylist() for name in columns))
        )
        for node_key, chunks in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256(next(chunks)[-1])
            for *_, ids_csv in chunks:
                digest.update(b"," + ids_csv)
            yield *node_key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_digests(batches)
        while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*batch_rows)), ["conv_id", "depth", "ends_sha256"]
            )

    ids_csv = "binary(array_join(cast(conv_ids AS array<string>), ',')) AS listed"
    chunks = endings.selectExpr(
        "conv_id", "depth", "conv_ids[0] AS first", ids_csv
    ).repartition("conv_id", "depth")
    sorted_chunks = chunks.sortWithinPartitions("conv_id", "depth", "first")
    return sorted_chunks.mapInArrow(
        hash_partition, "conv_id bigint, depth bigint, ends_sha256 string"
    )
