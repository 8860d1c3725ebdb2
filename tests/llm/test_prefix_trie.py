"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from hairline.llm.prefix_trie import (
    PrefixTrie,
    _compute_lineages,
    compute_ending_digests,
    build_prefix_trie,
    restore_turns,
)
from hairline.llm.scratch import stored
from hairline.runtime import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    to_row_counter,
    with_clashing_columns,
)
from tests.support.settings import without_broadcasts
from tests.support.tables import collect_dicts

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(conversations):
    """Compute the expected trie nodes and ending digests by enumerating every prefix."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    nodes, digests = Counter(), Counter()
    for prefix, ids in ids_by_prefix.items():
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        saved_chars = sum(
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1])
            for path in subtree
            if path
        )
        num_leaves = sum(not children[path] for path in subtree)
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes[
            ids[0],
            len(prefix),
            parent_id,
            len(ids),
            len(children[prefix]),
            num_leaves,
            saved_chars,
        ] += 1
        if ending_ids := [
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        ]:
            digests[
                ids[0],
                len(prefix),
                hashlib.sha256(",".join(ending_ids).encode()).hexdigest(),
            ] += 1
    return nodes, digests


def to_turn_rows(conversations):
    return [
        (conv_id, 2 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


def build_trie(spark, conversations, **options):
    ids_df = create_df(
        spark, [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    return build_prefix_trie(
        create_df(spark, to_turn_rows(conversations), SCHEMA).repartition(3),
        ids_df,
        **options,
    )


def results(trie):
    return to_row_counter(trie.nodes), to_row_counter(
        compute_ending_digests(trie.endings)
    )


def random_conversations(seed, count, pool_size, max_turns):
    rng = random.Random(seed)
    turn_pool = [
        (rng.choice(["user", "assistant"]), "é" * rng.randrange(9))
        for _ in range(pool_size)
    ]
    ids = rng.sample(range(-99, 1100), count)
    return {
        conv_id: rng.choices(turn_pool, k=rng.randint(0, max_turns)) for conv_id in ids
    }


USER_TURNS = [("user", f"step {number}") for number in range(60)]
CONVERSATIONS_BY_SHAPE = {
    "bushy": random_conversations(1, 400, 3, 7),
    "wide": random_conversations(2, 300, 18, 3),
    "one greeting": {
        conv_id: [USER_TURNS[0], *turns]
        for conv_id, turns in random_conversations(3, 200, 2, 4).items()
    },
    "staircase": {
        100 - length: USER_TURNS[:length] + [("user", "bye")] * (length % 2)
        for length in range(5, 60)
    },
    "copies": {conv_id: USER_TURNS[:3] for conv_id in range(250)},
}


@pytest.mark.parametrize("shape", CONVERSATIONS_BY_SHAPE)
def test_matches_reference_across_range_partitions_batches_and_merges(spark, shape):
    small_batches = session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    )
    with without_broadcasts(spark, tasks=9), small_batches:
        assert results(
            build_trie(spark, CONVERSATIONS_BY_SHAPE[shape], fan_in=2)
        ) == reference_trie(CONVERSATIONS_BY_SHAPE[shape])


def test_worked_example(spark):
    hello = ("user", "hello")
    short_reply = ("assistant", "hi")
    long_reply = ("assistant", "good day")
    trie = build_trie(
        spark,
        {
            7: [hello, short_reply],
            3: [hello, long_reply],
            10: [hello, short_reply],
            9: [hello],
            2: [],
        },
    )
    assert sorted(to_row_counter(trie.nodes)) == [
        (2, 0, None, 5, 1, 2, 17),
        (3, 1, 2, 4, 2, 2, 17),
        (3, 2, 3, 1, 0, 1, 0),
        (7, 2, 3, 2, 0, 1, 2),
    ]
    endings = {
        (row["conv_id"], row["depth"], conv_id)
        for row in collect_dicts(trie.endings)
        for conv_id in row["conv_ids"]
    }
    assert endings == {(2, 0, 2), (3, 1, 9), (3, 2, 3), (7, 2, 7), (7, 2, 10)}


def test_trie_is_lossless_and_deduplicates_shared_turns(spark):
    conversations = CONVERSATIONS_BY_SHAPE["bushy"] | {
        2000 + i: [("", text or "")] * 2 for i, text in enumerate(EDGE_CASE_TEXTS)
    }
    trie = build_trie(spark, conversations)
    parents = {row[:2]: row[2] for row in to_row_counter(trie.nodes)}
    turns = {row[:2]: row[2:] for row in to_row_counter(trie.turns)}

    def rebuild_prefix(conv_id, depth):
        return (
            [*rebuild_prefix(parents[conv_id, depth], depth - 1), turns[conv_id, depth]]
            if depth
            else []
        )

    endings = collect_dicts(trie.endings)
    assert {
        conv_id: rebuild_prefix(row["conv_id"], row["depth"])
        for row in endings
        for conv_id in row["conv_ids"]
    } == conversations
    assert trie.turns.count() == len(parents) - 1 < len(to_turn_rows(conversations)) / 2


def to_turn_counter(conversations):
    return Counter(
        (conv_id, turn_number // 2, *turn)
        for conv_id, turn_number, *turn in to_turn_rows(conversations)
    )


def test_persisted_trie_restores_conversations_without_broadcasts(spark):
    conversations = CONVERSATIONS_BY_SHAPE["one greeting"] | {
        2000 + i: [("", text or "")] * 2 for i, text in enumerate(EDGE_CASE_TEXTS)
    }
    conversations |= {3000 + conv_id: USER_TURNS[:3] for conv_id in range(500)} | {
        -500: [],
        5000: [],
    }
    trie = PrefixTrie(*map(stored, build_trie(spark, conversations)))
    with without_broadcasts(spark):
        assert to_row_counter(restore_turns(trie)) == to_turn_counter(conversations)


def test_cumulative_chat_history_is_restored_in_few_iterations(spark):
    conversations = {length: USER_TURNS[:length] for length in range(1, 33)}
    stored_dfs = []
    trie = build_trie(spark, conversations)
    assert to_row_counter(restore_turns(trie)) == to_turn_counter(conversations)
    lineages_df = _compute_lineages(
        trie.nodes, lambda df: stored_dfs.append(df) or stored(df)
    )
    assert (
        len(stored_dfs) == 1 + 5
        and max(len(row["lineage"]) for row in collect_dicts(lineages_df)) == 32
    )


def test_duplicate_conversations_are_distributed_across_tasks(spark):
    with without_broadcasts(spark, tasks=10):
        assert (
            max(
                len(row["conv_ids"])
                for row in collect_dicts(
                    build_trie(spark, CONVERSATIONS_BY_SHAPE["copies"]).endings
                )
            )
            < 50
        )


def test_edge_case_rows(spark):
    conversations = {
        conv_id: [("user", text or "")]
        for conv_id, text in enumerate(EDGE_CASE_TEXTS, 100)
    }
    rows = [
        (conv_id, 0, "user", text) for conv_id, text in enumerate(EDGE_CASE_TEXTS, 100)
    ]
    rows += [
        (1, -5, "ab", "c"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 9, "a", "bc"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (3, 0, "user", "one"),
        (3, 0, "user", "one"),
        (4, 0, "user", "x" * 199_999 + "y"),
    ]
    conversations |= {
        1: [("", ""), ("ab", "c")],
        2: [("", ""), ("a", "bc")],
        3: [("user", "one")] * 2,
    }
    conversations[4] = [rows[-1][2:]]
    turns_df = with_clashing_columns(
        create_df(spark, rows, SCHEMA), "path", "step", "range", "depth"
    )
    assert results(build_prefix_trie(turns_df, turns_df)) == reference_trie(
        conversations
    )


def test_turn_tie_breaking_is_independent_of_row_order(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
    ]
    trie = build_prefix_trie(create_df(spark, rows, SCHEMA))
    assert sorted(to_row_counter(trie.nodes, "depth", "n_convs")) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]
    assert to_row_counter(trie.turns, "conv_id", "text") == {(1, "a"): 1, (1, "b"): 1}


def test_long_conversation_with_custom_size_column(spark):
    turns_df = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "id DIV 2 AS text"
    )
    nodes_df = build_prefix_trie(
        turns_df.selectExpr("*", "3 AS tokens"), size_column="tokens"
    ).nodes
    expected = Counter(
        (depth, 2, 3 * min(20_001 - depth, 20_000)) for depth in range(20_001)
    )
    assert to_row_counter(nodes_df, "depth", "n_convs", "saved_tokens") == expected


def test_empty_table(spark):
    trie = build_prefix_trie(create_df(spark, [], SCHEMA))
    assert results(trie) == (Counter(), Counter()) and restore_turns(trie).isEmpty()
