import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hairline.llm.divergence import SCALE, SourceAudit, smoothed_share
from hairline.llm.quadtree import QuadTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    to_row_counter,
    with_clashing_columns,
    random_words,
)
from tests.support.settings import without_broadcasts

SCHEMA = "lang string, source string, text string"
CELLS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 7), st.integers(0, 31)), unique=True, max_size=80
)


def reference_audit(rows, min_documents=3, smoothing=1, top=200):
    """Compute the source-pair and distinctive-term reports from a dense matrix using exact integer arithmetic."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = [
            term.encode().lower().decode()
            for term in re.findall(r"[A-Za-z\x80-\U0010FFFF]+", text or "")
        ]
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(counts, vocabulary):
        total = sum(counts[term] + smoothing for term in vocabulary)
        return {
            term: 1 + SCALE * (counts[term] + smoothing) // total for term in vocabulary
        }

    def rank_by_score(lang, source, scores):
        sorted_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (lang, source, item, scores[item], rank)
            for rank, item in enumerate(sorted_items, 1)
        ]

    pair_rows, term_rows = [], []
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        baseline = compute_shares(sum(counts_by_source.values(), Counter()), vocabulary)
        shares = {
            source: compute_shares(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in shares.items():
            divergences = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for other, q in shares.items()
                if q is not p
            }
            overused = {
                t: (p[t] - baseline[t]) ** 2 // baseline[t]
                for t in vocabulary
                if counts_by_source[source][t] and p[t] > baseline[t]
            }
            pair_rows += rank_by_score(lang, source, divergences)
            term_rows += rank_by_score(lang, source, overused)[:top]
    return Counter(pair_rows), Counter(term_rows)


def reports(audit, top=200):
    return to_row_counter(audit.source_pairs()), to_row_counter(
        audit.telling_terms(top).drop("count")
    )


def make_skewed_corpus():
    """Generate a corpus where one source has about a third of the rows and each source favours different terms."""
    rng = random.Random(3)
    vocabulary = random_words("audit", 300)
    sources = [0 if rng.random() < 1 / 3 else rng.randrange(11) for _ in range(260)]
    word_lists = (
        [
            vocabulary[(20 * source + int(rng.expovariate(0.03))) % 300]
            for _ in range(25)
        ]
        for source in sources
    )
    return [
        (rng.choice("aab"), f"source{source}", ", ".join(words).title())
        for source, words in zip(sources, word_lists)
    ]


def tree(cells):
    return QuadTree(*np.array(cells, np.int64).reshape(-1, 2).T, height=5)


def collect_column_pairs(left_tree, right_tree):
    return [
        pair
        for left, right in left_tree.column_pairs(right_tree)
        for pair in zip(left.tolist(), right.tolist())
    ]


@settings(deadline=None)
@given(CELLS_STRATEGY, CELLS_STRATEGY)
def test_column_pairs_yields_exactly_the_same_column_cells(left, right):
    left_tree = tree(left)
    cross_pairs = [
        (i, j)
        for i, j in product(range(len(left)), range(len(right)))
        if left[i][1] == right[j][1]
    ]
    self_join_pairs = [
        [i, j] for i, j in combinations(range(len(left)), 2) if left[i][1] == left[j][1]
    ]
    assert sorted(collect_column_pairs(left_tree, tree(right))) == cross_pairs
    assert (
        sorted(map(sorted, collect_column_pairs(left_tree, left_tree)))
        == self_join_pairs
    )


def test_all_zero_quadrant_is_single_leaf():
    sparse_tree = QuadTree(
        np.array([0, (1 << 20) - 1]), np.array([0, (1 << 20) - 1]), height=20
    )
    assert [len(level) for level in sparse_tree.levels] == [1] + [2] * 19


@pytest.mark.parametrize(
    "tile", [{}, {"band_rows": 3, "strip_terms": 70}, {"band_rows": 1}], ids=str
)
def test_reports_match_dense_reference_for_any_tile_size(spark, tile):
    rows = make_skewed_corpus()
    assert reports(
        SourceAudit(create_df(spark, rows, SCHEMA).repartition(4), **tile), top=9
    ) == reference_audit(rows, top=9)


def test_term_contributions_sum_to_pair_divergence(spark):
    rows = [
        *make_skewed_corpus(),
        ("a", None, None),
        ("rare", "one", "word"),
        ("rare", "it's", ""),
    ]
    audit = SourceAudit(create_df(spark, rows, SCHEMA))
    expected = {row[:3]: row[3] for row in reference_audit(rows)[0]}
    both_directions = [("a", "source0", "source7"), ("a", "source7", "source0")]
    for pair in [*both_directions, ("a", "", "source3"), ("rare", "one", "it's")]:
        assert (
            sum(row[-1] for row in to_row_counter(audit.pair_terms(*pair)).elements())
            == expected[pair]
        )
    for pair in [("a", "source0", "source0"), ("rare", "one", "source0")]:
        with pytest.raises(ValueError, match="aren't two sources"):
            audit.pair_terms(*pair)


def test_pair_terms_match_worked_example(spark):
    """With a four-term vocabulary, smoothed shares are multiples of 1/8 in source "one" and 1/5 in source "two"."""
    rows = [("en", "one", "a a a b"), ("en", "two", "b"), ("en", "three", "c d")]
    eighth, fifth = SCALE // 8, SCALE // 5
    assert to_row_counter(
        SourceAudit(create_df(spark, rows, SCHEMA), 1).pair_terms("en", "one", "two")
    ).keys() == {
        ("a", 1, 3, 0, (4 * eighth - fifth) ** 2 // (fifth + 1)),
        ("b", 1, 1, 1, (2 * eighth - 2 * fifth) ** 2 // (2 * fifth + 1)),
        (None, 2, 0, 0, 2 * ((eighth - fifth) ** 2 // (fifth + 1))),
    }


def test_custom_min_documents_and_smoothing_without_broadcasts(spark):
    rows = make_skewed_corpus()
    with without_broadcasts(spark):
        assert reports(
            SourceAudit(create_df(spark, rows, SCHEMA), 1, 7)
        ) == reference_audit(rows, 1, 7)


def test_edge_case_rows(spark):
    """Null keys group with empty strings, duplicates count, ties sort by UTF-8, and one language has no vocabulary."""
    rows = [
        (lang, source, text)
        for lang, source in [(None, None), ("", ""), ("", "￮")]
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        ("", "😀", None),
        ("", "￯", "1 2"),
        *[("", "tie", "😀 ￮ ÉCOLE école a@b[c`d{e")] * 3,
    ]
    rows += [("rare", "one", "word word word"), ("rare", "two", "word")]
    pairs, terms = reports(
        SourceAudit(
            with_clashing_columns(
                create_df(spark, rows, SCHEMA), "term", "rank", "width"
            )
        )
    )
    assert (pairs, terms) == reference_audit(rows)
    assert pairs["rare", "one", "two", 0, 1] == 1


def test_smoothed_share_is_exact_beyond_64_bits(spark):
    count = 7_000_000_000_001
    total = 23_000_000_000_003
    vocab_size = 999_999_937
    df = create_df(
        spark, [(count, total, vocab_size)], "count long, total long, width long"
    )
    assert df.select(smoothed_share("count", "total", 1)).first()[0] == 1 + SCALE * (
        count + 1
    ) // (total + vocab_size)


def test_empty_table(spark):
    assert reports(SourceAudit(create_df(spark, [], SCHEMA))) == (Counter(), Counter())
