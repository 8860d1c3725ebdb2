import random
import re
from collections import Counter

import pytest

from hairline.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    random_text,
    to_row_counter,
    with_clashing_columns,
    random_words,
)
from tests.support.tables import collect_by_key

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def reference_substring_removal(rows, window):
    doc_words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    expected = Counter()
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        expected[
            doc_id,
            len(words),
            len(removed),
            " ".join(w for i, w in enumerate(words) if i not in removed),
        ] += 1
    return expected


@pytest.mark.parametrize(("window", "letters"), [(2, 90), (5, 6), (12, 2)])
def test_graph_with_branches_and_cycles_matches_brute_force(spark, window, letters):
    rng = random.Random(window)
    rows = [
        (i, " ".join(str(rng.randrange(letters)) for _ in range(rng.randrange(60))))
        for i in range(70)
    ]
    expected = reference_substring_removal(rows, window)
    assert sum(0 < n_removed < n_words for _, n_words, n_removed, _ in expected) > 15
    assert (
        to_row_counter(
            remove_repeated_passages(documents(spark, rows), window), *RESULT_COLUMNS
        )
        == expected
    )


def test_overlapping_passages_and_edge_case_rows_match_brute_force(spark):
    passage = random_words("passage", 400)
    rng = random.Random(0)
    rows = make_edge_case_documents()
    for i in range(30):
        excerpt = passage[rng.randrange(360) :][: rng.randint(30, 60)]
        rows.append(
            (
                i,
                " ".join(
                    [*random_words(i, i % 3 * 20), *excerpt, *random_words(~i, i)]
                ),
            )
        )
    for length in (34, 35, 36):
        rows.append(
            (
                length,
                f"{random_text(length / 2, length)}\nbetween  {random_text(length / 2, length)}",
            )
        )
    rows += [
        (40, random_text("case", 50)),
        (41, random_text("case", 50).upper()),
        (42, "ha " * 35),
        (43, "ho " * 36),
    ]
    cleaned_df = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows), "n_words")
    )
    assert to_row_counter(cleaned_df, *RESULT_COLUMNS) == reference_substring_removal(
        rows, 35
    )
    assert to_row_counter(cleaned_df, "key", "spans", "a.b") == {
        ("theirs",) * 3: len(rows)
    }


def test_removes_passage_at_end_of_long_text(spark):
    rows = [
        (1, f"{random_text('long', 70_000)} {random_text('shared', 40)}"),
        (2, random_text("shared", 40)),
    ]
    cleaned_by_id = collect_by_key(
        remove_repeated_passages(documents(spark, rows)), "doc_id"
    )
    assert cleaned_by_id[1]["removed_spans"] == [{"start": 70_000, "end": 70_040}]
    assert cleaned_by_id[2]["removed_spans"] == [{"start": 0, "end": 40}]


def test_keep_layout_preserves_whitespace(spark):
    rows = [
        (1, " Title\n\nsee our terms\nBody  text.\n"),
        (2, "see our terms"),
        (3, " \n"),
    ]
    cleaned_by_id = collect_by_key(
        remove_repeated_passages(documents(spark, rows), 3, keep_layout=True), "doc_id"
    )
    assert cleaned_by_id[1]["kept_text"] == " Title\n\nBody  text.\n"
    assert cleaned_by_id[1]["removed_spans"] == [{"start": 1, "end": 4}]
    assert (cleaned_by_id[2]["kept_text"], cleaned_by_id[3]["n_words"]) == ("", 0)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
