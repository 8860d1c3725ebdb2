from collections import Counter

import pytest

import corpus_pipeline
from hairline.llm.personal_data import seed_spans
from hairline.llm.queries import read_table
from hairline.llm.scratch import stored
from tests.llm.corpus import to_row_counter
from tests.support.tables import collect_by_key, collect_dicts, read_parquet_rows


def collect_stage_results(spark, data_dir):
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    assert to_row_counter(
        stage_dfs[-1].filter("piece = 0"), "doc_id"
    ) == to_row_counter(stage_dfs[-2], "doc_id")
    return stage_dfs


def test_each_stage_applies_its_transformation(spark, tables):
    docs_df, clean_df, deduped_df, redacted_df, mixed_df, packed_df = (
        collect_stage_results(spark, tables)
    )

    clean_by_id = collect_by_key(clean_df, "doc_id")
    outcomes = Counter(
        (label["toxic"], label["doc_id"] in clean_by_id)
        for label in read_parquet_rows(tables, "labels")
    )
    assert outcomes[0, False] <= 1 and outcomes[1, False] > 2 * outcomes[1, True]

    assert (
        to_row_counter(deduped_df) < to_row_counter(clean_df) < to_row_counter(docs_df)
    )
    assert max(to_row_counter(deduped_df, "text").values()) == 1

    before = collect_by_key(deduped_df, "doc_id")
    after = collect_by_key(redacted_df, "doc_id")
    changed_ids = {doc_id for doc_id in before if before[doc_id] != after[doc_id]}
    assert changed_ids and changed_ids == {
        doc_id for doc_id, doc in before.items() if seed_spans(doc["text"])
    }
    assert all(
        not seed_spans(doc["text"]) and doc["n_chars"] == len(doc["text"])
        for doc in after.values()
    )

    assert to_row_counter(mixed_df).keys() < to_row_counter(redacted_df).keys() and max(
        to_row_counter(mixed_df).values()
    ) in (2, 3)
    words_before, words_after = (
        sum(len(doc["text"].split()) for doc in collect_dicts(df))
        for df in (redacted_df, mixed_df)
    )
    assert words_after == pytest.approx(words_before, rel=0.02)

    chunks = collect_by_key(packed_df, "doc_id", "copy", "piece").values()
    assert max(to_row_counter(packed_df, "doc_id", "sequence_id").values()) == 1
    assert (
        len({chunk["sequence_id"] for chunk in chunks})
        < 1.015 * sum(chunk["length"] for chunk in chunks) / 1024
    )


def test_edge_case_rows_and_extra_columns_pass_through_all_stages(spark, odd_corpus):
    docs_df, clean_df, deduped_df, redacted_df, mixed_df, _ = collect_stage_results(
        spark, odd_corpus
    )
    assert to_row_counter(clean_df) == to_row_counter(docs_df)
    assert (
        to_row_counter(redacted_df) == to_row_counter(deduped_df)
        and deduped_df.count() == 11
    )
    assert to_row_counter(mixed_df).keys() <= to_row_counter(redacted_df).keys()


def test_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
