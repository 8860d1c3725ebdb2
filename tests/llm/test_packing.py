import bisect
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from hairline.llm.packing import assemble_sequences, pack_best_fit
from hairline.llm.queries import TOKENIZER_FILE, sequence_packing
from hairline.llm.tokens import ID_TYPE, CachingEncoder, tokenize_into_pieces
from tests.llm.corpus import (
    documents,
    create_df,
    make_edge_case_documents,
    to_row_counter,
    with_clashing_columns,
)
from tests.support.settings import without_broadcasts
from tests.support.tables import collect_dicts, read_parquet_rows

FRAGMENTS = [
    *" \n\t\r.,'!1aZé\x1c\x85  　́漢😀",
    "  ",
    "'s",
    "'re",
    " the",
    "<|endoftext|>",
]
RNG = np.random.default_rng(0)
LENGTH_DISTRIBUTIONS = {
    "uniform": RNG.integers(1, 129, 3000),
    "short": RNG.lognormal(2.5, 0.8, 3000).clip(1, 128).astype(int),
    "one common length": [*[50] * 1500, *RNG.integers(1, 129, 3000)],
    "crumbs for large gaps": [70] * 40 + [1] * 3000,
}


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return CachingEncoder.from_file(tokenizer_file)


def reference_token_ids(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_chunks(encoder, rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(encoder, text), 2], ID_TYPE)
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validate_and_count_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(collect_dicts(packed_df), key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None)
@example(texts=["\n\n", "."])
@example(texts=["Hello.\n\n", "World", "two  ", "", "blanks"])
@example(texts=["a\n\n<|endoftext|>", "b  <|endoftext|> c"])
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    assert encoder.by_word
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        reference_token_ids(encoder, text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    encoder = CachingEncoder.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert not encoder.by_word
    assert encoder.encode(pa.array(["Two  Words."]))[0].tolist() == reference_token_ids(
        encoder, "Two  Words."
    )


@pytest.mark.parametrize("kind", LENGTH_DISTRIBUTIONS)
def test_sequence_count_is_close_to_sequential_best_fit(spark, kind):
    chunks_df = with_clashing_columns(
        create_df(
            spark, enumerate(LENGTH_DISTRIBUTIONS[kind]), "piece long, length long"
        ),
        "offset",
        "kind",
    )
    packed_df = pack_best_fit(chunks_df.repartition(4), 128)
    assert to_row_counter(packed_df.drop("sequence_id", "offset")) == to_row_counter(
        chunks_df.drop("offset")
    )
    assert validate_and_count_sequences(packed_df, 128) <= 1.003 * sequential_best_fit(
        LENGTH_DISTRIBUTIONS[kind], 128
    )


def test_equal_length_chunks_are_packed_in_input_order_for_any_parallelism(spark):
    chunks_df = spark.range(24, numPartitions=3).selectExpr(
        "id AS piece", "if(id % 2 = 0, 3, 5) AS length"
    )
    expected = Counter(
        (chunk_index, chunk_index // 2, 5 * (1 - chunk_index % 2))
        for chunk_index in range(24)
    )
    for num_tasks in (1, 7):
        with without_broadcasts(spark, num_tasks):
            assert (
                to_row_counter(
                    pack_best_fit(chunks_df, 8), "piece", "sequence_id", "offset"
                )
                == expected
            )


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_file, encoder):
    rows = [
        *make_edge_case_documents(),
        *((count, " the" * count) for count in (14, 15, 16, 31, 32)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "ids", "length")
    packed_df = pack_best_fit(
        tokenize_into_pieces(docs_df, tokenizer_file, 16, end_id=2), 16
    )
    assert to_row_counter(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(reference_chunks(encoder, rows, 16))
    sequences = {
        row["sequence_id"]: row for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 16)
    for chunk in collect_dicts(packed_df):
        sequence = sequences[chunk["sequence_id"]]
        assert chunk["offset"] in sequence["offsets"]
        assert sequence["ids"].startswith(
            chunk["ids"], chunk["offset"] * ID_TYPE.itemsize
        )


def test_query_packs_every_token(spark, tiny_tables, encoder):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(tiny_tables, "documents")
    ]
    expected = Counter(
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(encoder, rows, 1024)
    )
    packed_df = sequence_packing(spark, tiny_tables)
    assert (
        to_row_counter(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert validate_and_count_sequences(packed_df, 1024) == sequential_best_fit(
        [chunk[3] for chunk in expected], 1024
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(Exception, match="can't be packed"):
        pack_best_fit(create_df(spark, [(length,)], "length int"), 8)


def test_empty_table(spark, tokenizer_file):
    assert (
        assemble_sequences(
            pack_best_fit(
                tokenize_into_pieces(documents(spark, []), tokenizer_file, 8, 2), 8
            )
        ).count()
        == 0
    )
