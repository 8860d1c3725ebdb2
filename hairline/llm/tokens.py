"""Tokenize documents and split long ones into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from hairline.llm.text import (
    to_bytes_and_offsets,
    apply_text_batch_udf,
    text_or_empty,
    from_bytes_and_offsets,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 64 << 20
_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_WORDS_PER_BATCH = 1024
# Possible lead bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def _byte_mask(values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


_LETTER_MASK = _byte_mask(string.ascii_letters.encode())
_SPLIT_PUNCTUATION = ",."


def _word_lead_byte_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the bytes that can safely start a word because they cannot start whitespace or an added token."""
    added_lead_bytes = b"".join(
        token.content.encode()[:1]
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return ~_byte_mask(_WHITESPACE_LEAD_BYTES + added_lead_bytes)


def _find_word_starts(
    data: np.ndarray, offsets: np.ndarray, lead_byte_mask: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where byte-level BPE starts a new pre-token regardless of earlier context.

    These are the start of a text, a word's leading space, both sides of a newline before a word, and a comma or period
    after a letter. Whitespace at the end of a text or before an added token is not split.
    """
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    whitespace = whitespace[
        lead_byte_mask[data[whitespace + 1]] & ~starts[whitespace + 1]
    ]
    starts[whitespace] = starts[whitespace[data[whitespace] != ord(" ")] + 1] = True
    for punctuation in _SPLIT_PUNCTUATION:
        preceding = np.flatnonzero(data[1:] == ord(punctuation))
        starts[preceding[_LETTER_MASK[data[preceding]]] + 1] = True
    return starts


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    crosses_word_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(f" \n{_SPLIT_PUNCTUATION}")
        for token in config["added_tokens"]
    )
    return (
        is_byte_level
        and config["normalizer"] is None
        and not any(crosses_word_boundary)
    )


class CachingEncoder(NamedTuple):
    """Encoder that returns exactly the wrapped tokenizer's ids, without adding special tokens.

    Byte-level BPE encodes each word independently, so for these tokenizers only the distinct words in a batch are
    encoded and recent results are cached, which is many times faster. Other tokenizers fall back to whole texts.
    """

    tokenizer: Tokenizer
    by_word: bool
    remembered: list[pa.RecordBatch]

    @classmethod
    def from_file(cls, tokenizer_file: str) -> CachingEncoder:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer, _supports_per_word_encoding(tokenizer), [])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()]
        data, offsets = to_bytes_and_offsets(texts)
        starts = np.flatnonzero(
            _find_word_starts(data, offsets, _word_lead_byte_mask(self.tokenizer))
        )
        words = from_bytes_and_offsets(data, starts).dictionary_encode()
        ids, word_offsets = to_bytes_and_offsets(
            self._encoded_words(words.dictionary).take(words.indices)
        )
        return np.split(
            ids.view(ID_TYPE),
            word_offsets[starts.searchsorted(offsets[1:-1])] // ID_TYPE.itemsize,
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encoded_words(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. The cache uses Arrow, which fits four times as many entries as a dict."""
        if sum(batch.nbytes for batch in self.remembered) > _MAX_CACHE_BYTES:
            self.remembered.clear()
        cache = pa.Table.from_batches(self.remembered, _CACHE_SCHEMA)
        word_indices = pc.index_in(cache["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        chunks = (
            misses[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(misses), _WORDS_PER_BATCH)
        )
        new_batches = [self._learnt(words.take(chunk)) for chunk in chunks]
        self.remembered.extend(new_batches)
        ids = [
            *cache["ids"].filter(word_indices.is_valid()).chunks,
            *(batch["ids"] for batch in new_batches),
        ]
        return (
            pa.chunked_array(ids, pa.large_binary())
            .combine_chunks()
            .take(np.argsort(np.append(hits, misses)))
        )

    def _learnt(self, words: pa.Array) -> pa.RecordBatch:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        ids = from_bytes_and_offsets(np.array(encoding.ids, ID_TYPE), offsets).view(
            pa.large_binary()
        )
        return pa.record_batch([words, ids], _CACHE_SCHEMA)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: the document id, piece (zero-based), start, length and ids (ID_TYPE values as bytes).

    end_id is appended to every document, so a null or empty one has a single token. Only documents longer than
    max_length are split, and every piece after the first has exactly max_length tokens. The tokenizer file is
    loaded on the driver and broadcast.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive.")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(CachingEncoder.from_file(tokenizer_file))
    )
    end_token = np.array([end_id], ID_TYPE)

    def split_into_pieces(tokens: np.ndarray) -> list[tuple]:
        ids = np.concatenate([tokens, end_token])
        bounds = pairwise(
            [0, *range(len(tokens) % max_length + 1, len(ids) + 1, max_length)]
        )
        return [
            (piece, start, end - start, ids[start:end].tobytes())
            for piece, (start, end) in enumerate(bounds)
        ]

    def tokenize_batch(texts: pa.Array) -> list:
        return list(
            map(
                split_into_pieces,
                CachingEncoder(*encoder_broadcast.value).encode(texts),
            )
        )

    schema = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    return docs.select(
        id_column,
        inline(
            apply_text_batch_udf(
                "tokenise", tokenize_batch, schema, text_or_empty(text_column)
            )
        ),
    )
