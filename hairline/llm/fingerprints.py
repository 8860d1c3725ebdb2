"""Document fingerprinting using locally consistent parsing.

Text is parsed level by level. Runs of a repeated symbol are collapsed into one symbol, and deterministic coin tossing
then picks phrase boundaries based only on a few neighboring symbols. Each phrase is hashed by content, and the hashes
become the symbols of the next level. Equal substrings are therefore parsed into the same phrases regardless of
position, except near their edges. A fingerprint is the hash of the whole text plus a sample of its phrase hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    lit,
    regexp_extract_all,
    sort_array,
    substr,
)

from hairline.llm.text import (
    to_bytes_and_offsets,
    mix64,
    apply_text_batch_udf,
    to_utf8_bytes,
)

SAMPLE_SIZE = 64
# Skip level 1: its phrases are about three bytes long and common to all texts in a language.
FIRST_SAMPLED_LEVEL = 2

# Four rounds reduce 64-bit hashes to 128, 14, 8 and finally 6 distinct labels.
_COIN_TOSS_ROUNDS = 4
_ROOT_BYTES = 8
_SAMPLE_HASH_DTYPE = np.dtype(">u4")
_BYTES_PER_BATCH = 1 << 17
# Odd multipliers for hashing a run's length and a symbol's position within its phrase.
_RUN_LENGTH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MULTIPLIER = 0xD1342543DE82EF95


class ParseLevel(NamedTuple):
    """Concatenated phrase hashes of several texts: the next counts[i] entries of `names` belong to text texts[i]."""

    names: np.ndarray
    texts: np.ndarray
    counts: np.ndarray


def _deterministic_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel each symbol by the position and value of the lowest bit that differs from the previous label.

    Adjacent labels remain distinct.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)


def _find_phrase_boundaries(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a mask of phrase starts, placed at the local maxima of the labels.

    Every phrase has at least two symbols, unless its text has only one.
    """
    labels = symbols
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, text_starts)
    is_boundary = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    is_boundary[text_starts - 1] = is_boundary[(text_starts + 1) % len(symbols)] = False
    is_boundary[text_starts] = True
    return is_boundary


def _collapse_runs(
    symbols: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_run_start = symbols != np.roll(symbols, 1)
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(symbols)).view(np.uint64)
    return mix64(
        symbols[run_starts] + run_lengths * _RUN_LENGTH_MULTIPLIER
    ), run_starts.searchsorted(text_starts)


def _hash_phrases(
    symbols: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(_find_phrase_boundaries(symbols, text_starts))
    positions = np.arange(len(symbols)) - starts.repeat(
        np.diff(starts, append=len(symbols))
    )
    return np.add.reduceat(
        mix64(symbols + positions.view(np.uint64) * _POSITION_MULTIPLIER), starts
    ), starts.searchsorted(text_starts)


def parse_levels(texts: pa.Array) -> Iterator[ParseLevel]:
    """Yield parse levels starting at level 1. Each text is parsed independently until it is a single phrase."""
    symbols, offsets = to_bytes_and_offsets(texts)
    text_ids = np.flatnonzero(np.diff(offsets))
    counts = np.diff(offsets)[text_ids]
    while len(text_ids):
        symbols, text_starts = _hash_phrases(
            *_collapse_runs(symbols, counts.cumsum() - counts)
        )
        counts = np.diff(text_starts, append=len(symbols))
        yield ParseLevel(symbols, text_ids, counts)
        is_active = counts > 1
        symbols = symbols[is_active.repeat(counts)]
        text_ids = text_ids[is_active]
        counts = counts[is_active]


def _compute_fingerprints(texts: pa.Array, sample_size: int) -> list[bytes]:
    id_prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << 32
    root_hashes = np.zeros(len(texts), np.uint64)
    entries = []
    for height, level in enumerate(parse_levels(texts), 1):
        root_hashes[level.texts] = level.names[level.counts.cumsum() - 1]
        if height >= FIRST_SAMPLED_LEVEL:
            entries.append(
                id_prefixes[level.texts].repeat(level.counts) | level.names >> 32
            )
    entries = np.sort(np.concatenate([*entries, id_prefixes[:-1] | root_hashes >> 32]))
    entries = entries[np.append(True, entries[1:] != entries[:-1])]
    samples = np.split(
        entries.astype(_SAMPLE_HASH_DTYPE), entries.searchsorted(id_prefixes[1:-1])
    )
    return [
        root.to_bytes(_ROOT_BYTES) + hashes[:sample_size].tobytes()
        for root, hashes in zip(root_hashes.tolist(), samples)
    ]


def fingerprint(text_column: str = "text", sample_size: int = SAMPLE_SIZE) -> Column:
    """Return a binary fingerprint: an 8-byte hash of the text, then its sample_size lowest 4-byte phrase hashes.

    Equal texts have equal fingerprints, and null is treated as an empty string. Texts are parsed in full as UTF-8,
    regardless of length.
    """
    batch_fn = partial(_compute_fingerprints, sample_size=sample_size)
    return apply_text_batch_udf(
        "fingerprint",
        batch_fn,
        "binary",
        to_utf8_bytes(text_column),
        batch_bytes=_BYTES_PER_BATCH,
    )


def jaccard_similarity(
    left: Column, right: Column, sample_size: int = SAMPLE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases from their fingerprints. Null if either is null."""

    def extract_phrase_hashes(fingerprint_col: Column) -> Column:
        hex_digits = substr(F.hex(fingerprint_col), lit(2 * _ROOT_BYTES + 1))
        return regexp_extract_all(
            hex_digits, lit(f".{{{2 * _SAMPLE_HASH_DTYPE.itemsize}}}"), 0
        )

    left_hashes = extract_phrase_hashes(left)
    right_hashes = extract_phrase_hashes(right)
    bottom_k = F.slice(
        sort_array(array_union(left_hashes, right_hashes)), 1, sample_size
    )
    return array_size(
        array_intersect(bottom_k, array_intersect(left_hashes, right_hashes))
    ) / array_size(bottom_k)
