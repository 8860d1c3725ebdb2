"""Fuzzy hashing with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Flipping one bit of a word
therefore yields a word that decodes to a codeword within distance 4 of the original. There are at most six of these.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
MAX_NEARBY_CODEWORDS = 6

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of up to four bits.

    The lowest-weight pattern comes first and is repeated to pad short rows.
    """
    bit_sets = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)
    patterns_by_syndrome = [[] for _ in range(1 << CHECK_BITS)]
    for syndrome, pattern in zip(_compute_syndromes(patterns), patterns):
        patterns_by_syndrome[syndrome].append(pattern)
    return np.array(
        [
            row + row[:1] * (MAX_NEARBY_CODEWORDS - len(row))
            for row in patterns_by_syndrome
        ],
        np.uint32,
    )


_CORRECTIONS = _build_correction_table()


def nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords within Hamming distance 4 of each word, as an n x 6 array.

    The nearest codeword comes first and is repeated to pad short rows. If two words differ in at most one bit, the
    first index of each is among the other's six.
    """
    return (words[:, None] ^ _CORRECTIONS[_compute_syndromes(words)]) >> CHECK_BITS
