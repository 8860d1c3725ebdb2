"""Words, hashes and keys of texts, and the way that batches of texts reach numpy."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_count,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hairline.runtime import configure_for_large_rows

# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def to_utf8_bytes(column: str) -> Column:
    return text_or_empty(column).cast("binary")


def content_hash(value: Column) -> Column:
    """128 bits that stand for a text. Results are joined back by these, as ids may be null or repeated."""
    return unhex(substring(sha2(value, 256), 1, 32))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scrambles unsigned 64-bit integers, one to one."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


def position_weights(count: int) -> np.ndarray:
    """Odd multipliers that make a sum of hashes depend on their order."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A hash for each run of as many words as there are place_weights."""
    return np.correlate(hashes, weights) if len(hashes) >= len(weights) else hashes[:0]


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and where each text starts and the last one ends. Nothing is copied."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of bytes_and_offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def apply_text_batch_udf(
    name: str,
    function: Callable,
    data_type: str,
    texts: Column,
    *more: Column,
    batch_bytes: int = 4 << 20
) -> Column:
    """Applies a function from Arrow arrays to a result per row. It gets whole texts, about batch_bytes at a time."""
    configure_for_large_rows(SparkSession.active())
    result_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        lengths = pc.binary_length(columns[0]).fill_null(0).to_numpy()
        parts = (lengths.cumsum() - lengths) // batch_bytes
        bounds = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
        results = (
            function(*(column[start:end] for column in columns))
            for start, end in pairwise(bounds)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    apply.__name__ = name
    return arrow_udf(apply, result_type)(texts, *more)


def apply_text_udf(
    name: str, function: Callable, data_type: str, texts: Column, *more: Column
) -> Column:
    """Like per_batch, for a function of one text and the other values of its row."""

    def each(*columns: pa.Array) -> list:
        return list(map(function, *(column.to_pylist() for column in columns)))

    return apply_text_batch_udf(name, each, data_type, texts, *more)


def word_count(column: str) -> Column:
    return regexp_count(text_or_empty(column), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def to_numpy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Batches of non-null numbers as numpy columns."""
    return ([column.to_numpy() for column in batch.columns] for batch in batches)
