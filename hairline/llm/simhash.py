"""Near-duplicate document detection using SimHash and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints differ in at most four bits, then either
one segment is equal or two segments differ in one bit each. Each segment therefore serves as an exact key, and
each pair of segments yields keys built from the indices of nearby Golay codewords. Fingerprints are indexed
by their nearest codewords, probe all nearby ones, and verify the candidates. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from hairline.llm.golay import nearby_codeword_indices
from hairline.llm.graphs import (
    EDGE_SCHEMA,
    connected_components,
    reduce_to_spanning_edges,
    assign_blocks,
)
from hairline.llm.rows import wrap_row
from hairline.llm.scratch import Materializer, stored, working_tables
from hairline.llm.text import (
    to_numpy_batches,
    content_hash,
    apply_text_udf,
    text_or_empty,
    to_utf8_bytes,
)
from hairline.operators.joins import salted_join, get_shuffle_partitions
from hairline.runtime import split_by_bloom_filter

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SHINGLE_SEED = 42
_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
_SHINGLES_PER_BATCH = 1 << 15
_BLOCK_SIZE = 1024
_LONG_KEYS_THRESHOLD = 20_000_000
# An odd multiplier that avoids key collisions between LSH tables.
_TABLE_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    starts = np.append(0, spaces + 1)
    ends = np.append(spaces[shingle_words - 1 :], len(normalized))
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(ends), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        shingles = [
            normalized[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)),
            "<u8",
            len(shingles),
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(ends)), "little", signed=True
    )


def simhash(text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash. A bit is set if it is set in the XXH64 of more than half of the text's word shingles.

    Only ASCII letters are lowercased. Text shorter than a shingle counts as one shingle; text without words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    return apply_text_udf(
        "simhash",
        partial(_compute_fingerprint, shingle_words=shingle_words),
        "bigint",
        to_utf8_bytes(text_column),
    )


class _LshTable(NamedTuple):
    """An LSH table matching fingerprints that agree on the exact bits and differ by at most a bit per fuzzy segment."""

    fuzzy: tuple[range, ...]
    exact: tuple[int, ...]

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of keys per fingerprint, with its index key first, and a mask of the keys to probe."""
        keys = (fingerprints & sum(1 << bit for bit in self.exact))[:, None]
        probe_mask = np.ones_like(keys, bool)
        for segment in self.fuzzy:
            indices = nearby_codeword_indices(
                fingerprints >> segment.start & (1 << len(segment)) - 1
            )
            is_distinct = np.c_[
                np.ones(len(keys), bool), indices[:, 1:] != indices[:, :1]
            ]
            keys = (keys[:, :, None] | indices[:, None, :] << segment.start).reshape(
                len(keys), -1
            )
            probe_mask = (probe_mask[:, :, None] & is_distinct[:, None, :]).reshape(
                keys.shape
            )
        # Matches are symmetric, so only the fingerprint with the lower index key needs to probe.
        return keys, probe_mask & (keys >= keys[:, :1])


def _build_lsh_tables(long_keys: bool) -> list[_LshTable]:
    def get_extra_bits(
        segments: tuple[range, ...], max_errors: int
    ) -> list[tuple[int, ...]]:
        """For long keys, split the bits into max_errors + 1 blocks so that at least one block matches exactly."""
        bits = tuple(bit for segment in segments for bit in segment)
        return (
            [bits[block :: max_errors + 1] for block in range(max_errors + 1)]
            if long_keys
            else [()]
        )

    tables = []
    for segment in _SEGMENTS:
        others = tuple(other for other in _SEGMENTS if other != segment)
        tables += [
            _LshTable((), (*segment, *bits))
            for bits in get_extra_bits(others, MAX_DISTANCE)
        ]
        tables += [
            _LshTable(others, bits)
            for bits in get_extra_bits((segment,), MAX_DISTANCE - len(others))
        ]
    return tables


def _build_postings(
    nodes: DataFrame, tables: list[_LshTable], keys_each: int | None
) -> DataFrame:
    """Return (key, node) postings for the first keys_each keys of each fingerprint in each table, or all if None."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (fingerprints,) in to_numpy_batches(batches):
            for table_id, table in enumerate(tables):
                keys, probe_mask = table.keys(fingerprints.view(np.uint64))
                rows, columns = np.nonzero(probe_mask[:, :keys_each])
                keys = keys[rows, columns] ^ table_id * _TABLE_HASH_MULTIPLIER % (
                    1 << 64
                )
                yield pa.record_batch(
                    [keys.view(np.int64), fingerprints[rows]], ["key", "node"]
                )

    return nodes.select("node").mapInArrow(emit_postings, "key bigint, node bigint")


def _find_edges(
    nodes: DataFrame, max_distance: int, long_keys: bool, store: Materializer
) -> DataFrame:
    """Find edges by joining probes to whole blocks, so hot keys yield few rows. Probes are salted by block count."""

    def verify(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        candidates = batch["filed"].flatten().to_numpy()
        probes = (
            batch["node"].to_numpy().repeat(batch["filed"].value_lengths().to_numpy())
        )
        is_match = (
            np.bitwise_count((candidates ^ probes).view(np.uint64)) <= max_distance
        ) & (candidates != probes)
        return probes[is_match], candidates[is_match]

    tables = _build_lsh_tables(long_keys)
    postings = assign_blocks(
        _build_postings(nodes, tables, keys_each=1), _BLOCK_SIZE, store
    )
    index = store(
        postings.groupBy("key", "blocks", "block").agg(
            collect_list("node").alias("filed")
        )
    )
    n_salts = least(
        coalesce("blocks", lit(1)), lit(get_shuffle_partitions(nodes.sparkSession))
    )
    salted_index = index.select(
        "key", "filed", explode(sequence(lit(0), n_salts - 1)).alias("task")
    )
    hot_keys = store(index.filter("blocks > 1").select("key", "blocks").distinct())
    probes = salted_join(
        _build_postings(nodes, tables, keys_each=None), hot_keys, "key", "left"
    )
    probes = probes.select("key", "node", pmod(xxhash64("node"), n_salts).alias("task"))
    # Force a sort-merge join: Spark underestimates the size of an exploded small table and would broadcast it.
    joined = probes.join(salted_index.hint("merge"), ["key", "task"]).filter(
        col("filed") != array("node")
    )
    return joined.select("node", "filed").mapInArrow(
        lambda batches: reduce_to_spanning_edges(map(verify, batches)), EDGE_SCHEMA
    )


def fingerprint_components(
    df: DataFrame, max_distance: int = MAX_DISTANCE, long_keys: bool | None = None
) -> DataFrame:
    """Map each distinct fingerprint in df (fingerprint, label) to `component`, the smallest label connected to it.

    long_keys does not affect the result. It generates three times as many keys and about 40 times fewer false
    candidates. By default it is enabled from 20 million distinct fingerprints, where the tradeoff pays off.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Three Golay segments cover distances from 0 to {MAX_DISTANCE}."
        )
    with working_tables(df.sparkSession) as store:
        nodes = store(
            df.groupBy(col("fingerprint").alias("node")).agg(
                F.min("label").alias("label")
            )
        )
        if long_keys is None:
            long_keys = nodes.count() >= _LONG_KEYS_THRESHOLD
        components = connected_components(
            nodes, _find_edges(nodes, max_distance, long_keys, store), store
        )
        return stored(components.select(col("node").alias("fingerprint"), "component"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    long_keys: bool | None = None,
) -> DataFrame:
    """Return each row's id, fingerprint and component_id, the smallest id in its connected component.

    Rows are connected if their fingerprints are within Hamming distance max_distance. Null and empty texts have
    fingerprint 0 and are matched like any other. Rows with a null id are matched too; component_id is null only if
    every id in the component is null. Fingerprints are deduplicated before the search.
    """
    hashed = stored(
        docs.select(id_column, simhash(text_column, shingle_words)).toDF(
            "label", "fingerprint"
        )
    )
    grouped = salted_join(
        hashed, fingerprint_components(hashed, max_distance, long_keys), "fingerprint"
    )
    return grouped.select(
        col("label").alias(id_column),
        "fingerprint",
        col("component").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    long_keys: bool | None = None,
) -> DataFrame:
    """Keep exactly one unchanged row per near_duplicate_groups component, even if ids or whole rows are duplicated.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a digest of the text. Only texts
    that are candidates for removal are shuffled.
    """
    key = content_hash(
        concat_ws(":", text_or_empty(id_column), text_or_empty(text_column))
    )
    label = struct(
        isnull(id_column).alias("unnamed"), col(id_column).alias("id"), key.alias("key")
    )
    hashed = stored(
        docs.select(
            label.alias("label"),
            simhash(text_column, shingle_words).alias("fingerprint"),
        )
    )
    canonical = fingerprint_components(hashed, max_distance, long_keys).selectExpr(
        "component.key", "true AS stays"
    )
    by_key = (
        hashed.selectExpr("label.key", "false AS stays").union(canonical).groupBy("key")
    )
    key_stats = by_key.agg(
        bool_or("stays").alias("kept"), count_if(~col("stays")).alias("copies")
    )
    duplicate_keys = stored(key_stats.filter("copies > 1 OR NOT kept").drop("copies"))
    candidates, unaffected = split_by_bloom_filter(
        wrap_row(docs, key=key), duplicate_keys, "key"
    )
    deduplicated = candidates.dropDuplicates(["key"]).join(
        duplicate_keys.filter("NOT kept"), "key", "left_anti"
    )
    return unaffected.select("row.*").union(deduplicated.select("row.*"))
