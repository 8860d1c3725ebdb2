"""Substring deduplication using a compacted De Bruijn graph of words.

Each window of k words is an edge between two nodes: its first and last k - 1 words. All edges on a
non-branching path occur at the same locations, so the whole path is either duplicated or unique.

1. Select candidate regions. Identical windows share a minimiser, so only regions with repeated minimisers are needed.
2. Find junctions: nodes whose occurrences differ in the previous or next word, or that lie on a region boundary.
3. Join the junctions to their positions to split the regions into the paths of the compacted graph.
4. Hash the source text of each path. A path is a duplicate if its digest occurs more than once.

Steps 1 to 3 use short hashes, where collisions only cause extra work. Step 4 confirms duplicates with 128 bits of SHA-256.
"""

from __future__ import annotations

import hashlib
import re
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    shiftleft,
)

from hairline.llm.rows import unwrap_row, wrap_row
from hairline.llm.scratch import Materializer, stored, working_tables
from hairline.llm.text import (
    content_hash,
    apply_text_udf,
    position_weights,
    to_utf8_bytes,
    window_hashes,
    word_hashes,
)
from hairline.operators.joins import salted_join

WINDOW = 35

_POSITION_MASK = (1 << 32) - 1
_REGION_END = 0
# Fraction of regions sampled to detect skewed nodes for the salted join. Does not affect the results.
_SAMPLE_FRACTION = 0.01
_WORD_WITH_SPACE = re.compile(rb"\s*\S+\s*")


def _explode_arrays(df: DataFrame, key: str, arrays: Column) -> DataFrame:
    """Explode a struct of equal-length arrays into rows, keeping the key of the source row."""
    df = df.select(key, arrays.alias("arrays"))
    fields = (
        col("arrays")[name].alias(name) for name in df.schema["arrays"].dataType.names
    )
    return df.select(key, inline(arrays_zip(*fields)))


def _pack_span() -> Column:
    """Pack start and end into one bigint, which is much cheaper than a struct to aggregate and pass to Python."""
    return shiftleft(col("start").cast("bigint"), 32) + col("end")


def _merge_spans(spans: list[int]) -> list[list[int]]:
    """Unpack spans into sorted [start, end] pairs, merging adjacent or overlapping ones."""
    merged = []
    for span in sorted(spans):
        start, end = span >> 32, span & _POSITION_MASK
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _find_minimisers(text: bytes, window: int, weights: np.ndarray) -> tuple | None:
    """Return the hash of each minimiser (a window's lowest-hashing n-gram) and the word span its windows cover."""
    words = text.split()
    if len(words) < window:
        return None
    hashes = window_hashes(word_hashes(words), weights)
    rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = window - len(weights) + 1
    while step := min(width, ngrams_per_window - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    changes = np.flatnonzero(rolling_min[1:] != rolling_min[:-1])
    starts = np.append(0, changes + 1)
    ends = np.append(changes + window, len(words))
    return (
        hashes[rolling_min[starts] & _POSITION_MASK].view(np.int64),
        starts.astype(np.int32),
        ends.astype(np.int32),
    )


def _find_repeated_spans(spans: DataFrame, store: Materializer) -> DataFrame:
    """Pack the spans (key, name, start, end, copies) whose name occurs more than once and collect them per text key."""
    repeated_names = store(
        spans.groupBy("name")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
        .select("name")
    )
    repeated_spans = salted_join(spans, repeated_names, "name", "left_semi")
    return repeated_spans.groupBy("key").agg(collect_set(_pack_span()).alias("spans"))


def _find_candidate_regions(
    texts: DataFrame, window: int, store: Materializer
) -> DataFrame:
    """Return regions that may contain a repeated window, deduplicated across identical texts with a copy count."""

    def extract_regions(text: bytes, spans: list[int]) -> list[tuple]:
        words = text.split()
        return [
            (start, b" ".join(words[start:end])) for start, end in _merge_spans(spans)
        ]

    minimiser_fn = partial(
        _find_minimisers, window=window, weights=position_weights((window + 2) // 3)
    )
    arrays = apply_text_udf(
        "minimisers",
        minimiser_fn,
        "name array<bigint>, start array<int>, end array<int>",
        col("text"),
    )
    minimisers = store(_explode_arrays(texts, "key", arrays)).withColumn(
        "copies", lit(1)
    )
    candidates = salted_join(
        texts, store(_find_repeated_spans(minimisers, store)), "key"
    )
    regions = apply_text_udf(
        "regions",
        extract_regions,
        "array<struct<start: int, text: binary>>",
        col("text"),
        col("spans"),
    )
    return store(
        candidates.select("key", inline(regions))
        .groupBy("key", "start")
        .agg(F.first("text").alias("text"), count("*").alias("copies"))
        .withColumn("region", monotonically_increasing_id())
    )


def _compute_graph_nodes(text: bytes, weights: np.ndarray) -> tuple:
    """Return a region's node hashes, context hashes and positions.

    A context hash is an odd-valued hash of the node's incoming and outgoing edges, or _REGION_END at a region boundary.
    """
    hashes = word_hashes(text.split())
    nodes = window_hashes(hashes, weights)
    context_hashes = np.full_like(nodes, _REGION_END)
    context_hashes[1:-1] = (
        hashes[: -len(weights) - 1] * weights[0] + hashes[len(weights) + 1 :]
    ) | 1
    return (
        nodes.view(np.int64),
        context_hashes.view(np.int64),
        np.arange(len(nodes), dtype=np.int32),
    )


def _find_path_occurrences(
    regions: DataFrame, window: int, store: Materializer
) -> DataFrame:
    """Return every occurrence of each path in the compacted graph, with the digest of its words as the name."""

    def hash_paths(text: bytes, offset: int, positions: list[int]) -> list[tuple]:
        words = text.split()
        spans = (
            (first, last + window - 1) for first, last in pairwise(sorted(positions))
        )
        return [
            (
                hashlib.sha256(b" ".join(words[a:b])).digest()[:16],
                offset + a,
                offset + b,
            )
            for a, b in spans
        ]

    node_fn = partial(_compute_graph_nodes, weights=position_weights(window - 1))
    node_arrays = apply_text_udf(
        "nodes",
        node_fn,
        "node array<bigint>, passage array<bigint>, place array<int>",
        col("text"),
    )
    occurrences = _explode_arrays(regions, "region", node_arrays)
    contexts = occurrences.groupBy("node").agg(
        F.min("passage").alias("one"), F.max("passage").alias("another")
    )
    junctions = store(
        contexts.filter(f"one != another OR one = {_REGION_END}").select("node")
    )
    skew_sample = _explode_arrays(
        regions.sample(_SAMPLE_FRACTION, seed=0), "region", node_arrays
    )
    junction_occurrences = salted_join(
        occurrences, junctions, "node", "left_semi", excerpt=skew_sample
    )
    split_points = junction_occurrences.groupBy("region").agg(
        collect_list("place").alias("places")
    )
    schema = "array<struct<name: binary, start: int, end: int>>"
    paths = apply_text_udf(
        "paths", hash_paths, schema, col("text"), col("start"), col("places")
    )
    return store(
        regions.join(store(split_points), "region").select(
            "key", "copies", inline(paths)
        )
    )


def _remove_spans(text: bytes, spans: list[int] | None, keep_layout: bool) -> tuple:
    words = (
        _WORD_WITH_SPACE.findall(text)
        if keep_layout and not text.isspace()
        else text.split()
    )
    removed_spans = _merge_spans(spans or [])
    bounds = [0, *(bound for span in removed_spans for bound in span), len(words)]
    separator = b"" if keep_layout else b" "
    kept_segments = [
        words[start:end] for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]
    kept_text = separator.join(map(separator.join, kept_segments))
    return (
        kept_text,
        len(words),
        len(words) - sum(map(len, kept_segments)),
        list(map(tuple, removed_spans)),
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    *,
    text_column: str = "text",
    keep_layout: bool = False,
) -> DataFrame:
    """Remove every word covered by a window of words that also occurs elsewhere, in the same text or another.

    Adds kept_text, n_words, n_removed and removed_spans (start and end word offsets). Duplicates are detected on
    the original input and all occurrences are removed, so every window of a duplicate row counts as repeated.
    Nothing is removed from null or empty texts, or texts shorter than the window. The remaining words are joined
    by a single space, or retain their trailing whitespace if keep_layout is set.
    """
    if window < 2:
        raise ValueError("A window has at least two words.")
    text = to_utf8_bytes(text_column)
    keyed_docs = wrap_row(docs, key=content_hash(text))
    with working_tables(docs.sparkSession) as store:
        regions = _find_candidate_regions(
            docs.select(content_hash(text).alias("key"), text.alias("text")),
            window,
            store,
        )
        repeated_spans = stored(
            _find_repeated_spans(_find_path_occurrences(regions, window, store), store)
        )
    schema = "text binary, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>"
    remove_fn = partial(_remove_spans, keep_layout=keep_layout)
    deduplicated = apply_text_udf(
        "remainder",
        remove_fn,
        schema,
        to_utf8_bytes(f"row.{text_column}"),
        col("spans"),
    )
    new_columns = {"kept_text": col("left.text").cast("string")}
    new_columns |= {
        name: col(f"left.{name}") for name in ("n_words", "n_removed", "removed_spans")
    }
    return unwrap_row(
        salted_join(keyed_docs, repeated_spans, "key", "left").withColumn(
            "left", deduplicated
        ),
        new_columns,
    )
