"""Vocabulary divergence between each source and the other sources in the same language.

Each language has a sparse count matrix with one row per source and one column per term. Spark partitions it into
tiles (a band of rows by a strip of columns), and each task stores its tile as a quadtree. Smoothing gives every zero
cell in a row the same share, called the row's *floor*. The divergence against an all-zero quadrant therefore has a
closed form, and only cells that are nonzero in both rows are visited, by traversing the trees of two bands together.

All arithmetic uses integers, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from hairline.llm.quadtree import QuadTree
from hairline.llm.scratch import stored
from hairline.llm.text import (
    to_bytes_and_offsets,
    text_or_empty,
    from_bytes_and_offsets,
)
from hairline.operators.joins import salted_join
from hairline.runtime import configure_for_large_rows

SCALE = 1_000_000_000

# UTF-8 byte lookup table: lowercases ASCII letters, maps other ASCII bytes to a space, and preserves non-ASCII bytes.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 0x7F else byte | 0x20 if chr(byte).isalpha() else 0x20
        for byte in range(256)
    ],
    "u1",
)
_TERM_COUNTS_SCHEMA = (
    "lang string, source string, term string, count bigint, documents bigint"
)
_TILE_KEYS = ("lang", "strip", "first_band", "second_band")
_TILE_DIVERGENCE_SCHEMA = (
    "lang string, row int, other_row int, floor_price bigint, excess bigint"
)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of (lang, source, text) rows into term counts matching _TERM_COUNTS_SCHEMA."""
    for batch in batches:
        data, offsets = to_bytes_and_offsets(batch["text"])
        token_lists = pc.ascii_split_whitespace(
            from_bytes_and_offsets(_BYTE_NORMALIZATION_TABLE[data], offsets)
        )
        terms = token_lists.flatten().dictionary_encode()
        lang_ids, source_ids = (
            batch[name].dictionary_encode().indices.to_numpy()
            for name in ("lang", "source")
        )
        group_ids = lang_ids.astype(np.int64) * len(batch) + source_ids
        group_order = group_ids.argsort()
        doc_ranks = group_order.argsort()[
            pc.list_parent_indices(token_lists).to_numpy()
        ]
        term_ids, sorted_ranks = np.divmod(
            np.sort(terms.indices.to_numpy().astype(np.int64) * len(batch) + doc_ranks),
            len(batch),
        )
        doc_ids = group_order[sorted_ranks]
        is_new_term, is_new_group, is_new_doc = (
            np.diff(ids, prepend=-1) != 0
            for ids in (term_ids, group_ids[doc_ids], doc_ids)
        )
        starts = np.flatnonzero(is_new_term | is_new_group)
        counts = {
            "lang": batch["lang"].take(doc_ids[starts]),
            "source": batch["source"].take(doc_ids[starts]),
            "term": terms.dictionary.take(term_ids[starts]).cast(pa.string()),
            "count": np.diff(starts, append=len(term_ids)),
            "documents": np.add.reduceat(
                is_new_term | is_new_doc, starts, dtype=np.int64
            ),
        }
        yield pa.record_batch(counts)


def smoothed_share(count_expr: str, total_expr: str, smoothing: int) -> Column:
    """Return a term's smoothed share of SCALE over `width` terms. Uses decimals, as the product can exceed 64 bits."""
    numerator = f"cast({count_expr} + {smoothing:d} AS decimal(20, 0)) * {SCALE}"
    return expr(
        f"1 + {numerator} DIV greatest({total_expr} + {smoothing:d} * width, 1)"
    )


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class _SparseBand(NamedTuple):
    """A band of tile rows, stored as the floor of each row plus the row index and share of each nonzero cell."""

    first_row: int
    floors: np.ndarray
    rows: np.ndarray
    shares: np.ndarray
    tree: QuadTree

    def facing_zeros(
        self, other_floors: np.ndarray, divergence_fn: Callable = _chi_square_term
    ) -> np.ndarray:
        """Return the excess divergence of each row's nonzero cells against all-zero rows, indexed by [row, floor].

        Equal counts have equal shares, so each row's divergence is computed from its histogram.
        """
        packed_keys, cell_counts = np.unique(
            self.shares * len(self.floors) + self.rows, return_counts=True
        )
        shares, rows = np.divmod(packed_keys, len(self.floors))
        excess = np.zeros((len(self.floors), len(other_floors)), np.int64)
        for column, floor in zip(excess.T, other_floors):
            np.add.at(
                column,
                rows,
                cell_counts
                * (
                    divergence_fn(shares, floor)
                    - divergence_fn(self.floors[rows], floor)
                ),
            )
        return excess


def _bands(tile: pa.Table, band_rows: int) -> list[_SparseBand]:
    """Split a tile into bands. Dense columns and large sources come first, clustering zeros into large quadrants."""
    floors = tile.filter(tile["term"].is_null()).sort_by("row")
    cells = tile.drop_null()
    term_ids = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    columns = (-np.bincount(term_ids)).argsort().argsort()[term_ids]
    height = int(columns.max(initial=band_rows)).bit_length()
    (floor_bands, _), (cell_bands, rows) = (
        np.divmod(table["row"].to_numpy(), band_rows) for table in (floors, cells)
    )

    def build_band(band_id: int) -> _SparseBand:
        in_band = cell_bands == band_id
        shares = cells["share"].to_numpy()[in_band]
        tree = QuadTree(rows[in_band], columns[in_band], height)
        return _SparseBand(
            band_id * band_rows,
            floors["share"].to_numpy()[floor_bands == band_id],
            rows[in_band],
            shares,
            tree,
        )

    return [build_band(band_id) for band_id in np.unique(floor_bands)]


def _excess_divergence(
    left: _SparseBand, right: _SparseBand
) -> tuple[np.ndarray, np.ndarray]:
    """Return the divergence a tile adds to the baseline of two all-zero rows, as (left to right, right to left)."""
    forward, backward = (
        band.facing_zeros(other_band.floors)
        + other_band.facing_zeros(band.floors, lambda q, p: _chi_square_term(p, q)).T
        for band, other_band in ((left, right), (right, left))
    )
    if left is right:
        backward = forward

    def overlap_correction(
        p: np.ndarray, p_floor: np.ndarray, q: np.ndarray, q_floor: np.ndarray
    ) -> np.ndarray:
        """Return the correction for cells that are nonzero in both rows but were each scored against a zero."""
        return (
            _chi_square_term(p, q)
            - _chi_square_term(p, q_floor)
            - _chi_square_term(p_floor, q)
            + _chi_square_term(p_floor, q_floor)
        )

    for left_cells, right_cells in left.tree.column_pairs(right.tree):
        left_rows = left.rows[left_cells]
        right_rows = right.rows[right_cells]
        left_args = (left.shares[left_cells], left.floors[left_rows])
        right_args = (right.shares[right_cells], right.floors[right_rows])
        np.add.at(
            forward.reshape(-1, copy=False),
            left_rows * len(right.floors) + right_rows,
            overlap_correction(*left_args, *right_args),
        )
        np.add.at(
            backward.reshape(-1, copy=False),
            right_rows * len(left.floors) + left_rows,
            overlap_correction(*right_args, *left_args),
        )
    return forward, backward


def _compute_tile_divergence(tile: pa.Table, band_rows: int) -> pa.Table:
    """Return _TILE_DIVERGENCE_SCHEMA rows for the row pairs across a tile's two bands, or within its only band."""

    def to_table(
        band: _SparseBand, other_band: _SparseBand, excess: np.ndarray
    ) -> pa.Table:
        row, other_row = np.indices(excess.shape).reshape(2, -1)
        columns = {
            "lang": pa.repeat(tile["lang"][0], len(row)),
            "row": np.int32(band.first_row + row),
            "other_row": np.int32(other_band.first_row + other_row),
            "floor_price": _chi_square_term(
                band.floors[row], other_band.floors[other_row]
            ),
            "excess": excess.ravel(),
        }
        return pa.table(columns)

    bands = _bands(tile, band_rows)
    return pa.concat_tables(
        map(to_table, bands, reversed(bands), _excess_divergence(bands[0], bands[-1]))
    )


def _add_rank(df: DataFrame, tiebreak_column: str) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(
        desc("divergence"), tiebreak_column
    )
    return df.withColumn("rank", row_number().over(window))


class SourceAudit:
    """Vocabulary divergence reports, all derived from term counts that are computed once.

    A term is a sequence of ASCII letters and non-ASCII characters; only A-Z is lowercased. A language's vocabulary is
    the V terms that appear in at least min_documents of its documents. A (lang, source) group with N occurrences of
    those terms gives each the share p = 1 + floor(SCALE * (count + smoothing) / (N + smoothing * V)). The same formula
    applies to the language as a whole. A term with share p in one distribution and q in the other contributes
    floor((p - q)^2 / q) to their chi-squared divergence.

    A null text, language or source is treated as an empty string. Every row, including duplicates, counts as a
    document and is read in full regardless of length. Groups with no terms are still included. Other columns are
    ignored, and empty input produces empty output. band_rows and strip_terms bound per-task memory and do not affect
    results.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_documents: int = 3,
        smoothing: int = 1,
        *,
        text_column: str = "text",
        lang_column: str = "lang",
        source_column: str = "source",
        band_rows: int = 64,
        strip_terms: int = 8192,
    ):
        if min(smoothing, band_rows, strip_terms) < 1:
            raise ValueError("smoothing, band_rows and strip_terms must be positive.")
        self._smoothing = smoothing
        self._band_rows = band_rows
        self._strip_terms = strip_terms
        configure_for_large_rows(docs.sparkSession)
        column_mapping = {
            "lang": lang_column,
            "source": source_column,
            "text": text_column,
        }
        docs = docs.select(
            [
                text_or_empty(column).alias(name)
                for name, column in column_mapping.items()
            ]
        )

        counts = (
            docs.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
            .filter("term != ''")
            .groupBy("lang", "source", "term")
        )
        counts = counts.agg(
            F.sum("count").alias("count"), F.sum("documents").alias("documents")
        )
        # Partitions of this window and of lang_window below hold at most one row per source.
        term_window = Window.partitionBy("term", "lang")
        term_stats = {
            "lang_count": F.sum("count").over(term_window),
            "documents": F.sum("documents").over(term_window),
            "tops_column": col("source") == F.min("source").over(term_window),
        }
        vocab_counts = counts.withColumns(term_stats).filter(
            col("documents") >= min_documents
        )
        self._cells = stored(vocab_counts.drop("documents"))

        zero_counts = docs.selectExpr(
            "lang", "source", "0 AS count", "false AS tops_column"
        )
        groups = (
            self._cells.select(zero_counts.columns)
            .union(zero_counts)
            .groupBy("lang", "source")
        )
        groups = groups.agg(
            F.sum("count").alias("total"), count_if("tops_column").alias("width")
        )
        lang_window = Window.partitionBy("lang")
        layout_columns = {
            "width": F.sum("width").over(lang_window),
            "lang_total": F.sum("total").over(lang_window),
            "bands": ceil(count("*").over(lang_window) / band_rows).cast("int"),
            "row": row_number().over(lang_window.orderBy(desc("total"), "source")) - 1,
        }
        self._groups = stored(groups.withColumns(layout_columns))

    def telling_terms(self, top_n: int = 200) -> DataFrame:
        """Return the terms that are overrepresented in each group relative to its language.

        Output columns are lang, source, term, count, divergence and rank. Ranks run from 1 to top_n by descending
        divergence, with ties broken by term in UTF-8 byte order.
        """
        share_columns = {
            "p": col("share"),
            "q": smoothed_share("lang_count", "lang_total", self._smoothing),
        }
        overrepresented = (
            self._placed_cells().withColumns(share_columns).filter("p > q")
        )
        scored = overrepresented.selectExpr(
            "lang", "source", "term", "count", "(p - q) * (p - q) DIV q AS divergence"
        )
        return _add_rank(scored, "term").filter(col("rank") <= top_n)

    def source_pairs(self) -> DataFrame:
        """Return lang, source, other_source, divergence and rank for each ordered pair of sources in a language.

        Divergence is summed over all vocabulary terms and is 0 if there are none. Ranks are as in telling_terms.
        """
        band_rows = self._band_rows
        num_strips = greatest(ceil(col("width") / self._strip_terms), lit(1))
        cells = self._placed_cells().withColumn(
            "strip", pmod(xxhash64("term"), num_strips)
        )
        floors = self._groups.withColumn(
            "share", smoothed_share("0", "total", self._smoothing)
        )
        floors = floors.withColumn("strip", explode(sequence(lit(0), num_strips - 1)))
        entries = cells.unionByName(floors, allowMissingColumns=True)
        band = expr(f"row DIV {band_rows:d}")
        tiles = (
            entries.withColumn("partner", explode(sequence(lit(0), col("bands") - 1)))
            .withColumns(
                {
                    "first_band": least(band, "partner"),
                    "second_band": greatest(band, "partner"),
                }
            )
            .select(*_TILE_KEYS, "row", "term", "share")
            .groupBy(*_TILE_KEYS)
        )
        tile_scores = tiles.applyInArrow(
            lambda tile: _compute_tile_divergence(tile, band_rows),
            _TILE_DIVERGENCE_SCHEMA,
        ).filter("row != other_row")
        pair_totals = tile_scores.groupBy(
            "lang", "row", "other_row", "floor_price"
        ).agg(F.sum("excess").alias("excess"))
        other_sources = self._groups.selectExpr(
            "lang", "row AS other_row", "source AS other_source"
        )
        joined = pair_totals.join(self._groups, ["lang", "row"]).join(
            other_sources, ["lang", "other_row"]
        )
        pairs = joined.selectExpr(
            "lang",
            "source",
            "other_source",
            "width * floor_price + excess AS divergence",
        )
        return _add_rank(pairs, "other_source")

    def pair_terms(self, lang: str, source: str, other_source: str) -> DataFrame:
        """Break down the divergence between two sources by term.

        Output columns are term, n_terms, count, other_count and divergence, which sums to the pair's total. Each
        vocabulary term used by either source has its own row. The n_terms terms used by neither are aggregated into
        one row with a null term.
        """
        in_pair = (col("lang") == lang) & col("source").isin(source, other_source)
        groups = {group.source: group for group in self._groups.filter(in_pair).take(2)}
        if len(groups) < 2:
            raise ValueError(
                f"{source!r} and {other_source!r} aren't two sources of the language {lang!r}."
            )
        source_by_column = {"count": source, "other_count": other_source}
        count_aggs = (
            F.sum(when(col("source") == src, col("count"))).alias(name)
            for name, src in source_by_column.items()
        )
        used_terms = (
            self._cells.filter(in_pair)
            .groupBy("term")
            .agg(lit(1).alias("n_terms"), *count_aggs)
        )
        vocab_size = lit(groups[source].width).cast("bigint")
        terms = used_terms.unionByName(
            used_terms.agg((vocab_size - count("*")).alias("n_terms")),
            allowMissingColumns=True,
        ).fillna(0)
        p, q = (
            smoothed_share(name, f"{groups[src].total:d}L", self._smoothing)
            for name, src in source_by_column.items()
        )
        shares = terms.withColumn("width", vocab_size).withColumns({"p": p, "q": q})
        return shares.selectExpr(
            *terms.columns, "n_terms * ((p - q) * (p - q) DIV q) AS divergence"
        )

    def _placed_cells(self) -> DataFrame:
        """Return the nonzero cells with their smoothed share and their group's statistics."""
        join_key = struct("lang", "source")
        groups = self._groups.withColumn("group", join_key).drop("lang", "source")
        joined = salted_join(
            self._cells.withColumn("group", join_key), groups, "group"
        ).drop("group")
        return joined.withColumn(
            "share", smoothed_share("count", "total", self._smoothing)
        )
