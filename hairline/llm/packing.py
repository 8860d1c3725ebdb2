"""Pack pieces into training sequences using bulk-synchronous best-fit bin packing.

Each round sorts the pending pieces and the gaps (free space) of open sequences together into ranges of descending
size. A sweep in that order pushes gaps onto a stack, and each piece pops the top one: the smallest free gap that
fits it. Pieces competing for a gap are assigned by rank, longest first. The stack height is a prefix sum, so the
sweep needn't run sequentially: a piece is matched to the preceding gap at its stack level. The gaps are then
reduced, and unmatched pieces carry over to the next round.

The number of rounds depends on the capacity and very little on the number of pieces: about ten for 1,024 tokens.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    format_string,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from hairline.llm.rows import unwrap_row, wrap_row
from hairline.llm.scratch import stored, working_tables
from hairline.operators.joins import get_shuffle_partitions

_GAP, _PIECE = 0, 1
# Each size is split into several ranges to spread common sizes across tasks. Range counts are collected to the driver.
_MAX_RANGES = 1 << 20


def _min_new_sequences(gap_counts: np.ndarray, piece_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed for the longest pending pieces.

    Counts are indexed by size, descending from the capacity. Only the band of sizes with a similar number of pieces
    per sequence is considered, since shorter pieces will fit into the gaps that these leave. The band widens quickly,
    because short pieces leave small gaps in any order.
    """
    capacity = len(piece_counts)
    sizes = np.arange(capacity, 0, -1)
    per_sequence = capacity // sizes
    min_per_sequence = per_sequence[piece_counts > 0][0]
    token_deficit = (
        ((piece_counts - gap_counts) * sizes)
        .cumsum()[per_sequence < min_per_sequence + max(1, min_per_sequence**2 // 8)]
        .max()
    )
    cumulative_pieces = piece_counts.cumsum()
    cumulative_gaps = gap_counts.cumsum()[::-1]
    slot_deficit = max(
        cumulative_pieces[capacity - size] - cumulative_gaps[size - 1 :: size].sum()
        for size in sizes[per_sequence == min_per_sequence]
    )
    return int(
        max(0, -(-token_deficit // capacity), -(-slot_deficit // min_per_sequence))
    )


def _match_pieces_to_gaps(
    events: DataFrame, counts: np.ndarray, new_sequences: range
) -> DataFrame:
    """Assign each piece the sequence_id of its gap, or null. `counts` is indexed by [size, kind, slice], in `range` order.

    A gap occupies one stack level per copy of the longest piece it could hold, so the pieces assigned to it always fit.
    """
    spark, capacity = events.sparkSession, len(counts)
    sizes = np.arange(capacity, 0, -1)
    longest = int(sizes[counts[:, _PIECE].any(axis=1)][0])
    slots_per_sequence = capacity // longest
    deltas = (
        counts
        * np.stack([np.maximum(sizes // longest, 1), np.full(capacity, -1)], axis=1)[
            :, :, None
        ]
    )
    heights = len(new_sequences) * slots_per_sequence + deltas.cumsum().reshape(
        deltas.shape
    )
    min_level = int(heights[deltas < 0].min()) + 1
    base_heights = pa.table(
        {"range": np.flatnonzero(counts), "base": (heights - deltas)[counts > 0]}
    )

    is_piece = col("kind") == _PIECE
    delta = when(is_piece, -1).otherwise(greatest(expr(f"size DIV {longest}"), lit(1)))
    height = col("base") + delta * row_number().over(
        Window.partitionBy("range").orderBy("turn")
    )
    top = col("height") + is_piece.cast("int")
    bottom = least(top, greatest(top - delta + 1, lit(min_level)))
    stacked = events.join(
        broadcast(spark.createDataFrame(base_heights)), "range"
    ).withColumn("height", height)
    stacked = stacked.select(
        "kind", "id", "size", "range", explode(sequence(bottom, top)).alias("level")
    )
    new_gaps = spark.range(len(new_sequences) * slots_per_sequence).select(
        lit(_GAP),
        expr(f"{new_sequences.stop - 1} - id DIV {slots_per_sequence}"),
        lit(capacity),
        lit(-1),
        col("id") + 1,
    )
    # The stack grows and shrinks once per size, so each level has at most two rows per size.
    previous_gap_id = lag("id").over(Window.partitionBy("level").orderBy("range"))
    sequence_id = when(is_piece, previous_gap_id).otherwise(col("id"))
    return stacked.union(new_gaps).select(
        "kind", "id", "size", sequence_id.alias("sequence_id")
    )


def _remaining_pieces_and_gaps(matches: DataFrame, shortest: int) -> DataFrame:
    """Return the unassigned pieces and the gaps that can still hold a piece of size `shortest`."""
    is_piece = col("kind") == _PIECE
    free_space = F.max(when(~is_piece, col("size"))) - F.sum(
        when(is_piece, col("size")).otherwise(0)
    )
    gaps = (
        matches.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(free_space.alias("size"))
    )
    pending = matches.filter("sequence_id IS NULL").select("kind", "id", "size")
    return pending.union(
        gaps.filter(col("size") >= shortest).select(lit(_GAP), "sequence_id", "size")
    )


def _compute_placements(
    pieces: DataFrame, capacity: int, first_sequence_id: int
) -> tuple[DataFrame, int]:
    """Pack (id, size) pieces and return their (id, sequence_id, offset) placements and the number of sequences."""
    spark = pieces.sparkSession
    num_slices = max(
        1, min(get_shuffle_partitions(spark), _MAX_RANGES // (2 * capacity))
    )
    max_piece_id = pieces.agg(F.max("id")).first()[0] or 0
    events = pieces.select(lit(_PIECE).alias("kind"), "id", "size")
    assignments = [events.withColumn("sequence_id", col("id")).limit(0)]
    num_sequences = 0
    with working_tables(spark) as store:
        while True:
            # Among equal gaps, the oldest is on top. Slices are monotonic in `turn`, so their count doesn't affect the order.
            events = events.withColumn(
                "turn", expr(f"if(kind = {_PIECE}, id, {num_sequences} - id)")
            )
            slice_index = expr(
                f"turn DIV (1 + if(kind = {_PIECE}, {max_piece_id}, {num_sequences}) DIV {num_slices})"
            )
            events = events.withColumn(
                "range",
                ((capacity - col("size")) * 2 + col("kind")) * num_slices + slice_index,
            )
            range_counts = events.groupBy("range").count().toArrow()
            counts = np.zeros((capacity, 2, num_slices), np.int64)
            counts.flat[range_counts["range"].to_numpy()] = range_counts[
                "count"
            ].to_numpy()
            gap_counts, piece_counts = counts.sum(axis=2).T
            if not piece_counts.any():
                break
            new_sequences = range(
                num_sequences,
                num_sequences + _min_new_sequences(gap_counts, piece_counts),
            )
            matches = store(_match_pieces_to_gaps(events, counts, new_sequences))
            assignments.append(
                matches.filter(f"kind = {_PIECE} AND sequence_id IS NOT NULL")
            )
            events = _remaining_pieces_and_gaps(
                matches, shortest=capacity - int(np.flatnonzero(piece_counts)[-1])
            )
            num_sequences = new_sequences.stop
        cumulative_window = Window.partitionBy("sequence_id").orderBy(
            desc("size"), "id"
        )
        offset = F.sum("size").over(cumulative_window) - col("size")
        placements = reduce(DataFrame.union, assignments).select(
            "id", "sequence_id", offset.alias("offset")
        )
        return (
            stored(
                placements.withColumn(
                    "sequence_id", col("sequence_id") + first_sequence_id
                )
            ),
            num_sequences,
        )


def pack_best_fit(
    pieces: DataFrame,
    capacity: int,
    length_column: str = "length",
    apart: Column | None = None,
) -> DataFrame:
    """Add sequence_id (consecutive from 0) and offset, packing the pieces contiguously into few sequences.

    Every row, including duplicates, is placed exactly once, and each sequence starts with its longest piece. Ties are
    broken by input order for pieces and by sequence order for gaps. A length that is null or outside [1, capacity]
    raises an error. Existing columns with the output names are overwritten, and empty input gives no rows.

    Pieces with different values of `apart`, such as their epoch, never share a sequence. Each value is packed
    separately, so it should have low cardinality.
    """
    length = col(length_column).cast("bigint")
    length_error = raise_error(
        format_string(
            f"A piece of length %s can't be packed into {capacity} tokens.", length
        )
    )
    size = when(length.between(1, capacity), length).otherwise(length_error)
    group_key = lit(0) if apart is None else apart
    numbered = stored(
        wrap_row(pieces, id=monotonically_increasing_id(), size=size, lane=group_key)
    )
    group_placements, num_sequences = [], 0
    for (value,) in numbered.select("lane").distinct().orderBy("lane").collect() or [
        (None,)
    ]:
        placements, count = _compute_placements(
            numbered.filter(col("lane").eqNullSafe(value)), capacity, num_sequences
        )
        group_placements.append(placements)
        num_sequences += count
    packed = numbered.join(reduce(DataFrame.union, group_placements), "id")
    return unwrap_row(
        packed, {"sequence_id": col("sequence_id"), "offset": col("offset")}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: sequence_id, token ids and the pieces' start offsets."""
    pieces = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return pieces.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )
