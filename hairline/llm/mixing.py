"""Mix data sources to target weights using deterministic hash-based sampling.

Every document has a fixed random hash (`draw`). A source is repeated for as many full epochs as fit its target,
and documents whose hash is below a threshold are included once more. The threshold is found from a histogram of
word counts by hash, refining only the boundary bucket. Documents are never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from hairline.llm.rows import unwrap_row, wrap_row
from hairline.llm.scratch import Materializer, stored, working_tables
from hairline.llm.text import text_or_empty, word_count
from hairline.operators.joins import salted_join
from hairline.operators.ranking import with_range_row_numbers, shuffle_key

MAX_EPOCHS = 3

_RANDOM_BITS = 60
_BITS_PER_LEVEL = 10


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return (source, weight) rows, cycling through the weights over sources in code point order, nulls last."""
    sources = stored(docs.select(col(source_column).alias("source")).distinct())
    ranked = with_range_row_numbers(
        sources.withColumn("unnamed", isnull("source")),
        [],
        ["unnamed", "source"],
        max_groups=1,
    )
    weight = lit([float(weight) for weight in cycle])[(col("row_no") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the scale at which the targets min(cap, scale * weight) sum to the budget, or are all capped."""
    scale = 0.0
    while True:
        is_capped = col("cap") < scale * col("weight")
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        )
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        if (
            not uncapped_weight
            or (next_scale := (budget * total_words - capped_words) / uncapped_weight)
            <= scale
        ):
            return scale
        scale = next_scale


def _find_sampling_thresholds(
    sizes: DataFrame, quotas: DataFrame, store: Materializer
) -> DataFrame:
    """For each quota (group, budget, owed), find the hash threshold whose sampled word count is closest to `owed`."""
    quota_columns = ["group", "budget", "owed"]
    cumulative_window = Window.partitionBy(*quota_columns).orderBy("bucket")
    bounds = quotas.filter("owed > 0").select(
        *quota_columns, lit(0).alias("low"), lit(1 << _RANDOM_BITS).alias("high")
    )
    for shift in range(_RANDOM_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        bounds = store(
            salted_join(sizes, bounds, "group")
            .filter("draw BETWEEN low AND high")
            .groupBy(*quota_columns, shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn(
                "owed",
                col("owed") - F.sum("words").over(cumulative_window) + col("words"),
            )
            .filter("0 <= owed AND owed < words")
        )
        if bounds.filter("low < high").isEmpty():
            break
    return bounds.selectExpr(
        "group", "budget", "low + int(2 * owed > words) AS threshold"
    )


class Mixture:
    """Computes how many times to sample each document so that sources split a word budget by weight.

    `weights` has one (source, weight) row per source. Null is treated as a regular source. Sources with no positive
    weight or no words are excluded. A budget is a multiple of the total word count. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed to the other sources by weight. Budgets are
    nested: the sample for one budget is a subset of the sample for any larger one.

    Documents are never split, so a source misses its target by at most half a document. Rows with the same id and
    text share a hash and count as one document for that bound. Null and empty texts have size 0 and are sampled
    normally. Long texts are counted in full. Other columns pass through unchanged, and empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_epochs: int = MAX_EPOCHS,
        *,
        seed: int = 42,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self._budgets = sorted({float(budget) for budget in budgets})
        if not self._budgets or self._budgets[0] < 0 or max_epochs < 1:
            raise ValueError(
                "Needs at least one budget, none of them negative, and at least one epoch."
            )
        # Wrap the source in a struct to make the join key null-safe.
        group_key = struct(col(source_column).alias("source"))
        sample_hash = shiftrightunsigned(
            shuffle_key("mix", seed, id_column, text_or_empty(text_column)),
            64 - _RANDOM_BITS,
        )
        self._docs = wrap_row(docs, group=group_key, draw=sample_hash)
        self._id_column = id_column
        sizes = docs.select(id_column, group_key, sample_hash, word_count(text_column))
        self._sizes = stored(sizes.toDF("id", "group", "draw", "size"))
        with working_tables(docs.sparkSession) as store:
            quotas = store(self._quotas(weights, max_epochs, store))
            self._cuts = stored(
                quotas.join(
                    _find_sampling_thresholds(self._sizes, quotas, store),
                    ["group", "budget"],
                    "left",
                )
            )

    def _quotas(
        self, weights: DataFrame, max_epochs: int, store: Materializer
    ) -> DataFrame:
        sources = store(
            self._sizes.groupBy("group")
            .agg(F.sum("size").alias("source_size"))
            .join(
                weights.select(struct("source").alias("group"), "weight"),
                "group",
                "left",
            )
            .withColumns(
                {
                    "weight": greatest("weight", lit(0.0)),
                    "cap": max_epochs * col("source_size"),
                }
            )
        )
        budget_scales = [
            struct(lit(budget), lit(_solve_words_per_weight(sources, budget)))
            for budget in self._budgets
        ]
        return (
            sources.select("*", inline(array(budget_scales)).alias("budget", "level"))
            .selectExpr(
                "group",
                "budget",
                "source_size",
                "least(double(cap), level * weight) AS target",
            )
            .withColumn(
                "epochs", expr("bigint(round(target)) DIV greatest(source_size, 1)")
            )
            .withColumn("owed", expr("bigint(round(target)) - epochs * source_size"))
        )

    @staticmethod
    def _copies() -> Column:
        return col("epochs") + when(col("draw") < col("threshold"), 1).otherwise(0)

    def allotments(self) -> DataFrame:
        """Return one row per document and budget: id, source, size, source_size, budget, target (per source), copies."""
        return salted_join(self._sizes, self._cuts, "group").select(
            col("id").alias(self._id_column),
            "group.source",
            *("size", "source_size", "budget", "target"),
            self._copies().alias("copies"),
        )

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the sample for a budget (default: the largest), one row per copy, numbered from 0 in `epoch`."""
        budget = self._budgets[-1] if budget is None else budget
        if budget not in self._budgets:
            raise ValueError(f"The budgets are {self._budgets}.")
        thresholds = self._cuts.filter(col("budget") == budget)
        sampled = salted_join(self._docs, thresholds, "group").filter(
            self._copies() > 0
        )
        return unwrap_row(
            sampled, {"epoch": explode(sequence(lit(0), self._copies() - 1))}
        )
