"""Binary classification metrics for DataFrames with label and score columns.

Every metric is derived from sums, so map-side partial aggregation keeps large groups from causing skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    log,
    rint,
    sequence,
    struct,
    when,
)

from hairline.functions.labels import CLASS_NAMES, predicted_label
from hairline.operators.batching import (
    BATCH_SIZE,
    MANIFEST_ORDER,
    assign_ordered_batches,
)
from hairline.operators.profiling import approximate_quantiles
from hairline.operators.ranking import top_n_per_group
from hairline.runtime import materialise

METRICS = ("loss", "accuracy", "precision", "recall", "f1_score")
# Confusion matrix cell -> (true label, predicted label).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
MAX_ROW_LOSS = 100.0

_SUM_EXPRESSIONS = {
    "n_used": "1",
    "loss_sum": "row_loss",
    **{
        cell: f"int(label = {label} AND prediction = {predicted})"
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    },
}


def _with_prediction_and_loss(scored_df: DataFrame) -> DataFrame:
    """Add prediction and row_loss, the log loss clipped so a fully confident error cannot make it infinite."""
    likelihood = when(col("label") == 1, col("score")).otherwise(1 - col("score"))
    row_loss = least(0 - log(likelihood), lit(MAX_ROW_LOSS))
    return scored_df.withColumns(
        {"prediction": predicted_label(col("score")), "row_loss": row_loss}
    )


def _aggregate_results(results_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sums = (F.expr(f"sum({expr}) AS {name}") for name, expr in _SUM_EXPRESSIONS.items())
    return results_df.groupBy(*group_cols).agg(count("*").alias("n_rows"), *sums)


def _safe_divide(numerator: str, denominator: str) -> Column:
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def _classification_metrics() -> dict[str, Column]:
    return {
        "precision": _safe_divide("tp", "tp + fp"),
        "recall": _safe_divide("tp", "tp + fn"),
        "f1_score": _safe_divide("2 * tp", "2 * tp + fp + fn"),
    }


def _with_metrics(totals_df: DataFrame) -> DataFrame:
    overall = {
        "loss": _safe_divide("loss_sum", "n_rows"),
        "accuracy": _safe_divide("tp + tn", "n_used"),
    }
    return totals_df.withColumns(
        {"positives": F.expr("tp + fn"), **overall, **_classification_metrics()}
    ).drop("loss_sum")


def metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute n_rows, n_used, positives, CONFUSION_CELLS and METRICS per group. Division by zero yields 0."""
    return _with_metrics(
        _aggregate_results(_with_prediction_and_loss(scored_df), group_cols)
    )


def loader_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute metrics per group over all rows (drop_last false) and over full batches only (drop_last true).

    A loader that drops the incomplete final batch still divides the loss by the total row count. Dropped rows
    are among the last batch_size rows in manifest order, so subtracting them avoids ranking the whole group.
    """
    results_df = _with_prediction_and_loss(scored_df)
    totals_df = _aggregate_results(results_df, group_cols)
    tail_df = top_n_per_group(
        results_df, group_cols, [desc(column) for column in MANIFEST_ORDER], batch_size
    )
    is_dropped = f"drop_last AND slot <= n_rows % {batch_size:d}"
    adjusted_sums = (
        F.expr(f"max({name}) - sum(if({is_dropped}, {expr}, 0)) AS {name}")
        for name, expr in _SUM_EXPRESSIONS.items()
    )
    adjusted_df = (
        tail_df.join(totals_df, list(group_cols))
        .withColumn("drop_last", explode(lit([False, True])))
        .groupBy(*group_cols, "drop_last", "n_rows")
        .agg(*adjusted_sums)
    )
    return _with_metrics(
        adjusted_df.withColumn(
            "loss_sum", F.expr("if(n_used = 0, 0D, greatest(loss_sum, 0D))")
        )
    )


def per_batch_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute the mean loss and accuracy of each full batch, batching rows in manifest order."""
    projected_df = materialise(
        scored_df.select(*group_cols, *MANIFEST_ORDER, "label", "score")
    )
    batched_df = _with_prediction_and_loss(
        assign_ordered_batches(projected_df, group_cols, batch_size).filter(
            "batch_no IS NOT NULL"
        )
    )
    return batched_df.groupBy(*group_cols, "batch_no").agg(
        avg("row_loss").alias("loss"),
        F.expr("avg(double(prediction = label)) AS accuracy"),
    )


def confusion_matrices(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return all four confusion matrix cells per group, including those with a zero count."""
    cells = (
        struct(
            lit(CLASS_NAMES[label]).alias("true_class"),
            lit(CLASS_NAMES[predicted]).alias("predicted_class"),
            col(cell).alias("n_rows"),
        )
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    )
    return _aggregate_results(_with_prediction_and_loss(scored_df), group_cols).select(
        *group_cols, inline(array(*cells))
    )


def mistakes(scored_df: DataFrame) -> DataFrame:
    """Return misclassified rows, each tagged as false_positive or false_negative."""
    misclassified_df = scored_df.filter(predicted_label(col("score")) != col("label"))
    return misclassified_df.withColumn(
        "mistake", when(col("label") == 0, "false_positive").otherwise("false_negative")
    )


def threshold_sweep(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute CONFUSION_CELLS, precision, recall and F1 at each threshold from 0 to 100 percent.

    Rows are pre-aggregated by the number of thresholds they exceed, leaving about 200 rows per group to sweep.
    """
    rounded_pct = rint(col("score") * 100)
    n_exceeded = rounded_pct.cast("int") + (col("score") > rounded_pct / 100).cast(
        "int"
    )
    counts_df = scored_df.groupBy(
        *group_cols, "label", n_exceeded.alias("exceeded")
    ).agg(count("*").alias("files"))
    sweep_df = counts_df.withColumn(
        "threshold_pct", explode(sequence(lit(0), lit(100)))
    )
    sweep_df = sweep_df.withColumn(
        "prediction", F.expr("int(threshold_pct < exceeded)")
    )
    cells = (
        F.expr(f"sum(files * {_SUM_EXPRESSIONS[cell]}) AS {cell}")
        for cell in CONFUSION_CELLS
    )
    return (
        sweep_df.groupBy(*group_cols, "threshold_pct")
        .agg(*cells)
        .withColumns(_classification_metrics())
    )


def score_quantiles(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute approximate score quantiles per group and true class."""
    return approximate_quantiles(
        scored_df,
        [*group_cols, "label"],
        "score",
        (5, 25, 50, 75, 95),
        count("*").alias("n_rows"),
    )
