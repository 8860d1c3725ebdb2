"""Class balancing for the raw dataset, and hard example mining on the holding set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, greatest, isnull, lit, when

from hairline.functions.labels import (
    CLASS_FOLDERS,
    class_files,
    class_path,
    file_name,
    predicted_label,
)
from hairline.models.saved import resolve_model
from hairline.models.scoring import Scorer, with_score
from hairline.operators.sampling import SEED, ClassDraw
from hairline.operators.versioning import with_checksums
from hairline.plans.workspace import HOLDING_ROOT, MISCLASSIFIED_ROOT, Workspace
from hairline.runtime import run_concurrently
from hairline.sources.writers import report_rejected_rows

KEEP_COUNT = 5000


def _filter_classes(
    files: DataFrame, classes: Sequence[str], root: str = ""
) -> DataFrame:
    return class_files(files, root).filter(
        col("label").isin([CLASS_FOLDERS.index(name) for name in classes])
    )


def cap_classes(
    workspace: Workspace,
    keep_count: int = KEEP_COUNT,
    classes: Sequence[str] = CLASS_FOLDERS,
    seed: int = SEED,
) -> DataFrame:
    """Randomly downsample each class in the raw dataset to keep_count files and move the rest to the holding set.

    Returns path, label, class_files, class_moved, kept and new_path for every file in these classes.
    Sampling depends only on the paths, so rerunning completes an interrupted run.
    """
    if keep_count < 0:
        raise ValueError("keep_count must not be negative.")
    files = _filter_classes(workspace.raw.read(), classes)
    sampler = ClassDraw(files, "cap", seed)
    (is_kept,) = sampler.among_first([keep_count, keep_count])
    holding_path = concat(lit(HOLDING_ROOT), "path")
    if max(sampler.sizes) > keep_count:
        workspace.holding.upsert(
            files.filter(~is_kept).withColumn("path", holding_path)
        )
        workspace.raw.delete(files.filter(~is_kept))
    return files.select(
        "path",
        "label",
        sampler.class_size().alias("class_files"),
        greatest(sampler.class_size() - keep_count, lit(0)).alias("class_moved"),
        is_kept.alias("kept"),
        when(is_kept, col("path")).otherwise(holding_path).alias("new_path"),
    )


def mine_mistakes(
    workspace: Workspace, model: Scorer | str, classes: Sequence[str] = ("negative",)
) -> DataFrame:
    """Score the holding set's files in these classes and move the misclassified ones to the mistakes table.

    Correctly classified files are deleted, and files that can't be scored stay in the holding set.

    Returns path, score, outcome (wrong, correct or error) and new_path. The checkpointed results include the
    content of misclassified files, so the holding set is read once and never joined.
    """
    model = resolve_model(workspace.spark, model)

    def score_holding_files() -> DataFrame:
        scored = with_score(
            _filter_classes(workspace.holding.read(), classes, HOLDING_ROOT), model
        )
        is_error = isnull("score")
        is_misclassified = predicted_label(col("score")) != col("label")
        misclassified_path = class_path(col("label"), file_name(), MISCLASSIFIED_ROOT)
        return scored.select(
            "path",
            "label",
            "modified_at",
            "score",
            when(is_error, "error")
            .when(is_misclassified, "wrong")
            .otherwise("correct")
            .alias("outcome"),
            when(is_error, col("path"))
            .when(is_misclassified, misclassified_path)
            .alias("new_path"),
            when(is_misclassified, col("content")).alias("content"),
        )

    with workspace.attempt("mine") as attempt:
        results = attempt.decide_rows("verdicts", score_holding_files)
        misclassified = with_checksums(
            results.filter("outcome = 'wrong'").withColumn("path", col("new_path"))
        )
        errors = results.filter("outcome = 'error'").select("path")
        run_concurrently(
            workspace.spark,
            lambda: workspace.mistakes.upsert(
                misclassified.hint("rebalance"), attempt.tag
            ),
            lambda: report_rejected_rows(
                errors,
                workspace.reports / "mining_errors",
                "held files can't be scored",
            ),
        )
        workspace.holding.delete(results.filter("outcome != 'error'"), attempt.tag)
    return results.select("path", "score", "outcome", "new_path")


def cap_and_mine_negatives(
    workspace: Workspace,
    model: Scorer | str,
    keep_count: int = KEEP_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Cap the negative class and mine the surplus for hard negatives.

    Returns path, surplus, score and outcome for every negative file.
    """
    capped = cap_classes(workspace, keep_count, ["negative"], seed).withColumnRenamed(
        "class_moved", "surplus"
    )
    if not workspace.holding.exists():
        return capped.selectExpr(
            "path", "surplus", "double(NULL) AS score", "'kept' AS outcome"
        )
    mining_results = mine_mistakes(workspace, model).selectExpr(
        "path AS new_path", "score", "outcome"
    )
    outcomes = capped.join(mining_results, "new_path", "left").fillna(
        {"outcome": "kept"}
    )
    return outcomes.select("path", "surplus", "score", "outcome")
