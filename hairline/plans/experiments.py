"""Model experiments: version comparison, resampling skew, and the effect of additional training data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    lit,
    posexplode,
    try_divide,
)

from hairline.functions.decoding import decode_picture
from hairline.functions.labels import LABELS, THRESHOLD, class_files, predicted_label
from hairline.functions.pixels import SERVING_FILTER, TRAINING_FILTER
from hairline.models import registry
from hairline.models.linear import GrayContrastTrainer
from hairline.models.scoring import MAX_WEIGHT_BYTES, Model, scores, with_score
from hairline.models.training import Trainer, fit, scored_examples, trainer_for
from hairline.operators import evaluation
from hairline.operators.replies import with_predicted_class
from hairline.operators.sampling import SEED, ClassDraw
from hairline.params import Params
from hairline.plans.training import load_examples
from hairline.plans.workspace import HOLDING_ROOT, Workspace
from hairline.runtime import (
    compute_and_join,
    materialise,
    filter_with_file_pruning,
    run_concurrently,
    repartition_small_input,
    with_expensive_column,
)
from hairline.sources.table import Table
from hairline.sources.writers import store_parquet

_COMPARISON_SCHEMA = "model_version bigint, path string, label int, served boolean, score double, correct boolean, disagrees boolean"


def _with_scores(files: DataFrame, models: list[Model], *filters: str) -> DataFrame:
    scored = with_expensive_column(
        repartition_small_input(files),
        "scores",
        scores(decode_picture(), models, filters),
    )
    return scored.filter("scores IS NOT NULL")


def _broadcastable_groups(
    sizes: Mapping[int, int], max_bytes: int
) -> Iterator[list[int]]:
    group, group_bytes = [], 0
    for version, size in sizes.items():
        if group and group_bytes + size > max_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(version)
        group_bytes += size
    yield group


def compare_versions(
    workspace: Workspace, max_weight_bytes: int = MAX_WEIGHT_BYTES
) -> DataFrame:
    """Score every valid class file with every registered model and write a table partitioned by model version.

    Each pass decodes and resizes an image once for as many models as can be broadcast together. The
    production model is included in every pass, so disagreement is computed per row without a join.
    """
    location = workspace.root / "version_scores"
    table = Table(
        location,
        _COMPARISON_SCHEMA,
        ["model_version", "path"],
        partition_by=["model_version"],
    )
    versions = workspace.registry.read()
    files = class_files(workspace.raw.read())
    production_model, sizes = run_concurrently(
        workspace.spark,
        lambda: registry.load_production_model(versions),
        lambda: registry.get_weight_sizes(versions),
    )
    available_bytes = max_weight_bytes - sizes.pop(production_model.version)
    with workspace.attempt(f"compare-with-{production_model.version}") as attempt:
        for index, group in enumerate(
            attempt.decide(
                "groups", lambda: list(_broadcastable_groups(sizes, available_bytes))
            )
        ):
            rows = _compare_models(
                files, [production_model, *registry.model_versions(versions, group)]
            )
            if index == 0:
                table.replace(rows, f"{attempt.tag}-0")
            else:
                table.append(rows.filter("NOT served"), f"{attempt.tag}-{index}")
    return table.read()


def _compare_models(files: DataFrame, models: list[Model]) -> DataFrame:
    """Compare each model's predictions with the labels and with the production model, which must come first."""
    rows = _with_scores(files, models, SERVING_FILTER).select(
        "*", posexplode("scores").alias("place", "score")
    )
    prediction = predicted_label(col("score"))
    return rows.withColumns(
        {
            "model_version": lit([model.version for model in models])[col("place")],
            "served": col("place") == 0,
            "correct": prediction == col("label"),
            "disagrees": prediction != predicted_label(col("scores")[0]),
        }
    )


def measure_resampling_skew(
    manifest: DataFrame, files: DataFrame, model: Model
) -> DataFrame:
    """Compare the scores of each valid val and test image under the training and serving resize filters."""

    def score_files(df: DataFrame) -> DataFrame:
        return _with_scores(df, [model], TRAINING_FILTER, SERVING_FILTER).drop(
            "content"
        )

    held_out = manifest.filter("split_name IN ('val', 'test')").select("path", "label")
    scored = compute_and_join(
        files.select("path", "content"), score_files, held_out, "path"
    )
    training_score = col("scores")[0]
    serving_score = col("scores")[1]
    return scored.select(
        "path",
        "label",
        training_score.alias(f"{TRAINING_FILTER}_score"),
        serving_score.alias(f"{SERVING_FILTER}_score"),
        (serving_score - training_score).alias("score_shift"),
        (predicted_label(serving_score) != predicted_label(training_score)).alias(
            "flipped"
        ),
    )


def estimate_accuracy(
    files: DataFrame, model: Model, per_class: int = 1000, seed: int = SEED
) -> DataFrame:
    """Estimate per-class accuracy from a random sample. Only the sampled images are read and decoded."""
    labelled = class_files(files)
    sampler = ClassDraw(labelled, "accuracy", seed)
    (in_sample,) = sampler.among_first([per_class, per_class])
    by_class = with_score(filter_with_file_pruning(labelled, in_sample), model).groupBy(
        "label", sampler.class_size().alias("class_files")
    )
    counts = by_class.agg(
        count("*").alias("drawn"),
        count("score").alias("scored"),
        count_if(predicted_label(col("score")) == col("label")).alias("n_correct"),
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "scored"))


def classify_gray(
    workspace: Workspace, manifests: DataFrame | str, params: Params = Params()
) -> DataFrame:
    """Train a two-output model on grayscale images and return each test image's predicted class and confidence."""
    trainer = GrayContrastTrainer(params)
    examples = load_examples(workspace, manifests, trainer, ["train", "test"])
    scored = scored_examples(
        examples.filter("split_name = 'test'"), trainer, fit(examples, trainer)[0]
    )
    return with_predicted_class(
        scored.selectExpr(
            "path", "label", "1 - score AS p_negative", "score AS p_positive"
        )
    )


def _build_extra_examples(
    df: DataFrame, path: Column, content_col: str, trainer: Trainer
) -> DataFrame:
    """Build training examples from labelled images that are not in the manifests."""
    model_input = trainer.model_input(decode_picture(content_col))
    inputs = repartition_small_input(df).select(
        path.alias("path"), "label", model_input.alias("input")
    )
    return (
        materialise(inputs)
        .filter("input IS NOT NULL")
        .withColumn("split_name", lit("train"))
    )


def _train_and_evaluate(
    variant: str, examples: DataFrame, trainer: Trainer
) -> tuple[Model, dict]:
    """Fit a model on the train split and return it with its metrics on the test split."""
    model, train_rows = fit(examples, trainer)
    test_metrics = evaluation.metrics(
        scored_examples(examples.filter("split_name = 'test'"), trainer, model), []
    ).fillna(0)
    renamed = test_metrics.withColumnsRenamed(
        {"n_rows": "test_rows", "positives": "test_positives"}
    )
    return model, {
        "variant": variant,
        "train_rows": train_rows,
        **renamed.first().asDict(),
    }


def run_feedback_experiment(
    workspace: Workspace, manifests: DataFrame | str, params: Params = Params()
) -> list[dict]:
    """Train without and with the queued feedback, and evaluate both models on the same test set."""
    trainer = trainer_for(params)
    labelled_feedback = workspace.queue.read().filter(col("label").isin(*LABELS))
    base_examples, feedback_examples = run_concurrently(
        workspace.spark,
        lambda: load_examples(workspace, manifests, trainer, ["train", "test"]),
        lambda: _build_extra_examples(
            labelled_feedback, format_string("feedback/%d", "id"), "image_data", trainer
        ),
    )
    return run_concurrently(
        workspace.spark,
        lambda: _train_and_evaluate("base", base_examples, trainer)[1],
        lambda: _train_and_evaluate(
            "with_feedback",
            base_examples.unionByName(feedback_examples, allowMissingColumns=True),
            trainer,
        )[1],
    )


def run_hard_negative_experiment(
    workspace: Workspace, manifests: DataFrame | str, params: Params = Params()
) -> list[dict]:
    """Train a baseline model, then retrain with its false positives from the holding set added as hard negatives."""
    trainer = trainer_for(params)
    holding_negatives = class_files(workspace.holding.read(), HOLDING_ROOT).filter(
        "label = 0"
    )
    base_examples, candidates = run_concurrently(
        workspace.spark,
        lambda: load_examples(workspace, manifests, trainer, ["train", "test"]),
        lambda: _build_extra_examples(
            holding_negatives, col("path"), "content", trainer
        ),
    )
    base_model, base_metrics = _train_and_evaluate("base", base_examples, trainer)
    hard_negatives = with_expensive_column(
        candidates, "score", trainer.score(base_model)
    ).filter(col("score") > THRESHOLD)
    hard_negatives = materialise(hard_negatives.hint("rebalance"))
    (_, retrained_metrics), candidate_count, _ = run_concurrently(
        workspace.spark,
        lambda: _train_and_evaluate(
            "with_mined",
            base_examples.unionByName(
                hard_negatives.drop("score"), allowMissingColumns=True
            ),
            trainer,
        ),
        candidates.count,
        lambda: store_parquet(
            hard_negatives.select("path", "score"),
            workspace.reports / "mined_negatives",
        ),
    )
    common = {
        "manifest_rows": base_metrics["train_rows"],
        "candidates": candidate_count,
    }
    return [
        result | common | {"mined": result["train_rows"] - base_metrics["train_rows"]}
        for result in (base_metrics, retrained_metrics)
    ]
