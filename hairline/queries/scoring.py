"""Queries that score images with the registered models."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from hairline.functions.labels import class_files
from hairline.models.registry import load_production_model
from hairline.models.scoring import Model
from hairline.operators.versioning import with_checksums
from hairline.plans import (
    curation,
    experiments,
    feedback,
    publishing,
    serving,
    training,
)
from hairline.plans.workspace import HOLDING_ROOT, Workspace
from hairline.queries.dataset import KEEP_COUNTS
from hairline.queries.pictures import SAMPLE_FOLDER
from hairline.runtime import create_local_df, run_concurrently
from hairline.sources.files import Location
from hairline.sources.folders import read_folder
from hairline.sources.inputs import read_table


def _load_production_model(spark: SparkSession, folder: str) -> Model:
    return load_production_model(read_table(spark, folder, "model_versions"))


def score_sample_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Score unlabelled images with the production model and write the prediction report."""
    staged_df = read_table(spark, folder, "staged_images")
    target = Location.scratch(spark, "predictions")
    return serving.score_folder(
        staged_df, _load_production_model(spark, folder), target, SAMPLE_FOLDER
    )


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run batch inference on the logged prediction requests."""
    requests_df = read_table(spark, folder, "api_requests")
    target = Location.scratch(spark, "answers")
    return serving.answer_requests(
        requests_df, _load_production_model(spark, folder), target
    ).drop("received_at")


def flag_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore flagged images and compare the label implied by each flag with the submitted label."""
    return serving.rescore_flags(
        read_table(spark, folder, "feedback_images"),
        _load_production_model(spark, folder),
    )


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine the holding set for negatives the production model misclassifies, discarding correctly classified ones."""
    workspace = Workspace.scratch(spark, "mine", folder, "holding")
    return curation.mine_mistakes(workspace, _load_production_model(spark, folder))


def write_image_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Promote one batch, mine the holding set and write all datasets as class folders. Return each file's output path."""
    workspace = Workspace.scratch(spark, "folders", folder, "raw", "queue", "holding")
    holding_df = class_files(workspace.holding.read(), HOLDING_ROOT).select(
        "path", "label"
    )
    mining_task = partial(
        curation.mine_mistakes, workspace, _load_production_model(spark, folder)
    )
    mining_results_df, _ = run_concurrently(
        spark, mining_task, partial(feedback.promote, workspace)
    )
    publishing.write_folders(workspace, workspace.root / "pictures")

    raw_df = class_files(workspace.raw.read())
    raw_df = raw_df.selectExpr(
        "path",
        "label",
        "double(NULL) AS score",
        f"'{publishing.COLLECTION_FOLDERS['raw']}' || path AS expected",
    )
    holding_df = holding_df.join(mining_results_df, "path", "left").select(
        "path", "label", "score", coalesce("new_path", "path")
    )
    written_df = with_checksums(
        read_folder(workspace.root / "pictures")
    ).withColumnRenamed("path", "file_path")
    joined_df = raw_df.union(holding_df).join(
        written_df, expr("expected = file_path"), "left"
    )
    return joined_df.select(
        "path", "label", "score", "file_path", "size_bytes", "content_md5"
    )


def cap_and_mine(spark: SparkSession, folder: str) -> DataFrame:
    """Cap the negative class at each of KEEP_COUNTS and mine the excess for the production model's hard negatives."""
    model = _load_production_model(spark, folder)

    def run_with_cap(keep_count: int) -> DataFrame:
        workspace = Workspace.scratch(spark, "cap-and-mine", folder, "raw")
        return curation.cap_and_mine_negatives(workspace, model, keep_count).select(
            lit(keep_count).alias("keep_count"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(run_with_cap, count) for count in KEEP_COUNTS)
        ),
    )


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the production model on the test split and log the metrics to its training run."""
    workspace = Workspace.scratch(spark, "evaluate", folder, "raw", "models", "runs")
    schema = (
        "drop_last boolean, run_id string, n_rows bigint, n_used bigint, loss double, tp bigint, fp bigint, "
        "fn bigint, tn bigint, accuracy double, precision double, recall double, f1_score double"
    )
    return create_local_df(
        spark,
        training.evaluate(workspace, read_table(spark, folder, "split_manifest")),
        schema,
    )


def resize_filter_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the training-serving skew in scores caused by different resize filters."""
    manifest_df, images_df = (
        read_table(spark, folder, name) for name in ("split_manifest", "raw_images")
    )
    return experiments.measure_resampling_skew(
        manifest_df, images_df, _load_production_model(spark, folder)
    )


def model_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Score the labelled dataset with every registered model and mark disagreements with the production model."""
    return experiments.compare_versions(
        Workspace.scratch(spark, "versions", folder, "raw", "models")
    )


def sampled_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the production model's per-class accuracy from a random sample of up to 1,000 files per class."""
    return experiments.estimate_accuracy(
        read_table(spark, folder, "raw_images"), _load_production_model(spark, folder)
    )
