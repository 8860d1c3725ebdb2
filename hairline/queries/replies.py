"""Queries that parse logged model replies and evaluate the models that produced them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hairline.functions.labels import SPLITS
from hairline.operators import evaluation, replies
from hairline.plans import serving
from hairline.sources.files import Location
from hairline.sources.inputs import read_table

_EVALUATION_KEYS = ["run_id", "split_name"]

PARSED_REPLIES_SQL = """
WITH calls AS (
    SELECT DISTINCT call_id, run_id, path, http_status,
        if(http_status = 200 AND json_valid(reply), reply, '{}') -> '$.predictions[0][*]' AS outputs
    FROM model_replies
)
SELECT *, [if(json_type(p) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(p AS DOUBLE), -1) FOR p IN outputs] AS numbers,
    if(list_min(numbers) >= 0 AND list_max(numbers) <= 1, numbers, NULL) AS p, if(len(p) = 1, p[1], NULL) AS score
FROM calls
"""

LATEST_SCORES_SQL = f"""
SELECT run_id, path, score, (score > 0.5)::INT AS prediction, if(score > 0.5, 'Positive', 'Negative') AS class_name
FROM ({PARSED_REPLIES_SQL}) WHERE score IS NOT NULL QUALIFY call_id = max(call_id) OVER (PARTITION BY run_id, path)
"""

LABELLED_SCORES_SQL = f"""
SELECT *, -ln(greatest(if(label = 1, score, 1 - score), exp(-100))) AS row_loss,
    row_number() OVER (PARTITION BY run_id, split_name ORDER BY line_no, path) AS place,
    place <= count(*) OVER (PARTITION BY run_id, split_name) // 32 * 32 AS in_full_batch
FROM ({LATEST_SCORES_SQL}) JOIN split_manifest USING (path)
"""

CLASSIFICATION_METRICS_SQL = """
if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall,
if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score
"""

CONFUSION_COUNTS_SQL = """
count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn
"""


def _read_labelled_scores(
    spark: SparkSession, folder: str, splits: tuple[str, ...] = SPLITS
) -> DataFrame:
    manifest_df = read_table(spark, folder, "split_manifest").filter(
        col("split_name").isin(*splits)
    )
    return replies.labelled_scores(
        read_table(spark, folder, "model_replies"), manifest_df
    )


def reply_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each call's outcome, score, predicted class and display text."""
    return replies.classify_replies(read_table(spark, folder, "model_replies"))


REPLY_OUTCOMES_SQL = f"""
SELECT call_id, run_id,
    CASE WHEN score IS NOT NULL THEN 'scored' WHEN http_status = 200 THEN 'unusable' ELSE 'failed' END AS outcome,
    score, (score > 0.5)::INT AS prediction, ['Negative', 'Positive'][prediction + 1] AS class_name,
    ['No Crack Detected !!', 'Crack Detected !'][prediction + 1] AS display_text, 1 - prediction AS flag_label
FROM ({PARSED_REPLIES_SQL})
"""


def argmax_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted class and confidence for each reply from a two-output model."""
    return replies.two_output_predictions(read_table(spark, folder, "model_replies"))


ARGMAX_CONFIDENCE_SQL = f"""
SELECT call_id, path, (p[2] > p[1])::INT AS prediction, ['Negative', 'Positive'][prediction + 1] AS class_name,
    100 * list_max(p) AS confidence, printf('%.2f%%', confidence) AS confidence_text
FROM ({PARSED_REPLIES_SQL}) WHERE len(p) = 2
"""


def split_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute loss, accuracy, precision, recall and F1 per logged model and split."""
    return evaluation.metrics(
        _read_labelled_scores(spark, folder), _EVALUATION_KEYS
    ).select(*_EVALUATION_KEYS, "n_rows", *evaluation.METRICS)


SPLIT_METRICS_SQL = f"""
SELECT run_id, split_name, n_rows, loss, (tp + tn) / n_rows AS accuracy, {CLASSIFICATION_METRICS_SQL}
FROM (
    SELECT run_id, split_name, count(*) AS n_rows, avg(row_loss) AS loss, {CONFUSION_COUNTS_SQL}
    FROM ({LABELLED_SCORES_SQL}) GROUP BY ALL
)
"""


def full_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute validation and test metrics as reported when the data loader drops the last incomplete batch."""
    metrics_df = evaluation.loader_metrics(
        _read_labelled_scores(spark, folder, ("val", "test")), _EVALUATION_KEYS
    )
    return metrics_df.filter("drop_last").select(
        *_EVALUATION_KEYS, "n_rows", "n_used", *evaluation.METRICS
    )


FULL_BATCH_METRICS_SQL = f"""
SELECT run_id, split_name, n_rows, n_used, loss, if(n_used = 0, 0, (tp + tn) / n_used) AS accuracy, {CLASSIFICATION_METRICS_SQL}
FROM (
    SELECT run_id, split_name, count(*) AS n_rows, count(prediction) AS n_used,
        avg(if(in_full_batch, row_loss, 0)) AS loss, {CONFUSION_COUNTS_SQL}
    FROM (SELECT * REPLACE (if(in_full_batch, prediction, NULL) AS prediction) FROM ({LABELLED_SCORES_SQL}))
    WHERE split_name IN ('val', 'test') GROUP BY ALL
)
"""


def per_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the loss and accuracy of each full batch per logged model and split."""
    return evaluation.per_batch_metrics(
        _read_labelled_scores(spark, folder), _EVALUATION_KEYS
    )


PER_BATCH_METRICS_SQL = f"""
SELECT run_id, split_name, (place - 1) // 32 AS batch_no, avg(row_loss) AS loss,
    avg((prediction = label)::INT) AS accuracy
FROM ({LABELLED_SCORES_SQL}) WHERE in_full_batch GROUP BY ALL
"""


def confusion_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 2x2 confusion matrix per logged model and split."""
    return evaluation.confusion_matrices(
        _read_labelled_scores(spark, folder), _EVALUATION_KEYS
    )


CONFUSION_MATRICES_SQL = f"""
SELECT run_id, split_name, unnest(['Positive', 'Negative', 'Positive', 'Negative']) AS true_class,
    unnest(['Positive', 'Positive', 'Negative', 'Negative']) AS predicted_class, unnest([tp, fp, fn, tn]) AS n_rows
FROM (SELECT run_id, split_name, {CONFUSION_COUNTS_SQL} FROM ({LABELLED_SCORES_SQL}) GROUP BY ALL)
"""


def misclassified_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files misclassified by each logged model."""
    misclassified_df = evaluation.mistakes(_read_labelled_scores(spark, folder))
    return misclassified_df.select(
        "run_id", "path", "split_name", "label", "score", "mistake"
    )


MISCLASSIFIED_FILES_SQL = f"""
SELECT run_id, path, split_name, label, score, if(label = 0, 'false_positive', 'false_negative') AS mistake
FROM ({LABELLED_SCORES_SQL}) WHERE prediction != label
"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each logged model's validation precision, recall and F1 across decision thresholds."""
    return evaluation.threshold_sweep(
        _read_labelled_scores(spark, folder, ("val",)), ["run_id"]
    )


THRESHOLD_SWEEP_SQL = f"""
WITH trials AS (
    SELECT run_id, label, score, unnest(range(101))::INT AS threshold_pct
    FROM ({LABELLED_SCORES_SQL}) WHERE split_name = 'val'
)
SELECT *, {CLASSIFICATION_METRICS_SQL}
FROM (
    SELECT run_id, threshold_pct, {CONFUSION_COUNTS_SQL}
    FROM (SELECT *, (score > threshold_pct / 100)::INT AS prediction FROM trials) GROUP BY ALL
)
"""


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate score quantiles per logged model and true class to show class separation."""
    return evaluation.score_quantiles(_read_labelled_scores(spark, folder), ["run_id"])


def prediction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write each logged model's predictions as a text report and parse the reports back into rows."""
    target = Location.scratch(spark, "prediction-reports")
    scores_df = replies.latest_scores(read_table(spark, folder, "model_replies"))
    serving.write_prediction_reports(scores_df, target / "reports")
    return serving.read_prediction_reports(target / "reports", target / "misfits")


REPORTED_PREDICTIONS_SQL = rf"""
SELECT run_id, string_split(path, '/')[-1] AS file_name, class_name, score
FROM ({LATEST_SCORES_SQL}) WHERE NOT regexp_matches(path, '[\r\n]')
"""


def prediction_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first four predictions of each logged model."""
    return replies.preview_predictions(
        replies.latest_scores(read_table(spark, folder, "model_replies"))
    )


PREDICTION_PREVIEW_SQL = f"""
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY path))::INT AS slot, path, score, class_name
FROM ({LATEST_SCORES_SQL}) QUALIFY slot <= 4
"""
