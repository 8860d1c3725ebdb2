"""The model server's logged replies, {"predictions": [[p]]}, and the prediction report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    format_number,
    get,
    greatest,
    isnull,
    length,
    lit,
    regexp_extract,
    rlike,
    substring,
    substring_index,
    try_variant_get,
    when,
)

from hairline.functions import labels
from hairline.functions.encoding import parse_json_fields, json_numbers
from hairline.operators.ranking import top_n_per_group
from hairline.runtime import with_expensive_column

HTTP_OK = 200

# One line of the prediction report: file name, class name and score.
PREDICTION_LINE_FORMAT = "Image: %s, Prediction: %s, Raw Prediction Value: %s"
_LINE_FIELD_PATTERNS = (
    ".*",
    f"(?:{'|'.join(labels.CLASS_NAMES)})",
    r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?",
)
_LINE_PATTERN = rf"(?s)\A{PREDICTION_LINE_FORMAT % _LINE_FIELD_PATTERNS}\z"

# Nearly every reply has this exact format, and a regex is several times faster than a JSON parser.
_FAST_PATH_REPLY_PATTERN = r'\A\{"predictions": ?\[\[([01](?:\.\d++)?)\]\]\}\z'


def _with_probabilities(replies_df: DataFrame, n_outputs: int) -> DataFrame:
    """Add `probabilities`: a successful call's first prediction if it has n_outputs values in [0, 1], else null."""
    fast_path_df = with_expensive_column(
        replies_df, "usual", regexp_extract("reply", _FAST_PATH_REPLY_PATTERN, 1)
    )
    predictions = parse_json_fields(col("reply"), "predictions")["predictions"]
    fallback_numbers = json_numbers(try_variant_get(predictions, "$[0]", "variant"))
    numbers = when(col("usual") == "", fallback_numbers).otherwise(
        array(col("usual").try_cast("double"))
    )
    in_range = " AND ".join(
        f"get(numbers, {index}) BETWEEN 0 AND 1" for index in range(n_outputs)
    )
    is_valid = expr(
        f"http_status = {HTTP_OK} AND size(numbers) = {n_outputs} AND {in_range}"
    )
    return with_expensive_column(fast_path_df, "numbers", numbers).withColumn(
        "probabilities", when(is_valid, col("numbers"))
    )


def classify_replies(replies_df: DataFrame) -> DataFrame:
    """Deduplicate calls and add each one's outcome (failed, unusable or scored) and the result shown to the user."""
    is_success = col("http_status").eqNullSafe(HTTP_OK).alias("answered")
    parsed_df = _with_probabilities(replies_df, 1).withColumn(
        "score", get("probabilities", 0)
    )
    calls_df = parsed_df.select("call_id", "run_id", is_success, "score").distinct()
    outcome = (
        when(~col("answered"), "failed")
        .when(isnull("score"), "unusable")
        .otherwise("scored")
    )
    prediction = labels.predicted_label(col("score"))
    return calls_df.select(
        "call_id",
        "run_id",
        outcome.alias("outcome"),
        "score",
        prediction.alias("prediction"),
        labels.class_name(prediction).alias("class_name"),
        labels.map_label(prediction, labels.DISPLAY_TEXTS).alias("display_text"),
        labels.label_from_flag(prediction).alias("flag_label"),
    )


def with_predicted_class(df: DataFrame) -> DataFrame:
    """Add prediction (0 on a tie), class_name and confidence in percent, derived from p_negative and p_positive."""
    prediction = (col("p_positive") > col("p_negative")).cast("int")
    confidence = 100 * greatest("p_negative", "p_positive")
    return df.withColumns(
        {
            "prediction": prediction,
            "class_name": labels.class_name(prediction),
            "confidence": confidence,
        }
    )


def two_output_predictions(replies_df: DataFrame) -> DataFrame:
    """Return deduplicated successful calls to a two-output model, with predicted class and confidence."""
    valid_df = _with_probabilities(
        replies_df.filter(col("http_status") == HTTP_OK), 2
    ).filter("probabilities IS NOT NULL")
    calls_df = valid_df.selectExpr(
        "call_id",
        "path",
        "probabilities[0] AS p_negative",
        "probabilities[1] AS p_positive",
    )
    predictions_df = with_predicted_class(calls_df.distinct()).drop(
        "p_negative", "p_positive"
    )
    return predictions_df.withColumn(
        "confidence_text", concat(format_number("confidence", 2), lit("%"))
    )


def latest_scores(replies_df: DataFrame) -> DataFrame:
    """Return the score of the latest valid call for each run_id and path."""
    valid_df = _with_probabilities(
        replies_df.filter(col("http_status") == HTTP_OK), 1
    ).filter("probabilities IS NOT NULL")
    return valid_df.groupBy("run_id", "path").agg(
        expr("max_by(probabilities[0], call_id) AS score")
    )


def labelled_scores(replies_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Join latest_scores to the manifest on path. Retries are deduplicated before the join."""
    return latest_scores(replies_df).join(manifest_df, "path")


def preview_predictions(scores_df: DataFrame, n: int = 4) -> DataFrame:
    """Return the first n predictions of each run, ordered by path."""
    class_name = labels.class_name(labels.predicted_label(col("score")))
    preview_df = top_n_per_group(scores_df, ["run_id"], ["path"], n)
    return preview_df.select(
        "run_id", "slot", "path", "score", class_name.alias("class_name")
    )


def format_prediction_line(file_name: Column, score: Column) -> Column:
    """Format a file's report line, or return null if the score is null. The score round-trips without precision loss."""
    prefix, class_separator, score_separator, _ = map(
        lit, PREDICTION_LINE_FORMAT.split("%s")
    )
    return concat(
        prefix,
        file_name,
        class_separator,
        labels.class_name(labels.predicted_label(score)),
        score_separator,
        score,
    )


def is_prediction_line(line: Column | str = "line") -> Column:
    return rlike(line, lit(_LINE_PATTERN))


def parse_prediction_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `line` into file_name, class_name and score, dropping rows that do not match the format.

    Lines are parsed from the right because a file name may contain any text, including the separators.
    """
    prefix, class_separator, score_separator, _ = PREDICTION_LINE_FORMAT.split("%s")
    suffix = substring_index("line", class_separator, -1)
    name_length = length("line") - length(suffix) - len(prefix + class_separator)
    fields = {
        "file_name": substring("line", len(prefix) + 1, name_length),
        "class_name": substring_index(suffix, score_separator, 1),
        "score": substring_index(suffix, score_separator, -1).try_cast("double"),
    }
    return lines_df.filter(is_prediction_line()).withColumns(fields).drop("line")
