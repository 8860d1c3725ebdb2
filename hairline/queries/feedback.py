"""Feedback queue queries: ingestion, batch readiness and promotion."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hairline.operators.feedback import gate, poll_forecast
from hairline.plans import feedback
from hairline.plans.workspace import Workspace
from hairline.sources.files import Location
from hairline.sources.inputs import read_table
from hairline.sources.named_queue import CatalogQueue

FEEDBACK_REQUESTS_SQL = r"""
WITH requests AS (
    SELECT DISTINCT request_id, received_at, if(json_valid(body), body, '{}') AS document
    FROM api_requests WHERE route = '/feedback/'
), members AS (
    SELECT request_id, received_at,
        if(json_type(document, '$.image') = 'VARCHAR',
            regexp_replace(document ->> '$.image', '[ \t\n\r\f\v]', '', 'g'), NULL) AS image,
        if(json_type(document, '$.correct_label') IN ('BIGINT', 'UBIGINT'),
            try_cast(document ->> '$.correct_label' AS INT), NULL) AS label
    FROM requests
)
SELECT *,
    CASE WHEN image IS NULL OR label IS NULL THEN 'bad_body'
        WHEN length(image) % 4 = 0 AND regexp_full_match(image, '[A-Za-z0-9+/]*={0,2}') THEN 'stored'
        ELSE 'bad_base64' END AS outcome,
    from_base64(if(outcome = 'stored', image, NULL)) AS image_data
FROM members
"""

ORDERED_QUEUE_SQL = """
SELECT *, row_number() OVER (ORDER BY created_at NULLS LAST, id) AS place, count(*) OVER () AS queued,
    CASE label WHEN 0 THEN 'negative/' WHEN 1 THEN 'positive/' END
        || strftime(make_timestamp(epoch_us(created_at)), '%Y%m%d_%H%M%S_%f.jpg') AS target
FROM feedback_images
"""


def feedback_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest logged feedback requests into a new queue and return each request's outcome."""
    workspace = Workspace.scratch(spark, "intake")
    feedback.take_in(workspace, read_table(spark, folder, "api_requests"))
    stored_df = workspace.queue.read().selectExpr(
        "id AS request_id",
        "'stored' AS outcome",
        "label",
        "created_at",
        "md5(image_data) AS image_md5",
    )
    rejected_df = (
        feedback.refused_requests(workspace)
        .read()
        .selectExpr("request_id", "refusal AS outcome")
    )
    return stored_df.unionByName(rejected_df, allowMissingColumns=True)


INTAKE_OUTCOMES_SQL = f"""
SELECT request_id, outcome, if(outcome = 'stored', label, NULL) AS label,
    if(outcome = 'stored', received_at, NULL) AS created_at, md5(image_data) AS image_md5
FROM ({FEEDBACK_REQUESTS_SQL})
"""


def feedback_queue_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the feedback_queue table in a new database, import the existing queue and append logged feedback.

    These steps run twice to simulate a restart. The rows are then read back with SQL.
    """
    database = f"queue_{uuid.uuid4().hex}"
    location = Location.scratch(spark, "named-queue")
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :place", {"place": location.address()}
    )
    for _ in range(2):
        queue = CatalogQueue(location / "feedback_queue", f"{database}.feedback_queue")
        queue.take_over(read_table(spark, folder, "feedback_images"))
        feedback.append_flags(queue, read_table(spark, folder, "api_requests"))
    return spark.sql(
        "SELECT id, label, created_at, bigint(octet_length(image_data)) AS size_bytes, md5(image_data) AS image_md5 "
        f"FROM {database}.feedback_queue"
    )


SERIAL_QUEUE_SQL = f"""
SELECT id, label, created_at, octet_length(image_data) AS size_bytes, md5(image_data) AS image_md5 FROM (
    SELECT id, label, created_at, image_data FROM feedback_images
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM feedback_images) + row_number() OVER (ORDER BY received_at, request_id),
        label, received_at, image_data
    FROM ({FEEDBACK_REQUESTS_SQL}) WHERE outcome = 'stored'
)
"""


def feedback_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether enough feedback is queued for a rebuild and summarise the next batch."""
    return gate(read_table(spark, folder, "feedback_images"))


DUE_BATCH_SQL = f"""
SELECT count(*) AS queued, count(*) >= 100 AS ready,
    count(*) FILTER (due AND label = 1) AS batch_positive, count(*) FILTER (due AND label = 0) AS batch_negative,
    count(*) FILTER (due AND label NOT IN (0, 1)) AS batch_other,
    max(id) FILTER (place = 100) AS last_id, max(created_at) FILTER (place = 100) AS last_created_at
FROM (SELECT *, queued >= 100 AND place <= 100 AS due FROM ({ORDERED_QUEUE_SQL}))
"""


def feedback_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the oldest full batch to the raw dataset and return each queued row's outcome."""
    promotion = feedback.promote(
        Workspace.scratch(spark, "promote", folder, "raw", "queue")
    )
    return promotion.outcomes(read_table(spark, folder, "feedback_images"))


PROMOTION_OUTCOMES_SQL = f"""
SELECT id, CASE WHEN NOT due THEN 'waiting' WHEN target IS NULL THEN 'skipped' ELSE 'promoted' END AS outcome,
    if(due, target, NULL) AS path,
    CASE WHEN outcome != 'promoted' THEN NULL WHEN id < max(id) OVER (PARTITION BY due, target) THEN 'superseded'
        WHEN target IN (SELECT raw_images.path FROM raw_images) THEN 'replaced' ELSE 'added' END AS effect
FROM (SELECT *, queued >= 100 AND place <= 100 AS due FROM ({ORDERED_QUEUE_SQL}))
"""


def feedback_repeated_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast which poll would promote each queued row and which rows would be blocked by invalid ones."""
    return poll_forecast(read_table(spark, folder, "feedback_images"))


POLL_FORECAST_SQL = f"""
WITH RECURSIVE queue AS (
    SELECT id, place, target IS NOT NULL AS good, count(*) FILTER (target IS NULL) OVER (ORDER BY place) AS bad_so_far
    FROM ({ORDERED_QUEUE_SQL})
), polls AS (
    SELECT 0::BIGINT AS poll_no, 0::BIGINT AS passed, 0::BIGINT AS reached, 0::BIGINT AS stuck
    UNION ALL
    SELECT poll_no + 1, reached, place, bad_so_far
    FROM polls JOIN queue ON place = reached + 100 - stuck WHERE stuck < 100
)
SELECT id, CASE WHEN NOT good THEN 'bad' WHEN poll_no IS NOT NULL THEN 'promoted'
    WHEN bad_so_far >= 100 THEN 'blocked' ELSE 'waiting' END AS outcome, poll_no
FROM queue LEFT JOIN polls ON if(good, place, NULL) BETWEEN passed + 1 AND reached
"""


def feedback_backlog_drain(spark: SparkSession, folder: str) -> DataFrame:
    """Drain all full batches from the queue and return each row's outcome."""
    outcomes_df = feedback.drain(
        Workspace.scratch(spark, "drain", folder, "raw", "queue")
    )
    return outcomes_df.select("id", "batch_no", "outcome", "path", "stored_md5")


DRAIN_OUTCOMES_SQL = f"""
SELECT id, if(due, (place + 99) // 100, NULL) AS batch_no,
    CASE WHEN NOT due THEN 'waiting' WHEN target IS NULL THEN 'rejected' ELSE 'promoted' END AS outcome,
    if(due, target, NULL) AS path,
    if(outcome = 'promoted', arg_max(md5(image_data), id) OVER (PARTITION BY due, target), NULL) AS stored_md5
FROM (SELECT *, place <= queued // 100 * 100 AS due FROM ({ORDERED_QUEUE_SQL}))
"""
