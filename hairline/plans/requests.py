"""Load raw request logs into the table read by the scoring and feedback jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, monotonically_increasing_id

from hairline.plans.workspace import Workspace
from hairline.runtime import materialise, materialise_join_side, observe_metrics
from hairline.sources.id_log import IdLog
from hairline.sources.inputs import SCHEMAS
from hairline.sources.table import Table

log = logging.getLogger(__name__)

_MALFORMED_LINES_SCHEMA = "file string, line_md5 string, line string, repeats bigint"


class RequestLog:
    """Requests deduplicated by ID, including late arrivals. Pass `tables` to jobs as their input folder."""

    def __init__(self, workspace: Workspace):
        self.tables = workspace.root / "tables"
        self._requests = IdLog(
            self.tables / "api_requests.parquet", SCHEMAS["api_requests"], "request_id"
        )
        self._broken = Table(
            workspace.root / "broken_request_lines",
            _MALFORMED_LINES_SCHEMA,
            ["file", "line_md5"],
        )

    def load(self, lines: DataFrame) -> dict[str, int]:
        """Load the output of read_request_lines and return the counts of new requests and malformed lines.

        Loading a file is idempotent. Deduplication uses only the IDs, so just one copy of each request is shuffled.
        """
        lines, observation = observe_metrics(lines, broken=count("broken_line"))
        lines = materialise(lines.withColumn("line_id", monotonically_increasing_id()))
        first_occurrences = (
            lines.filter("broken_line IS NULL")
            .groupBy("request_id")
            .agg(F.min("line_id").alias("line_id"))
        )
        new_line_ids = materialise_join_side(
            self._requests.unknown(first_occurrences).select("line_id")
        )
        inserted_count = self._requests.append(
            lines.join(new_line_ids, "line_id", "left_semi")
        )
        if malformed_count := observation.get["broken"]:
            malformed = lines.filter("broken_line IS NOT NULL").groupBy(
                "file", col("broken_line").alias("line")
            )
            self._broken.upsert(
                malformed.agg(count("*").alias("repeats")).withColumn(
                    "line_md5", md5("line")
                )
            )
            log.warning(
                "%d broken request lines were quarantined in %s",
                malformed_count,
                self._broken.location,
            )
        return {"requests": inserted_count, "broken": malformed_count}

    def requests(self) -> DataFrame:
        return self._requests.read()

    def quarantined(self) -> DataFrame:
        """Return the malformed lines as `file`, `line` and `repeats` (the number of occurrences in that file)."""
        return self._broken.read().drop("line_md5")
