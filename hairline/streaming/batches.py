"""Helpers for streaming queries that update tables through foreachBatch.

These queries use no watermark, because requests and samples arrive hours late and must still be processed.
State that grows with the history is therefore stored in tables, where each micro-batch reads only the part
it affects. Spark's state store holds only state bounded by the number of classes or series.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hairline.plans.workspace import Workspace


def trigger(interval: str | None) -> dict:
    """Return trigger options: run at an interval such as "5 minutes", or without one, process the backlog and stop."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def start_foreach_batch(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    batch_handler: Callable[[DataFrame, str], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the streaming query, or resume it from its checkpoint in the workspace.

    `batch_handler` receives each micro-batch and an idempotency tag that stays the same if the batch is replayed.
    """
    checkpoint = workspace.root / "streams" / name

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so include the query ID to keep tags unique.
        query_id = json.loads((checkpoint / "metadata").read_text())["id"]
        batch_handler(batch_df, f"{name}-{query_id}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.path
    )
    return writer.foreachBatch(process_batch).trigger(**trigger(interval)).start()
