"""Streaming class profile of the files arriving in the raw dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hairline.operators.profiling import profile_classes
from hairline.plans.workspace import Workspace
from hairline.sources.table import Table
from hairline.streaming.batches import start_foreach_batch

_PROFILE_SCHEMA = (
    "label int, n_files bigint, total_bytes bigint, n_sized bigint, avg_width int, avg_height int, "
    "min_width int, max_width int, min_height int, max_height int"
)


def get_profile_table(workspace: Workspace) -> Table:
    return Table(workspace.root / "class_profile", _PROFILE_SCHEMA, ["label"])


def stream_profile(
    workspace: Workspace, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update the class profile table incrementally, without rereading earlier files. State is one row per class."""
    table = get_profile_table(workspace)
    profile_df = profile_classes(files)
    return start_foreach_batch(
        profile_df,
        workspace,
        "profile",
        lambda batch_df, _: table.replace(batch_df),
        interval,
        "complete",
    )
