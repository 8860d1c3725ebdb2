"""Checkpointing that lets a multi-step job resume after an interruption at any point.

A job checkpoints its decisions (such as which batch to promote) before acting on them, and tags its table
changes. The next call finds the unfinished attempt, reloads the decisions and skips the tagged changes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hairline.sources.files import Location
from hairline.sources.writers import get_current_snapshot, store_parquet

_DONE_MARKER = "_DONE"


class Attempt:
    def __init__(self, folder: Location, tag: str):
        self.folder = folder
        self.tag = tag

    def recall(self, name: str) -> Any:
        """Return a checkpointed value, or None if it doesn't exist."""
        return json.loads((self.folder / f"{name}.json").read_text() or "null")

    def decide(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return a small JSON value, computing and checkpointing it at most once per attempt."""
        checkpoint = self.folder / f"{name}.json"
        if not checkpoint.exists():
            checkpoint.publish(json.dumps(compute()))
        return self.recall(name)

    def decide_rows(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a DataFrame of any size, computing and checkpointing it at most once per attempt."""
        output = self.folder / name
        schema = self.decide(
            name, lambda: store_parquet(compute(), output).schema.jsonValue()
        )
        return output.spark.read.schema(StructType.fromJson(schema)).parquet(
            get_current_snapshot(output).path
        )


@contextmanager
def resumable(journal: Location, job_name: str) -> Iterator[Attempt]:
    """Resume the job's unfinished attempt or start a new one. An attempt without checkpoints is not persisted."""
    attempts = journal / job_name
    attempt_no = attempts.count_numbered()
    if attempt_no and not (attempts.numbered(attempt_no - 1) / _DONE_MARKER).exists():
        attempt_no -= 1
    attempt = Attempt(attempts.numbered(attempt_no), f"{job_name}-{attempt_no}")
    yield attempt
    if attempt.folder.exists():
        (attempt.folder / _DONE_MARKER).write()
