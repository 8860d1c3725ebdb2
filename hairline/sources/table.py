"""Keyed Parquet tables with atomic, idempotent commits.

Promoting a hundred images must not rewrite the raw dataset, and an interrupted job must not leave a
partial write. Each commit is therefore written to its own directory and becomes visible once its marker
file exists. Reads merge on the fly: a union of those directories and one anti join against the keys changed
by later commits. Files are never modified or deleted, so DataFrames read earlier also remain valid.

Jobs that modify disjoint keys may write concurrently, as intake and promotion do to the queue.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct

from hairline.runtime import (
    broadcast_if_small,
    get_input_bytes,
    create_local_df,
    observe_metrics,
    parse_schema,
    total_bytes,
    cast_to_schema,
)
from hairline.sources.files import Location
from hairline.sources.writers import LargeColumn, write_parquet

_REPLACE = "replace"
_APPEND = "append"
_UPSERT = "upsert"
_DELETE = "delete"
_MARKERS_PER_PAGE = 64
_COMMITS_BEFORE_COMPACTION = 30
# Estimated cost of opening one more directory, in bytes read.
_FOLDER_BYTES = 4 << 20
# Compaction skips the latest commits, since a concurrent job may still be adding its marker among them.
_UNSETTLED_COMMITS = 4


class Commit(NamedTuple):
    """Commit metadata, encoded entirely in the marker file name. Concurrent commits may share a number."""

    number: int
    folder: str
    kind: str
    rows: int
    key_bytes: int
    tag: str

    @classmethod
    def from_marker(cls, marker: str) -> Commit:
        number, folder, kind, row_count, key_bytes, tag = marker.split("_", 5)
        return cls(
            int(number), folder, kind, int(row_count), int(key_bytes), unquote(tag)
        )

    @property
    def marker(self) -> str:
        return "_".join(map(str, self._replace(tag=quote(self.tag, safe=""))))


class Table:
    """A table with a unique, non-null primary key.

    A table may be initialized from `base`, an immutable dataset stored elsewhere.
    A tag is an idempotency key: retrying a recent write with the same tag is a no-op.
    Each write returns the number of rows in its commit.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        key: Sequence[str],
        *,
        base: DataFrame | None = None,
        partition_by: Sequence[str] = (),
        bulky: LargeColumn | None = None,
    ):
        self.spark = location.spark
        self.location = location
        self.schema = schema
        self.key = list(key)
        self._base = base
        self._partition_by = partition_by
        self._bulky = bulky
        self._pages = location / "_commits"
        # Threads write data concurrently; this lock serializes commit numbering and compaction.
        self._turn = threading.RLock()

    def commits(self) -> Iterator[Commit]:
        """Yield commits, newest first. Markers are paginated, so only the pages a caller consumes are listed."""
        for page in reversed(range(self._pages.count_numbered())):
            commits = map(Commit.from_marker, self._pages.numbered(page).names())
            yield from sorted(
                commits,
                key=lambda commit: (commit.number, commit.kind == _REPLACE),
                reverse=True,
            )

    def last_number(self) -> int:
        return next((commit.number for commit in self.commits()), 0)

    def exists(self) -> bool:
        return self._base is not None or self.last_number() > 0

    def snapshot(self) -> list[str]:
        """Return the active commit markers, which can be passed to `read` later for time travel."""
        return [commit.marker for commit in self._in_force()]

    def read(self, snapshot: Sequence[str] | None = None) -> DataFrame:
        return self._rows(
            self._in_force()
            if snapshot is None
            else [*map(Commit.from_marker, snapshot)]
        )

    def written(self, tag: str) -> DataFrame:
        """Return the rows written by the commit with this tag."""
        return self._scan(
            [*islice((commit for commit in self.commits() if commit.tag == tag), 1)]
        ).drop("commit")

    def replace(self, rows: DataFrame, tag: str = "") -> int:
        return self._change(_REPLACE, rows, tag)

    def append(self, rows: DataFrame, tag: str = "") -> int:
        """Append rows. The caller must ensure that their keys are new."""
        return self._change(_APPEND, rows, tag)

    def upsert(self, rows: DataFrame, tag: str = "") -> int:
        return self._change(_UPSERT if self.exists() else _APPEND, rows, tag)

    def upsert_newer(self, rows: DataFrame, order: Sequence[str]) -> int:
        """Upsert rows that have a new key or are newer than the existing row, as compared by the `order` columns."""
        if self.exists():
            existing_df = self.read().select(*self.key, struct(*order).alias("stored"))
            rows = rows.join(existing_df, self.key, "left")
            rows = rows.filter(
                col("stored").isNull() | (struct(*order) > col("stored"))
            )
        return self.upsert(rows)

    def delete(self, keys: DataFrame, tag: str = "") -> int:
        return self._change(_DELETE, keys, tag)

    def compact(self, except_last: int = 0) -> int:
        """Rewrite the table as of a recent commit, reusing that commit's number. Later commits apply on top."""
        number = self.last_number() - except_last
        commits_to_compact = [
            commit for commit in self._in_force() if commit.number <= number
        ]
        return self._mark(
            self._write(_REPLACE, self._rows(commits_to_compact), ""), number
        ).rows

    def _in_force(self) -> list[Commit]:
        """Return the active commits, oldest first: the latest replace commit, if any, and all commits after it."""
        newest_first = []
        for commit in self.commits():
            newest_first.append(commit)
            if commit.kind == _REPLACE:
                break
        return newest_first[::-1]

    def _change(self, kind: str, rows: DataFrame, tag: str) -> int:
        active_commits = self._in_force()
        recent_commits = islice(
            self.commits(), len(active_commits) + _MARKERS_PER_PAGE if tag else 0
        )
        if (
            commit := next(
                (commit for commit in recent_commits if commit.tag == tag), None
            )
        ) is None:
            staged_commit = self._write(kind, rows, tag)
            with self._turn:
                commit = self._mark(staged_commit, self.last_number() + 1)
                if kind != _REPLACE and self._worth_compacting(self._in_force()):
                    self.compact(_UNSETTLED_COMMITS)
        return commit.rows

    def _write(self, kind: str, rows: DataFrame, tag: str) -> Commit:
        folder = uuid.uuid4().hex[:16]
        rows = (
            rows.select(*self.key)
            if kind == _DELETE
            else cast_to_schema(rows, self.schema)
        )
        partition_by = () if kind == _DELETE else self._partition_by
        key_bytes = total_bytes(self.key) if kind in (_UPSERT, _DELETE) else lit(0)
        rows, metrics = observe_metrics(rows, count=count("*"), key_bytes=key_bytes)
        write_parquet(
            rows, self.location / f"commit={folder}", partition_by, self._bulky
        )
        return Commit(
            0, folder, kind, metrics.get["count"], metrics.get["key_bytes"], tag
        )

    def _mark(self, written: Commit, number: int) -> Commit:
        commit = written._replace(number=number)
        (self._pages.numbered(number // _MARKERS_PER_PAGE) / commit.marker).write()
        return commit

    def _rests_on_base(self, active_commits: Sequence[Commit]) -> bool:
        return self._base is not None and not (
            active_commits and active_commits[0].kind == _REPLACE
        )

    def _worth_compacting(self, active_commits: Sequence[Commit]) -> bool:
        """Return whether there are many active commits and their read overhead outweighs scanning the initial data."""
        if len(active_commits) <= _COMMITS_BEFORE_COMPACTION:
            return False
        initial_df = (
            self._base
            if self._rests_on_base(active_commits)
            else self._scan(active_commits[:1])
        )
        return sum(
            _FOLDER_BYTES + commit.key_bytes for commit in active_commits
        ) >= get_input_bytes(initial_df)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of the given commits, with the commit number in a `commit` column."""
        numbers_by_folder = {
            commit.folder: commit.number for commit in commits if commit.rows
        }
        if not numbers_by_folder:
            return create_local_df(self.spark, [], f"{self.schema}, commit int")
        reader = self.spark.read.schema(f"{self.schema}, commit string").option(
            "basePath", self.location.path
        )
        df = reader.parquet(
            *((self.location / f"commit={folder}").path for folder in numbers_by_folder)
        )
        map_entries = ", ".join(
            f"'{folder}', {number}" for folder, number in numbers_by_folder.items()
        )
        return df.selectExpr(
            *parse_schema(self.schema).names, f"map({map_entries})[commit] AS commit"
        )

    def _rows(self, active_commits: Sequence[Commit]) -> DataFrame:
        data_commits = [commit for commit in active_commits if commit.kind != _DELETE]
        dfs = (
            [cast_to_schema(self._base, self.schema).withColumn("commit", lit(0))]
            if self._rests_on_base(active_commits)
            else []
        )
        if data_commits or not dfs:
            dfs.append(self._scan(data_commits))
        df = reduce(DataFrame.union, dfs)
        if changes := [
            commit
            for commit in active_commits
            if commit.kind in (_UPSERT, _DELETE) and commit.rows
        ]:
            is_superseded = " AND ".join(
                [
                    *(f"{name} = changed_{name}" for name in self.key),
                    "commit < changed_commit",
                ]
            )
            df = df.join(self._changed_keys(changes), expr(is_superseded), "left_anti")
        return df.drop("commit")

    def _changed_keys(self, changes: Sequence[Commit]) -> DataFrame:
        """Return the upserted and deleted keys, broadcast if the size recorded at write time is small enough.

        Delete commits are unpartitioned, so each commit kind needs its own scan.
        """
        kinds = sorted({commit.kind for commit in changes})
        scans = (
            self._scan([commit for commit in changes if commit.kind == kind])
            for kind in kinds
        )
        alias_exprs = (f"{name} AS changed_{name}" for name in (*self.key, "commit"))
        keys_df = reduce(DataFrame.union, scans).selectExpr(*alias_exprs)
        return broadcast_if_small(keys_df, sum(commit.key_bytes for commit in changes))
