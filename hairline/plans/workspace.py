"""Storage layout for the jobs' tables and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from contextlib import AbstractContextManager
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from hairline.functions.labels import CLASS_FOLDERS, label_from_folder
from hairline.models.registry import Registry
from hairline.models.tracking import Tracker
from hairline.operators.versioning import with_checksums
from hairline.plans.attempts import Attempt, resumable
from hairline.runtime import observe_metrics
from hairline.sources.files import Location
from hairline.sources.folders import read_images
from hairline.sources.inputs import FILE_SCHEMA, SCHEMAS, read_table
from hairline.sources.picture_store import ImageStore
from hairline.sources.queues import TableQueue
from hairline.sources.table import Table

log = logging.getLogger(__name__)

# Parents of the class folders for files set aside in the holding set and for misclassified files.
HOLDING_ROOT = "temp/"
MISCLASSIFIED_ROOT = "incorrect_pred/"

# Maps workspace components to the service tables they can be initialised from.
SOURCE_TABLES = {
    "raw": "raw_images",
    "holding": "staged_images",
    "queue": "feedback_images",
    "listing": "tracked_files",
    "models": "model_versions",
    "runs": "training_runs",
}
_ADOPTED_FILE = "adopted.json"
_STATE_FILE = "_STATE"

VERSIONS_SCHEMA = "version bigint, recorded_at timestamp, nfiles bigint, total_bytes bigint, fingerprint string"


class Workspace:
    """Tables and reports under a single root folder on shared storage.

    The keyword arguments supply existing base data, which is never modified. `raw` and `holding`
    also accept the path of a file table or a directory tree.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        raw: DataFrame | str | None = None,
        holding: DataFrame | str | None = None,
        queue: DataFrame | None = None,
        listing: DataFrame | None = None,
        models: DataFrame | None = None,
        runs: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.reports = self.root / "reports"
        self.manifests = self.root / "manifests"
        self.raw = _open_file_table(self.root / "raw", raw)
        self.holding = _open_file_table(self.root / "holding", holding, HOLDING_ROOT)
        self.mistakes = _open_file_table(self.root / "mistakes")
        self.queue = TableQueue(self.root / "feedback_queue", queue)
        self.rejected = Table(
            self.root / "feedback_rejected", SCHEMAS["feedback_images"], ["id"]
        )
        self.listing = Table(
            self.root / "listing", SCHEMAS["tracked_files"], ["path"], base=listing
        )
        self.versions = Table(self.root / "versions", VERSIONS_SCHEMA, ["version"])
        self.registry = Registry(self.root / "model_versions", models)
        self.tracker = Tracker(self.root / "runs", runs)

    @classmethod
    def scratch(
        cls, spark: SparkSession, purpose: str, folder: str = "", *components: str
    ) -> Workspace:
        """Create a workspace in the shared folder, initialising the given components from their tables in `folder`."""
        base_tables = {
            component: read_table(spark, folder, SOURCE_TABLES[component])
            for component in components
        }
        return cls(spark, Location.scratch(spark, purpose).path, **base_tables)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Workspace:
        """Open the workspace at `root`, using any sources registered by `adopt` as its base data."""
        source_config = json.loads(
            (Location(spark, root) / _ADOPTED_FILE).read_text() or "{}"
        )
        tables = {
            component: read_table(
                spark, source_config["folder"], SOURCE_TABLES[component]
            )
            for component in source_config.get("parts", ())
        }
        return cls(spark, root, **(tables or {"raw": source_config.get("folder")}))

    def adopt(self, folder: str) -> list[str]:
        """Register the service tables in `folder` as base data for `open`, falling back to its class folders.

        The sources are not copied, so they must not change afterwards. Return their names.
        """
        if self.root.names():
            raise ValueError(
                f"Only a new workspace can adopt data, but {self.root} is in use."
            )
        source = Location(self.spark, folder)
        components = [
            component
            for component, name in SOURCE_TABLES.items()
            if (source / f"{name}.parquet").exists()
        ]
        source_names = [SOURCE_TABLES[component] for component in components] or [
            name for name in CLASS_FOLDERS if (source / name).exists()
        ]
        if not source_names:
            raise FileNotFoundError(
                f"{folder} holds none of {', '.join([*SOURCE_TABLES.values(), *CLASS_FOLDERS])}."
            )
        (self.root / _ADOPTED_FILE).publish(
            json.dumps({"folder": source.address(), "parts": components})
        )
        return source_names

    def raw_by_path(self) -> ImageStore:
        """Return the current raw dataset, bucketed by path for joins with manifests.

        The first call copies the full dataset. Later calls read only the images written since the last update.
        """
        store = ImageStore(self.root / "raw_by_path")
        snapshot = self.raw.snapshot()
        synced_snapshot = ((store.location / _STATE_FILE).read_text() or "").split()
        if snapshot != synced_snapshot or not store.exists():
            new_commits = list(dropwhile(synced_snapshot.__contains__, snapshot))
            store.update(
                self.raw.read(snapshot),
                _open_file_table(self.raw.location).read(new_commits),
            )
            (store.location / _STATE_FILE).write("\n".join(snapshot))
        return store

    def attempt(self, job: str) -> AbstractContextManager[Attempt]:
        return resumable(self.root / "journal", job)


def _open_file_table(
    location: Location, files: DataFrame | str | None = None, root: str = ""
) -> Table:
    """Open a file table partitioned by label. Stored checksums let versioning and incremental jobs skip the content."""
    base = None
    if files is not None:
        base = with_checksums(read_images(location.spark, files)).withColumn(
            "label", label_from_folder(root)
        )
    return Table(
        location,
        f"{FILE_SCHEMA}, content_md5 string, label int",
        ["path"],
        base=base,
        partition_by=["label"],
    )


def write_and_check_classes(
    files: DataFrame, write: Callable[[DataFrame], object], source_name: str
) -> None:
    """Write labelled files and log a warning for each missing or empty class folder."""
    counts = {
        folder: count_if(col("label") == label)
        for label, folder in enumerate(CLASS_FOLDERS)
    }
    files, observation = observe_metrics(files, **counts)
    write(files)
    for folder in CLASS_FOLDERS:
        if not observation.get[folder]:
            log.warning(
                "The %s class folder of %s is missing or empty.", folder, source_name
            )
