"""Experiment tracking for training runs: parameters, metrics, checkpoints and artifacts."""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hairline.functions.labels import CLASS_NAMES
from hairline.models.convnet import Weights
from hairline.operators.evaluation import METRICS
from hairline.params import Params
from hairline.runtime import create_local_df
from hairline.sources.files import Location
from hairline.sources.inputs import SCHEMAS
from hairline.sources.table import Table


def flatten_split_metrics(*results: Mapping) -> dict[str, float]:
    """Flatten evaluation.metrics rows grouped by split_name into keys such as train_loss and val_recall."""
    return {
        f"{result['split_name']}_{metric}": result[metric]
        for result in results
        for metric in METRICS
    }


class Tracker:
    """Manage the run and metric tables, and an artifact directory for each run."""

    def __init__(self, location: Location, existing_runs_df: DataFrame | None = None):
        self.location = location
        self.runs = Table(
            location / "training_runs",
            SCHEMAS["training_runs"],
            ["run_id"],
            base=existing_runs_df,
        )
        self.log = Table(
            location / "run_metrics",
            SCHEMAS["run_metrics"],
            ["run_id", "step", "metric", "logged_at"],
        )

    def start(self, params: Params, run_id: str | None = None) -> Run:
        """Register a new run, or resume the run with the given ID."""
        run = Run(self, run_id or uuid.uuid4().hex)
        params_json = json.dumps(asdict(params), indent=4)
        (run.folder / "params.json").write(params_json)
        record = {
            "run_id": run.id,
            "started_at": datetime.now(UTC),
            "epochs": params.epochs,
            "lr": params.lr,
        }
        self.runs.append(
            create_local_df(self.location.spark, [record], self.runs.schema), tag=run.id
        )
        return run


class Run:
    def __init__(self, tracker: Tracker, run_id: str):
        self.id = run_id
        self.folder = tracker.location / "artifacts" / run_id
        self.metrics_file = self.folder / "metrics.json"
        self._tracker = tracker

    def log_metrics(self, step: int, metrics: Mapping[str, float]) -> None:
        common_fields = {
            "run_id": self.id,
            "step": step,
            "logged_at": datetime.now(UTC),
        }
        records = [
            common_fields | {"metric": metric, "reading": value}
            for metric, value in metrics.items()
        ]
        self._tracker.log.append(
            create_local_df(
                self.folder.spark, records, self._tracker.log.schema
            ).coalesce(1)
        )

    def write_metrics_file(self, metrics: Mapping[str, float]) -> None:
        self.metrics_file.write(json.dumps(metrics, indent=4))

    def merge_metrics_file(self, metrics: Mapping[str, float]) -> None:
        """Upsert metrics into the metrics file, preserving other keys.

        If the file is missing, fall back to the run's metrics_json. Missing or malformed JSON is treated as empty.
        """
        metrics_json = self.metrics_file.read_text()
        if metrics_json is None:
            run_row = self._tracker.runs.read().filter(col("run_id") == self.id).first()
            metrics_json = run_row and run_row.metrics_json
        try:
            existing = json.loads(metrics_json or "{}")
        except ValueError:
            existing = {}
        self.write_metrics_file(
            (existing if isinstance(existing, dict) else {}) | dict(metrics)
        )

    def write_confusion_matrix(self, result: Mapping) -> None:
        """Write a CSV file with one row per true class and one column per predicted class."""
        negative, positive = CLASS_NAMES
        (self.folder / f"confusion_matrix_{result['split_name']}.csv").write(
            f"true_class,{negative},{positive}\n"
            f"{negative},{result['tn']},{result['fp']}\n"
            f"{positive},{result['fn']},{result['tp']}\n"
        )

    def save_epoch(self, epoch: int, state: Weights, history: list[dict]) -> None:
        """Checkpoint the trainer state and metric history so training can resume after this epoch."""
        buffer = io.BytesIO()
        np.savez(buffer, history=json.dumps(history), **state)
        self._epoch_file(epoch).publish(buffer.getvalue())

    def has_epoch(self, epoch: int) -> bool:
        return self._epoch_file(epoch).exists()

    def load_epoch(self, epoch: int) -> tuple[Weights, list[dict]]:
        with np.load(io.BytesIO(self._epoch_file(epoch).read_bytes())) as checkpoint:
            state = {
                name: checkpoint[name] for name in checkpoint.files if name != "history"
            }
            return state, json.loads(checkpoint["history"].item())

    def _epoch_file(self, epoch: int) -> Location:
        return self.folder / f"epoch_{epoch:04d}.npz"
