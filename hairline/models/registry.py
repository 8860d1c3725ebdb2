"""The model registry: one row per version, with its stage and its weights."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc

from hairline.functions.pixels import IMAGE_SIZE
from hairline.models.convnet import WEIGHT_NAMES
from hairline.models.scoring import Model
from hairline.runtime import create_local_df
from hairline.sources.files import Location
from hairline.sources.inputs import SCHEMAS
from hairline.sources.table import Table
from hairline.sources.writers import LargeColumn

PRODUCTION = "Production"

# The service's schema stores convolutional network weights; contrast models use the last two columns instead.
SCHEMA = f"{SCHEMAS['model_versions']}, image_size int, contrast_weight array<float>, contrast_bias array<float>"
_WEIGHT_COLUMNS = (*WEIGHT_NAMES, "contrast_weight", "contrast_bias")
_DENSE_LAYER_SIZE_HINT = LargeColumn("fc1_weight.list.element", 30 << 20)


def _entry_to_model(entry: pa.StructScalar) -> Model:
    fields = {name: value for name, value in entry.items() if value.is_valid}
    weights = {
        name: np.array(fields.pop(name).values, np.float32)
        for name in _WEIGHT_COLUMNS
        if name in fields
    }
    metadata = {name: value.as_py() for name, value in fields.items()}
    return Model(
        metadata["run_id"],
        weights,
        metadata.get("image_size", IMAGE_SIZE),
        metadata["model_version"],
    )


def model_versions(versions_df: DataFrame, version_numbers: list[int]) -> list[Model]:
    """Load the given model versions. Weights are collected via Arrow, at four bytes per value."""
    return list(
        map(
            _entry_to_model,
            versions_df.filter(col("model_version").isin(version_numbers))
            .toArrow()
            .to_struct_array(),
        )
    )


def _find_latest_version(versions_df: DataFrame) -> Row | None:
    """Return the latest version's metadata. Weights are not read because the registry grows with every rebuild."""
    return (
        versions_df.select("model_version", "run_id", "stage")
        .orderBy(desc("model_version"))
        .first()
    )


def _load_latest_version(versions_df: DataFrame, description: str) -> Model:
    if (entry := _find_latest_version(versions_df)) is None:
        raise LookupError(f"The registry has no model {description}.")
    return model_versions(versions_df, [entry.model_version])[0]


def load_production_model(versions_df: DataFrame) -> Model:
    """Load the latest model version in the Production stage."""
    return _load_latest_version(
        versions_df.filter(col("stage") == PRODUCTION), f"in stage {PRODUCTION}"
    )


def served_version(versions_df: DataFrame) -> int | None:
    entry = _find_latest_version(versions_df.filter(col("stage") == PRODUCTION))
    return entry and entry.model_version


def load_model_for_run(versions_df: DataFrame, run_id: str) -> Model:
    return _load_latest_version(
        versions_df.filter(col("run_id") == run_id), f"from run {run_id}"
    )


def get_weight_sizes(versions_df: DataFrame) -> dict[int, int]:
    """Return the size in bytes of each version's weights, without collecting them to the driver."""
    length_exprs = (
        f"coalesce(array_size({name}), 0L)"
        for name in _WEIGHT_COLUMNS
        if name in versions_df.columns
    )
    return dict(
        sorted(
            versions_df.selectExpr(
                "model_version", f"4 * ({' + '.join(length_exprs)})"
            ).collect()
        )
    )


class Registry(Table):
    def __init__(self, location: Location, base: DataFrame | None = None):
        if base is not None:
            base = base.unionByName(
                create_local_df(location.spark, [], SCHEMA), allowMissingColumns=True
            )
        super().__init__(
            location, SCHEMA, ["model_version"], base=base, bulky=_DENSE_LAYER_SIZE_HINT
        )

    def register(self, model: Model, stage: str = PRODUCTION) -> Model:
        """Register the model as the next version, unless the latest version has the same run ID and stage."""
        latest = _find_latest_version(self.read())
        if latest and (latest.run_id, latest.stage) == (model.run_id, stage):
            return replace(model, version=latest.model_version)
        version = latest.model_version + 1 if latest else 1
        entry = {
            "model_version": version,
            "run_id": model.run_id,
            "stage": stage,
            "image_size": model.image_size,
        }
        self.append(create_local_df(self.spark, [entry | model.weights], SCHEMA))
        return replace(model, version=version)
