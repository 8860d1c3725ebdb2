"""Save and load models of any kind as directories, which scoring jobs reference by path.

model.json records the model kind and is written last. The directory also holds an MLlib pipeline or a weights file.
"""

from __future__ import annotations

import io
import json

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from hairline.models.pixel_features import PixelModel
from hairline.models.scoring import Model, Scorer
from hairline.sources.files import Location
from hairline.sources.writers import get_current_snapshot, new_edition

_METADATA_FILE = "model.json"
_PIPELINE_DIR = "pipeline"
_WEIGHTS_FILE = "weights.npz"


def save_model(model: Model | PixelModel, location: Location) -> None:
    """Save the model as a new snapshot at the location. Jobs loading the previous snapshot are unaffected."""
    with new_edition(location) as snapshot_dir:
        if isinstance(model, PixelModel):
            model.pipeline.save((snapshot_dir / _PIPELINE_DIR).path)
            metadata = {"kind": "pixel_features", "n_features": model.n_features}
        else:
            np.savez(buffer := io.BytesIO(), **model.weights)
            (snapshot_dir / _WEIGHTS_FILE).write(buffer.getvalue())
            metadata = {
                "kind": "weights",
                "image_size": model.image_size,
                "version": model.version,
            }
        (snapshot_dir / _METADATA_FILE).write(
            json.dumps({"run_id": model.run_id, **metadata})
        )


def load_model(location: Location) -> Model | PixelModel:
    snapshot_dir = get_current_snapshot(location)
    metadata = json.loads((snapshot_dir / _METADATA_FILE).read_text() or "{}")
    match metadata.pop("kind", None):
        case "pixel_features":
            return PixelModel(
                pipeline=PipelineModel.load((snapshot_dir / _PIPELINE_DIR).path),
                **metadata,
            )
        case "weights":
            return Model(
                weights=dict(
                    np.load(io.BytesIO((snapshot_dir / _WEIGHTS_FILE).read_bytes()))
                ),
                **metadata,
            )
    raise LookupError(f"{location} holds no saved model.")


def resolve_model(spark: SparkSession, model: Scorer | str) -> Scorer:
    """Load the saved model if given a path; otherwise return the model unchanged."""
    return load_model(Location(spark, model)) if isinstance(model, str) else model
