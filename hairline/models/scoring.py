"""Score images with models that are broadcast to the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from hairline.functions.arrow import apply_batched_udf
from hairline.functions.decoding import decode_picture
from hairline.functions.pixels import (
    IMAGE_SIZE,
    SERVING_FILTER,
    Resizer,
    iter_planes,
    normalise,
    to_gray,
)
from hairline.models.contrast import contrast_profile
from hairline.models.convnet import Network, Weights, sigmoid
from hairline.runtime import repartition_small_input, with_expensive_column

# Weight size depends on the architecture, not the data: the full-width network is about 30 MB.
MAX_WEIGHT_BYTES = 512 << 20


class Scorer(Protocol):
    """The interface that scoring jobs require of a model."""

    run_id: str
    version: int | None

    def scored(self, files_df: DataFrame, image: Column, resample: str) -> DataFrame:
        """Add `score`, the probability of a crack in the decoded image. It is null where the image is null."""


@dataclass(frozen=True, eq=False)
class Model:
    """The weights of a convolutional network or a contrast model. `version` is set on registration."""

    run_id: str
    weights: Weights
    image_size: int = IMAGE_SIZE
    version: int | None = None

    @property
    def weight_bytes(self) -> int:
        return sum(values.nbytes for values in self.weights.values())

    def scored(self, files_df: DataFrame, image: Column, resample: str) -> DataFrame:
        return with_expensive_column(files_df, "score", score(image, self, resample))


def _make_predict_fn(weights: Weights) -> Callable[[Sequence[np.ndarray]], np.ndarray]:
    """Build a function that maps a batch of resized images to crack probabilities."""
    if "contrast_weight" in weights:
        coefficients, (bias,) = weights["contrast_weight"], weights["contrast_bias"]
        return lambda batch: sigmoid(
            np.stack([contrast_profile(to_gray(planes)) for planes in batch])
            @ coefficients
            + bias
        )
    network = Network(weights)
    return lambda batch: network.scores(map(normalise, batch))


def scores(
    image: Column, models: Sequence[Model], filters: Sequence[str] = (SERVING_FILTER,)
) -> Column:
    """Return an array column of scores, ordered by resize filter and then by model. Models share resized images."""
    if sum(model.weight_bytes for model in models) > MAX_WEIGHT_BYTES:
        raise ValueError(
            "These models are too large to be broadcast together; score with fewer at a time."
        )
    broadcast_weights = SparkSession.active().sparkContext.broadcast(
        [model.weights for model in models]
    )
    sizes = [model.image_size for model in models]
    resizers = {
        (resample, size): Resizer(size, resample)
        for resample in filters
        for size in sizes
    }

    def make_batch_scorer() -> Callable[[Iterable[np.ndarray]], list[list[float]]]:
        predict_fns = [_make_predict_fn(weights) for weights in broadcast_weights.value]

        def score_batch(images: Iterable[np.ndarray]) -> list[list[float]]:
            resized = (
                [resize(planes) for resize in resizers.values()] for planes in images
            )
            inputs = dict(zip(resizers, zip(*resized)))
            results = [
                predict(inputs[resample, size])
                for resample in filters
                for predict, size in zip(predict_fns, sizes)
            ]
            return np.stack(results, axis=1).tolist()

        return score_batch

    return apply_batched_udf(
        "scores", image, "array<double>", make_batch_scorer, iter_planes
    )


def score(image: Column, model: Model, resample: str = SERVING_FILTER) -> Column:
    return scores(image, [model], [resample])[0]


def with_score(
    files_df: DataFrame,
    model: Scorer,
    content_column: str = "content",
    resample: str = SERVING_FILTER,
) -> DataFrame:
    """Adds `score`, which is null where the content is no valid picture."""
    return model.scored(
        repartition_small_input(files_df), decode_picture(content_column), resample
    )
