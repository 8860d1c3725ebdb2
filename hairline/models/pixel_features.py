"""A classifier on PCA features of image pixels, implemented as a single MLlib pipeline.

Each image tensor is average-pooled into block means. MLlib runs PCA on these and fits a random forest to the
projections. Every step aggregates across the cluster; the driver only sees the covariance of the block means.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import PCA, StandardScaler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, isnotnull, lit, when

from hairline.functions.pictures import apply_image_udf
from hairline.functions.pixels import IMAGE_SIZE, TRAINING_FILTER, Resizer, normalise
from hairline.operators.sampling import SEED
from hairline.runtime import get_jvm_class, with_expensive_column

N_FEATURES = 32
BLOCK_SIZE = 8
BLOCKS_PER_SIDE = IMAGE_SIZE // BLOCK_SIZE
INPUT_LENGTH = 3 * BLOCKS_PER_SIDE**2

# Intermediate columns used by the pipeline.
_INPUT = "pixel_input"
_CENTRED = "pixel_centred"
_COORDINATES = "pixel_coordinates"
_FEATURES = "pixel_features"
_VOTES = "pixel_votes"
_PROBABILITY = "pixel_probability"
_PREDICTION = "pixel_prediction"
# Components with a lower explained variance ratio are just rounding error.
_VARIANCE_EPSILON = 1e-12
_EXAMPLES_PER_TASK = 1000
_NUM_TREES = 40
_TREE_DEPTH = 8


def block_means(image: Column, resample: str = TRAINING_FILTER) -> Column:
    """Average-pool the image tensor over non-overlapping BLOCK_SIZE squares, flattened by channel, row and column."""
    resize = Resizer(IMAGE_SIZE, resample)

    def average_pool(planes: np.ndarray) -> np.ndarray:
        blocks = normalise(resize(planes)).reshape(
            3, BLOCKS_PER_SIDE, BLOCK_SIZE, BLOCKS_PER_SIDE, BLOCK_SIZE
        )
        return blocks.mean(axis=(2, 4), dtype=np.float64).ravel()

    return apply_image_udf("block_means", image, "array<double>", lambda: average_pool)


@dataclass(frozen=True, eq=False)
class PixelModel:
    """A fitted pipeline mapping block_means to a probability. It is not stored in the registry, so has no version."""

    run_id: str
    pipeline: PipelineModel
    n_features: int
    version: None = None

    def describe(self, df: DataFrame, means_column: str) -> DataFrame:
        """Replace a block_means column with `features` and `score`. Both are null where the input is null."""
        has_input = isnotnull(means_column)
        vector = array_to_vector(
            coalesce(means_column, array_repeat(lit(0.0), INPUT_LENGTH))
        )
        output_columns = {
            "features": when(
                has_input, F.slice(vector_to_array(col(_FEATURES)), 1, self.n_features)
            ),
            "score": when(has_input, 1 - vector_to_array(col(_PROBABILITY))[0]),
        }
        scored_df = self.pipeline.transform(df.withColumn(_INPUT, vector)).withColumns(
            output_columns
        )
        return scored_df.drop(
            means_column,
            _INPUT,
            _CENTRED,
            _COORDINATES,
            _FEATURES,
            _VOTES,
            _PROBABILITY,
            _PREDICTION,
        )

    def scored(self, files_df: DataFrame, image: Column, resample: str) -> DataFrame:
        means_df = with_expensive_column(
            files_df, "block_means", block_means(image, resample)
        )
        return self.describe(means_df, "block_means").drop("features")


def fit_pixel_model(
    train_df: DataFrame, n_features: int = N_FEATURES, seed: int = SEED
) -> PixelModel:
    """Fit the pipeline on `input` (block_means) and `label`. Materialize train_df first, as it is scanned repeatedly.

    Features are the centred, unscaled projections onto the top n_features principal components.
    Fewer components are used if the data has lower rank.
    """
    if not 1 <= n_features <= INPUT_LENGTH:
        raise ValueError(f"There can be from 1 to {INPUT_LENGTH} features.")
    if not (row_count := train_df.count()):
        raise ValueError("There is no valid picture to train on.")
    examples_df = train_df.select("label", array_to_vector(col("input")).alias(_INPUT))
    examples_df = examples_df.coalesce(math.ceil(row_count / _EXAMPLES_PER_TASK))
    scaler = StandardScaler(
        withMean=True, withStd=False, inputCol=_INPUT, outputCol=_CENTRED
    )
    pca = PCA(k=n_features, inputCol=_CENTRED, outputCol=_COORDINATES)
    # Computing the covariance requires at least two rows.
    pca_pipeline = Pipeline(stages=[scaler, pca]).fit(
        examples_df if row_count > 1 else examples_df.union(examples_df)
    )
    n_components = int(
        (pca_pipeline.stages[-1].explainedVariance.toArray() > _VARIANCE_EPSILON).sum()
    )
    slicer = VectorSlicer(
        inputCol=_COORDINATES,
        outputCol=_FEATURES,
        indices=list(range(max(n_components, 1))),
    )
    # A crack shifts the projections in either direction depending on its position. Trees can model this; a linear model can't.
    forest = RandomForestClassifier(
        featuresCol=_FEATURES, numTrees=_NUM_TREES, maxDepth=_TREE_DEPTH, seed=seed
    )
    forest.setParams(
        rawPredictionCol=_VOTES, probabilityCol=_PROBABILITY, predictionCol=_PREDICTION
    )
    pipeline = Pipeline(stages=[*pca_pipeline.stages, slicer, forest]).fit(examples_df)
    # Clear the training summary: it references the SparkSession, which prevents serializing the model for tasks.
    pipeline.stages[-1]._java_obj.setSummary(get_jvm_class("scala.Option").empty())
    return PixelModel(uuid.uuid4().hex, pipeline, n_components)
