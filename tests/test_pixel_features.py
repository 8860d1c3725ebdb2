"""Tests for learning features from pixels, and for saving, loading and scoring each model type by location."""

import numpy as np
import pytest

from hairline.functions.pixels import TRAINING_FILTER
from hairline.models.pixel_features import INPUT_LENGTH, fit_pixel_model
from hairline.models.registry import load_production_model
from hairline.models.saved import load_model, save_model
from hairline.models.scoring import with_score
from hairline.runtime import create_local_df
from hairline.sources.inputs import read_table
from tests.support.odd_rows import make_surface_files
from tests.support.tables import assert_same_rows, create_files_df, collect_dicts


def create_examples_df(spark, inputs, labels):
    rows = (
        {"input": values.tolist(), "label": int(label)}
        for values, label in zip(inputs, labels)
    )
    return create_local_df(spark, rows, "input array<double>, label int")


def get_accuracy_by_split(scored_df):
    correctness_df = scored_df.filter("score IS NOT NULL").selectExpr(
        "split_name", "int(int(score > 0.5) = label) AS correct"
    )
    return dict(correctness_df.groupBy("split_name").avg().collect())


@pytest.mark.parametrize(("count", "directions"), [(1, 0), (40, 2)])
def test_feature_count_is_limited_by_rank_of_centered_inputs(spark, count, directions):
    rng = np.random.default_rng(0)
    inputs = (
        rng.normal(size=(count, directions))
        @ rng.normal(size=(directions, INPUT_LENGTH))
        + 0.3
    )
    examples_df = create_examples_df(spark, inputs, inputs[:, 0] > 0.3)
    scored_rows = collect_dicts(
        fit_pixel_model(examples_df).describe(examples_df, "input")
    )
    assert all(
        len(row["features"]) == directions and (row["score"] > 0.5) == row["label"]
        for row in scored_rows
    )


def test_training_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="no valid picture"):
        fit_pixel_model(create_examples_df(spark, [], []))


def test_save_and_load_preserves_scores_for_both_model_types(
    spark, location, tiny_tables
):
    inputs = np.random.default_rng(1).normal(size=(60, INPUT_LENGTH))
    files_df = create_files_df(spark, make_surface_files(9) | {"positive/empty": b""})
    network = load_production_model(read_table(spark, tiny_tables, "model_versions"))
    with pytest.raises(LookupError):
        load_model(location)
    for model in (
        fit_pixel_model(create_examples_df(spark, inputs, np.arange(60) % 2), 5),
        network,
    ):
        expected_df = with_score(files_df, model, resample=TRAINING_FILTER)
        save_model(model, location)
        loaded_model = load_model(location)
        assert (loaded_model.run_id, loaded_model.version) == (
            model.run_id,
            model.version,
        )
        assert (
            expected_df.columns == [*files_df.columns, "score"]
            and expected_df.select("score").distinct().count() > 2
        )
        assert_same_rows(
            with_score(files_df, loaded_model, resample=TRAINING_FILTER), expected_df
        )
