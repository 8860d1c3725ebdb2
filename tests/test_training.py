"""Training tests: model quality is checked by held-out accuracy, and run tracking by interrupting and rerunning."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from hairline.models import registry
from hairline.params import Params, load_params
from hairline.sources.inputs import read_table
from tests.support import plain
from tests.support.tables import timestamp_at, create_df

SMALL_PARAMS = Params(image_size=32, passes_per_epoch=4)


def create_manifest(spark, files):
    rows = [
        (path, plain.label(path), "val" if i % 5 == 4 else "train", i)
        for i, path in enumerate(files)
    ]
    return create_df(spark, "split_manifest", rows)


def assert_evaluation_result(
    row, examples, count_col="n_rows", positives_col="positives"
):
    assert (row[count_col], row[positives_col]) == (
        len(examples),
        sum(example["label"] for example in examples.values()),
    )
    assert (row["tp"] + row["fn"], row["fp"] + row["tn"]) == (
        row[positives_col],
        row[count_col] - row[positives_col],
    )
    plain.assert_metrics_match_counts(row)


def test_loads_and_validates_params(tmp_path, caplog):
    assert load_params() == Params() and Params(train=0.7, val=0.2).train == 0.7
    with pytest.raises(ValueError, match="add up to 1"):
        Params(train=0.7)
    (tmp_path / "some.json").write_text(
        '{"train": {"epochs": 3, "widths": [1, 2, 3, 4]}, "loader": {"workers": 4}}'
    )
    assert (
        load_params(tmp_path / "some.json") == Params(epochs=3, widths=(1, 2, 3, 4))
        and "workers" in caplog.text
    )
    (tmp_path / "torn.toml").write_text(
        "[preprocess]\nimage_size = 64\n[loader]\nimage_size = 32\n"
    )
    with pytest.raises(ValueError, match="two different values"):
        load_params(tmp_path / "torn.toml")
