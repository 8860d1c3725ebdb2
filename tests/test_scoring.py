"""Tests that compare image scoring with registered models against the reference network implementation."""

import json
import math
from functools import cache

import pytest

from hairline.models.registry import load_production_model
from hairline.plans import experiments
from hairline.queries import scoring
from hairline.sources.inputs import read_table
from hairline.sources.table import Table
from tests.support import plain
from tests.support.odd_rows import (
    make_model_version,
    make_surface_png,
    make_surface_files,
)
from tests.support.tables import (
    create_files_df,
    create_df,
    collect_by_key,
    stopped_at,
    read_parquet_rows,
)

NEGATIVE_OUTCOME_BY_CLASS = {None: "error", "Positive": "wrong", "Negative": "correct"}


@pytest.fixture(params=["tables", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@cache
def served_score(folder, content, resample="bilinear"):
    return plain.score(plain.get_production_model(folder), content, resample)


def assert_score(score, expected):
    assert score == (None if expected is None else pytest.approx(expected, rel=0.05))


def score_to_class(score):
    return None if score is None else ("Negative", "Positive")[score > 0.5]


def test_score_sample_folder(spark, folder):
    files = plain.contents(folder, "staged_images", "test_samples/[^/]+")
    rows = collect_by_key(scoring.score_sample_folder(spark, folder), "file_name")
    assert {f"test_samples/{name}" for name in rows} == files.keys()
    for name, row in rows.items():
        assert_score(row["score"], served_score(folder, files[f"test_samples/{name}"]))
        assert row["prediction"] == score_to_class(row["score"])
        if row["score"] is None:
            assert row["line"] is None
        else:
            prefix = f"Image: {name}, Prediction: {row['prediction']}, Raw Prediction Value: "
            assert float(row["line"].removeprefix(prefix)) == row["score"]


def test_flag_corrections(spark, folder):
    expected_scores = {
        row["id"]: served_score(folder, row["image_data"])
        for row in read_parquet_rows(folder, "feedback_images")
    }
    rows = collect_by_key(scoring.flag_corrections(spark, folder), "id")
    assert rows.keys() == {
        feedback_id
        for feedback_id, score in expected_scores.items()
        if score is not None
    }
    for feedback_id, row in rows.items():
        assert_score(row["score"], expected_scores[feedback_id])
        assert (row["prediction"], row["corrected_label"]) == (
            row["score"] > 0.5,
            row["score"] <= 0.5,
        )
        assert row["still_wrong"] == (
            row["label"] == row["corrected_label"] if row["label"] in (0, 1) else None
        )


def test_mine_hard_negatives(spark, folder):
    files = plain.contents(folder, "staged_images", "temp/negative/[^/]+")
    rows = collect_by_key(scoring.mine_hard_negatives(spark, folder), "path")
    assert rows.keys() == files.keys()
    for path, row in rows.items():
        assert_score(row["score"], served_score(folder, files[path]))
        assert row["outcome"] == NEGATIVE_OUTCOME_BY_CLASS[score_to_class(row["score"])]
        assert (
            row["new_path"]
            == {"error": path, "wrong": f"incorrect_pred{path[4:]}", "correct": None}[
                row["outcome"]
            ]
        )


def test_cap_and_mine(spark, folder):
    files = plain.contents(folder, "raw_images", "negative/[^/]+")
    rows = collect_by_key(scoring.cap_and_mine(spark, folder), "keep_count", "path")
    assert rows.keys() == {
        (keep_count, path) for keep_count in (5000, 200) for path in files
    }
    for keep_count in (5000, 200):
        assert sum(
            rows[keep_count, path]["outcome"] == "kept" for path in files
        ) == min(keep_count, len(files))
    for (keep_count, path), row in rows.items():
        assert row["surplus"] == max(0, len(files) - keep_count)
        assert_score(
            row["score"],
            None if row["outcome"] == "kept" else served_score(folder, files[path]),
        )
        assert row["outcome"] in (
            "kept",
            NEGATIVE_OUTCOME_BY_CLASS[score_to_class(row["score"])],
        )


def test_evaluate_model(spark, folder):
    examples = sorted(
        plain.listed(folder, "test").values(),
        key=lambda row: (row["line_no"], row["path"].encode()),
    )
    label_score_pairs = [
        (row["label"], served_score(folder, row["content"], "bicubic"))
        for row in examples
    ]
    rows = collect_by_key(scoring.evaluate_model(spark, folder), "drop_last")
    for drop_last, evaluated_pairs in (
        (False, label_score_pairs),
        (True, label_score_pairs[: len(label_score_pairs) // 32 * 32]),
    ):
        row = rows[drop_last]
        assert (row["run_id"], row["n_rows"], row["n_used"]) == (
            plain.get_production_model(folder)["run_id"],
            len(label_score_pairs),
            len(evaluated_pairs),
        )
        expected_loss = sum(
            -math.log(score if label else 1 - score) for label, score in evaluated_pairs
        ) / max(len(label_score_pairs), 1)
        assert row["loss"] == pytest.approx(expected_loss, rel=0.05)
        for pred_positive_col, pred_negative_col, true_label in (
            ("tp", "fn", 1),
            ("fp", "tn", 0),
        ):
            scores = [score for label, score in evaluated_pairs if label == true_label]
            assert (
                sum(score > 0.52 for score in scores)
                <= row[pred_positive_col]
                <= sum(score >= 0.48 for score in scores)
            )
            assert row[pred_positive_col] + row[pred_negative_col] == len(scores)
        plain.assert_metrics_match_counts(row)


def test_resize_filter_skew(spark, folder):
    examples = plain.listed(folder, "val", "test")
    rows = collect_by_key(scoring.resize_filter_skew(spark, folder), "path")
    assert rows.keys() == examples.keys()
    for path, row in rows.items():
        for resample in ("bicubic", "bilinear"):
            assert_score(
                row[f"{resample}_score"],
                served_score(folder, examples[path]["content"], resample),
            )
        assert row["label"] == examples[path]["label"]
        assert row["score_shift"] == row["bilinear_score"] - row["bicubic_score"]
        assert row["flipped"] == (
            score_to_class(row["bilinear_score"])
            != score_to_class(row["bicubic_score"])
        )


@pytest.mark.parametrize("source", ["tiny_tables", "odd", "empty"])
def test_model_version_comparison(spark, request, source):
    folder = request.getfixturevalue(source)
    files = plain.filter_decodable(plain.read_class_files(folder))
    versions = plain.versions(folder)
    production_version = plain.get_production_model(folder)["model_version"]
    rows = collect_by_key(
        scoring.model_version_comparison(spark, folder), "model_version", "path"
    )
    assert rows.keys() == {(version, path) for version in versions for path in files}
    for (version, path), row in rows.items():
        assert_score(row["score"], plain.score(versions[version], files[path]))
        assert (row["label"], row["served"]) == (
            plain.label(path),
            version == production_version,
        )
        assert row["correct"] == ((row["score"] > 0.5) == row["label"])
        assert row["disagrees"] == (
            score_to_class(row["score"])
            != score_to_class(rows[production_version, path]["score"])
        )


def test_sampled_accuracy_is_exact_when_all_files_are_sampled(spark, folder):
    files = plain.read_class_files(folder)
    rows = collect_by_key(scoring.sampled_accuracy(spark, folder), "label")
    assert rows.keys() == set(map(plain.label, files))
    for label, row in rows.items():
        scores = [
            served_score(folder, content)
            for path, content in files.items()
            if plain.label(path) == label
        ]
        true_class_probs = [
            score if label else 1 - score for score in scores if score is not None
        ]
        assert (row["class_files"], row["drawn"], row["scored"]) == (
            len(scores),
            len(scores),
            len(true_class_probs),
        )
        assert (
            sum(prob > 0.52 for prob in true_class_probs)
            <= row["n_correct"]
            <= sum(prob >= 0.48 for prob in true_class_probs)
        )
        assert row["accuracy"] == row["n_correct"] / row["scored"]


def test_sample_has_exact_size_even_without_valid_images(spark, odd):
    files = {f"positive/{i}": b"no picture" for i in range(9)} | {
        "negative/a": make_surface_png(1, False)
    }
    model = load_production_model(read_table(spark, odd, "model_versions"))
    rows = collect_by_key(
        experiments.estimate_accuracy(
            create_files_df(spark, files), model, per_class=4
        ),
        "label",
    )
    assert rows[1] == {
        "label": 1,
        "class_files": 9,
        "drawn": 4,
        "scored": 0,
        "n_correct": 0,
        "accuracy": None,
    }
    assert rows[0]["drawn"] == 1


def test_compare_versions_uses_resumable_passes_when_registry_exceeds_broadcast_limit(
    spark, odd, new_workspace
):
    base_dfs = {
        "raw": create_files_df(spark, make_surface_files(5)),
        "models": read_table(spark, odd, "model_versions"),
    }
    broadcast_limit = 2 * load_production_model(base_dfs["models"]).weight_bytes
    workspace = new_workspace(**base_dfs)
    with stopped_at(Table, "append"):
        experiments.compare_versions(workspace, broadcast_limit)
    multi_pass_rows = collect_by_key(
        experiments.compare_versions(workspace, broadcast_limit),
        "model_version",
        "path",
    )
    single_pass_df = experiments.compare_versions(new_workspace("once", **base_dfs))
    assert multi_pass_rows == collect_by_key(single_pass_df, "model_version", "path")
    assert len(multi_pass_rows) == 20


def test_scoring_fails_without_production_model(spark):
    with pytest.raises(LookupError, match="Production"):
        load_production_model(
            create_df(spark, "model_versions", [make_model_version(1, "Archived")])
        )
