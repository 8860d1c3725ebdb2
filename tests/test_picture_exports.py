"""Compare exported pixels, tensors and payloads with plain Python reference implementations."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from hairline.plans import exports
from hairline.queries import pictures
from hairline.sources.writers import LargeColumn, get_current_snapshot, write_parquet
from tests.support import plain
from tests.support.codecs import decode, encode_png
from tests.support.tables import (
    get_file_mtimes,
    create_files_df,
    create_df,
    collect_by_key,
    read_parquet_rows,
)

NOISE_PIXELS = np.random.default_rng(0).integers(0, 256, (16, 16, 3))


@pytest.fixture(params=["tables", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_channel_values(row, prefix):
    return [row[f"{prefix}_{channel}"] for channel in ("red", "green", "blue")]


def load_unlabelled_images(folder):
    files = plain.filter_decodable(
        plain.contents(folder, "staged_images", "test_samples/[^/]+")
    )
    return {path.split("/")[1]: decode(content) for path, content in files.items()}


def test_preprocess_images(spark, folder):
    files = plain.filter_decodable(plain.read_class_files(folder))
    rows = collect_by_key(pictures.preprocess_images(spark, folder), "path")
    assert rows.keys() == files.keys()
    for path, row in rows.items():
        expected = plain.resize(decode(files[path]), "bicubic")
        assert (row["label"], row["width"], row["height"]) == (
            plain.label(path),
            120,
            120,
        )
        assert get_channel_values(row, "mean") == pytest.approx(
            expected.mean(axis=(0, 1)), rel=0.005
        )
        assert row["middle_row"] == pytest.approx(
            expected[60].ravel(), abs=0 if "exact" in path else 5
        )


def test_decode_rgb(spark, folder):
    uploads = {
        row["id"]: decode(row["image_data"])
        for row in read_parquet_rows(folder, "feedback_images")
    }
    rows = collect_by_key(pictures.decode_rgb(spark, folder), "id")
    assert rows.keys() == uploads.keys()
    for feedback_id, row in rows.items():
        if (expected := uploads[feedback_id]) is None:
            assert {name for name, value in row.items() if value is not None} == {
                "id",
                "valid",
            } and not row["valid"]
        else:
            assert row["valid"] and (row["height"], row["width"], 3) == expected.shape
            assert get_channel_values(row, "mean") == pytest.approx(
                expected.mean(axis=(0, 1)), rel=0.005
            )
            assert row["middle_row"] == pytest.approx(
                expected[len(expected) // 2].ravel(), abs=2
            )


def test_training_tensors(spark, folder):
    manifest_entries = plain.listed(folder, "train", "val", "test")
    rows = collect_by_key(pictures.training_tensors(spark, folder), "path")
    assert rows.keys() == manifest_entries.keys()
    for path, row in rows.items():
        expected = plain.to_tensor(decode(manifest_entries[path]["content"]), "bicubic")
        assert (row["split_name"], row["label"]) == (
            manifest_entries[path]["split_name"],
            manifest_entries[path]["label"],
        )
        assert row["n_values"] == 43200
        assert get_channel_values(row, "rms") == pytest.approx(
            np.sqrt((expected**2).mean(axis=(1, 2))), rel=0.01
        )
        assert row["middle_row"] == pytest.approx(expected[:, 60].ravel(), abs=0.09)


def test_gray_tensors(spark, folder):
    images = load_unlabelled_images(folder)
    rows = collect_by_key(pictures.gray_tensors(spark, folder), "file_name")
    assert rows.keys() == images.keys()
    for name, row in rows.items():
        expected = plain.resize(plain.to_grayscale(images[name]), "bicubic") / 255
        assert row["n_values"] == 14400 and row["mean_gray"] == pytest.approx(
            expected.mean(), rel=0.005
        )
        assert row["middle_row"] == pytest.approx(expected[60], abs=0.02)


def test_scoring_payloads(spark, folder):
    images = load_unlabelled_images(folder)
    rows = collect_by_key(pictures.scoring_payloads(spark, folder), "file_name")
    assert rows.keys() == images.keys()
    for name, row in rows.items():
        expected = plain.to_tensor(images[name], "bilinear")
        assert row["shape"] == [1, 3, 120, 120]
        assert get_channel_values(row, "rms") == pytest.approx(
            np.sqrt((expected**2).mean(axis=(1, 2))), rel=0.01
        )
        assert row["middle_row"] == pytest.approx(expected[0, 60], abs=0.09)


def test_tensors_are_stored_as_raw_floats_and_compress_better_than_fastest_codec(
    spark, location
):
    def get_parquet_size(directory):
        return sum(
            path.stat().st_size
            for path in get_file_mtimes(directory)
            if path.suffix == ".parquet"
        )

    images = np.random.default_rng(0).integers(110, 150, (12, 24, 24, 3))
    contents = {f"{i}.png": encode_png(pixels) for i, pixels in enumerate(images)}
    manifest_df = create_df(
        spark, "split_manifest", [(path, 1, "train", 1) for path in contents]
    )
    tensors_df = exports.export_training_tensors(
        manifest_df, create_files_df(spark, contents), location
    )
    write_parquet(
        tensors_df,
        location / "fastest",
        ["split_name"],
        LargeColumn("tensor", 4 * 43200),
    )

    assert get_parquet_size(location / "tensors") < 0.9 * get_parquet_size(
        location / "fastest"
    )
    rows = collect_by_key(
        pq.read_table(get_current_snapshot(location / "tensors").path).to_pylist(),
        "path",
    )
    for path, pixels in zip(contents, images):
        assert np.allclose(
            np.frombuffer(rows[path]["tensor"], "<f4"),
            plain.to_tensor(pixels, "bicubic").ravel(),
            0,
            0.02,
        )


def test_payload_key_is_configurable(spark, location):
    files_df = create_files_df(spark, {"a.png": encode_png(NOISE_PIXELS)})
    payload = json.loads(
        exports.export_payloads(files_df, location, "instances", size=8).first().payload
    )
    assert list(payload) == ["instances"]
    assert np.allclose(
        payload["instances"], [plain.to_tensor(NOISE_PIXELS, "bilinear", 8)], atol=0.02
    )
    with pytest.raises(ValueError, match="inputs or instances"):
        exports.export_payloads(files_df, location, "tensor")
