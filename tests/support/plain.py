"""Reference implementations of resizing, model inference and labelling, written for clarity rather than speed."""

import base64
import json
import re
from functools import cache

import numpy as np
import pytest

from tests.support.codecs import decode
from tests.support.tables import read_parquet_rows


def _kernel(resample, x):
    x, a = abs(x), -0.5
    if resample == "bilinear":
        return max(0.0, 1 - x)
    if x < 1:
        return (a + 2) * x**3 - (a + 3) * x**2 + 1
    return a * x**3 - 5 * a * x**2 + 8 * a * x - 4 * a if x < 2 else 0.0


@cache
def _weights(in_size, out_size, resample):
    scale = in_size / out_size
    rows = [
        [
            _kernel(resample, (k + 0.5 - (i + 0.5) * scale) / max(scale, 1))
            for k in range(in_size)
        ]
        for i in range(out_size)
    ]
    return np.array([np.array(row) / sum(row) for row in rows])


def resize(pixels, resample, size=120):
    for axis in (1, 0):
        resampled = np.tensordot(
            _weights(pixels.shape[axis], size, resample), pixels, (1, axis)
        )
        pixels = np.clip(np.floor(np.moveaxis(resampled, 0, axis) + 0.5 + 1e-9), 0, 255)
    return pixels


def to_grayscale(pixels):
    return (pixels @ [299, 587, 114] + 500) // 1000


def to_tensor(pixels, resample, size=120):
    return (
        (resize(pixels, resample, size) / 255 - [0.485, 0.456, 0.406])
        / [0.229, 0.224, 0.225]
    ).transpose(2, 0, 1)


def hidden_layer(weights, x):
    """Run the forward pass up to and including the ReLU after the first dense layer."""
    for layer in ("conv1", "conv2", "conv3"):
        bias = np.array(weights[f"{layer}_bias"])
        filters = np.reshape(weights[f"{layer}_weight"], (len(bias), len(x), 3, 3))
        size, padded = x.shape[1], np.pad(x, ((0, 0), (1, 1), (1, 1)))
        taps = (
            (filters[:, :, r, c], padded[:, r : r + size, c : c + size])
            for r, c in np.ndindex(3, 3)
        )
        x = sum(np.tensordot(weight, shifted, 1) for weight, shifted in taps)
        x = np.maximum(x + bias[:, None, None], 0)[:, : size // 2 * 2, : size // 2 * 2]
        x = x.reshape(len(bias), size // 2, 2, size // 2, 2).max(axis=(2, 4))
    return np.maximum(
        np.reshape(weights["fc1_weight"], (-1, x.size)) @ x.ravel()
        + weights["fc1_bias"],
        0,
    )


def output_layer(weights, hidden, mean, variance):
    normalized = (hidden - mean) / np.sqrt(np.array(variance) + 1e-5) * weights[
        "bn_weight"
    ] + weights["bn_bias"]
    return 1 / (
        1 + np.exp(-(normalized @ weights["fc2_weight"] + weights["fc2_bias"][0]))
    )


def score(weights, content, resample="bilinear"):
    """None for content that is no valid picture."""
    if (pixels := decode(content)) is None:
        return None
    hidden = hidden_layer(weights, to_tensor(pixels, resample))
    return float(output_layer(weights, hidden, weights["bn_mean"], weights["bn_var"]))


@cache
def versions(folder):
    rows = read_parquet_rows(folder, "model_versions")
    for row in rows:
        row.update(
            {
                name: np.array(values)
                for name, values in row.items()
                if isinstance(values, list)
            }
        )
    return {row["model_version"]: row for row in rows}


def get_production_model(folder):
    return versions(folder)[
        max(
            version
            for version, row in versions(folder).items()
            if row["stage"] == "Production"
        )
    ]


def parse_upload(body):
    """Parse a prediction request into (None, image bytes), or (rejection reason, None) if it is invalid."""
    try:
        payload = json.loads(body or "")
    except ValueError:
        return "bad_body", None
    if not isinstance(payload, dict) or not isinstance(payload.get("image"), str):
        return "bad_body", None
    try:
        return None, base64.b64decode(
            re.sub(r"\s", "", payload["image"], flags=re.ASCII), validate=True
        )
    except ValueError:
        return "bad_base64", None


def assert_metrics_match_counts(row):
    """Assert that accuracy, precision, recall and F1, where present, match the row's confusion matrix counts."""
    tp, fp, fn, tn = (row[column] for column in ("tp", "fp", "fn", "tn"))
    ratios = {
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1_score": (2 * tp, 2 * tp + fp + fn),
    }
    for name in ratios.keys() & row.keys():
        numerator, denominator = ratios[name]
        assert row[name] == pytest.approx(
            numerator / denominator if denominator else 0
        ), name


def contents(folder, table="raw_images", pattern=".*"):
    rows = read_parquet_rows(folder, table)
    return {
        row["path"]: row["content"]
        for row in rows
        if re.fullmatch(pattern, row["path"], re.DOTALL)
    }


def read_class_files(folder):
    return contents(folder, "raw_images", "(positive|negative)/[^/]+")


def filter_decodable(files):
    return {
        path: content for path, content in files.items() if decode(content) is not None
    }


def filter_usable_images(files):
    return {
        path: data
        for path, data in filter_decodable(files).items()
        if path.lower().endswith((".jpg", ".jpeg", ".png"))
    }


def label(path):
    return int(path.split("/")[-2] == "positive")


def listed(folder, *splits):
    """Return manifest rows for decodable images in the given splits, joined with their content and keyed by path."""
    files = filter_decodable(contents(folder))
    rows = (
        row
        for row in read_parquet_rows(folder, "split_manifest")
        if row["split_name"] in splits
    )
    return {
        row["path"]: row | {"content": files[row["path"]]}
        for row in rows
        if row["path"] in files
    }
