"""Edge-case test tables. All images, requests and metrics, including the corrupt ones, are synthetic."""

import base64
import hashlib
import json
import math
import random
from functools import cache

import numpy as np

from hairline.models.convnet import init_weights
from tests.support.codecs import encode_solid_jpeg, encode_png
from tests.support.tables import timestamp_at, to_file_rows


def make_surface_png(seed, cracked, size=32):
    """Generate a PNG of a noisy surface, with a dark line across it if `cracked` is true."""
    rng = np.random.default_rng(seed)
    pixels = rng.integers(120, 200, 3) + rng.integers(-8, 9, (size, size, 1))
    if cracked:
        crack_columns = np.clip(
            size // 2 + np.cumsum(rng.integers(-1, 2, size)), 0, size - 2
        )
        pixels[np.arange(size), crack_columns] = pixels[
            np.arange(size), crack_columns + 1
        ] = 30
    return encode_png(pixels.transpose(1, 0, 2) if seed % 2 else pixels)


def make_surface_files(count, first_seed=0):
    seeds = range(first_seed, first_seed + count)
    return {
        f"{('negative', 'positive')[seed % 3 == 0]}/{seed}.png": make_surface_png(
            seed, seed % 3 == 0
        )
        for seed in seeds
    }


def make_model_version(version, stage):
    weights = {
        name: (values * 3).tolist()
        for name, values in init_weights((2, 3, 2, 5), 120, version).items()
    }
    return {
        "model_version": version,
        "run_id": f"run-{version}",
        "stage": stage,
        **weights,
    }


def make_request_body(content, **fields):
    return json.dumps({"image": base64.b64encode(content).decode(), **fields})


def _make_edge_case_files():
    valid_png = make_surface_png(1, True)
    bad_checksum_png = valid_png[:-20] + bytes([valid_png[-20] ^ 1]) + valid_png[-19:]
    return {
        'a, "b" ü 壁.PNG': valid_png,
        " padded .jpeg": encode_solid_jpeg(17, 9, [90, 120, 140]),
        "grey.JPG": encode_solid_jpeg(200, 130, [77]),
        "dot.jpg": encode_png([[5]]),
        ".png": encode_png([[0, 1], [1, 0]], palette=[[1, 2, 3], [200, 100, 50]]),
        "exact.png": encode_png(
            np.random.default_rng(0).integers(0, 256, (120, 120, 3))
        ),
        "alpha.png": encode_png(np.random.default_rng(1).integers(0, 256, (7, 300, 4))),
        "no-extension": valid_png,
        "kept.png.bak": valid_png,
        "empty.jpg": b"",
        "page.jpg": b"<html>not a picture</html>",
        "cut.jpg": encode_solid_jpeg(64, 64, [10, 20, 30])[:-9],
        "no-end.jpg": encode_solid_jpeg(8, 8, [10])[:-2],
        "stub.jpg": encode_solid_jpeg(8, 8, [10])[:12],
        "cut.png": valid_png[:-12],
        "stub.png": valid_png[:20],
        "checksum.png": bad_checksum_png,
        "header.png": valid_png[:18] + b"\x01" + valid_png[19:],
    }


def _make_raw_images():
    files = {
        f"{folder}/{name}": data
        for folder in ("positive", "negative")
        for name, data in _make_edge_case_files().items()
    }
    invalid_paths = (
        "Positive/a.png",
        "positive/old/a.png",
        "positive/",
        "negative",
        "x/positive/a.png",
        "positives/a.png",
    )
    return (
        files
        | make_surface_files(12, 10)
        | dict.fromkeys(invalid_paths, make_surface_png(2, False))
    )


def _make_staged_images():
    folders = (
        "landing/Negative",
        "landing/negative",
        "landing/Negative/more",
        "temp/negative",
        "temp/positive",
    )
    return {
        f"{folder}/{name}": data
        for folder in (*folders, "test_samples")
        for name, data in _make_edge_case_files().items()
    }


def _make_feedback_rows(rng):
    """Generate feedback with enough invalid rows to block the queue, many tied timestamps and some null ones."""
    images = [*_make_edge_case_files().values()]
    return [
        (
            i * 3,
            images[i % len(images)],
            rng.choice([0, 0, 0, 1, 1, 1, 1, 2, -1]),
            (
                None
                if rng.random() < 0.05
                else timestamp_at(rng.randrange(200) + 0.000123)
            ),
        )
        for i in range(555)
    ]


def _requests(rng):
    image_b64 = base64.b64encode(make_surface_png(3, True)).decode()
    images = [
        image_b64,
        f"{image_b64[:9]}\r\n {image_b64[9:]}\t",
        "",
        "QQ==",
        "QQ=",
        "QQ",
        "Q===",
        "QQ==QQ==",
        "-_-_",
        "é",
    ]
    images += [
        f"data:image/png;base64,{image_b64}",
        image_b64[:40],
        7,
        None,
        ["QQ=="],
        {"image": "QQ=="},
        True,
    ]
    bodies = [json.dumps({"image": image, "correct_label": 1}) for image in images]
    labels = (
        "0",
        "-2147483648",
        "2147483647",
        "2147483648",
        '"1"',
        "1.0",
        "1e0",
        "0.5",
        "true",
        "null",
        "[1]",
    )
    bodies += [
        f'{{"correct_label": {label}, "image": "QUJD", "more": {{"image": 1}}}}'
        for label in labels
    ]
    valid_body = '{"image": "QUJD", "correct_label": 0}'
    bodies += [
        None,
        "",
        "null",
        "{}",
        valid_body[:-1],
        f" \n{valid_body}\n",
        f"{valid_body} junk",
        f"{valid_body}{valid_body}",
        f"[{valid_body}]",
    ]
    bodies += [
        f"{valid_body},{valid_body}",
        valid_body.replace('"', "'"),
        valid_body.replace("image", "Image"),
        '{"image": "QUJD"}',
    ]
    bodies += [
        '{"image": {"k": 1, "k": 2}, "correct_label": 0}',
        f'{{"image": 1, "x": "\\q", {valid_body[1:]}',
    ]
    routes = ("/predict/", "/feedback/", "/Predict/", "/feedback")
    instances = ("a:1", "b/ü", "", None)
    rows = [
        (
            request_id,
            timestamp_at(900 * request_id),
            rng.choice(instances),
            route,
            body,
            rng.choice([200, 500, None]),
        )
        for request_id, (route, body) in enumerate(
            (route, body) for route in routes for body in bodies
        )
    ]
    return rows + rows[::7] + rows[:1] * 60


def _make_model_replies(rng, paths):
    predictions = [
        "0",
        "1",
        "0.5",
        "0.29",
        "0.07",
        "1e-300",
        "5E-1",
        "1.0000001",
        "-0.1",
    ]
    predictions += ["null", '"0.7"', "true", "[0.7]", ""]
    predictions += [
        "0.5, 0.5",
        "0.00125, 0",
        "0.12345, 0.1",
        "0, 1",
        "0.3, null",
        "0.3, 2",
        "0.1, 0.2, 0.3",
    ]
    responses = [f'{{"predictions": [[{prediction}]]}}' for prediction in predictions]
    responses += [
        None,
        "",
        "{}",
        '{"predictions": [0.7]}',
        '{"predictions": [[0.7',
        '{"predictions": [[0.7]]} x',
    ]
    responses += [
        '{"a": {"predictions": 1}, "predictions": [[0.9], "more"]}',
        '{"predictions": {"0": [0.7]}}',
    ]
    responses += [f'{{"predictions": [[{rng.random()}]]}}' for _ in range(25)]
    run_ids = ["busy"] * 6 + ["007", "1e5", "a/b ü", ""]
    rows = [
        (
            i,
            rng.choice(run_ids),
            rng.choice(
                [*paths, "gone.jpg", "line\nbreak", "x, Prediction: Positive, y"]
            ),
            timestamp_at(-i),
            rng.choice([200] * 8 + [500, None]),
            rng.choice(responses),
        )
        for i in range(1500)
    ]
    return rows + rows[::9]


def _make_runs_and_metrics(rng):
    metrics_files = [
        None,
        "",
        "[1]",
        "{}",
        '{"test_loss": 0.5',
        '{"a": 1} x',
        '{"a": 1, "a": 2, "A": 3, "b": 4, "b": null}',
    ]
    metrics_files += [
        '{"test_loss": "0.5", "test_recall": [1], "val_loss": 1e-3, "x.y": true, "": {"z": 1}}\n'
    ]
    metrics_files += [
        '{"a": {"k": 1, "k": 2}, "b \\" c": 2}',
        '{"a": "bad \\escape", "b": 2}',
    ]
    runs = [
        (
            f"run-{n}",
            timestamp_at(n // 3),
            rng.choice([1, None]),
            0.001,
            metrics_files[n % len(metrics_files)],
        )
        for n in range(20)
    ]
    metric_names = [
        "test_loss",
        "test_f1_score",
        "test_accuracy",
        "testXloss",
        "Test_loss",
        "train_loss",
        "val_f1_score",
    ]
    metric_values = [0.1, 0.4, 0.9, 0.0, math.nan]
    metric_rows = [
        (
            f"run-{rng.randrange(2, 24)}",
            rng.randrange(3),
            rng.choice(metric_names),
            value,
            timestamp_at(n % 3),
        )
        for n, value in enumerate(rng.choices(metric_values, k=400))
    ]
    return runs, metric_rows + metric_rows[:40]


def _make_scrapes():
    lines = [
        "# HELP up Whether it is up.",
        "  # indented comment",
        "",
        "up 1",
        "up 1",
        "\tup\t\t2  ",
        "name:with_colon{} -1.5e-3 1773000000123",
        "up 7 -5",
        'm{b="2",a="1",} .5',
        'm{a="1",b="2"} 5.',
        'm{a="",a1="x",B="ü # {,}"} +3',
        r'm{path="C:\\new\\",note="say \"hi\"\nbye"} 1E3',
        "m NaN",
        "m +Inf",
        "m -Inf",
        f'long{{v="{"x," * 20000}"}} 4',
        f"many{{{''.join(f'k{n}={json.dumps(chr(10))},' for n in range(3000))}}} 4",
        *(
            'm{a="1",a="2"} 1',
            'm{a="1" 1',
            "m{a=1} 1",
            "m{,} 1",
            'm{a="1"b="2"} 1',
            'm{a="1"}1',
            "m",
            "9m 1",
        ),
        *(
            "m one",
            "m 1 2 3",
            "m 1 2.5",
            "m 0x10",
            "m 1d",
            "m Infinity",
            "m 1\r",
            "m 1 " + "9" * 30,
        ),
    ]
    metrics_text = "\n".join(lines)
    scrapes = [(1, timestamp_at(5), metrics_text)] * 2 + [
        (2, timestamp_at(0), "up 9"),
        (3, timestamp_at(9), None),
        (4, timestamp_at(9), ""),
        (5, timestamp_at(9), "up NaN"),
    ]
    return [
        (scrape_id, ts, "backend", "a:1", body) for scrape_id, ts, body in scrapes
    ] + [(6, timestamp_at(1), "other", "a:1", "up 3\n")]


def _make_metric_samples(rng):
    counters = ["inference_requests_total", "successful_predictions_total"]
    counters += ["feedbacks_total", "failed_predictions_total"]
    series = [
        (metric, {})
        for metric in (
            *counters,
            "node_memory_MemAvailable_bytes",
            "node_memory_MemTotal_bytes",
        )
    ]
    series += [
        ("node_cpu_seconds_total", {"cpu": cpu, "mode": mode})
        for cpu in "01"
        for mode in ("idle", "Idle")
    ]
    series += [
        ("promhttp_metric_handler_requests_total", {"code": code})
        for code in ("200", "500")
    ]
    series += [
        ("node_disk_io_time_seconds_total", {"device": "sda"}),
        ("node_memory_MemTotal_bytes", {"node": "1"}),
    ]
    series += [("node_cpu_seconds_total", {}), ("subtotal", {})]
    rows = []
    for job, instance in (
        ("backend", "a:1"),
        ("backend", "b:1"),
        ("node_exporter", "a:1"),
    ):
        for metric, labels in series:
            seconds, value = rng.choice([0, 60, 3400]), 0.0
            for _ in range(60):
                intervals = [0, 0.000001, 5, 5, 5, 5.5, 20, 60, 60 - seconds % 60, 300]
                seconds += rng.choice(
                    [*intervals, 4000] if seconds < 500 else intervals
                )
                next_values = [value + increment for increment in (1.25, 40, 7, 0, 0)]
                value = rng.choice([*next_values, 0.0, 2.0, -1.0])
                shuffled_labels = rng.sample(
                    sorted(labels.items()), len(labels)
                ) or rng.choice([[], None])
                reported_value = rng.choice(
                    [value] * 20 + [None, math.nan, math.inf, -math.inf]
                )
                rows.append(
                    (
                        instance,
                        job,
                        metric,
                        shuffled_labels,
                        timestamp_at(seconds),
                        reported_value,
                    )
                )
    return rows + rows[::11] + rows[-70:-69] * 500


@cache
def odd_tables():
    rng = random.Random(1)
    raw_files = _make_raw_images()
    raw_files["positive/20260308_050001_000123.jpg"] = raw_files[
        "negative/20260308_050001_000123.jpg"
    ] = b""
    tracked_files = dict(list(raw_files.items())[4:]) | {
        "negative/deleted.png": b"gone",
        "negative/10.png": b"changed",
    }
    paths = [*raw_files, *(f"negative/missing-{i}.jpg" for i in range(70))]
    splits = ["train", "train", "val", "test", "test"]
    manifest = [
        (path, int("positive" in path), rng.choice(splits), rng.randrange(9) ** 9)
        for path in paths
    ]
    runs, metric_rows = _make_runs_and_metrics(rng)
    stages = ((2, "Production"), (7, "Production"), (9, "None"), (4, "Archived"))
    tables = {
        "raw_images": [
            (path, mtime, 1, content)
            for path, mtime, _, content in to_file_rows(raw_files)
        ],
        "staged_images": to_file_rows(_make_staged_images()),
        "tracked_files": [
            (path, hashlib.md5(content).hexdigest(), len(content))
            for path, content in tracked_files.items()
        ],
        "split_manifest": manifest,
        "feedback_images": _make_feedback_rows(rng),
        "api_requests": _requests(rng),
        "model_versions": [
            make_model_version(version, stage) for version, stage in stages
        ],
        "model_replies": _make_model_replies(rng, paths),
        "training_runs": runs,
        "run_metrics": metric_rows,
        "metric_scrapes": _make_scrapes(),
        "metric_samples": _make_metric_samples(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
