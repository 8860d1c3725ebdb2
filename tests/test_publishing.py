"""Tests that outputs published to fixed paths are readable by external tools without this library."""

import csv
import hashlib
import math
import shutil
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from hairline.operators.versioning import with_checksums
from hairline.params import Params
from hairline.plans import curation, publishing
from hairline.queries import pictures, scoring
from hairline.queries.feedback import PROMOTION_OUTCOMES_SQL
from tests.support import codecs, plain
from tests.support.odd_rows import make_surface_png, make_surface_files
from tests.support.tables import (
    get_file_mtimes,
    create_files_df,
    collect_by_key,
    run_sql,
    write_files,
)

SMALL_PARAMS = Params(image_size=16)
EXPORTED_PARTITIONS = ["raw/label=0", "raw/label=1", "holding/label=0"]
EDGE_CASE_NAMES = [
    ' a, "b".jpg',
    "line\nbreak.png",
    "ü漢😀.JPG",
    "_x:y%41+#?.jpg",
    ".hidden.jpg",
    "back\\slash*[1].png",
]


def read_files_recursively(folder):
    return {
        str(path.relative_to(str(folder))): path.read_bytes()
        for path in get_file_mtimes(folder)
    }


def read_image_files(folder):
    return {
        path: content
        for path, content in read_files_recursively(folder).items()
        if "/" in path
    }


def listed(folder):
    """Map each path in the train, val and test manifests to its split and label."""
    entries = []
    for split in ("train", "val", "test"):
        with open(f"{folder}/{split}.csv", newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == ["path", "label"]
        entries += [(path, (split, int(label))) for path, label in rows]
    assert len(entries) == len(dict(entries))
    return dict(entries)


def test_export_writes_standard_parquet_and_overwrites_previous_export(
    spark, new_workspace, location
):
    raw_files = {
        f"positive/{i}": b"made-up bytes of an earlier export" for i in range(9)
    } | {"other/b": b"b"}
    workspace = new_workspace(raw=create_files_df(spark, raw_files).repartition(3))
    mined_df = with_checksums(
        create_files_df(spark, {"incorrect_pred/negative/c": b"c"})
    )
    workspace.mistakes.append(mined_df.selectExpr("*", "0 AS label"))
    mtimes_before = get_file_mtimes(workspace.root)
    assert publishing.export_collections(workspace, location).count() == 10
    exported_paths = get_file_mtimes(location).keys()

    publishing.export_collections(workspace, location, ["mistakes"])
    expected = [
        {"collection": "mistakes", "label": 0, "file_name": "c", "content": b"c"}
    ]
    assert pq.read_table(location.path).to_pylist() == expected
    assert [
        row.asDict() for row in spark.read.parquet(location.path).collect()
    ] == expected
    assert (
        duckdb.sql(f"FROM '{location}/**/*.parquet'").to_arrow_table().to_pylist()
        == expected
    )
    assert (
        get_file_mtimes(location).keys() == exported_paths
        and get_file_mtimes(workspace.root) == mtimes_before
    )


def test_training_set_fully_overwrites_larger_previous_output(spark, location):
    publishing.publish_training_set(
        create_files_df(spark, make_surface_files(60) | {"negative/old": b""}),
        location,
        SMALL_PARAMS,
    )
    valid_files = {
        f"positive/{name}": make_surface_png(seed, True)
        for seed, name in enumerate([*EDGE_CASE_NAMES, "unlisted.gif"])
    }
    new_files = valid_files | {
        "positive/broken.jpg": b"made-up junk",
        "other/a.png": make_surface_png(0, False),
    }
    assert publishing.publish_training_set(
        create_files_df(spark, new_files), location, SMALL_PARAMS
    ) == {"files": 8, "valid": 7}

    rows = pq.read_table((location / "processed").path).to_pylist()
    assert sorted((row["path"], row["file_name"], row["label"]) for row in rows) == [
        (path, path.removeprefix("positive/"), 1) for path in sorted(valid_files)
    ]
    for row in rows:
        expected = plain.resize(codecs.decode(valid_files[row["path"]]), "bicubic", 16)
        assert (
            np.abs(
                np.frombuffer(row["rgb"], np.uint8).reshape(16, 16, 3)
                - expected.astype(int)
            ).max()
            <= 1
        )
    assert listed(location).keys() == valid_files.keys() - {"positive/unlisted.gif"}
    assert (location / "invalid_images.txt").read_text() == "positive/broken.jpg\n"

    publishing.publish_training_set(create_files_df(spark, {}), location, SMALL_PARAMS)
    assert (
        spark.read.parquet((location / "processed").path).count() == 0
        and listed(location) == {}
    )


def get_visible_file_mtimes(folder):
    return {
        path: mtime
        for path, mtime in get_file_mtimes(folder).items()
        if not path.name.startswith(("_", "."))
    }


def test_publishing_refuses_to_overwrite_unmanaged_files(
    spark, new_workspace, location
):
    workspace = new_workspace(raw=create_files_df(spark, {"positive/a": b"a"}))
    write_files(Path(location.path), {"theirs/train.csv": b"theirs"})
    publishing.export_collections(workspace, location / "export")
    write_files(
        Path(location.path), {"export/collection=raw/label=1/theirs.parquet": b"theirs"}
    )
    mtimes_before = get_file_mtimes(location)
    for folder in ("theirs", "export"):
        with pytest.raises(FileExistsError):
            publishing.publish_training_set(workspace.raw.read(), location / folder)
        with pytest.raises(FileExistsError):
            publishing.export_collections(workspace, location / folder)
        with pytest.raises(FileExistsError):
            publishing.write_folders(workspace, location / folder)
    assert get_file_mtimes(location) == mtimes_before


def test_publish_training_set(spark, tables):
    rows = collect_by_key(
        pictures.publish_training_set(spark, tables), "run_no", "path"
    )
    landing_files = plain.contents(
        tables, "staged_images", "landing/(Positive|Negative)/[^/]+"
    )
    files_by_run = {
        1: {path[8].lower() + path[9:]: landing_files[path] for path in landing_files},
        2: plain.read_class_files(tables),
    }
    assert rows.keys() == {
        (run, path)
        for run, files in files_by_run.items()
        for path in plain.filter_decodable(files)
    }
    class_counts = Counter(
        (row["run_no"], row["split_name"], row["label"]) for row in rows.values()
    )
    for (run, path), row in rows.items():
        assert row["class_rows"] == (
            row["split_name"]
            and class_counts[run, row["split_name"], plain.label(path)]
        )
    for run, files in files_by_run.items():
        usable_images = plain.filter_usable_images(files)
        assert {
            path
            for (run_no, path), row in rows.items()
            if run_no == run and row["split_name"]
        } == set(usable_images)
        assert class_counts[run, "train", 0] + class_counts[run, "train", 1] == len(
            usable_images
        ) - math.ceil(len(usable_images) / 5)
        expected_mean = plain.resize(
            codecs.decode(files[min(usable_images)]), "bicubic"
        ).mean()
        assert rows[run, min(usable_images)]["mean_level"] == pytest.approx(
            expected_mean, rel=0.005
        )


def test_write_folders_preserves_file_names_and_skips_invalid_paths(
    spark, new_workspace, location, caplog
):
    writable = {
        f"negative/{name}": name.encode()
        for name in [*EDGE_CASE_NAMES, "é" * 127 + "x", "a ", "A ", "..."]
    }
    writable |= {"positive/empty": b"", "positive/twin": b"a "}
    unwritable = {f"positive/{name}": b"x" for name in [".", "..", "nul\0", "é" * 128]}
    workspace = new_workspace(
        raw=create_files_df(spark, writable | unwritable | {"positive/sub/a": b"x"})
    )
    cap_results = collect_by_key(curation.cap_classes(workspace, 6), "path")

    assert publishing.write_folders(workspace, location) == {"files": 12, "written": 12}
    root_dirs = {True: "raw_data/", False: "temp/"}
    assert read_image_files(location) == {
        root_dirs[cap_results[path]["kept"]] + path: writable[path] for path in writable
    }
    assert "4 files have a name that can't be written" in caplog.text


def test_write_folders_rerun_writes_only_missing_or_corrupt_files(
    spark, new_workspace, location
):
    files = {f"positive/{i}": b"content %d" % i for i in range(6)}
    workspace = new_workspace(raw=create_files_df(spark, files))
    publishing.write_folders(workspace, location)
    write_files(
        Path(location.path),
        {"raw_data/positive/1": b"cont", "raw_data/positive/2": b"garbled 2"},
    )
    workspace.raw.append(
        with_checksums(create_files_df(spark, {"negative/new": b"new"})).selectExpr(
            "*", "0 AS label"
        )
    )
    assert publishing.write_folders(workspace, location) == {"files": 7, "written": 3}
    assert read_files_recursively(location / "raw_data") == files | {
        "negative/new": b"new"
    }

    curation.cap_classes(workspace, 2)
    with pytest.raises(FileExistsError, match="in none of the sets"):
        publishing.write_folders(workspace, location)


def test_write_folders_raises_on_write_failure(spark, new_workspace, location):
    publishing.write_folders(new_workspace("none"), location)
    Path(location.path, "raw_data/positive/a").mkdir(parents=True)
    with pytest.raises(Exception, match="Is a directory"):
        publishing.write_folders(
            new_workspace(raw=create_files_df(spark, {"positive/a": b"a"})), location
        )


@pytest.mark.parametrize("source", ["tables", "odd", "empty"])
def test_write_image_folders(spark, request, source):
    folder = request.getfixturevalue(source)
    rows = collect_by_key(scoring.write_image_folders(spark, folder), "path")
    holding_files = plain.contents(
        folder, "staged_images", "temp/(positive|negative)/[^/]+"
    )
    promotion_sql = f"SELECT path, image_data FROM ({PROMOTION_OUTCOMES_SQL}) JOIN feedback_images USING (id)"
    promoted_rows = run_sql(
        f"{promotion_sql} WHERE effect IN ('added', 'replaced')", folder
    ).to_pylist()
    files = (
        plain.read_class_files(folder)
        | holding_files
        | {row["path"]: row["image_data"] for row in promoted_rows}
    )
    assert rows.keys() == files.keys()
    for path, row in rows.items():
        assert (row["score"] is not None) == (
            path.startswith("temp/negative/")
            and bool(plain.filter_decodable({0: files[path]}))
        )
        expected_path = path if path in holding_files else f"raw_data/{path}"
        if row["score"] is not None:
            expected_path = (
                path.replace("temp", "incorrect_pred", 1)
                if row["score"] > 0.5
                else None
            )
        if len(path.rpartition("/")[2].encode()) > 255:
            expected_path = None
        expected_metadata = (
            (len(files[path]), hashlib.md5(files[path]).hexdigest())
            if expected_path
            else (None, None)
        )
        assert (row["file_path"], row["size_bytes"], row["content_md5"]) == (
            expected_path,
            *expected_metadata,
        )
