"""Tests for ingestion, versioning, class caps, mining and curated datasets, including reruns after interruption."""

import hashlib
import math
from collections import defaultdict

import pytest

from hairline.models.registry import load_production_model
from hairline.operators.versioning import summarize_listing, with_checksums
from hairline.plans import curation
from hairline.queries import dataset, replies
from hairline.queries.feedback import DRAIN_OUTCOMES_SQL, PROMOTION_OUTCOMES_SQL
from hairline.sources.inputs import read_table
from tests.support import plain
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    read_contents_by_path,
    to_file_rows,
    get_file_mtimes,
    create_files_df,
    collect_by_key,
    run_sql,
    stopped_at,
    read_parquet_rows,
    read_output_lines,
    write_tables,
)


@pytest.fixture(params=["tables", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_fingerprint_detects_changes_and_ignores_order(spark):
    def compute_fingerprint(contents):
        return (
            summarize_listing(with_checksums(create_files_df(spark, contents)))
            .first()
            .fingerprint
        )

    variants = [
        {"a": b"1", "b": b"2"},
        {"a": b"2", "b": b"1"},
        {"A": b"1", "b": b"2"},
        {"a": b"1"},
        {"a": b"3"},
        {},
    ]
    fingerprints = [compute_fingerprint(contents) for contents in variants]
    assert len(set(fingerprints)) == len(variants) and {
        len(value) for value in fingerprints
    } == {32}
    assert compute_fingerprint({"b": b"2", "a": b"1"}) == fingerprints[0]


def test_dataset_version(spark, folder):
    raw_files = plain.contents(folder)
    tracked_rows = read_parquet_rows(folder, "tracked_files")
    rows = collect_by_key(dataset.dataset_version(spark, folder), "snapshot")
    actual = {
        name: (row["nfiles"], row["total_bytes"], row["changed"])
        for name, row in rows.items()
    }
    checksums = {
        path: hashlib.md5(content).hexdigest() for path, content in raw_files.items()
    }
    changed = checksums != {row["path"]: row["content_md5"] for row in tracked_rows}
    assert actual == {
        "tracked": (
            len(tracked_rows),
            sum(row["size_bytes"] for row in tracked_rows),
            False,
        ),
        "current": (len(raw_files), sum(map(len, raw_files.values())), changed),
    }


def test_ingest_run(spark, folder, tmp_path):
    queue = collect_by_key(read_parquet_rows(folder, "feedback_images"), "id")
    outcomes = run_sql(PROMOTION_OUTCOMES_SQL, folder).to_pylist()
    promoted = sorted((row["id"], row["path"]) for row in outcomes if row["path"])
    downloaded_files = plain.contents(
        folder, "staged_images", "landing/(Positive|Negative)/[^/]+"
    )
    bootstrap_files = {
        f"{path.split('/')[1].lower()}/{path.split('/')[2]}": content
        for path, content in downloaded_files.items()
    }
    files_by_scenario = {
        "existing": plain.read_class_files(folder),
        "bootstrap": bootstrap_files,
    }
    expected = []
    for scenario, files in files_by_scenario.items():
        files = files | {
            path: queue[feedback_id]["image_data"] for feedback_id, path in promoted
        }
        sizes = run_sql(
            dataset.PICTURE_SIZES_SQL,
            write_tables(tmp_path, raw_images=to_file_rows(files)),
        ).to_pylist()
        expected.append(
            {
                "scenario": scenario,
                "promoted": len(promoted),
                "queue_left": len(queue) - len(promoted),
                "versioned": bool(promoted),
                "positive_samples": sum(map(plain.label, files)),
                "negative_samples": len(files) - sum(map(plain.label, files)),
                "total_bytes": sum(map(len, files.values())),
                "avg_width": (
                    sum(size["width"] for size in sizes) // len(sizes)
                    if sizes
                    else None
                ),
                "avg_height": (
                    sum(size["height"] for size in sizes) // len(sizes)
                    if sizes
                    else None
                ),
            }
        )
    assert_same_rows(dataset.ingest_run(spark, folder), expected)


def test_manifest_check(spark, folder):
    files = plain.contents(folder)
    valid_files = plain.filter_decodable(files)
    problem_rows = (
        row
        for row in read_parquet_rows(folder, "split_manifest")
        if row["path"] not in valid_files
    )
    expected = [
        row | {"problem": "invalid" if row["path"] in files else "missing"}
        for row in problem_rows
    ]
    assert_same_rows(dataset.manifest_check(spark, folder), expected)


def assert_quantiles(result_df, key_columns, values_by_group):
    rows = collect_by_key(result_df, *key_columns)
    assert rows.keys() == values_by_group.keys()
    for group, values in values_by_group.items():
        values, row = sorted(values), rows[group]
        assert row.get("n_files", row.get("n_rows")) == len(values)
        assert (row.get("min_value", values[0]), row.get("max_value", values[-1])) == (
            values[0],
            values[-1],
        )
        for column in (name for name in row if name[1:].isdigit()):
            min_rank, max_rank = (
                (int(column[1:]) + error) / 100 * len(values) for error in (-1, 1)
            )
            assert (
                row[column]
                in values[max(0, math.floor(min_rank) - 1) : math.ceil(max_rank)]
            )


def test_size_quantiles(spark, folder):
    values_by_group = defaultdict(list)
    for row in run_sql(dataset.SIZED_CLASS_FILES_SQL, folder).to_pylist():
        measures = {
            "size_bytes": len(row["content"]),
            "width": row["width"],
            "height": row["height"],
        }
        for measure, value in measures.items():
            if value is not None:
                values_by_group[row["label"], measure].append(value)
    assert_quantiles(
        dataset.approx_size_quantiles(spark, folder),
        ("label", "measure"),
        values_by_group,
    )


def test_score_quantiles(spark, folder):
    values_by_group = defaultdict(list)
    for row in run_sql(replies.LABELLED_SCORES_SQL, folder).to_pylist():
        values_by_group[row["run_id"], row["label"]].append(row["score"])
    assert_quantiles(
        replies.approx_score_quantiles(spark, folder),
        ("run_id", "label"),
        values_by_group,
    )


def test_cap_classes(spark, folder):
    files = plain.read_class_files(folder)
    rows = collect_by_key(dataset.cap_classes(spark, folder), "keep_count", "path")
    assert len(rows) == 2 * len(files)
    for keep_count in (5000, 200):
        for label in (0, 1):
            class_rows = [
                rows[keep_count, path] for path in files if plain.label(path) == label
            ]
            assert sum(row["kept"] for row in class_rows) == min(
                keep_count, len(class_rows)
            )
            for row in class_rows:
                assert (row["label"], row["class_files"]) == (label, len(class_rows))
                assert row["class_moved"] == max(0, len(class_rows) - keep_count)
                assert row["new_path"] == ("" if row["kept"] else "temp/") + row["path"]


def test_export_curated_sets(spark, folder):
    md5_by_path = {
        path: hashlib.md5(content).hexdigest()
        for path, content in plain.read_class_files(folder).items()
    }
    md5_by_path |= {
        row["path"]: row["stored_md5"]
        for row in run_sql(DRAIN_OUTCOMES_SQL, folder).to_pylist()
        if row["path"]
    }
    rows = collect_by_key(
        dataset.export_curated_sets(spark, folder), "keep_count", "label", "file_name"
    )
    assert len(rows) == 2 * len(md5_by_path)
    for keep_count in (5000, 200):
        for label in (0, 1):
            md5_by_name = {
                path.split("/")[1]: md5
                for path, md5 in md5_by_path.items()
                if plain.label(path) == label
            }
            class_rows = [rows[keep_count, label, name] for name in md5_by_name]
            assert [row["content_md5"] for row in class_rows] == list(
                md5_by_name.values()
            )
            assert sum(row["collection"] == "raw" for row in class_rows) == min(
                keep_count, len(class_rows)
            )
            assert all(
                row["class_kept"] == min(keep_count, len(class_rows))
                for row in class_rows
            )


@pytest.mark.parametrize("keep_count", [2, 9])
def test_interrupted_cap_resumes_without_data_loss(spark, new_workspace, keep_count):
    files = {f"negative/{i}": bytes([i]) for i in range(12)} | {
        "positive/a": b"a",
        "other/b": b"b",
    }
    workspace = new_workspace(raw=create_files_df(spark, files))
    with stopped_at(workspace.raw, "delete"):
        curation.cap_classes(workspace, keep_count)
    curation.cap_classes(workspace, keep_count)

    raw_files = read_contents_by_path(workspace.raw)
    holding_files = read_contents_by_path(workspace.holding)
    assert (len(raw_files), len(holding_files)) == (keep_count + 2, 12 - keep_count)
    assert (
        raw_files
        | {
            path.removeprefix("temp/"): content
            for path, content in holding_files.items()
        }
        == files
    )
    mtimes_before = get_file_mtimes(workspace.root)
    assert curation.cap_classes(workspace, keep_count).filter("NOT kept").isEmpty()
    assert get_file_mtimes(workspace.root) == mtimes_before


def test_interrupted_mining_preserves_misclassified_files(spark, tables, new_workspace):
    staged_files = plain.contents(tables, "staged_images")
    workspace = new_workspace(holding=read_table(spark, tables, "staged_images"))
    model = load_production_model(read_table(spark, tables, "model_versions"))
    with stopped_at(workspace.holding, "delete"):
        curation.mine_mistakes(workspace, model, ["negative", "positive"])

    results = collect_by_key(
        curation.mine_mistakes(workspace, model, ["negative", "positive"]), "path"
    )

    paths_by_outcome = {
        outcome: [path for path, row in results.items() if row["outcome"] == outcome]
        for outcome in ("wrong", "correct", "error")
    }
    assert all(paths_by_outcome.values()) and {
        plain.label(path) for path in results
    } == {0, 1}
    assert read_contents_by_path(workspace.mistakes) == {
        results[path]["new_path"]: staged_files[path]
        for path in paths_by_outcome["wrong"]
    }
    assert read_contents_by_path(workspace.holding).keys() == staged_files.keys() - {
        *paths_by_outcome["wrong"],
        *paths_by_outcome["correct"],
    }
    assert len(read_output_lines(workspace.reports / "mining_errors")) == len(
        paths_by_outcome["error"]
    )
