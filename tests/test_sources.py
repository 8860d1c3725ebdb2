"""Tests for mutable tables, image folders, manifests and reports."""

from unittest import mock

import pytest
from pyspark.sql.functions import expr, spark_partition_id, unix_millis

from hairline import runtime
from hairline.runtime import create_local_df
from hairline.sources import folders
from hairline.sources import table as table_module
from hairline.sources.files import Location
from hairline.sources.folders import read_images
from hairline.sources.id_log import IdLog
from hairline.sources.queues import TableQueue
from hairline.sources.table import Commit, Table
from hairline.sources.writers import read_text_reports, write_lines, write_text_reports
from tests.support.plans import executed_plans
from tests.support.tables import (
    get_file_mtimes,
    create_df,
    collect_by_key,
    read_output_lines,
    write_files,
)

SCHEMA = "id bigint, value string, kind int"


@pytest.fixture
def rows(spark):
    def build_df(**ids_by_value):
        records = [
            {"id": row_id, "value": value, "kind": row_id % 2 or None}
            for value, row_id in ids_by_value.items()
        ]
        return create_local_df(spark, records, SCHEMA)

    return build_df


def read_ids_by_value(table):
    return {
        row["value"]: row_id
        for row_id, row in collect_by_key(table.read(), "id").items()
    }


@pytest.mark.parametrize(
    "broadcast_limit", [runtime.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffle"]
)
def test_commits_apply_in_order_over_base_data(
    location, rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_limit)
    table = Table(
        location, SCHEMA, ["id"], base=rows(a=1, b=2, c=3), partition_by=["kind"]
    )
    table.upsert(rows(d=2, e=4))
    snapshot_df = table.read()
    table.delete(rows(a=1, e=4))
    table.append(rows(f=1))
    table.upsert(rows())
    table.upsert(rows(g=2))
    assert read_ids_by_value(table) == {"f": 1, "g": 2, "c": 3}

    table.compact()
    assert read_ids_by_value(table) == {"f": 1, "g": 2, "c": 3}
    table.replace(rows())
    assert read_ids_by_value(table) == {} and table.exists()
    assert snapshot_df.count() == 4


def test_tagged_commit_is_idempotent(location, rows):
    table = Table(location, SCHEMA, ["id"])
    assert not table.exists() and read_ids_by_value(table) == {}
    assert (
        table.append(rows(a=1, b=2), "odd_tag/1")
        == table.append(rows(c=3), "odd_tag/1")
        == 2
    )
    table.append(rows(d=4), "another")
    assert read_ids_by_value(table) == {"a": 1, "b": 2, "d": 4}
    assert collect_by_key(table.written("odd_tag/1"), "id").keys() == {1, 2}


def test_failed_write_leaves_table_unchanged(location, rows):
    table = Table(location, SCHEMA, ["id"])
    table.append(rows(a=1))
    mtimes_before = get_file_mtimes(location)
    failing_df = (
        rows(b=1, c=2)
        .repartition(2)
        .withColumn("value", expr("if(id = 2, raise_error('made up'), value)"))
    )
    with pytest.raises(Exception, match="made up"):
        table.replace(failing_df)
    assert read_ids_by_value(table) == {"a": 1}
    table.upsert(rows(d=1))
    assert (
        read_ids_by_value(table) == {"d": 1}
        and mtimes_before.items() <= get_file_mtimes(location).items()
    )


def test_append_new_skips_existing_and_deleted_ids(spark, location):
    def create_uploads_df(content, *ids):
        return create_df(
            spark,
            "feedback_images",
            [(upload_id, content, 1, None) for upload_id in ids],
        )

    queue = TableQueue(location, create_uploads_df(b"first", 1, 2))
    queue.delete(create_uploads_df(b"", 1))
    queue.compact()
    assert queue.append_new(create_uploads_df(b"again", 1, 2, 3)) == 1
    assert queue.append_new(create_uploads_df(b"")) == 0
    assert dict(queue.read().select("id", "image_data").collect()) == {
        2: b"first",
        3: b"again",
    }


def test_append_new_pushes_down_id_range_filter(spark, location):
    def create_uploads_df(*ids):
        return create_df(
            spark, "feedback_images", [(upload_id, b"", 1, None) for upload_id in ids]
        )

    queue = TableQueue(location)
    queue.append(create_uploads_df(1, 70, 75, 900))
    with executed_plans(spark) as plans:
        assert queue.append_new(create_uploads_df(70, 71, 75)) == 1
    assert any(
        "GreaterThanOrEqual(id,70), LessThanOrEqual(id,75)" in plan for plan in plans
    )


def test_listings_and_scans_stay_bounded_with_long_commit_history(location, rows):
    table = Table(location, SCHEMA, ["id"], base=rows(a=1))
    table.upsert(rows(b=2), "the first")
    for commit_number in range(2, 500):
        table._mark(
            Commit(0, "none", "append", 0, 0, f"idle batch {commit_number}"),
            commit_number,
        )
    table.upsert(rows(c=1))

    with mock.patch.object(
        Location, "names", autospec=True, side_effect=Location.names
    ) as listing_spy:
        table.upsert(rows(d=3), "the last")
        assert read_ids_by_value(table) == {"b": 2, "c": 1, "d": 3}
    assert len({call.args[0].path for call in listing_spy.call_args_list}) <= 2
    assert len(table.snapshot()) == 6 and table.last_number() == 501
    assert collect_by_key(table.written("the first"), "value").keys() == {"b"}


def test_id_log_reads_only_matching_ranges_for_late_ids(spark, location):
    id_log = IdLog(location, "id bigint", "id", ids_per_range=10)
    assert id_log.read().count() == 0 and id_log.append_new(spark.range(1500)) == 1500
    batch_df = create_local_df(
        spark, ({"id": row_id} for row_id in (-40, 3, 1499, 1500)), "id bigint"
    )
    with mock.patch.object(Location, "names") as listing_mock:
        assert len(id_log.around(batch_df).inputFiles()) == 2
        assert id_log.append_new(batch_df) == 2 and not listing_mock.called
    assert (
        id_log.append_new(spark.range(1502)) == 1
        and id_log.read().distinct().count() == id_log.read().count() == 1503
    )


def test_upsert_newer_ignores_stale_rows(location, rows):
    table = Table(location, SCHEMA, ["id"])
    table.upsert_newer(rows(m=1, n=2), ["value"])
    assert table.upsert_newer(rows(a=1, z=2, b=3), ["value"]) == 2
    assert read_ids_by_value(table) == {"m": 1, "z": 2, "b": 3}


def test_table_auto_compacts_after_commit_threshold(location, rows, monkeypatch):
    monkeypatch.setattr(table_module, "_COMMITS_BEFORE_COMPACTION", 3)
    monkeypatch.setattr(table_module, "_UNSETTLED_COMMITS", 0)
    table = Table(location, SCHEMA, ["id"])
    for value in "abcd":
        table.upsert(rows(**{value: 1}))
    assert (
        read_ids_by_value(table) == {"d": 1}
        and len({path.split("/")[-2] for path in table.read().inputFiles()}) == 1
    )


def test_concurrent_compaction_preserves_in_flight_write(location, rows, monkeypatch):
    table = Table(location, SCHEMA, ["id"])
    table.append(rows(a=1, b=2))
    original_write = table_module.write_parquet
    snapshots = []

    def write_after_compaction(*args):
        monkeypatch.setattr(table_module, "write_parquet", original_write)
        table.append(rows(c=3))
        table.compact()
        snapshots.append(table.snapshot())
        original_write(*args)

    monkeypatch.setattr(table_module, "write_parquet", write_after_compaction)
    table.delete(rows(a=1))

    assert (
        read_ids_by_value(table) == {"b": 2, "c": 3}
        and table.read(*snapshots).count() == 3
    )
    assert table.compact() == 2 and len(table.snapshot()) == 1


def test_read_images_returns_all_files_with_relative_paths(spark, tmp_path):
    contents = {
        "Positive/a b+c%20.jpg": b"1",
        'Positive/x, "y".PNG': b"22",
        "Negative/old/z": b"3",
        "no +%20": b"",
    }
    edge_case_names = [
        ".b.jpg",
        "_c",
        "e._COPYING_",
        "Positive/_DSC 0001+%#?.JPG",
        "_a/.b/c/d/_e",
        ".f.crc",
        "12:30.jpg",
    ]
    contents |= {name: name.encode() for name in edge_case_names}
    write_files(tmp_path / "my pictures", contents)
    rows_by_path = collect_by_key(
        read_images(spark, str(tmp_path / "my pictures")), "path"
    )
    assert {path: row["content"] for path, row in rows_by_path.items()} == contents
    assert all(
        row["size_bytes"] == len(row["content"]) and row["modified_at"]
        for row in rows_by_path.values()
    )


def test_read_folder_distributes_file_lookups_across_partitions(spark, tmp_path):
    contents = {f"{i}.jpg": b"x" * i for i in range(300)}
    write_files(tmp_path, contents)
    with mock.patch.object(
        folders, "materialise", wraps=folders.materialise
    ) as materialise_spy:
        rows_by_path = collect_by_key(
            folders.read_folder(Location(spark, tmp_path)), "path"
        )
    assert {path: row["content"] for path, row in rows_by_path.items()} == contents
    partition_counts = (
        materialise_spy.call_args.args[0]
        .groupBy(spark_partition_id().alias("task"))
        .count()
        .collect()
    )
    assert (
        len(partition_counts) == spark.sparkContext.defaultParallelism
        and max(row["count"] for row in partition_counts) < 200
    )


def test_read_images_follows_symlinks_and_skips_broken_links(spark, tmp_path):
    write_files(tmp_path, {"pictures/own": b"1", "elsewhere/linked": b"22"})
    for name, target in {
        "folder": "elsewhere",
        "file": "elsewhere/linked",
        "broken": "absent",
    }.items():
        (tmp_path / "pictures" / name).symlink_to(tmp_path / target)
    images_df = read_images(spark, str(tmp_path / "pictures")).select(
        "path", "content", unix_millis("modified_at")
    )
    assert sorted(images_df.collect()) == [
        (path, content, (tmp_path / "pictures" / path).stat().st_mtime_ns // 10**6)
        for path, content in {
            "file": b"22",
            "folder/linked": b"22",
            "own": b"1",
        }.items()
    ]


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert read_images(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        read_images(spark, str(tmp_path / "missing"))


def test_read_images_returns_parquet_table_unchanged(spark, tiny_tables):
    table_path = f"{tiny_tables}/staged_images.parquet"
    assert collect_by_key(read_images(spark, table_path), "path") == collect_by_key(
        spark.read.parquet(table_path), "path"
    )


def test_text_reports_round_trip_any_owner_and_overwrite_previous_reports(
    spark, location
):
    write_text_reports(
        spark.sql("SELECT 'earlier' AS owner, 'gone' AS line"), "owner", location
    )
    lines = [
        {"owner": owner, "line": f"of {owner}"}
        for owner in ("007", "a/b=c ü%2F+", "", None, "壁" * 99)
    ]
    write_text_reports(
        create_local_df(spark, lines, "owner string, line string"), "owner", location
    )
    assert collect_by_key(
        read_text_reports(location, "owner"), "owner"
    ) == collect_by_key(lines, "owner")


def test_failed_write_preserves_previous_output(spark, location):
    (location / "somebody-elses.txt").write("kept")
    write_lines(spark.sql("SELECT 'first'"), location)
    with pytest.raises(Exception, match="made up"):
        write_lines(spark.sql("SELECT string(raise_error('made up'))"), location)
    assert read_output_lines(location) == ["first"]
    write_lines(spark.sql("SELECT 'second'"), location)
    assert (
        read_output_lines(location) == ["second"]
        and (location / "somebody-elses.txt").read_text() == "kept"
    )


def test_location_round_trips_text_and_creates_unique_scratch_paths(spark, location):
    assert location.names() == [] and (location / "note").read_text() is None
    (location / "note").publish("ü")
    assert location.names() == ["note"] and (location / "note").read_text() == "ü"
    assert Location.scratch(spark, "a").path != Location.scratch(spark, "a").path
