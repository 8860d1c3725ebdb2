"""Tests for tables registered in the Spark catalog: the feedback queue and the bucketed image store."""

import uuid

import pytest
from pyspark.sql.functions import raise_error

from hairline.operators.versioning import with_checksums
from hairline.queries import pictures
from hairline.sources import picture_store
from hairline.sources.named_queue import CatalogQueue
from hairline.sources.picture_store import ImageStore
from tests.support.odd_rows import make_request_body
from tests.support.plans import get_exchange_columns, executed_plans
from tests.support.settings import without_broadcasts
from tests.support.tables import (
    timestamp_at,
    read_contents_by_path,
    get_file_mtimes,
    create_files_df,
    create_df,
    collect_by_key,
    stopped_at,
)

QUEUE_ROWS = [(3, b"three", 1, timestamp_at(3)), (8, b"", 7, None)]
FILES = {f"positive/{i}": bytes([i]) * 30_000 for i in range(40)}


def create_feedback_requests(spark, seconds_by_id):
    rows = [
        (
            request_id,
            timestamp_at(seconds),
            None,
            "/feedback/",
            make_request_body(b"%d" % request_id, correct_label=0),
            None,
        )
        for request_id, seconds in seconds_by_id.items()
    ]
    return create_df(
        spark,
        "api_requests",
        [*rows, *rows, (99, timestamp_at(0), None, "/feedback/", "{", None)],
    )


def get_request_ids_by_id(spark, table_name):
    return dict(spark.sql(f"SELECT id, request_id FROM {table_name}").collect())


@pytest.fixture
def queue(location):
    return CatalogQueue(location / "a b%20c", f"queue_{uuid.uuid4().hex}")


def test_training_tensors_does_not_shuffle_or_broadcast_images(spark, tables):
    with without_broadcasts(spark), executed_plans(spark) as plans:
        assert pictures.training_tensors(spark, tables).count() > 400
    assert "split_name" in get_exchange_columns(plans) and not {
        "content",
        "picture",
        "tensor",
    } & get_exchange_columns(plans)
    assert any("Bucketed: true" in plan for plan in plans) and not any(
        "BroadcastExchange" in plan for plan in plans
    )


@pytest.mark.parametrize("max_files", [1, 1000])
def test_join_does_not_shuffle_store_when_catalog_entry_is_missing(
    spark, location, monkeypatch, max_files
):
    monkeypatch.setattr(picture_store, "_MAX_FILES", max_files)
    create_files_df(spark, FILES).write.parquet(
        (location / "files").path, compression="none"
    )
    ImageStore(location / "store").fill(spark.read.parquet((location / "files").path))
    monkeypatch.setattr(
        picture_store, "_table_name", lambda _: f"pictures_anew_{max_files}"
    )

    manifest_df = spark.range(-5, 60, 2).selectExpr("'positive/' || id AS path")
    with without_broadcasts(spark, tasks=7), executed_plans(spark) as plans:
        joined_rows = ImageStore(location / "store").listed(manifest_df).collect()
    assert sorted(joined_rows) == sorted(
        list(FILES.items())[1::2]
    ) and get_exchange_columns(plans) == {"path"}
    assert (len((location / "store").matches("*/*.parquet")) == 3) == (max_files == 1)


def test_workspace_buckets_each_raw_dataset_version_once(spark, new_workspace):
    workspace = new_workspace(raw=create_files_df(spark, FILES))
    initial_mtimes = get_file_mtimes(workspace.raw_by_path().location)
    assert get_file_mtimes(workspace.raw_by_path().location) == initial_mtimes
    workspace.raw.delete(spark.sql("SELECT 'positive/0' AS path"))
    assert workspace.raw_by_path().read().count() == 39


def get_files_from_later_writes(store):
    return {
        path: row["stored_by"]
        for path, row in collect_by_key(store.listing(), "path").items()
        if row["stored_by"] > 1
    }


@pytest.fixture
def store(spark, location):
    """Return an ImageStore containing FILES in three buckets."""
    create_files_df(spark, FILES).write.parquet(
        (location / "files").path, compression="none"
    )
    return ImageStore(location / "store").fill(
        spark.read.parquet((location / "files").path)
    )


def test_update_writes_only_previously_unseen_file_versions(spark, store):
    initial_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(store.location).items()
        if path.suffix == ".parquet"
    }
    updated_files = {path: FILES[path] for path in list(FILES)[2:]} | {
        "positive/5": b"changed",
        "negative/new": b"",
    }
    assert (
        read_contents_by_path(store.update(create_files_df(spark, updated_files)))
        == updated_files
    )
    assert get_files_from_later_writes(store) == {"positive/5": 2, "negative/new": 2}

    with without_broadcasts(spark, tasks=7), executed_plans(spark) as plans:
        joined_rows = store.listed(
            create_files_df(spark, FILES).select("path")
        ).collect()
    assert sorted(joined_rows) == sorted(
        (path, updated_files[path]) for path in FILES.keys() & updated_files.keys()
    )
    assert get_exchange_columns(plans) == {"path", "outdated_path", "outdated_md5s"}

    assert (
        read_contents_by_path(store.update(create_files_df(spark, FILES))) == FILES
        and get_files_from_later_writes(store) == {}
    )
    assert initial_mtimes.items() <= get_file_mtimes(store.location).items()


def test_update_reads_content_only_for_recent_files(spark, store):
    recent_files = {"positive/3": b"changed", "negative/new": b"new"}
    unreadable_content = raise_error("read, which is made to fail for the test").cast(
        "binary"
    )
    files_df = (
        create_files_df(spark, FILES | recent_files)
        .repartition(2)
        .withColumn("content", unreadable_content)
    )
    assert (
        read_contents_by_path(
            store.update(files_df, create_files_df(spark, recent_files))
        )
        == FILES | recent_files
    )


def test_next_update_recovers_from_failure_even_if_dataset_changed_again(spark, store):
    with stopped_at(picture_store, "store_parquet"):
        store.update(
            create_files_df(
                spark,
                FILES
                | {"positive/1": b"first", "positive/2": b"kept", "negative/gone": b""},
            )
        )
    recent_files = {"positive/1": b"second", "positive/2": b"kept"}
    assert (
        read_contents_by_path(
            store.update(
                create_files_df(spark, FILES | recent_files),
                create_files_df(spark, recent_files),
            )
        )
        == FILES | recent_files
    )
    assert get_files_from_later_writes(store) == {"positive/1": 3, "positive/2": 2}


def test_store_is_rebuilt_when_most_files_change(spark, store):
    new_files = {f"negative/{i}": b"%d" % i for i in range(5)}
    assert (
        read_contents_by_path(store.update(create_files_df(spark, new_files)))
        == new_files
        and get_files_from_later_writes(store) == {}
    )
    assert read_contents_by_path(store.update(create_files_df(spark, {}))) == {}


def test_workspace_store_stays_in_sync_with_raw_dataset_after_compaction(
    spark, new_workspace
):
    def upsert(contents):
        workspace.raw.upsert(
            with_checksums(create_files_df(spark, contents)).selectExpr(
                "*", "1 AS label"
            )
        )

    workspace = new_workspace(raw=create_files_df(spark, FILES))
    workspace.raw_by_path()
    upsert({"positive/1": b"first", "positive/new": b"new"})
    upsert({"positive/1": b"second"})
    assert read_contents_by_path(workspace.raw_by_path()) == read_contents_by_path(
        workspace.raw
    )
    workspace.raw.compact(except_last=1)
    assert read_contents_by_path(workspace.raw_by_path()) == FILES | {
        "positive/1": b"second",
        "positive/new": b"new",
    }
    assert get_files_from_later_writes(workspace.raw_by_path()) == {
        "positive/1": 2,
        "positive/new": 2,
    }
