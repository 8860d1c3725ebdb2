import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from hairline.llm.queries import archive_round_trip
from hairline.llm.warc import _ArchiveReader, read_warc, resolve_revisits, write_warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    to_row_counter,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(uri, payload, level=6):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-target-uri:\r\n  {uri}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    rows = [
        (i, f"https://example.com/é/{i}", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, random_text(0, 60_000)], 100)
    ]
    rows += [(page_id, "u", "é" * 50) for page_id in (7, 3, None, 9, 9)] + [
        (i, None, "x" * 99) for i in (1, 2)
    ]
    rows += [(5, "", "a\r\n\r\nb" * 30)] * 2
    captured_at = datetime(2026, 3, 8, 5, tzinfo=UTC)
    pages_df = with_clashing_columns(
        create_df(spark, rows, PAGES_SCHEMA), "payload", "digest"
    )
    output_dir = tmp_path / "crawl 100%"
    assert write_warc(pages_df, str(output_dir), captured_at=captured_at) == len(rows)

    records_df = read_warc(spark, str(output_dir), split_bytes=3000)
    resolved_df = resolve_revisits(
        records_df, {"payload": col("payload"), "original": col("page_id")}
    )
    assert to_row_counter(resolved_df, "page_id", "url", "payload") == Counter(
        (i, u, (t or "").encode()) for i, u, t in rows
    )
    expected_revisits = Counter([(7, 3), (None, 3), (9, 3), (9, 3)])
    assert (
        to_row_counter(
            resolved_df.filter("record_type = 'revisit'"), "page_id", "original"
        )
        == expected_revisits
    )
    assert to_row_counter(
        records_df.filter("record_type = 'revisit'"), "payload", "captured_at"
    ) == {(b"", captured_at): 4}
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(rows)


def test_task_retries_do_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    pages_df = spark.range(40_000, numPartitions=2).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    assert (
        write_warc(pages_df.mapInArrow(fail_first_attempt, PAGES_SCHEMA), str(tmp_path))
        == 40_000
    )
    assert read_warc(spark, str(tmp_path)).selectExpr(
        "count(*)", "count(DISTINCT page_id)"
    ).first() == (40_000, 40_000)


def test_write_prevents_header_injection_and_rejects_existing_output(spark, tmp_path):
    pages_df = create_df(
        spark, [(1, "http://a/b c\r\nWARC-Type: revisit", "x")], PAGES_SCHEMA
    )
    write_warc(pages_df, str(tmp_path))
    expected = {("http://a/b%20c%0D%0AWARC-Type:%20revisit", "response"): 1}
    assert (
        to_row_counter(read_warc(spark, str(tmp_path)), "url", "record_type")
        == expected
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


@pytest.mark.parametrize("split_bytes", [997, 40_000, 1 << 20])
def test_nested_archives_and_gzip_magic_bytes_are_not_parsed_as_records(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    nested_members = [make_gzip_member("inner", rng.randbytes(3000)) for _ in range(50)]
    payloads = [
        b"",
        b"\x1f\x8b\x08" * 900,
        b"".join(nested_members),
        *(rng.randbytes(700) for _ in range(30)),
        nested_members[0],
    ]
    (tmp_path / "nested.warc.gz").write_bytes(
        b"".join(
            make_gzip_member(i, payload, level=0) for i, payload in enumerate(payloads)
        )
    )
    expected = Counter((str(i), payload) for i, payload in enumerate(payloads))
    assert (
        to_row_counter(read_warc(spark, str(tmp_path), split_bytes), "url", "payload")
        == expected
    )


def test_split_can_end_at_any_byte_offset(spark, tmp_path):
    members = [make_gzip_member(i, b"block") for i in range(3)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    expected = Counter((str(i), sum(map(len, members[:i]))) for i in range(3))
    assert (
        to_row_counter(read_warc(spark, str(tmp_path), split_bytes=1), "url", "offset")
        == expected
    )


@pytest.mark.parametrize("place", [0, 2500, -3])
def test_corrupt_archive_raises(spark, tmp_path, place):
    # Corrupt a synthetic archive by deleting one byte.
    archive = bytearray(
        b"".join(
            make_gzip_member(i, random.Random(i).randbytes(400)) for i in range(10)
        )
    )
    del archive[place]
    (tmp_path / "a.warc.gz").write_bytes(archive)
    with pytest.raises(Exception, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path), split_bytes=600).count()


def test_empty_table(spark, tmp_path):
    assert write_warc(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none")) == 0
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize(
    "start",
    [b"no archive", b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"],
)
def test_reader_fails_fast_when_gzip_member_is_not_a_single_record(start):
    stream = io.BytesIO(gzip.compress(start + random.Random(0).randbytes(1 << 20)))
    with pytest.raises(ValueError, match="damaged"):
        list(
            _ArchiveReader("one stream", stream, len(stream.getvalue())).records(0, 100)
        )
    assert stream.tell() < 1 << 15


def test_archive_round_trip_stores_duplicate_payloads_as_revisits(spark, tmp_path):
    htmls = [None, "", "é" * 49 + "x", "é" * 50, random_text(1, 50), random_text(2, 50)]
    pages = [
        (page_id, f"http://a.test/{page_id}", htmls[page_id % 7 % 6])
        for page_id in range(40, -5, -1)
    ]
    create_df(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected, first_id_by_payload = Counter(), {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        stored_as = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *stored_as
        ] += 1
    assert to_row_counter(archive_round_trip(spark, str(tmp_path))) == expected
