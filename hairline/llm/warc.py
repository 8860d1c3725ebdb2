"""Read and write WARC archives in which each record is a separate gzip member.

These files are splittable without an index. Each task scans its byte range for the gzip magic number,
validates candidate offsets by decoding them, and reads the records that start in its range.

Tasks access archives through Arrow file systems: a mounted directory, S3, GCS, Azure, or HDFS with libhdfs.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    nullif,
    octet_length,
    sequence,
    sha2,
    struct,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from hairline.llm.rows import unwrap_row, wrap_row
from hairline.llm.scratch import stored, working_tables
from hairline.operators.joins import salted_join
from hairline.runtime import parse_schema, configure_for_large_rows
from hairline.sources.files import Location

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 32 << 20

# The gzip member signature, the WARC version line, and the ISO 28500 revisit profile.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\r\n")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = "file string, offset bigint, headers map<string, string>, http_headers string, payload binary"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _serialize_record(page: dict, date: str) -> bytes:
    """Serialize a page (page_id, url, payload, digest, original_id) as a response, or a revisit if original_id is set."""
    is_revisit = page["original_id"] is not None
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = (
        http_headers.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original_id"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    *,
    captured_at: datetime | None = None,
    compression_level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> int:
    """Write one record per row to a new directory, with one archive per task, and return the record count.

    Payloads of at least min_revisit_bytes are deduplicated: the row with the smallest id is written as a response
    and the others as revisits. Rows tied for that id are all responses; null ids sort last. A null payload is written
    as empty, a null id or URL omits its header, and spaces and control characters in URLs are percent-encoded.

    Each archive is written to a temporary file and renamed when complete, so a retried task overwrites its own
    output. The _SUCCESS marker is written last.
    """
    spark = pages_df.sparkSession
    configure_for_large_rows(spark)
    output = Location(spark, output_dir)
    if output.names():
        raise FileExistsError(f"{output_dir} is not empty.")
    uri = output.address()
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, path = _resolve_filesystem(uri)
        fs.create_dir(path)
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        count = 0
        with fs.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as archive:
            for batch in chain([first_batch], batches):
                count += len(batch)
                for page in batch.to_pylist():
                    archive.write(
                        gzip.compress(
                            _serialize_record(page, date), compression_level, mtime=0
                        )
                    )
        fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz")
        yield pa.record_batch({"records": [count]})

    payload = coalesce(col(payload_column).cast("binary"), lit(b""))
    df = pages_df.select(
        col(id_column).cast("bigint"), url_column, payload, sha2(payload, 256)
    )
    df = df.toDF("page_id", "url", "payload", "digest")
    large_df = df.where(octet_length("payload") >= min_revisit_bytes)
    originals_df = large_df.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("copies")
    )
    with working_tables(spark) as materialize:
        records_df = salted_join(
            df,
            materialize(originals_df.where("copies > 1").drop("copies")),
            "digest",
            "left",
        )
        records_df = records_df.withColumn(
            "original_id", nullif("original_id", "page_id")
        )
        (total,) = (
            records_df.mapInArrow(write_partition, "records bigint")
            .agg(zeroifnull(F.sum("records")))
            .first()
        )
    (output / "_SUCCESS").write()
    return total


class _GzipMember(NamedTuple):
    end: int
    headers: dict[str, str]
    block: bytes


def _parse_headers(header_bytes: bytes) -> dict[str, str] | None:
    """Parse WARC header fields. Return None if the version line or Content-Length is missing or invalid."""
    if not (version := _VERSION_LINE.match(header_bytes)):
        return None
    lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes[version.end() :].decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    return headers if headers.get("content-length", "").isdecimal() else None


def _parse_single_record(
    chunks: Iterator[bytes],
) -> tuple[dict[str, str], bytes] | None:
    """Parse exactly one record into its headers and content block. Stop early and return None on any other input."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if _BLANK_LINE in buffer or not b"WARC/".startswith(buffer[:5]):
            break
    header_bytes, _, rest = bytes(buffer).partition(_BLANK_LINE)
    if not (headers := _parse_headers(header_bytes)):
        return None
    block_chunks = []
    remaining = int(headers["content-length"])
    for chunk in chain([rest], chunks):
        if chunk[remaining:].strip():
            return None
        block_chunks.append(chunk[:remaining])
        remaining -= len(block_chunks[-1])
    return None if remaining else (headers, b"".join(block_chunks))


class _ArchiveReader:
    def __init__(self, name: str, file: BinaryIO, size: int):
        self._name = name
        self._file = file
        self._size = size

    def _member(self, offset: int) -> _GzipMember | None:
        """Read the gzip member at offset. Return None unless it exists, passes its checksum and holds one record."""
        self._file.seek(offset)
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)

        def decompress_chunks() -> Iterator[bytes]:
            nonlocal offset
            while not decompressor.eof and (
                compressed := self._file.read1(_READ_BYTES)
            ):
                offset += len(compressed)
                yield decompressor.decompress(compressed)

        try:
            record = _parse_single_record(decompress_chunks())
        except zlib.error:
            return None
        return (
            _GzipMember(offset - len(decompressor.unused_data), *record)
            if record and decompressor.eof
            else None
        )

    def _starts_record(self, offset: int) -> bool:
        """Check whether offset is a top-level record boundary.

        A payload may itself be an archive whose members deflate stores verbatim. To rule out these false positives,
        valid members must continue past the maximum stored block size or to the end of the file.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end and (member := self._member(offset)):
            offset = member.end
        return offset >= lookahead_end

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _READ_BYTES):
            self._file.seek(offset)
            chunk = self._file.read(
                min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
            )

    def records(self, start: int, end: int) -> Iterator[dict]:
        """Yield the records that start in the byte range [start, end), even if they extend past it."""
        offset = start and next(
            filter(self._starts_record, self._candidates(start, end)), self._size
        )
        while offset < end and (member := self._member(offset)):
            http_headers, payload = None, member.block
            if member.headers.get("content-type", "").startswith("application/http"):
                header_bytes, _, payload = member.block.partition(_BLANK_LINE)
                http_headers = header_bytes.decode("latin-1")
            position = {"file": self._name, "offset": offset}
            yield position | {
                "headers": member.headers,
                "http_headers": http_headers,
                "payload": payload,
            }
            offset = member.end
        # The next split would silently skip a record closely followed by corrupt data, so raise the error here.
        if not self._starts_record(offset):
            raise ValueError(f"{self._name} is damaged at or soon after byte {offset}.")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the .warc.gz files at or below a path, one row per record. The result is independent of split_bytes.

    The columns are file, offset, headers (keyed by lower-case name), http_headers, payload, record_id, record_type,
    url, captured_at, refers_to and page_id. Missing headers are null, and an empty file or directory yields no rows.
    Payloads retain any content or transfer encoding. Corrupt data raises an error with the file name and byte offset.
    """
    schema = to_arrow_schema(parse_schema(_RECORD_SCHEMA))

    def iter_records(split_batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split in chain.from_iterable(batch.to_pylist() for batch in split_batches):
            fs, file_path = _resolve_filesystem(split["path"])
            with io.BufferedReader(fs.open_input_file(file_path), _BATCH_BYTES) as file:
                end = min(split["start"] + split_bytes, split["length"])
                yield from _ArchiveReader(split["path"], file, split["length"]).records(
                    split["start"], end
                )

    def read_partition(
        split_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch, batch_bytes = [], 0
        for record in iter_records(split_batches):
            batch.append(record)
            batch_bytes += len(record["payload"]) + _READ_BYTES
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(batch, schema)
                batch, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(batch, schema)

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name))

    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits_df = files_df.where("length > 0").select(
        "path", "length", explode(split_offsets).alias("start")
    )
    num_splits, total_bytes = splits_df.agg(
        F.count("*"), F.sum(when(col("start") == 0, col("length")))
    ).first()
    num_partitions = (
        min(
            num_splits,
            max(spark.sparkContext.defaultParallelism, total_bytes // split_bytes),
        )
        if num_splits
        else 1
    )
    header_columns = {
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "url": get_header("warc-target-uri"),
        "captured_at": get_header("warc-date").try_cast("timestamp"),
        "refers_to": get_header("warc-refers-to"),
        "page_id": get_header("page-id").try_cast("bigint"),
    }
    return (
        splits_df.repartition(num_partitions)
        .mapInArrow(read_partition, _RECORD_SCHEMA)
        .withColumns(header_columns)
    )


def resolve_revisits(records_df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns computed from each record or, for a revisit, from the referenced record (null if it is missing).

    The input is scanned twice. Prefer digests to full payloads where possible.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    own_values = struct(*(column.alias(name) for name, column in columns.items()))
    join_key = when(is_revisit, col("refers_to")).otherwise(col("record_id"))
    wrapped_df = wrap_row(records_df, revisit=is_revisit, own=own_values, key=join_key)
    originals_df = wrapped_df.where("NOT revisit").join(
        wrapped_df.where("revisit").select("key").distinct(), "key"
    )
    originals_df = stored(
        originals_df.dropDuplicates(["key"]).select("key", col("own").alias("original"))
    )
    resolved = when(col("revisit"), col("original")).otherwise(col("own"))
    return unwrap_row(
        salted_join(wrapped_df, originals_df, "key", "left"),
        {name: resolved[name] for name in columns},
    )
