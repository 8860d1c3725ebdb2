"""Helpers for writing, reading and comparing test tables."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from hairline.sources.inputs import SCHEMAS
from hairline.sources.writers import get_current_snapshot

START_TIME = datetime(2026, 3, 8, 5, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def timestamp_at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def create_arrow_table(table_name, rows):
    """Build an Arrow table from tuples or dicts, using the schema of the named input table."""
    columns = (
        column.split()
        for column in SCHEMAS[table_name]
        .replace("string, string", "string,string")
        .split(", ")
    )
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows], schema
    )


def create_df(spark, table_name, rows):
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def to_file_rows(contents):
    return [
        (path, START_TIME, len(content), content) for path, content in contents.items()
    ]


def create_files_df(spark, contents):
    return create_df(spark, "raw_images", to_file_rows(contents))


def write_tables(folder, **rows):
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, rows.get(table_name, [])),
            Path(folder) / f"{table_name}.parquet",
        )
    return str(folder)


def write_files(folder, contents):
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)


def append_stream_file(folder, table_name, rows):
    """Append one Parquet part file to a streaming source directory."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def read_parquet_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_dicts(result):
    """Collect a DataFrame as dicts with UTC timestamps, or convert any other iterable to a list."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_by_key(result, *key_columns):
    rows = collect_dicts(result)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[column] for column in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def read_contents_by_path(table):
    return {
        path: row["content"]
        for path, row in collect_by_key(table.read(), "path").items()
    }


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            if table_path.stem in SCHEMAS:
                connection.read_parquet(
                    f"{table_path}/*.parquet"
                    if table_path.is_dir()
                    else str(table_path)
                ).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row):
    def normalize(value):
        return value.timestamp() if isinstance(value, datetime) else value

    values = [normalize(row[column]) for column in sorted(row)]
    non_float_values = [
        repr(normalize(row[column]))
        for column in sorted(row)
        if not isinstance(row[column], float)
    ]
    return non_float_values, repr(values)


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(collect_dicts(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        for column, value in expected_row.items():
            if isinstance(value, float) and math.isnan(value):
                assert math.isnan(actual_row[column]), (actual_row, expected_row)
            elif isinstance(value, float):
                assert actual_row[column] == pytest.approx(value, rel=1e-9, abs=1e-9), (
                    actual_row,
                    expected_row,
                )
            else:
                assert actual_row[column] == value, (actual_row, expected_row)


def read_output_lines(output, folder=""):
    """Read the lines of all part files in an output's current snapshot, optionally limited to one subfolder."""
    part_files = sorted(Path(get_current_snapshot(output).path, folder).rglob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(folder)).rglob("*")
        if path.is_file()
    }


@contextmanager
def stopped_at(target, attribute):
    """Inject a failure into `target.attribute` and assert that the block raises it."""
    with mock.patch.object(
        target, attribute, side_effect=RuntimeError("stopped for the test")
    ):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
