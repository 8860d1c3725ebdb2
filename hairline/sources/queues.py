"""The queue of flagged images, backed by a Parquet table or the service's relational database."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col
from pyspark.sql.types import StringType

from hairline.functions.encoding import from_base64
from hairline.runtime import get_jvm_class, filter_by_key_range
from hairline.sources.files import Location
from hairline.sources.id_log import IdLog
from hairline.sources.inputs import SCHEMAS
from hairline.sources.table import Table


class Queue(Protocol):
    """The queue interface required by the promotion job."""

    def size(self) -> int: ...

    def oldest(self, limit: int) -> DataFrame:
        """Return id, label and created_at of the oldest rows, ordered by created_at (nulls last), then id."""

    def read(self) -> DataFrame:
        """Return id, image_data, label and created_at. Filters on id are pushed down to the data source."""

    def delete(self, keys: DataFrame, tag: str = "") -> int:
        """Delete the given ids. The operation is atomic and idempotent."""


def decode_base64_uploads(df: DataFrame) -> DataFrame:
    """Decode uploads stored as base64 text. Invalid base64 is kept as bytes and fails image validation later."""
    if not isinstance(df.schema["image_data"].dataType, StringType):
        return df
    encoded = col("image_data")
    return df.withColumn(
        "image_data", coalesce(from_base64(encoded), encoded.cast("binary"))
    )


def get_oldest_rows(queue: DataFrame, limit: int) -> DataFrame:
    return (
        queue.drop("image_data")
        .orderBy(asc_nulls_last("created_at"), "id")
        .limit(limit)
    )


class TableQueue(Table):
    def __init__(self, location: Location, base: DataFrame | None = None):
        base = None if base is None else decode_base64_uploads(base)
        super().__init__(location, SCHEMAS["feedback_images"], ["id"], base=base)
        self._departed = IdLog(location / "departed", "id bigint", "id")

    def size(self) -> int:
        return self.read().count()

    def oldest(self, limit: int) -> DataFrame:
        return get_oldest_rows(self.read(), limit)

    def append_new(self, df: DataFrame) -> int:
        """Enqueue the rows, skipping ids that are already queued or were previously deleted."""
        if self.exists():
            queued_ids = filter_by_key_range(self.read().select("id"), df, "id")
            df = self._departed.unknown(df).join(queued_ids, "id", "left_anti")
        return self.append(decode_base64_uploads(df))

    def delete(self, keys: DataFrame, tag: str = "") -> int:
        """Log the ids before deleting them, so append_new always finds each id in either the queue or the log."""
        self._departed.append_new(keys.select("id"))
        return super().delete(keys, tag)


class DatabaseQueue:
    """A queue backed by the service's table over JDBC. Counts, sorts and limits are pushed down to the database."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = "feedback_images",
        time_column: str = "timestamp",
        properties: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._url = url
        self._table = table
        self._time_column = time_column
        self._properties = dict(properties or {})

    def _select(self, query: str) -> DataFrame:
        df = self._spark.read.jdbc(
            self._url, f"({query}) selected", properties=self._properties
        )
        return df.withColumnRenamed(self._time_column, "created_at")

    def size(self) -> int:
        return (
            self._select(f'SELECT COUNT(*) AS "queued" FROM {self._table}')
            .first()
            .queued
        )

    def oldest(self, limit: int) -> DataFrame:
        return self._select(
            f'SELECT "id", "label", "{self._time_column}" FROM {self._table} '
            f'ORDER BY "{self._time_column}" NULLS LAST, "id" FETCH FIRST {limit:d} ROWS ONLY'
        )

    def read(self) -> DataFrame:
        df = self._select(
            f'SELECT "id", "image_data", "label", "{self._time_column}" FROM {self._table}'
        )
        return decode_base64_uploads(df)

    def append(self, df: DataFrame) -> None:
        """Insert the rows, creating the table if it doesn't exist."""
        output_df = df.select(
            "id", "image_data", "label", col("created_at").alias(self._time_column)
        )
        output_df.write.jdbc(
            self._url, self._table, mode="append", properties=self._properties
        )

    def delete(self, keys: DataFrame, tag: str = "") -> int:
        """Delete a batch of ids in one transaction. Runs on the driver because a transaction can't span connections."""
        properties = get_jvm_class("java.util.Properties")()
        properties.putAll(self._properties)
        with closing(
            get_jvm_class("java.sql.DriverManager").getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                deleted_count = self._delete_ids(
                    connection, [row.id for row in keys.select("id").collect()]
                )
            except Exception:
                connection.rollback()
                raise
            connection.commit()
        return deleted_count

    def _delete_ids(
        self, connection, ids: list[int], ids_per_statement: int = 1000
    ) -> int:
        with closing(connection.createStatement()) as statement:
            chunks = (
                ids[start : start + ids_per_statement]
                for start in range(0, len(ids), ids_per_statement)
            )
            return sum(
                statement.executeUpdate(
                    f'DELETE FROM {self._table} WHERE "id" IN ({", ".join(map(str, chunk))})'
                )
                for chunk in chunks
            )
