"""The queue of flagged images, backed by catalog tables that can be queried with plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit, raise_error

from hairline.runtime import (
    materialise_join_side,
    observe_metrics,
    parse_schema,
    cast_to_schema,
    filter_by_key_range,
)
from hairline.sources.catalog import create_table_if_not_exists
from hairline.sources.files import Location
from hairline.sources.id_log import TASK_COMMIT_OPTIONS
from hairline.sources.queues import get_oldest_rows, decode_base64_uploads

_QUEUE_SCHEMA = "id bigint NOT NULL, image_data binary NOT NULL, label int NOT NULL, created_at timestamp, request_id bigint"
# Maps each table name suffix to its directory and schema. The first column is the primary key.
_TABLES_BY_SUFFIX = {
    "": ("rows", _QUEUE_SCHEMA),
    "_refused": (
        "refused",
        "request_id bigint NOT NULL, received_at timestamp, refusal string",
    ),
    "_promoted": ("promoted", "id bigint NOT NULL"),
}


class CatalogQueue:
    """A catalog-backed queue. Creates the following objects if missing and leaves existing ones unchanged:

    - NAME: every flagged image ever queued. request_id is set for rows that came from a request.
    - NAME_refused: rejected requests, with the rejection reason.
    - NAME_promoted: ids promoted to the raw dataset. The tables are append-only, so ids are never reused.
    - NAME_waiting: a view of the pending rows, from which promotion reads its batches.

    Assumes one writer at a time. An interrupted insert may leave a partial write; a retry adds only the missing rows.
    """

    def __init__(self, location: Location, name: str = "feedback_queue"):
        self.spark = location.spark
        self.location = location
        self.name = name
        options = ", ".join(
            f"'{option}' = '{value}'" for option, value in TASK_COMMIT_OPTIONS.items()
        )
        for suffix, (subdir, schema) in _TABLES_BY_SUFFIX.items():
            create_table_if_not_exists(
                name + suffix, location / subdir, schema, f"OPTIONS ({options})"
            )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name}_waiting AS "
            f"SELECT id, image_data, label, created_at FROM {name} ANTI JOIN {name}_promoted USING (id)"
        )

    def all_rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def refused(self) -> DataFrame:
        return self.spark.table(f"{self.name}_refused")

    def take_over(self, df: DataFrame) -> int:
        """Import another queue's rows with their original ids, skipping existing ones. Return the number inserted."""
        if (
            conflict := self.all_rows()
            .filter("request_id IS NOT NULL")
            .select("id")
            .join(df, "id", "left_semi")
            .first()
        ):
            raise ValueError(
                f"The id {conflict.id} has been given to a request meanwhile."
            )
        return self.insert(
            decode_base64_uploads(df).withColumn("request_id", lit(None))
        )

    def insert(self, df: DataFrame) -> int:
        return self._insert_new("", df)

    def refuse(self, requests: DataFrame) -> int:
        return self._insert_new("_refused", requests)

    def size(self) -> int:
        return self.read().count()

    def oldest(self, limit: int) -> DataFrame:
        return get_oldest_rows(self.read(), limit)

    def read(self) -> DataFrame:
        return self.spark.table(f"{self.name}_waiting")

    def delete(self, keys: DataFrame, tag: str = "") -> int:
        return self._insert_new("_promoted", keys)

    def _insert_new(self, suffix: str, df: DataFrame) -> int:
        """Insert the rows whose key is not yet in the table and return the number inserted.

        Keys are compared first to avoid shuffling image data. NOT NULL constraints are checked explicitly
        because Spark doesn't enforce them on Parquet.
        """
        name = self.name + suffix
        schema = _TABLES_BY_SUFFIX[suffix][1]
        df = cast_to_schema(df, schema)
        key = df.columns[0]
        existing_keys = filter_by_key_range(
            self.spark.table(name).select(key), df, key
        ).join(df.select(key), key, "left_semi")
        required = (field.name for field in parse_schema(schema) if not field.nullable)
        null_checks = {
            column: coalesce(column, raise_error(f"{column} must not be null."))
            for column in required
        }
        new_df = df.withColumns(null_checks).join(
            materialise_join_side(existing_keys), key, "left_anti"
        )
        new_df, observation = observe_metrics(new_df, count=count("*"))
        new_df.write.insertInto(name)
        return observation.get["count"]
