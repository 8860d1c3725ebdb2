"""An append-only Parquet log keyed by unique id, used to deduplicate streams across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from hairline.runtime import (
    create_local_df,
    materialise,
    observe_metrics,
    parse_schema,
    cast_to_schema,
)
from hairline.sources.files import Location

IDS_PER_RANGE = 1 << 14

# Beyond this limit, id ranges wrap around and share partitions.
_MAX_PARTITIONS = 1 << 16
_PARTITION_LISTING_THRESHOLD = 64
# Each task commits its own files. Otherwise the next write would commit files left over from an interrupted one.
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": 2}


class IdLog:
    """A log partitioned by id range. A batch reads only the partitions for its own ids, regardless of history size.

    An interrupted append may leave a partial write; retrying append_new adds only the missing rows.
    Assumes a single writer.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        id_column: str,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        self.location = location
        self._schema = schema
        self._id_column = id_column
        self._range = expr(
            f"pmod({id_column} DIV {ids_per_range:d}, {_MAX_PARTITIONS})"
        )

    def read(self) -> DataFrame:
        return self._scan([self.location] if self.location.exists() else [])

    def around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that cover the ids in `df`."""
        partitions = {
            f"id_range={id_range}"
            for (id_range,) in df.select(self._range).distinct().collect()
        }
        if len(partitions) > _PARTITION_LISTING_THRESHOLD:
            partitions.intersection_update(self.location.names())
        else:
            partitions = {
                name for name in partitions if (self.location / name).exists()
            }
        return self._scan([self.location / name for name in sorted(partitions)])

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is not yet in the log."""
        if not self.location.exists():
            return df
        df = materialise(df)
        return df.join(self.around(df), self._id_column, "left_anti")

    def append(self, df: DataFrame) -> int:
        """Append the rows and return the row count. The caller must ensure that the ids are new."""
        output_df = (
            cast_to_schema(df, self._schema)
            .withColumn("id_range", self._range)
            .hint("rebalance", "id_range")
        )
        output_df, observation = observe_metrics(output_df, count=count("*"))
        output_df.write.options(**TASK_COMMIT_OPTIONS).parquet(
            self.location.path, "append", "id_range"
        )
        return observation.get["count"]

    def append_new(self, df: DataFrame) -> int:
        return self.append(self.unknown(df))

    def _scan(self, dirs: list[Location]) -> DataFrame:
        if not dirs:
            return create_local_df(self.location.spark, [], self._schema)
        df = self.location.spark.read.schema(self._schema).parquet(*map(str, dirs))
        return df.select(parse_schema(self._schema).names)
