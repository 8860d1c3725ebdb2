"""Join helpers for data with heavily skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from hairline.runtime import (
    MAX_BROADCAST_BYTES,
    get_input_bytes,
    materialise,
    total_bytes,
)

_SAMPLES_PER_TASK = 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _is_broadcastable(df: DataFrame) -> bool:
    """Check both on-disk and uncompressed size, since small files can decompress to any size."""
    if get_input_bytes(df) > df.sparkSession._jconf.autoBroadcastJoinThreshold():
        return False
    string_df = df.select([df[name].cast("string") for name in df.columns])
    return string_df.agg(total_bytes(df.columns)).first()[0] <= MAX_BROADCAST_BYTES


def _hot_keys(df: DataFrame, join_key: str) -> DataFrame:
    """Return each hot_key and the estimated number of tasks its rows would fill, as `shares`.

    The number of hot keys is roughly bounded by the number of shuffle partitions.
    """
    fraction = min(
        1.0,
        _SAMPLES_PER_TASK
        * get_shuffle_partitions(df.sparkSession)
        / max(df.count(), 1),
    )
    sample_df = df.select(col(join_key).alias("hot_key")).sample(fraction, seed=0)
    n_salts = ceil(count("*") / _SAMPLES_PER_TASK).cast("int")
    return materialise(
        sample_df.groupBy("hot_key").agg(n_salts.alias("shares")).filter("shares > 1")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    excerpt: DataFrame | None = None,
) -> DataFrame:
    """Join to a file-backed lookup table, salting hot keys to avoid skew. Supports inner, left and left_semi.

    The lookup table is broadcast if it is small both on disk and uncompressed. Otherwise hot keys are detected
    by sampling, which does not affect the result. Their rows are salted across several tasks, and the matching
    lookup rows are replicated per salt. The salt is derived from the input partition ID, so retries are deterministic.

    Sampling scans `df` two extra times. If it is expensive to compute, pass a random subset as `excerpt` to
    sample from instead.
    """
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    hot_keys_df = broadcast(_hot_keys(df if excerpt is None else excerpt, join_key))
    df, lookup_df = (
        side.join(hot_keys_df, col(join_key).eqNullSafe(col("hot_key")), "left")
        for side in (df, lookup_df)
    )
    n_salts = coalesce("shares", lit(1))
    salted_df = df.withColumn("salt", spark_partition_id() % n_salts).drop(
        *hot_keys_df.columns
    )
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    ).drop(*hot_keys_df.columns)
    return salted_df.join(replicated_df.hint("merge"), [join_key, "salt"], how).drop(
        "salt"
    )
