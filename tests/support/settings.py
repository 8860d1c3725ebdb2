"""Session settings that make Spark plan queries on small tables as it would on large ones."""

from contextlib import contextmanager

from hairline.runtime import session_settings


@contextmanager
def without_broadcasts(spark, tasks=3):
    """Disable automatic broadcast joins, AQE skew handling and coalescing, and use `tasks` shuffle partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": str(tasks),
    }
    with session_settings(spark, settings):
        yield
