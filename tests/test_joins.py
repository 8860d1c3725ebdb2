from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from hairline.operators.joins import salted_join
from hairline.queries.feedback import feedback_backlog_drain
from hairline.runtime import create_local_df
from tests.support.settings import without_broadcasts

NUM_TASKS = 12


def to_row_counter(df):
    return Counter(df.collect())


def create_skewed_df(spark, count=30_000):
    """Create a skewed DataFrame where a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(count, numPartitions=NUM_TASKS).selectExpr(key_expr, "id")


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        (0, "hot"),
        (0, "hot too"),
        (None, "never"),
        (-1, "unused"),
        *((key, "cold") for key in range(1, 900)),
    ]
    return create_local_df(
        spark,
        ({"key": key, "value": value} for key, value in rows),
        "key bigint, value string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("count", [0, 6000])
def test_salted_join_matches_regular_join(spark, table, how, count):
    skewed_df = create_skewed_df(spark, count)
    expected_df = skewed_df.join(table, "key", how)
    assert to_row_counter(salted_join(skewed_df, table, "key", how)) == to_row_counter(
        expected_df
    )
    with without_broadcasts(spark, NUM_TASKS):
        joined_df = salted_join(skewed_df, table, "key", how)
        assert joined_df.columns == expected_df.columns and to_row_counter(
            joined_df
        ) == to_row_counter(expected_df)


def test_hot_and_null_keys_are_spread_across_partitions(spark, table):
    with without_broadcasts(spark, 4 * NUM_TASKS):
        joined_df = salted_join(create_skewed_df(spark), table, "key", "left").filter(
            "key IS NULL OR value = 'hot'"
        )
        partition_counts = to_row_counter(
            joined_df.select("key", spark_partition_id().alias("task"))
        )
    assert partition_counts.total() == 20_000 and max(partition_counts.values()) < 3400


def test_detects_hot_keys_from_sample_and_evaluates_input_once(spark, table):
    skewed_df = create_skewed_df(spark)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    with without_broadcasts(spark, 4 * NUM_TASKS):
        instrumented_df = skewed_df.mapInArrow(count_rows, skewed_df.schema)
        joined_df = salted_join(
            instrumented_df,
            table,
            "key",
            "left_semi",
            excerpt=skewed_df.sample(0.25, seed=1),
        )
        partition_counts = to_row_counter(
            joined_df.filter("key = 0").select(spark_partition_id())
        )
    assert rows_computed.value == 30_000
    assert partition_counts.total() == 10_000 and max(partition_counts.values()) < 3400


def test_table_with_large_uncompressed_size_is_not_broadcast(spark, tmp_path):
    def get_join_plan(value_length):
        path = str(tmp_path / str(value_length))
        spark.range(50_000).selectExpr(
            "id AS key", f"array(repeat('x', {value_length})) AS value"
        ).write.parquet(path)
        return (
            salted_join(create_skewed_df(spark), spark.read.parquet(path), "key")
            ._jdf.queryExecution()
            .toString()
        )

    assert "SortMergeJoin" in get_join_plan(
        4000
    ) and "SortMergeJoin" not in get_join_plan(4)


def test_backlog_drain_result_is_unchanged_without_broadcast_joins(spark, tables):
    expected = to_row_counter(feedback_backlog_drain(spark, tables))
    with without_broadcasts(spark):
        assert to_row_counter(feedback_backlog_drain(spark, tables)) == expected
