import pytest
from pyspark.sql.functions import col, lit

from hairline.llm import queries
from hairline.runtime import materialise
from tests.llm.corpus import to_row_counter
from tests.support.settings import without_broadcasts


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.archive_round_trip,
        queries.url_verdicts,
        queries.personal_data_report,
        queries.simhash_groups,
        queries.embedding_groups,
        queries.passage_removal,
    ],
)
def test_salting_all_duplicate_join_keys_preserves_results(
    spark, tiny_tables, monkeypatch, query
):
    expected = to_row_counter(query(spark, tiny_tables))

    def find_duplicate_keys(df, key):
        counts_df = df.groupBy(col(key).alias("hot_key")).count().filter("count > 1")
        return materialise(counts_df.select("hot_key", lit(3).alias("shares")))

    monkeypatch.setattr("hairline.operators.joins._hot_keys", find_duplicate_keys)
    with without_broadcasts(spark):
        assert to_row_counter(query(spark, tiny_tables)) == expected
