import pytest

from hairline.llm import queries
from tests.llm.corpus import run_sql
from tests.support.tables import assert_same_rows

SQL_BY_QUERY = {
    queries.archive_round_trip: queries.ARCHIVED_PAGES_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.passage_removal: queries.KEPT_WORDS_SQL,
    queries.source_divergence: queries.SOURCE_DIVERGENCE_SQL,
}


@pytest.mark.parametrize("source", ["tables", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, source):
    data_dir = request.getfixturevalue(source)
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    result_df = query(spark, data_dir)

    assert result_df.columns == expected.column_names
    assert expected.num_rows or source == "empty_corpus"
    assert_same_rows(result_df, expected.to_pylist())
