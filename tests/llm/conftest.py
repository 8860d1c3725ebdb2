import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    documents,
    create_df,
    make_edge_case_documents,
    with_clashing_columns,
)

URLS = [
    None,
    "",
    "no scheme.net/",
    "x://NET/",
    "http://a.example.net/en/1",
    "http://example.net:80/en/",
    "a://org/fr",
]


def _write_corpus(spark, output_dir, rows):
    tables = {
        "documents": documents(
            spark, [(*row, [None, "a", "b"][i % 3]) for i, row in enumerate(rows)]
        ),
        "pages": create_df(
            spark,
            [
                (page_id and page_id + i, url, html)
                for page_id, html in rows
                for i, url in enumerate(URLS)
            ],
            "page_id bigint, url string, html string",
        ),
        "labels": create_df(
            spark,
            [(doc_id, None, 0) for doc_id, _ in rows],
            "doc_id bigint, quality int, toxic int",
        ),
        "embeddings": create_df(
            spark,
            [(doc_id, None) for doc_id, _ in rows],
            "vec_id bigint, embedding array<float>",
        ),
    }
    for name, df in tables.items():
        pq.write_table(
            with_clashing_columns(df, "toxic", "epoch").toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return _write_corpus(
        spark, tmp_path_factory.mktemp("odd-corpus"), make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [])
