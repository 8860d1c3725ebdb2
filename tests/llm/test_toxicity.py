"""Tests for toxicity scoring. Words beginning with "zorg" are synthetic placeholders for abusive terms."""

import math
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from hairline.llm.queries import read_table, severity_model, toxicity_grades
from hairline.llm.toxicity import (
    SparseFeatures,
    SeverityModel,
    fit_cumulative_link,
    train_severity_model,
    with_severity,
)
from tests.llm.corpus import (
    documents,
    create_df,
    make_edge_case_documents,
    to_row_counter,
    with_clashing_columns,
    random_words,
)
from tests.support.tables import collect_by_key, collect_dicts, read_parquet_rows

LABELS_SCHEMA = "doc_id bigint, severity int"


def make_text_with_severity(seed, grade):
    toxic_words = [
        f"Zorg{suffix}!" for suffix in random_words(~seed, (0, 2, 5, 9)[grade])
    ]
    return " ".join(
        random.Random(seed).sample(
            random_words(seed, 60 - len(toxic_words)) + toxic_words, 60
        )
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.0, 1.0, 0.5])
    thresholds = np.array([1.0, 2.0, 4.0])
    features = rng.poisson(0.6, (20_000, 4))
    grades = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        SparseFeatures(*features.nonzero(), features[features > 0], features.shape),
        grades,
    )
    assert np.concatenate(fitted) == pytest.approx(
        np.append(weights, thresholds), abs=0.1
    )


def test_predicts_grades_for_unseen_texts_despite_edge_case_labels(spark):
    docs_df = documents(
        spark,
        [
            *((i, make_text_with_severity(i, i % 4)) for i in range(400)),
            *make_edge_case_documents(),
        ],
    )
    labels = [(i, i % 4) for i in range(300)] + [(i, 0) for i in range(998, 1009)]
    labels += [(None, 3), (0, None), (4, -1), (3, 0), (777, 2)]
    model = train_severity_model(
        with_clashing_columns(docs_df, "grade"),
        create_df(spark, labels, LABELS_SCHEMA),
        "severity",
    )
    assert model.thresholds == sorted(model.thresholds) and len(model.thresholds) == 3
    for row in collect_dicts(
        with_severity(docs_df.filter("doc_id BETWEEN 300 AND 399"), model)
    ):
        assert (row["grade"], row["toxic"]) == (
            row["doc_id"] % 4,
            row["doc_id"] % 4 > 0,
        )
        assert row["severity"] == pytest.approx(row["grade"], abs=0.2)


def test_holdout_recall_and_false_positive_rate(spark, large_tables):
    docs_df, labels_df = (
        read_table(spark, large_tables, name) for name in ("documents", "labels")
    )
    is_holdout = pmod(F.hash("doc_id"), 4) == 0
    model = train_severity_model(docs_df, labels_df.filter(~is_holdout), "toxic")
    holdout_df = docs_df.join(
        labels_df.filter(is_holdout).selectExpr("doc_id", "toxic = 1 AS flagged"),
        "doc_id",
    )
    confusion_matrix = to_row_counter(
        with_severity(holdout_df, model), "flagged", "toxic"
    )
    assert confusion_matrix[True, True] > 0.93 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert confusion_matrix[False, True] < 0.01 * confusion_matrix[False, False]


def test_expected_severity_of_edge_case_rows(spark):
    model = SeverityModel({"zorg": 3.0, "ugh.": 1.0}, [0.0, 2.0])
    rows = [*make_edge_case_documents(), (1, "ZORGISH,ugh " + "ughs " * 297 + "end")]
    scored_df = with_severity(
        with_clashing_columns(documents(spark, rows), "toxic", "graded"), model
    )
    assert scored_df.columns.count("toxic") == 1 and scored_df.count() == len(rows)
    for row in collect_dicts(scored_df):
        expected = (0.880797 + 0.5, 1) if row["doc_id"] == 1 else (0.5 + 0.119203, 0)
        assert (row["severity"], row["grade"]) == pytest.approx(expected)


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)], [(1, 1)]], ids=["none", "only clean", "only toxic"]
)
def test_predicts_clean_when_training_data_is_missing_a_class(spark, caplog, labels):
    docs_df = documents(spark, [(1, "zorg zorg")])
    model = train_severity_model(
        docs_df, create_df(spark, labels, LABELS_SCHEMA), "severity"
    )
    assert to_row_counter(
        with_severity(docs_df, model), "severity", "grade", "toxic"
    ) == {(0, 0, False): 1}
    assert with_severity(documents(spark, []), model).count() == 0
    assert "every document will count as clean" in caplog.text


def test_model_retains_thousands_of_predictive_terms(spark):
    """Each toxic text has one synthetic three-letter word, and different words share no term features."""
    toxic_words = [
        a + b + c
        for a in "qxzj"
        for b in string.ascii_lowercase
        for c in string.ascii_lowercase
    ]
    texts = [f"{word} {number}" for word in toxic_words for number in range(4)]
    labels = [1] * len(texts) + [0] * 15_000
    texts += [f"{number} {number % 4}" for number in range(15_000)]
    docs_df = documents(spark, enumerate(texts))
    model = train_severity_model(
        docs_df, create_df(spark, enumerate(labels), LABELS_SCHEMA), "severity"
    )
    scored_df = with_severity(
        documents(spark, enumerate([*toxic_words, "kind"])), model
    )
    assert [row.text for row in scored_df.filter("NOT toxic").collect()] == ["kind"]


def test_downsampling_clean_labels_preserves_base_rate(spark):
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", "'text ' || conv(id, 10, 36) AS text"
    )
    labels_df = spark.range(4000).selectExpr(
        "id AS doc_id", "int(id % 20 = 0) AS severity"
    )
    for max_examples in (8000, 300):
        model = train_severity_model(
            docs_df, labels_df, "severity", max_examples=max_examples
        )
        assert model.thresholds[0] == pytest.approx(math.log(19), abs=0.02)


def test_query_matches_model_formula(spark, tables):
    model = severity_model(spark, tables)
    scored_by_id = collect_by_key(toxicity_grades(spark, tables), "doc_id")
    for doc in read_parquet_rows(tables, "documents"):
        words = re.findall(
            rf"[^\s{re.escape(string.punctuation)}]+", doc["text"].lower()
        )
        terms = [
            term
            for word in words
            for term in (
                f"{word}.",
                *(word[:n] for n in range(4, min(len(word), 7) + 1)),
            )
        ]
        score = sum(model.weights.get(term, 0) for term in terms) / math.sqrt(
            1 + len(words) / 100
        )
        probabilities = [
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        ]
        row = scored_by_id.pop(doc["doc_id"])
        assert (row["severity"], row["grade"]) == pytest.approx(
            (sum(probabilities), sum(p > 0.5 for p in probabilities))
        )
    assert not scored_by_id
