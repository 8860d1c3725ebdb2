"""Toxicity grading with cumulative-link ordinal regression.

Each text gets one score, a weighted sum of sparse features, and P(grade > k) = sigmoid(score - threshold k).
Weights are shared across grades. The features are length-normalised counts of discriminative words and prefixes,
which cover inflected forms. Weights are non-negative, so benign words cannot offset toxic ones.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, pmod

from hairline.llm.rows import unwrap_row, wrap_row
from hairline.llm.scratch import working_tables
from hairline.llm.text import (
    to_bytes_and_offsets,
    apply_text_batch_udf,
    apply_text_udf,
    position_weights,
    text_or_empty,
    from_bytes_and_offsets,
    to_utf8_bytes,
    window_hashes,
    word_hashes,
)
from hairline.operators.ranking import shuffle_key
from hairline.runtime import with_expensive_column

log = logging.getLogger(__name__)

MAX_EXAMPLES = 40_000

_PREFIX_LENGTHS = (4, 5, 6, 7)
_PUNCTUATION_AS_SPACE = np.where(
    np.isin(np.arange(256), list(string.punctuation.encode())), ord(" "), np.arange(256)
)
_PUNCTUATION_AS_SPACE = _PUNCTUATION_AS_SPACE.astype(np.uint8)
_TYPICAL_WORDS = 100
_DAMPING = 0.5
_SHINGLE_WEIGHTS = position_weights(5)
_MIN_TOXIC_TEXTS = 3
_MIN_LIFT = 3
_L1_PENALTY = 0.3
_TRAINING_STEPS = 400
_INITIAL_LEARNING_RATE = 0.5


class _TokenizedBatch:
    """The lowercased words of a batch of texts, dictionary-encoded against a per-batch vocabulary."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
        word_lists = pc.utf8_split_whitespace(
            from_bytes_and_offsets(_PUNCTUATION_AS_SPACE[data], offsets)
        )
        encoded = word_lists.flatten().dictionary_encode()
        lengths = word_lists.value_lengths().to_numpy()
        self.numbers = encoded.indices.to_numpy()
        self.rows = np.arange(len(texts)).repeat(lengths)
        # Leading and trailing whitespace produces empty words.
        non_empty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        self.damping = (
            1 + np.bincount(self.rows, non_empty, len(texts)) / _TYPICAL_WORDS
        ) ** -_DAMPING
        # A dot is the end-of-word marker: "mean." matches the exact word, while "mean" matches it as a prefix.
        end_marker = pa.scalar(".", pa.large_string())
        separator = pa.scalar("", pa.large_string())
        self._vocabulary = pc.binary_join_element_wise(
            encoded.dictionary, end_marker, separator
        )

    def terms(self) -> Iterator[pa.Array]:
        """Yield arrays aligned with the vocabulary: whole words, then prefixes, with null where a word is too short."""
        lengths = pc.utf8_length(self._vocabulary)
        yield pc.if_else(pc.greater(lengths, 1), self._vocabulary, None)
        for length in _PREFIX_LENGTHS:
            yield pc.if_else(
                pc.greater(lengths, length),
                pc.utf8_slice_codeunits(self._vocabulary, 0, length),
                None,
            )

    def counts(self, columns: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term counts in COO format (rows, columns, counts), given a column index or null per vocabulary word."""
        columns = columns.fill_null(-1).to_numpy()[self.numbers]
        has_column = columns >= 0
        packed_indices, counts = np.unique(
            self.rows[has_column] << 32 | columns[has_column], return_counts=True
        )
        return *np.divmod(packed_indices, 1 << 32), counts


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class SeverityModel:
    """Per-term weights and ascending thresholds, stored as JSON-serialisable values. Grade 0 is clean."""

    weights: dict[str, float]
    thresholds: list[float]

    def exceedances(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > k) as an array indexed by [text, k]."""
        words = _TokenizedBatch(texts)
        vocabulary = pa.array(list(self.weights), pa.large_string())
        weights = pa.array(self.weights.values(), pa.float64())
        word_scores = sum(
            weights.take(pc.index_in(terms, vocabulary)).fill_null(0).to_numpy()
            for terms in words.terms()
        )
        scores = (
            np.bincount(words.rows, word_scores[words.numbers], len(texts))
            * words.damping
        )
        return _sigmoid(scores[:, None] - np.array(self.thresholds))


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format, with a row per example and a column per term."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )


def fit_cumulative_link(
    features: SparseFeatures,
    grades: np.ndarray,
    sample_weights: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an L1 (lasso) penalty, using projected Adam.

    Thresholds are parameterised as the first threshold and the log of each gap, which keeps them in order.
    sample_weights defaults to 1 for every example.
    """
    n_terms = features.shape[1]
    max_grade = grades.max()
    sample_weights = np.ones(len(grades)) if sample_weights is None else sample_weights

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            params[:n_terms],
            np.append(params[n_terms], np.exp(params[n_terms + 1 :])).cumsum(),
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        """Compute the loss gradient, using P(grade) = sigmoid(upper - score) * sigmoid(score - lower) * (1 - exp(lower - upper))."""
        weights, thresholds = unpack_params(params)
        bounds = np.r_[-np.inf, thresholds, np.inf]
        scores = features.scores(weights)
        gaps = np.diff(thresholds)
        p_above, p_below = sample_weights * _sigmoid(
            np.stack([scores - bounds[grades + 1], bounds[grades] - scores])
        )
        weight_grad = np.bincount(
            features.columns,
            features.values * (p_above - p_below)[features.rows],
            n_terms,
        )
        threshold_grad = (
            np.bincount(grades, p_below)[1:] - np.bincount(grades, p_above)[:-1]
        )
        gap_grad = threshold_grad[::-1].cumsum()[::-1]
        gap_grad[1:] = (
            gap_grad[1:]
            + np.bincount(grades, sample_weights)[1:-1]
            * np.exp(-gaps)
            / np.expm1(-gaps)
        ) * gaps
        return np.append(weight_grad + _L1_PENALTY, gap_grad)

    params, first_moment, second_moment = np.zeros((3, n_terms + max_grade))
    step_sizes = (
        np.r_[np.ones(n_terms + 1), np.full(max_grade - 1, 0.1)]
        * _INITIAL_LEARNING_RATE
    )
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        params = params - step_sizes * (1 - step / _TRAINING_STEPS) * first_moment / (
            np.sqrt(second_moment) + 1e-9
        )
        params[:n_terms] = params[:n_terms].clip(min=0)
    return unpack_params(params)


def _sample_balanced_labels(
    labels: DataFrame, max_examples: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Sample up to max_examples // 2 ids per class (clean and toxic), downsampling first so that few rows are sorted.

    Also returns the class weights that restore the original class ratio, scaled so that the smaller weight is 1.
    """
    valid_labels = (
        labels.filter("id IS NOT NULL AND grade >= 0")
        .groupBy("id")
        .agg(F.max("grade").alias("grade"))
    )
    sample_key = shuffle_key("toxicity", seed, "id")
    max_per_class = max_examples // 2
    class_filters = (col("grade") == 0, col("grade") > 0)
    counts = valid_labels.agg(*map(count_if, class_filters)).first()
    clean, toxic = (
        valid_labels.filter(
            in_class & (pmod(sample_key, count + 1) < 2 * max_per_class)
        )
        .orderBy(sample_key)
        .limit(max_per_class)
        for in_class, count in zip(class_filters, counts)
    )
    class_weights = np.maximum(counts, max_per_class)
    return clean.union(toxic), class_weights / class_weights.min()


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep one text per MinHash and grade. Otherwise every word of a heavily duplicated text would look discriminative."""

    def compute_minhash(text: bytes) -> int:
        hashes = word_hashes(text.split() or [b""])
        return int(
            window_hashes(hashes, _SHINGLE_WEIGHTS[: len(hashes)]).view(np.int64).min()
        )

    minhash = apply_text_udf(
        "lowest_shingle", compute_minhash, "bigint", to_utf8_bytes("text")
    )
    return (
        examples.withColumn("family", minhash)
        .groupBy("family", "grade")
        .agg(F.min("text").alias("text"))
    )


def _select_discriminative_terms(examples: DataFrame) -> pa.Array:
    """Return all terms that are much more frequent in toxic examples than in clean ones, most discriminative first."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _TokenizedBatch(batch["text"])
            is_toxic = batch["grade"].to_numpy() > 0
            for terms in map(pc.dictionary_encode, words.terms()):
                rows, columns, _ = words.counts(terms.indices)
                counts = np.bincount(
                    2 * columns + is_toxic[rows], minlength=2 * len(terms.dictionary)
                )
                clean, toxic = counts.reshape(-1, 2).T
                yield pa.record_batch(
                    [terms.dictionary.cast(pa.string()), clean, toxic],
                    ["term", "clean", "toxic"],
                )

    n_clean, n_toxic = examples.selectExpr(
        "count_if(grade = 0)", "count_if(grade > 0)"
    ).first()
    lift = col("toxic") / (n_toxic + 1) / ((col("clean") + 0.5) / (n_clean + 1))
    selected_terms = (
        examples.mapInArrow(
            count_document_frequencies, "term string, clean bigint, toxic bigint"
        )
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter((col("toxic") >= _MIN_TOXIC_TEXTS) & (lift >= _MIN_LIFT))
        .orderBy(desc(col("toxic") * F.log(lift)), "term")
    )
    return selected_terms.toArrow()["term"].combine_chunks().cast(pa.large_string())


def _features(
    examples: DataFrame, vocabulary: pa.Array
) -> tuple[SparseFeatures, np.ndarray]:
    def vectorize(texts: pa.Array) -> list[tuple]:
        words = _TokenizedBatch(texts)
        rows, columns, counts = np.hstack(
            [words.counts(pc.index_in(terms, vocabulary)) for terms in words.terms()]
        )
        order = np.argsort(rows, kind="stable")
        starts = rows[order].searchsorted(np.arange(1, len(texts)))
        entries = columns.astype(np.int32), (counts * words.damping[rows]).astype(
            np.float32
        )
        return list(zip(*(np.split(values[order], starts) for values in entries)))

    vectors = apply_text_batch_udf(
        "features", vectorize, "columns array<int>, values array<float>", col("text")
    )
    table = (
        examples.select("family", "grade", vectors.alias("cells"))
        .toArrow()
        .sort_by("family")
        .flatten()
    )
    columns, values = (
        table[name].combine_chunks() for name in ("cells.columns", "cells.values")
    )
    coo_arrays = (
        array.to_numpy()
        for array in (
            columns.value_parent_indices(),
            columns.flatten(),
            values.flatten(),
        )
    )
    return (
        SparseFeatures(*coo_arrays, (len(table), len(vocabulary))),
        table["grade"].to_numpy(),
    )


def _assign_severity_grades(
    features: SparseFeatures,
    binary_labels: np.ndarray,
    sample_weights: np.ndarray,
    n_grades: int,
) -> np.ndarray:
    """Score the toxic examples with a binary model and bin them by quantile into equal-sized grades."""
    scores = features.scores(
        fit_cumulative_link(features, binary_labels, sample_weights)[0]
    )
    bin_edges = np.quantile(
        scores[binary_labels > 0], np.arange(1, n_grades) / n_grades
    )
    return binary_labels * (1 + np.unique(bin_edges).searchsorted(scores))


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str,
    *,
    flag_grades: int = 3,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Train a severity model from ordinal document labels, where 0 is clean and higher grades are more toxic.

    If the labels are binary (0 or 1), the toxic documents are binned by score into flag_grades grades. The model is
    fitted on at most max_examples labelled documents, at most half of them clean, reweighted to the original class
    ratio. Near-duplicates are dropped within each grade. Term selection and feature extraction run in Spark; only
    the sparse feature matrix is collected to the driver, not the texts.

    Labels with a null id, a null or negative grade, or no matching document are ignored. If an id has several labels,
    the highest is used. If either class is missing, logs a warning and returns a model that grades everything as clean.
    """
    labels = labels.select(id_column, col(grade_column).cast("int")).toDF("id", "grade")
    sample, class_weights = _sample_balanced_labels(labels, max_examples, seed)
    texts = docs.select(id_column, text_or_empty(text_column)).toDF("id", "text")
    labelled_texts = (
        texts.join(broadcast(sample), "id")
        .groupBy("id", "grade")
        .agg(F.max("text").alias("text"))
    )
    with working_tables(docs.sparkSession) as store:
        examples = store(_drop_near_duplicates(labelled_texts))
        terms = _select_discriminative_terms(examples)
        features, grades = _features(examples, terms)
    if grades.all() or not grades.any():
        log.warning(
            "The labels don't have both clean and toxic examples, so every document will count as clean."
        )
        return SeverityModel({}, [])
    sample_weights = class_weights[np.sign(grades)]
    if grades.max() == 1:
        grades = _assign_severity_grades(features, grades, sample_weights, flag_grades)
    weights, thresholds = fit_cumulative_link(features, grades, sample_weights)
    nonzero_weights = {
        term: weight
        for term, weight in zip(terms.to_pylist(), weights.tolist())
        if weight
    }
    return SeverityModel(nonzero_weights, thresholds.tolist())


def with_severity(
    docs: DataFrame, model: SeverityModel, text_column: str = "text"
) -> DataFrame:
    """Add the columns severity (expected grade), grade (median grade) and toxic (grade > 0).

    Each text is scored in full and independently, so duplicate rows get the same result. A null or empty text gets
    the minimum severity. A probability of exactly 0.5 resolves to the lower grade. Existing columns with the same
    names are overwritten, and empty input returns no rows.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        exceedances = model.exceedances(texts)
        columns = [
            exceedances.sum(axis=1),
            (exceedances > 0.5).sum(axis=1, dtype=np.int32),
        ]
        return pa.StructArray.from_arrays(columns, ["severity", "grade"])

    prediction = apply_text_batch_udf(
        "severity",
        predict_batch,
        "severity double, grade int",
        text_or_empty(f"row.{text_column}"),
    )
    new_columns = {
        "severity": col("graded.severity"),
        "grade": col("graded.grade"),
        "toxic": col("graded.grade") > 0,
    }
    return unwrap_row(
        with_expensive_column(wrap_row(docs), "graded", prediction), new_columns
    )
