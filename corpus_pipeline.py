"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where sf_dir is the directory of input tables. Its output is materialized as
Parquet and read back as the next stage's docs. Every stage except the last preserves its input columns.

All stages process the full text without truncation, return an empty result for empty input, and accept extra columns
with any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from hairline.llm import personal_data, queries, simhash, toxicity
from hairline.llm.rows import wrap_row
from hairline.llm.scratch import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    Null and empty texts get the lowest severity. Duplicate rows are kept or dropped together, and a probability of
    exactly 0.5 counts as non-toxic.
    """
    scored_df = toxicity.with_severity(
        wrap_row(docs), queries.severity_model(spark, sf_dir), "row.text"
    )
    return scored_df.filter("NOT toxic").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near duplicates.

    All texts with no words, including nulls, form one cluster. Exact duplicate rows are reduced to one. Null ids sort
    last, and ties on id are broken by a hash of the text.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update n_chars for the redacted rows.

    Null and empty texts are unchanged, and duplicate rows are redacted identically. Overlapping matches are merged
    under the first match's tag.
    """
    redacted_df = personal_data.with_redacted_text(
        wrap_row(docs), text_column="row.text"
    )
    text = coalesce("redacted", "row.text")
    n_chars = coalesce(length("redacted"), "row.n_chars")
    return redacted_df.select(
        col("row").withField("text", text).withField("n_chars", n_chars).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources above their target and upsample sources below it.

    Null is treated as a separate source. Null and empty texts have a word count of zero but are sampled like any other.
    Rows with the same id and text are sampled the same number of times.
    """
    wrapped_df = wrap_row(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    return queries.weighted_mixture(wrapped_df).documents().select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document copy to a position in a training sequence.

    Duplicate rows are numbered in `copy`, and upsampled copies go to different sequences. A null or empty text becomes
    a single end-of-document token. Chunks of equal length may swap positions under a different session configuration.
    """
    return queries.pack_mixture(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
