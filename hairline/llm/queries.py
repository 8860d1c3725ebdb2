"""Queries that run the operators with production parameters, given a SparkSession and a folder of tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    explode,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from hairline.llm import (
    embeddings,
    mixing,
    packing,
    personal_data,
    simhash,
    substrings,
    toxicity,
    url_filter,
    warc,
)
from hairline.llm.divergence import SourceAudit
from hairline.llm.neighbours import VectorIndex
from hairline.llm.scratch import stored
from hairline.llm.tokens import tokenize_into_pieces
from hairline.llm.url_rules import BLOCKLIST_PATTERNS
from hairline.runtime import create_local_df
from hairline.sources.files import Location

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
PRUNING_FACTOR = 2.0
SITE_RULES = (
    {"action": "block", "host": "net", "path": "/"},
    {"action": "allow", "host": "example.net", "path": "/en/"},
    {"action": "block", "host": "example.com", "path": "/de/"},
    {"action": "allow", "host": "org", "path": "/fr/"},
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def weighted_mixture(docs: DataFrame) -> mixing.Mixture:
    return mixing.Mixture(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words taken from each document for a corpus-sized mixture, with source weights cycling 5, 2, 1."""
    allocated = weighted_mixture(read_table(spark, folder, "documents")).allotments()
    return allocated.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, then read back each page's payload size, digest and record type from the archives."""
    with Location.temporary(spark, "archives") as archive_dir:
        warc.write_warc(read_table(spark, folder, "pages"), archive_dir.path)
        records = stored(
            warc.read_warc(spark, archive_dir.path).selectExpr(
                *("page_id", "record_id", "record_type", "refers_to"),
                "bigint(octet_length(payload)) AS payload_bytes",
                "sha2(payload, 256) AS payload_digest",
            )
        )
    columns = {name: col(name) for name in ("payload_bytes", "payload_digest")} | {
        "response": col("page_id")
    }
    return warc.resolve_revisits(records, columns).selectExpr(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        "if(record_type = 'revisit', response, NULL) AS refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), compared AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER copies, page_id), NULL) AS response
    FROM payloads WINDOW copies AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(response IS NULL, 'response', 'revisit') AS record_type,
       response AS refers_to
FROM compared
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using SITE_RULES, falling back to the blocklist patterns if no site rule matches."""
    sites = create_local_df(
        spark, SITE_RULES, "action string, host string, path string"
    )
    blocklist = (
        {"action": url_filter.BLOCK, "pattern": pattern}
        for pattern in BLOCKLIST_PATTERNS
    )
    patterns = create_local_df(spark, blocklist, "action string, pattern string")
    rules = url_filter.compile_site_rules(sites).union(
        url_filter.compile_pattern_rules(patterns)
    )
    classified = url_filter.classify_urls(read_table(spark, folder, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


URL_VERDICTS_SQL = rf"""
WITH urls AS (
    SELECT page_id, translate(coalesce(url, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS lowered,
           regexp_extract(lowered, '://([^/?#]*)', 1) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites AS (SELECT unnest({list(SITE_RULES)}, recursive := true)),
patterns AS (
    SELECT pattern, replace(replace(regexp_escape(pattern), '\*', '.*'), '\^', '(^|[^a-z0-9]|$)') AS regex
    FROM (SELECT unnest({list(BLOCKLIST_PATTERNS)}) AS pattern)
), judged AS (
    SELECT *,
           (SELECT arg_max(s, length(s.host || s.path)) FROM sites s
            WHERE ends_with('.' || u.host, '.' || s.host) AND starts_with(u.path, s.path)) AS site,
           (SELECT arg_max(pattern, (length(pattern), pattern)) FROM patterns
            WHERE regexp_matches(lowered, regex, 's')) AS unwanted
    FROM urls u
)
SELECT page_id, host, path, site.host || site.path AS rule,
       coalesce(site.action, if(unwanted IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, unwanted, NULL) AS pattern
FROM judged
"""


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts by kind and a digest of the rule matches, plus all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return personal_data.with_pii_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in personal_data.SEED_KINDS
        ),
        sha2(format_spans(filter_spans(*personal_data.SEED_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def _token_pieces_with_checksum(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and checksum their token ids. tokenizer_folder defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")


def pack_mixture(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Assign each piece of a mixture a position in the training sequences.

    Copies of a document are numbered from 0 in `copy`. Up to mixing.MAX_EPOCHS copies never share a sequence.
    """
    pieces = _token_pieces_with_checksum(docs, tokenizer_folder)
    copies = (
        pieces.groupBy(pieces.columns)
        .count()
        .withColumn("copy", explode(expr("sequence(0, count - 1)")))
    )
    return packing.pack_best_fit(
        copies.drop("count"), SEQUENCE_LENGTH, apart=col("copy") % mixing.MAX_EPOCHS
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return packing.pack_best_fit(
        _token_pieces_with_checksum(read_table(spark, folder, "documents")),
        SEQUENCE_LENGTH,
    )


def severity_model(spark: SparkSession, folder: str) -> toxicity.SeverityModel:
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    return toxicity.train_severity_model(documents, labels, "toxic")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected and median severity (0 to 3) with a model trained on the labelled documents."""
    scored = toxicity.with_severity(
        read_table(spark, folder, "documents"), severity_model(spark, folder)
    )
    return scored.select("doc_id", "severity", "grade", "toxic")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its connected component within Hamming distance 4."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's degree at a cosine similarity threshold of 0.95, its component, and whether to keep it."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of the remaining text."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


KEPT_WORDS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, md5(string_agg(word, ' ') OVER ahead), NULL) AS digest
    FROM places WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, count(digest) OVER (PARTITION BY digest) > 1 AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
"""


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from every other source in its language, and its 200 most distinctive terms."""
    audit = SourceAudit(read_table(spark, folder, "documents"))

    def project(df: DataFrame, part: str, item_col: str) -> DataFrame:
        return df.selectExpr(
            "lang",
            "source",
            f"'{part}' AS part",
            f"{item_col} AS item",
            "divergence AS value",
            "rank",
        )

    return project(audit.source_pairs(), "pair", "other_source").union(
        project(audit.telling_terms(), "term", "term")
    )


SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), matrix AS (
    SELECT lang, source, term, in_lang::HUGEINT AS in_lang, coalesce(n, 0)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
), shares AS MATERIALIZED (
    SELECT *, (1 + 1000000000 * (n + 1) // sum(n + 1) OVER own)::BIGINT AS p,
           (1 + 1000000000 * (in_lang + 1) // sum(in_lang + 1) OVER own)::BIGINT AS q
    FROM matrix WINDOW own AS (PARTITION BY lang, source)
    UNION ALL BY NAME
    SELECT DISTINCT lang, source, '' AS term, 1 AS p, 1 AS q FROM docs
), priced AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p)::BIGINT AS value
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source != b.source GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM priced QUALIFY part = 'pair' OR rank <= 200
"""


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th vector, excluding itself, with their Euclidean distances."""
    vectors = read_table(spark, folder, "embeddings")
    neighbours = VectorIndex(vectors).nearest(
        vectors.filter("vec_id % 100 = 0"), k=10, factor=PRUNING_FACTOR
    )
    return neighbours.selectExpr(
        "query_id", "rank", "neighbour_id AS vec_id", "distance AS score"
    )
