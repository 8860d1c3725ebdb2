"""Detect PII with rules, then discover further identifiers by bootstrapping context patterns.

Rules detect e-mail addresses, IP addresses, card numbers and phone numbers, which serve as seeds. The words
around a mention form patterns such as "reach me _", and patterns and identifiers form a bipartite graph. Scores
are updated alternately: a pattern's confidence is the score-weighted fraction of its corpus occurrences filled
by trusted identifiers, and an identifier's score is the confidence of its best pattern. Identifiers matched by
trusted patterns are flagged wherever they occur.

Names and plain usernames look like ordinary words. A word in a trusted pattern's slot is flagged only if it
mostly occurs there, which distinguishes a name from the "support" in "contact support".
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    greatest,
    inline,
    lit,
    pmod,
    size,
    struct,
    when,
)

from hairline.llm.rows import unwrap_row, wrap_row
from hairline.llm.scratch import Materializer, stored, working_tables
from hairline.llm.text import (
    content_hash,
    apply_text_udf,
    position_weights,
    text_or_empty,
    window_hashes,
    word_hashes,
)
from hairline.operators.joins import salted_join

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# Seed rules, written to run in linear time on any input.
_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")

# Any other sufficiently long token that contains a digit or an @ is a candidate identifier.
_TOKEN_PUNCTUATION = "._/+-"
_TOKEN_CHARACTERS = string.ascii_letters + _TOKEN_PUNCTUATION
_TOKEN_TAIL = re.compile("[0-9@][A-Za-z0-9@._/+-]*")
_MIN_IDENTIFIER_LENGTH = 6
_MIN_NAME_LENGTH = 3

# Context words are compared ignoring case and punctuation. A template lists their offsets from the slot at 0.
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_TEMPLATES = ((-1,), (-2, -1), (-1, 1), (1, 2))
_CONTEXT_RADIUS = 2
_CONTEXT_OFFSETS = range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
_TEMPLATE_WEIGHTS = np.array(
    [np.isin(_CONTEXT_OFFSETS, template) for template in _TEMPLATES]
) * position_weights(len(_CONTEXT_OFFSETS))
_BOUNDARY_PADDING = [b"^"] * _CONTEXT_RADIUS
# Template weights that match a single word, without context.
_WORD_WEIGHTS = np.uint64([np.equal(_CONTEXT_OFFSETS, 0)])
_WORD = re.compile(f"[^{re.escape(string.whitespace + string.punctuation)}]+")
_BLOOM_FILTER_SIZE = 1 << 23
_PATTERNS_SCHEMA = "array<struct<pattern: bigint, wording: string>>"
_MENTIONS_SCHEMA = f"array<struct<kind: string, start: int, end: int, value: string, patterns: {_PATTERNS_SCHEMA}>>"


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    cursor = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, domain.end()


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _NOT_DIGIT.sub("", value)
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_NOT_DIGIT.sub("", value)) <= 15


def seed_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the rule-based matches, ordered by start and then kind. Matches of one kind are leftmost and don't overlap.

    A match that fails validation (IP: octets up to 255; card: 14 to 19 digits and Luhn; phone: 10 to 15 digits) is
    discarded entirely.
    """
    if not _TOKEN_TAIL.search(text):
        return []
    spans = [("email", start, end) for start, end in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def _make_no_overlap_check(
    spans: list[tuple[str, int, int]],
) -> Callable[[int, int], bool]:
    """Return a predicate that is true if the interval [start, end) overlaps none of the spans."""
    intervals = sorted(span[1:] for span in spans)
    running_max_end = [0, *accumulate((end for _, end in intervals), max)]
    return lambda start, end: running_max_end[bisect_left(intervals, (end,))] <= start


def _find_candidate_identifiers(
    text: str, seeds: list[tuple[str, int, int]]
) -> Iterator[tuple[str, int, int]]:
    has_no_overlap = _make_no_overlap_check(seeds)
    cursor = 0
    for tail in _TOKEN_TAIL.finditer(text):
        preceding = text[cursor : tail.start()]
        head = preceding[len(preceding.rstrip(_TOKEN_CHARACTERS)) :].lstrip(
            _TOKEN_PUNCTUATION
        )
        start = tail.start() - len(head)
        end = tail.start() + len(tail[0].rstrip(_TOKEN_PUNCTUATION))
        cursor = tail.end()
        if end - start >= _MIN_IDENTIFIER_LENGTH and has_no_overlap(start, end):
            yield DISCOVERED_KIND, start, end


def _context_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _build_context_patterns(words: list[bytes]) -> list[tuple[int, str]]:
    """Return the pattern hash and text for each template, given the words at _CONTEXT_OFFSETS around a mention."""
    pattern_texts = (
        b" ".join(
            words[_CONTEXT_RADIUS + offset] for offset in sorted((0, *offsets))
        ).decode()
        for offsets in _TEMPLATES
    )
    return list(
        zip(
            (_TEMPLATE_WEIGHTS @ word_hashes(words)).view(np.int64).tolist(),
            pattern_texts,
        )
    )


def _find_mention_spans(text: str) -> list[tuple[str, int, int]]:
    if not _TOKEN_TAIL.search(text):
        return []
    seeds = seed_spans(text)
    return [*seeds, *_find_candidate_identifiers(text, seeds)]


def _extract_mentions(text: str) -> list[tuple]:
    """Return each mention with patterns built from its nearest words, however distant. The text is tokenized only once."""
    if not (spans := _find_mention_spans(text)):
        return []
    words, word_index = list(_BOUNDARY_PADDING), {0: _CONTEXT_RADIUS}
    for start, end in pairwise(
        sorted({0, len(text)}.union(*(span[1:] for span in spans)))
    ):
        words += _context_words(text[start:end].encode())
        word_index[end] = len(words)
    words += _BOUNDARY_PADDING

    def get_context(start_index: int, end_index: int) -> list[bytes]:
        return [
            *words[start_index - _CONTEXT_RADIUS : start_index],
            b"_",
            *words[end_index : end_index + _CONTEXT_RADIUS],
        ]

    return [
        (
            kind,
            a,
            b,
            text[a:b],
            _build_context_patterns(get_context(word_index[a], word_index[b])),
        )
        for kind, a, b in spans
    ]


def _broadcast_bloom_filter(patterns: DataFrame) -> Broadcast:
    """Broadcast a fixed-size, single-hash Bloom filter of the pattern hashes. It allows a few false positives."""
    bit_indices = (
        patterns.select(pmod("pattern", _BLOOM_FILTER_SIZE).cast("int"))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_SIZE, bool)
    bloom_filter[bit_indices] = True
    return patterns.sparkSession.sparkContext.broadcast(bloom_filter)


def _extract_slot_fillers(
    texts: DataFrame, patterns: DataFrame, templates: np.ndarray = _TEMPLATE_WEIGHTS
) -> DataFrame:
    """Return `pattern` and `filler` (the hash of the word in its slot) for each occurrence that passes the Bloom filter."""
    bloom_filter = _broadcast_bloom_filter(patterns)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padding_hashes = word_hashes(_BOUNDARY_PADDING)
        for batch in batches:
            hashes_per_text = (
                word_hashes(_BOUNDARY_PADDING + _context_words(text))
                for text in batch[0].to_pylist()
            )
            hashes = np.concatenate([*hashes_per_text, padding_hashes])
            fillers = hashes[_CONTEXT_RADIUS:-_CONTEXT_RADIUS]
            for weights in templates:
                pattern_hashes = window_hashes(hashes, weights)
                hits = (fillers != padding_hashes[0]) & bloom_filter.value[
                    pattern_hashes % _BLOOM_FILTER_SIZE
                ]
                yield pa.record_batch(
                    [pattern_hashes[hits].view(np.int64), fillers[hits].view(np.int64)],
                    ["pattern", "filler"],
                )

    return texts.select(col("text").cast("binary")).mapInArrow(
        scan_batches, "pattern bigint, filler bigint"
    )


def _add_occurrence_counts(
    texts: DataFrame, patterns: DataFrame, templates: np.ndarray = _TEMPLATE_WEIGHTS
) -> DataFrame:
    """Add `occurrences`, the corpus frequency of each pattern regardless of the word in its slot."""
    totals = (
        _extract_slot_fillers(texts, patterns, templates)
        .groupBy("pattern")
        .agg(count("*").alias("occurrences"))
    )
    return patterns.join(totals, "pattern", "left").fillna({"occurrences": 0})


def _find_word_spans(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Return key, kind, start and end for each occurrence of these words that could be a name and overlaps no mention."""
    bloom_filter = _broadcast_bloom_filter(words)

    def find_candidate_spans(text: str) -> list[tuple]:
        hashes = word_hashes(_context_words(text.encode()))
        if not len(
            hits := np.flatnonzero(bloom_filter.value[hashes % _BLOOM_FILTER_SIZE])
        ):
            return []
        matches = list(_WORD.finditer(text))
        has_no_overlap = _make_no_overlap_check(_find_mention_spans(text))
        name_hits = (
            hit
            for hit in hits
            if len(matches[hit][0]) >= _MIN_NAME_LENGTH and matches[hit][0].isalpha()
        )
        return [
            (hashes.view(np.int64)[hit], *matches[hit].span())
            for hit in name_hits
            if has_no_overlap(*matches[hit].span())
        ]

    word_spans = apply_text_udf(
        "word_places",
        find_candidate_spans,
        "array<struct<pattern: bigint, start: int, end: int>>",
        col("text"),
    )
    candidates = texts.withColumn("key", content_hash(col("text"))).select(
        "key", inline(word_spans)
    )
    return salted_join(candidates, words, "pattern", "left_semi").withColumn(
        "kind", lit(DISCOVERED_KIND)
    )


class BootstrapResult(NamedTuple):
    """The trusted patterns (wording, support, confidence, occurrences) and the discovered spans, keyed by text hash."""

    patterns: DataFrame
    spans: DataFrame


@dataclass(frozen=True)
class PatternBootstrapper:
    """Learns context patterns from seed identifiers and uses them to discover new identifiers.

    A pattern is trusted once it matches `min_support` distinct known identifiers and reaches `min_confidence`.
    Each of up to `rounds` iterations uses the identifiers found so far to score further patterns.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    rounds: int = 4

    def run(self, docs: DataFrame, text_column: str = "text") -> BootstrapResult:
        texts = docs.select(text_or_empty(text_column).alias("text"))
        mention_array = apply_text_udf(
            "mentions", _extract_mentions, _MENTIONS_SCHEMA, col("text")
        )
        with working_tables(docs.sparkSession) as store:
            mentions = store(
                texts.withColumn("key", content_hash(col("text"))).select(
                    "key", inline(mention_array)
                )
            )
            graph = self._graph(texts, mentions, store)
            seeds = mentions.filter(col("kind") != DISCOVERED_KIND).select(
                "value", lit(1.0).alias("trust")
            )
            patterns, trusted_values = self._scores(
                graph, store(seeds.distinct()), store
            )
            spans = salted_join(
                mentions.filter(col("kind") == DISCOVERED_KIND),
                trusted_values,
                "value",
                "left_semi",
            )
            if not patterns.isEmpty():
                spans = spans.unionByName(
                    _find_word_spans(texts, self._names(texts, patterns, store)), True
                )
            spans = spans.groupBy("key").agg(
                collect_set(struct("kind", "start", "end")).alias("discovered")
            )
            return BootstrapResult(stored(patterns.drop("pattern")), stored(spans))

    def _names(
        self, texts: DataFrame, trusted_patterns: DataFrame, store: Materializer
    ) -> DataFrame:
        """Return hashes (as `pattern`) of words with at least min_confidence of their occurrences in one trusted pattern."""
        filler_counts = (
            _extract_slot_fillers(texts, trusted_patterns)
            .groupBy("pattern", "filler")
            .count()
        )
        filler_counts = salted_join(
            store(filler_counts), trusted_patterns, "pattern", "left_semi"
        )
        words = store(
            filler_counts.groupBy(col("filler").alias("pattern")).agg(
                F.max("count").alias("in_slot")
            )
        )
        word_counts = _add_occurrence_counts(texts, words, _WORD_WEIGHTS)
        return store(
            word_counts.filter(
                col("in_slot") >= self.min_confidence * col("occurrences")
            ).select("pattern")
        )

    def _graph(
        self, texts: DataFrame, mentions: DataFrame, store: Materializer
    ) -> DataFrame:
        """Build one edge per (pattern, value), keeping only patterns with enough distinct values to reach min_support.

        The occurrence scan can miss multi-word mentions, so a pattern's mention count is used as a lower bound.
        """
        edges = store(
            mentions.select("value", inline("patterns"))
            .groupBy("pattern", "wording", "value")
            .count()
        )
        patterns = edges.groupBy("pattern").agg(
            count("*").alias("values"), F.sum("count").alias("mentions")
        )
        candidate_patterns = _add_occurrence_counts(
            texts, store(patterns.filter(col("values") >= self.min_support))
        )
        pattern_counts = candidate_patterns.select(
            "pattern", greatest("occurrences", "mentions").alias("occurrences")
        )
        return store(salted_join(edges, store(pattern_counts), "pattern"))

    def _scores(
        self, graph: DataFrame, seeds: DataFrame, store: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return the trusted patterns and values. Occurrence counts are smoothed by adding one, to penalize rare patterns."""
        weighted_matches = F.sum(col("trust") * col("count"))
        confidence = weighted_matches / (col("occurrences") + 1)
        values, trusted_count = seeds, 0
        for _ in range(max(self.rounds, 1)):
            patterns = store(
                salted_join(graph, values, "value")
                .groupBy("pattern", "wording", "occurrences")
                .agg(count("*").alias("support"), confidence.alias("confidence"))
                .filter(
                    (col("support") >= self.min_support)
                    & (col("confidence") >= self.min_confidence)
                )
            )
            previous_count = trusted_count
            trusted_count = patterns.count()
            if trusted_count == previous_count:
                break
            matched_values = salted_join(graph, patterns, "pattern").select(
                "value", "confidence"
            )
            values = store(
                seeds.union(matched_values)
                .groupBy("value")
                .agg(F.max("trust").alias("trust"))
            )
        return patterns, values


def with_pii_spans(
    docs: DataFrame,
    discoveries: BootstrapResult | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add `spans`: kind, start and exclusive end in code points, ordered by start and then by SEED_KINDS.

    The column combines all `seed_spans` with `discoveries`, which by default are bootstrapped from these documents.
    Discovered spans have kind DISCOVERED_KIND and overlap no other span. Null and empty texts have no spans. Duplicate
    rows get the same spans, and duplicate texts add no support to a pattern. Long texts are scanned in full. An
    existing `spans` column is overwritten, and empty input gives no rows.
    """
    discoveries = discoveries or PatternBootstrapper().run(docs, text_column)
    text = text_or_empty(text_column)
    rows = wrap_row(
        docs,
        key=content_hash(text),
        seeds=apply_text_udf("seed_spans", seed_spans, SPANS_SCHEMA, text),
    )
    spans = coalesce(concat("seeds", "discovered"), "seeds")
    sorted_spans = array_sort(spans, lambda left, right: left["start"] - right["start"])
    return unwrap_row(
        salted_join(rows, discoveries.spans, "key", "left"), {"spans": sorted_spans}
    )


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def redact_text(text_column: str = "text") -> Column:
    """Replace each of the text's `spans` with a tag such as [EMAIL]. Overlapping spans share the first span's tag.

    Texts without spans, including nulls, are returned unchanged and never leave the JVM.
    """
    text_with_pii = when(size("spans") > 0, col(text_column))
    return coalesce(
        apply_text_udf("redact", _mask_spans, "string", text_with_pii, col("spans")),
        text_column,
    )


def with_redacted_text(
    docs: DataFrame,
    discoveries: BootstrapResult | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add `redacted`, combining `with_pii_spans` and `redact_text` in one step. It is null where no PII was found.

    Chaining the two functions would require two Python workers per task.
    """

    def redact(text: str, discovered: list[dict] | None) -> str | None:
        spans = [
            {"kind": kind, "start": start, "end": end}
            for kind, start, end in seed_spans(text)
        ]
        spans += discovered or ()
        return (
            _mask_spans(text, sorted(spans, key=lambda span: span["start"]))
            if spans
            else None
        )

    discoveries = discoveries or PatternBootstrapper().run(docs, text_column)
    rows = salted_join(
        wrap_row(docs, key=content_hash(text_or_empty(text_column))),
        discoveries.spans,
        "key",
        "left",
    )
    redacted_text = apply_text_udf(
        "redact",
        redact,
        "string",
        text_or_empty(f"row.{text_column}"),
        col("discovered"),
    )
    return unwrap_row(rows, {"redacted": redacted_text})
