"""Filter URLs with allowlists and blocklists of sites and patterns.

Each rule is indexed by whichever of its literal tokens is rarest among the URLs. Joining a URL's tokens to this
inverted index gives a few candidate rules, and only their regexes are evaluated, so rule lists can be of any size.
A rule with no complete token, such as ads*track, is indexed by its rarest character n-gram instead.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    least,
    lit,
    min_by,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from hairline.llm.rows import unwrap_row, wrap_row
from hairline.llm.scratch import Materializer, stored, working_tables
from hairline.llm.text import text_or_empty
from hairline.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = "[a-z0-9]+"
# Excludes tokens next to a wildcard or at either end of the pattern, since they may be part of a longer URL token.
_COMPLETE_TOKEN = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
_SEPARATOR = r"(?:\A|[^a-z0-9]|\z)"
_NGRAM_LENGTH = 5
# Prefix that distinguishes n-grams from complete tokens in the index.
_NGRAM_MARKER = "*"


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _char_ngrams(text: Column, length: Column) -> Column:
    """Return the distinct n-grams without * or ^, prefixed with _NGRAM_MARKER. Every text contains the empty n-gram."""
    ngrams = regexp_extract_all(text, format_string("(?=([^*^]{%d}))", length), 1)
    return transform(
        array_distinct(ngrams), lambda ngram: concat(lit(_NGRAM_MARKER), ngram)
    )


def _index_keys(literal: Column) -> Column:
    """Return the keys every matching URL must contain: the rule's complete tokens, or else its longest n-grams."""
    tokens = regexp_extract_all(literal, lit(_COMPLETE_TOKEN), 0)
    max_length = array_max(
        transform(split(literal, "[*^]"), lambda segment: F.length(segment))
    )
    return when(size(tokens) > 0, tokens).otherwise(
        _char_ngrams(literal, least(max_length, lit(_NGRAM_LENGTH)))
    )


def _compile_rules(
    rules: DataFrame, name: Column, regex: Column, literal: Column, is_site: bool
) -> DataFrame:
    """Build the `rule` struct and its index keys. The struct's field order determines rule precedence."""
    invalid_action_error = raise_error(
        format_string(f"The action of rule %s is neither {ALLOW} nor {BLOCK}.", name)
    )
    action = when(col("action").isin(ALLOW, BLOCK), col("action")).otherwise(
        invalid_action_error
    )
    rule = struct(lit(is_site), F.length(name), action, name, regex)
    return rules.select(
        rule.cast(
            "struct<is_site: boolean, length: int, action: string, name: string, regex: string>"
        ).alias("rule"),
        _index_keys(literal).alias("tokens"),
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile (action, host, path) rows into rules that match a host and all its subdomains by path prefix.

    The path is case-sensitive and must be empty, null or start with a slash. Rows without a host are dropped.
    """
    host = _ascii_lower("host")
    path = text_or_empty("path")
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit(r"(?=/|\z)"),
        _escape_regex(path),
    )
    literal = concat(lit("."), host, lit("/"), _ascii_lower(path))
    return _compile_rules(
        rules.filter("host != ''"), concat(host, path), regex, literal, is_site=True
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile (action, pattern) rows into rules that match anywhere in the URL, ignoring ASCII case.

    * matches any sequence of characters. ^ matches either end of the URL or one character that is not an ASCII
    letter or digit. Rows without a pattern are dropped.
    """
    pattern = _ascii_lower("pattern")

    def to_atomic_group(segment: Column) -> Column:
        """Wrap a segment in an atomic group. The earliest match is always sufficient, so wildcards need no backtracking."""
        return concat(
            lit("(?>.*?"),
            replace(_escape_regex(segment), lit(r"\^"), lit(_SEPARATOR)),
            lit(")"),
        )

    regex = concat_ws(
        "", lit(r"(?s)\A"), transform(split(pattern, r"\*"), to_atomic_group)
    )
    return _compile_rules(
        rules.filter("pattern != ''"), col("pattern"), regex, pattern, is_site=False
    )


def _extract_host_and_path(url_column: str) -> tuple[Column, Column]:
    return _ascii_lower(regexp_extract(url_column, _HOST_AND_PATH, 1)), regexp_extract(
        url_column, _HOST_AND_PATH, 2
    )


def lookup_candidate_rules(urls: DataFrame, index: DataFrame) -> DataFrame:
    """Join each URL to a materialized index by token, generating only the n-gram lengths that the index uses."""
    ngram_lengths = (
        index.filter(col("token").startswith(_NGRAM_MARKER))
        .select(F.length("token") - 1)
        .distinct()
        .collect()
    )
    url = _ascii_lower("url")
    tokens = array_distinct(regexp_extract_all(url, lit(_TOKEN), 0))
    ngrams = (_char_ngrams(url, lit(length)) for (length,) in ngram_lengths)
    return salted_join(
        urls.withColumn("token", explode(concat(tokens, *ngrams))), index, "token"
    )


def build_rule_index(
    rules: DataFrame, urls: DataFrame, store: Materializer = stored
) -> DataFrame:
    """Index each rule by its token that occurs in the fewest URLs, preferring the longest on ties. Returns (rule, token)."""
    rule_tokens = rules.select("rule", explode("tokens").alias("token"))
    distinct_tokens = store(rule_tokens.select("token").distinct())
    token_counts = (
        lookup_candidate_rules(urls, distinct_tokens).groupBy("token").count()
    )
    sort_key = struct(zeroifnull("count"), -F.length("token"), "token")
    rule_token_counts = salted_join(rule_tokens, store(token_counts), "token", "left")
    return store(
        rule_token_counts.groupBy("rule").agg(min_by("token", sort_key).alias("token"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add the columns host, path, verdict, and the matched site `rule` or `pattern`. rules is a union of compiled rules.

    Site rules take precedence over patterns. Within each type the longest match wins, and block wins ties. Unmatched
    URLs are allowed. The host is everything between the first :// and the path, with ASCII letters lowercased; host
    and path are empty if the URL is null or has no ://. Duplicate URLs are evaluated once. Existing columns with the
    same names are overwritten, and empty input returns no rows.
    """
    keyed_pages = wrap_row(pages, url=text_or_empty(url_column))
    host, path = _extract_host_and_path("url")
    with working_tables(pages.sparkSession) as store:
        urls = store(keyed_pages.select("url").distinct())
        candidates = lookup_candidate_rules(urls, build_rule_index(rules, urls, store))
        match_target = when(col("rule.is_site"), concat(host, path)).otherwise(
            _ascii_lower("url")
        )
        # Unlike rlike, regexp_instr caches the most recently compiled regex.
        matches = candidates.filter(regexp_instr(match_target, col("rule.regex")) > 0)
        best_matches = stored(
            matches.groupBy("url").agg(
                F.max(col("rule").dropFields("regex")).alias("best")
            )
        )
    new_columns = {
        "host": host,
        "path": path,
        "rule": when(col("best.is_site"), col("best.name")),
        "verdict": coalesce("best.action", lit(ALLOW)),
        "pattern": when(~col("best.is_site"), col("best.name")),
    }
    return unwrap_row(
        salted_join(keyed_pages, best_matches, "url", "left"), new_columns
    )
