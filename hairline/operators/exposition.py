"""Metric pages: the text format of lines like name{key="value",...} number [epoch milliseconds]."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    lit,
    map_entries,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    timestamp_millis,
    transform,
    when,
)

from hairline.runtime import with_expensive_column

# Possessive repeats never backtrack, so lines of any length are matched in one pass.
_METRIC_NAME = r"[a-zA-Z_:][a-zA-Z0-9_:]*+"
_LABEL_KEY = r"[a-zA-Z_][a-zA-Z0-9_]*+"
_LABEL_VALUE = r'(?:[^"\\]++|\\[\\"n])*+'
_LABEL_PAIRS = rf'(?:{_LABEL_KEY}="{_LABEL_VALUE}"(?:,|(?=\}})))*+'
_NUMBER = r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?|NaN|[-+]Inf"
_SAMPLE_LINE = rf"\A({_METRIC_NAME})(?:\{{({_LABEL_PAIRS})\}})?[ \t]++({_NUMBER})(?:[ \t]++(-?\d++))?\z"
_LABEL_PAIR = rf'({_LABEL_KEY})="({_LABEL_VALUE})"'
# A timestamp counts microseconds in 64 bits.
_MAX_MILLIS = (1 << 63) // 1000


def label_set(labels: Column | str = "labels") -> Column:
    """A label map in a form that can be compared and grouped by. A null map equals an empty one."""
    return coalesce(sort_array(map_entries(labels)), array())


def label_text(entries: Column | str = "label_set") -> Column:
    """A label_set as key=value pairs joined by commas."""
    return array_join(
        transform(entries, lambda entry: concat_ws("=", entry["key"], entry["value"])),
        ",",
    )


def _unescape(value: Column) -> Column:
    def undo(piece: Column) -> Column:
        return replace(replace(piece, lit('\\"'), lit('"')), lit("\\n"), lit("\n"))

    undone = array_join(transform(split(value, r"\\\\"), undo), "\\")
    return when(value.contains("\\"), undone).otherwise(value)


def parse_scrapes(scrapes: DataFrame) -> DataFrame:
    """One row per line that is neither empty nor a comment. Works on a stream too.

    A sample line gives metric, labels, ts and reading. Any other is marked as malformed and keeps its text in `line`.
    Pages that come from files hand on their `file`.
    """
    origin = [name for name in ("scrape_id", "file") if name in scrapes.columns]
    lines = (
        scrapes.select(
            *origin,
            "job",
            "instance",
            "ts",
            posexplode(split("body", "\n")).alias("place", "line"),
        )
        .withColumn("line", btrim("line", lit(" \t")))
        .filter("line != '' AND NOT startswith(line, '#')")
    )
    # One match yields all four fields, parted by the one character that no line can hold.
    matched = with_expensive_column(
        lines,
        "fields",
        split(regexp_replace("line", _SAMPLE_LINE, "$1\n$2\n$3\n$4"), "\n"),
    )
    name, pairs, number, millis = (get("fields", index) for index in range(4))
    keyed = with_expensive_column(
        matched, "keys", regexp_extract_all(pairs, lit(_LABEL_PAIR), 1)
    )
    # Most lines have no time, and a cast that fails costs an exception.
    stated = when(millis != "", millis).try_cast("bigint")
    own_time = stated.between(-_MAX_MILLIS, _MAX_MILLIS).eqNullSafe(True)
    sound = (
        isnotnull("keys")
        & (size(array_distinct("keys")) == size("keys"))
        & (own_time | (millis == ""))
    )
    values = transform(regexp_extract_all(pairs, lit(_LABEL_PAIR), 2), _unescape)
    return keyed.select(
        *origin,
        (col("place") + 1).alias("line_no"),
        "job",
        "instance",
        when(sound, name).alias("metric"),
        when(sound, map_from_arrays("keys", values)).alias("labels"),
        when(own_time, timestamp_millis(stated)).otherwise(col("ts")).alias("ts"),
        when(sound, number.try_cast("double")).alias("reading"),
        when(~sound, col("line")).alias("line"),
        (~sound).alias("malformed"),
    )


def format_counter_page(counters: Iterable[tuple[str, str]]) -> Column:
    """A metric page for a row, from (column name, help text) pairs."""
    blocks = (
        concat(
            lit(f"# HELP {name} {help_text}\n# TYPE {name} counter\n{name} "), col(name)
        )
        for name, help_text in counters
    )
    return concat_ws("\n", *blocks)
