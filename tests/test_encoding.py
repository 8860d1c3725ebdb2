"""Compare strict JSON parsing and base64 with Python's standard library on thousands of synthetic, fuzzed inputs."""

import base64
import json
import random

from pyspark.sql.functions import col

from hairline.functions import encoding
from hairline.runtime import create_local_df
from tests.support.tables import collect_dicts

JSON_FRAGMENTS = [
    *"{}[],:\"'\\ \n-.01=\0é",
    "null",
    "true",
    "NaN",
    "\\u0041",
    '"a":1,',
    "/*c*/",
]


def fuzz_texts(seed_texts, count):
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(seed_texts)
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice([*JSON_FRAGMENTS, "", "", ""])
                + text[offset + rng.randrange(2) :]
            )
        yield {"text": text}


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def value_if_type(value, *types):
    return value if type(value) in types else None


def test_json_parsing_matches_strict_python_parser(spark):
    seed_texts = [
        '{"a": "0.5", "b": 12}',
        '{"a":1,"b":[1,{"a":"x"}],"a":"y"} ',
        '{"c":{"k":1,"k":2},\n"b":-0.25}',
    ]
    text_col = col("text")
    fields = encoding.parse_json_fields(text_col, "a", "b")
    parsed_df = create_local_df(
        spark, fuzz_texts(seed_texts, 5000), "text string"
    ).withColumns(
        {
            "valid": encoding.is_json_object(text_col),
            "a": encoding.json_string(fields["a"]),
            "b": encoding.json_integer(fields["b"]),
            "entries": encoding.json_number_entries(text_col),
        }
    )
    for row in collect_dicts(parsed_df):
        assert row["valid"] == (parse_json_object(row["text"]) is not None), row
        expected = parse_json_object(row["text"]) or {}
        assert (row["a"], row["b"]) == (
            value_if_type(expected.get("a"), str),
            value_if_type(expected.get("b"), int),
        ), row
        numbers = {entry["name"]: entry["number"] for entry in row["entries"] or []}
        assert numbers == {
            name: value_if_type(value, int, float) for name, value in expected.items()
        }, row


def test_base64_round_trips_without_line_breaks(spark):
    rows = [
        {"content": random.Random(length).randbytes(length)} for length in range(200)
    ]
    encoded_df = create_local_df(spark, rows, "content binary").withColumn(
        "text", encoding.to_base64(col("content"))
    )
    for row in collect_dicts(
        encoded_df.withColumn("decoded", encoding.from_base64(col("text")))
    ):
        assert (row["text"].encode(), row["decoded"]) == (
            base64.b64encode(row["content"]),
            row["content"],
        )
