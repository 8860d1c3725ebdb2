"""Strict JSON and base64 handling. Spark's built-in parsers accept malformed input that the service rejects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    btrim,
    concat,
    from_json,
    lit,
    map_entries,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substr,
    transform,
    unbase64,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object.

    from_json tolerates errors in the fields of its schema, so an empty struct schema is used. It also
    ignores trailing content, so the text is parsed as the first element of an array, followed by a null
    sentinel. The sentinel is the only other element only if nothing follows the object.
    """

    def parse_structure(json_array: Column) -> Column:
        return from_json(json_array, "array<struct<>>", _STRICT_JSON_OPTIONS)

    ends_with_brace = btrim(text, lit(" \t\r\n")).endswith("}").eqNullSafe(True)
    return ends_with_brace & parse_structure(
        concat(lit("["), text, lit(",null]"))
    ).eqNullSafe(parse_structure(lit("[{},null]")))


def parse_json_fields(text: Column, *field_names: str) -> Column:
    """Parse the given fields as variants, preserving their JSON types; null if the text is not a JSON object."""
    schema = ", ".join(f"{name} variant" for name in field_names)
    return when(is_json_object(text), from_json(text, schema, _STRICT_JSON_OPTIONS))


def json_number_entries(text: Column) -> Column:
    """Parse a JSON object into (name, number) entries, preserving order and duplicate keys; null for any other text.

    Every string is prefixed before parsing so that quoted numbers are not cast to numbers.
    """
    fields = from_json(
        regexp_replace(text, _JSON_STRING_PATTERN, '"#$1"'),
        "map<string, string>",
        _STRICT_JSON_OPTIONS,
    )

    def parse_entry(entry: Column) -> Column:
        name = substr(entry["key"], lit(2))
        number = entry["value"].try_cast("double")
        return struct(name.alias("name"), number.alias("number"))

    return when(is_json_object(text), transform(map_entries(fields), parse_entry))


def _cast_if_json_type(value: Column, json_type: str, data_type: str) -> Column:
    return when(
        schema_of_variant(value).rlike(f"^{json_type}$"), value.try_cast(data_type)
    )


def json_string(value: Column) -> Column:
    return _cast_if_json_type(value, "STRING", "string")


def json_integer(value: Column, data_type: str = "int") -> Column:
    """Cast an unquoted JSON integer to data_type; null on overflow or for any other value."""
    return _cast_if_json_type(value, "BIGINT", data_type)


def json_numbers(value: Column) -> Column:
    """Cast a JSON array of numbers and nulls to array<double>; null for any other value."""
    return _cast_if_json_type(
        value, r"ARRAY<(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>", "array<double>"
    )


def from_base64(text: Column) -> Column:
    """Decode padded standard base64, ignoring ASCII whitespace; null if malformed."""
    stripped = regexp_replace(text, r"\s+", "")
    is_valid = stripped.rlike(
        r"\A(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
    )
    return when(is_valid, unbase64(stripped))


def to_base64(content: Column) -> Column:
    """Encode as padded standard base64 without line breaks."""
    return replace(base64(content), lit("\r\n"))
