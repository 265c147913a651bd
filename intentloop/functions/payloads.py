"""Strict decoding of JSON and base64 payloads. Malformed input yields null instead of an error.

Parsed values are represented as *marked* text, in which a `|` marker encodes the type: strings are
prefixed with it, number and null literals are suffixed with it, and anything else is JSON with its
nested tokens marked. Unlike VARIANT, this allows duplicate keys (the last takes precedence) and
preserves the original formatting of numbers.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# List characters explicitly: Java matches such a class with a bit set, much faster than ranges.
_BASE64_SYMBOLS = f"{string.ascii_letters}{string.digits}+/="

_JSON_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_JSON_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_UNMARKED_TOKEN_PATTERN = (
    rf'"(?<!\\")({_JSON_STRING_BODY})"|(?=[-n\d])({_JSON_NUMBER}|null)(?!\s*+:)'
)
_MARKED_TOKEN_PATTERN = rf'(")\|({_JSON_STRING_BODY}")|"([^"|]++)\|"'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_object(text: Column, *fields: str) -> Column:
    """Parse the given fields into a struct, or return null unless the text is one JSON object.

    A missing field is SQL null, whereas a JSON null is not. Field names are case-sensitive.
    """
    schema = f"struct<{_build_marked_schema(fields)}, last: boolean>"

    def extract_object(values: Column) -> Column:
        return F.when(
            values[1]["last"], _unmark_field_names(values[0].dropFields("last"), fields)
        )

    return _parse_single_value(text, schema, '{"last":true}', extract_object)


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type."""
    return _parse_single_value(
        text, "string", '"last"', lambda values: values[1]
    ).eqNullSafe("last")


def members(value: Column, *fields: str) -> Column:
    """Extract the given fields as a struct, or return null if the value is not an object."""
    return _unmark_field_names(
        F.from_json(
            _value_if_starts_with(value, "{"), f"struct<{_build_marked_schema(fields)}>"
        ),
        fields,
    )


def parse_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null if the value is not an array."""
    return F.from_json(_value_if_starts_with(value, "["), "array<string>")


def is_unset(value: Column) -> Column:
    """Return whether a value is missing, null or an empty object."""
    return F.coalesce(value.isin("null|", "{}"), F.lit(True))


def string_or_null(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return F.when(value.startswith("|"), F.substr(value, F.lit(2)))


def as_text(value: Column) -> Column:
    """Return the content of a JSON string, null for a JSON null, and JSON text otherwise."""
    is_marked_scalar = value.endswith("|")
    literal = F.substring_index(value, "|", 1)
    json_text = F.when(is_marked_scalar, literal).otherwise(
        F.regexp_replace(value, _MARKED_TOKEN_PATTERN, "$1$2$3")
    )
    return F.coalesce(string_or_null(value), F.when(value != "null|", json_text))


def decode_base64(data: Column) -> Column:
    """Decode base64 to UTF-8 text, or return null if the length or padding is invalid.

    Characters outside the base64 alphabet are ignored and invalid bytes become U+FFFD.
    """
    cleaned = F.regexp_replace(data, f"[^{_BASE64_SYMBOLS}]", "")
    decoded = F.try_to_binary(cleaned, F.lit("base64")).cast("string")
    return F.when(F.octet_length(cleaned) % 4 == 0, F.make_valid_utf8(decoded))


def _parse_single_value(
    text: Column, data_type: str, sentinel: str, extract: Callable[[Column], Column]
) -> Column:
    """Parse `[text, sentinel]` and apply `extract` if it is a valid two-element array.

    Spark stops parsing after the first value, so two concatenated records would pass as one. The
    sentinel is unmarked, so the input cannot spoof it, and it is the second element only if the
    text contains exactly one value.
    """
    marked = F.regexp_replace(text, _UNMARKED_TOKEN_PATTERN, '"$2|$1"')
    envelope = F.concat(F.lit('{"values":['), marked, F.lit(f",{sentinel}]}}"))

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = parsed["broken"].isNull() & (F.size(parsed["values"]) == 2)
        return F.when(is_valid, extract(parsed["values"]))

    # Bind the result to a lambda variable so the envelope is parsed only once.
    parsed = F.from_json(
        envelope, f"values array<{data_type}>, broken string", _STRICT_JSON_OPTIONS
    )
    return F.transform(F.array(parsed), extract_if_valid)[0]


def _value_if_starts_with(value: Column, prefix: str) -> Column:
    """Return the value if it starts with `prefix`, otherwise null.

    Filtering a single-element array avoids evaluating an expensive expression twice.
    """
    return F.get(F.filter(F.array(value), lambda x: x.startswith(prefix)), 0)


def _build_marked_schema(fields: tuple[str, ...]) -> str:
    return ", ".join(f"`|{field}`: string" for field in fields)


def _unmark_field_names(parsed: Column, fields: tuple[str, ...]) -> Column:
    return parsed.cast(f"struct<{_build_marked_schema(fields).replace('|', '')}>")
