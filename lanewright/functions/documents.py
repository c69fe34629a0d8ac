"""Helpers for validating, parsing and patching JSON strings."""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    regexp_substr,
    schema_of_variant,
    sha2,
    to_json,
    transform,
    when,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Preserve nulls and microsecond precision when serializing rows, regardless of session settings.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Matches a JSON number, or a JSON string containing only a decimal number.
NUMERIC_JSON_PATTERN = r'^(?:-?\d[^"]*|"[+-]?(?:\d+\.?\d*|\.\d+)")\z'


def starts_with_json_object(text: Column) -> Column:
    """Return whether the string starts with ``{``, ignoring leading whitespace."""
    return ltrim(text, lit(" \t\r\n")).startswith("{")


def item_ids(text: Column) -> Column:
    """Extract the ``id`` of every item in a JSON body, or return null if the body is invalid.

    A valid body is strict JSON: ``null`` (no items), a single object or an array of objects. An
    item without an id yields a null element. Spark's parser stops after the first value and ignores
    trailing content, so a sentinel is appended and must be parsed as the second value. The sentinel
    is the body's own hash, so the body cannot contain it.
    """
    is_object = starts_with_json_object(text)
    array_json = when(is_object, concat(lit("["), text, lit("]"))).otherwise(text)
    sentinel_id = sha2(text, 256)
    wrapped_json = concat(
        lit("["), array_json, lit(',[{"id":"'), sentinel_id, lit('"}]]')
    )

    def extract_ids_if_valid(parsed: Column) -> Column:
        items = get(parsed, 0)
        sentinel = get(get(parsed, 1), 0)
        fully_parsed = (array_size(parsed) == 2) & (sentinel["id"] == sentinel_id)
        num_objects = array_size(array_compact(items))
        only_objects = (num_objects == array_size(items)) & (
            ~is_object | (num_objects == 1)
        )
        return when(
            fully_parsed & (items.isNull() | only_objects),
            coalesce(items["id"], array()),
        )

    parsed_once = array(
        from_json(wrapped_json, "array<array<struct<id:string>>>", STRICT_JSON_OPTIONS)
    )
    return transform(parsed_once, extract_ids_if_valid)[0]


def is_json_object(text: Column) -> Column:
    """Return whether the string is exactly one strict JSON object."""
    return item_ids(text).isNotNull() & starts_with_json_object(text)


def parse_json_items(text: Column | str, fields_ddl: str) -> Column:
    """Parse a valid JSON body into an array of structs. A ``null`` body yields null."""
    return from_json(text, f"array<struct<{fields_ddl}>>", STRICT_JSON_OPTIONS)


def extract_raw_json_items(text: Column) -> Column:
    """Split a valid JSON body into one JSON string per item. A ``null`` body yields null."""
    items = from_json(text, "array<string>", STRICT_JSON_OPTIONS)
    return when(starts_with_json_object(text), array(text)).otherwise(items)


def variant_to_string(value: Column) -> Column:
    """Return a variant's string value, or null if it holds any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def variant_to_number(value: Column) -> Column:
    """Convert a variant holding a number or a quoted decimal to a finite double, otherwise null."""
    numeric_text = regexp_substr(to_json(value), lit(NUMERIC_JSON_PATTERN))
    number = btrim(numeric_text, lit('"')).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def set_json_field(document: Column | str, field: str, text: Column | str) -> Column:
    """Return the first object in valid JSON as one line, with a top-level field set to ``text``.

    All other members are copied verbatim, preserving arbitrary-precision numbers and duplicate
    keys. Spark's JSON functions cannot do that, so the members are split in an Arrow UDF.
    """
    token_pattern = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[][{},]')

    def split_members(source: str) -> list[str]:
        members = []
        depth = 1
        start = source.index("{") + 1
        for match in token_pattern.finditer(source, start):
            depth += (match[0] in "[{") - (match[0] in "]}")
            if depth == 0 or (depth == 1 and match[0] == ","):
                members.append(source[start : match.start()])
                start = match.end()
            if depth == 0:
                break
        return [member for member in members if member.strip()]

    def set_field(source: str, value: str | None) -> str:
        members = split_members(source.replace("\r", "").replace("\n", ""))
        other_members = [
            member
            for member in members
            if json.loads(token_pattern.search(member)[0]) != field
        ]
        return "{" + ",".join(
            [*other_members, json.dumps({field: value}, ensure_ascii=False)[1:]]
        )

    @arrow_udf("string")
    def patch_documents(sources: pa.Array, values: pa.Array) -> pa.Array:
        pairs = zip(sources.to_pylist(), values.to_pylist(), strict=True)
        return pa.array(
            [source and set_field(source, value) for source, value in pairs],
            pa.string(),
        )

    return patch_documents(document, text)


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build a constant numeric array from one JSON literal instead of one literal per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
