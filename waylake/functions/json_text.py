"""Strict parsing and serialisation of JSON objects using Spark's built-in JSON functions."""

import math
import secrets
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    concat,
    element_at,
    from_json,
    get,
    greatest,
    lit,
    lower,
    map_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from waylake.functions.columns import bind

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
# Randomised on every run so that a producer cannot inject it into a message.
_END_SENTINEL = f"end-{secrets.token_hex(6)}"

STRING_MARK = "~"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_TOKEN_SCHEMA = "struct<text: string, depth: int, name: string>"


def _parse_with_sentinel(text: Column, item_type: str) -> Column:
    """Parse ``text`` and a sentinel as an ``items`` array, setting ``_corrupt_record`` on errors.

    ``from_json`` stops at the end of the first object and ignores trailing content. Wrapping the
    text in an array requires it to end exactly where the sentinel begins.
    """
    wrapped = concat(
        lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":"{_END_SENTINEL}"}}]}}')
    )
    return from_json(
        wrapped,
        f"items array<{item_type}>, _corrupt_record string",
        _STRICT_JSON_OPTIONS,
    )


def _has_end_sentinel(parsed: Column) -> Column:
    return (array_size(parsed["items"]) == 2) & (
        get(parsed["items"], 1)[_END_SENTINEL] == _END_SENTINEL
    )


def parse_object(text: Column, types: Mapping[str, str]) -> Column:
    """Parse the given fields into a struct; return null unless the text is exactly one JSON object.

    Field names must match exactly. Missing or mistyped fields become null without affecting others.
    """
    sentinel_ddl = f"`{_END_SENTINEL}`: string"
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in types.items()
    )

    def extract_object(parsed: Column) -> Column:
        # Spark reports syntax errors inside a field and type mismatches the same way. Reparse the
        # few affected records without any data fields, so that only syntax errors fail.
        reparsed = _parse_with_sentinel(text, f"struct<{sentinel_ddl}>")
        is_well_formed = parsed["_corrupt_record"].isNull() | _has_end_sentinel(
            reparsed
        )
        record = get(parsed["items"], 0).dropFields(f"`{_END_SENTINEL}`")
        return when(_has_end_sentinel(parsed) & is_well_formed, record)

    return bind(
        _parse_with_sentinel(text, f"struct<{fields_ddl}, {sentinel_ddl}>"),
        extract_object,
    )


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string, including field names, with ``STRING_MARK``.

    This keeps ``12`` and ``"12"`` distinguishable when both are parsed as strings.
    """
    return regexp_replace(text, _STRING, f'"{STRING_MARK}$1"')


def unmark(value: Column) -> Column:
    """Strip ``STRING_MARK`` from a marked string; return null for any other JSON value."""
    return when(value.startswith(STRING_MARK), substr(value, lit(len(STRING_MARK) + 1)))


def extract_unquoted_number(text: Column, *path: str) -> Column:
    """Extract the field at ``path`` as a double; return null for any quoted value."""
    marked_path = [STRING_MARK + name for name in path]
    schema = reduce(
        lambda inner, name: f"struct<`{name}`: {inner}>",
        reversed(marked_path),
        "double",
    )
    return reduce(getitem, marked_path, from_json(mark_strings(text), schema))


def _json_type(marked: Column) -> Column:
    return (
        when(marked.isNull(), "null")
        .when(marked.startswith(STRING_MARK), "string")
        .when(marked.startswith("["), "array")
        .when(marked.startswith("{"), "object")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def field_types(text: Column) -> Column:
    """Return ``(field_name, json_type)`` for each top-level field.

    The result is null unless the text is one JSON object. Duplicate keys keep their last value.
    """

    def infer_types(entries: Column) -> Column:
        deduplicated = F.filter(
            entries,
            lambda entry, index: array_position(entries["key"], entry["key"])
            == index + 1,
        )
        return transform(
            deduplicated,
            lambda entry: struct(
                unmark(entry["key"]).alias("field_name"),
                _json_type(entry["value"]).alias("json_type"),
            ),
        )

    entries = bind(
        _parse_with_sentinel(mark_strings(text), "map<string, string>"),
        lambda parsed: when(
            _has_end_sentinel(parsed), map_entries(get(parsed["items"], 0))
        ),
    )
    return bind(reverse(entries), infer_types)


def normalise_field_names(text: Column, canonical_names: Column) -> Column:
    """Rename top-level fields to their canonical case, unless that exact name already exists."""

    def append_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        depth = element_at(acc, -1)["depth"] + depth_delta
        name = when(depth == 1, regexp_extract(token, r'\A"(\w+)"\s*:\z', 1))
        return array_append(acc, struct(token, depth, name).cast(_TOKEN_SCHEMA))

    def rebuild_json(tokens: Column) -> Column:
        missing_names = array_except(canonical_names, tokens["name"])

        def normalise_token(token: Column) -> Column:
            raw_name = token["name"]
            token_text = token["text"]
            canonical_name = get(
                F.filter(missing_names, lambda name: lower(name) == lower(raw_name)), 0
            )
            return coalesce(replace(token_text, raw_name, canonical_name), token_text)

        return array_join(transform(tokens, normalise_token), "")

    tokens = regexp_extract_all(
        text, lit(rf'(?s){_STRING}(?:\s*+:)?|[^"{{}}\[\]]++|.'), 0
    )
    initial = array(struct(lit(""), lit(0), lit(None)).cast(_TOKEN_SCHEMA))
    return aggregate(
        tokens, initial.cast(f"array<{_TOKEN_SCHEMA}>"), append_token, rebuild_json
    )


def write_object(fields: Mapping[str, Column], numbers: Sequence[str] = ()) -> Column:
    """Serialise the fields as a JSON object, omitting nulls.

    Spark writes NaN and infinite values as strings. For the fields listed in ``numbers``, they are
    written unquoted so that they are parsed back as numbers.
    """
    record = struct(*[value.alias(name) for name, value in fields.items()])
    text = to_json(record, {"ignoreNullFields": "true"})
    if not numbers:
        return text
    unquoted = regexp_replace(
        text, f'("(?:{"|".join(numbers)})":)"(NaN|-?Infinity)"', "$1$2"
    )
    all_finite = (
        greatest(lit(0.0), *[F.abs(fields[name]) for name in numbers]) < math.inf
    )
    return when(all_finite, text).otherwise(unquoted)
