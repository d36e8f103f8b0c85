"""Expressions for parsing text that should contain exactly one JSON value."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    reverse,
    schema_of_variant,
    size,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from spinledger.functions import ColumnOrName, bind_once, as_column

NESTED_MARKER = " (nested)"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; return null unless it is a single JSON value of that shape.

    ``from_json`` ignores content after the first value and accepts a single object as an array.
    Wrapping the text as the first element of a two-element array catches both cases in one parse.
    A checksum after the array verifies that the text didn't close it early, since the text cannot
    feasibly contain its own hash.
    """
    return bind_once(
        as_column(text), lambda raw_json: _parse_wrapped(raw_json, data_type)
    )


def _parse_wrapped(text: Column, data_type: DataType) -> Column:
    checksum = xxhash64(text).cast("string")
    envelope = from_json(
        concat(lit('{"pair":['), text, lit(',null],"seal":"'), checksum, lit('"}')),
        StructType().add("pair", ArrayType(data_type)).add("seal", "string"),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (parsed["seal"] == checksum) & (size(parsed["pair"]) == 2)
        return when(is_valid, get(parsed["pair"], 0))

    return bind_once(envelope, unwrap)


def parse_records(text: ColumnOrName, record_type: DataType) -> Column:
    """Parse JSON records; return null unless ``text`` is a single array containing only objects."""
    records = parse_document(text, ArrayType(record_type))
    return bind_once(records, lambda parsed: when(forall(parsed, isnotnull), parsed))


def mark_nested(text: ColumnOrName, field_names: Iterable[str]) -> Column:
    """Append ``NESTED_MARKER`` to each key in ``field_names`` whose value is an object or array.

    ``from_json`` would otherwise read such a value into a string field as raw JSON; renaming the
    key makes the field absent instead. String values are unaffected, since inside a string the
    quote after the name would be escaped.
    """
    names_pattern = "|".join(map(re.escape, field_names))
    key_end_pattern = rf'"(?=\s*+:\s*+[\[{{])(?<="(?:{names_pattern})")'
    return regexp_replace(text, key_end_pattern, f'{NESTED_MARKER}"')


def strip_nested_markers(value: Column) -> Column:
    """Remove the markers added by :func:`mark_nested` from a nested value read as JSON text."""
    return replace(value, lit(f'{NESTED_MARKER}":'), lit('":'))


def object_entries(record: ColumnOrName) -> Column:
    """Return the entries of a JSON object read as a map, keeping the last of any duplicate key."""
    entries = reverse(map_entries(record))
    keys = reverse(map_keys(record))
    return when(size(array_distinct(keys)) == size(record), entries).otherwise(
        F.filter(entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1)
    )


def json_kind(variant: ColumnOrName) -> Column:
    """Return the JSON type: 'array', 'boolean', 'number', 'object' or 'string'; null for null."""
    inferred_type = lower(substring_index(schema_of_variant(variant), "<", 1))
    return when(
        inferred_type.isin("array", "boolean", "object", "string"), inferred_type
    ).when(inferred_type != "void", "number")


def json_integer(variant: ColumnOrName) -> Column:
    """Return the value as a long if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(
        schema_of_variant(variant) == "BIGINT", as_column(variant).try_cast("long")
    )
