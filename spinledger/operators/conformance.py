"""Validate and cast DataFrames against a declared schema.

``DataFrame.to`` silently drops extra columns and adds missing ones, so it can't be used to
validate a write.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_csv, when
from pyspark.sql.types import StructField, StructType

from spinledger import schemas
from spinledger.functions.clock import zero_pad

UNDECLARED = "undeclared"
MISSING = "missing"
WRONG_TYPE = "wrong type"


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's columns or types don't match the expected schema."""


def find_schema_mismatches(actual: StructType, expected: StructType) -> dict[str, str]:
    """Map each mismatched column to its kind of mismatch, ignoring order and nullability."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    mismatches = {
        name: UNDECLARED for name in actual_types if name not in expected_types
    }
    for name, data_type in expected_types.items():
        if actual_types.get(name) != data_type:
            mismatches[name] = WRONG_TYPE if name in actual_types else MISSING
    return mismatches


def require_schema(df: DataFrame, schema: StructType, schema_name: str) -> DataFrame:
    """Return ``df`` in the schema's column order; raise :class:`SchemaMismatch` on a mismatch."""
    mismatches = find_schema_mismatches(df.schema, schema)
    if mismatches:
        details = ", ".join(f"{name} ({reason})" for name, reason in mismatches.items())
        raise SchemaMismatch(f"Columns differ from {schema_name}: {details}.")
    return df if df.columns == schema.names else df.select(*schema.names)


def cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in order. Values that can't be cast become null."""
    return df.select(*[col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])


def apply_formats(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply :func:`cast_to`, then render columns with ``format`` metadata as formatted strings."""
    return cast_to(df, schema).select(*[_format_field(f).alias(f.name) for f in schema])


def _format_field(field: StructField) -> Column:
    value = col(field.name)
    pattern = field.metadata.get("format")
    if pattern is None or field.dataType == schemas.TEXT:
        return value
    if field.dataType == schemas.INTEGER:
        return zero_pad(value, len(pattern))
    # Unlike date_format, to_csv formats a TIMESTAMP_NTZ without applying the session time zone.
    formatted = to_csv(
        struct(value), {"timestampNTZFormat": pattern, "dateFormat": pattern}
    )
    return when(value.isNotNull(), formatted)
