"""Strict parsers from strings to typed values. Malformed input returns null instead of raising.

Spark's built-in casts also accept '2024', 'yes' or '10:00' (as a time today), so every parser
validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    regexp_replace,
    substring_index,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType

from spinledger import schemas
from spinledger.functions import ColumnOrName, as_column
from spinledger.functions.clock import from_epoch_micros

_DATE = r"\d{4}-\d{2}-\d{2}"
_DATE_AND_TIME = rf"{_DATE}[T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?"
_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)"
_MAX_OFFSET_HOURS = 14


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text)


def iso_date(text: ColumnOrName) -> Column:
    """Parse 'yyyy-MM-dd' as a date."""
    return _null_unless_matches(text, _DATE).try_cast("date")


def minute_time(text: ColumnOrName) -> Column:
    """Parse 'yyyy-MM-dd HH:mm' as a timestamp."""
    return _null_unless_matches(text, rf"{_DATE} \d{{2}}:\d{{2}}").try_cast(
        "timestamp_ntz"
    )


def zoneless_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp that has no time zone, without zone conversion."""
    return _null_unless_matches(text, _DATE_AND_TIME).try_cast("timestamp_ntz")


def utc_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with 'Z' or an offset and convert it to UTC."""
    validated = _null_unless_matches(text, _DATE_AND_TIME + _ZONE)
    # Spark's cast only accepts a time zone after seconds, which are optional in ISO 8601.
    with_seconds = regexp_replace(validated, r"\A(.{16})(?=[Z+-])", "$1:00")
    return from_epoch_micros(unix_micros(with_seconds.try_cast("timestamp")))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, allowing the '.0' that dataframe tools add in columns with nulls."""
    return substring_index(
        _null_unless_matches(text, r"[+-]?\d+(\.0)?"), ".", 1
    ).try_cast("long")


def json_whole_number(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer in any JSON number notation. Spark renders 1700000000.0 as '1.7E9'."""
    number = _null_unless_matches(text, r"-?\d+(\.\d+)?([eE][+-]?\d{1,2})?").try_cast(
        "decimal(38, 19)"
    )
    integer = when((number % 1 == 0) & (number != 0), number).try_cast("long")
    return coalesce(whole_number(text), integer)


def flag(text: ColumnOrName) -> Column:
    """Parse 'true' or 'false' (case-insensitive) as a boolean."""
    return _null_unless_matches(text, "(?i:true|false)").cast("boolean")


def offset_minutes(text: ColumnOrName) -> Column:
    """Parse an offset like '+5.5 hours' (max 14) to minutes, rounding half away from zero."""
    number = substring_index(
        _null_unless_matches(text, r"[+-]\d+(\.\d+)? hours"), " ", 1
    )
    hours = number.try_cast("decimal(34, 31)")
    return when(F.abs(hours) <= _MAX_OFFSET_HOURS, F.round(hours * 60).cast("long"))


_PARSERS = {
    schemas.TEXT: as_column,
    schemas.INTEGER: whole_number,
    schemas.FLAG: flag,
    schemas.TIME: utc_time,
}


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string field from an export as its declared data type."""
    return _PARSERS[data_type](text)


def parse_json_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Like :func:`parse_as`, for a JSON value that was read as a string."""
    return (
        json_whole_number(text)
        if data_type == schemas.INTEGER
        else parse_as(text, data_type)
    )
