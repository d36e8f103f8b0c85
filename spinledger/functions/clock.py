"""Local time and epoch conversions for timestamps without a time zone (``TIMESTAMP_NTZ``).

This module avoids ``date_format``, ``date_trunc`` and ``timestampdiff`` because they convert
through the session time zone and shift timestamps that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    extract,
    greatest,
    length,
    lit,
    lpad,
    make_dt_interval,
    minute,
    timestamp_add,
    when,
)

from spinledger.functions import ColumnOrName, as_column, integer_divide

# Offset in minutes ahead of UTC, as a constant or a per-row column.
Offset = Column | int

DEFAULT_OFFSET_MINUTES = 7 * 60
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def add_minutes(ts: ColumnOrName, minutes: Column | int) -> Column:
    """Add ``minutes`` to ``ts``, for example to apply a fixed UTC offset."""
    return as_column(ts) + make_dt_interval(mins=lit(minutes).cast("int"))


def epoch_micros(ts: ColumnOrName) -> Column:
    """Convert ``ts`` to microseconds since 1970-01-01 00:00."""
    return integer_divide(as_column(ts) - _epoch(), expr("INTERVAL '0.000001' SECOND"))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def epoch_to_local(seconds: ColumnOrName, offset_minutes: Offset) -> Column:
    """Convert epoch seconds to local time.

    The result is null outside the years 1 to 9999, for example when the input is in milliseconds.
    """
    seconds = as_column(seconds)
    offset_sec = offset_minutes * 60
    in_range = seconds.between(
        MIN_EPOCH_SECONDS - offset_sec, MAX_EPOCH_SECONDS - offset_sec
    )
    return when(in_range, from_epoch_micros((seconds + offset_sec) * MICROS_PER_SECOND))


def start_of_minute(ts: ColumnOrName) -> Column:
    """Truncate ``ts`` to the minute."""
    return as_column(ts) - make_dt_interval(secs=extract(lit("SECOND"), ts))


def zero_pad(number: ColumnOrName, width: int = 2) -> Column:
    """Left-pad a non-negative number with zeros to a string of at least ``width`` digits."""
    digits = as_column(number).cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def clock_columns(ts: ColumnOrName, prefix: str = "") -> list[Column]:
    """Derive the ``time_hm`` ('HH:mm') and ``time_h`` (hour) columns from ``ts``."""
    hour = F.hour(ts)
    time_hm = concat(zero_pad(hour), lit(":"), zero_pad(minute(ts)))
    return [
        time_hm.alias(f"{prefix}time_hm"),
        hour.cast("long").alias(f"{prefix}time_h"),
    ]


def local_date(ts: ColumnOrName, offset_minutes: Offset) -> Column:
    """Return the local date of a UTC timestamp at a fixed offset."""
    return add_minutes(ts, offset_minutes).cast("date")


def local_columns(
    ts: ColumnOrName, offset_minutes: Offset, prefix: str = ""
) -> list[Column]:
    """Derive local ``date``, ``time_hm`` and ``time_h`` from a UTC timestamp at a fixed offset."""
    return [
        local_date(ts, offset_minutes).alias(f"{prefix}date"),
        *clock_columns(add_minutes(ts, offset_minutes), prefix),
    ]
