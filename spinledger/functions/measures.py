"""Metrics and filter predicates shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from spinledger.functions import ColumnOrName, as_column

SKIP_COUNTS = ["count_skipped", "count_unskipped", "count_total"]


def has_nonzero_duration(ms_played: ColumnOrName = "ms_played") -> Column:
    """Return the cleaning filter for non-null, nonzero durations. Negative durations pass."""
    return as_column(ms_played) != 0


def has_positive_duration() -> Column:
    """Return the filter for plays with a positive duration, used by listening-time reports."""
    return col("ms_played") > 0


def ms_to_minutes(ms_played: ColumnOrName) -> Column:
    """Convert milliseconds to minutes without rounding."""
    return as_column(ms_played) / 60_000.0


def duration_columns(ms_played: ColumnOrName) -> list[Column]:
    """Return a duration as ``ms_played``, ``sec_played`` and ``min_played`` columns."""
    ms_played = as_column(ms_played)
    return [
        ms_played.alias("ms_played"),
        (ms_played / 1000.0).alias("sec_played"),
        ms_to_minutes(ms_played).alias("min_played"),
    ]


def skip_counts() -> list[Column]:
    """Return the ``SKIP_COUNTS`` aggregates. A null ``skipped`` counts only toward the total."""
    return [
        count_if("skipped").alias("count_skipped"),
        count_if(~col("skipped")).alias("count_unskipped"),
        count("*").alias("count_total"),
    ]


def skip_ratio() -> Column:
    """Compute the fraction of plays skipped from a row's ``SKIP_COUNTS``."""
    return col("count_skipped") / col("count_total")


def sums(*names: str) -> list[Column]:
    """Sum pre-aggregated columns, preserving their names."""
    return [F.sum(name).alias(name) for name in names]
