"""Activity time series: active periods, gaps and consecutive runs per key.

Each series is aggregated before window functions are applied, so a window partition holds one
row per calendar period regardless of how many plays the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from spinledger.functions.periods import DAILY, MONTHLY, day_number, month_number


def count_monthly_plays(
    plays: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate ``cnt_stream`` and any extra ``measures`` by key and UTC ``month`` number of ``ts``."""
    return (
        plays.where(col("ts").isNotNull())
        .groupBy(*keys, month_number("ts").alias("month"))
        .agg(count("*").alias("cnt_stream"), *measures)
    )


def active_day_bitmask() -> Column:
    """Aggregate one month of plays into a bitmask with bit ``d`` set if day ``d`` has a play."""
    return bit_or(expr("shiftleft(1, dayofmonth(ts))"))


def get_active_periods(
    plays: DataFrame, keys: Sequence[str], detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each active UTC month and each active day, per key and ``detail_cols``.

    ``period`` is the grain and ``period_no`` is the month or day number. Each month is shuffled as
    one row with a bitmask of its days, so both grains together cost one scan and one monthly-grain
    shuffle. The result is partitioned by ``keys``, so windows and aggregations that include them
    need no further shuffle. Input already partitioned by one of the keys isn't shuffled at all.
    """
    months = (
        plays.where(col("ts").isNotNull())
        .groupBy(
            *keys,
            *detail_cols,
            trunc(col("ts").cast("date"), "month").alias("first_day"),
        )
        .agg(active_day_bitmask().alias("days"))
        .groupBy(*keys)
        .agg(collect_list(struct(*detail_cols, "first_day", "days")).alias("months"))
        .select(*keys, inline("months"))
    )
    day = col("day")
    is_monthly = day == 0
    return (
        months.withColumn("day", explode(sequence(lit(0), lit(31))))
        .where(is_monthly | (bit_get("days", day) == 1))
        .select(
            *keys,
            *detail_cols,
            when(is_monthly, MONTHLY).otherwise(DAILY).alias("period"),
            when(is_monthly, month_number("first_day"))
            .otherwise(day_number("first_day") + day - 1)
            .alias("period_no"),
        )
    )


def periods_since_previous(keys: Sequence[str], period_col: str) -> Column:
    """Return the number of periods since the key's previous row: 1 if adjacent, null if none."""
    return col(period_col) - lag(period_col).over(
        Window.partitionBy(*keys).orderBy(period_col)
    )


def run_id(keys: Sequence[str], period_col: str) -> Column:
    """Return an increasing ID for each run of consecutive periods (gaps and islands)."""
    return col(period_col) - dense_rank().over(
        Window.partitionBy(*keys).orderBy(period_col)
    )


def find_consecutive_runs(
    series: DataFrame, keys: Sequence[str], period_col: str, *measures: Column
) -> DataFrame:
    """Return one row per run of consecutive periods, with its ``first``, ``last`` and ``length``."""
    return (
        series.withColumn("run", run_id(keys, period_col))
        .groupBy(*keys, "run")
        .agg(
            F.min(period_col).alias("first"), F.max(period_col).alias("last"), *measures
        )
        .withColumn("length", (col("last") - col("first") + 1).cast("long"))
        .drop("run")
    )


def fill_idle_periods(
    series: DataFrame,
    keys: Sequence[str],
    period_col: str,
    count_cols: Sequence[str],
    end_period: Column | None = None,
) -> DataFrame:
    """Fill the gaps after each key's first period with rows whose ``count_cols`` are zero.

    The series ends at ``end_period``, which no row may exceed, or by default at the key's last
    period. ``idle_for`` is the number of periods since the most recent active one. Each row is
    exploded to fill the gap after it, which avoids a join to a calendar table.
    """
    active_period = col("active_period")
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    intervals = series.select(
        *keys,
        *count_cols,
        col(period_col).alias("active_period"),
        coalesce(
            next_period - 1, col(period_col) if end_period is None else end_period
        ).alias("stretch_end"),
    )
    return intervals.withColumn(
        period_col, explode(sequence(active_period, "stretch_end"))
    ).select(
        *keys,
        period_col,
        *[
            when(col(period_col) == active_period, col(name)).otherwise(0).alias(name)
            for name in count_cols
        ],
        (col(period_col) - active_period).cast("long").alias("idle_for"),
    )
