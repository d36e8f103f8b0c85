"""Streaks: runs of consecutive months or days on a chart, or with at least one play.

A streak counts the periods that continue a run, so its count is the run's length minus one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, lag, row_number, when

from spinledger.analytics.charts import CHART_SIZE, build_listener_charts
from spinledger.analytics.churn import FIRST_STREAM
from spinledger.analytics.plays import with_short_names
from spinledger.functions.periods import month_label, period_label
from spinledger.operators.activity import (
    get_active_periods,
    periods_since_previous,
    run_id,
    find_consecutive_runs,
)
from spinledger.schemas import LISTENER

# Status labels for an entry that has been on the chart before.
STREAKS = "STREAKS"
NO_STREAKS = "NO STREAKS"


def artist_chart_streaks(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Classify each artist on a listener's monthly chart as new, continuing or returning."""
    gap = col("gap")
    status = (
        when(gap.isNull(), FIRST_STREAM).when(gap == 1, STREAKS).otherwise(NO_STREAKS)
    )
    return (
        build_listener_charts(plays, "artist", size)
        .withColumn("gap", periods_since_previous([LISTENER, "artist"], "month"))
        .select(
            LISTENER,
            month_label("month").alias("year_month"),
            "artist",
            status.alias("streak_status"),
        )
    )


def title_chart_streaks(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Find each title's runs of two or more months on a listener's chart, regardless of artist.

    A title's runs of equal length are merged into one row, with the earliest start and latest end.
    """
    return (
        find_consecutive_runs(
            build_listener_charts(plays, "track", size), [LISTENER, "track"], "month"
        )
        .where(col("length") > 1)
        .groupBy(LISTENER, "track", (col("length") - 1).alias("cnt_month_streaks"))
        .agg(
            month_label(F.min("first")).alias("streak_date_start"),
            month_label(F.max("last")).alias("streak_date_end"),
        )
    )


def compute_listening_streaks(
    plays: DataFrame, entity_keys: Sequence[str], shared_by: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly and daily streaks per listener and ``entity_keys``.

    Streaks are numbered chronologically and ranked by count. A streak starts at its run's second
    period. With ``shared_by``, each value of those columns gets its own entry per period and its
    own row per run; only the run's very first entry is excluded. A window partition then holds at
    most one row per period and value, so its size still doesn't grow with the play count.
    """
    partition_keys = [LISTENER, *entity_keys, "period"]
    entry_window = Window.partitionBy(*partition_keys).orderBy("period_no", *shared_by)
    continues_run = col("period_no") - lag("period_no").over(entry_window) <= 1
    streaks = (
        get_active_periods(plays, [LISTENER, *entity_keys], shared_by)
        .withColumns(
            {"continues_run": continues_run, "run": run_id(partition_keys, "period_no")}
        )
        .where("continues_run")
        .groupBy(*partition_keys, "run", *shared_by)
        .agg(
            count("*").alias("cnt_streaks"),
            F.min("period_no").alias("first"),
            F.max("period_no").alias("last"),
        )
    )
    chronological_window = Window.partitionBy(*partition_keys).orderBy("run")
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        desc("cnt_streaks"), "run", *shared_by
    )
    return streaks.select(
        LISTENER,
        "period",
        *entity_keys,
        *shared_by,
        dense_rank().over(chronological_window).cast("long").alias("nth_streak"),
        "cnt_streaks",
        period_label("first").alias("streak_start_date"),
        period_label("last").alias("streak_end_date"),
        row_number().over(rank_window).cast("long").alias("streak_rank"),
    )


def track_streaks(plays: DataFrame) -> DataFrame:
    """Run :func:`compute_listening_streaks` per title and artist; null is a separate artist."""
    return compute_listening_streaks(
        with_short_names(plays, "track"), ["track", "artist"]
    )


def title_streaks(plays: DataFrame) -> DataFrame:
    """Run :func:`compute_listening_streaks` per title across artists, with rows split by artist."""
    return compute_listening_streaks(
        with_short_names(plays, "track"), ["track"], shared_by=["artist"]
    )


def compute_artist_streaks(plays: DataFrame) -> DataFrame:
    """Run :func:`compute_listening_streaks` per artist, regardless of track."""
    return compute_listening_streaks(with_short_names(plays, "artist"), ["artist"])
