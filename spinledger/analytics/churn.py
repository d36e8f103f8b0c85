"""Churn and retention: when listeners start, continue, stop and resume playing artists or tracks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    try_divide,
    when,
)

from spinledger.analytics.plays import with_short_names
from spinledger.functions import all_not_null
from spinledger.functions.periods import (
    month_label,
    month_number,
    parse_month_number,
    period_label,
)
from spinledger.operators.activity import (
    get_active_periods,
    fill_idle_periods,
    periods_since_previous,
    count_monthly_plays,
)
from spinledger.schemas import ARTIST, LISTENER, TRACK

# Status labels used in the churn tables.
FIRST_STREAM = "FIRST STREAM"
ACTIVE = "ACTIVE"
CHURN = "CHURN"
REACTIVATED = "REACTIVATED"


def filter_music_plays(plays: DataFrame) -> DataFrame:
    """Keep plays with a timestamp and artist, renaming columns to ``artist_name`` and ``track_name``."""
    column_mapping = {ARTIST: "artist_name", TRACK: "track_name"}
    return plays.where(all_not_null("ts", ARTIST)).withColumnsRenamed(column_mapping)


def churn_status(current: Column, previous: Column, before_previous: Column) -> Column:
    """Derive an active period's status from its number and those of the two prior active periods.

    'CHURN' marks the first active period after a gap, since idle periods have no row to label.
    'REACTIVATED' marks the period immediately after that one.
    """
    return (
        when(previous.isNull(), FIRST_STREAM)
        .when(current - previous > 1, CHURN)
        .when(previous - before_previous > 1, REACTIVATED)
        .otherwise(ACTIVE)
    )


def with_churn_status(activity: DataFrame, subject: Sequence[str]) -> DataFrame:
    """Add ``year_month`` and ``final_status`` to the active periods of each listener and subject."""
    period_window = Window.partitionBy(LISTENER, *subject, "period").orderBy(
        "period_no"
    )
    previous_periods = [
        lag("period_no", offset).over(period_window) for offset in (1, 2)
    ]
    status = churn_status(col("period_no"), *previous_periods)
    return activity.withColumns(
        {"year_month": period_label("period_no"), "final_status": status}
    )


def _compute_churn(plays: DataFrame, subject: Sequence[str]) -> DataFrame:
    labeled_periods = with_churn_status(
        get_active_periods(filter_music_plays(plays), [LISTENER, *subject]), subject
    )
    return labeled_periods.select(
        LISTENER, "period", "year_month", *subject, "final_status"
    )


def artist_churn(plays: DataFrame) -> DataFrame:
    """Compute :func:`churn_status` for every month and day in which a listener played an artist."""
    return _compute_churn(plays, ["artist_name"])


def track_churn(plays: DataFrame) -> DataFrame:
    """Compute :func:`artist_churn` per track and artist, treating a null title as its own track."""
    return _compute_churn(plays, ["track_name", "artist_name"])


def _latest_month(plays: DataFrame) -> Column:
    return plays.select(month_number(F.max("ts"))).scalar()


def get_snapshot_month(plays: DataFrame) -> str | None:
    """Return the default end month ('yyyy-MM') of :func:`monthly_snapshot`, or None if empty."""
    return (
        filter_music_plays(plays)
        .select(month_label(month_number(F.max("ts"))))
        .first()[0]
    )


def monthly_snapshot(
    plays: DataFrame,
    as_of: str | None = None,
    subject: Sequence[str] = ("artist_name",),
) -> DataFrame:
    """Return each listener-subject pair's status for every month from its first through ``as_of``.

    Idle months are included: here 'CHURN' marks a month without plays and 'REACTIVATED' the first
    active month after one.
    ``as_of`` is 'yyyy-MM' and defaults to the latest month with a play; later plays are ignored.
    """
    music_plays = filter_music_plays(plays)
    keys = [LISTENER, *subject]
    monthly_counts = count_monthly_plays(music_plays, keys)
    if as_of is None:
        end_month = _latest_month(music_plays)
    else:
        end_month = lit(parse_month_number(as_of))
        monthly_counts = monthly_counts.where(col("month") <= end_month)
    # Compute gaps before filling in the far more numerous idle months, to avoid sorting those rows.
    monthly_counts = monthly_counts.withColumn(
        "gap", periods_since_previous(keys, "month")
    )
    status = (
        when(col("cnt_stream") == 0, CHURN)
        .when(isnull("gap"), FIRST_STREAM)
        .when(col("gap") > 1, REACTIVATED)
        .otherwise(ACTIVE)
    )
    return fill_idle_periods(
        monthly_counts, keys, "month", ["cnt_stream", "gap"], end_month
    ).select(
        LISTENER,
        month_label("month").alias("year_month"),
        *subject,
        "cnt_stream",
        status.alias("status"),
    )


def compute_audience_flow(plays: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned listeners per artist and month.

    The churned count is the previous month's audience minus the retained count, so idle months
    only need to be filled in per artist rather than per listener.
    """
    valid_plays = with_short_names(plays, "ts", "artist")
    pair_keys = [LISTENER, "artist"]
    gap = col("gap")
    active_count_cols = ["n_first", "n_kept", "n_reactivated"]
    active_months = (
        count_monthly_plays(valid_plays, pair_keys)
        .withColumn("gap", periods_since_previous(pair_keys, "month"))
        .groupBy("artist", "month")
        .agg(
            count_if(gap.isNull()).alias("n_first"),
            count_if(gap == 1).alias("n_kept"),
            count_if(gap > 1).alias("n_reactivated"),
            count("*").alias("audience"),
        )
    )
    all_months = fill_idle_periods(
        active_months,
        ["artist"],
        "month",
        [*active_count_cols, "audience"],
        _latest_month(valid_plays),
    )
    previous_audience = lag("audience", 1, 0).over(
        Window.partitionBy("artist").orderBy("month")
    )
    return all_months.withColumn("n_lost", previous_audience - col("n_kept")).select(
        "artist",
        month_label("month").alias("year_month"),
        *active_count_cols,
        "n_lost",
        try_divide("n_lost", col("n_kept") + col("n_lost")).alias("churn_rate"),
    )


def compute_cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute monthly retention of listener-artist pairs, in cohorts by first active month."""
    valid_plays = with_short_names(plays, "ts", "artist")
    pair_keys = [LISTENER, "artist"]
    retained = (
        count_monthly_plays(valid_plays, pair_keys)
        .withColumn("cohort", F.min("month").over(Window.partitionBy(*pair_keys)))
        .groupBy("cohort", "month")
        .agg(count("*").alias("n_retained"))
    )
    return (
        fill_idle_periods(
            retained, ["cohort"], "month", ["n_retained"], _latest_month(valid_plays)
        )
        .withColumn(
            "cohort_size", F.max("n_retained").over(Window.partitionBy("cohort"))
        )
        .select(
            month_label("cohort").alias("cohort_month"),
            (col("month") - col("cohort")).cast("long").alias("months_since"),
            "cohort_size",
            "n_retained",
            (col("n_retained") / col("cohort_size")).alias("retention"),
        )
    )
