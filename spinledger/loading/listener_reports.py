"""Publish per-listener reports in each listener's local time."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, struct

from spinledger import schemas
from spinledger.analytics import cleaning, habits
from spinledger.functions.clock import DEFAULT_OFFSET_MINUTES
from spinledger.functions.measures import sums
from spinledger.loading.master_tables import MasterTable, publish_all
from spinledger.schemas import LISTENER
from spinledger.sources.tables import Warehouse

_REPORTS = (
    ("listening_clock", schemas.WEEKLY_CLOCK, habits.weekly_clock),
    ("daily_listening_calendar", schemas.DAILY_CALENDAR, habits.daily_calendar),
    ("year_in_review", schemas.YEARLY_REVIEW, habits.yearly_review),
)


def publish(
    plays: DataFrame,
    settings: DataFrame,
    warehouse: Warehouse,
    default_offset_minutes: int = DEFAULT_OFFSET_MINUTES,
) -> DataFrame:
    """Overwrite and log the clock, calendar and review tables, and return a per-listener summary."""
    tables = [
        MasterTable(
            name, schema, partial(build, offset_minutes=col(cleaning.LISTENER_OFFSET))
        )
        for name, schema, build in _REPORTS
    ]
    publish_all(
        cleaning.with_listener_offsets(plays, settings, default_offset_minutes),
        warehouse,
        tables,
    )
    overview = _build_overview(*[table.table(warehouse).read() for table in tables])
    return cleaning.with_listener_offsets(
        overview, settings, default_offset_minutes
    ).select(LISTENER, cleaning.LISTENER_OFFSET, *overview.columns[1:])


def _build_overview(
    clock: DataFrame, calendar: DataFrame, review: DataFrame
) -> DataFrame:
    """Join each listener's calendar totals, peak hour and latest year's top artists and track."""
    calendar_totals = calendar.groupBy(LISTENER).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count_if(col("n_plays") > 0).alias("n_days"),
        *sums("n_plays"),
        F.max("day_streak").alias("longest_day_streak"),
    )
    peak_hour = F.min(struct(-col("min_played"), "weekday", "time_h"))
    latest_favourites = max_by(
        struct("top_artists", "top_track", "top_track_artist"), "play_year"
    )
    return (
        calendar_totals.join(
            clock.groupBy(LISTENER).agg(peak_hour.alias("peak")), LISTENER
        )
        .join(review.groupBy(LISTENER).agg(latest_favourites.alias("latest")), LISTENER)
        .select(
            *calendar_totals.columns,
            col("peak.weekday").alias("peak_weekday"),
            col("peak.time_h").alias("peak_hour"),
            "latest.*",
        )
    )
