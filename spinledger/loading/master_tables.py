"""Master tables, rebuilt from the raw plays."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from spinledger import schemas
from spinledger.analytics import churn, cleaning, enrichment, history, skips, streaks
from spinledger.analytics.quality import get_table_shape
from spinledger.functions.clock import DEFAULT_OFFSET_MINUTES, Offset
from spinledger.loading import journal
from spinledger.operators.merging import (
    filter_to_batch_listeners,
    union_all,
    whole_listeners,
)
from spinledger.schemas import LISTENER
from spinledger.session import cached, materialize, run_concurrently
from spinledger.sources.tables import Table, Warehouse, empty_dataframe

SUMMARY_INPUT_COLUMNS = [LISTENER, "ts", *skips.RECORDING_KEYS, "skipped"]


@dataclass(frozen=True)
class MasterTable:
    """A report built from the raw plays and stored with a declared schema.

    ``is_personal`` means that each listener's rows depend only on that listener's data.
    ``is_summary`` means that it aggregates plays per listener and reads only ``SUMMARY_INPUT_COLUMNS``.
    """

    name: str
    schema: StructType
    build: Callable[[DataFrame], DataFrame]
    arrange: Callable[[DataFrame], DataFrame] | None = None
    is_personal: bool = True
    is_summary: bool = False

    def table(self, warehouse: Warehouse) -> Table:
        """Return the underlying warehouse table."""
        return warehouse.table(f"master/{self.name}", self.schema, key=[LISTENER])

    def publish(
        self,
        plays: DataFrame,
        warehouse: Warehouse,
        changed_listeners: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the table, rejecting results that don't match the declared or stored schema.

        If ``changed_listeners`` is given, an existing ``is_personal`` table is rebuilt only for them.
        """
        table = self.table(warehouse)
        write = table.replace
        if changed_listeners is not None and self.is_personal and table.exists():
            plays = filter_to_batch_listeners(plays, changed_listeners)
            write = partial(table.upsert, remove=changed_listeners)
        if self.arrange is None:
            write(self.build(plays))
        else:
            # Cache because a sort scans its input twice, first to sample the range boundaries.
            with cached(self.build(plays)) as rows:
                write(self.arrange(rows))
        return table.read()


_summary_table = partial(MasterTable, is_summary=True)


def _sort_monthly_first(*sort_cols: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.orderBy(LISTENER, desc("period"), *sort_cols)


def _sort_longest_streak_first(rows: DataFrame) -> DataFrame:
    return rows.orderBy(LISTENER, desc("cnt_month_streaks"), "track")


def clean_plays_table(offset_minutes: Offset = DEFAULT_OFFSET_MINUTES) -> MasterTable:
    """Define the cleaned plays table, with local times at the given UTC offset."""
    build = partial(cleaning.clean_plays, offset_minutes=offset_minutes)
    return MasterTable("clean_extended_plays", schemas.CLEAN_PLAYS, build)


def enriched_plays_table(
    saved_artists: DataFrame,
    saved_albums: DataFrame,
    offset_minutes: Offset = DEFAULT_OFFSET_MINUTES,
) -> MasterTable:
    """Define the table of cleaned plays enriched with saved artist and album URIs."""

    def build(plays: DataFrame) -> DataFrame:
        enriched = enrichment.with_library_uris(plays, saved_artists, saved_albums)
        return cleaning.clean_plays(enriched, offset_minutes)

    return MasterTable("enriched_plays", schemas.ENRICHED_PLAYS, build)


def churn_snapshot_table(as_of: str | None = None) -> MasterTable:
    """Define the table of monthly artist statuses through ``as_of``, including inactive months."""
    build = partial(churn.monthly_snapshot, as_of=as_of)
    return _summary_table(
        "churn_snapshot", schemas.CHURN_SNAPSHOT, build, is_personal=bool(as_of)
    )


def bind_listener_offsets(
    table: MasterTable, settings: DataFrame, default_minutes: int
) -> MasterTable:
    """Wrap a table that uses the ``LISTENER_OFFSET`` column so it is looked up in ``settings``."""

    def build(plays: DataFrame) -> DataFrame:
        return table.build(
            cleaning.with_listener_offsets(plays, settings, default_minutes)
        )

    return replace(table, build=build)


# Sorted tables are range-partitioned on the full sort key, so a high-volume listener spans files.
SKIP_RATE = _summary_table(
    "skip_rate", schemas.SKIP_RATE, skips.skip_rates, skips.most_played_first
)
ARTIST_CHURN = _summary_table("churn_artist", schemas.ARTIST_CHURN, churn.artist_churn)
TRACK_CHURN = _summary_table(
    "churn_tracks",
    schemas.TRACK_CHURN,
    churn.track_churn,
    _sort_monthly_first("year_month", "track_name"),
)
ARTIST_CHART_STREAKS = _summary_table(
    "streaks_artist", schemas.ARTIST_CHART_STREAKS, streaks.artist_chart_streaks
)
TITLE_CHART_STREAKS = _summary_table(
    "streaks_track",
    schemas.TITLE_CHART_STREAKS,
    streaks.title_chart_streaks,
    _sort_longest_streak_first,
)
TRACK_STREAKS = _summary_table(
    "streaks_tracks_agg",
    schemas.LISTENING_STREAKS,
    streaks.track_streaks,
    _sort_monthly_first("track"),
)
TITLE_STREAKS = _summary_table(
    "streaks_artist_agg",
    schemas.LISTENING_STREAKS,
    streaks.title_streaks,
    _sort_monthly_first("track"),
)
REPORTS = (
    SKIP_RATE,
    ARTIST_CHURN,
    TRACK_CHURN,
    ARTIST_CHART_STREAKS,
    TITLE_CHART_STREAKS,
    TRACK_STREAKS,
    TITLE_STREAKS,
)


def publish_all(
    plays: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[MasterTable],
    changed_listeners: DataFrame | None = None,
) -> DataFrame:
    """Publish ``tables`` concurrently, log each outcome and return the table sizes.

    A table whose write is rejected or fails keeps its existing rows and doesn't block the others.
    Errors are raised together as an ``ExceptionGroup`` after all outcomes are logged.

    On a full rebuild, the summary tables share a single shuffle of their input columns.
    """
    spark, errors, summary_input = warehouse.spark, [], plays

    def publish_table(table: MasterTable) -> DataFrame:
        state = history.UPDATED if table.table(warehouse).exists() else history.CREATED
        try:
            published = table.publish(
                summary_input if table.is_summary else plays,
                warehouse,
                changed_listeners,
            )
        except Exception as error:
            errors.append(error)
            return journal.failure(spark, table.name, history.NOT_WRITTEN, str(error))
        labels = {"table_name": table.name, "status": history.SUCCESS, "state": state}
        return get_table_shape(published).withColumns(
            {name: lit(value) for name, value in labels.items()}
        )

    with ExitStack() as stack:
        if changed_listeners is None and any(table.is_summary for table in tables):
            # Safe to suppress: a read error recurs for each table and is logged there.
            with suppress(Exception):
                summary_input = stack.enter_context(
                    whole_listeners(plays.select(*SUMMARY_INPUT_COLUMNS))
                )
        results = run_concurrently(
            spark, [partial(publish_table, table) for table in tables]
        )
    outcomes = materialize(
        union_all([empty_dataframe(spark, journal.OUTCOMES), *results])
    )
    journal.record_outcomes(warehouse, outcomes)
    if errors:
        raise ExceptionGroup("Some master tables were not published.", errors)
    return outcomes.select("table_name", "n_row", "n_col", "n_listeners")
