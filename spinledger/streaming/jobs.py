"""Runnable streaming jobs over the input tables of a data folder.

Each job processes the files that arrived since its last run in the same ``warehouse_dir``, stops
and returns its table. To run one continuously, ``start`` its counterpart in ``live_tables``.
"""

from pyspark.sql import DataFrame, SparkSession

from spinledger.loading.raw_tables import FIRST_DELIVERY
from spinledger.operators.timeline import SESSION_GAP_MINUTES
from spinledger.sources.inputs import read_saved, stream_input
from spinledger.sources.tables import Warehouse
from spinledger.streaming import live_tables


def stream_ingest_new_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    uri_prefix: str = "",
) -> DataFrame:
    """Ingest each new history file in the inbox once and merge its plays into the raw table."""
    files = stream_input(spark, data_dir, "inbox_files")
    raw_plays = live_tables.raw_plays(
        files, Warehouse(spark, warehouse_dir), uri_prefix
    ).catch_up()
    return raw_plays.drop(FIRST_DELIVERY)


def stream_enriched_plays(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate incoming plays, and enrich them with library URIs."""
    return live_tables.enriched_plays(
        stream_input(spark, data_dir, "play_batches"),
        read_saved(spark, data_dir, "artists"),
        read_saved(spark, data_dir, "albums"),
        Warehouse(spark, warehouse_dir),
    ).catch_up()


def stream_skip_rate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update catalog-wide skip rates from incoming batches."""
    batches = stream_input(spark, data_dir, "play_batches")
    return live_tables.skip_rates(batches, Warehouse(spark, warehouse_dir)).catch_up()


def stream_monthly_top_tracks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each listener's monthly top ten tracks."""
    plays = stream_input(spark, data_dir, "extended_plays")
    return live_tables.track_charts(plays, Warehouse(spark, warehouse_dir)).catch_up()


def stream_churn_artist(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the latest monthly churn status of each listener-artist pair."""
    plays = stream_input(spark, data_dir, "extended_plays")
    return live_tables.artist_statuses(
        plays, Warehouse(spark, warehouse_dir)
    ).catch_up()


def stream_daily_streaks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each listener's latest and longest daily listening streak."""
    plays = stream_input(spark, data_dir, "extended_plays")
    return live_tables.day_streaks(plays, Warehouse(spark, warehouse_dir)).catch_up()


def stream_listening_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Update listening sessions, merging them when a late play closes the gap between them."""
    plays = stream_input(spark, data_dir, "extended_plays")
    return live_tables.sessions(
        plays, Warehouse(spark, warehouse_dir), gap_minutes
    ).catch_up()


def stream_table_freshness(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor the load history and flag the tables whose latest load failed."""
    run_logs = stream_input(spark, data_dir, "run_logs")
    return live_tables.freshness(run_logs, Warehouse(spark, warehouse_dir)).catch_up()
