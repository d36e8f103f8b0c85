"""Jobs that build master tables from raw plays, write them and return the stored data."""

from pyspark.sql import DataFrame, SparkSession

from spinledger import schemas
from spinledger.analytics import cleaning, enrichment
from spinledger.functions.clock import DEFAULT_OFFSET_MINUTES
from spinledger.loading import csv_set, listener_reports, master_tables
from spinledger.loading.master_tables import MasterTable
from spinledger.plans.local_time import read_plays_and_offset
from spinledger.sources import csv_tables
from spinledger.sources.inputs import (
    read_input,
    read_plays,
    read_run_logs,
    read_saved,
    read_settings,
)
from spinledger.sources.tables import Warehouse


def _publish(
    table: MasterTable, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    return table.publish(read_plays(spark, data_dir), Warehouse(spark, warehouse_dir))


def publish_master_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    offset_minutes: int = DEFAULT_OFFSET_MINUTES,
    own_offsets: bool = False,
) -> DataFrame:
    """Rebuild all eight master tables, log each outcome and return the table sizes."""
    plays, offset = read_plays_and_offset(spark, data_dir, offset_minutes, own_offsets)
    tables = [master_tables.clean_plays_table(offset), *master_tables.REPORTS]
    return master_tables.publish_all(plays, Warehouse(spark, warehouse_dir), tables)


def clean_extended_plays(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    offset_minutes: int = DEFAULT_OFFSET_MINUTES,
    own_offsets: bool = False,
) -> DataFrame:
    """Publish master plays, dropping zero-length plays and adding local times and duration units."""
    plays, offset = read_plays_and_offset(spark, data_dir, offset_minutes, own_offsets)
    return master_tables.clean_plays_table(offset).publish(
        plays, Warehouse(spark, warehouse_dir)
    )


def skip_rate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the skip rate per listener and track, ordered by play count descending."""
    return _publish(master_tables.SKIP_RATE, spark, data_dir, warehouse_dir)


def churn_artist(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish monthly and daily artist status: first, active, returning ('CHURN') or reactivated."""
    return _publish(master_tables.ARTIST_CHURN, spark, data_dir, warehouse_dir)


def churn_tracks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish monthly and daily track status: first, active, returning ('CHURN') or reactivated."""
    return _publish(master_tables.TRACK_CHURN, spark, data_dir, warehouse_dir)


def streaks_artist(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each listener's monthly top ten artists, labeled as new, retained or returning."""
    return _publish(master_tables.ARTIST_CHART_STREAKS, spark, data_dir, warehouse_dir)


def streaks_track(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each track title's streaks of consecutive months in a listener's top ten."""
    return _publish(master_tables.TITLE_CHART_STREAKS, spark, data_dir, warehouse_dir)


def streaks_tracks_agg(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish numbered and ranked monthly and daily streaks per listener, track and artist."""
    return _publish(master_tables.TRACK_STREAKS, spark, data_dir, warehouse_dir)


def streaks_artist_agg(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish streaks computed per title across artists, broken down by contributing artist."""
    return _publish(master_tables.TITLE_STREAKS, spark, data_dir, warehouse_dir)


def churn_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Publish monthly status per listener and artist through ``as_of``, including inactive months."""
    return _publish(
        master_tables.churn_snapshot_table(as_of), spark, data_dir, warehouse_dir
    )


def enriched_plays(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    offset_minutes: int = DEFAULT_OFFSET_MINUTES,
    own_offsets: bool = False,
) -> DataFrame:
    """Publish master plays enriched with artist and album URIs from the listener's library."""
    library_dfs = [
        read_saved(spark, data_dir, section) for section in ("artists", "albums")
    ]
    plays, offset = read_plays_and_offset(spark, data_dir, offset_minutes, own_offsets)
    table = master_tables.enriched_plays_table(*library_dfs, offset)
    return table.publish(plays, Warehouse(spark, warehouse_dir))


def enrich_track_attributes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all raw plays enriched with track genre, tempo and mood."""
    enriched_df = enrichment.with_track_attributes(
        read_plays(spark, data_dir), read_input(spark, data_dir, "track_attributes")
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table("master/plays_with_attributes")
        .replace(enriched_df)
    )


def export_master_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    offset_minutes: int = DEFAULT_OFFSET_MINUTES,
    own_offsets: bool = False,
) -> DataFrame:
    """Export master plays as CSV using the schema's column formats, and read them back."""
    clean_df = cleaning.clean_plays(
        *read_plays_and_offset(spark, data_dir, offset_minutes, own_offsets)
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return csv_tables.export_csv(
        clean_df, warehouse, "csv/clean_extended_plays", schemas.CLEAN_PLAYS
    )


def export_raw_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export raw plays as CSV for tools without Parquet support, and read them back."""
    plays = read_plays(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return csv_tables.export_csv(
        plays, warehouse, "csv/extended_stream_table", schemas.RAW_PLAYS
    )


def export_output_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    offset_minutes: int = DEFAULT_OFFSET_MINUTES,
) -> DataFrame:
    """Export plays, library, churn snapshot and history as CSV, and return the file totals."""
    plays, offset = read_plays_and_offset(
        spark, data_dir, offset_minutes, own_offsets=True
    )
    library_dfs = {
        section: read_saved(spark, data_dir, section)
        for section in schemas.LIBRARY.names
    }
    run_logs = read_run_logs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return csv_set.export_all(plays, library_dfs, run_logs, warehouse, offset)


def publish_listener_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    offset_minutes: int = DEFAULT_OFFSET_MINUTES,
) -> DataFrame:
    """Publish clock, calendar and review reports in each listener's local time; return a summary."""
    plays = read_plays(spark, data_dir)
    settings = read_settings(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return listener_reports.publish(plays, settings, warehouse, offset_minutes)
