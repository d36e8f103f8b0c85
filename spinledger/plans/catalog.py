"""Track, artist and platform reports aggregated across all listeners."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.analytics import (
    charts,
    churn,
    estimates,
    habits,
    networks,
    sessions,
    skips,
)
from spinledger.analytics.charts import CHART_SIZE
from spinledger.sources.inputs import read_input, read_plays
from spinledger.sources.tables import Warehouse


def overall_chart_movement(
    spark: SparkSession, data_dir: str, size: int = CHART_SIZE
) -> DataFrame:
    """Build the monthly track chart with the previous month's rank, peak and current streak."""
    return charts.build_overall_chart(read_plays(spark, data_dir), size)


def artist_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's new, retained, reactivated and churned listeners by month."""
    return churn.compute_audience_flow(read_plays(spark, data_dir))


def artist_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts of artists discovered in the same month."""
    return churn.compute_cohort_retention(read_plays(spark, data_dir))


def artist_co_charting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists that co-occur in listeners' monthly top tens, and compute their lift."""
    return charts.find_co_charting_artists(read_plays(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists that tend to co-occur in listeners' monthly charts."""
    return networks.detect_artist_scenes(read_plays(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over listeners' artist-to-artist transitions."""
    return networks.compute_artist_pagerank(read_plays(spark, data_dir))


def track_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group track URIs that refer to the same recording across renames and reissues."""
    return networks.resolve_recordings(read_plays(spark, data_dir))


def next_track_transitions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` tracks most often played immediately after each track."""
    return sessions.get_top_next_tracks(read_plays(spark, data_dir), k)


def catalog_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skip rates and audience sizes for every track, album and artist."""
    return skips.compute_catalog_skip_rates(read_plays(spark, data_dir))


def recording_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skip rates per recording, aggregated across renames and reissues."""
    plays = read_plays(spark, data_dir)
    return skips.compute_recording_skip_rates(plays, networks.resolve_recordings(plays))


def track_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion rates and skip positions for each track."""
    attributes = read_input(spark, data_dir, "track_attributes")
    return skips.compute_completion_rates(read_plays(spark, data_dir), attributes)


def skip_rate_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare skip rates by platform, shuffle mode and start reason with listeners' baselines."""
    return skips.compute_skip_rates_by_context(read_plays(spark, data_dir))


def offline_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize offline plays by platform and month, including how long devices were offline."""
    return habits.summarize_offline_usage(read_plays(spark, data_dir))


def approx_artist_audience(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each artist's monthly, yearly and overall listeners from persisted sketches."""
    table = Warehouse(spark, warehouse_dir).table("summaries/artist_audience")
    sketches = estimates.build_audience_sketches(read_plays(spark, data_dir))
    return estimates.estimate_audiences(table.replace(sketches))


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate play duration quantiles by platform and skip status."""
    return estimates.estimate_duration_quantiles(read_plays(spark, data_dir))


def approx_heavy_tracks(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find tracks with at least ``min_share`` of a year's plays, and estimate their counts."""
    return estimates.find_frequent_tracks(read_plays(spark, data_dir), min_share)
