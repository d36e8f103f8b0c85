"""Per-listener reports on listening history. These jobs don't persist their output."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.analytics import (
    charts,
    cleaning,
    habits,
    library,
    networks,
    overlaps,
    sessions,
    skips,
    streaks,
)
from spinledger.analytics.charts import CHART_SIZE
from spinledger.functions.clock import DEFAULT_OFFSET_MINUTES
from spinledger.operators.timeline import SESSION_GAP_MINUTES
from spinledger.plans.local_time import read_plays_and_offset
from spinledger.sources.inputs import read_input, read_plays, read_saved


def skip_rate_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skip rates from enriched rather than raw plays, sorted by descending play count."""
    saved = [read_saved(spark, data_dir, section) for section in ("artists", "albums")]
    return skips.most_played_first(
        skips.compute_enriched_skip_rates(read_plays(spark, data_dir), *saved)
    )


def skip_rate_saved_at_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare skip rates by whether the track was in the library at play time."""
    libraries = read_input(spark, data_dir, "library_documents")
    return skips.compute_skip_rates_by_library_state(
        read_plays(spark, data_dir), libraries
    )


def localize_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add local dates and times to plays using each listener's UTC offset."""
    settings = read_input(spark, data_dir, "listener_settings")
    return cleaning.localize(read_plays(spark, data_dir), settings)


def combine_basic_and_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge basic and extended history into one timeline, tagging each play with its source."""
    basic_plays = read_input(spark, data_dir, "basic_plays")
    return cleaning.build_combined_timeline(basic_plays, read_plays(spark, data_dir))


def library_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the intervals during which each track, album and artist was in the library."""
    return library.build_membership_intervals(
        read_input(spark, data_dir, "library_documents")
    )


def library_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize plays for each track in the current library, including unplayed tracks."""
    libraries = read_input(spark, data_dir, "library_documents")
    return library.summarize_saved_track_usage(libraries, read_plays(spark, data_dir))


def monthly_top_artists(
    spark: SparkSession, data_dir: str, size: int = CHART_SIZE
) -> DataFrame:
    """Return each month's most played artists, with ranks and shares."""
    return charts.get_top_artists(read_plays(spark, data_dir), size)


def daily_track_rank_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank daily track play counts within each month, highest first."""
    return charts.rank_daily_tracks(read_plays(spark, data_dir))


def lapsed_favorites(
    spark: SparkSession, data_dir: str, min_months_idle: int = 3
) -> DataFrame:
    """Find former top-ten artists with no plays for at least ``min_months_idle`` months."""
    return charts.lapsed_favorites(read_plays(spark, data_dir), min_months_idle)


def artist_listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and daily listening streaks per artist, across all their tracks."""
    return streaks.compute_artist_streaks(read_plays(spark, data_dir))


def daily_listening_calendar(
    spark: SparkSession,
    data_dir: str,
    offset_minutes: int = DEFAULT_OFFSET_MINUTES,
    own_offsets: bool = False,
) -> DataFrame:
    """Compute gap-filled daily listening time, with a 7-day rolling window and running streak."""
    return habits.daily_calendar(
        *read_plays_and_offset(spark, data_dir, offset_minutes, own_offsets)
    )


def listening_clock(
    spark: SparkSession,
    data_dir: str,
    offset_minutes: int = DEFAULT_OFFSET_MINUTES,
    own_offsets: bool = False,
) -> DataFrame:
    """Aggregate listening time by local weekday and hour."""
    return habits.weekly_clock(
        *read_plays_and_offset(spark, data_dir, offset_minutes, own_offsets)
    )


def year_in_review(
    spark: SparkSession,
    data_dir: str,
    offset_minutes: int = DEFAULT_OFFSET_MINUTES,
    own_offsets: bool = False,
) -> DataFrame:
    """Summarize each year's totals, top artists, top track and longest daily listening streak."""
    return habits.yearly_review(
        *read_plays_and_offset(spark, data_dir, offset_minutes, own_offsets)
    )


def monthly_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's new-artist share and listening concentration."""
    return habits.compute_monthly_discovery(read_plays(spark, data_dir))


def taste_profile_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top genre and average mood of each month's plays."""
    attributes = read_input(spark, data_dir, "track_attributes")
    return habits.compute_monthly_taste(read_plays(spark, data_dir), attributes)


def spoken_word_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize podcast and audiobook plays, which the music reports exclude."""
    return habits.summarize_spoken_word(read_plays(spark, data_dir))


def listening_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize plays, splitting on inactivity gaps longer than ``gap_minutes``."""
    return sessions.sessionize(read_plays(spark, data_dir), gap_minutes)


def concurrent_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts with overlapping plays and their listening time without double counting."""
    return overlaps.summarize_concurrent_plays(read_plays(spark, data_dir))


def repeat_play_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive plays of the same track."""
    return sessions.find_repeat_runs(read_plays(spark, data_dir))


def artist_discovery_chains(
    spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Trace the chain of earlier artists that led a listener to discover each artist."""
    return networks.build_discovery_chains(read_plays(spark, data_dir), gap_minutes)
