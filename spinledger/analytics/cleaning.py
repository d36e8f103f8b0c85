"""Clean raw plays into query-ready tables: local times, duration units and a combined timeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from spinledger import schemas
from spinledger.functions import all_not_null, parsing
from spinledger.functions.clock import (
    DEFAULT_OFFSET_MINUTES,
    Offset,
    clock_columns,
    epoch_to_local,
    local_columns,
    start_of_minute,
)
from spinledger.functions.measures import duration_columns, has_nonzero_duration
from spinledger.operators.lookups import join_lookups
from spinledger.schemas import ARTIST, LISTENER, TRACK

# History file name prefixes by media kind.
MEDIA_FILE_NAMES = {
    "audio": "Streaming_History_Audio",
    "video": "Streaming_History_Video",
}
OTHER_MEDIA = "other"

LISTENER_OFFSET = "offset_minutes"


def clean_plays(
    plays: DataFrame, offset_minutes: Offset = DEFAULT_OFFSET_MINUTES
) -> DataFrame:
    """Build the master plays: keep nonzero durations, add local times and decode the offline time.

    ``timestamp`` stays in UTC; every other time column is local. Any library URI columns in the
    input are preserved.
    """
    valid_plays = plays.where(has_nonzero_duration()).withColumn(
        "offline_timestamp", epoch_to_local("offline_timestamp", offset_minutes)
    )
    passthrough_cols = [
        name for name in schemas.RAW_PLAYS.names if name not in ("ts", "ms_played")
    ]
    uri_cols = [name for name in schemas.LIBRARY_URIS.names if name in plays.columns]
    return valid_plays.select(
        *passthrough_cols,
        *uri_cols,
        col("ts").alias("timestamp"),
        *local_columns("ts", offset_minutes),
        *duration_columns("ms_played"),
        *clock_columns("offline_timestamp", prefix="offline_"),
    ).select(*schemas.CLEAN_PLAYS.names, *uri_cols)


def clean_basic_plays(
    basic_plays: DataFrame, offset_minutes: int = DEFAULT_OFFSET_MINUTES
) -> DataFrame:
    """Clean the basic history format like :func:`clean_plays`; ``end_ts`` stays in UTC."""
    parsed_plays = basic_plays.where(has_nonzero_duration("msplayed")).withColumn(
        "end_ts", parsing.minute_time("endtime")
    )
    return parsed_plays.select(
        LISTENER,
        "end_ts",
        *local_columns("end_ts", offset_minutes, prefix="end_"),
        col("artistname").alias("artist_name"),
        col("trackname").alias("track_name"),
        *duration_columns("msplayed"),
    )


def with_listener_offsets(
    df: DataFrame, settings: DataFrame, default_minutes: int = DEFAULT_OFFSET_MINUTES
) -> DataFrame:
    """Add each listener's UTC offset as ``LISTENER_OFFSET``, or the default if missing or invalid."""
    offsets = settings.select(
        LISTENER, parsing.offset_minutes("utc_timezone").alias(LISTENER_OFFSET)
    )
    non_default_offsets = offsets.where(col(LISTENER_OFFSET) != default_minutes)
    return join_lookups(df, (non_default_offsets, [LISTENER])).fillna(
        {LISTENER_OFFSET: default_minutes}
    )


def localize(
    plays: DataFrame, settings: DataFrame, default_minutes: int = DEFAULT_OFFSET_MINUTES
) -> DataFrame:
    """Return nonzero-duration plays with the local date and time in each listener's UTC offset."""
    valid_plays = plays.where(has_nonzero_duration()).select(
        LISTENER, "ts", "ms_played", "track_uri"
    )
    local_times = local_columns("ts", col(LISTENER_OFFSET))
    return with_listener_offsets(valid_plays, settings, default_minutes).select(
        "*", *local_times
    )


def media_kind(file_name_col: str) -> Column:
    """Classify a play as 'audio', 'video' or 'other' from its source file name."""
    matches = [
        when(col(file_name_col).startswith(prefix), kind)
        for kind, prefix in MEDIA_FILE_NAMES.items()
    ]
    return coalesce(*matches, lit(OTHER_MEDIA))


def count_plays_by_media(batches: DataFrame) -> DataFrame:
    """Return the distinct delivered plays for each ``media_kind``."""
    kind = media_kind("source_file").alias("media_kind")
    return batches.select(LISTENER, kind, *schemas.PLAY.names).distinct()


def build_combined_timeline(basic_plays: DataFrame, plays: DataFrame) -> DataFrame:
    """Deduplicate titled plays at minute precision and tag each as 'basic', 'extended' or 'both'."""
    dedup_keys = [LISTENER, "end_minute", "artist_name", "track_name", "ms_played"]
    basic_rows = basic_plays.select(
        LISTENER, parsing.minute_time("endtime"), "artistname", "trackname", "msplayed"
    )
    extended_rows = plays.select(
        LISTENER, start_of_minute("ts"), ARTIST, TRACK, "ms_played"
    )
    in_basic, in_extended = (
        bool_or(col("source") == source) for source in ("basic", "extended")
    )
    found_in = (
        when(in_basic & in_extended, "both")
        .when(in_basic, "basic")
        .otherwise("extended")
    )
    return (
        basic_rows.withColumn("source", lit("basic"))
        .union(extended_rows.withColumn("source", lit("extended")))
        .toDF(*dedup_keys, "source")
        .where(all_not_null("end_minute", "track_name"))
        .groupBy(*dedup_keys)
        .agg(found_in.alias("found_in"))
    )
