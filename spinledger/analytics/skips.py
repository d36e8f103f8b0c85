"""Skip rates (the fraction of plays that were skipped) by various dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    least,
    lit,
    struct,
    when,
)

from spinledger.analytics import enrichment
from spinledger.analytics.plays import with_short_names
from spinledger.functions import all_not_null
from spinledger.functions.measures import (
    SKIP_COUNTS,
    has_nonzero_duration,
    skip_counts,
    skip_ratio,
    sums,
    has_positive_duration,
)
from spinledger.operators.lookups import join_lookups
from spinledger.operators.merging import union_all
from spinledger.operators.split_window import SplitWindow
from spinledger.operators.timeline import time_slice
from spinledger.schemas import ALBUM, ARTIST, DELIVERY, LISTENER, TRACK

RECORDING_KEYS = [TRACK, ARTIST, ALBUM]


def skip_rates(plays: DataFrame, by: Sequence[str] = (LISTENER,)) -> DataFrame:
    """Compute skip counts and rates per ``by``, track, artist and album, excluding null artists."""
    return (
        plays.where(all_not_null(ARTIST))
        .groupBy(*by, *RECORDING_KEYS)
        .agg(*skip_counts())
        .withColumn("skip_rate", skip_ratio())
    )


def most_played_first(rates: DataFrame) -> DataFrame:
    """Order each listener's skip rates by ``count_total``, descending."""
    return rates.orderBy(LISTENER, desc("count_total"), *RECORDING_KEYS)


def compute_enriched_skip_rates(
    plays: DataFrame, saved_artists: DataFrame, saved_albums: DataFrame
) -> DataFrame:
    """Compute :func:`skip_rates` for enriched plays without building the enriched table.

    Enrichment drops zero-duration plays and fans out the rest to one row per matching artist and
    album. Aggregating first and multiplying by the number of matches avoids a play-level join.
    """
    rates = skip_rates(plays.where(has_nonzero_duration()))
    artists = enrichment.get_artist_uris(saved_artists).groupBy(
        *enrichment.ARTIST_JOIN_KEYS
    )
    albums = enrichment.get_album_uris(saved_albums).groupBy(
        *enrichment.ALBUM_JOIN_KEYS
    )
    fanout = coalesce("n_artists", lit(1)) * coalesce("n_albums", lit(1))
    return (
        rates.join(
            artists.agg(count("*").alias("n_artists")),
            enrichment.ARTIST_JOIN_KEYS,
            "left",
        )
        .join(
            albums.agg(count("*").alias("n_albums")), enrichment.ALBUM_JOIN_KEYS, "left"
        )
        .withColumns({name: col(name) * fanout for name in SKIP_COUNTS})
        .select(*rates.columns)
    )


def compute_catalog_skip_rates(plays: DataFrame) -> DataFrame:
    """Compute overall skip rates and listener counts at artist, album and track ``grain``."""
    levels = ["artist", "album", "track"]
    listener_counts = (
        with_short_names(plays, "artist").groupBy(LISTENER, *levels).agg(*skip_counts())
    )
    grain = (
        when(grouping("album") == 1, "artist")
        .when(grouping("track") == 1, "album")
        .otherwise("track")
    )
    return (
        listener_counts.groupingSets([levels[:1], levels[:2], levels], *levels)
        .agg(
            grain.alias("grain"),
            *sums(*SKIP_COUNTS),
            count_distinct(LISTENER).alias("n_listeners"),
        )
        .select(
            "grain",
            *levels,
            *SKIP_COUNTS,
            skip_ratio().alias("skip_rate"),
            "n_listeners",
        )
    )


def compute_skip_rates_by_context(plays: DataFrame) -> DataFrame:
    """Compute observed and expected skip rates per platform, shuffle mode and start reason.

    ``expected_rate`` is the mean of the listeners' overall skip rates, weighted by their plays in
    the context. This baseline distinguishes contexts that cause skips from those that frequent
    skippers happen to use.
    """
    context_cols = ["platform", "shuffle", "reason_start"]
    # After aggregation a listener has one row per context, so no partition exceeds the result size.
    listener_window = Window.partitionBy(LISTENER)
    baseline_rate = F.sum("count_skipped").over(listener_window) / F.sum(
        "count_total"
    ).over(listener_window)
    return (
        plays.where(all_not_null(ARTIST))
        .groupBy(LISTENER, *context_cols)
        .agg(*skip_counts())
        .withColumn("expected_skips", baseline_rate * col("count_total"))
        .groupBy(*context_cols)
        .agg(*sums(*SKIP_COUNTS, "expected_skips"))
        .select(
            *context_cols,
            *SKIP_COUNTS,
            skip_ratio().alias("skip_rate"),
            (col("expected_skips") / col("count_total")).alias("expected_rate"),
        )
    )


def compute_skip_rates_by_library_state(
    plays: DataFrame, libraries: DataFrame
) -> DataFrame:
    """Compute each listener's skip rate by the track's library state at play time.

    The state is 'saved', 'not saved' or 'no library'. Plays and library exports are unioned into
    one timeline, and each play is matched to the latest export at or before it. This as-of join is
    linear regardless of how many exports a listener has.
    """
    exports = libraries.where(all_not_null("tracks"))
    event_keys = [LISTENER, "ts", "track_uri"]
    play_events = plays.where(all_not_null(*event_keys)).select(*event_keys, "skipped")
    export_events = exports.select(LISTENER, col("exported_at").alias("ts"), DELIVERY)
    grouped_events = union_all([play_events, export_events]).groupBy(
        *event_keys, DELIVERY
    )
    is_play = col(DELIVERY).isNull()
    latest_export = (F.max, when(~is_play, struct("ts", DELIVERY)))
    counts_by_export = (
        SplitWindow([LISTENER], time_slice("ts"), ["ts", is_play])
        .aggregate(
            grouped_events.agg(*skip_counts()), before={"library": latest_export}
        )
        .where(is_play)
        .groupBy(LISTENER, col("library")[DELIVERY].alias(DELIVERY), "track_uri")
        .agg(*sums(*SKIP_COUNTS))
    )
    saved_tracks = exports.select(
        LISTENER,
        DELIVERY,
        explode(array_distinct("tracks.uri")).alias("track_uri"),
        lit("saved").alias("saved"),
    )
    library_state = when(col(DELIVERY).isNull(), "no library").otherwise(
        coalesce("saved", lit("not saved"))
    )
    return (
        counts_by_export.join(saved_tracks, [LISTENER, DELIVERY, "track_uri"], "left")
        .groupBy(LISTENER, library_state.alias("library_state"))
        .agg(*sums(*SKIP_COUNTS))
        .withColumn("skip_rate", skip_ratio())
    )


def compute_recording_skip_rates(plays: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compute overall skip rates per ``canonical_uri``, so that reissues are counted together."""
    return (
        plays.groupBy("track_uri")
        .agg(*skip_counts())
        .join(recordings, "track_uri")
        .groupBy("canonical_uri", "n_uris")
        .agg(*sums(*SKIP_COUNTS))
        .withColumn("skip_rate", skip_ratio())
    )


def compute_completion_rates(plays: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute play completion metrics for each track with a known duration.

    ``heard_share`` is the mean fraction of the track played. ``skip_point`` is the same mean over
    skipped plays, which distinguishes tracks skipped immediately from those skipped near the end.
    """
    duration = col("duration_ms")
    durations = attributes.select("track_uri", "duration_ms")
    valid_plays = plays.where(has_positive_duration() & all_not_null("track_uri"))
    completion_ratio = least(col("ms_played") / duration, lit(1.0))
    return (
        join_lookups(valid_plays, (durations, ["track_uri"]))
        .where(duration > 0)
        .groupBy("track_uri", duration)
        .agg(
            count("*").alias("n_plays"),
            count_if(completion_ratio >= 0.25).alias("n_past_quarter"),
            count_if(completion_ratio >= 0.5).alias("n_past_half"),
            count_if(completion_ratio == 1).alias("n_to_end"),
            avg(completion_ratio).alias("heard_share"),
            avg(when(col("skipped"), completion_ratio)).alias("skip_point"),
        )
    )
