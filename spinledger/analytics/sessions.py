"""Session analytics: sessionization, repeat plays and track-to-track transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lead,
    timestamp_add,
    when,
)

from spinledger.analytics.plays import with_short_names
from spinledger.functions import all_not_null
from spinledger.functions.measures import sums, has_positive_duration
from spinledger.operators.ranking import top_k
from spinledger.operators.timeline import (
    SESSION_GAP_MINUTES,
    gap_slot,
    session_number,
    steps,
    time_slice,
    transition_counts,
)
from spinledger.schemas import LISTENER
from spinledger.session import materialize

SESSION_COUNTS = ["n_plays", "n_skipped", "ms_played"]


def sessionize(plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Group each listener's plays into sessions, split by more than ``gap_minutes`` of inactivity.

    A play spans from ``ts`` minus its duration to ``ts``. Plays are pre-aggregated into time slots
    before sorting, so a window partition holds at most one row per slot, even for a continuously
    active account.
    """
    session_bounds = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]
    play_start = timestamp_add("MILLISECOND", -col("ms_played"), "ts")
    artist_slots = materialize(
        with_short_names(plays, "ts")
        .where(has_positive_duration())
        .withColumns({"session_start": play_start, "session_end": col("ts")})
        .groupBy(
            LISTENER, gap_slot("session_start", gap_minutes).alias("slot"), "artist"
        )
        .agg(
            *session_bounds,
            count("*").alias("n_plays"),
            count_if("skipped").alias("n_skipped"),
            *sums("ms_played"),
        )
    )
    session_no = session_number([LISTENER], "session_start", "session_end", gap_minutes)
    slot_keys = [LISTENER, "slot"]
    slot_sessions = (
        artist_slots.groupBy(*slot_keys)
        .agg(*session_bounds)
        .select(*slot_keys, session_no.alias("session_no"))
    )
    return (
        artist_slots.join(slot_sessions, slot_keys)
        .groupBy(LISTENER, "session_no")
        .agg(
            *session_bounds,
            *sums(*SESSION_COUNTS),
            count_distinct("artist").alias("n_artists"),
        )
    )


def _find_runs_within_slices(plays: DataFrame) -> DataFrame:
    """Find runs of the same track within each time slice, numbered from 1 as ``piece``."""
    slice_window = Window.partitionBy(LISTENER, "slice").orderBy("ts", "track_uri")
    is_repeat = col("track_uri") == lag("track_uri").over(slice_window)
    return (
        plays.where(all_not_null("ts"))
        .select(LISTENER, "ts", "track_uri")
        .distinct()
        .withColumn("slice", time_slice("ts"))
        .withColumn("opens", when(is_repeat, 0).otherwise(1))
        .withColumn("ends_slice", lead("ts").over(slice_window).isNull())
        .withColumn("piece", F.sum("opens").over(slice_window))
        .groupBy(LISTENER, "slice", "piece", "track_uri")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_plays"),
            bool_or("ends_slice").alias("ends_slice"),
        )
    )


def find_repeat_runs(plays: DataFrame) -> DataFrame:
    """Find each listener's runs of two or more consecutive plays of the same track.

    Runs are first found per time slice. Only a slice's first and last runs can cross its boundary,
    so only those are sorted per listener; interior runs stay partitioned by slice.
    """
    starts_slice = col("piece") == 1
    is_boundary = starts_slice | col("ends_slice")
    run_window = Window.partitionBy(LISTENER, "inner_slice").orderBy("slice", "piece")
    continues_run = starts_slice & (
        col("track_uri") == lag("track_uri").over(run_window)
    )
    return (
        _find_runs_within_slices(plays)
        .where(is_boundary | (col("n_plays") > 1))
        .withColumn("inner_slice", when(~is_boundary, col("slice")))
        .withColumn("opens", when(continues_run, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(run_window))
        .groupBy(LISTENER, "inner_slice", "run", "track_uri")
        .agg(
            F.min("first_ts").alias("run_start"),
            F.max("last_ts").alias("run_end"),
            *sums("n_plays"),
        )
        .where(col("n_plays") > 1)
        .drop("inner_slice", "run")
    )


def get_top_next_tracks(
    plays: DataFrame, k: int = 3, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return the ``k`` other tracks most often played immediately after each track."""
    transitions = transition_counts(steps(plays, "track_uri", gap_minutes), "track_uri")
    totals = transitions.groupBy("source").agg(F.sum("weight").alias("total"))
    return (
        top_k(transitions, ["source"], [desc("weight"), "target"], k, "next_rank")
        .join(totals, "source")
        .select(
            col("source").alias("track_uri"),
            "next_rank",
            col("target").alias("next_track_uri"),
            col("weight").alias("n_transitions"),
            (col("weight") / col("total")).alias("transition_share"),
        )
    )
