"""Monthly charts by play count, per listener and overall."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    posexplode,
    sort_array,
    struct,
    substring,
)

from spinledger.analytics.plays import with_short_names
from spinledger.functions.periods import month_label, month_number
from spinledger.operators.activity import count_monthly_plays, run_id
from spinledger.operators.merging import join_null_safe
from spinledger.operators.ranking import top_k
from spinledger.operators.split_window import SplitWindow
from spinledger.schemas import LISTENER
from spinledger.session import materialize

CHART_SIZE = 10
CHART_KEYS = [LISTENER, "month"]


def rank_chart_entries(
    counts: DataFrame,
    entry_cols: Sequence[str],
    size: int = CHART_SIZE,
    chart: Sequence[str] = CHART_KEYS,
) -> DataFrame:
    """Return the top ``size`` entries of each chart by ``cnt_stream``, adding ``chart_rank``."""
    return top_k(counts, chart, [desc("cnt_stream"), *entry_cols], size, "chart_rank")


def build_listener_charts(
    plays: DataFrame, entry_col: str, size: int = CHART_SIZE
) -> DataFrame:
    """Build each listener's monthly chart for ``entry_col``: 'artist', 'album' or 'track'."""
    return rank_chart_entries(
        count_monthly_plays(with_short_names(plays, entry_col), [LISTENER, entry_col]),
        [entry_col],
        size,
    )


def get_top_artists(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return each listener's top artists per month, with their share of that month's plays."""
    counts = count_monthly_plays(
        with_short_names(plays, LISTENER, "artist"), [LISTENER, "artist"]
    )
    totals = counts.groupBy(*CHART_KEYS).agg(F.sum("cnt_stream").alias("month_total"))
    return (
        rank_chart_entries(counts, ["artist"], size)
        .join(totals, CHART_KEYS)
        .select(
            LISTENER,
            month_label("month").alias("year_month"),
            "chart_rank",
            "artist",
            "cnt_stream",
            (col("cnt_stream") / col("month_total")).alias("play_share"),
        )
    )


def rank_daily_tracks(plays: DataFrame) -> DataFrame:
    """Count plays per listener, day and track, and rank all rows within each listener's month.

    A full ranking can't be pruned on the map side, and most rows tie on the count. Each month is
    therefore partitioned by count and by the first two characters of the title. The prefix only
    determines the partition; rows within it are sorted by the full title.
    """
    counts = (
        with_short_names(plays, "ts", "track")
        .groupBy(LISTENER, col("ts").cast("date").alias("date"), "track", "artist")
        .agg(count("*").alias("cnt_stream"))
        .withColumn("month", month_number("date"))
    )
    block_key = struct(-col("cnt_stream"), substring("track", 1, 2))
    rank_window = SplitWindow(
        CHART_KEYS, block_key, [desc("cnt_stream"), "track", "artist", "date"]
    )
    return rank_window.numbered(counts, "month_rank").select(
        LISTENER,
        month_label("month").alias("year_month"),
        "date",
        "track",
        "artist",
        "cnt_stream",
        "month_rank",
    )


def build_overall_chart(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Build the monthly track chart across all listeners, with listener counts and rank history.

    To avoid sorting a whole month, the previous month's rank, which may be far outside the chart,
    is computed by counting the entries ranked at or above it. Distinct listeners are counted only
    for chart entries.
    """
    valid_plays = with_short_names(plays, "ts", "track")
    entry_cols = ["track", "artist"]
    join_keys = ["month", *entry_cols]
    counts = materialize(count_monthly_plays(valid_plays, entry_cols))
    # At most `size` rows per calendar month, which bounds every broadcast below.
    chart = materialize(rank_chart_entries(counts, entry_cols, size, chart=["month"]))
    charted_keys = broadcast(chart.select(*join_keys))

    listener_counts = (
        join_null_safe(
            valid_plays.withColumn("month", month_number("ts")),
            charted_keys,
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(count_distinct(LISTENER).alias("n_listeners"))
    )
    previous_month = counts.select(
        (col("month") + 1).alias("month"),
        *entry_cols,
        struct(-col("cnt_stream"), *entry_cols).alias("standing"),
    )
    previous_ranks = (
        previous_month.select("month", col("standing").alias("rival"))
        .join(
            broadcast(
                join_null_safe(previous_month, charted_keys, join_keys, "left_semi")
            ),
            "month",
        )
        .where(col("rival") <= col("standing"))
        .groupBy(*join_keys)
        .agg(count("*").alias("previous_rank"))
    )
    history_window = Window.partitionBy(*entry_cols).orderBy("month")
    streak_window = Window.partitionBy(*entry_cols, "run").orderBy("month")
    enriched_chart = join_null_safe(
        join_null_safe(chart, listener_counts, join_keys, "inner"),
        previous_ranks,
        join_keys,
        "left",
    )
    return enriched_chart.withColumns(
        {
            "run": run_id(entry_cols, "month"),
            "peak_rank": F.min("chart_rank").over(history_window),
        }
    ).select(
        month_label("month").alias("year_month"),
        "chart_rank",
        *entry_cols,
        "cnt_stream",
        "n_listeners",
        "previous_rank",
        "peak_rank",
        count("*").over(streak_window).alias("months_in_row"),
    )


def lapsed_favorites(
    plays: DataFrame, min_months_idle: int = 3, size: int = CHART_SIZE
) -> DataFrame:
    """Find artists from a listener's past charts with no plays for at least ``min_months_idle``.

    Inactivity is measured up to the listener's own latest month, so artists aren't marked as
    lapsed just because the listener stopped sending exports.
    """
    pair_keys = [LISTENER, "artist"]
    counts = materialize(
        count_monthly_plays(
            with_short_names(plays, "artist"), pair_keys, F.max("ts").alias("last_ts")
        )
    )
    favorites = (
        rank_chart_entries(counts, ["artist"], size)
        .groupBy(*pair_keys)
        .agg(count("*").alias("months_charted"), F.min("chart_rank").alias("best_rank"))
    )
    totals = counts.groupBy(*pair_keys).agg(
        F.sum("cnt_stream").alias("cnt_stream"), F.max("last_ts").alias("last_played")
    )
    latest_months = counts.groupBy(LISTENER).agg(F.max("month").alias("last_month"))
    return (
        favorites.join(totals, pair_keys)
        .join(latest_months, LISTENER)
        .withColumn(
            "months_idle",
            (col("last_month") - month_number("last_played")).cast("long"),
        )
        .where(col("months_idle") >= min_months_idle)
        .drop("last_month")
    )


def build_artist_pairs(entries: DataFrame) -> DataFrame:
    """Build each chart's artist pairs (``artist_a`` < ``artist_b``), at most 45 for a top ten."""
    charts = entries.groupBy(*CHART_KEYS).agg(
        sort_array(collect_list("artist")).alias("artists")
    )
    remaining_artists = F.slice("artists", col("position") + 2, F.size("artists"))
    return charts.select(
        "*", posexplode("artists").alias("position", "artist_a")
    ).select(*CHART_KEYS, "artist_a", explode(remaining_artists).alias("artist_b"))


def find_co_charting_artists(
    plays: DataFrame, min_listeners: int = 2, size: int = CHART_SIZE
) -> DataFrame:
    """Find artist pairs that chart together for at least ``min_listeners``, with their ``lift``."""
    entries = materialize(build_listener_charts(plays, "artist", size))
    n_all_charts = entries.select(count_if(col("chart_rank") == 1)).scalar()
    appearances = entries.groupBy("artist").agg(count("*").cast("double"))
    pairs = (
        build_artist_pairs(entries)
        .groupBy("artist_a", "artist_b")
        .agg(
            count("*").alias("n_charts"), count_distinct(LISTENER).alias("n_listeners")
        )
        .where(col("n_listeners") >= min_listeners)
    )
    lift = col("n_charts").cast("double") * n_all_charts / (col("n_a") * col("n_b"))
    return (
        pairs.join(appearances.toDF("artist_a", "n_a"), "artist_a")
        .join(appearances.toDF("artist_b", "n_b"), "artist_b")
        .select(*pairs.columns, lift.alias("lift"))
    )
