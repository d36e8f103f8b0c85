"""Reports on listening habits: timing, volume and content."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    desc,
    hour,
    lit,
    sort_array,
    struct,
    weekday,
    when,
    year,
    zeroifnull,
)

from spinledger.analytics.enrichment import with_track_attributes
from spinledger.analytics.plays import with_short_names
from spinledger.functions import all_not_null, integer_divide
from spinledger.functions.clock import (
    DEFAULT_OFFSET_MINUTES,
    Offset,
    add_minutes,
    epoch_micros,
)
from spinledger.functions.measures import ms_to_minutes, sums, has_positive_duration
from spinledger.functions.periods import day_number, month_label, month_number
from spinledger.operators.activity import (
    fill_idle_periods,
    count_monthly_plays,
    run_id,
    find_consecutive_runs,
)
from spinledger.operators.ranking import top_k
from spinledger.operators.split_window import SplitWindow
from spinledger.schemas import LISTENER, MOOD_ATTRIBUTES
from spinledger.session import materialize

SECONDS_PER_DAY = 86_400

# Offline timestamps at or above this are milliseconds; as seconds they would be after year 5000.
MIN_EPOCH_MILLIS = 100_000_000_000


def _get_localized_plays(plays: DataFrame, offset_minutes: Offset) -> DataFrame:
    valid_plays = with_short_names(plays, "ts").where(has_positive_duration())
    return valid_plays.withColumn("local_ts", add_minutes("ts", offset_minutes))


def _volume_aggregates() -> list[Column]:
    return [count("*").alias("n_plays"), *sums("ms_played")]


def _top_by_weight(weight_col: str, *cols: str) -> Column:
    """Aggregate to the non-null ``cols`` with the highest ``weight_col``; ties go to the smallest."""
    return F.min(when(all_not_null(*cols), struct(-col(weight_col), *cols)))


def daily_calendar(
    plays: DataFrame, offset_minutes: Offset = DEFAULT_OFFSET_MINUTES
) -> DataFrame:
    """Return every local date in a listener's active range, with rolling 7-day total and streak."""
    streak_window = Window.partitionBy(LISTENER, "run").orderBy("day")
    active_days = (
        _get_localized_plays(plays, offset_minutes)
        .groupBy(LISTENER, day_number("local_ts").alias("day"))
        .agg(*_volume_aggregates())
        .withColumn("run", run_id([LISTENER], "day"))
        .withColumn("day_streak", count("*").over(streak_window))
    )
    metric_cols = ["n_plays", "ms_played", "day_streak"]
    rolling_week_window = Window.partitionBy(LISTENER).orderBy("day").rowsBetween(-6, 0)
    return fill_idle_periods(active_days, [LISTENER], "day", metric_cols).select(
        LISTENER,
        date_from_unix_date("day").alias("date"),
        "n_plays",
        "ms_played",
        F.sum("ms_played").over(rolling_week_window).alias("ms_last_7_days"),
        "day_streak",
        col("idle_for").alias("days_idle"),
    )


def weekly_clock(
    plays: DataFrame, offset_minutes: Offset = DEFAULT_OFFSET_MINUTES
) -> DataFrame:
    """Compute each listener's listening time and its share by local weekday (1 is Monday) and hour."""
    return (
        _get_localized_plays(plays, offset_minutes)
        .groupBy(
            LISTENER,
            (weekday("local_ts") + 1).cast("long").alias("weekday"),
            hour("local_ts").cast("long").alias("time_h"),
        )
        .agg(*_volume_aggregates())
        .withColumns(
            {
                "min_played": ms_to_minutes("ms_played"),
                "time_share": col("ms_played")
                / F.sum("ms_played").over(Window.partitionBy(LISTENER)),
            }
        )
        .drop("ms_played")
    )


def yearly_review(
    plays: DataFrame,
    offset_minutes: Offset = DEFAULT_OFFSET_MINUTES,
    n_top_artists: int = 5,
) -> DataFrame:
    """Summarize each listener's local year: totals, longest day streak, top artists and top track."""
    year_keys = [LISTENER, "play_year"]
    localized_plays = _get_localized_plays(plays, offset_minutes).withColumn(
        "play_year", year("local_ts").cast("long")
    )
    daily_totals = localized_plays.groupBy(
        *year_keys, day_number("local_ts").alias("day")
    ).agg(*_volume_aggregates())
    yearly_totals = (
        find_consecutive_runs(
            daily_totals, year_keys, "day", *sums("n_plays", "ms_played")
        )
        .groupBy(*year_keys)
        .agg(
            *sums("n_plays"),
            ms_to_minutes(F.sum("ms_played")).alias("min_played"),
            F.sum("length").alias("n_days"),
            F.max("length").alias("longest_day_streak"),
        )
    )
    artist_totals = (
        localized_plays.where(all_not_null("artist"))
        .groupBy(*year_keys, "artist", "track")
        .agg(count("*").alias("n_plays"))
        .groupBy(*year_keys, "artist")
        .agg(
            *sums("n_plays"),
            _top_by_weight("n_plays", "track", "artist").alias("favorite"),
        )
    )
    artist_summary = artist_totals.groupBy(*year_keys).agg(
        count("*").alias("n_artists"), F.min("favorite").alias("favorite")
    )
    top_artists = (
        top_k(
            artist_totals,
            year_keys,
            [desc("n_plays"), "artist"],
            n_top_artists,
            "place",
        )
        .groupBy(*year_keys)
        .agg(sort_array(collect_list(struct("place", "artist"))).alias("leaders"))
    )
    return (
        yearly_totals.join(artist_summary, year_keys, "left")
        .join(top_artists, year_keys, "left")
        .select(
            *yearly_totals.columns,
            zeroifnull("n_artists").alias("n_artists"),
            coalesce("leaders.artist", array()).alias("top_artists"),
            col("favorite.track").alias("top_track"),
            col("favorite.artist").alias("top_track_artist"),
        )
    )


def compute_monthly_discovery(plays: DataFrame) -> DataFrame:
    """Compute the new-artist share of plays and the artist concentration per listener and month.

    ``concentration`` is the sum of the artists' squared shares: 1 for a month with one artist.
    """
    pair_keys = [LISTENER, "artist"]
    play_count = col("cnt_stream")
    return (
        count_monthly_plays(with_short_names(plays, "artist"), pair_keys)
        .withColumn(
            "is_new",
            col("month") == F.min("month").over(Window.partitionBy(*pair_keys)),
        )
        .groupBy(LISTENER, month_label("month").alias("year_month"))
        .agg(
            F.sum(play_count).alias("cnt_stream"),
            count("*").alias("n_artists"),
            count_if("is_new").alias("n_new_artists"),
            (F.sum(col("is_new").cast("int") * play_count) / F.sum(play_count)).alias(
                "new_play_share"
            ),
            (F.sum(play_count**2) / F.sum(play_count) ** 2).alias("concentration"),
        )
    )


def compute_monthly_taste(plays: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute the top genre and mean mood per listener and month, both weighted by listening time.

    Mood values outside [0, 1] come from failed analyses and are excluded.
    """
    month_keys = [LISTENER, "month"]
    ms_played = col("ms_played")
    valid_plays = plays.where(all_not_null("track_uri") & has_positive_duration())
    track_totals = count_monthly_plays(
        valid_plays, [LISTENER, "track_uri"], *sums("ms_played")
    )
    metrics = {
        "ms_played": ms_played,
        "ms_covered": when(col("has_attributes"), ms_played).otherwise(0),
    }
    for name in MOOD_ATTRIBUTES:
        weight = when(col(name).between(0, 1), ms_played)
        metrics |= {f"{name}_weight": weight, f"{name}_total": weight * col(name)}
    return (
        with_track_attributes(
            track_totals, attributes.select("track_uri", "genre", *MOOD_ATTRIBUTES)
        )
        .groupBy(*month_keys, "genre")
        .agg(*[F.sum(metric).alias(name) for name, metric in metrics.items()])
        .groupBy(*month_keys)
        .agg(*sums(*metrics), _top_by_weight("ms_played", "genre").alias("leader"))
        .select(
            LISTENER,
            month_label("month").alias("year_month"),
            "ms_played",
            (col("ms_covered") / ms_played).alias("covered_share"),
            *[
                (col(f"{a}_total") / col(f"{a}_weight")).alias(a)
                for a in MOOD_ATTRIBUTES
            ],
            col("leader.genre").alias("top_genre"),
        )
    )


def summarize_spoken_word(plays: DataFrame) -> DataFrame:
    """Summarize each listener's podcasts and audiobooks; ``n_pieces`` counts episodes or chapters."""
    is_podcast = col("episode_uri").isNotNull()

    def choose_by_media_kind(podcast: Column, audiobook: Column) -> Column:
        return when(is_podcast, podcast).otherwise(audiobook)

    item_stats = (
        plays.where(
            has_positive_duration() & (is_podcast | col("audiobook_uri").isNotNull())
        )
        .groupBy(
            LISTENER,
            choose_by_media_kind(lit("podcast"), lit("audiobook")).alias("media_kind"),
            choose_by_media_kind(
                col("episode_show_name"), col("audiobook_title")
            ).alias("title"),
            choose_by_media_kind(
                col("episode_uri"), col("audiobook_chapter_uri")
            ).alias("piece"),
        )
        .agg(
            *_volume_aggregates(),
            bool_or(col("reason_end") == "trackdone").alias("finished"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return item_stats.groupBy(LISTENER, "media_kind", "title").agg(
        *sums("n_plays"),
        count("piece").alias("n_pieces"),
        count_if(col("finished") & all_not_null("piece")).alias("n_finished"),
        ms_to_minutes(F.sum("ms_played")).alias("min_played"),
        F.min("first_ts").alias("first_played"),
        F.max("last_ts").alias("last_played"),
    )


def _seconds_offline() -> Column:
    """Return whole seconds from going offline to the end of an offline play, or null if unknown."""
    offline_ts = col("offline_timestamp")
    offline_start_ms = when(offline_ts >= MIN_EPOCH_MILLIS, offline_ts).when(
        offline_ts > 0, offline_ts * 1000
    )
    play_end_ms = integer_divide(epoch_micros("ts"), 1000)
    has_valid_lag = col("offline") & (offline_start_ms <= play_end_ms)
    return when(has_valid_lag, integer_divide(play_end_ms - offline_start_ms, 1000))


def summarize_offline_usage(plays: DataFrame) -> DataFrame:
    """Count offline plays per platform and month, with exact quantiles of the time spent offline.

    The quantiles come from a histogram of the lags whose running total is computed in blocks. This
    avoids buffering all of a platform's values in one task, as the ``percentile`` aggregates would.
    """
    group_keys = ["platform", "year_month"]
    histogram = materialize(
        plays.where(all_not_null("ts"))
        .groupBy(
            "platform",
            month_number("ts").alias("month"),
            _seconds_offline().alias("lag"),
        )
        .agg(count("*").alias("n_plays"), count_if("offline").alias("n_offline"))
        .withColumn("year_month", month_label("month"))
        .withColumn("n_timed", when(all_not_null("lag"), col("n_offline")).otherwise(0))
    )
    cumulative = SplitWindow(
        group_keys, integer_divide("lag", SECONDS_PER_DAY), ["lag"]
    ).aggregate(
        histogram,
        before={"n_below": (F.sum, "n_timed")},
        overall={"n_all": (F.sum, "n_timed")},
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (zeroifnull("n_below") + col("n_timed")) * 100 >= col(
            "n_all"
        ) * percent
        return F.min(when(reaches_percentile, col("lag")))

    return cumulative.groupBy(*group_keys).agg(
        *sums("n_plays", "n_offline", "n_timed"),
        percentile(50).alias("median_lag_s"),
        percentile(95).alias("p95_lag_s"),
    )
