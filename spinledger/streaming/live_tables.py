"""Live table definitions, each built from a streaming DataFrame from any source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    element_at,
    explode,
    get,
    greatest,
    lit,
    sequence,
    sort_array,
    try_element_at,
    when,
    zip_with,
)

from spinledger import schemas
from spinledger.analytics import churn, cleaning, enrichment, history, skips
from spinledger.analytics.charts import CHART_SIZE, rank_chart_entries
from spinledger.analytics.plays import with_short_names
from spinledger.analytics.sessions import SESSION_COUNTS
from spinledger.functions import all_not_null
from spinledger.functions.clock import DEFAULT_OFFSET_MINUTES, add_minutes
from spinledger.functions.measures import has_nonzero_duration, sums
from spinledger.functions.periods import day_number, month_label, month_number
from spinledger.loading import journal
from spinledger.loading.ledger import PlayLedger
from spinledger.loading.raw_tables import PLAYS, read_affected_rows
from spinledger.loading.refresh import add_skip_counts
from spinledger.operators.activity import count_monthly_plays
from spinledger.operators.merging import (
    join_null_safe,
    filter_to_batch_listeners,
    union_all,
)
from spinledger.operators.timeline import SESSION_GAP_MINUTES, gap_slot, session_number
from spinledger.schemas import ARTIST, INTEGER, LISTENER, TEXT, TIME
from spinledger.session import cached, materialize
from spinledger.sources import exports
from spinledger.sources.tables import Table, Warehouse
from spinledger.streaming.sinks import BatchWriter, LiveTable

TRACK_CHARTS = schemas.struct(
    schemas.LISTENER_FIELDS,
    year_month=TEXT,
    chart_rank=INTEGER,
    track=TEXT,
    artist=TEXT,
    cnt_stream=INTEGER,
)
SESSIONS = schemas.struct(
    schemas.LISTENER_FIELDS,
    first_ts=TIME,
    last_ts=TIME,
    **dict.fromkeys(SESSION_COUNTS, INTEGER),
)


def _build_upsert_table(
    updates: DataFrame, warehouse: Warehouse, name: str, key: list[str]
) -> LiveTable:
    """Build a live table that upserts a streaming aggregate's changed rows on each micro-batch."""
    table = warehouse.table(f"live/{name}", updates.schema, key=key)
    return LiveTable(updates, table, table.upsert)


def _build_deduplicated_table(
    plays: DataFrame, ledger: PlayLedger, table: Table, write_batch: BatchWriter
) -> LiveTable:
    """Build a live table that receives each distinct play once, however late duplicates arrive.

    A streaming ``dropDuplicates`` would keep every play ever seen in executor state, and shuffle
    all duplicates of a play to one task. The ledger is a table, and deduplicates on the map side.
    """

    def write_new_plays(batch_df: DataFrame, batch_id: int) -> None:
        ledger.record(batch_df, batch_id)
        write_batch(ledger.plays_after(table.last_batch_id()), batch_id)

    return LiveTable(plays.select(*schemas.RAW_PLAYS.names), table, write_new_plays)


def raw_plays(
    files: DataFrame, warehouse: Warehouse, uri_prefix: str | None = ""
) -> LiveTable:
    """Merge plays from incoming history files into the raw table, and report malformed files.

    Plays are deduplicated against the table itself, so replaying a batch is idempotent.
    See :func:`~spinledger.sources.exports.with_uri_prefix` for ``uri_prefix``; if None, it is
    detected from each batch's files.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        prefix = (
            exports.detect_uri_prefix(batch_df) if uri_prefix is None else uri_prefix
        )
        with cached(
            exports.parse_files(batch_df, exports.prefixed_history(prefix))
        ) as parsed:
            journal.report_malformed(warehouse, parsed)
            PLAYS.merge(warehouse, exports.play_rows(parsed))

    return LiveTable(
        files.where(exports.EXTENDED.matches()), PLAYS.table(warehouse), merge_batch
    )


def enriched_plays(
    plays: DataFrame,
    saved_artists: DataFrame,
    saved_albums: DataFrame,
    warehouse: Warehouse,
    offset_minutes: int = DEFAULT_OFFSET_MINUTES,
) -> LiveTable:
    """Append the first occurrence of each play, cleaned and enriched with library URIs."""
    table = warehouse.table("live/enriched_plays", schemas.ENRICHED_PLAYS)

    def append_batch(new_plays: DataFrame, batch_id: int) -> None:
        saved_entries = [
            filter_to_batch_listeners(entries, new_plays)
            for entries in (saved_artists, saved_albums)
        ]
        enriched = enrichment.with_library_uris(new_plays, *saved_entries)
        table.append(cleaning.clean_plays(enriched, offset_minutes), batch_id)

    ledger = PlayLedger(warehouse, "ledgers/live_enriched_plays")
    return _build_deduplicated_table(
        plays.where(has_nonzero_duration()), ledger, table, append_batch
    )


def skip_rates(plays: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Maintain skip rates across all listeners, counting duplicate plays once."""
    table = warehouse.table(
        "live/skip_rate", schemas.SKIP_RATE[1:], key=skips.RECORDING_KEYS
    )

    def update_counts(new_plays: DataFrame, batch_id: int) -> None:
        increments = materialize(skips.skip_rates(new_plays, by=[]))
        affected_rows = join_null_safe(
            table.read(), increments, skips.RECORDING_KEYS, "left_semi"
        )
        add_skip_counts(table, affected_rows, increments, batch_id)

    ledger = PlayLedger(warehouse, "ledgers/live_skip_rate")
    return _build_deduplicated_table(
        plays.where(all_not_null(ARTIST)), ledger, table, update_counts
    )


def track_charts(
    plays: DataFrame, warehouse: Warehouse, size: int = CHART_SIZE
) -> LiveTable:
    """Maintain each listener's monthly top tracks, re-ranking when late plays arrive.

    Counts only increase, so a track that is in neither the chart nor the batch can't enter the
    chart. It is therefore enough to rank the existing entries together with the updated counts.
    """
    chart_keys = [LISTENER, "year_month"]
    entry_keys = ["track", "artist"]
    table = warehouse.table("live/monthly_top_tracks", TRACK_CHARTS, key=chart_keys)

    def update_charts(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            existing_entries = read_affected_rows(table, updates).join(
                updates.select(*chart_keys).distinct(), chart_keys
            )
            candidates = (
                union_all([updates, existing_entries])
                .groupBy(*chart_keys, *entry_keys)
                .agg(F.max("cnt_stream").alias("cnt_stream"))
            )
            table.upsert(
                rank_chart_entries(candidates, entry_keys, size, chart_keys), batch_id
            )

    counts = count_monthly_plays(
        with_short_names(plays, "track"), [LISTENER, *entry_keys]
    )
    return LiveTable(
        counts.withColumn("year_month", month_label("month")), table, update_charts
    )


def _run_boundaries(periods_col: str, step: int) -> Column:
    """Return the starts (``step`` -1) or ends (``step`` 1) of consecutive runs in sorted periods."""
    return F.filter(
        periods_col,
        lambda period, i: ~get(periods_col, i + step).eqNullSafe(period + step),
    )


def artist_statuses(plays: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Maintain the latest monthly churn status of each listener-artist pair.

    The state per pair is its set of active months, which grows by at most twelve values a year.
    """
    key = [LISTENER, "artist_name"]
    latest_months = [try_element_at("months", lit(-offset)) for offset in (1, 2, 3)]
    statuses = (
        churn.filter_music_plays(plays)
        .groupBy(*key)
        .agg(sort_array(collect_set(month_number("ts"))).alias("months"))
        .select(
            *key,
            month_label(get("months", 0)).alias("first_month"),
            month_label(latest_months[0]).alias("last_month"),
            F.size("months").cast("long").alias("n_months"),
            (F.size(_run_boundaries("months", -1)) - 1)
            .cast("long")
            .alias("n_comebacks"),
            churn.churn_status(*latest_months).alias("final_status"),
        )
    )
    return _build_upsert_table(statuses, warehouse, "churn_artist", key)


def day_streaks(plays: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Maintain each listener's latest and longest daily streak; a late play may merge two streaks.

    The state per listener is their set of active days, which grows by at most 366 values a year.
    """
    max_length = array_max("lengths")
    longest_start = get(
        "starts", (array_position("lengths", max_length) - 1).cast("int")
    )
    lengths = zip_with(
        "starts",
        _run_boundaries("days", 1),
        lambda start, end: (end - start + 1).cast("long"),
    )
    streaks = (
        plays.where(all_not_null("ts"))
        .groupBy(LISTENER)
        .agg(sort_array(collect_set(day_number("ts"))).alias("days"))
        .withColumn("starts", _run_boundaries("days", -1))
        .withColumn("lengths", lengths)
        .select(
            LISTENER,
            F.size("days").cast("long").alias("n_days"),
            F.size("starts").cast("long").alias("n_runs"),
            max_length.alias("longest_run"),
            date_from_unix_date(longest_start).alias("longest_run_start"),
            date_from_unix_date(element_at("days", -1)).alias("last_day"),
            element_at("lengths", -1).alias("latest_run"),
        )
    )
    return _build_upsert_table(streaks, warehouse, "daily_streaks", [LISTENER])


def sessions(
    plays: DataFrame, warehouse: Warehouse, gap_minutes: int = SESSION_GAP_MINUTES
) -> LiveTable:
    """Sessionize plays at most ``gap_minutes`` apart; a late play may extend or merge sessions.

    Without a watermark, Spark's session windows re-emit every session on every batch. Here the
    table holds the state instead, and only the sessions affected by a batch are rewritten.
    """
    table = warehouse.table(
        "live/listening_sessions", SESSIONS, key=[LISTENER, "first_ts"]
    )
    session_keys = [LISTENER, "session_no"]
    session_no = session_number([LISTENER], "first_ts", "last_ts", gap_minutes)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots = batch_df.groupBy(
            LISTENER, gap_slot("ts", gap_minutes).alias("slot")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_plays"),
            count_if("skipped").alias("n_skipped"),
            F.sum(greatest("ms_played", lit(0))).alias("ms_played"),
        )
        slots = materialize(slots)
        partial_sessions = (
            union_all(
                [
                    slots,
                    _find_mergeable_sessions(
                        read_affected_rows(table, slots), slots, gap_minutes
                    ),
                ]
            )
            .withColumn("session_no", session_no)
            .withColumn(
                "n_new_slots", count("slot").over(Window.partitionBy(*session_keys))
            )
            .where(col("n_new_slots") > 0)
        )
        with cached(partial_sessions):
            merged = partial_sessions.groupBy(*session_keys).agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                *sums(*SESSION_COUNTS),
            )
            superseded = partial_sessions.where(col("slot").isNull())
            table.upsert(merged.drop("session_no"), batch_id, remove=superseded)

    timestamped_plays = plays.where(all_not_null("ts")).select(
        LISTENER, "ts", "skipped", "ms_played"
    )
    return LiveTable(timestamped_plays, table, merge_batch)


def _find_mergeable_sessions(
    existing_sessions: DataFrame, slots: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return existing sessions that overlap a day within ``gap_minutes`` of a new play."""

    def explode_days(margin_minutes: int) -> Column:
        bounds = add_minutes("first_ts", -margin_minutes), add_minutes(
            "last_ts", margin_minutes
        )
        return explode(sequence(*map(day_number, bounds))).alias("day")

    affected_days = slots.select(LISTENER, explode_days(gap_minutes)).distinct()
    candidates = existing_sessions.select("*", explode_days(0)).join(
        affected_days, [LISTENER, "day"], "left_semi"
    )
    return candidates.drop("day").distinct()


def freshness(run_logs: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Track each table's latest successful and failed load, and whether the failure is newer."""
    last_updated, last_failed = (
        F.max(when(col("status") == status, col("update_timestamp")))
        for status in (history.SUCCESS, history.FAILED)
    )
    latest_loads = (
        history.filter_finished_events(history.parse_load_events(run_logs))
        .groupBy(*history.LOGGED_TABLE_KEYS)
        .agg(
            last_updated.alias("last_updated"),
            last_failed.alias("last_failed"),
            coalesce(last_failed > last_updated, last_failed.isNotNull()).alias(
                "is_failing"
            ),
        )
    )
    return _build_upsert_table(
        latest_loads, warehouse, "table_freshness", history.LOGGED_TABLE_KEYS
    )
