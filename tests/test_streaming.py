"""Streaming results match batch results despite out-of-order input and interruptions."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from spinledger.sources.inbox import stream_inbox
from spinledger.sources.inputs import stream_input
from spinledger.streaming import jobs, live_tables
from tests.support import (
    to_datetime,
    make_play,
    write_file,
    collect_sorted,
    write_table,
)

SOURCE_AND_TABLE = {
    "stream_ingest_new_files": ("inbox_files", "raw/extended_stream_table"),
    "stream_enriched_plays": ("play_batches", "live/enriched_plays"),
    "stream_skip_rate": ("play_batches", "live/skip_rate"),
    "stream_monthly_top_tracks": ("extended_plays", "live/monthly_top_tracks"),
    "stream_churn_artist": ("extended_plays", "live/churn_artist"),
    "stream_daily_streaks": ("extended_plays", "live/daily_streaks"),
    "stream_listening_sessions": ("extended_plays", "live/listening_sessions"),
    "stream_table_freshness": ("run_logs", "live/table_freshness"),
}


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, awkward_dir, warehouse):
    live_table = live_tables.sessions(
        stream_input(spark, awkward_dir, "extended_plays"), warehouse
    )
    live_table.table.replace(live_table.table.read(), batch_id=3)
    with pytest.raises(StreamingQueryException, match="older than the table"):
        live_table.catch_up()


def test_late_arriving_play_merges_two_stored_sessions(spark, tmp_path, warehouse):
    def process_plays(*times):
        path = (
            tmp_path / "extended_plays.parquet" / f"{times[0].replace(':', '')}.parquet"
        )
        write_table(
            path, "extended_plays", [make_play(f"2024-01-01 {time}") for time in times]
        )
        sessions_df = jobs.stream_listening_sessions(
            spark, str(tmp_path), warehouse.root
        )
        return collect_sorted(sessions_df, "first_ts", "n_plays")

    evening_session = (to_datetime("2024-01-01 20:00"), 1)
    assert len(process_plays("10:00", "11:00", "20:00")) == 3
    assert process_plays("10:30", "09:45") == [
        (to_datetime("2024-01-01 09:45"), 4),
        evening_session,
    ]
    latest_path = warehouse.table("live/listening_sessions").current_paths()[-1]
    assert evening_session not in collect_sorted(
        spark.read.parquet(latest_path), "first_ts", "n_plays"
    )


def test_running_stream_updates_chart_after_each_micro_batch(
    spark, tmp_path, warehouse
):
    (tmp_path / "extended_plays.parquet").mkdir()
    plays_df = stream_input(spark, str(tmp_path), "extended_plays")
    live_table = live_tables.track_charts(plays_df, warehouse, size=1)
    query = live_table.start(processingTime="0 seconds")
    try:
        for titles, expected_top_track in [
            ("aab", ("a", 2)),
            ("bb", ("b", 3)),
            ("a", ("a", 3)),
        ]:
            write_table(
                tmp_path / titles,
                "extended_plays",
                [make_play(track=t) for t in titles],
            )
            (tmp_path / "extended_plays.parquet" / titles).hardlink_to(
                tmp_path / titles
            )
            query.processAllAvailable()
            assert collect_sorted(live_table.table.read(), "track", "cnt_stream") == [
                expected_top_track
            ]
    finally:
        query.stop()


def test_stream_infers_uri_prefix_from_input_files(spark, tmp_path, warehouse):
    inbox_dir = tmp_path / "inbox"
    write_file(
        inbox_dir / "1/1/extended_stream_history/Streaming_History.json",
        [{"acme_track_uri": "t:1"}],
    )
    live_table = live_tables.raw_plays(
        stream_inbox(spark, str(inbox_dir)), warehouse, uri_prefix=None
    )
    assert collect_sorted(live_table.catch_up(), "track_uri") == [("t:1",)]
