"""Tests for error-prone business rules, using hand-calculated expected results."""

from datetime import date

import pytest

from spinledger.analytics import charts, churn, cleaning, sessions, skips, streaks
from spinledger.sources.exports import extract_library_entries
from tests.support import to_datetime, make_input_df, make_play, collect_sorted

MONTHS = (
    "2023-11 2023-12 2024-01 2024-03 2024-05 2024-06 2024-07 2024-10 2024-11".split()
)


@pytest.fixture(scope="module")
def on_and_off(spark):
    return make_input_df(spark, [make_play(f"{month}-15") for month in MONTHS])


@pytest.fixture(scope="module")
def shared_title(spark):
    day_artist_pairs = [("02-28", "A"), ("03-01", "A"), ("02-28", "B"), ("02-29", "B")]
    return make_input_df(
        spark,
        [make_play(f"2024-{day}", artist, "Y") for day, artist in day_artist_pairs],
    )


def status_initials(df, status_col):
    return "".join(
        status[0] for _, status in collect_sorted(df, "year_month", status_col)
    )


def test_marks_first_period_after_gap_as_churn_and_next_as_reactivated(on_and_off):
    for churn_df in (churn.artist_churn(on_and_off), churn.track_churn(on_and_off)):
        assert (
            status_initials(churn_df.where("period = 'Monthly'"), "final_status")
            == "FAACCRACR"
        )
        assert (
            status_initials(churn_df.where("period = 'Daily'"), "final_status")
            == "FCCCCCCCC"
        )


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (None, "FAACRCRAACCRA"),
        ("2024-04", "FAACRC"),
        ("2025-01", "FAACRCRAACCRACC"),
        ("2020-01", ""),
    ],
)
def test_snapshot_marks_inactive_months_as_churn_through_as_of(
    on_and_off, as_of, expected
):
    assert (
        status_initials(churn.monthly_snapshot(on_and_off, as_of), "status") == expected
    )


def test_snapshot_rejects_invalid_month(on_and_off):
    with pytest.raises(ValueError, match="yyyy-MM"):
        churn.monthly_snapshot(on_and_off, "2024-13")


def test_chart_streak_status(on_and_off):
    assert (
        status_initials(streaks.artist_chart_streaks(on_and_off), "streak_status")
        == "FSSNNSSNS"
    )


def test_equal_length_chart_streaks_are_grouped_into_one_row(on_and_off):
    assert collect_sorted(streaks.title_chart_streaks(on_and_off)) == [
        (1, "X", 1, "2024-10", "2024-11"),
        (1, "X", 2, "2023-11", "2024-07"),
    ]


def test_listening_streak_starts_at_the_second_period(on_and_off):
    assert collect_sorted(streaks.track_streaks(on_and_off)) == [
        (1, "Monthly", "X", "A", 1, 2, "2023-12", "2024-01", 1),
        (1, "Monthly", "X", "A", 2, 2, "2024-06", "2024-07", 2),
        (1, "Monthly", "X", "A", 3, 1, "2024-11", "2024-11", 3),
    ]


def test_title_streak_continues_across_artists_and_leap_day(shared_title):
    assert collect_sorted(streaks.track_streaks(shared_title)) == [
        (1, "Daily", "Y", "B", 1, 1, "2024-02-29", "2024-02-29", 1),
        (1, "Monthly", "Y", "A", 1, 1, "2024-03", "2024-03", 1),
    ]
    assert collect_sorted(streaks.title_streaks(shared_title)) == [
        (1, "Daily", "Y", "A", 1, 1, "2024-03-01", "2024-03-01", 2),
        (1, "Daily", "Y", "B", 1, 2, "2024-02-28", "2024-02-29", 1),
        (1, "Monthly", "Y", "A", 1, 1, "2024-03", "2024-03", 1),
        (1, "Monthly", "Y", "B", 1, 1, "2024-02", "2024-02", 2),
    ]


def test_chart_limits_to_top_n_and_breaks_ties_by_name_ascending(spark):
    names = [f"a{number:02}" for number in range(1, 12)]
    chart_df = charts.get_top_artists(
        make_input_df(spark, [make_play(artist=name) for name in reversed(names)])
    )
    assert collect_sorted(chart_df, "chart_rank", "artist") == list(
        enumerate(names[:10], start=1)
    )


def test_enrichment_drops_zero_duration_plays_and_fans_out_on_duplicate_artist_names(
    spark,
):
    cases = [(True, 1000), (True, 0), (False, 200_000), (None, 5000)]
    plays_df = make_input_df(
        spark,
        [
            *[make_play(skipped=s, ms_played=ms) for s, ms in cases],
            make_play(artist=None),
        ],
    )
    assert collect_sorted(skips.skip_rates(plays_df)) == [
        (1, "X", "A", None, 2, 1, 4, 1 / 2)
    ]

    artists = [{"name": "A", "uri": uri} for uri in ("first", "second", "second")]
    library_df = make_input_df(
        spark, [{"listener_id": 1, "artists": artists}], "library_documents"
    )
    lookup_dfs = [
        extract_library_entries(library_df, section)
        for section in ("artists", "albums")
    ]
    enriched_df = skips.compute_enriched_skip_rates(plays_df, *lookup_dfs)
    assert collect_sorted(enriched_df) == [(1, "X", "A", None, 2, 2, 6, 1 / 3)]


def test_cleaning_applies_utc_offset_to_all_time_columns_except_play_timestamp(spark):
    play = make_play(
        "2024-01-31 17:30", ms_played=90_000, offline_timestamp=1_700_000_000
    )
    row = cleaning.clean_plays(make_input_df(spark, [play])).first()
    assert row[1:8] == (
        to_datetime("2024-01-31 17:30"),
        date(2024, 2, 1),
        "00:30",
        0,
        90_000,
        90.0,
        1.5,
    )
    assert row[-4:-1] == (to_datetime("2023-11-15 05:13:20"), "05:13", 5)
    negative_offset_row = cleaning.clean_plays(
        make_input_df(spark, [play]), offset_minutes=-210
    ).first()
    assert (negative_offset_row["time_hm"], negative_offset_row["offline_time_hm"]) == (
        "14:00",
        "18:43",
    )


def test_cleaning_keeps_negative_durations_and_nulls_millisecond_epochs(spark):
    cases = [(0, 1), (None, 1), (-1, 0), (5, 1_700_000_000_000)]
    plays_df = make_input_df(
        spark, [make_play(ms_played=ms, offline_timestamp=epoch) for ms, epoch in cases]
    )
    cleaned_rows = collect_sorted(
        cleaning.clean_plays(plays_df), "ms_played", "offline_timestamp"
    )
    assert cleaned_rows == [(-1, to_datetime("1970-01-01 07:00")), (5, None)]


def test_session_gap_is_measured_from_latest_end_of_overlapping_plays(spark):
    hour_ms = 3_600_000
    play_timings = [
        ("12:00:00", 4 * hour_ms),
        ("09:00:00", 1000),
        ("12:30:01", 1000),
        ("13:00:03", 1000),
    ]
    plays_df = make_input_df(
        spark,
        [make_play(f"2024-01-01 {end}", ms_played=ms) for end, ms in play_timings],
    )
    assert collect_sorted(sessions.sessionize(plays_df), "session_no", "n_plays") == [
        (1, 3),
        (2, 1),
    ]
    assert collect_sorted(sessions.sessionize(plays_df, gap_minutes=31), "n_plays") == [
        (4,)
    ]


def test_repeat_run_spans_time_gaps_but_ends_at_null_track_uri(spark):
    uris = ["a", "a", "a", None, "a", "b", "b"]
    plays_df = make_input_df(
        spark,
        [make_play(f"2024-0{i + 1}-01", track_uri=uri) for i, uri in enumerate(uris)],
    )
    assert collect_sorted(
        sessions.find_repeat_runs(plays_df), "track_uri", "n_plays"
    ) == [("a", 3), ("b", 2)]
