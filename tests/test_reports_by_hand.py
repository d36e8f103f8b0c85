"""One hand-computed test case per report, covering ties, nulls and boundary conditions.

All input files, including the deliberately malformed ones, are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from spinledger.jobs import discover_jobs
from spinledger.schemas import INPUT_TABLES
from tests.support import to_datetime, make_play, collect_sorted, write_table

CASES = {}


def register_case(job, expected, where="true", **tables):
    CASES[job] = expected, where, tables


def make_monthly_plays(artist, months, listener=1, **fields):
    return [
        make_play(f"2024-0{month}-15", artist, listener=listener, **fields)
        for month in months
    ]


def make_library(delivery, exported_at, uris):
    tracks = None if uris is None else [{"uri": uri} for uri in uris]
    source_ids = {"listener_id": 1, "delivery_id": delivery}
    return {**source_ids, "exported_at": to_datetime(exported_at), "tracks": tracks}


def inbox_files(*files):
    return [
        dict(
            file_id=n,
            listener_id=1,
            delivery_id=1,
            folder=folder,
            file_name=name,
            content=text,
        )
        for n, (folder, name, text) in enumerate(files)
    ]


def make_load_event(day, status, message=None):
    timestamp = f"2024-01-0{day}T00:00:00"
    return {
        "update_timestamp": timestamp,
        "table_name": "t",
        "status": status,
        "message": message,
    }


HISTORY_PATH_PARTS = "extended_stream_history", "Streaming_History.json"

# Eleven artists tie in January, so K ranks eleventh. K ranks first in February and April.
register_case(
    "overall_chart_movement",
    [
        ("2024-02", 1, "X", "K", 2, 1, 11, 1, 1),
        ("2024-04", 1, "X", "K", 1, 1, None, 1, 1),
    ],
    where="artist = 'K'",
    extended_plays=[
        *[make_play(artist=name) for name in "ABCDEFGHIJK"],
        *make_monthly_plays("K", "224"),
    ],
)
AUDIENCE_PLAYS = [
    *make_monthly_plays("A", "1124"),
    *make_monthly_plays("A", "2", listener=2),
    make_play(None),
]
register_case(
    "artist_audience_flow",
    [
        ("A", "2024-01", 1, 0, 0, 0, None),
        ("A", "2024-02", 1, 1, 0, 0, 0.0),
        ("A", "2024-03", 0, 0, 0, 2, 1.0),
        ("A", "2024-04", 0, 0, 1, 0, None),
    ],
    extended_plays=AUDIENCE_PLAYS,
)
register_case(
    "artist_cohort_retention",
    [("2024-01", month_offset, 1, n, n) for month_offset, n in enumerate([1, 1, 0, 1])]
    + [("2024-02", month_offset, 1, n, n) for month_offset, n in enumerate([1, 0, 0])],
    extended_plays=AUDIENCE_PLAYS,
)
# A and B co-occur in three of four charts. C co-occurs with them in two, but for only one listener.
register_case(
    "artist_co_charting",
    [("A", "B", 3, 2, 3 * 4 / (3 * 3))],
    extended_plays=[
        *[row for name in "ABC" for row in make_monthly_plays(name, "12")],
        *[make_play(artist=name, listener=2) for name in "AB"],
        make_play(artist="C", listener=3),
    ],
)
register_case(
    "lapsed_favorites",
    [(1, "B", 1, 2, 1, to_datetime("2024-01-15"), 3)],
    extended_plays=[
        *make_monthly_plays("A", "14"),
        *make_monthly_plays("B", "1"),
        *make_monthly_plays("C", "2"),
    ],
)
# Local midnight is at 17:00 UTC, so the three-day streak is split at the year boundary.
NEW_YEAR_PLAYS = [
    make_play("2023-12-31 16:59:59", None, ms_played=60_000),
    make_play("2023-12-31 17:00", "B", "X", ms_played=60_000),
    make_play("2024-01-02", "A", "Y", ms_played=60_000),
    make_play("2024-01-03", ms_played=0),
    make_play("2024-01-07", None, ms_played=30_000),
]
register_case(
    "year_in_review",
    [
        (1, 2023, 1, 1.0, 1, 1, 0, [], None, None),
        (1, 2024, 3, 2.5, 3, 2, 2, ["A", "B"], "X", "B"),
    ],
    extended_plays=NEW_YEAR_PLAYS,
)
register_case(
    "daily_listening_calendar",
    [
        (1, date(2024, 1, 2), 1, 60_000, 180_000, 3, 0),
        (1, date(2024, 1, 6), 0, 0, 180_000, 0, 4),
        (1, date(2024, 1, 7), 1, 30_000, 150_000, 1, 0),
    ],
    where="day(date) IN (2, 6, 7)",
    extended_plays=NEW_YEAR_PLAYS,
)
# At UTC-00:30, the first two plays both fall in the 16:00 hour on a Sunday.
NEGATIVE_OFFSET_SETTINGS = [{"listener_id": 1, "utc_timezone": "-0.5 hours"}]
register_case(
    "publish_listener_reports",
    [(1, -30, date(2023, 12, 31), date(2024, 1, 6), 3, 4, 2, 7, 16, ["A"], "Y", "A")],
    extended_plays=NEW_YEAR_PLAYS,
    listener_settings=NEGATIVE_OFFSET_SETTINGS,
)
register_case(
    "export_output_tables",
    [
        (
            "churn_monthly_snapshot",
            1,
            1,
            5,
            0,
            len("2024-01" + 'é,"\n ' + "FIRST STREAM"),
            None,
        ),
        ("master_table", 1, 1, 32, 23, len("23:30" + 'é,"\n '), "2023-12-31 23:30"),
        ("tracks_table", 1, 2, 5, 7, 2, None),
    ],
    extended_plays=[make_play("2024-01-01", 'é,"\n ', "")],
    library_documents=[make_library(1, "2024-01-01", ["NA", "NA", ""])],
    listener_settings=NEGATIVE_OFFSET_SETTINGS,
)
# Intervals in seconds: 0-10 and 10-20 are only adjacent. 30-50 contains 35-40 and 38-45, which overlap.
register_case(
    "concurrent_playback",
    [(1, 5, 3, 52, 40, 10, 3)],
    extended_plays=[
        make_play(f"2024-01-01 00:00:{end}", ms_played=ms)
        for end, ms in [(10, 10_999), (10, 10_999), (20.9, 10_000), (15, 999)]
        + [(50, 20_000), (40, 5000), (45, 7000)]
    ],
)
register_case(
    "taste_profile_monthly",
    [(1, "2024-01", 4000, 0.5, 1.0, None, 0.25, None, "Rock")],
    extended_plays=[
        make_play(track_uri=uri) for uri in ("a", "b", "unknown", "unknown", None)
    ],
    track_attributes=[
        {"track_uri": "a", "genre": "pop", "energy": 1.0, "valence": 0.0},
        {"track_uri": "b", "genre": "Rock", "energy": -1.0, "valence": 0.5},
    ],
)
# The plays end at epoch second 1,704,067,200. The lags are 10 s, 0.5 s, negative and unknown.
register_case(
    "offline_listening",
    [(None, "2024-01", 5, 4, 2, 0, 10)],
    extended_plays=[
        make_play(offline=False, offline_timestamp=1),
        *[
            make_play(offline=True, offline_timestamp=offline_ts)
            for offline_ts in (1_704_067_190, 1_704_067_199_500, 1_704_067_201, 0)
        ],
    ],
)
LIBRARIES = [
    make_library(1, "2024-02-15", ""),
    make_library(2, "2024-02-15", "aa"),
    make_library(3, "2024-03-01", None),
    make_library(4, "2024-04-01", ""),
    make_library(5, "2024-05-01", "a"),
]
register_case(
    "skip_rate_saved_at_play",
    [
        (1, "no library", 1, 0, 1, 1.0),
        (1, "not saved", 0, 0, 1, 0.0),
        (1, "saved", 1, 0, 2, 0.5),
    ],
    extended_plays=[
        *make_monthly_plays("A", "12", track_uri="a", skipped=True),
        *make_monthly_plays("A", "34", track_uri="a"),
    ],
    library_documents=LIBRARIES,
)
register_case(
    "library_membership_history",
    [
        (1, "track", "a", 1, to_datetime("2024-02-15"), to_datetime("2024-04-01"), 1),
        (1, "track", "a", 2, to_datetime("2024-05-01"), None, 1),
    ],
    library_documents=LIBRARIES,
)
# The day 3 timestamps tie, and the failure sorts before the success. The run log is duplicated.
EVENTS = [
    make_load_event(1, "success", '{"n_row": 9}'),
    make_load_event(2, "failed"),
    make_load_event(3, "success", '{"n_row": 8}'),
    make_load_event(3, "failed"),
    make_load_event(4, "success", "no size"),
    make_load_event(5, "Failed"),
]
register_case(
    "load_health",
    [(1, "t", 5, 2, 2, 1, 8)],
    run_logs=[{"run_id": n, "listener_id": 1, "table_history": EVENTS} for n in (1, 2)],
)
register_case(
    "load_audit",
    [
        (1, 1, to_datetime("2024-06-01"), "create new table", 3, 2, 0, 2),
        (1, 2, None, "update existing table", 4, 3, 1, 5),
    ],
    play_batches=[
        *make_monthly_plays("A", "133", delivery_id=1),
        *make_monthly_plays("A", "12", delivery_id=2),
        *make_monthly_plays("B", "3", delivery_id=2),
        make_play(None, delivery_id=2),
    ],
    deliveries=[
        {"delivery_id": 1, "listener_id": 1, "received_at": to_datetime("2024-06-01")}
    ],
)
SAVED_CSV = (
    "ts,ms_played,TS\n2022-01-01T01:00+01:00,1.0,\n2022-01-01,1.5,\n\n,,\ntoo,short\n"
)
CSV_FILES = [{"file_id": 1, "listener_id": 1, "content": SAVED_CSV}]
register_case(
    "check_contract",
    [
        (1, "TS", "undeclared", 3),
        (1, "ms_played", "wrong type", 1),
        (1, "platform", "missing", 3),
        (1, "ts", "wrong type", 1),
    ],
    where="problem <> 'missing' OR column_name = 'platform'",
    play_csv_files=CSV_FILES,
)
register_case(
    "export_field_drift",
    [
        ("TS", False, 1, 0, 2, 1, "array"),
        ("platform", True, 0, 0, 3, 0, ""),
        ("ts", True, 3, 1, 0, 2, "number,string"),
    ],
    where="n_present > 0 OR field_name = 'platform'",
    inbox_files=inbox_files(
        (*HISTORY_PATH_PARTS, '[{"ts": "x", "TS": []}, {"ts": null}]'),
        (*HISTORY_PATH_PARTS, '[{"ts": 1}]'),
        (*HISTORY_PATH_PARTS, '[{"ts": true}, 5]'),
    ),
)
register_case(
    "validate_inbox_files",
    [
        (0, 1, 1, "extended", "ok", 2),
        (1, 1, 1, "extended", "empty", 0),
        (2, 1, 1, "other", "ignored", None),
        (3, 1, 1, "library", "ok", 1),
        *[(n, 1, 1, "extended", "malformed", None) for n in range(4, 12)],
    ],
    inbox_files=inbox_files(
        (*HISTORY_PATH_PARTS, '[{"ms_played": "long"}, {}]'),
        (*HISTORY_PATH_PARTS, " [ ] "),
        (HISTORY_PATH_PARTS[0], "streaming_history.json", "[{}]"),
        ("metadata", "YourLibrary.json", '{"tracks": [null, {}], "albums": null}'),
        *[
            (*HISTORY_PATH_PARTS, text)
            for text in ("", "{}", "[{}", "[null]", "[{}] []", "[{}],[{}]")
        ],
        (*HISTORY_PATH_PARTS, '[{"platform":"a"}],null] junk'),
        (*HISTORY_PATH_PARTS, '[{"platform":"a"}],null],"seal":"0"} junk'),
    ),
)
register_case(
    "track_completion",
    [("a", 1000, 4, 3, 2, 1, (0.125 + 0.25 + 0.5 + 1) / 4, 0.125)],
    extended_plays=[
        make_play(track_uri="a", ms_played=ms, skipped=ms == 125)
        for ms in (0, 125, 250, 500, 9000)
    ],
    track_attributes=[{"track_uri": "a", "duration_ms": 1000}],
)
# The title of URI b changed from X to Y, which links a to c. Empty titles do not link URIs.
register_case(
    "recording_skip_rate",
    [("a", 3, 1, 3, 4, 0.25), ("d", 1, 0, 1, 1, 0.0), ("e", 1, 0, 1, 1, 0.0)],
    extended_plays=[
        make_play(track=title, track_uri=uri, skipped=uri == "c")
        for uri, title in zip("abbcde", ["X", "X", "Y", "Y", "", ""])
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per case. Cases run concurrently because a small job leaves most cores idle."""

    def run_case(job, input_dir):
        _, where, tables = CASES[job]
        for name in INPUT_TABLES:
            write_table(input_dir / f"{name}.parquet", name, tables.get(name, []))
        return collect_sorted(discover_jobs()[job](spark, str(input_dir)).where(where))

    with ThreadPoolExecutor(5) as pool:
        yield {
            job: pool.submit(run_case, job, tmp_path_factory.mktemp(job))
            for job in CASES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_report_matches_hand_computed_result(results, job):
    assert results[job].result() == CASES[job][0]
