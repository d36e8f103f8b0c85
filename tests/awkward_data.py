"""Small input tables covering the edge cases that the schemas allow.

Values are sampled from small pools, so ties, duplicates and name collisions are common. All data,
including the malformed JSON and CSV text, is synthetic.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from spinledger import schemas
from spinledger.schemas import ALBUM, ARTIST, TRACK

LISTENERS = [1, 1, 1, 2, 3, -4, 2**40]

# U+FFFD sorts before the emoji by code point, but after it in UTF-16.
NAMES = [
    None,
    "",
    " ",
    "A",
    "A",
    "A ",
    "a",
    "B",
    "NA",
    "null",
    "\u00e9",
    "e\u0301",
    "\ufffd",
]
NAMES += ["\U0001f3b5", 'say "x", then\r\ny', "back\\slash\t", "Ab", "Abc", "Z" * 300]
URIS = [None, "", *[f"t:{i}" for i in range(12)], "T:1"]
FLAGS = [True, False, None]

# Month, year, day and six-hour boundaries, a leap day, and a time in New York's DST gap.
BASE_TIMESTAMPS = [
    datetime(2023, 10, 31, 17),
    datetime(2023, 12, 1),
    datetime(2023, 12, 31, 17),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 6),
    datetime(2024, 3, 9, 19, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 1),
]
TIMESTAMP_STRINGS = [
    *[
        "2024-03-10T02:30:00Z",
        "2024-03-10T04:30:00+02:00",
        "2024-01-01T00:00:00.25-0330",
    ],
    *[
        "2024-01-01T10:00:00",
        "2024-02-30T10:00:00Z",
        "2024",
        "10:00",
        "unknown",
        "",
        None,
    ],
]
MINUTE_STRINGS = [
    "2024-03-10 02:30",
    "2024-02-30 10:00",
    "2024-01-01 00:00:00",
    "2024-1-1 0:00",
]
MINUTE_STRINGS += ["", None]
EPOCHS = [
    None,
    0,
    -1,
    1_704_067_200,
    1_704_067_199_500,
    10**11,
    253_402_275_600,
    2**63 - 1,
]
OFFSETS = ["-0.025 hours", "+14 hours", "+14.01 hours", "7 hours", "+1 hours\n"]
BATCH_IDS = [-3, 0, 5, 6, 70_000]
SOURCE_FILES = [
    "Streaming_History_Audio_1.json",
    "Streaming_History_Video",
    "streaming_history_x",
]
MALFORMED_JSON = [
    *[
        "",
        " ",
        "[",
        '[{"ts": "2024',
        "[1]",
        "[null]",
        "[[]]",
        "[{}] x",
        "[][]",
        "[{}]]",
        "null",
    ],
    *[
        "[{'ts': 1}]",
        '"text"',
        '{"tracks": [{"uri": "t:1"}]} {}',
        '{"tracks": [{"uri": "t:1"}',
    ],
]


def generate_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    plays = _generate_plays(rng, 700)
    plays += rng.choices(plays, k=60)
    redelivered_plays = [
        {**row, "skipped": rng.choice(FLAGS)} for row in rng.choices(plays, k=120)
    ]
    incoming_plays = redelivered_plays + _generate_plays(rng, 120)
    return {
        "extended_plays": plays,
        "play_batches": [
            {
                **row,
                "delivery_id": rng.choice(BATCH_IDS),
                "source_file": rng.choice(SOURCE_FILES),
            }
            for row in rng.choices(incoming_plays, k=400)
            + [{**incoming_plays[0], "listener_id": 99}]
        ],
        "deliveries": [
            {
                "delivery_id": delivery_id,
                "listener_id": 1,
                "received_at": _generate_timestamp(rng),
            }
            for delivery_id in (0, 5)
        ],
        "basic_plays": [
            _generate_basic_play(rng, row) for row in rng.choices(plays, k=150)
        ],
        "library_documents": [
            {
                "delivery_id": delivery_id,
                "listener_id": rng.choice(LISTENERS[:-1]),
                "exported_at": rng.choice(BASE_TIMESTAMPS),
                **_generate_library(rng),
            }
            for delivery_id in range(30)
        ],
        "inbox_files": _generate_inbox_files(rng, plays),
        "play_csv_files": [
            {"file_id": file_id, "listener_id": rng.choice(LISTENERS), "content": text}
            for file_id, text in enumerate(
                ["", "\n", "ts"]
                + [_generate_csv(rng, incoming_plays) for _ in range(12)]
            )
        ],
        "run_logs": _generate_run_logs(rng),
        "track_attributes": [
            _generate_track_attributes(rng, uri) for uri in URIS[1:-3]
        ],
        "listener_settings": [
            {"listener_id": listener_id, "utc_timezone": offset}
            for listener_id, offset in zip([1, 2, 3, -4], rng.sample(OFFSETS, 4))
        ],
    }


def _generate_timestamp(rng):
    return rng.choice(BASE_TIMESTAMPS) + timedelta(
        days=rng.choice([0, 0, 0, 1, 2, -1]),
        minutes=rng.choice([0, 0, -30, 30, 60, -10, 15, 390]),
        microseconds=rng.choice([0, 0, 0, 1, -1, 500_000]),
    )


def _generate_plays(rng, count):
    rows = []
    for _ in range(count):
        row = {
            field.name: rng.choice(
                FLAGS if field.dataType == schemas.FLAG else [None, "", "x"]
            )
            for field in schemas.PLAY
        }
        rows.append(
            {
                **row,
                "listener_id": rng.choice(LISTENERS),
                "ts": _generate_timestamp(rng) if rng.random() < 0.95 else None,
                "ms_played": rng.choice(
                    [None, 0, -5, 1, 1000, 1000, 1_800_000, 90_000_000]
                ),
                TRACK: rng.choice(NAMES),
                ARTIST: rng.choice(NAMES),
                ALBUM: rng.choice(NAMES[:5]),
                "track_uri": rng.choice(URIS[: rng.choice([3, 4, len(URIS)])]),
                "reason_end": rng.choice([None, "trackdone", "fwdbtn"]),
                "offline_timestamp": rng.choice(EPOCHS),
            }
        )
    return rows


def _generate_basic_play(rng, row):
    use_source_ts = row["ts"] and rng.random() < 0.7
    return {
        "delivery_id": rng.choice([1, 2, 112]),
        "listener_id": row["listener_id"],
        "endtime": (
            f"{row['ts']:%Y-%m-%d %H:%M}"
            if use_source_ts
            else rng.choice(MINUTE_STRINGS)
        ),
        "artistname": row[ARTIST],
        "trackname": row[TRACK],
        "msplayed": row["ms_played"],
    }


def _generate_library(rng):
    def generate_entry(fields):
        values = {
            f.name: rng.choice(URIS[:6] if f.name == "uri" else NAMES[:6])
            for f in fields
        }
        return values if rng.random() < 0.9 else None

    return {
        section: (
            [generate_entry(fields) for _ in range(rng.randrange(7))]
            if rng.random() < 0.8
            else None
        )
        for section, fields in schemas.LIBRARY_ENTRIES.items()
    }


def _generate_export_record(rng, row):
    """Convert a play to an export record, sometimes with invalid, extra or missing fields."""
    record = {name: row[name] for name in schemas.PLAY.names}
    record["ts"] = row["ts"] and f"{row['ts'].isoformat()}Z"
    corruptions = [
        {"ts": rng.choice(TIMESTAMP_STRINGS)},
        {"ms_played": rng.choice(["n/a", 1.5, 12.0, 2**70])},
        {"skipped": rng.choice(["unset", "yes", 1, "TRUE"])},
        {"volume": rng.choice([3, None, "loud", True, [1, "a"], {"z": 1, "a": None}])},
        {"Platform": 'a "b"', "a=b": ""},
    ]
    if rng.random() < 0.6:
        record |= rng.choice(corruptions)
    if rng.random() < 0.2:
        del record["audiobook_uri"]
    return record


def _generate_inbox_files(rng, plays):
    def serialize_or_corrupt(value):
        if rng.random() < 0.2:
            return rng.choice([*MALFORMED_JSON, "[]", "[]", "{}", "[{}]"])
        return json.dumps(
            value, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    def generate_extended_json(listener_id):
        listener_plays = [row for row in plays if row["listener_id"] == listener_id][
            :12
        ] or plays
        return serialize_or_corrupt(
            [
                _generate_export_record(rng, row)
                for row in rng.choices(listener_plays, k=6)
            ]
        )

    def generate_basic_json(_listener_id):
        rows = [_generate_basic_play(rng, row) for row in rng.choices(plays, k=4)]
        return serialize_or_corrupt(
            [{f.name: row[f.name.lower()] for f in schemas.BASIC_PLAY} for row in rows]
        )

    def generate_library_json(_listener_id):
        overrides = [
            {},
            {"shows": [1]},
            {"tracks": "none"},
            {"tracks": {"albums": [{}]}},
        ]
        return serialize_or_corrupt(
            _generate_library(rng)
            | rng.choice([*overrides, {"albums": [3, {"uri": 7}, "x"]}])
        )

    file_specs = [
        (
            "extended_stream_history",
            "Streaming_History_Audio_0.json",
            generate_extended_json,
        ),
        (
            "extended_stream_history",
            "Streaming_History_Video.json",
            generate_extended_json,
        ),
        ("extended_stream_history", "StreamingXHistory.json", generate_extended_json),
        (
            "extended_stream_history/old",
            "Streaming_History_Audio_0.json",
            generate_extended_json,
        ),
        ("stream_history", "StreamingHistory_music_0.json", generate_basic_json),
        ("stream_history", "StreamingHistory_music_1.json", generate_basic_json),
        ("metadata", "YourLibrary.json", generate_library_json),
        ("metadata", "YourLibrary.json.bak", generate_library_json),
    ]
    files = [
        (listener_id, delivery_id, folder, name, generate_content(listener_id))
        for delivery_id in [*range(100, 112), 200_000]
        for listener_id in rng.sample([1, 2, 3, -4, 98, 99], 2)
        for folder, name, generate_content in file_specs
        if rng.random() < 0.6
    ]
    files += [
        (97, -index, folder, name, content)
        for index, content in enumerate(MALFORMED_JSON)
        for folder, name, _ in file_specs[::2]
    ]
    columns = ["listener_id", "delivery_id", "folder", "file_name", "content"]
    return [
        {"file_id": file_id, **dict(zip(columns, file))}
        for file_id, file in enumerate(files)
    ]


def _generate_csv(rng, plays):
    header = rng.sample(schemas.PLAY.names, rng.choice([22, 22, 18, 2]))
    header += rng.choice([[], ["ip, addr"], ["ts", "TS", "x", "x"], [""]])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(header)
    for row in rng.choices(plays, k=rng.choice([0, 15, 15])):
        record = _generate_export_record(rng, row)
        fields = [record.pop(name, "other") for name in header]
        writer.writerow(rng.choice([*[fields] * 7, fields[:-1], [*fields, ""], []]))
    return buffer.getvalue() if rng.random() < 0.5 else buffer.getvalue().rstrip("\r\n")


def _generate_run_logs(rng):
    def generate_event():
        n_rows = rng.randrange(4)
        timestamp = _generate_timestamp(rng).isoformat()
        values = {
            "update_timestamp": rng.choice(
                [timestamp, timestamp, timestamp, rng.choice(TIMESTAMP_STRINGS)]
            ),
            "event": "load",
            "table_name": rng.choice(["plays", "plays", "Plays", None]),
            "status": rng.choice(
                ["success", "success", "failed", "failed", "Success", None]
            ),
            "state": rng.choice(["a", None]),
            "message": rng.choice(
                [
                    *[f'{{"n_row": {n_rows}, "n_col": 4}}'] * 6,
                    *[
                        '{"n_row": "3", "n_col": 2}',
                        '{"n_row": 1.5}',
                        '{"n_row": {"n_col": 1}}',
                    ],
                    *[
                        '[{"n_row": 1}]',
                        '{"n_row": 1} x',
                        '{"n_row": 1',
                        "text",
                        "",
                        None,
                    ],
                ]
            ),
        }
        return values if rng.random() < 0.95 else None

    documents = [
        {
            "listener_id": rng.choice(LISTENERS),
            "file_name": "table_history.json",
            "job_run_date": rng.choice(
                ["2024-02-29", "2023-02-29", "2024-2-1", "2024", None]
            ),
            "table_history": (
                [generate_event() for _ in range(rng.randrange(12))] if index else None
            ),
        }
        for index in range(70)
    ]
    return [
        {"run_id": run_id, **row}
        for run_id, row in enumerate(documents + documents[:5])
    ]


def _generate_track_attributes(rng, uri):
    mood_values = [
        None,
        -1.0,
        0.0,
        1.0,
        float("nan"),
        *[rng.random() for _ in range(12)],
    ]
    return {
        "track_uri": uri,
        "duration_ms": rng.choice([None, 0, 1000, 2000, 4000, 200_000]),
        "genre": rng.choice([None, "pop", "Pop", "rock"]),
        "release_year": rng.choice([None, 1999]),
        **{name: rng.choice(mood_values) for name in schemas.MOOD_ATTRIBUTES},
    }
