"""Schema definitions for delivered files, input tables and master tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LISTENER = "listener_id"
DELIVERY = "delivery_id"
TRACK = "master_metadata_track_name"
ARTIST = "master_metadata_album_artist_name"
ALBUM = "master_metadata_album_album_name"

# Identifies a listener's delivery. Loads are accepted, rejected and logged at this grain.
LOAD_KEY = [LISTENER, DELIVERY]

# Natural key of a play. These columns don't change when an export corrects the record.
PLAY_KEY = [
    LISTENER,
    "ts",
    "ms_played",
    "track_uri",
    "episode_uri",
    "audiobook_chapter_uri",
]

TEXT = StringType()
INTEGER = LongType()
REAL = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def struct(
    *base_schemas: StructType, **columns: DataType | tuple[DataType, str]
) -> StructType:
    """Append ``columns`` to ``base_schemas``; a ``(type, format)`` pair sets format metadata."""
    fields = [field for schema in base_schemas for field in schema]
    for name, type_spec in columns.items():
        if isinstance(type_spec, tuple):
            fields.append(
                StructField(name, type_spec[0], metadata={"format": type_spec[1]})
            )
        else:
            fields.append(StructField(name, type_spec))
    return StructType(fields)


def to_string_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every field typed as a string, to avoid type errors on read."""
    return struct(**dict.fromkeys(schema.names, TEXT))


# Record schemas for delivered export files.

PLAY = struct(
    ts=TIME,
    platform=TEXT,
    ms_played=INTEGER,
    conn_country=TEXT,
    master_metadata_track_name=TEXT,
    master_metadata_album_artist_name=TEXT,
    master_metadata_album_album_name=TEXT,
    track_uri=TEXT,
    episode_name=TEXT,
    episode_show_name=TEXT,
    episode_uri=TEXT,
    audiobook_title=TEXT,
    audiobook_uri=TEXT,
    audiobook_chapter_uri=TEXT,
    audiobook_chapter_title=TEXT,
    reason_start=TEXT,
    reason_end=TEXT,
    shuffle=FLAG,
    skipped=FLAG,
    offline=FLAG,
    offline_timestamp=INTEGER,
    incognito_mode=FLAG,
)
BASIC_PLAY = struct(endTime=TEXT, artistName=TEXT, trackName=TEXT, msPlayed=INTEGER)
LIBRARY_ENTRIES = {
    "tracks": struct(artist=TEXT, album=TEXT, track=TEXT, uri=TEXT),
    "albums": struct(artist=TEXT, album=TEXT, uri=TEXT),
    "artists": struct(name=TEXT, uri=TEXT),
}
LIBRARY = struct(
    **{section: ArrayType(entry) for section, entry in LIBRARY_ENTRIES.items()}
)
LOAD_EVENT = struct(
    update_timestamp=TEXT,
    event=TEXT,
    table_name=TEXT,
    status=TEXT,
    state=TEXT,
    message=TEXT,
)
HISTORY_DOCUMENT = struct(job_run_date=TEXT, table_history=ArrayType(LOAD_EVENT))

# Input tables.

LISTENER_FIELDS = struct(listener_id=INTEGER)
DELIVERY_FIELDS = struct(delivery_id=INTEGER, listener_id=INTEGER)
RAW_PLAYS = struct(LISTENER_FIELDS, PLAY)
MOOD_ATTRIBUTES = ["energy", "danceability", "valence", "acousticness"]

INPUT_TABLES = {
    "extended_plays": RAW_PLAYS,
    "deliveries": struct(DELIVERY_FIELDS, received_at=TIME),
    "play_batches": struct(DELIVERY_FIELDS, struct(source_file=TEXT), PLAY),
    "basic_plays": struct(
        DELIVERY_FIELDS, endtime=TEXT, artistname=TEXT, trackname=TEXT, msplayed=INTEGER
    ),
    "library_documents": struct(DELIVERY_FIELDS, struct(exported_at=TIME), LIBRARY),
    "inbox_files": struct(
        struct(file_id=INTEGER),
        DELIVERY_FIELDS,
        folder=TEXT,
        file_name=TEXT,
        content=TEXT,
    ),
    "play_csv_files": struct(file_id=INTEGER, listener_id=INTEGER, content=TEXT),
    "run_logs": struct(
        struct(run_id=INTEGER, listener_id=INTEGER, file_name=TEXT), HISTORY_DOCUMENT
    ),
    "track_attributes": struct(
        track_uri=TEXT,
        duration_ms=INTEGER,
        genre=TEXT,
        release_year=IntegerType(),
        tempo=REAL,
        **dict.fromkeys(MOOD_ATTRIBUTES, REAL),
    ),
    "listener_settings": struct(LISTENER_FIELDS, utc_timezone=TEXT),
}

# Master tables.

CLEAN_PLAYS = struct(
    LISTENER_FIELDS,
    timestamp=(TIME, "yyyy-MM-dd HH:mm:ss"),
    date=(DATE, "yyyy-MM-dd"),
    time_hm=(TEXT, "HH:mm"),
    time_h=(INTEGER, "HH"),
    ms_played=INTEGER,
    sec_played=REAL,
    min_played=REAL,
    **{field.name: TEXT for field in PLAY if field.dataType == TEXT},
    shuffle=FLAG,
    skipped=FLAG,
    offline=FLAG,
    offline_timestamp=(TIME, "yyyy-MM-dd HH:mm:ss"),
    offline_time_hm=(TEXT, "HH:mm"),
    offline_time_h=(INTEGER, "HH"),
    incognito_mode=FLAG,
)
LIBRARY_URIS = struct(artist_uri=TEXT, album_uri=TEXT)
ENRICHED_PLAYS = struct(CLEAN_PLAYS, LIBRARY_URIS)
CLEAN_BASIC_PLAYS = struct(
    LISTENER_FIELDS,
    end_ts=TIME,
    end_date=DATE,
    end_time_hm=TEXT,
    end_time_h=INTEGER,
    artist_name=TEXT,
    track_name=TEXT,
    ms_played=INTEGER,
    sec_played=REAL,
    min_played=REAL,
)
SKIP_RATE = struct(
    LISTENER_FIELDS,
    **dict.fromkeys([TRACK, ARTIST, ALBUM], TEXT),
    count_skipped=INTEGER,
    count_unskipped=INTEGER,
    count_total=INTEGER,
    skip_rate=REAL,
)
ARTIST_CHURN = struct(
    LISTENER_FIELDS, period=TEXT, year_month=TEXT, artist_name=TEXT, final_status=TEXT
)
TRACK_CHURN = struct(
    LISTENER_FIELDS,
    period=TEXT,
    year_month=TEXT,
    track_name=TEXT,
    artist_name=TEXT,
    final_status=TEXT,
)
CHURN_SNAPSHOT = struct(
    LISTENER_FIELDS, year_month=TEXT, artist_name=TEXT, cnt_stream=INTEGER, status=TEXT
)
ARTIST_CHART_STREAKS = struct(
    LISTENER_FIELDS, year_month=TEXT, artist=TEXT, streak_status=TEXT
)
TITLE_CHART_STREAKS = struct(
    LISTENER_FIELDS,
    track=TEXT,
    cnt_month_streaks=INTEGER,
    streak_date_start=TEXT,
    streak_date_end=TEXT,
)
LISTENING_STREAKS = struct(
    LISTENER_FIELDS,
    period=TEXT,
    track=TEXT,
    artist=TEXT,
    nth_streak=INTEGER,
    cnt_streaks=INTEGER,
    streak_start_date=TEXT,
    streak_end_date=TEXT,
    streak_rank=INTEGER,
)
WEEKLY_CLOCK = struct(
    LISTENER_FIELDS,
    weekday=INTEGER,
    time_h=INTEGER,
    n_plays=INTEGER,
    min_played=REAL,
    time_share=REAL,
)
DAILY_CALENDAR = struct(
    LISTENER_FIELDS,
    date=DATE,
    **dict.fromkeys(
        ["n_plays", "ms_played", "ms_last_7_days", "day_streak", "days_idle"], INTEGER
    ),
)
YEARLY_REVIEW = struct(
    LISTENER_FIELDS,
    play_year=INTEGER,
    n_plays=INTEGER,
    min_played=REAL,
    n_days=INTEGER,
    longest_day_streak=INTEGER,
    n_artists=INTEGER,
    top_artists=ArrayType(TEXT),
    top_track=TEXT,
    top_track_artist=TEXT,
)
LOAD_EVENTS = struct(
    run_id=INTEGER,
    event_no=INTEGER,
    listener_id=INTEGER,
    job_run_date=DATE,
    update_timestamp=TIME,
    **dict.fromkeys(["event", "table_name", "status", "state", "message"], TEXT),
    n_row=INTEGER,
    n_col=INTEGER,
)
