"""Test incremental loads: reruns, late-arriving deliveries, and failures between writes.

The truncated JSON inputs are synthetic.
"""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from spinledger.loading import (
    master_tables,
    refresh,
)
from spinledger.loading.raw_tables import PLAYS
from spinledger.loading.update import update
from spinledger.operators.merging import union_all
from spinledger.plans import monitoring, publishing
from spinledger.plans.statements import duckdb_sql
from spinledger.schemas import TRACK
from spinledger.sources import exports
from spinledger.sources.inputs import read_plays, read_settings
from tests.support import (
    assert_matches_sql,
    make_input_df,
    make_play,
    collect_sorted,
    make_df,
    fail_before_write,
    write_table,
)


def make_inbox_file(delivery, folder, name, content, listener=1):
    text = content if isinstance(content, str) else json.dumps(content)
    file_metadata = {
        "folder": folder,
        "file_name": name,
        "file_id": hash((listener, delivery, name)),
    }
    return {
        "listener_id": listener,
        "delivery_id": delivery,
        "content": text,
        **file_metadata,
    }


def make_extended_history_file(
    delivery, titles, name="Streaming_History_Audio.json", **extra_fields
):
    records = [{TRACK: title, **extra_fields} for title in titles]
    return make_inbox_file(delivery, "extended_stream_history", name, records)


def make_basic_history_file(delivery, titles, listener=1):
    records = [{"trackName": title, "msPlayed": 1} for title in titles]
    return make_inbox_file(
        delivery, "stream_history", "StreamingHistory_music.json", records, listener
    )


@pytest.fixture
def inbox(spark):
    return lambda *files: make_input_df(spark, files, "inbox_files")


def list_warehouse_files(warehouse):
    return sorted(Path(warehouse.root).rglob("*"))


@pytest.mark.parametrize(
    "job",
    [
        monitoring.transformation_history,
        monitoring.load_audit,
        publishing.export_master_csv,
    ],
)
def test_rerun_in_same_warehouse_is_idempotent(spark, awkward_dir, warehouse, job):
    job(spark, awkward_dir, warehouse.root)
    assert_matches_sql(
        job(spark, awkward_dir, warehouse.root), duckdb_sql(job), awkward_dir
    )


def test_next_refresh_recovers_from_failure_after_ledger_write(spark, warehouse):
    def run_refresh(*days):
        batch_df = make_input_df(spark, [make_play(f"2024-01-0{day}") for day in days])
        refresh.refresh_skip_rates(
            warehouse, make_input_df(spark, [make_play(), make_play()]), batch_df
        )

    run_refresh(1, 2)
    with fail_before_write("refreshed/skip_rate"):
        run_refresh(2, 3)
    run_refresh(4, 4)
    rates = refresh.skip_rate_table(warehouse).read()
    assert collect_sorted(rates, "count_total", "count_added") == [(5, 3)]


@pytest.mark.parametrize(
    ("table", "order"),
    [
        (master_tables.SKIP_RATE, lambda row: -row["count_total"]),
        (
            master_tables.TRACK_CHURN,
            lambda row: (row["period"] == "Daily", row["year_month"]),
        ),
        (
            master_tables.TITLE_CHART_STREAKS,
            lambda row: (-row["cnt_month_streaks"], row["track"]),
        ),
        (
            master_tables.TRACK_STREAKS,
            lambda row: (row["period"] == "Daily", row["track"]),
        ),
        (
            master_tables.TITLE_STREAKS,
            lambda row: (row["period"] == "Daily", row["track"]),
        ),
    ],
)
def test_published_files_preserve_table_sort_order(
    spark, sample_dir, warehouse, table, order
):
    table.publish(read_plays(spark, sample_dir), warehouse)
    (table_dir,) = table.table(warehouse).current_paths()
    rows = pq.read_table(sorted(Path(table_dir).glob("*.parquet"))).to_pylist()
    sort_keys = [(row["listener_id"], order(row)) for row in rows]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_update_preserves_seed_rows_and_writes_only_changes(spark, inbox, warehouse):
    seed_tables = {
        PLAYS.name: make_input_df(
            spark,
            [make_play(), make_play(), make_play("2024-01-02"), make_play(listener=2)],
        )
    }
    row_counts = dict(
        collect_sorted(
            update(inbox(), warehouse, starts=seed_tables), "table_name", "n_row"
        )
    )
    assert (row_counts["clean_extended_plays"], row_counts["streaks_tracks_agg"]) == (
        3,
        1,
    )

    files_before = list_warehouse_files(warehouse)
    assert (
        dict(collect_sorted(update(inbox(), warehouse), "table_name", "n_row"))
        == row_counts
    )
    assert list_warehouse_files(warehouse) == files_before

    new_seed_tables = {
        PLAYS.name: make_input_df(spark, [make_play(), make_play(track="later")])
    }
    row_counts = update(
        inbox(make_extended_history_file(1, "a", ms_played=1)),
        warehouse,
        starts=new_seed_tables,
    )
    assert collect_sorted(PLAYS.read(warehouse), TRACK) == [
        *[("X",)] * 3,
        ("a",),
        ("later",),
    ]
    assert ("clean_extended_plays", 5) in collect_sorted(
        row_counts, "table_name", "n_row"
    )
    for master_table in (master_tables.clean_plays_table(), master_tables.TRACK_CHURN):
        table = master_table.table(warehouse)
        assert collect_sorted(table.read()) == collect_sorted(
            master_table.build(PLAYS.read(warehouse))
        )
        assert set(
            collect_sorted(spark.read.parquet(table.current_paths()[-1]), "listener_id")
        ) == {(1,)}


def test_update_persists_utc_offsets_and_rebuilds_affected_listeners(
    spark, inbox, warehouse
):
    def make_settings(*rows):
        return make_df(spark, "listener_id utc_timezone", rows)

    def read_latest_write(master_table):
        return spark.read.parquet(master_table.table(warehouse).current_paths()[-1])

    def assert_published(*offsets):
        plays = PLAYS.read(warehouse)
        expected = union_all(
            master_tables.clean_plays_table(offset).build(
                plays.where(col("listener_id") == listener)
            )
            for listener, offset in enumerate(offsets, 1)
        )
        assert collect_sorted(clean_table.table(warehouse).read()) == collect_sorted(
            expected
        )
        assert collect_sorted(snapshot_table.table(warehouse).read()) == collect_sorted(
            snapshot_table.build(plays)
        )

    clean_table = master_tables.clean_plays_table()
    snapshot_table = master_tables.churn_snapshot_table()
    seed_tables = {
        PLAYS.name: make_input_df(
            spark, [make_play("2024-03-01"), make_play("2024-01-01", listener=2)]
        )
    }
    update(
        inbox(),
        warehouse,
        60,
        starts=seed_tables,
        settings=make_settings((1, "-3 hours"), (2, "?")),
    )
    assert_published(-180, 60)

    update(
        inbox(),
        warehouse,
        60,
        settings=make_settings((1, "-3 hours"), (2, "+5.5 hours")),
    )
    assert_published(-180, 330)
    for master_table in (clean_table, snapshot_table):
        assert set(collect_sorted(read_latest_write(master_table), "listener_id")) == {
            (2,)
        }

    update(
        inbox(),
        warehouse,
        60,
        starts={PLAYS.name: make_input_df(spark, [make_play("2024-05-01")])},
    )
    assert_published(-180, 330)
    with pytest.raises(ValueError, match="more than one time zone"):
        update(
            inbox(), warehouse, settings=make_settings((1, "+1 hours"), (1, "+2 hours"))
        )
    assert collect_sorted(read_settings(spark, warehouse.root)) == [
        (1, "-3 hours"),
        (2, "+5.5 hours"),
    ]


def test_json_objects_and_arrays_in_string_fields_parse_as_null(inbox):
    title = '[Intro] "track_uri": {'
    nested_fields = {"track_uri": [1, 2], "platform": {"platform": []}}
    library = {"artists": [{"name": ["x"], "uri": "[1]"}]}
    files = inbox(
        make_extended_history_file(1, [title], tags={"ts": []}, **nested_fields),
        make_basic_history_file(1, [{}, "{}"]),
        make_inbox_file(1, "metadata", "YourLibrary.json", library),
    )
    plays = exports.play_rows(exports.parse_files(files, exports.EXTENDED))
    assert collect_sorted(plays, TRACK, *nested_fields) == [(title, None, None)]
    plays = exports.open_play_rows(
        exports.parse_files(files, exports.schemaless_history())
    )
    assert collect_sorted(plays, TRACK, *nested_fields) == [(title, None, None)]
    assert plays.first().extra_fields == ['tags={"ts":[]}']
    basic_plays = exports.extract_basic_plays(exports.parse_files(files, exports.BASIC))
    assert collect_sorted(basic_plays, "trackname") == [(None,), ("{}",)]
    library_documents = exports.library_documents(
        exports.parse_files(files, exports.LIBRARY)
    )
    assert collect_sorted(
        exports.extract_library_entries(library_documents, "artists"), "name", "uri"
    ) == [(None, "[1]")]


def test_update_rejects_files_with_inconsistent_uri_field_names(inbox, warehouse):
    files = inbox(
        make_extended_history_file(1, "a", track_uri=None),
        make_extended_history_file(2, "a", acme_track_uri="t:1"),
    )
    with pytest.raises(ValueError, match="acme_"):
        update(files, warehouse)
    assert list_warehouse_files(warehouse) == []
