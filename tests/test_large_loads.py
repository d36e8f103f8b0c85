"""Test large-table query plans on small inputs by lowering the size thresholds that select them."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spinledger.analytics import churn
from spinledger.loading import csv_set, master_tables
from spinledger.loading.ledger import PlayLedger
from spinledger.operators import lookups, merging
from spinledger.plans import publishing
from spinledger.plans.statements import duckdb_sql
from spinledger.schemas import INPUT_TABLES
from spinledger.sources.inputs import read_plays
from spinledger.sources.tables import Table
from tests.support import (
    assert_matches_sql,
    to_datetime,
    make_input_df,
    make_play,
    collect_sorted,
    make_df,
    write_table,
)

ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(merging, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write 1,200 distinct plays, undated duplicates exceeding ROWS_PER_TASK, and extra inputs."""
    plays = [
        make_play(
            f"2024-0{month}-0{day}",
            artist="AB"[day % 2],
            listener=listener,
            track_uri="t",
        )
        for listener in range(60)
        for month in range(1, 5)
        for day in (1, 2, 3, 5, 6)
    ]
    duplicates = [make_play(None, listener=3)] * (2 * ROWS_PER_TASK)
    corrected_plays = [{**row, "skipped": True} for row in plays[::100]]
    redelivered_plays = [*plays[::7], *duplicates, make_play("2023-01-01")]
    source_ids = {"file_id": 1, "listener_id": 1, "delivery_id": 1}
    history_location = {
        "folder": "extended_stream_history",
        "file_name": "Streaming_History_Audio.json",
    }
    library = {
        "exported_at": to_datetime("2024-06-01"),
        "artists": [{"name": "A", "uri": "a"}],
    }
    tables = {
        "extended_plays": plays + duplicates,
        "play_batches": [
            {**row, "delivery_id": delivery}
            for delivery, rows in enumerate(
                [redelivered_plays, redelivered_plays[-50:] + corrected_plays]
            )
            for row in rows
        ],
        "inbox_files": [
            {
                **source_ids,
                **history_location,
                "content": json.dumps([{"ms_played": 5}] * 2),
            }
        ],
        "play_csv_files": [
            {
                "file_id": n,
                "listener_id": n,
                "content": "platform,ms_played\nweb,5\nweb,5\n",
            }
            for n in range(20)
        ],
        "library_documents": [{**source_ids, **library}],
    }
    input_dir = tmp_path_factory.mktemp("large")
    for name in INPUT_TABLES:
        write_table(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each table, keyed by table name."""
    last_writes, original_write = {}, Table._write

    def write_spy(table, df, *args):
        last_writes[Path(table.path).name] = df
        return original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", write_spy)
    return last_writes


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_summaries_need_no_shuffle_when_partitioned_by_listener(
    spark, data_dir, plan_of
):
    plays = read_plays(spark, data_dir).select(*master_tables.SUMMARY_INPUT_COLUMNS)
    with merging.whole_listeners(plays) as shared_df:
        for table in master_tables.REPORTS:
            assert "Exchange hashpartitioning" not in plan_of(
                table.build(shared_df)
            ), table.name
    assert not shared_df.is_cached


def test_skips_repartition_when_a_listener_exceeds_row_limit(spark, monkeypatch):
    monkeypatch.setattr(merging, "MAX_ROWS_OF_WHOLE_LISTENER", ROWS_PER_TASK)
    plays = make_input_df(spark, [make_play()] * (ROWS_PER_TASK + 1))
    with merging.whole_listeners(plays) as shared_df:
        assert shared_df is plays


@pytest.mark.parametrize(("max_blocks", "most_joined"), [(100, 600), (1, 5001)])
def test_bloom_filter_joins_only_candidate_rows(
    spark, monkeypatch, max_blocks, most_joined
):
    monkeypatch.setattr(lookups, "MAX_FILTER_BLOCKS", max_blocks)
    input_df = make_df(spark, "key", [(key,) for key in [None, *range(5000)]])
    lookup_df = make_df(
        spark, "key value", [(key, 1) for key in [None, *range(0, 5000, 10)]]
    )

    def left_join(df):
        assert df is input_df or df.count() <= most_joined
        return merging.join_null_safe(df, lookup_df, ["key"], "left")

    joined_df = lookups.join_with_bloom_filter(input_df, lookup_df, ["key"], left_join)
    assert collect_sorted(joined_df) == collect_sorted(left_join(input_df))


def test_export_shuffles_only_plays_of_saved_artists(spark, data_dir, monkeypatch):
    join_input_counts = []
    original_join = lookups._salted_join

    def join_spy(df, *args):
        join_input_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(lookups, "_salted_join", join_spy)
    totals = publishing.export_output_tables(spark, data_dir)
    assert_matches_sql(totals, duckdb_sql(publishing.export_output_tables), data_dir)
    # One listener saved one artist, and played them on two days in each of four months.
    assert join_input_counts == [8]


def test_export_computes_control_totals_without_sorting(spark, data_dir, plan_of):
    assert "Sort" not in plan_of(publishing.export_output_tables(spark, data_dir))


def test_last_local_time_may_fall_in_session_time_zone_dst_gap(spark):
    times = [(1, "2024-03-09", "23:59"), (1, "2024-03-10", "02:30"), (2, None, None)]
    records = make_df(spark, "listener_id date time_hm", times)
    totals = csv_set.compute_control_totals(records, records.schema)
    assert collect_sorted(totals, "listener_id", "last_local_time") == [
        (1, "2024-03-10 02:30"),
        (2, None),
    ]


def test_monthly_snapshot_does_not_sort_after_gap_filling(spark, data_dir, plan_of):
    plan = plan_of(churn.monthly_snapshot(read_plays(spark, data_dir)))
    post_fill_plan, _ = plan.split("Generate explode")
    assert "Sort" not in post_fill_plan


@pytest.fixture
def assert_small_tasks(spark, data_dir, warehouse):
    """Check that a load matches its reference SQL and writes under 2 * ROWS_PER_TASK plays per file."""

    def check(job):
        assert_matches_sql(
            job(spark, data_dir, warehouse.root), duckdb_sql(job), data_dir
        )
        files = Path(warehouse.root).glob("raw/extended_stream_table/*/*.parquet")
        assert (
            max(pq.read_metadata(file).num_rows for file in files) < 2 * ROWS_PER_TASK
        )

    return check


def test_large_merge_shuffles_once_without_map_side_aggregation(
    spark, data_dir, plan_of
):
    plays = read_plays(spark, data_dir).where("ts IS NOT NULL")
    plan = plan_of(
        merging.find_new_rows_by_listener(plays, plays.limit(0), plays.columns)
    )
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan


def make_single_month_plays(n_listeners, n_plays):
    """Return `n_plays` distinct plays per listener, all in the same month."""
    return [
        make_play(listener=n, ms_played=ms)
        for n in range(n_listeners)
        for ms in range(n_plays)
    ]


def row_counts_per_file(warehouse):
    files = Path(warehouse.root).glob("raw/extended_stream_table/*/*.parquet")
    return [pq.read_metadata(file).num_rows for file in files]


def test_ledger_writes_batches_with_bounded_rows_per_task(spark, data_dir, warehouse):
    ledger = PlayLedger(warehouse, "ledger")
    plays = read_plays(spark, data_dir)
    ledger.record(plays.where("listener_id < 30"), 0)
    ledger.record(plays, 1)
    assert collect_sorted(ledger.plays_after(-1)) == collect_sorted(plays.distinct())
    files = Path(warehouse.root).glob("ledger/*/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 2 * ROWS_PER_TASK


def test_only_hot_keys_in_a_large_month_are_deduplicated_early(spark, monkeypatch):
    deduplicated_rows = []
    original_cluster = merging.clustered_by_listener

    def cluster_spy(df):
        deduplicated_rows.extend(collect_sorted(df, "ms_played"))
        return original_cluster(df)

    monkeypatch.setattr(merging, "clustered_by_listener", cluster_spy)
    distinct_plays = make_single_month_plays(1, 3 * ROWS_PER_TASK)
    batch_df = make_input_df(spark, distinct_plays + distinct_plays[7:8] * 500)
    existing_df = make_input_df(spark, distinct_plays[:5])
    new_df = merging.find_new_rows_by_listener(batch_df, existing_df, batch_df.columns)
    assert collect_sorted(new_df) == collect_sorted(
        make_input_df(spark, distinct_plays[5:])
    )
    assert deduplicated_rows == [(7,)]
