"""Integration tests for file I/O and the CLI. All exports are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from spinledger import cli
from spinledger.jobs import discover_jobs
from spinledger.plans import publishing
from spinledger.schemas import PLAY
from spinledger.sources import csv_tables, inbox
from spinledger.sources.inputs import read_plays
from tests.support import to_datetime, make_input_df, write_file, collect_sorted

INBOX_COLUMNS = ["listener_id", "delivery_id", "folder", "file_name", "content"]


def test_read_inbox_returns_delivery_files_including_empty_files(spark, tmp_path):
    root = tmp_path / "in box"
    write_file(root / "7/12/metadata/YourLibrary.json", "{}")
    write_file(root / "7/12/extended_stream_history/old/a (1)+100%.json", "[\n]")
    write_file(root / "7/13/stream_history/cut off.json", "")
    write_file(root / "7/13/ReadMe.txt", "\u00e9")
    write_file(root / "notes.txt", "not in a delivery")
    write_file(root / "7/drafts/metadata/YourLibrary.json", "not in a delivery")
    assert collect_sorted(inbox.read_inbox(spark, str(root)), *INBOX_COLUMNS) == [
        (7, 12, "extended_stream_history/old", "a (1)+100%.json", "[\n]"),
        (7, 12, "metadata", "YourLibrary.json", "{}"),
        (7, 13, "", "ReadMe.txt", "\u00e9"),
        (7, 13, "stream_history", "cut off.json", ""),
    ]


def test_read_inbox_is_empty_for_missing_path_and_rejects_file_path(spark, tmp_path):
    assert inbox.read_inbox(spark, str(tmp_path / "missing")).isEmpty()
    write_file(tmp_path / "file", "x")
    with pytest.raises(NotADirectoryError):
        inbox.read_inbox(spark, str(tmp_path / "file"))


def test_csv_parsing_casts_columns_and_separates_malformed_records(spark, tmp_path):
    content = 'skipped,ms_played,platform\r\nTrue,12.0,"a,\nb"\r\n\r\nFalse,1\r\n'
    records = csv_tables.parse_csv_files(
        make_input_df(spark, [{"content": content}], "play_csv_files")
    )
    write_file(tmp_path / "t.csv", content)
    file_df = csv_tables.read_csv_table(spark, str(tmp_path), PLAY)
    for typed_df in (csv_tables.cast_records(records), file_df):
        actual = collect_sorted(typed_df, "skipped", "ms_played", "platform", "ts")
        assert actual == [(True, 12, "a,\nb", None)]
    assert collect_sorted(
        csv_tables.get_malformed_records(records), "record_no", "record"
    ) == [(2, "False,1")]


def test_plays_round_trip_through_csv_export(spark, awkward_dir, warehouse):
    exported_df = publishing.export_raw_csv(spark, awkward_dir, warehouse.root)
    expected = collect_sorted(exported_df, *PLAY.names)
    assert collect_sorted(exported_df, "ts") == collect_sorted(
        read_plays(spark, awkward_dir), "ts"
    )
    (export_dir,) = warehouse.table("csv/extended_stream_table").current_paths()
    assert (
        collect_sorted(csv_tables.read_csv_table(spark, export_dir, PLAY)) == expected
    )
    files = [
        {"content": path.read_bytes().decode()}
        for path in Path(export_dir).glob("*.csv")
    ]
    records = csv_tables.parse_csv_files(make_input_df(spark, files, "play_csv_files"))
    assert collect_sorted(csv_tables.cast_records(records), *PLAY.names) == expected


def test_cli_lists_jobs_and_rejects_unknown_parameters(spark, capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    with pytest.raises(SystemExit, match="gap_minutes"):
        cli.main(["run", "listening_sessions", "--data", "anywhere", "--set", "gap=5"])
