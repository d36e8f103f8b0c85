"""Test column expressions against literals and Python's parsers. Malformed inputs are synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import sort_array, transform
from pyspark.sql.types import MapType

from spinledger import schemas
from spinledger.functions import clock, csv_text, json_text, parsing
from tests.support import to_datetime, collect_sorted, make_df


def evaluate(spark, column_fn, values):
    input_df = make_df(spark, "position value", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted(input_df.select("position", column_fn("value")))
    ]


PARSER_CASES = {
    parsing.utc_time: {
        "2024-03-10T02:30:00Z": to_datetime("2024-03-10 02:30"),
        "2024-01-01T00:15+05:30": to_datetime("2023-12-31 18:45"),
        "2024-01-01T00:00:00.1234567-02": to_datetime("2024-01-01 02:00:00.123456"),
        **dict.fromkeys(
            ["2024-01-01T00:00:00", "2023-02-29T00:00:00Z", "10:00:00Z", "now", ""]
        ),
    },
    parsing.zoneless_time: {
        "2024-03-10T02:30:00.5": to_datetime("2024-03-10 02:30:00.5"),
        **dict.fromkeys(["2024-03-10T02:30:00Z", "2024-03-10", "2024-03-10T25:00:00"]),
    },
    parsing.minute_time: {
        "2024-03-10 02:30": to_datetime("2024-03-10 02:30"),
        **dict.fromkeys(
            ["2024-03-10 02:30:00", "2024-03-10 02:30\n", "2024-02-30 02:30"]
        ),
    },
    parsing.iso_date: {"2024-02-29": date(2024, 2, 29), "2024-2-9": None, "2024": None},
    parsing.whole_number: {
        "-12.0": -12,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(["9223372036854775808", "1.5", " 1", "1e3", "\u0663"]),
    },
    parsing.json_whole_number: {
        "1.7E9": 1_700_000_000,
        "-1.2345678E7": -12_345_678,
        "0.0": 0,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["1.23456785E7", "1.0E19", "1.0E-30", "1.0E300", "0.5", "E9", "long"]
        ),
    },
    parsing.flag: {
        "TRUE": True,
        "False": False,
        **dict.fromkeys(["yes", "1", "t", "true "]),
    },
    parsing.offset_minutes: {
        "+5.5 hours": 330,
        "-14 hours": -840,
        "-0.025 hours": -2,
        "+1.025 hours": 62,
        **dict.fromkeys(
            ["+14.001 hours", "7 hours", "+7 hour", "+7. hours", "+99999 hours"]
        ),
    },
}


@pytest.mark.parametrize("reader", PARSER_CASES)
def test_parsers_accept_only_their_expected_format(spark, reader):
    assert evaluate(spark, reader, PARSER_CASES[reader]) == list(
        PARSER_CASES[reader].values()
    )


def test_epoch_conversions_are_exact_at_any_date(spark):
    timestamps = [
        to_datetime("0001-01-01"),
        to_datetime("1969-12-31 23:59:59.5"),
        to_datetime("2024-03-10 02:30:59.000001"),
    ]
    round_tripped = evaluate(
        spark, lambda ts: clock.from_epoch_micros(clock.epoch_micros(ts)), timestamps
    )
    assert round_tripped == timestamps
    truncated = [ts.replace(second=0, microsecond=0) for ts in timestamps]
    assert evaluate(spark, clock.start_of_minute, timestamps) == truncated


def test_epoch_to_local_is_null_outside_years_1_to_9999_after_offset(spark):
    min_epoch = clock.MIN_EPOCH_SECONDS - 3600
    max_epoch = clock.MAX_EPOCH_SECONDS - 3600
    epochs = [min_epoch - 1, min_epoch, max_epoch, max_epoch + 1]
    local_times = evaluate(
        spark, lambda seconds: clock.epoch_to_local(seconds, 60), epochs
    )
    assert local_times == [
        None,
        to_datetime("0001-01-01"),
        to_datetime("9999-12-31 23:59:59"),
        None,
    ]


def test_duplicate_json_key_keeps_last_value(spark):
    def get_first_record_values(text):
        records = json_text.parse_records(text, MapType(schemas.TEXT, schemas.TEXT))
        return sort_array(json_text.object_entries(records[0]))["value"]

    assert evaluate(spark, get_first_record_values, ['[{"a": 1, "b": 2, "a": 3}]']) == [
        ["3", "2"]
    ]


def split_csv(text):
    return transform(
        csv_text.split_records(text),
        lambda record: transform(csv_text.split_fields(record), csv_text.unquote),
    )


CSV_TABLES = st.lists(
    st.lists(st.text(' a,"\r\n\\\u00e9', max_size=5), min_size=1, max_size=4)
)
LINE_ENDINGS = st.sampled_from(["\n", "\r\n"])


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(tables=st.lists(CSV_TABLES, min_size=20, max_size=20), ending=LINE_ENDINGS)
def test_csv_splitting_round_trips_stdlib_writer_output(spark, tables, ending):
    def to_csv(table):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=ending).writerows(table)
        return buffer.getvalue()

    assert evaluate(spark, split_csv, map(to_csv, tables)) == tables


def test_csv_splitting_handles_unescaped_quotes_and_large_fields(spark):
    texts = ['\ufeffa,5" disk\nb,c', '"' + 'x""\n' * 200_000 + '",y']
    assert evaluate(spark, split_csv, texts) == [
        [["a", '5" disk'], ["b", "c"]],
        [['x"\n' * 200_000, "y"]],
    ]
