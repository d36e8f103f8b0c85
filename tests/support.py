"""Test helpers for building inputs, injecting write failures and comparing results with DuckDB."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from spinledger.schemas import ALBUM, ARTIST, INPUT_TABLES, TRACK
from spinledger.sources.tables import Table


def to_datetime(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_play(ts="2024-01-01", artist="A", track="X", album=None, listener=1, **fields):
    """Build a raw play record; ``ms_played`` defaults to one second and unset fields load as null."""
    metadata = {TRACK: track, ARTIST: artist, ALBUM: album}
    return {
        "listener_id": listener,
        "ts": to_datetime(ts),
        "ms_played": 1000,
        **metadata,
        **fields,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(spark, rows, table_name="extended_plays"):
    """Create a DataFrame from dictionaries using an input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def make_df(spark, columns, rows):
    """Create a DataFrame from tuples, with space-separated column names in ``columns``."""
    table = pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_file(path, content):
    """Write ``content`` as text if it is a string, otherwise as JSON."""
    path.parent.mkdir(parents=True, exist_ok=True)
    text = content if isinstance(content, str) else json.dumps(content, indent=2)
    path.write_bytes(text.encode())


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def _inject_write_failure(table_name, lets_write):
    original_write = Table._write

    def write_with_failure(table, *args):
        if not table.path.endswith(table_name):
            return original_write(table, *args)
        if lets_write:
            original_write(table, *args)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        patch.setattr(Table, "_write", write_with_failure)
        yield


def fail_before_write(table_name):
    """Return a context manager that injects and expects a failure just before the table write."""
    return _inject_write_failure(table_name, lets_write=False)


def fail_after_write(table_name):
    """Return a context manager that injects and expects a failure just after the table write."""
    return _inject_write_failure(table_name, lets_write=True)


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(query, data_dir):
    """Run ``query`` in DuckDB against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                source = f"read_parquet('{file_pattern}', can_have_nan = true)"
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM {source}"
                )
        return connection.sql(query).to_arrow_table()


def sql_rows(query, data_dir):
    return _to_tuples(run_sql(query, data_dir))


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` matches DuckDB's result in columns, types and rows, ignoring row order."""
    expected = run_sql(query, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [(f.name, f.dataType.simpleString()) for f in expected_schema]
    actual_rows, expected_rows = (
        sorted(_to_tuples(t), key=_sort_key) for t in (df.toArrow(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
