"""Tests for warehouse tables: atomic writes, upserts, and schema enforcement."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from spinledger import schemas
from spinledger.operators.conformance import SchemaMismatch, apply_formats
from spinledger.session import scratch_path
from spinledger.sources import tables
from tests.support import collect_sorted, make_df

SCHEMA = schemas.struct(key=schemas.TEXT, value=schemas.INTEGER)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key value", rows)


def test_reading_missing_table_returns_empty_with_schema_and_raises_without(warehouse):
    assert warehouse.table("t", SCHEMA).read().dtypes == [
        ("key", "string"),
        ("value", "bigint"),
    ]
    assert warehouse.table("t", SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()


def test_writes_create_dated_versions_and_retain_previous_versions(warehouse, pairs):
    table = warehouse.table("t")
    first_version_df = table.replace(pairs(("a", 1)))
    table.replace(table.read().withColumn("value", col("value") + 1))
    table.append(pairs(("b", 3)).select("value", "key"))
    assert collect_sorted(table.read()) == [("a", 2), ("b", 3)]
    assert collect_sorted(first_version_df) == [("a", 1)]
    dir_names = [
        re.sub(r"^\d{4}-\d\d-\d\d_", "", Path(path).name)
        for path in table.current_paths()
    ]
    assert dir_names == ["000002_replace", "000003_append"]


def test_failed_write_leaves_table_unchanged(spark, warehouse, pairs):
    table = warehouse.table("t", SCHEMA)
    table.replace(pairs(("a", 1)), batch_id=4)
    failing_df = spark.range(0, 100, numPartitions=4).select(
        when(col("id") == 99, raise_error("stopped")).otherwise("x").alias("key"),
        col("id").alias("value"),
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df, batch_id=5)
    assert (collect_sorted(table.read()), table.last_batch_id()) == ([("a", 1)], 4)
    table.append(pairs(("b", 2)))
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]


def test_upsert_replaces_all_rows_for_matching_keys_including_null(warehouse, pairs):
    table = warehouse.table("t", SCHEMA, key=["key"])
    table.upsert(pairs(("a", 1), ("a", 2), (None, 1), ("b", 1), ("c", 1)))
    table.upsert(pairs(("a", 3), (None, 2)), remove=pairs(("a", 0), ("b", 0), ("c", 0)))
    table.upsert(pairs(("c", 4)))
    expected = [(None, 2), ("a", 3), ("c", 4)]
    assert (
        collect_sorted(table.read())
        == collect_sorted(warehouse.table("t").read())
        == expected
    )
    with pytest.raises(ValueError, match="kept by key"):
        table.append(pairs(("a", 5)))


def test_upsert_compaction_preserves_last_batch_id(warehouse, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table = warehouse.table("t", SCHEMA, key=["key"])
    for batch_id in range(4):
        table.upsert(pairs(("same", batch_id), (str(batch_id), 0)), batch_id)
    assert (len(table.current_paths()), table.last_batch_id()) == (1, 3)
    assert collect_sorted(table.read()) == [
        ("0", 0),
        ("1", 0),
        ("2", 0),
        ("3", 0),
        ("same", 3),
    ]


def test_append_compaction_limits_directory_count(warehouse, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_APPENDS", 2)
    table = warehouse.table("t", SCHEMA)
    for batch_id in range(7):
        table.append(pairs(("a", batch_id)), batch_id)
        assert len(table.current_paths()) <= 3
    assert collect_sorted(table.read()) == [("a", batch_id) for batch_id in range(7)]
    assert collect_sorted(table.read(after_batch=5)) == [("a", 6)]


@pytest.mark.parametrize("declared", [SCHEMA, None])
@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        (["key", "value", "1 AS more"], r"more \(undeclared\)"),
        (["key"], r"value \(missing\)"),
        (["key", "CAST(value AS INT) AS value"], r"value \(wrong type\)"),
    ],
)
def test_write_rejects_mismatch_with_declared_or_stored_schema(
    warehouse, pairs, declared, columns, problem
):
    warehouse.table("t").replace(pairs(("a", 1)))
    with pytest.raises(SchemaMismatch, match=problem):
        warehouse.table("t", declared).replace(pairs(("b", 2)).selectExpr(*columns))
    assert collect_sorted(warehouse.table("t").read()) == [("a", 1)]


def test_apply_formats_reorders_casts_and_formats_columns(spark):
    schema = schemas.struct(
        hour=(schemas.INTEGER, "HH"),
        at=(schemas.TIME, "dd.MM.yyyy HH:mm"),
        n=schemas.INTEGER,
    )
    df = make_df(
        spark, "n at hour", [("1", "2024-03-10 02:30:00", "7"), ("x", None, None)]
    )
    assert collect_sorted(apply_formats(df, schema)) == [
        (None,) * 3,
        ("07", "10.03.2024 02:30", 1),
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    paths = {scratch_path(spark, "step") for _ in range(2)}
    assert len(paths) == 2 and all(path.startswith(checkpoint_dir) for path in paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "step")
