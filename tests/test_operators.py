"""Operators that split hot keys return the same results as their standard Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from spinledger.operators import lookups, merging
from spinledger.operators.split_window import SplitWindow
from tests.support import (
    to_datetime,
    make_input_df,
    make_play,
    collect_sorted,
    session_settings,
    make_df,
)


def test_split_window_matches_standard_window(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([*"aaab", None]), i, rng.choice([None, 1, 5])) for i in range(300)
    ]
    df = make_df(spark, "key position value", rows)
    actual = SplitWindow(["key"], floor(col("position") / 9), ["position"]).aggregate(
        df,
        before={"so_far": (F.sum, "value"), "peak": (F.max, "value")},
        overall={"total": (F.sum, "value")},
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = df.select(
        "*",
        F.sum("value").over(preceding_window),
        F.max("value").over(preceding_window),
        F.sum("value").over(key_window),
    )
    assert collect_sorted(actual) == collect_sorted(expected)


@pytest.fixture
def skewed_rows(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(0, 30_000, numPartitions=32).select(key.alias("key"))


def test_salted_lookup_matches_left_join_and_spreads_duplicates_across_partitions(
    spark, skewed_rows
):
    lookup_df = make_df(
        spark, "key label", [(0, "a"), (0, "b"), (1, "c"), (None, "never")]
    )
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, spark_conf):
        joined_df = lookups.join_lookups(skewed_rows, (lookup_df, ["key"]))
        assert collect_sorted(joined_df) == collect_sorted(
            skewed_rows.join(lookup_df, "key", "left")
        )
        partition_sizes = [
            size
            for _, size in collect_sorted(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_fits_broadcast_uses_measured_table_size(spark):
    def make_text_df(n_rows):
        return spark.range(n_rows).select(repeat(lit("x"), 2**20).alias("text"))

    assert lookups.fits_broadcast(make_text_df(3))
    assert not lookups.fits_broadcast(make_text_df(65))
    assert not lookups.fits_broadcast(
        make_text_df(33).select(array("text").alias("texts"))
    )


@pytest.mark.parametrize(("in_filter", "broadcast_bytes"), [(9, 999), (1, 999), (1, 1)])
def test_filters_existing_rows_to_batch_listeners_at_any_batch_size(
    spark, monkeypatch, in_filter, broadcast_bytes
):
    monkeypatch.setattr(merging, "MAX_LISTENERS_IN_FILTER", in_filter)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    existing_df = make_input_df(
        spark, [make_play(listener=listener) for listener in (-1, 2, 3)]
    )
    batch_df = make_input_df(
        spark, [make_play(listener=listener) for listener in (-1, 2, 2, 7)]
    )
    assert [
        row[0]
        for row in collect_sorted(
            merging.filter_to_batch_listeners(existing_df, batch_df)
        )
    ] == [-1, 2]
