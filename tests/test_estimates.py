"""Sketch estimates stay within their error bounds on inputs too large for exact results."""

import bisect

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, length, lit, pmod, when, xxhash64

from spinledger.analytics import estimates
from spinledger.plans import catalog
from spinledger.schemas import ARTIST
from tests.support import collect_sorted, sql_rows


def test_merged_audience_sketches_do_not_double_count_listeners(spark):
    month = when(col("id") < 100_000, "2023-12-31").otherwise("2024-01-01")
    plays = spark.range(200_000).select(
        (col("id") % 150_000).alias("listener_id"),
        lit("A").alias(ARTIST),
        month.cast("timestamp_ntz").alias("ts"),
    )
    sketches = estimates.build_audience_sketches(plays)
    assert sketches.select(F.max(length("listeners"))).first()[0] < 9000
    expected = {
        **dict.fromkeys(["2023-12", "2024-01", "2023", "2024"], 100_000),
        "all": 150_000,
    }
    actual = dict(
        collect_sorted(
            estimates.estimate_audiences(sketches), "span", "approx_listeners"
        )
    )
    assert actual == pytest.approx(expected, rel=0.05)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_audience_estimates_cover_every_artist_and_span(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = sql_rows(
        f"""SELECT {ARTIST}, span, count(*), count(DISTINCT listener_id)
            FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS span
                  FROM extended_plays WHERE ts IS NOT NULL AND {ARTIST} IS NOT NULL)
            GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=1)) for row in exact_counts
    ]
    assert collect_sorted(catalog.approx_artist_audience(spark, data_dir)) == expected


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_quantiles_are_observed_values_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = sql_rows(
        """SELECT platform, skipped, list(ms_played ORDER BY ms_played) FROM extended_plays
           WHERE ms_played > 0 GROUP BY ALL ORDER BY 1 NULLS FIRST, 2 NULLS FIRST""",
        data_dir,
    )
    actual = collect_sorted(catalog.approx_play_length_quantiles(spark, data_dir))
    for row, (platform, skipped, lengths) in zip(actual, groups, strict=True):
        assert row[:3] == (platform, skipped, len(lengths))
        tolerance = 2 * estimates.QUANTILE_RANK_ERROR * len(lengths) + 1
        for percentile, value in zip(estimates.PERCENTILES, row[3:]):
            lower_rank = bisect.bisect_left(lengths, value)
            upper_rank = bisect.bisect_right(lengths, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank - tolerance
                <= len(lengths) * percentile / 100
                <= upper_rank + tolerance
            )


def test_finds_frequent_tracks_when_cardinality_exceeds_sketch_capacity(spark):
    n_plays = 600_000
    uniform = pmod(xxhash64("id"), lit(10**9)) / 10**9
    long_tail_uri = floor(exp(uniform * 20)).cast("string")
    plays = spark.range(0, n_plays + 10, numPartitions=12).select(
        when(col("id") >= 5, lit("2024-06-01").cast("timestamp_ntz")).alias("ts"),
        when(col("id") < n_plays + 5, long_tail_uri).alias("track_uri"),
    )
    exact_counts = dict(collect_sorted(plays.dropna().groupBy("track_uri").count()))
    actual = collect_sorted(estimates.find_frequent_tracks(plays))
    assert len(exact_counts) > 200_000
    assert {uri for uri, n in exact_counts.items() if n >= n_plays / 1000} <= {
        row[1] for row in actual
    }
    for year, uri, estimate, total in actual:
        assert (year, total) == (2024, n_plays)
        assert (
            abs(estimate - exact_counts[uri]) <= n_plays / 4000
            and exact_counts[uri] >= n_plays / 2000
        )
