"""Approximate aggregates using mergeable sketches, whose size doesn't grow with the play count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring_index,
    year,
)

from spinledger.analytics.plays import with_short_names
from spinledger.functions import all_not_null
from spinledger.functions.measures import sums, has_positive_duration
from spinledger.functions.periods import month_label
from spinledger.operators.activity import count_monthly_plays
from spinledger.schemas import LISTENER

# 2**13 HyperLogLog registers: at most 8 KiB per sketch, for a standard error of 1.2%.
AUDIENCE_PRECISION = 13

PERCENTILES = [10, 50, 90, 99]
QUANTILE_RANK_ERROR = 0.001

# Number of intermediate tasks that merge per-partition sketches before the final merge.
MERGE_FAN_IN = 256


def build_audience_sketches(plays: DataFrame) -> DataFrame:
    """Compute the exact ``cnt_stream`` and a HyperLogLog sketch of listeners per artist and month.

    Pre-aggregating by listener lets the cheaper hash aggregate remove duplicates first.
    """
    return (
        count_monthly_plays(with_short_names(plays, "artist"), ["artist", LISTENER])
        .groupBy("artist", month_label("month").alias("year_month"))
        .agg(
            *sums("cnt_stream"),
            hll_sketch_agg(LISTENER, AUDIENCE_PRECISION).alias("listeners"),
        )
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Roll up play counts and estimated listeners per artist and ``span`` (month, year or 'all').

    Multiple sketches for the same month are also merged, so later batches can simply be appended.
    """
    spans = array("year_month", substring_index("year_month", "-", 1), lit("all"))
    estimate = hll_sketch_estimate(hll_union_agg("listeners"))
    return (
        sketches.withColumn("span", explode(spans))
        .groupBy("artist", "span")
        .agg(*sums("cnt_stream"), estimate.alias("approx_listeners"))
    )


def estimate_duration_quantiles(plays: DataFrame) -> DataFrame:
    """Estimate ``ms_played`` quantiles per platform and ``skipped``, within ``QUANTILE_RANK_ERROR``."""
    quantiles = percentile_approx(
        "ms_played",
        [percent / 100 for percent in PERCENTILES],
        int(1 / QUANTILE_RANK_ERROR),
    )
    return (
        plays.where(has_positive_duration())
        .groupBy("platform", "skipped")
        .agg(
            count("*").alias("n_plays"),
            *[
                quantiles[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(PERCENTILES)
            ],
        )
    )


def find_frequent_tracks(plays: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all tracks with at least ``min_share`` of a UTC year's plays, and none below half that.

    Each scan task emits one frequent-items sketch per year instead of a count per track. A sketch
    tracking ``n`` items has an error below ``2.7 / n`` of all plays, so tracking ``12 /
    min_share`` items keeps the error below a quarter of the threshold.
    """
    max_items_tracked = lit(math.ceil(12 / min_share))
    k = lit(math.ceil(2 / min_share))
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("track_uri"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_tracks = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        plays.where(all_not_null("ts", "track_uri"))
        .select(year("ts").cast("long").alias("play_year"), "track_uri")
        .withColumn("merger", spark_partition_id() % MERGE_FAN_IN)
        .groupBy("play_year", "merger")
        .agg(partial_sketch.alias("sketch"), count("*").alias("year_plays"))
        .groupBy("play_year")
        .agg(merged_sketch.alias("sketch"), *sums("year_plays"))
        .select(
            "play_year",
            inline(top_tracks).alias("track_uri", "approx_plays"),
            "year_plays",
        )
        .where(col("approx_plays") >= col("year_plays") * (0.75 * min_share))
    )
