"""Predict which artists a listener played in one month but won't play in the next."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    datediff,
    last_day,
    lead,
    log1p,
    shiftrightunsigned,
    zeroifnull,
)

from spinledger.analytics.churn import filter_music_plays
from spinledger.functions.measures import sums
from spinledger.functions.periods import parse_month_number
from spinledger.models.logistic import fit_probability
from spinledger.operators.activity import active_day_bitmask, count_monthly_plays
from spinledger.schemas import LISTENER
from spinledger.session import materialize

RECENT_MONTHS = 3


def _history_features(keys: list[str], prefix: str) -> dict[str, Column]:
    """Build point-in-time features from monthly counts, using no data after each row's month."""
    cumulative_window = Window.partitionBy(*keys).orderBy("month")
    recent_window = cumulative_window.rangeBetween(-RECENT_MONTHS, -1)
    measures = {
        "plays": col("cnt_stream"),
        "days": bit_count(shiftrightunsigned("days", 1)),
        "days_since": datediff(last_day("last_ts"), "last_ts"),
        "recent_plays": zeroifnull(F.sum("cnt_stream").over(recent_window)),
        "recent_months": count("*").over(recent_window),
        "all_plays": F.sum("cnt_stream").over(cumulative_window),
        "all_months": count("*").over(cumulative_window),
        "age": col("month") - F.min("month").over(cumulative_window),
    }
    return {f"{prefix}_{name}": log1p(value) for name, value in measures.items()}


def predict_churn(plays: DataFrame, target_month: str) -> DataFrame:
    """Predict ``churn_probability`` in ``target_month`` for listener-artist pairs active the month before.

    Each earlier active month of a pair is a training example, labelled from the following month.
    Features cover both pair and listener history. ``churned`` is the observed outcome and the only
    column affected by plays in or after the target month.
    """
    pair_keys = [LISTENER, "artist_name"]
    feature_month = parse_month_number(target_month) - 1
    pair_features = _history_features(pair_keys, "pair")
    listener_features = _history_features([LISTENER], "listener")
    pair_months = count_monthly_plays(
        filter_music_plays(plays),
        pair_keys,
        active_day_bitmask().alias("days"),
        F.max("ts").alias("last_ts"),
    )
    listener_months = (
        pair_months.groupBy(LISTENER, "month")
        .agg(
            *sums("cnt_stream"),
            bit_or("days").alias("days"),
            F.max("last_ts").alias("last_ts"),
        )
        .withColumns(listener_features)
        .select(LISTENER, "month", *listener_features)
    )
    next_active_month = lead("month").over(
        Window.partitionBy(*pair_keys).orderBy("month")
    )
    examples = materialize(
        pair_months.withColumns(pair_features)
        .withColumn("churned", ~next_active_month.eqNullSafe(col("month") + 1))
        .join(listener_months, [LISTENER, "month"])
        .where(col("month") <= feature_month)
    )
    feature_cols = [*pair_features, *listener_features]
    probability = fit_probability(
        examples.where(col("month") < feature_month), "churned", feature_cols
    )
    return examples.where(col("month") == feature_month).select(
        *pair_keys, "churned", probability.alias("churn_probability")
    )
