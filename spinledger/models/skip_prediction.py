"""Predict the probability that a play is skipped, using features available when it starts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    log,
    when,
    xxhash64,
    zeroifnull,
)

from spinledger.analytics.plays import with_short_names
from spinledger.models.logistic import fit_probability
from spinledger.operators.lookups import join_lookups
from spinledger.schemas import LISTENER, MOOD_ATTRIBUTES
from spinledger.session import materialize

# Grouping columns for each level at which historical skip rates are used as features.
LEVELS = {
    "listener": [LISTENER],
    "track": ["track_uri"],
    "artist": ["artist"],
    "context": ["reason_start", "shuffle"],
}

# Pseudo-count of plays used to smooth each skip rate toward the overall rate.
PRIOR_PLAYS = 15


def predict_skips(plays: DataFrame, attributes: DataFrame, cutoff: str) -> DataFrame:
    """Train on plays before ``cutoff`` (UTC) and predict ``skip_probability`` for plays from then on.

    Features are the historical skip rates at each of the ``LEVELS`` and the track's mood
    attributes. Keys not seen in training fall back to the overall rate.
    """
    keys = {f"{level}_key": xxhash64(*cols) for level, cols in LEVELS.items()}
    output_cols = [LISTENER, "ts", "track_uri", "skipped"]
    examples = (
        with_short_names(plays, *output_cols)
        .withColumns(keys)
        .select(*output_cols, *keys)
    )
    is_training = col("ts") < lit(cutoff).cast("timestamp_ntz")
    skip_counts = materialize(
        examples.where(is_training)
        .unpivot("skipped", list(keys), "level", "key")
        .groupBy("level", "key")
        .agg(count_if("skipped").alias("skips"), count("*").alias("plays"))
    )
    overall_rate = skip_counts.select(
        (zeroifnull(F.sum("skips")) + 1) / (zeroifnull(F.sum("plays")) + 2)
    ).first()[0]

    lookups = [(attributes.select("track_uri", *MOOD_ATTRIBUTES), ["track_uri"])]
    for level, key in zip(LEVELS, keys):
        level_counts = skip_counts.where(col("level") == key).drop("level")
        lookups.append(
            (level_counts.toDF(key, f"{level}_skips", f"{level}_plays"), [key])
        )

    def log_odds(level: str) -> Column:
        # Leave-one-out encoding: exclude a training play from its own counts to avoid target leakage.
        n_skips = zeroifnull(f"{level}_skips") - (is_training & col("skipped")).cast(
            "int"
        )
        n_plays = zeroifnull(f"{level}_plays") - is_training.cast("int")
        rate = (n_skips + PRIOR_PLAYS * overall_rate) / (n_plays + PRIOR_PLAYS)
        return log(rate / (1 - rate))

    features = {f"{level}_odds": log_odds(level) for level in LEVELS}
    for name in MOOD_ATTRIBUTES:
        features[name] = when(col(name).between(0, 1), col(name)).otherwise(0.5)
    features_df = materialize(
        join_lookups(examples, *lookups)
        .withColumns(features)
        .select(*output_cols, *features)
    )
    probability = fit_probability(
        features_df.where(is_training), "skipped", list(features)
    )
    return features_df.where(~is_training).select(
        *output_cols, probability.alias("skip_probability")
    )
