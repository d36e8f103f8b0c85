"""Recommend artists that a listener hasn't played yet but is likely to play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
    zeroifnull,
)

from spinledger.analytics.networks import detect_artist_scenes
from spinledger.analytics.plays import with_short_names
from spinledger.operators.lookups import join_lookups
from spinledger.operators.ranking import top_k
from spinledger.operators.split_window import SplitWindow
from spinledger.schemas import LISTENER
from spinledger.session import materialize

# Weight, in artists, of the global prior used to smooth each listener's preferences.
PRIOR_ARTISTS = 5

_ALL_ARTISTS = "all"


def recommend_artists(plays: DataFrame, cutoff: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` unplayed artists per listener, based on plays before ``cutoff``.

    An artist's ``score`` is their audience size, boosted by the listener's affinity for their scene
    relative to all listeners. The ranking within a scene is therefore the same for everyone, so a
    listener who has played ``n`` of its artists needs only its top ``n + k`` as candidates. The
    global ranking covers unplayed scenes in the same way. This gives the exact top ``k`` at a cost
    proportional to the number of listener-artist pairs played.
    """
    training_plays = plays.where(col("ts") < lit(cutoff).cast("timestamp_ntz"))
    interactions = materialize(
        with_short_names(training_plays, "artist").select(LISTENER, "artist").distinct()
    )
    rankings = materialize(
        _rank_artists_by_audience(interactions, detect_artist_scenes(training_plays))
    )

    n_played = col("count")
    n_expected = PRIOR_ARTISTS * col("shelf_share")
    boost = when(col("shelf") != _ALL_ARTISTS, n_played / n_expected)
    listener_group_counts = materialize(
        join_lookups(interactions, (rankings, ["artist"]))
        .groupBy(LISTENER, "shelf", "shelf_share", "shelf_size")
        .count()
    )
    candidate_ranks = listener_group_counts.select(
        LISTENER,
        "shelf",
        (1 + zeroifnull(boost)).alias("affinity"),
        explode(sequence(lit(1), least(n_played + k, "shelf_size"))).alias("place"),
    )
    candidates = (
        join_lookups(candidate_ranks, (rankings, ["shelf", "place"]))
        .groupBy(LISTENER, "artist")
        .agg(F.max(col("audience") * col("affinity")).alias("score"))
        .join(interactions, [LISTENER, "artist"], "left_anti")
    )
    recommendations = top_k(
        candidates, [LISTENER], [desc("score"), "artist"], k, "list_rank"
    )
    return recommendations.select(LISTENER, "list_rank", "artist", "score")


def _rank_artists_by_audience(interactions: DataFrame, scenes: DataFrame) -> DataFrame:
    """Rank artists by audience size, both within their scene and globally.

    ``shelf`` is the ranking group and ``place`` is the rank within it. An artist who has never
    charted is treated as a single-artist scene.
    """
    scene_group = concat(lit("scene of "), coalesce("scene", "artist"))
    artist_groups = materialize(
        interactions.groupBy("artist")
        .agg(count("*").alias("audience"))
        .join(scenes, "artist", "left")
        .withColumn("shelf", explode(array(scene_group, lit(_ALL_ARTISTS))))
        .select("artist", "audience", "shelf")
    )
    block_key = struct(-col("audience"), substring("artist", 1, 1))
    ranked = SplitWindow(["shelf"], block_key, [desc("audience"), "artist"]).aggregate(
        artist_groups,
        before={"n_ahead": (F.sum, lit(1))},
        overall={"shelf_size": (F.sum, lit(1)), "shelf_audience": (F.sum, "audience")},
    )
    return ranked.withColumns(
        {
            "place": zeroifnull("n_ahead") + 1,
            "shelf_share": col("shelf_audience")
            / interactions.select(count("*")).scalar(),
        }
    )
