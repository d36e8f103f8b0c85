"""Graph analytics on the track and artist networks derived from plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, nullif, struct, when

from spinledger.analytics.charts import (
    CHART_SIZE,
    build_artist_pairs,
    build_listener_charts,
)
from spinledger.analytics.plays import with_short_names
from spinledger.functions.measures import sums
from spinledger.operators import graphs
from spinledger.operators.timeline import SESSION_GAP_MINUTES, steps
from spinledger.schemas import LISTENER
from spinledger.session import materialize


def resolve_recordings(plays: DataFrame) -> DataFrame:
    """Map each ``track_uri`` to its recording's canonical (smallest) URI and totals.

    Two URIs belong to the same recording if they ever shared a non-empty artist and title, directly
    or transitively. Each URI is linked only to the smallest URI for each of its names, so a name
    with many URIs produces a star of edges rather than all pairs.
    """
    name_keys = ["artist", "track"]
    uri_names = materialize(
        with_short_names(plays, "track_uri").groupBy("track_uri", *name_keys).count()
    )
    shared_names = materialize(
        uri_names.where((col("artist") != "") & (col("track") != ""))
        .groupBy(*name_keys)
        .agg(F.min("track_uri").alias("target"), count("*").alias("n_uris"))
        .where(col("n_uris") > 1)
    )
    edges = uri_names.join(shared_names, name_keys).select(
        col("track_uri").alias("source"), "target"
    )
    canonical_uris = graphs.connected_components(edges).toDF(
        "track_uri", "canonical_uri"
    )
    resolved_uris = (
        uri_names.groupBy("track_uri")
        .agg(F.sum("count").alias("n_plays"))
        .join(canonical_uris, "track_uri", "left")
        .withColumn("canonical_uri", coalesce("canonical_uri", "track_uri"))
    )
    recording_totals = resolved_uris.groupBy("canonical_uri").agg(
        count("*").alias("n_uris"), *sums("n_plays")
    )
    return (
        resolved_uris.drop("n_plays")
        .join(materialize(recording_totals), "canonical_uri")
        .select("track_uri", "canonical_uri", "n_uris", "n_plays")
    )


def compute_artist_pagerank(
    plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Compute each artist's PageRank ``score`` in the artist transition graph."""
    artist_steps = steps(with_short_names(plays), "artist", gap_minutes)
    # Keep non-transition rows with a null source so that every artist becomes a node.
    edges = materialize(
        artist_steps.groupBy(
            nullif("previous", "artist").alias("source"), col("artist").alias("target")
        ).agg(count("*").alias("weight"))
    )
    is_transition = col("source").isNotNull()
    artists = materialize(
        edges.groupBy(col("target").alias("node")).agg(
            F.sum(when(is_transition, col("weight")).otherwise(0)).alias("n_moves_in")
        )
    )
    scores = graphs.pagerank(artists, edges.where(is_transition))
    return artists.join(scores, "node").withColumnRenamed("node", "artist")


def build_discovery_chains(
    plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Build per-listener chains linking each artist to the one played just before its first play.

    ``root_artist`` is the start of the chain, and ``depth`` is the number of steps from the root.
    """
    discoveries = (
        steps(with_short_names(plays), "artist", gap_minutes)
        .groupBy(LISTENER, "artist")
        .agg(
            F.min("ts").alias("first_played"),
            min_by("previous", "ts").alias("parent_artist"),
        )
    )
    chains = graphs.find_forest_roots(
        discoveries, [LISTENER], "artist", "parent_artist"
    )
    return chains.withColumnRenamed("root", "root_artist")


def detect_artist_scenes(plays: DataFrame, chart_size: int = CHART_SIZE) -> DataFrame:
    """Cluster artists into scenes by their co-occurrence on listeners' monthly charts.

    A ``scene`` is named after its member with the most chart entries (``n_charts``). An artist who
    never shared a chart forms a single-member scene.
    """
    chart_entries = materialize(build_listener_charts(plays, "artist", chart_size))
    edges = build_artist_pairs(chart_entries).groupBy("artist_a", "artist_b").count()
    communities = graphs.detect_communities(edges.toDF("source", "target", "weight"))
    members = (
        chart_entries.groupBy("artist")
        .agg(count("*").alias("n_charts"))
        .join(communities.withColumnRenamed("node", "artist"), "artist", "left")
        .withColumn("community", coalesce("community", "artist"))
    )
    scenes = members.groupBy("community").agg(
        F.min(struct(-col("n_charts"), "artist"))["artist"].alias("scene"),
        count("*").alias("scene_size"),
    )
    return members.join(materialize(scenes), "community").select(
        "artist", "scene", "scene_size", "n_charts"
    )
