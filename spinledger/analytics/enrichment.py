"""Enrich plays with saved library URIs and track attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode_outer, lit, struct

from spinledger.operators.lookups import join_lookups, join_sparse_lookup
from spinledger.operators.merging import union_all
from spinledger.schemas import ALBUM, ARTIST, LISTENER
from spinledger.session import materialize

ARTIST_JOIN_KEYS = [LISTENER, ARTIST]
ALBUM_JOIN_KEYS = [LISTENER, ARTIST, ALBUM]


def get_artist_uris(saved_artists: DataFrame) -> DataFrame:
    """Return the distinct ``artist_uri`` values per ``ARTIST_JOIN_KEYS``, including null."""
    artist_uris = saved_artists.select(LISTENER, "name", "uri")
    return artist_uris.toDF(*ARTIST_JOIN_KEYS, "artist_uri").distinct()


def get_album_uris(saved_albums: DataFrame) -> DataFrame:
    """Return the distinct ``album_uri`` values per ``ALBUM_JOIN_KEYS``, including null."""
    album_uris = saved_albums.select(LISTENER, "artist", "album", "uri")
    return album_uris.toDF(*ALBUM_JOIN_KEYS, "album_uri").distinct()


def with_library_uris(
    plays: DataFrame, saved_artists: DataFrame, saved_albums: DataFrame
) -> DataFrame:
    """Add ``artist_uri`` and ``album_uri`` from the listener's own library, matched by name.

    Unmatched plays get null, and a name saved under two URIs fans the play out to two rows. The
    library is pre-aggregated to one row per listener and artist, so the plays are joined only once.
    """
    artists = saved_artists.select(
        LISTENER, col("name").alias(ARTIST), struct("uri").alias("artist")
    )
    albums = saved_albums.select(
        LISTENER, col("artist").alias(ARTIST), struct("album", "uri").alias("album")
    )
    library = materialize(
        union_all([artists, albums])
        .where(col(ARTIST).isNotNull())
        .groupBy(*ARTIST_JOIN_KEYS)
        .agg(
            collect_set("artist").alias("_artists"),
            collect_set("album").alias("_albums"),
        )
    )
    matching_albums = F.filter(
        "_albums", lambda saved_album: saved_album["album"] == col(ALBUM)
    )
    return (
        join_sparse_lookup(plays, library, ARTIST_JOIN_KEYS)
        .withColumn("artist_uri", explode_outer("_artists.uri"))
        .withColumn("album_uri", explode_outer(matching_albums["uri"]))
        .drop("_artists", "_albums")
    )


def with_track_attributes(plays: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join ``attributes`` (one row per ``track_uri``) and add a ``has_attributes`` flag."""
    flagged_attributes = attributes.withColumn("has_attributes", lit(True))
    return join_lookups(plays, (flagged_attributes, ["track_uri"])).fillna(
        {"has_attributes": False}
    )
