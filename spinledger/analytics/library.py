"""Saved library history and usage reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    row_number,
    struct,
)

from spinledger.functions import all_not_null
from spinledger.functions.measures import sums, has_positive_duration
from spinledger.functions.periods import day_number
from spinledger.operators.activity import find_consecutive_runs
from spinledger.operators.split_window import SplitWindow
from spinledger.schemas import DELIVERY, LISTENER
from spinledger.session import materialize

# Maps each array field of a library document to its item kind.
ITEM_KINDS = {"tracks": "track", "albums": "album", "artists": "artist"}


def build_membership_intervals(libraries: DataFrame) -> DataFrame:
    """Build the intervals in which each track, album and artist was saved, from library snapshots.

    An export with a null array is ignored for that item kind; an empty array closes all open
    intervals. ``saved_until`` is the time of the first export without the item, or null if the item
    is still saved.
    """
    partition_keys = [LISTENER, "item_kind"]
    sections = [
        struct(
            lit(kind).alias("item_kind"), array_distinct(f"{section}.uri").alias("uris")
        )
        for section, kind in ITEM_KINDS.items()
    ]
    exports = libraries.select(
        LISTENER, DELIVERY, "exported_at", inline(array(*sections))
    )
    export_window = SplitWindow(
        partition_keys, day_number("exported_at"), ["exported_at", DELIVERY]
    )
    snapshots = materialize(
        export_window.numbered(exports.where(all_not_null("uris")), "snapshot_no")
    )

    items = snapshots.withColumn("uri", explode("uris")).where(all_not_null("uri"))
    intervals = find_consecutive_runs(
        items,
        [*partition_keys, "uri"],
        "snapshot_no",
        F.min("exported_at").alias("saved_from"),
    )
    next_snapshots = snapshots.select(
        *partition_keys,
        (col("snapshot_no") - 1).alias("last"),
        col("exported_at").alias("saved_until"),
    )
    interval_no = row_number().over(
        Window.partitionBy(*partition_keys, "uri").orderBy("first")
    )
    return (
        intervals.withColumn("spell_no", interval_no.cast("long"))
        .join(next_snapshots, [*partition_keys, "last"], "left")
        .select(
            *partition_keys,
            "uri",
            "spell_no",
            "saved_from",
            "saved_until",
            col("length").alias("n_snapshots"),
        )
    )


def get_current_tracks(libraries: DataFrame) -> DataFrame:
    """Return the distinct track URIs in each listener's latest export with non-null ``tracks``."""
    exports = libraries.where(all_not_null("tracks"))
    latest_uris = max_by("tracks.uri", struct("exported_at", DELIVERY))
    return (
        exports.groupBy(LISTENER)
        .agg(latest_uris.alias("uris"))
        .select(LISTENER, explode(array_distinct("uris")).alias("track_uri"))
        .where(all_not_null("track_uri"))
    )


def summarize_saved_track_usage(libraries: DataFrame, plays: DataFrame) -> DataFrame:
    """Aggregate all-time plays for :func:`get_current_tracks`, with zeros for unplayed tracks."""
    join_keys = [LISTENER, "track_uri"]
    usage = (
        plays.where(has_positive_duration())
        .groupBy(*join_keys)
        .agg(
            count("*").alias("n_plays"),
            count_if("skipped").alias("n_skipped"),
            *sums("ms_played"),
            F.max("ts").alias("last_played"),
        )
    )
    joined = get_current_tracks(libraries).join(usage, join_keys, "left")
    return joined.fillna(0, ["n_plays", "n_skipped", "ms_played"])
