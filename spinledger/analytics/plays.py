"""Base views of the raw plays, shared by most reports."""

from pyspark.sql import DataFrame

from spinledger.functions import all_not_null
from spinledger.schemas import ALBUM, ARTIST, TRACK


def with_short_names(plays: DataFrame, *required_cols: str) -> DataFrame:
    """Rename the metadata columns to ``track``, ``artist`` and ``album``.

    Rows with a null in any of ``required_cols`` are dropped.
    """
    renamed = plays.withColumnsRenamed(
        {TRACK: "track", ARTIST: "artist", ALBUM: "album"}
    )
    return renamed.where(all_not_null(*required_cols)) if required_cols else renamed
