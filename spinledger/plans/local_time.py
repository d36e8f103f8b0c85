"""Select between a global UTC offset and per-listener offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinledger.analytics.cleaning import LISTENER_OFFSET, with_listener_offsets
from spinledger.functions.clock import Offset
from spinledger.sources.inputs import read_plays, read_settings


def read_plays_and_offset(
    spark: SparkSession, data_dir: str, offset_minutes: int, own_offsets: bool
) -> tuple[DataFrame, Offset]:
    """Return the raw plays and the UTC offset to apply to them.

    If ``own_offsets`` is set, a listener's valid setting overrides ``offset_minutes``.
    """
    plays = read_plays(spark, data_dir)
    if not own_offsets:
        return plays, offset_minutes
    settings = read_settings(spark, data_dir)
    return with_listener_offsets(plays, settings, offset_minutes), col(LISTENER_OFFSET)
