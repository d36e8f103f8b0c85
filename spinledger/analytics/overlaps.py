"""Detection of concurrent plays on one account, which can indicate account sharing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from spinledger.functions import all_not_null, integer_divide
from spinledger.functions.clock import MICROS_PER_SECOND, epoch_micros
from spinledger.functions.measures import sums
from spinledger.operators.split_window import SplitWindow
from spinledger.schemas import LISTENER, PLAY_KEY

SECONDS_PER_BLOCK = 86_400


def summarize_concurrent_plays(plays: DataFrame) -> DataFrame:
    """Compute each listener's overlapping play count and listening time without double counting.

    Plays are deduplicated and timed to the whole second. Plays under a second are excluded, and
    plays that only share an endpoint don't overlap. A sweep line avoids pairwise comparison: a
    running count of start and end events, computed in blocks, gives the concurrency at any time.
    """
    micros = epoch_micros("ts")
    duration_sec = integer_divide("ms_played", 1000)
    end_sec = integer_divide(
        micros - pmod(micros, lit(MICROS_PER_SECOND)), MICROS_PER_SECOND
    )
    is_start = col("edge") == 0
    events = (
        plays.where(all_not_null("ts") & (col("ms_played") >= 1000))
        .select(*PLAY_KEY)
        .distinct()
        .select(
            LISTENER,
            "ms_played",
            posexplode(array(end_sec - duration_sec, end_sec)).alias("edge", "at"),
        )
        .groupBy(LISTENER, "at")
        .agg(
            count_if(is_start).alias("n_plays"),
            count_if(~is_start).alias("n_ending"),
            F.sum(when(is_start, duration_sec)).alias("sec_played"),
        )
    )
    delta = col("n_plays") - col("n_ending")
    running_counts = SplitWindow(
        [LISTENER], integer_divide("at", SECONDS_PER_BLOCK), ["at"]
    ).aggregate(
        events,
        before={
            "playing": (F.sum, delta),
            "previous": (F.max, struct("at", "n_plays")),
        },
    )
    active_before = zeroifnull("playing")
    active_after = active_before + delta

    def sum_active_seconds(min_concurrent: int) -> Column:
        """Sum end minus start over the intervals with at least ``min_concurrent`` active plays."""
        sign = (active_before >= min_concurrent).cast("int") - (
            active_after >= min_concurrent
        ).cast("int")
        return F.sum(col("at") * sign)

    # A play has no overlap if no other is active when it ends and the previous event was its start.
    has_no_overlap = (
        (active_before == 1) & (col("n_ending") == 1) & (col("previous.n_plays") == 1)
    )
    return running_counts.groupBy(LISTENER).agg(
        *sums("n_plays"),
        (F.sum("n_plays") - count_if(has_no_overlap)).alias("n_overlapping"),
        *sums("sec_played"),
        sum_active_seconds(1).alias("sec_listening"),
        sum_active_seconds(2).alias("sec_overlap"),
        F.max(active_after).alias("peak_concurrent"),
    )
