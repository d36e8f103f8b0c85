"""Load basic streaming history, keeping only each listener's latest delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from spinledger import schemas
from spinledger.analytics import history
from spinledger.analytics.cleaning import clean_basic_plays
from spinledger.functions import all_not_null
from spinledger.functions.clock import DEFAULT_OFFSET_MINUTES
from spinledger.functions.measures import has_nonzero_duration, sums
from spinledger.loading import journal
from spinledger.operators.lookups import join_lookups
from spinledger.operators.merging import union_all
from spinledger.schemas import DELIVERY, LISTENER, LOAD_KEY
from spinledger.session import cached, materialize
from spinledger.sources import exports
from spinledger.sources.tables import Table, Warehouse

TABLE_NAME = "stream_table"


def basic_history_table(warehouse: Warehouse) -> Table:
    """Return the table of cleaned basic plays. Upserts replace all of a listener's rows."""
    return warehouse.table(
        f"raw/{TABLE_NAME}", schemas.CLEAN_BASIC_PLAYS, key=[LISTENER]
    )


def _current_deliveries_table(warehouse: Warehouse) -> Table:
    """Return the table of each listener's current delivery, needed as empty ones have no plays."""
    return warehouse.table(
        f"raw/{TABLE_NAME}_deliveries", schemas.DELIVERY_FIELDS, key=[LISTENER]
    )


def load_basic_files(
    files: DataFrame,
    warehouse: Warehouse,
    preparsed_plays: DataFrame | None = None,
    offset_minutes: int = DEFAULT_OFFSET_MINUTES,
) -> None:
    """Replace each listener's rows with their latest valid delivery, unless a newer one is stored.

    ``preparsed_plays`` adds already parsed deliveries, in the ``extract_basic_plays`` format.
    Outcomes are logged as if deliveries were loaded sequentially, however many are in the run.
    """
    with cached(exports.parse_files(files, exports.BASIC)) as parsed:
        malformed = journal.report_malformed(warehouse, parsed)
        accepted = parsed.join(malformed, LOAD_KEY, "left_anti")
        plays, accepted_keys = exports.extract_basic_plays(accepted), accepted.select(
            *LOAD_KEY
        )
        if preparsed_plays is not None:
            plays = plays.unionByName(preparsed_plays)
        delivery_stats = materialize(
            _summarize_deliveries(files, malformed, accepted_keys, plays)
        )

        deliveries_table = _current_deliveries_table(warehouse)
        stored_deliveries = deliveries_table.read().withColumnRenamed(
            DELIVERY, "current"
        )
        is_outdated = all_not_null("current") & (col(DELIVERY) < col("current"))
        loads = delivery_stats.join(stored_deliveries, LISTENER, "left").where(
            ~(col("is_good") & is_outdated)
        )
        latest_deliveries = materialize(
            loads.where("is_good")
            .groupBy(LISTENER)
            .agg(F.max(DELIVERY).alias(DELIVERY))
        )
        flagged_plays = join_lookups(
            plays, (latest_deliveries.withColumn("is_newest", lit(True)), LOAD_KEY)
        )
        cleaned_plays = clean_basic_plays(
            flagged_plays.where("is_newest"), offset_minutes
        )
        basic_history_table(warehouse).upsert(cleaned_plays, remove=latest_deliveries)
    if delivery_stats.isEmpty():
        journal.record_no_source(warehouse, [TABLE_NAME])
    else:
        journal.record_outcomes(warehouse, _build_load_outcomes(loads), files)
    # Write this last so that retrying an interrupted load doesn't treat its deliveries as outdated.
    deliveries_table.upsert(latest_deliveries)


def _summarize_deliveries(
    files: DataFrame, malformed: DataFrame, accepted_keys: DataFrame, plays: DataFrame
) -> DataFrame:
    """Flag whether each delivery is malformed or valid, and count its cleaned plays."""
    indicator_dfs = [
        files.select(*LOAD_KEY),
        malformed.select(*LOAD_KEY, lit(1).alias("malformed")),
        accepted_keys.withColumn("n_row", lit(0)),
        plays.select(
            *LOAD_KEY,
            zeroifnull(has_nonzero_duration("msplayed").cast("int")).alias("n_row"),
        ),
    ]
    return (
        union_all(indicator_dfs)
        .groupBy(*LOAD_KEY)
        .agg(
            (count("malformed") > 0).alias("is_malformed"),
            (count("n_row") > 0).alias("is_good"),
            *sums("n_row"),
        )
    )


def _build_load_outcomes(loads: DataFrame) -> DataFrame:
    is_valid = col("is_good")
    failure_state = when(col("is_malformed"), history.MALFORMED_SOURCE).otherwise(
        history.NO_SOURCE
    )
    return loads.select(
        *LOAD_KEY,
        lit(TABLE_NAME).alias("table_name"),
        when(is_valid, history.SUCCESS).otherwise(history.FAILED).alias("status"),
        when(is_valid, history.CREATED).otherwise(failure_state).alias("state"),
        "n_row",
        lit(len(schemas.CLEAN_BASIC_PLAYS) - len(schemas.LISTENER_FIELDS)).alias(
            "n_col"
        ),
    )
