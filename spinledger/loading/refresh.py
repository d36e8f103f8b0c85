"""Refresh stored reports incrementally, writing only the rows changed by new plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from spinledger import schemas
from spinledger.analytics import churn, skips
from spinledger.functions import all_not_null
from spinledger.functions.measures import skip_ratio, sums
from spinledger.functions.periods import period_number
from spinledger.loading.ledger import PlayLedger
from spinledger.loading.raw_tables import read_affected_rows
from spinledger.operators.activity import get_active_periods
from spinledger.operators.merging import clustered_by_listener, union_all
from spinledger.schemas import ARTIST, LISTENER
from spinledger.session import materialize
from spinledger.sources.tables import Table, Warehouse


def skip_rate_table(warehouse: Warehouse) -> Table:
    """Return the incremental skip rate table; ``count_added`` counts the plays added by batches."""
    schema = schemas.struct(schemas.SKIP_RATE, count_added=schemas.INTEGER)
    return warehouse.table(
        "refreshed/skip_rate", schema, key=[LISTENER, *skips.RECORDING_KEYS]
    )


def add_skip_counts(
    table: Table, existing: DataFrame, increments: DataFrame, load_no: int
) -> None:
    """Add ``increments`` to the ``existing`` counts with the same key and upsert the totals."""
    count_cols = [name for name in increments.columns if name.startswith("count_")]
    updates = (
        union_all([increments.withColumn("changed", lit(True)), existing])
        .groupBy(*table.key)
        .agg(*sums(*count_cols), bool_or("changed").alias("changed"))
        .where("changed")
    )
    table.upsert(updates.withColumn("skip_rate", skip_ratio()).drop("changed"), load_no)


def refresh_skip_rates(
    warehouse: Warehouse, stored_plays: DataFrame, batch: DataFrame
) -> None:
    """Update skip rates with the batch, deduplicated against ``stored_plays`` and earlier batches.

    The first refresh initializes the table from ``stored_plays`` before applying the batch.
    """
    table = skip_rate_table(warehouse)
    ledger = PlayLedger(warehouse, "ledgers/skip_rate")
    if not table.exists():
        initial_rates = skips.skip_rates(stored_plays).withColumn(
            "count_added", lit(0).cast("long")
        )
        table.replace(clustered_by_listener(initial_rates))

    load_no = ledger.last_load_no() + 1
    has_artist = all_not_null(ARTIST)
    ledger.record(
        batch.where(has_artist), load_no, also_known=stored_plays.where(has_artist)
    )
    new_plays = ledger.plays_after(table.last_batch_id())
    increments = skips.skip_rates(new_plays).withColumn(
        "count_added", col("count_total")
    )
    add_skip_counts(table, read_affected_rows(table, new_plays), increments, load_no)


def artist_churn_table(warehouse: Warehouse) -> Table:
    """Return the incremental artist churn status table."""
    key_cols = [LISTENER, "period", "year_month", "artist_name"]
    return warehouse.table("refreshed/churn_artist", schemas.ARTIST_CHURN, key=key_cols)


def refresh_artist_churn(
    warehouse: Warehouse, stored_plays: DataFrame, batch: DataFrame
) -> DataFrame:
    """Upsert the statuses that the batch adds or changes and return their old and new values.

    The table already records every previously active period, so ``stored_plays`` is read
    only to initialize it.
    """
    table = artist_churn_table(warehouse)
    pair_keys = [LISTENER, "artist_name"]
    if not table.exists():
        table.replace(clustered_by_listener(churn.artist_churn(stored_plays)))

    existing = read_affected_rows(table, batch).withColumn(
        "period_no", period_number("year_month")
    )
    activity = (
        union_all(
            [existing, get_active_periods(churn.filter_music_plays(batch), pair_keys)]
        )
        .repartition(*pair_keys)
        .groupBy(*pair_keys, "period", "period_no")
        .agg(F.max("final_status").alias("old_status"))
    )
    changes = materialize(
        churn.with_churn_status(activity, ["artist_name"])
        .where(~col("old_status").eqNullSafe(col("final_status")))
        .select(*table.key, "old_status", "final_status")
    )
    table.upsert(changes.drop("old_status"))
    return changes.withColumnRenamed("final_status", "new_status")
