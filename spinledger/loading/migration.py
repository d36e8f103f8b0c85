"""Migrate CSV play tables and load histories from single-machine installs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from spinledger.analytics import history
from spinledger.loading import journal
from spinledger.loading.raw_tables import PLAYS
from spinledger.operators.merging import (
    find_new_rows_by_listener,
    filter_to_batch_listeners,
    union_all,
)
from spinledger.schemas import LISTENER
from spinledger.session import cached
from spinledger.sources import csv_tables
from spinledger.sources.tables import Warehouse


def import_csv_files(
    files: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Store typed records from CSV play tables and quarantine those with the wrong field count."""
    with cached(csv_tables.parse_csv_files(files)) as records:
        return (
            warehouse.table("raw/imported_plays").replace(
                csv_tables.cast_records(records)
            ),
            warehouse.table("logs/misfit_csv_records").replace(
                csv_tables.get_malformed_records(records)
            ),
        )


def migrate(
    csv_files: DataFrame,
    run_logs: DataFrame,
    known_plays: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Merge the installs' plays and events into the warehouse and reconcile counts per listener.

    A missing raw table is seeded with ``known_plays``, which is also the baseline for ``n_new``.
    The migration is therefore idempotent: reruns write no duplicates and report the same counts.
    """
    imported, malformed = import_csv_files(csv_files, warehouse)
    PLAYS.adopt(warehouse, imported, start=known_plays)
    events = journal.store_events(run_logs, warehouse).join(
        run_logs, "run_id", "left_semi"
    )

    installs = csv_files.select(LISTENER).union(run_logs.select(LISTENER))
    new_plays = find_new_rows_by_listener(
        imported, filter_to_batch_listeners(known_plays, imported), PLAYS.identity
    )
    dfs_by_metric = {
        "install": installs,
        "n_records": imported.select(LISTENER),
        "n_rejected": malformed.select(LISTENER),
        "n_new": new_plays.select(LISTENER),
        "n_row": PLAYS.read(warehouse).select(LISTENER, "ts"),
        "n_events": events.select(LISTENER, "status", "update_timestamp"),
    }
    counts = {name: count_if(col("kind") == name).alias(name) for name in dfs_by_metric}
    success_ts = when(col("status") == history.SUCCESS, col("update_timestamp"))
    return (
        union_all(
            df.withColumn("kind", lit(name)) for name, df in dfs_by_metric.items()
        )
        .groupBy(LISTENER)
        .agg(
            *[
                counts[name]
                for name in ("install", "n_records", "n_rejected", "n_new", "n_row")
            ],
            F.min("ts").alias("first_played"),
            counts["n_events"],
            F.max(success_ts).alias("last_updated"),
        )
        .where(col("install") > 0)
        .drop("install")
    )
