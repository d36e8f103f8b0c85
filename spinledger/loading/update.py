"""End-to-end pipeline from delivered files to published tables."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spinledger.analytics import churn
from spinledger.analytics.cleaning import LISTENER_OFFSET
from spinledger.functions.clock import DEFAULT_OFFSET_MINUTES
from spinledger.loading import basic_history, deliveries, journal, master_tables
from spinledger.loading.master_tables import MasterTable
from spinledger.loading.raw_tables import PLAYS, LIBRARY_TABLES
from spinledger.operators.merging import filter_to_batch_listeners
from spinledger.schemas import LISTENER, LISTENER_FIELDS
from spinledger.session import materialize
from spinledger.sources import csv_tables, exports
from spinledger.sources.folders import Folder
from spinledger.sources.inputs import settings_table
from spinledger.sources.tables import Warehouse


def update(
    files: DataFrame,
    warehouse: Warehouse,
    offset_minutes: int = DEFAULT_OFFSET_MINUTES,
    uri_prefix: str | None = None,
    starts: Mapping[str, DataFrame] | None = None,
    settings: DataFrame | None = None,
) -> DataFrame:
    """Load pending deliveries, refresh the master tables and return their sizes.

    For ``uri_prefix``, see :func:`~spinledger.sources.exports.with_uri_prefix`; if omitted, it is
    inferred from the pending files. ``starts`` maps table names to seed rows that predate all
    deliveries. They are merged into the raw tables whenever they are provided.

    ``settings`` has at most one ``utc_timezone`` per listener, which is persisted and applies
    until it is replaced. ``offset_minutes`` is the fallback for listeners without a valid one.
    """
    if settings is not None:
        _store_changed_settings(settings, warehouse)
    starts = starts or {}
    pending = deliveries.waiting_deliveries(files, warehouse)
    no_pending = pending.isEmpty()
    for target in deliveries.RAW_TABLES:
        # Tables that the pending deliveries will create are seeded during that load instead.
        if target.name in starts and (no_pending or target.table(warehouse).exists()):
            target.adopt(warehouse, starts[target.name])
    if not no_pending:
        prefix = (
            exports.detect_uri_prefix(pending) if uri_prefix is None else uri_prefix
        )
        plays_table = replace(PLAYS, source=exports.prefixed_history(prefix))
        basic_history.load_basic_files(
            pending, warehouse, offset_minutes=offset_minutes
        )
        deliveries.load_deliveries(
            pending, warehouse, [plays_table, *LIBRARY_TABLES.values()], starts
        )
        deliveries.archive(warehouse).append(pending)
    return _publish_changes(warehouse, offset_minutes)


def _store_changed_settings(settings: DataFrame, warehouse: Warehouse) -> None:
    """Upsert only the changed settings, to avoid rebuilding unaffected listeners."""
    table = settings_table(warehouse)
    incoming = settings.to(table.schema).distinct()
    if not incoming.groupBy(LISTENER).count().where("count > 1").isEmpty():
        raise ValueError("The settings give a listener more than one time zone.")
    updates = materialize(incoming.subtract(table.read()))
    if not updates.isEmpty():
        table.upsert(updates)


def _publish_changes(warehouse: Warehouse, offset_minutes: int) -> DataFrame:
    """Rebuild master table rows for listeners with unpublished raw writes.

    The first run, or a change of offset, triggers a full rebuild.
    """
    raw_tables = [target.table(warehouse) for target in deliveries.RAW_TABLES]
    raw_tables.append(settings_table(warehouse))
    raw_paths = [path for table in raw_tables for path in table.current_paths()]
    publish_log = warehouse.table("logs/published")
    changed_listeners = None
    last_run = publish_log.read().first() if publish_log.exists() else None
    if last_run and last_run.offset_minutes == offset_minutes:
        new_paths = sorted(set(raw_paths) - set(last_run.raw_writes))
        if not new_paths:
            return publish_log.read().drop("offset_minutes", "raw_writes")
        changed_listeners = materialize(
            warehouse.spark.read.schema(LISTENER_FIELDS).parquet(*new_paths).distinct()
        )
    sizes = _publish(warehouse, offset_minutes, changed_listeners)
    raw_writes = lit(raw_paths).cast("array<string>").alias("raw_writes")
    publish_log.replace(
        sizes.select("*", lit(offset_minutes).alias("offset_minutes"), raw_writes)
    )
    return sizes


def _publish(
    warehouse: Warehouse, offset_minutes: int, changed_listeners: DataFrame | None
) -> DataFrame:
    """Build the master tables, then update the audit table and freshness output from the history."""
    tables = [
        *_play_tables(warehouse, offset_minutes),
        _snapshot_table(warehouse, changed_listeners),
        *master_tables.REPORTS,
    ]
    try:
        return master_tables.publish_all(
            PLAYS.read(warehouse), warehouse, tables, changed_listeners
        )
    finally:
        run_logs = journal.history_documents(warehouse).read()
        journal.store_events(run_logs, warehouse)
        journal.publish_freshness(run_logs, warehouse)


def _play_tables(warehouse: Warehouse, offset_minutes: int) -> list[MasterTable]:
    """Define the cleaned and enriched plays tables, using per-listener time zones where stored."""
    library_dfs = [
        LIBRARY_TABLES[section].read(warehouse) for section in ("artists", "albums")
    ]
    settings = settings_table(warehouse)
    offset = col(LISTENER_OFFSET) if settings.exists() else offset_minutes
    tables = [
        master_tables.clean_plays_table(offset),
        master_tables.enriched_plays_table(*library_dfs, offset),
    ]
    if not settings.exists():
        return tables
    return [
        master_tables.bind_listener_offsets(table, settings.read(), offset_minutes)
        for table in tables
    ]


def _snapshot_table(
    warehouse: Warehouse, changed_listeners: DataFrame | None
) -> MasterTable:
    """Define the churn snapshot. Unchanged listeners gain rows only if a play falls in a new month."""
    full_snapshot = master_tables.churn_snapshot_table()
    if changed_listeners is None:
        return full_snapshot
    stored_month = (
        full_snapshot.table(warehouse).read().select(F.max("year_month")).first()[0]
    )
    latest_month = churn.get_snapshot_month(
        filter_to_batch_listeners(PLAYS.read(warehouse), changed_listeners)
    )
    return (
        master_tables.churn_snapshot_table(stored_month)
        if stored_month and (latest_month or "") <= stored_month
        else full_snapshot
    )


def read_initial_tables_from_csv(
    spark: SparkSession, folder: str, listener_id: int
) -> dict[str, DataFrame]:
    """Read a listener's raw tables from ``<table name>.csv`` files as ``starts`` for :func:`update`."""
    seed_dfs = {}
    for target in deliveries.RAW_TABLES:
        if Folder(spark, folder).contains(f"{target.name}.csv"):
            df = csv_tables.read_csv_table(
                spark, f"{folder}/{target.name}.csv", target.fields
            )
            seed_dfs[target.name] = df.withColumn(
                LISTENER, lit(listener_id).cast("long")
            )
    if not seed_dfs:
        raise FileNotFoundError(f"No raw table is saved as CSV in {folder}.")
    return seed_dfs
