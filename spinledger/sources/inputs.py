"""Readers for a data directory's input tables, stored as ``<name>.parquet`` (file or directory)."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.schemas import (
    INPUT_TABLES,
    LIBRARY_ENTRIES,
    LISTENER,
    LISTENER_FIELDS,
    RAW_PLAYS,
    struct,
)
from spinledger.sources.exports import extract_library_entries
from spinledger.sources.folders import Folder
from spinledger.sources.tables import Table, Warehouse

# Warehouse tables corresponding to the extended_plays, library_documents and run_logs inputs.
RAW_PLAYS_TABLE = "extended_stream_table"
SAVED_TABLES = {
    "tracks": "tracks_table",
    "albums": "albums_table",
    "artists": "artist_table",
}
HISTORY_TABLE = "logs/table_history"

BYTES_PER_MICRO_BATCH = 256 * 2**30


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def _should_read_from_warehouse(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``data_dir`` is a warehouse that doesn't contain the input table ``name``."""
    folder = Folder(spark, data_dir)
    return not folder.contains(f"{name}.parquet") and folder.contains("raw")


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw plays from a data directory or warehouse."""
    if _should_read_from_warehouse(spark, data_dir, "extended_plays"):
        return (
            Warehouse(spark, data_dir).table(f"raw/{RAW_PLAYS_TABLE}", RAW_PLAYS).read()
        )
    return read_input(spark, data_dir, "extended_plays")


def read_saved(spark: SparkSession, data_dir: str, section: str) -> DataFrame:
    """Read 'tracks', 'albums' or 'artists' from a data directory or warehouse, keeping duplicates."""
    if _should_read_from_warehouse(spark, data_dir, "library_documents"):
        schema = struct(LISTENER_FIELDS, LIBRARY_ENTRIES[section])
        return (
            Warehouse(spark, data_dir)
            .table(f"raw/{SAVED_TABLES[section]}", schema)
            .read()
        )
    return extract_library_entries(
        read_input(spark, data_dir, "library_documents"), section
    )


def read_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read run history documents from a data directory or warehouse."""
    if _should_read_from_warehouse(spark, data_dir, "run_logs"):
        schema = INPUT_TABLES["run_logs"]
        return (
            Warehouse(spark, data_dir)
            .table(HISTORY_TABLE, schema, file_format="json")
            .read()
        )
    return read_input(spark, data_dir, "run_logs")


def settings_table(warehouse: Warehouse) -> Table:
    """Return the table holding the latest settings passed to an update for each listener."""
    schema = INPUT_TABLES["listener_settings"]
    return warehouse.table("raw/listener_settings", schema, key=[LISTENER])


def read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read listener settings from a data directory or warehouse."""
    if _should_read_from_warehouse(spark, data_dir, "listener_settings"):
        return settings_table(Warehouse(spark, data_dir)).read()
    return read_input(spark, data_dir, "listener_settings")


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read an input table as a stream, processing each file once as it arrives."""
    path = f"{data_dir}/{name}.parquet"
    if Folder(spark, path).is_file():
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)
