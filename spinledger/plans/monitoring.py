"""Monitoring and data quality jobs for deliveries, loads and stored plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spinledger.analytics import history, quality
from spinledger.loading import journal
from spinledger.operators.merging import union_all
from spinledger.schemas import INPUT_TABLES, LISTENER, LOAD_KEY
from spinledger.sources import csv_tables
from spinledger.sources.inputs import read_input, read_plays, read_run_logs
from spinledger.sources.tables import Warehouse


def validate_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type, parse status and record count of each delivered file."""
    return quality.validate_files(read_input(spark, data_dir, "inbox_files"))


def export_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in delivered plays: new, missing and mixed-type fields."""
    return quality.detect_schema_drift(read_input(spark, data_dir, "inbox_files"))


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undeclared columns, missing columns and type mismatches in each saved CSV table."""
    files = read_input(spark, data_dir, "play_csv_files")
    return csv_tables.find_schema_violations(csv_tables.parse_csv_files(files))


def play_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values per month and play field.

    Helps detect fields that are no longer populated.
    """
    return quality.profile_fields(read_plays(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and listeners in each input table that has a listener column."""
    return union_all(
        quality.get_table_shape(read_input(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, schema in INPUT_TABLES.items()
        if LISTENER in schema.names
    )


def transformation_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Combine the logs of all runs into one typed audit table."""
    run_logs = read_run_logs(spark, data_dir)
    return journal.store_events(run_logs, Warehouse(spark, warehouse_dir))


def table_freshness(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the last update and last load attempt times for each listener's tables."""
    run_logs = read_run_logs(spark, data_dir)
    return journal.publish_freshness(run_logs, Warehouse(spark, warehouse_dir))


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeated load failures and row count drops per table."""
    return history.compute_table_health(read_run_logs(spark, data_dir))


def load_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Idempotently log each batch's delivered, new and late row counts and resulting table size."""
    audit = history.audit_batches(
        read_plays(spark, data_dir),
        read_input(spark, data_dir, "play_batches"),
        read_input(spark, data_dir, "deliveries"),
    )
    table = Warehouse(spark, warehouse_dir).table("logs/load_audit")
    journal.append_once(table, audit, LOAD_KEY)
    return table.read()
