"""Export the main warehouse tables as CSV files for dashboards and spreadsheets."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    isnull,
    length,
    lit,
    substring_index,
    zeroifnull,
)
from pyspark.sql.types import StructType

from spinledger import schemas
from spinledger.analytics import churn, history
from spinledger.functions.clock import Offset
from spinledger.loading import master_tables
from spinledger.loading.raw_tables import LIBRARY_TABLES
from spinledger.operators.merging import union_all
from spinledger.schemas import LISTENER
from spinledger.session import run_concurrently
from spinledger.sources.csv_tables import export_csv
from spinledger.sources.tables import Warehouse


def export_all(
    plays: DataFrame,
    library: Mapping[str, DataFrame],
    run_logs: DataFrame,
    warehouse: Warehouse,
    offset_minutes: Offset,
) -> DataFrame:
    """Overwrite the six exports under ``csv/`` and return control totals from the written files.

    ``library`` maps each library section to its saved entries.
    """
    master = master_tables.enriched_plays_table(
        library["artists"], library["albums"], offset_minutes
    )
    tables = {
        "master_table": (master.build(plays), master.schema),
        "churn_monthly_snapshot": (
            churn.monthly_snapshot(plays),
            schemas.CHURN_SNAPSHOT,
        ),
        "transformation_history": (
            history.parse_load_events(run_logs),
            schemas.LOAD_EVENTS,
        ),
    }
    for section, table in LIBRARY_TABLES.items():
        entries = library[section].select(*table.identity).distinct()
        tables[table.name] = entries, schemas.struct(
            schemas.LISTENER_FIELDS, table.fields
        )

    def export_table(name: str) -> DataFrame:
        df, schema = tables[name]
        totals = compute_control_totals(
            export_csv(df, warehouse, f"csv/{name}", schema), schema
        )
        return totals.select(lit(name).alias("table_name"), "*")

    return union_all(
        run_concurrently(
            warehouse.spark, [partial(export_table, name) for name in tables]
        )
    )


def compute_control_totals(df: DataFrame, schema: StructType) -> DataFrame:
    """Return row, column, null and text character counts and the latest local time per listener."""
    n_nulls = sum(isnull(name).cast("long") for name in schema.names)
    n_chars = sum(
        zeroifnull(length(f.name)) for f in schema if f.dataType == schemas.TEXT
    )
    has_time_column = "time_hm" in schema.names
    local_time = concat("date", lit(" "), "time_hm") if has_time_column else lit(None)
    # Cast to a timestamp first: max over a string column would make Spark sort all rows.
    latest_time = F.max(local_time.cast("timestamp_ntz")).cast("string")
    return df.groupBy(LISTENER).agg(
        count("*").alias("n_row"),
        lit(len(schema)).cast("long").alias("n_col"),
        F.sum(n_nulls).alias("n_empty"),
        F.sum(n_chars).alias("n_chars"),
        substring_index(latest_time, ":", 2).alias("last_local_time"),
    )
