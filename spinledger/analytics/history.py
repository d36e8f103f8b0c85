"""Load history reports: events, table freshness, table health and batch audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import VariantType

from spinledger import schemas
from spinledger.functions import all_not_null, parsing, integer_divide
from spinledger.functions.json_text import json_integer, parse_document
from spinledger.functions.measures import sums
from spinledger.operators.lookups import join_lookups
from spinledger.operators.merging import union_all
from spinledger.operators.split_window import SplitWindow
from spinledger.operators.timeline import time_slice
from spinledger.schemas import DELIVERY, LISTENER, LOAD_KEY
from spinledger.session import materialize

# Event name, statuses and states recorded in the load history.
LOAD_EVENT = "pipeline_table_transformation"
SUCCESS = "success"
FAILED = "failed"
CREATED = "create new table"
UPDATED = "update existing table"
NO_SOURCE = "nonexistent source table"
MALFORMED_SOURCE = "malformed source"
NOT_WRITTEN = "table not written"

DELIVERIES_PER_BLOCK = 65_536

LOGGED_TABLE_KEYS = [LISTENER, "table_name"]


def explode_log_events(run_logs: DataFrame) -> DataFrame:
    """Explode run logs into one row per event, with fields unparsed; ``event_no`` is 1-based."""
    return (
        run_logs.select("*", posexplode("table_history").alias("position", "entry"))
        .where(all_not_null("entry"))
        .select(
            "run_id",
            (col("position") + 1).cast("long").alias("event_no"),
            LISTENER,
            "job_run_date",
            "entry.*",
        )
    )


def _cast_event_fields(events: DataFrame) -> DataFrame:
    table_size = parse_document(
        "message", schemas.struct(n_row=VariantType(), n_col=VariantType())
    )
    return (
        events.withColumn("size", table_size)
        .withColumns(
            {
                "update_timestamp": parsing.zoneless_time("update_timestamp"),
                "n_row": json_integer("size.n_row"),
                "n_col": json_integer("size.n_col"),
            }
        )
        .drop("size")
    )


def parse_load_events(run_logs: DataFrame) -> DataFrame:
    """Return :func:`explode_log_events` with parsed times and any table size from the message."""
    events = _cast_event_fields(explode_log_events(run_logs))
    return events.withColumn("job_run_date", parsing.iso_date("job_run_date"))


def compute_table_freshness(run_logs: DataFrame) -> DataFrame:
    """Return the last successful update time and last attempt time per listener and table."""
    update_ts = col("update_timestamp")
    return (
        parse_load_events(run_logs)
        .where(all_not_null("table_name"))
        .groupBy(*LOGGED_TABLE_KEYS)
        .agg(
            F.max(when(col("status") == SUCCESS, update_ts)).alias("last_updated"),
            F.max(update_ts).alias("last_attempt"),
        )
    )


def filter_finished_events(events: DataFrame) -> DataFrame:
    """Keep parsed events that have a table name, a timestamp and a success or failed status."""
    return events.where(
        all_not_null("table_name", "update_timestamp")
        & col("status").isin(SUCCESS, FAILED)
    )


def compute_table_health(run_logs: DataFrame) -> DataFrame:
    """Compute each table's failure count, longest failure streak and number of row count drops.

    Duplicate events count once. Consecutive failures are identified by grouping on the number of
    preceding successes.
    """
    distinct_events = (
        explode_log_events(run_logs)
        .select(LISTENER, *schemas.LOAD_EVENT.names)
        .distinct()
    )
    is_failed = col("status") == FAILED
    logged_size = when(
        ~is_failed & all_not_null("n_row"), struct("update_timestamp", "n_row")
    )
    event_window = SplitWindow(
        LOGGED_TABLE_KEYS,
        time_slice("update_timestamp"),
        ["update_timestamp", ~is_failed, "n_row"],
    )
    ordered_events = event_window.aggregate(
        filter_finished_events(_cast_event_fields(distinct_events)),
        before={
            "n_successes": (F.sum, (~is_failed).cast("int")),
            "previous": (F.max, logged_size),
        },
    )
    streaks = ordered_events.groupBy(*LOGGED_TABLE_KEYS, zeroifnull("n_successes")).agg(
        count("*").alias("n_loads"),
        count_if(is_failed).alias("n_failed"),
        count_if(~is_failed & (col("n_row") < col("previous.n_row"))).alias(
            "n_shrinks"
        ),
        F.max(logged_size).alias("latest"),
    )
    return streaks.groupBy(*LOGGED_TABLE_KEYS).agg(
        *sums("n_loads", "n_failed"),
        F.max("n_failed").alias("longest_failure_run"),
        *sums("n_shrinks"),
        F.max("latest")["n_row"].alias("last_n_row"),
    )


def first_delivery() -> Column:
    """Aggregate duplicate rows to their earliest delivery, or null if any was already stored."""
    return when(every(all_not_null(DELIVERY)), F.min(DELIVERY))


def delivery_order_window(*keys: str) -> SplitWindow:
    """Return a per-listener window in delivery order; a null delivery marks already stored rows."""
    return SplitWindow(
        [LISTENER, *keys], integer_divide(DELIVERY, DELIVERIES_PER_BLOCK), [DELIVERY]
    )


def audit_batches(
    stored_plays: DataFrame, batches: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count each batch's delivered, new and late rows, and the listener's resulting table size.

    Instead of replaying the loads, each distinct play is attributed to the first delivery that
    contains it, and table sizes are running totals of those counts. A play is late-arriving if the
    table already contained a play with a later timestamp.
    """
    arrivals = materialize(
        union_all([stored_plays.select(*schemas.RAW_PLAYS.names), batches])
        .groupBy(*schemas.RAW_PLAYS.names)
        .agg(first_delivery().alias(DELIVERY))
        .groupBy(*LOAD_KEY, when(all_not_null(DELIVERY), col("ts")).alias("new_ts"))
        .agg(count("*").alias("n_new"), F.max("ts").alias("latest_ts"))
    )
    delivered_counts = batches.groupBy(*LOAD_KEY).agg(count("*").alias("n_delivered"))
    load_totals = (
        union_all([arrivals, delivered_counts.withColumn("n_new", lit(0))])
        .groupBy(*LOAD_KEY)
        .agg(*sums("n_delivered", "n_new"), F.max("latest_ts").alias("latest_ts"))
    )
    loads = materialize(
        delivery_order_window()
        .aggregate(
            load_totals,
            before={"n_held": (F.sum, "n_new"), "held_ts": (F.max, "latest_ts")},
        )
        .where(all_not_null(DELIVERY))
    )
    late_counts = (
        join_lookups(arrivals, (loads.select(*LOAD_KEY, "held_ts"), LOAD_KEY))
        .where(col("new_ts") < col("held_ts"))
        .groupBy(*LOAD_KEY)
        .agg(F.sum("n_new").alias("n_late"))
    )
    n_existing = zeroifnull("n_held")
    return (
        loads.join(late_counts, LOAD_KEY, "left")
        .join(deliveries.select(DELIVERY, "received_at"), DELIVERY, "left")
        .select(
            *LOAD_KEY,
            "received_at",
            when(n_existing == 0, CREATED).otherwise(UPDATED).alias("state"),
            "n_delivered",
            "n_new",
            zeroifnull("n_late").alias("n_late"),
            (n_existing + col("n_new")).alias("n_row"),
        )
    )
