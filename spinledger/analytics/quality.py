"""Data quality checks that catch problems in delivered files and stored plays before reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    posexplode,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import VariantType

from spinledger import schemas
from spinledger.functions import bind_once
from spinledger.functions.json_text import json_kind, object_entries
from spinledger.functions.measures import sums
from spinledger.functions.periods import month_label, month_number
from spinledger.operators.merging import union_all
from spinledger.schemas import DELIVERY, LISTENER
from spinledger.session import materialize
from spinledger.sources import exports

JSON_KINDS = ["array", "boolean", "number", "object", "string"]


def validate_files(files: DataFrame) -> DataFrame:
    """Return each delivered file's source kind, record count and validation status.

    ``verdict`` is 'ok', 'empty', 'malformed' or, for a file that no loader reads, 'ignored'.
    Invalid field values don't make a file malformed.
    """

    def count_entries(library: Column) -> Column:
        sizes = [
            array_size(array_compact(library[name])) for name in schemas.LIBRARY.names
        ]
        return when(library.isNotNull(), sum(zeroifnull(size) for size in sizes))

    record_counts = {
        exports.EXTENDED: array_size(exports.EXTENDED.parse("content")),
        exports.BASIC: array_size(exports.BASIC.parse("content")),
        exports.LIBRARY: bind_once(exports.LIBRARY.parse("content"), count_entries),
    }
    kind_names = [when(kind.matches(), kind.name) for kind in record_counts]
    n_records = coalesce(
        *[when(kind.matches(), n) for kind, n in record_counts.items()]
    )
    status = (
        when(col("source_kind") == "other", "ignored")
        .when(col("n_records").isNull(), "malformed")
        .when(col("n_records") == 0, "empty")
        .otherwise("ok")
    )
    derived_cols = {
        "source_kind": coalesce(*kind_names, lit("other")),
        "n_records": n_records.cast("long"),
    }
    return files.withColumns(derived_cols).select(
        "file_id",
        LISTENER,
        DELIVERY,
        "source_kind",
        status.alias("verdict"),
        "n_records",
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report present, null and missing counts and JSON types per declared or observed play field.

    Every record is also counted under a sentinel null field name, so a single parse yields both
    the record count and the field counts.
    """
    parsed = exports.parse_files(files, exports.schemaless_history(VariantType()))
    entries_with_sentinel = array_append(object_entries("record"), lit(None))
    observed_fields = (
        parsed.select("file_id", explode("document").alias("record"))
        .select("file_id", inline(entries_with_sentinel).alias("field_name", "value"))
        .groupBy("field_name", "file_id", json_kind("value").alias("kind"))
        .agg(F.count("*").alias("n_present"))
    )
    declared_fields = files.sparkSession.range(1).select(
        explode(lit(schemas.PLAY.names)).alias("field_name"), lit(0).alias("n_present")
    )
    json_types = [when(bool_or(col("kind") == kind), kind) for kind in JSON_KINDS]
    field_stats = materialize(
        union_all([observed_fields, declared_fields])
        .groupBy("field_name")
        .agg(
            *sums("n_present"),
            F.sum(when(col("kind").isNull(), col("n_present")).otherwise(0)).alias(
                "n_null"
            ),
            count_distinct("file_id").alias("n_files"),
            concat_ws(",", *json_types).alias("json_types"),
        )
    )
    n_records = field_stats.select(F.max("n_present")).scalar()
    return field_stats.where(col("field_name").isNotNull()).select(
        "field_name",
        col("field_name").isin(schemas.PLAY.names).alias("declared"),
        "n_present",
        "n_null",
        (n_records - col("n_present")).alias("n_missing"),
        "n_files",
        "json_types",
    )


def profile_fields(plays: DataFrame) -> DataFrame:
    """Count nulls, blanks and exact distinct values for every play field, per UTC month.

    The fields are unpivoted and counted by value in one scan. This distributes each month across
    all tasks by value, whereas 22 distinct aggregates would shuffle 22 mostly null columns.
    """
    field_names = schemas.PLAY.names
    value = col("value")
    count = col("count")
    unpivoted = posexplode(array(*[col(name).cast("string") for name in field_names]))
    return (
        plays.select(
            month_number("ts").alias("month"), unpivoted.alias("field", "value")
        )
        .groupBy("month", "field", "value")
        .count()
        .groupBy("month", "field")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("n_null"),
            F.sum(when(trim(value) == "", count).otherwise(0)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
        )
        .select(
            month_label("month").alias("year_month"),
            get(lit(field_names), "field").alias("column_name"),
            "n_rows",
            "n_null",
            "n_blank",
            "n_distinct",
        )
    )


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's row, column and distinct listener counts."""
    return df.agg(
        F.count("*").alias("n_row"),
        lit(len(df.columns)).cast("long").alias("n_col"),
        count_distinct(LISTENER).alias("n_listeners"),
    )
