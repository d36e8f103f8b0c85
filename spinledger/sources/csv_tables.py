"""Import CSV tables saved by single-machine installs, and export CSV for other tools."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    get,
    inline,
    lit,
    nullif,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from spinledger import schemas
from spinledger.functions import evaluate_once
from spinledger.functions.csv_text import split_fields, split_records, unquote
from spinledger.functions.parsing import parse_as
from spinledger.operators.conformance import (
    MISSING,
    UNDECLARED,
    WRONG_TYPE,
    apply_formats,
)
from spinledger.schemas import LISTENER
from spinledger.sources.exports import with_uri_prefix
from spinledger.sources.tables import Table, Warehouse

# RFC 4180 quoting with no whitespace trimming. Multiline CSV files aren't splittable, so cap the
# number of records per file.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "mode": "FAILFAST",
    "maxRecordsPerFile": "1000000",
}


def csv_options(columns: Sequence[str]) -> dict[str, str]:
    """Return a table's CSV options. A raw ``ts`` gets the UTC 'Z' suffix that imports rely on."""
    tz_suffix = "'Z'" if "ts" in columns else ""
    return CSV_OPTIONS | {
        "timestampNTZFormat": f"yyyy-MM-dd'T'HH:mm:ss.SSSSSS{tz_suffix}"
    }


def csv_table(warehouse: Warehouse, name: str, schema: StructType) -> Table:
    """Return a CSV-backed table that stores columns with format metadata as strings."""
    storage_types = {
        f.name: schemas.TEXT if "format" in f.metadata else f.dataType for f in schema
    }
    options = csv_options(schema.names)
    return warehouse.table(
        name, schemas.struct(**storage_types), file_format="csv", options=options
    )


def export_csv(
    df: DataFrame, warehouse: Warehouse, name: str, schema: StructType
) -> DataFrame:
    """Overwrite the export ``name`` with ``df`` using the schema's formats, and read it back.

    Strings round-trip unchanged, except that empty strings are read back as null.
    """
    return csv_table(warehouse, name, schema).replace(apply_formats(df, schema))


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV table of any size from a file or a directory of files with the same header.

    Columns are matched by name, ignoring any service-specific prefix on the URI fields. Missing
    columns and unparseable values become null. Records with the wrong field count are dropped.
    """
    reader = spark.read.options(
        header=True, escape='"', multiLine=True, mode="DROPMALFORMED"
    )
    raw_df = reader.csv(path)
    prefixes = [
        c.removesuffix("track_uri") for c in raw_df.columns if c.endswith("track_uri")
    ]
    typed_cols = [
        (
            parse_as(f.name, f.dataType)
            if f.name in raw_df.columns
            else lit(None).cast(f.dataType)
        )
        for f in with_uri_prefix(schema, min(prefixes, default=""))
    ]
    return raw_df.select(*typed_cols).toDF(*schema.names)


def parse_csv_files(files: DataFrame, schema: StructType = schemas.PLAY) -> DataFrame:
    """Parse CSV files into one row per record, mapping fields to ``schema`` by each file's header.

    The header row has ``record_no`` 0 and is the only row with column names in ``header``. ``fits``
    flags data records whose field count matches the header. ``values`` holds the raw string for
    each schema column, or null if the column is missing or the field is empty.
    """
    header = coalesce(transform(split_fields(get("records", 0)), unquote), array())
    col_indices = transform(
        lit(schema.names), lambda name: array_position("header", name) - 1
    )
    records = (
        files.withColumn("records", evaluate_once(split_records("content")))
        .withColumn("header", evaluate_once(header))
        .withColumn("places", evaluate_once(col_indices.cast("array<int>")))
        .select("*", posexplode_outer("records").alias("record_no", "record"))
        .withColumn("fields", evaluate_once(split_fields("record")))
    )
    record_no = zeroifnull("record_no")
    value_cols = [
        nullif(unquote(get("fields", get("places", i))), lit("")).alias(name)
        for i, name in enumerate(schema.names)
    ]
    return records.select(
        "file_id",
        LISTENER,
        record_no.alias("record_no"),
        "record",
        when(record_no == 0, col("header")).alias("header"),
        ((record_no > 0) & (size("fields") == size("header"))).alias("fits"),
        struct(*value_cols).alias("values"),
    )


def cast_records(records: DataFrame, schema: StructType = schemas.PLAY) -> DataFrame:
    """Cast well-formed :func:`parse_csv_files` records to ``schema``; invalid values become null."""
    typed_cols = [_cast_field(field).alias(field.name) for field in schema]
    return records.where("fits").select("file_id", LISTENER, *typed_cols)


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the raw text of :func:`parse_csv_files` data records with the wrong field count."""
    malformed_df = records.where((col("record_no") > 0) & ~col("fits"))
    return malformed_df.select("file_id", LISTENER, "record_no", "record")


def find_schema_violations(
    records: DataFrame, schema: StructType = schemas.PLAY
) -> DataFrame:
    """Report undeclared columns, missing columns and type mismatches for each file.

    ``n_rows`` counts the affected records: all of the file's well-formed records for an undeclared
    or missing column, or those with an unparseable value for a type mismatch.
    """
    non_string_fields = [field for field in schema if field.dataType != schemas.TEXT]
    type_violations = [
        _violation_struct(
            lit(field.name),
            WRONG_TYPE,
            count_if(
                col("fits")
                & _raw_value(field).isNotNull()
                & _cast_field(field).isNull()
            ),
        )
        for field in non_string_fields
    ]
    file_stats = records.groupBy("file_id").agg(
        F.max("header").alias("header"),
        count_if("fits").alias("n_records"),
        array(*type_violations).alias("unreadable"),
    )
    expected_cols = lit(schema.names)
    n_records = col("n_records")
    violations = concat(
        transform(
            array_except("header", expected_cols),
            lambda c: _violation_struct(c, UNDECLARED, n_records),
        ),
        transform(
            array_except(expected_cols, "header"),
            lambda c: _violation_struct(c, MISSING, n_records),
        ),
        F.filter("unreadable", lambda violation: violation["n_rows"] > 0),
    )
    return file_stats.select("file_id", inline(violations))


def _raw_value(field: StructField) -> Column:
    return col("values")[field.name]


def _cast_field(field: StructField) -> Column:
    return parse_as(_raw_value(field), field.dataType)


def _violation_struct(
    column_name: Column, violation_type: str, n_rows: Column
) -> Column:
    return struct(
        column_name.alias("column_name"),
        lit(violation_type).alias("problem"),
        n_rows.alias("n_rows"),
    )
