"""Append-only, deduplicated raw tables and the corrected plays table."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, StructType

from spinledger import schemas
from spinledger.analytics.history import first_delivery
from spinledger.functions import all_not_null
from spinledger.operators.merging import (
    clustered_by_listener,
    join_null_safe,
    find_new_rows_by_listener,
    filter_to_batch_listeners,
    union_all,
)
from spinledger.schemas import DELIVERY, LISTENER, PLAY_KEY
from spinledger.sources import exports
from spinledger.sources.inputs import RAW_PLAYS_TABLE, SAVED_TABLES
from spinledger.sources.tables import Table, Warehouse

FIRST_DELIVERY = "first_delivery_id"


def read_affected_rows(table: Table, batch: DataFrame) -> DataFrame:
    """Read the rows a batch can affect, including at least all rows for the batch's listeners."""
    return (
        filter_to_batch_listeners(table.read(), batch)
        if table.exists()
        else table.read()
    )


@dataclass(frozen=True)
class RawTable:
    """A table loaded from one type of delivered file and deduplicated on listener and ``fields``.

    Each row records its ``first_delivery_id``, which is null for seed rows. Row counts before and
    after a delivery can therefore be derived from the table, even after a restart.
    """

    name: str
    fields: StructType
    source: exports.FileKind
    rows_of: Callable[[DataFrame], DataFrame]

    @property
    def identity(self) -> list[str]:
        """The columns of the deduplication key."""
        return [LISTENER, *self.fields.names]

    def table(self, warehouse: Warehouse) -> Table:
        """Return the underlying warehouse table."""
        schema = schemas.struct(
            schemas.LISTENER_FIELDS, self.fields, first_delivery_id=schemas.INTEGER
        )
        return warehouse.table(f"raw/{self.name}", schema)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table without the ``first_delivery_id`` metadata column."""
        return self.table(warehouse).read().drop(FIRST_DELIVERY)

    def merge(
        self, warehouse: Warehouse, batch: DataFrame, start: DataFrame | None = None
    ) -> None:
        """Append the batch's new rows, including late-arriving ones, without rewriting any data.

        A missing table is created from the ``start`` seed rows and the batch in a single pass.
        """
        table = self.table(warehouse)
        existing = read_affected_rows(table, batch)
        if start is not None and not table.exists():
            batch = union_all([batch, start.select(*self.identity)])
        first_delivery_id = first_delivery().alias(FIRST_DELIVERY)
        table.append(
            find_new_rows_by_listener(batch, existing, self.identity, first_delivery_id)
        )

    def adopt(
        self, warehouse: Warehouse, df: DataFrame, start: DataFrame | None = None
    ) -> None:
        """:meth:`merge` rows that have no delivery ID, such as those from an earlier install."""
        null_delivery_id = lit(None).cast("long").alias(DELIVERY)
        self.merge(warehouse, df.select(*self.identity, null_delivery_id), start)


def _library_table(section: str) -> RawTable:
    return RawTable(
        SAVED_TABLES[section],
        schemas.LIBRARY_ENTRIES[section],
        exports.LIBRARY,
        lambda parsed: exports.extract_library_entries(
            exports.library_documents(parsed), section
        ),
    )


# Raw table names match those used in the load history.
PLAYS = RawTable(RAW_PLAYS_TABLE, schemas.PLAY, exports.EXTENDED, exports.play_rows)
OPEN_PLAYS = RawTable(
    "open_stream_table",
    schemas.struct(schemas.PLAY, extra_fields=ArrayType(schemas.TEXT)),
    exports.schemaless_history(),
    exports.open_play_rows,
)
LIBRARY_TABLES = {section: _library_table(section) for section in SAVED_TABLES}


def split_into_loads(batches: DataFrame, n_loads: int) -> list[DataFrame]:
    """Split ``batches`` into up to ``n_loads`` consecutive ``delivery_id`` ranges, oldest first."""
    if n_loads < 1:
        raise ValueError("n_loads must be at least 1.")
    min_id, max_id = batches.select(F.min(DELIVERY), F.max(DELIVERY)).first()
    if min_id is None:
        return [batches]
    bounds = [min_id + (max_id - min_id + 1) * i // n_loads for i in range(n_loads + 1)]
    return [
        batches.where(col(DELIVERY).between(lo, hi - 1))
        for lo, hi in pairwise(bounds)
        if lo < hi
    ]


def corrected_plays_table(warehouse: Warehouse) -> Table:
    """Return the table that stores each play's versions from the latest delivery containing it."""
    schema = schemas.struct(schemas.RAW_PLAYS, delivery_id=schemas.INTEGER)
    return warehouse.table("raw/corrected_plays", schema, key=PLAY_KEY)


def upsert_corrections(table: Table, batch: DataFrame) -> None:
    """Upsert the batch's plays, replacing stored versions only with those from a newer delivery.

    All distinct versions within the latest delivery are kept, so a batch must contain complete
    deliveries. Only the stored table's key columns and delivery ID are read, and only for rows
    with a delivery ID, since rows without one are always superseded.
    """
    delivered = read_affected_rows(table, batch).where(all_not_null(DELIVERY))
    existing = delivered.withColumnRenamed(DELIVERY, "stored_delivery")
    latest_deliveries = (
        union_all([batch, existing])
        .groupBy(*PLAY_KEY)
        .agg(
            F.max(DELIVERY).alias(DELIVERY),
            F.max("stored_delivery").alias("stored_delivery"),
        )
        .where(all_not_null(DELIVERY))
        .where(
            col("stored_delivery").isNull() | (col(DELIVERY) > col("stored_delivery"))
        )
    )
    versions = batch.select(*schemas.RAW_PLAYS.names, DELIVERY).distinct()
    updates = join_null_safe(
        versions, latest_deliveries, [*PLAY_KEY, DELIVERY], "left_semi"
    )
    table.upsert(clustered_by_listener(updates))
