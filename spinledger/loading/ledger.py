"""Track the plays already processed by an incremental aggregate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spinledger import schemas
from spinledger.loading.raw_tables import read_affected_rows
from spinledger.operators.merging import (
    find_new_rows_by_listener,
    filter_to_batch_listeners,
    union_all,
)
from spinledger.sources.tables import Warehouse


class PlayLedger:
    """Deduplicated plays, each tagged with the number of the load that first ingested it.

    An aggregate that checkpoints its last load number can read exactly the plays it is missing, so
    nothing is lost or double-counted if a job fails between writing the ledger and the aggregate.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        schema = schemas.struct(schemas.RAW_PLAYS, load_no=schemas.INTEGER)
        self._table = warehouse.table(name, schema)

    def last_load_no(self) -> int:
        """Return the latest load number, or -1 if nothing has been loaded."""
        return self._table.last_batch_id()

    def record(
        self, batch: DataFrame, load_no: int, also_known: DataFrame | None = None
    ) -> None:
        """Append plays not already in the ledger or ``also_known``. Idempotent per ``load_no``."""
        if load_no <= self.last_load_no():
            return
        existing_dfs = [read_affected_rows(self._table, batch)]
        if also_known is not None:
            existing_dfs.append(filter_to_batch_listeners(also_known, batch))
        new_plays = find_new_rows_by_listener(
            batch, union_all(existing_dfs), schemas.RAW_PLAYS.names
        )
        entries = new_plays.withColumn("load_no", lit(load_no).cast("long"))
        self._table.append(entries, load_no)

    def plays_after(self, load_no: int) -> DataFrame:
        """Return the plays ingested by loads after ``load_no``."""
        return self._table.read(load_no).where(col("load_no") > load_no).drop("load_no")
