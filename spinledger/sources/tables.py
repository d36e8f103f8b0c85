"""Crash-safe table storage with atomic writes.

Every write is a plain Spark write into a new, dated and numbered subfolder such as
``2025-01-31_000007_append``, and is committed only once Spark adds its ``_SUCCESS`` marker. Nothing
is ever overwritten or deleted, so readers never see a partial write, and a job may read the table
that it writes. Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from spinledger import schemas
from spinledger.operators.conformance import require_schema
from spinledger.operators.lookups import join_with_bloom_filter, join_lookups
from spinledger.operators.merging import join_null_safe, union_all
from spinledger.session import scratch_path
from spinledger.sources.folders import Folder

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"

# Upserts are merged on read with a join; beyond this many, they are compacted into a new snapshot.
MAX_PENDING_UPSERTS = 24

# An append only adds one more folder to scan, so its compaction threshold is higher.
MAX_PENDING_APPENDS = 256

_WRITE_NAME = re.compile(
    rf"\d{{4}}-\d\d-\d\d_(\d+)_({REPLACE}|{APPEND}|{UPSERT})(?:_(\d+))?"
)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


class _Write(NamedTuple):
    number: int
    kind: str
    batch_id: int
    name: str


@dataclass
class Table:
    """A table stored as a folder of versioned writes.

    If ``schema`` is set, writes with other columns or types are rejected and a table that was never
    written reads as empty. Writes that don't match the stored schema are always rejected. ``key``
    lists the key columns for :meth:`upsert`. Accumulated appends are compacted automatically
    unless ``folds_appends`` is False.

    A write may carry an increasing ``batch_id``. It is committed atomically with the rows, so a
    restarted job can use :meth:`last_batch_id` to determine exactly what was applied.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    key: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    folds_appends: bool = True
    _stored_schema: StructType | None = field(default=None, init=False, repr=False)
    _completed: set[_Write] = field(default_factory=set, init=False, repr=False)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_writes())

    def last_batch_id(self) -> int:
        """Return the highest committed ``batch_id``, or -1 if there is none."""
        return max((write.batch_id for write in self._current_writes()), default=-1)

    def read(self, after_batch: int | None = None) -> DataFrame:
        """Read a snapshot of the table; later writes don't change the returned DataFrame.

        If ``after_batch`` is set, only writes with a higher batch id are read.
        """
        writes = self._current_writes()
        if after_batch is not None:
            writes = [write for write in writes if write.batch_id > after_batch]
        if not writes:
            if self.schema is None:
                raise FileNotFoundError(f"No table has been written to {self.path}.")
            return empty_dataframe(self.spark, self.schema)
        schema = self.schema or self._schema_on_disk(writes)
        if any(write.kind == UPSERT for write in writes):
            return self._latest_per_key(schema, writes)
        return self._scan(schema, [write.name for write in writes])

    def replace(self, df: DataFrame, batch_id: int = -1) -> DataFrame:
        """Replace the table's contents with ``df`` and read back the written rows."""
        return self._write(df, REPLACE, batch_id)

    def append(self, df: DataFrame, batch_id: int = -1) -> DataFrame:
        """Append ``df`` and read back the written rows."""
        if self.folds_appends and len(self._current_writes()) > MAX_PENDING_APPENDS:
            self.compact()
        return self._write(df, APPEND, batch_id)

    def upsert(
        self, df: DataFrame, batch_id: int = -1, remove: DataFrame | None = None
    ) -> None:
        """Replace all rows for each key in ``df``, and delete any other keys found in ``remove``.

        Only the changes are written; existing rows are neither read nor rewritten.
        """
        if not self.key:
            raise ValueError(f"The table at {self.path} has no key to upsert by.")
        prior_writes = self._current_writes()
        if not prior_writes:
            self.replace(df, batch_id)
            return
        self._write(df, UPSERT, batch_id, remove)
        if sum(write.kind == UPSERT for write in prior_writes) >= MAX_PENDING_UPSERTS:
            self.compact()

    def compact(self) -> None:
        """Compact all writes into a single snapshot."""
        self.replace(self.read(), self.last_batch_id())

    def current_paths(self) -> list[str]:
        """Return the subfolders that make up the current table, excluding superseded versions."""
        return [f"{self.path}/{write.name}" for write in self._current_writes()]

    def _write(
        self, df: DataFrame, kind: str, batch_id: int, remove: DataFrame | None = None
    ) -> DataFrame:
        if self.schema is not None:
            df = require_schema(df, self.schema, f"those declared for {self.path}")
        if prior_writes := self._current_writes():
            df = require_schema(
                df, self._schema_on_disk(prior_writes), f"those in {self.path}"
            )
        if kind == APPEND and any(write.kind == UPSERT for write in prior_writes):
            raise ValueError(
                f"The table at {self.path} is kept by key; upsert the rows instead."
            )

        schema = df.schema
        version = (
            max((write.number for write in self._attempts(self._folder())), default=0)
            + 1
        )
        if kind == UPSERT:
            df = self._as_change(df, remove, version)
        name = f"{datetime.now(UTC):%Y-%m-%d}_{version:06d}_{kind}"
        if batch_id >= 0:
            name += f"_{batch_id}"
        codec = {"compression": "zstd"} if self.file_format == "parquet" else {}
        writer = df.write.format(self.file_format).options(**{**codec, **self.options})
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            f"{self.path}/{name}"
        )
        self._stored_schema = schema
        return self._scan(schema, [name])

    def _as_change(
        self, df: DataFrame, remove: DataFrame | None, version: int
    ) -> DataFrame:
        """Add tombstones and a version column whose metadata exposes the key to any reader."""
        if remove is not None:
            df = union_all([df, remove.select(*self.key, lit(True).alias("_removed"))])
        version_col = (
            lit(version).cast("long").alias("_upsert", metadata={"key": list(self.key)})
        )
        return df.select("*", version_col)

    def _latest_per_key(
        self, schema: StructType, writes: Sequence[_Write]
    ) -> DataFrame:
        """Drop rows superseded by a later upsert; only the upserted keys are aggregated."""
        change_schema = schemas.struct(
            schema, _removed=schemas.FLAG, _upsert=schemas.INTEGER
        )
        upserts = [write for write in writes if write.kind == UPSERT]
        key = self.key or self._footer(upserts[-1])["_upsert"].metadata["key"]
        changes = self._scan(change_schema, [write.name for write in upserts])
        latest_versions = changes.groupBy(*key).agg(F.max("_upsert").alias("_latest"))
        df = self._scan(change_schema, [write.name for write in writes])
        if list(key) == [schemas.LISTENER]:
            # This is the only key that can be heavily skewed.
            df = join_lookups(df, (latest_versions, key))
        else:
            # Most stored rows were never upserted, so the Bloom filter lets them bypass the join.
            df = join_with_bloom_filter(
                df,
                changes,
                key,
                lambda candidates: join_null_safe(
                    candidates, latest_versions, key, "left"
                ),
            )
        is_current = col("_upsert").eqNullSafe(col("_latest")) & isnull("_removed")
        return df.where(is_current).select(*schema.names)

    def _footer(self, write: _Write) -> StructType:
        return self.spark.read.parquet(f"{self.path}/{write.name}").schema

    def _scan(self, schema: StructType, write_names: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**self.options)
        )
        return reader.load([f"{self.path}/{name}" for name in write_names])

    def _schema_on_disk(self, writes: Sequence[_Write]) -> StructType:
        if self._stored_schema is None and self.file_format == "parquet":
            self._stored_schema = self._footer(writes[0])
        return self._stored_schema or self.schema

    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _current_writes(self) -> list[_Write]:
        """Return the committed writes from the latest full snapshot onward, oldest first."""
        folder, committed = self._folder(), []
        for write in reversed(self._attempts(folder)):
            if write in self._completed or folder.contains(f"{write.name}/_SUCCESS"):
                self._completed.add(write)
                committed.append(write)
                if write.kind == REPLACE:
                    break
        return committed[::-1]

    @staticmethod
    def _attempts(folder: Folder) -> list[_Write]:
        matches = filter(None, map(_WRITE_NAME.fullmatch, folder.names()))
        return sorted(_Write(int(m[1]), m[2], int(m[3] or -1), m[0]) for m in matches)


class Warehouse:
    """The root folder for tables; defaults to a new folder in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch_path(spark, "warehouse")

    def table(self, name: str, schema: StructType | None = None, **settings) -> Table:
        """Return the table in the subfolder ``name``; ``settings`` are passed to :class:`Table`."""
        return Table(self.spark, f"{self.root}/{name}", schema, **settings)
