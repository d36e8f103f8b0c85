"""Exact deduplication against a persistent index of text digests.

The index is stored as Parquet, bucketed and sorted by digest, with one directory per load. Each
load deduplicates its documents by digest, drops already indexed digests with a sort-merge
anti-join, and appends the rest. Only the incoming digests are shuffled; the index is read with a
bucketed scan. No metastore is needed: the directories are the only state.

Texts are duplicates if they are identical after removing ASCII whitespace; null text is treated as
empty. The document from the earliest load is retained. Within a load, the one with the most code
points is retained, with ties broken by smallest ``doc_id`` (nulls first). Other columns are ignored.
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    length,
    lit,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from spinledger.llm.frames import select_id_and_text, salted_join, text_or_empty
from spinledger.sources.folders import Folder

_ENTRY_SCHEMA = "digest binary, keep_id long, text_hash long"
_LOAD_NAME_PATTERN = re.compile(r"load_(\d+)_buckets_(\d+)_[0-9a-f]+")


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, SHA-256 ``digest``, ``n_chars`` and raw-text ``text_hash``."""
    normalized_text = col("text")
    for whitespace in " \t\n\x0b\x0c\r":
        normalized_text = replace(normalized_text, lit(whitespace))
    return select_id_and_text(docs).select(
        "doc_id",
        unhex(sha2(normalized_text, 256)).alias("digest"),
        length("text").alias("n_chars"),
        xxhash64("text").alias("text_hash"),
    )


@dataclass(frozen=True)
class DigestIndex:
    """Append-only digest index stored at ``path``. Concurrent writers are not supported.

    ``n_buckets`` is fixed by the first load and determines the number of tasks for later loads.
    """

    spark: SparkSession
    path: str
    n_buckets: int

    def append(self, fingerprints: DataFrame, load_id: int) -> DataFrame:
        """Append new digests from ``fingerprints``; return their ``keep_id`` and ``text_hash``.

        Load ids must be increasing. Retries are idempotent: rerunning a completed load returns the
        entries it originally added without writing again, and incomplete loads are ignored.
        """
        load_paths = self._loads()
        if load_id not in load_paths:
            if load_id < max(load_paths, default=0):
                raise ValueError(
                    f"Load {load_id} comes too late for the index at {self.path}."
                )
            best = F.min(
                struct(-col("n_chars"), col("doc_id").alias("keep_id"), "text_hash")
            )
            new_entries = (
                fingerprints.groupBy("digest")
                .agg(best.alias("best"))
                .select("digest", "best.keep_id", "best.text_hash")
                .repartition(self.n_buckets, "digest")
                .join(self._table(load_paths).hint("merge"), "digest", "left_anti")
            )
            table_name = f"load_{load_id}_buckets_{self.n_buckets}_{uuid.uuid4().hex}"
            load_paths[load_id] = f"{self.path}/{table_name}"
            writer = new_entries.write.bucketBy(self.n_buckets, "digest").sortBy(
                "digest"
            )
            writer.saveAsTable(
                table_name, "parquet", path=self._qualified(load_paths[load_id])
            )
            self.spark.sql(f"DROP TABLE {table_name}")
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(load_paths[load_id])

    def entries(self) -> DataFrame:
        """Return every ``digest`` with its retained document's ``keep_id`` and ``text_hash``."""
        return self._table(self._loads())

    def resolve(self, fingerprints: DataFrame) -> DataFrame:
        """Add ``keep_id``, ``kept`` and ``group_size`` to already appended fingerprints.

        ``group_size`` is the row count per digest within ``fingerprints``. No rows are dropped, and
        every row whose ``doc_id`` equals its ``keep_id`` is marked as kept.
        """
        groups = fingerprints.groupBy("digest").agg(count("*").alias("group_size"))
        groups = groups.join(
            self.entries().select("digest", "keep_id").hint("merge"), "digest"
        )
        resolved = salted_join(fingerprints, groups, ["digest"], by="doc_id")
        return resolved.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))

    def deduplicate(self, docs: DataFrame, load_id: int) -> DataFrame:
        """Append ``docs`` to the index and return one full row per newly indexed text."""
        new_entries = self.append(compute_fingerprints(docs), load_id)
        retained_keys = new_entries.select(
            _null_safe_join_key(col("keep_id"), col("text_hash"))
        )
        keyed_docs = docs.select(
            _null_safe_join_key(col("doc_id").cast("long"), xxhash64(text_or_empty())),
            struct("*").alias("row"),
        )
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy("identity")
        )
        # An inner join produces the partitioning that the window requires; a semi-join wouldn't.
        ranked_docs = keyed_docs.join(retained_keys, "identity").withColumn(
            "repeat", row_number
        )
        return ranked_docs.where("repeat = 1").select("row.*")

    def _loads(self) -> dict[int, str]:
        """Return the paths of completed loads, keyed by load id."""
        folder = Folder(self.spark, self.path)
        load_paths = {}
        for match in filter(None, map(_LOAD_NAME_PATTERN.fullmatch, folder.names())):
            if folder.contains(f"{match[0]}/_SUCCESS"):
                if int(match[2]) != self.n_buckets:
                    raise ValueError(
                        f"The index at {self.path} has {match[2]} buckets."
                    )
                load_paths[int(match[1])] = f"{self.path}/{match[0]}"
        return load_paths

    def _table(self, load_paths: dict[int, str]) -> DataFrame:
        """Register the loads as one external table so that Spark can use their bucketing."""
        if not load_paths:
            return self.spark.read.schema(_ENTRY_SCHEMA).parquet()
        table_name = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, load_paths[min(load_paths)]).hex}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({_ENTRY_SCHEMA}, load_id long) USING parquet "
            "PARTITIONED BY (load_id) CLUSTERED BY (digest) SORTED BY (digest) "
            f"INTO {self.n_buckets} BUCKETS LOCATION {self._quoted(self.path)}"
        )
        partition_specs = [
            f"PARTITION (load_id = {load_id}) LOCATION {self._quoted(load_path)}"
            for load_id, load_path in load_paths.items()
        ]
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return (
            self.spark.table(table_name)
            .where(col("load_id") <= max(load_paths))
            .drop("load_id")
        )

    def _qualified(self, path: str) -> str:
        return Folder(self.spark, path).uri()

    def _quoted(self, path: str) -> str:
        return (
            "'" + self._qualified(path).replace("\\", "\\\\").replace("'", "\\'") + "'"
        )


def _null_safe_join_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a composite join key that treats null ids as equal."""
    return concat_ws(":", doc_id, text_hash).alias("identity")
