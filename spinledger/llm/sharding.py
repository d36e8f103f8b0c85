"""A two-pass external shuffle of documents into shard files, using only DataFrame functions.

The first pass uses seeded hashes to distribute rows uniformly across buckets that fit in memory.
The second shuffles each bucket with Fisher-Yates and writes it. A shard is the concatenation of its
buckets, so its rows are in uniformly random order without any task loading or sorting a full shard.
"""

import zlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    shuffle,
    struct,
    to_json,
    when,
    xxhash64,
)

from spinledger.llm.frames import (
    ROW_BYTES,
    semi_join,
    replicate_rows,
    text_or_empty,
    anti_join,
)
from spinledger.session import materialize


def assign_shard(doc_id: Column, n_shards: int, seed: int = 0) -> Column:
    """Assign ids uniformly to zero-based shards. Adding a shard only moves rows to the new shard.

    This is the jump hash of Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm"
    (2014): an id jumps to increasing shard numbers and keeps the last one in range. It takes about
    ``ln(n_shards)`` jumps, so the fixed iteration limit is practically never reached.
    """

    def jump(shard: Column, _: Column) -> Column:
        hash_value = xxhash64(lit(f"shard {seed}"), doc_id.cast("long"), shard)
        next_shard = (shard + 1) / ((shiftrightunsigned(hash_value, 11) + 1) / 2.0**53)
        return when(next_shard < n_shards, next_shard.cast("int")).otherwise(shard)

    n_steps = min(n_shards, 16 + 3 * n_shards.bit_length())
    return aggregate(sequence(lit(1), lit(n_steps)), lit(0), jump)


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Write every row to ``path/shard=<n>/`` with its ``slot``, and return the written rows.

    Slots are contiguous from 0 and follow file name order within a shard. Shard assignment depends
    only on ``doc_id``, ``n_shards`` and ``seed``. Row order is deterministic for the same rows and
    arguments, regardless of input partitioning or task retries. Each task needs a few times
    ``bucket_bytes`` of memory. ``path`` must not already exist.

    Null texts, null ids and duplicate rows are preserved; empty input produces no rows.
    Rows with a skewed id go to the same shard but are salted across all its buckets.
    All columns are kept, except that ``shard`` and ``slot`` are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    docs = docs.drop("shard", "slot")
    n_bytes = F.sum(octet_length(text_or_empty()).cast("long") + ROW_BYTES).alias(
        "n_bytes"
    )
    id_stats = materialize(
        docs.groupBy("doc_id").agg(count("*").alias("n_rows"), n_bytes)
    )
    shards = id_stats.groupBy(
        assign_shard(col("doc_id"), n_shards, seed).alias("shard")
    )
    max_shard_bytes = (
        shards.agg(F.sum("n_bytes").alias("n_bytes")).agg(F.max("n_bytes")).first()[0]
        or 1
    )
    buckets_per_shard = -(-max_shard_bytes // bucket_bytes)
    n_buckets = n_shards * buckets_per_shard

    skewed_ids = id_stats.where(
        (col("n_rows") > 1) & (col("n_bytes") > bucket_bytes / 4)
    )
    local_bucket = pmod(
        xxhash64(lit(f"bucket {seed}"), "row.doc_id", "salt"), lit(buckets_per_shard)
    )
    bucket = (
        assign_shard(col("row.doc_id"), n_shards, seed) * buckets_per_shard
        + local_bucket
    ).cast("int")
    bucketed = _salt_skewed_ids(docs, skewed_ids.select("doc_id")).withColumn(
        "bucket", bucket
    )

    # Union in each bucket's first slot as an extra row to avoid shuffling the buckets twice.
    shard = floor(col("bucket") / buckets_per_shard).cast("int")
    running_count = F.sum("count").over(Window.partitionBy(shard).orderBy("bucket"))
    first_slots = (
        bucketed.groupBy("bucket")
        .count()
        .select("bucket", (running_count - col("count")).alias("first_slot"))
    )

    # Spark's shuffle() is Fisher-Yates, seeded per partition. With one bucket per partition and
    # its rows sorted deterministically first, a retried task produces the same permutation.
    sort_key = xxhash64("row.doc_id", "row.text", "salt").alias("key")
    keyed_row = when(col("first_slot").isNull(), struct(sort_key, "row"))
    sorted_rows = array_sort(collect_list(keyed_row), _compare_by_key)
    shuffled = (
        bucketed.unionByName(first_slots, allowMissingColumns=True)
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .agg(F.max("first_slot").alias("first_slot"), sorted_rows.alias("rows"))
        .withColumn("rows", shuffle("rows", zlib.crc32(str(seed).encode())))
        .select("bucket", "first_slot", posexplode("rows").alias("place", "entry"))
        .select(
            "entry.row.*",
            expr("first_slot + place").alias("slot"),
            shard.alias("shard"),
        )
    )
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def _salt_skewed_ids(docs: DataFrame, skewed_ids: DataFrame) -> DataFrame:
    """Return each ``row`` as a struct, with a per-row ``salt`` for skewed ids and null otherwise.

    Identical rows are counted and then replicated with a copy index, so salts don't depend on row
    order or partitioning.
    """
    row = struct("*").alias("row")
    null_salt = lit(None).cast("long").alias("salt")
    if skewed_ids.isEmpty():
        return docs.select(row, null_salt)
    row_counts = semi_join(docs, skewed_ids).select(row).groupBy("row").count()
    replicated = replicate_rows(
        row_counts.withColumn("hash", xxhash64(to_json("row"))), "count", by="hash"
    )
    unsalted = anti_join(docs, skewed_ids).select(row, null_salt)
    return unsalted.union(replicated.select("row", xxhash64("hash", "copy")))


def _compare_by_key(one: Column, other: Column) -> Column:
    return (one["key"] > other["key"]).cast("int") - (one["key"] < other["key"]).cast(
        "int"
    )
