"""Skew-safe joins to lookup tables of any size that have few rows per join key."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)

from spinledger.session import materialize, run_concurrently, shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 40
BUCKETS_PER_TASK = 32

# Split-block Bloom filter: a block has eight 64-bit words, and a key sets one bit in each of them.
FILTER_WORDS = [f"_word_{i}" for i in range(8)]
KEYS_PER_FILTER_BLOCK = 48
MAX_FILTER_BLOCKS = 500_000


def join_lookups(
    rows: DataFrame, *lookups: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Left-join each ``(table, keys)`` lookup in order. Join keys must be columns of ``rows``.

    A table is broadcast only if its measured size is small enough. Otherwise hot keys, including
    null, are salted across several tasks. Adaptive query execution (AQE) alone isn't enough: it
    detects skew by compressed size, and a billion duplicate plays compress to almost nothing.
    """
    joined, columns = rows, list(rows.columns)
    checks = [partial(fits_broadcast, table) for table, _ in lookups]
    for (table, keys), can_broadcast in zip(
        lookups, run_concurrently(rows.sparkSession, checks)
    ):
        if can_broadcast:
            joined = joined.join(broadcast(table), list(keys), "left")
        else:
            joined = _salted_join(joined, table, list(keys), rows)
        columns += [name for name in table.columns if name not in keys]
    return joined.select(*columns)


def join_sparse_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join like :func:`join_lookups`, for wide, often unmatched rows that rescan cheaply."""
    if fits_broadcast(table):
        joined = rows.join(broadcast(table), list(keys), "left")
    else:
        joined = join_with_bloom_filter(
            rows, table, keys, lambda df: _salted_join(df, table, list(keys), df)
        )
    return joined.select(
        *rows.columns, *[name for name in table.columns if name not in keys]
    )


def join_with_bloom_filter(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    left_join: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``left_join`` only to rows whose ``keys`` may have a null-safe match in ``table``.

    The other rows are padded with nulls without a shuffle. Candidates are selected by a broadcast
    Bloom filter of bounded size: it has no false negatives, and saturation only sends more rows
    through the join. ``rows`` is scanned twice, and the key types must match on both sides.
    """
    if not _is_broadcast_enabled(table):
        return left_join(rows)
    n_blocks = min(table.count() // KEYS_PER_FILTER_BLOCK + 1, MAX_FILTER_BLOCKS)
    key_hash = xxhash64(*keys).alias("_digest")
    block = pmod("_digest", lit(n_blocks))
    bits = {
        word: expr(f"shiftleft(1L, int(shiftright(_digest, {58 - 6 * i}) & 63))")
        for i, word in enumerate(FILTER_WORDS)
    }
    bloom = materialize(
        table.select(key_hash)
        .groupBy(block.alias("_block"))
        .agg(*[bit_or(bit).alias(word) for word, bit in bits.items()])
    )
    may_match = least(
        *[zeroifnull(word).bitwiseAND(bit) != 0 for word, bit in bits.items()]
    )
    probed = rows.select("*", key_hash).join(
        broadcast(bloom), block == col("_block"), "left"
    )
    candidates, unmatched = (
        probed.where(c).select(*rows.columns) for c in (may_match, ~may_match)
    )
    return left_join(candidates).unionByName(unmatched, allowMissingColumns=True)


def _is_broadcast_enabled(table: DataFrame) -> bool:
    return not table.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated in-memory size is at most ``MAX_BROADCAST_BYTES``.

    Nested values are estimated at twice their JSON size. Always returns ``False`` if broadcast
    joins are disabled in the session.
    """
    if not _is_broadcast_enabled(table):
        return False
    fixed_bytes = lit(ROW_OVERHEAD_BYTES + 8 * len(table.columns)).cast("long")
    sizes = [octet_length(name) for name, dtype in table.dtypes if dtype == "string"]
    sizes += [
        2 * octet_length(to_json(name)) for name, dtype in table.dtypes if "<" in dtype
    ]
    total_bytes = F.sum(sum(map(zeroifnull, sizes), fixed_bytes))
    return (table.select(total_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], counted: DataFrame
) -> DataFrame:
    """Left-join, salting hash buckets that hold over half a task's average share of ``counted``.

    Counting by bucket instead of by key keeps the count's shuffle small. Fewer than ``2 * n_tasks``
    buckets can exceed the threshold, which bounds the broadcast size.
    """
    n_tasks = shuffle_partitions(rows.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(n_tasks * BUCKETS_PER_TASK))
    counts = materialize(counted.groupBy(bucket.alias("_bucket")).count())
    share = col("count") / counts.select(F.sum("count")).scalar()
    hot_buckets = broadcast(
        counts.select("_bucket", ceil(2 * n_tasks * share).alias("_salts")).where(
            "_salts > 1"
        )
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_bucket", bucket)
            .join(hot_buckets, "_bucket", "left")
            .fillna({"_salts": 1})
        )

    # Salt by partition ID: nothing else distinguishes duplicate rows, and it is stable on retry.
    left = with_salt_count(rows).withColumn(
        "_salt", spark_partition_id() % col("_salts")
    )
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    right = with_salt_count(table).select(*table.columns, all_salts.alias("_salt"))
    return left.join(right, [*keys, "_salt"], "left").drop("_bucket", "_salts", "_salt")
