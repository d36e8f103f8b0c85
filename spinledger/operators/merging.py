"""Null-safe set operations, needed because nearly every play has a null field."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from spinledger.functions import evaluate_once
from spinledger.functions.periods import month_number
from spinledger.operators.lookups import BUCKETS_PER_TASK, join_lookups
from spinledger.schemas import LISTENER
from spinledger.session import cached

MAX_LISTENERS_IN_FILTER = 10_000
SHARDS_PER_LISTENER = 16
ROWS_PER_TASK = 250_000
SIZE_BUCKETS = 16_384
MAX_ROWS_OF_WHOLE_LISTENER = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the distinct ``keys`` not in ``existing``, with ``aggs`` over each key's rows.

    A single aggregation replaces a distinct and an anti-join. It shuffles once, on the full key,
    and duplicates are combined on the map side.
    """
    return _aggregate_new_rows(_union_stored_keys(batch, existing, keys), keys, aggs)


def find_new_rows_by_listener(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Combine :func:`find_new_rows` and :func:`clustered_by_listener`, with bounded task sizes.

    Duplicates have the same shard and hash, so a large merge shuffles once, into range partitions
    of about ``ROWS_PER_TASK`` rows, and the map tasks hold no input in memory. A partition boundary
    can fall within a shard, so shards can be any size. Only keys with enough duplicates to overload
    a task are first aggregated on the full key, which combines them on the map side.
    """
    shard = _shard(keys)
    cluster_cols = [LISTENER, "_shard"]
    bucket = pmod(xxhash64(LISTENER, shard), lit(SIZE_BUCKETS))
    rows = _union_stored_keys(batch, existing, keys)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    if n_rows <= ROWS_PER_TASK:
        return clustered_by_listener(find_new_rows(batch, existing, keys, *aggs))

    n_tasks = _n_tasks(rows, n_rows)
    # If inlined into a filter, the hash would double planning time with each renamed column.
    rows = rows.withColumn("_digest", evaluate_once(F.hash(*keys)))
    # These buckets far outnumber the tasks, so only duplicate keys can make one oversized.
    key_bucket = pmod("_digest", lit(max(SIZE_BUCKETS, n_tasks * BUCKETS_PER_TASK)))
    oversized = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > ROWS_PER_TASK
    ]
    hot_buckets = (
        _find_oversized_buckets(rows.where(bucket.isin(oversized)), key_bucket)
        if oversized
        else []
    )
    is_hot = key_bucket.isin(hot_buckets)
    sharded = rows.where(~is_hot).withColumn("_shard", shard)
    partitioned = sharded.repartitionByRange(n_tasks, *cluster_cols, "_digest")
    new_rows = _aggregate_new_rows(
        partitioned, [*keys, "_shard", "_digest"], aggs
    ).drop("_digest")
    clustered = new_rows.sortWithinPartitions(*cluster_cols).drop("_shard")
    if not hot_buckets:
        return clustered
    new_hot_rows = _aggregate_new_rows(rows.where(is_hot), keys, aggs)
    return clustered.unionByName(clustered_by_listener(new_hot_rows))


def _find_oversized_buckets(rows: DataFrame, bucket: Column) -> list[int]:
    sizes = rows.groupBy(bucket).count()
    return [
        bucket_id
        for bucket_id, _ in sizes.where(col("count") > ROWS_PER_TASK).collect()
    ]


def _union_stored_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return union_all([batch, existing.select(*keys, lit(True).alias("_stored"))])


def _aggregate_new_rows(
    rows: DataFrame, keys: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.max("_stored").alias("_stored"), *aggs)
        .where(col("_stored").isNull())
        .drop("_stored")
    )


def _n_tasks(rows: DataFrame, n_rows: int) -> int:
    return max(
        math.ceil(n_rows / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


@contextmanager
def whole_listeners(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` range-partitioned by listener and cached, for reuse across reports.

    Aggregations, windows and sorts whose first key is the listener then need no further shuffle.
    If a listener is too large for one task, ``rows`` is unchanged and each report shuffles it.
    """
    listener_counts = rows.groupBy(LISTENER).count()
    n_rows, max_listener_rows = listener_counts.select(
        F.sum("count"), F.max("count")
    ).first()
    if (
        not n_rows
        or n_rows <= ROWS_PER_TASK
        or max_listener_rows > MAX_ROWS_OF_WHOLE_LISTENER
    ):
        yield rows
        return
    with cached(
        rows.repartitionByRange(_n_tasks(rows, n_rows), LISTENER)
    ) as partitioned:
        # The planner only uses a cache's partitioning once the cache is materialized.
        partitioned.count()
        yield partitioned


def filter_to_batch_listeners(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``existing`` to the listeners present in ``batch``.

    A small set of listeners becomes an ``IN`` predicate, which enables Parquet row group pruning.
    Larger sets use a lookup join, which salts skewed listeners if the set can't be broadcast.
    """
    listeners = batch.select(LISTENER).distinct()
    ids = [row[0] for row in listeners.take(MAX_LISTENERS_IN_FILTER + 1)]
    if not ids:
        return existing.limit(0)
    if len(ids) <= MAX_LISTENERS_IN_FILTER:
        return existing.where(
            f"{LISTENER} IN ({', '.join(f'{listener}L' for listener in ids)})"
        )
    flagged = listeners.withColumn("_in_batch", lit(True))
    return (
        join_lookups(existing, (flagged, [LISTENER]))
        .where("_in_batch")
        .drop("_in_batch")
    )


def clustered_by_listener(rows: DataFrame) -> DataFrame:
    """Cluster rows for writing into a few shards per listener: plays by month, others by hash.

    This helps downstream map-side aggregation and lets :func:`filter_to_batch_listeners` skip
    files. Adaptive query execution balances the file sizes, splitting oversized shards if needed.
    """
    sharded = rows.withColumn("_shard", _shard(rows.columns))
    cluster_cols = [LISTENER, "_shard"]
    return (
        sharded.hint("rebalance", *cluster_cols)
        .sortWithinPartitions(*cluster_cols)
        .drop("_shard")
    )


def _shard(columns: Sequence[str]) -> Column:
    if "ts" in columns:
        return month_number("ts")
    return pmod(xxhash64(*columns), lit(SHARDS_PER_LISTENER))
