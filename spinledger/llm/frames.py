"""Join and grouping helpers for documents that handle data skew and tables of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sqrt,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from spinledger.session import materialize, shuffle_partitions

MAX_BROADCAST_KEYS = 1_000_000

# Per-row memory overhead excluding text, so rows with empty text still count toward block size.
ROW_BYTES = 64


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_digest() -> Column:
    """Return a 128-bit digest of the raw text."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def block_count(df: DataFrame, n_bytes: Column, block_bytes: int) -> int:
    """Return the number of ``block_bytes``-sized blocks needed to hold ``df`` (at least one)."""
    total_bytes = (
        df.select(F.sum(zeroifnull(n_bytes).cast("long") + ROW_BYTES)).first()[0] or 1
    )
    return -(-total_bytes // block_bytes)


def replicate_rows(df: DataFrame, count_col: str, by: str) -> DataFrame:
    """Replicate each row ``count_col`` times, adding a 1-based ``copy`` index.

    To avoid skew from large counts, each row is split into small chunks that are repartitioned on
    ``by`` and the chunk's start index before being fully exploded.
    """
    chunk_size = ceil(sqrt(count_col))
    chunks = df.withColumn("copy", explode(sequence(lit(1), count_col, chunk_size)))
    copy_indices = sequence("copy", least(col("copy") + chunk_size - 1, count_col))
    repartitioned = chunks.repartition(shuffle_partitions(df.sparkSession), by, "copy")
    return repartitioned.withColumn("copy", explode(copy_indices))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, deriving the salt from column ``by``.

    Lookup rows are replicated only for the salts that occur with their key. A rare key thus costs
    one row, and hot keys are spread across all tasks without a separate skew detection step.
    ``df`` is scanned twice.
    """
    salt = pmod(xxhash64(by), lit(shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    salts_by_key = salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"))
    salted_lookup = salts_by_key.join(lookup_df, list(keys)).withColumn(
        "_salt", explode("_salt")
    )
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, keys_df: DataFrame, **key_exprs: Column) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``keys_df``; see :func:`anti_join`."""
    return _filter_by_keys(df, keys_df, key_exprs, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, **key_exprs: Column) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``keys_df``, using null-safe equality.

    ``keys_df`` holds the join keys (ids and digests), each either a column of ``df`` or derived
    from it through ``key_exprs``. It is counted and, if small enough, broadcast to avoid shuffling
    the document text.
    """
    return _filter_by_keys(df, keys_df, key_exprs, "left_anti")


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_exprs: Mapping[str, Column], how: str
) -> DataFrame:
    keys_df = materialize(keys_df)
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        keys_df = broadcast(keys_df)
    left_keys = {
        name: df[name] for name in keys_df.columns if name not in key_exprs
    } | dict(key_exprs)
    return df.join(
        keys_df,
        [expr.eqNullSafe(keys_df[name]) for name, expr in left_keys.items()],
        how,
    )
