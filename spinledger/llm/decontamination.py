"""Detect short benchmark items inside long documents using size-partitioned MinHash.

An item's containment is the fraction of its distinct word shingles found in a document. MinHash
estimates Jaccard similarity instead, which is near zero for a short item and a long document. As
in Zhu et al., "LSH Ensemble" (2016), partitioning by size reduces containment search to Jaccard
search: items are indexed in partitions of similar size, and document signatures are computed over
windows of that size. Every candidate is then verified exactly against the whole document.

The corpus is never shuffled. It is scanned once per benchmark slice, and that slice's index is
shipped to the tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from spinledger.llm.frames import (
    block_count,
    select_id_and_text,
    text_or_empty,
    anti_join,
)
from spinledger.llm.text import (
    DROP_PUNCTUATION,
    Ragged,
    iter_chunks,
    lookup_sorted,
    mix64,
    hash_shingles,
    hash_words,
)
from spinledger.operators.merging import union_all
from spinledger.session import materialize

MIN_WINDOW = 8

_MATCH_SCHEMA = (
    "doc_id long, text_hash long, item_id long, n_shared long, n_item_shingles long"
)


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds documents that contain at least ``threshold`` of an item's ``width``-word shingles.

    Case and ASCII punctuation are ignored. There are no false positives. The false negative
    probability is below ``miss_rate``, regardless of document length or where the item's shingles
    occur in it. ``slice_bytes`` limits how much benchmark text is indexed at once.

    Documents and items that are null or have no words match nothing. An item with fewer than
    ``width`` words is too short to indicate contamination, so it must match the entire document.
    Null ids are treated as regular ids, duplicate items count once, duplicate document rows are
    each reported, and other columns are ignored.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    slice_bytes: int = 8 * 2**20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "width must be positive, 0 < threshold <= 1 and 0 < miss_rate < 1."
            )

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the matching document-item pairs.

        Output columns: ``doc_id``, ``item_id``, ``n_shared``, ``n_item_shingles``, ``containment``.
        """
        containment = col("n_shared") / col("n_item_shingles")
        return (
            self._hits(docs, benchmark)
            .drop("text_hash")
            .withColumn("containment", containment)
        )

    def decontaminate(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that contain a benchmark item, preserving all columns."""
        contaminated_keys = (
            self._hits(docs, benchmark).select("doc_id", "text_hash").distinct()
        )
        return anti_join(docs, contaminated_keys, text_hash=xxhash64(text_or_empty()))

    def _hits(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        docs = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
        items = benchmark.select(col("item_id").cast("long"), "text")
        n_slices = block_count(items, octet_length("text"), self.slice_bytes)
        item_slice = pmod(xxhash64("item_id", "text"), lit(n_slices))
        return union_all(
            materialize(
                self._search(
                    docs, items.where(item_slice == slice_id).distinct().toArrow()
                )
            )
            for slice_id in range(n_slices)
        )

    def _shingles(self, texts: pa.Array) -> Ragged:
        return hash_shingles(
            hash_words(pc.utf8_lower(texts), DROP_PUNCTUATION), self.width
        )

    def _search(self, docs: DataFrame, items: pa.Table) -> DataFrame:
        shingle_chunks = [
            self._shingles(chunk) for _, chunk in iter_chunks(items["text"])
        ]
        item_shingles = Ragged.stack(shingle_chunks).distinct()
        item_ids = items["item_id"].combine_chunks()
        partitions = self._partitions(item_shingles)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [
                    (rows.start + row, *hit)
                    for rows, chunk in iter_chunks(batch["text"])
                    for row, *hit in self._verified(
                        self._shingles(chunk), item_shingles, partitions
                    )
                ]
                doc_rows, item_rows, n_shared, item_sizes = (
                    np.array(hits, np.int64).reshape(-1, 4).T
                )
                doc_keys = batch.select(["doc_id", "text_hash"]).take(doc_rows)
                yield pa.record_batch(
                    [*doc_keys.columns, item_ids.take(item_rows), n_shared, item_sizes],
                    ["doc_id", "text_hash", "item_id", "n_shared", "n_item_shingles"],
                )

        return docs.mapInArrow(search_batches, _MATCH_SCHEMA)

    def _partitions(self, item_shingles: Ragged) -> list["_Partition"]:
        """Build one index per non-empty power-of-two item size bucket, in ascending order."""
        sizes = item_shingles.sizes
        windows = 2 ** np.ceil(np.log2(np.maximum(sizes, MIN_WINDOW))).astype(int) * (
            sizes > 0
        )
        partitions = []
        for window in np.unique(windows[windows > 0]).tolist():
            item_rows = np.flatnonzero(windows == window)
            n_hashes = self.signature_length(int(sizes[item_rows].min()), window)
            partitions.append(
                _Partition.build(
                    item_shingles.take(item_rows), item_rows, window, n_hashes
                )
            )
        return partitions

    def signature_length(self, item_size: int, window: int) -> int:
        """Return the number of hash functions needed to keep false negatives below ``miss_rate``.

        For one hash function, a matching document contains the item's minimum-hash shingle with
        probability at least ``threshold``. That shingle is then also the minimum of its window,
        unless another shingle in the window is the minimum over the union of item and window.
        """
        collision_prob = self.threshold * item_size / (item_size + window - 1)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    def _verified(
        self,
        doc_shingles: Ragged,
        item_shingles: Ragged,
        partitions: list["_Partition"],
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (document row, item row, shared shingle count, item size) per verified match."""
        candidates: dict[int, list[tuple[_Partition, np.ndarray]]] = {}
        for partition, signatures in zip(
            partitions, _window_signatures(doc_shingles, partitions)
        ):
            for row, keys in partition.probe(signatures):
                candidates.setdefault(row, []).append((partition, keys))
        for row, collisions in candidates.items():
            item_rows = np.unique(
                np.hstack([part.items.take(keys).values for part, keys in collisions])
            )
            candidate_sets = item_shingles.take(item_rows)
            n_shared = candidate_sets.sums(
                lookup_sorted(
                    np.sort(doc_shingles.values[doc_shingles.span(row)]),
                    candidate_sets.values,
                )
                >= 0
            )
            for hit in np.flatnonzero(
                n_shared / candidate_sets.sizes >= self.threshold
            ):
                yield row, item_rows[hit], n_shared[hit], candidate_sets.offsets[
                    hit + 1
                ] - candidate_sets.offsets[hit]


@dataclass(frozen=True)
class _Partition:
    """Inverted MinHash index for items with at most ``window`` shingles.

    Each key packs a hash function index and a MinHash value; ``items`` has a posting list per key.
    ``seen`` is a bitmap over the low bits of all MinHash values that lets most probes skip the
    key lookup.
    """

    window: int
    n_hashes: int
    keys: np.ndarray
    items: Ragged
    seen: np.ndarray

    @classmethod
    def build(
        cls, item_shingles: Ragged, item_rows: np.ndarray, window: int, n_hashes: int
    ) -> "_Partition":
        hashes = _high_32_bits(item_shingles.values)
        starts = item_shingles.offsets[:-1]
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes * a, starts)
                for a in _minhash_multipliers(n_hashes)
            ]
        )
        keys = (np.arange(n_hashes)[:, None] << 32 | minhashes).ravel()
        unique_keys, counts = np.unique(keys, return_counts=True)
        seen = np.zeros(1 << min(len(unique_keys).bit_length() + 8, 24), bool)
        seen[unique_keys & (len(seen) - 1)] = True
        postings = item_rows[np.argsort(keys) % len(item_rows)].astype(np.int32)
        return cls(
            window, n_hashes, unique_keys, Ragged.from_sizes(postings, counts), seen
        )

    def probe(self, signatures: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document row, matching key indices) for documents that collide with any item."""
        minhashes = signatures.values[:, : self.n_hashes]
        bitmap_hits = np.flatnonzero(self.seen.take(minhashes & (len(self.seen) - 1)))
        window_indices, hash_indices = np.divmod(bitmap_hits, self.n_hashes)
        key_indices = lookup_sorted(
            self.keys, hash_indices << 32 | minhashes[window_indices, hash_indices]
        )
        hits = Ragged(
            key_indices, np.searchsorted(window_indices, signatures.offsets)
        ).where(key_indices >= 0)
        for row in np.flatnonzero(hits.sizes).tolist():
            yield row, np.unique(hits.values[hits.span(row)])


def _high_32_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32)


def _minhash_multipliers(n_hashes: int) -> np.ndarray:
    """Return odd multipliers, each of which permutes the already well-mixed 32-bit hashes."""
    return _high_32_bits(mix64(np.arange(1, n_hashes + 1, dtype=np.uint64))) | 1


def _group_indices(rows: Ragged, group_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each row into groups; return an index matrix (one column per group) and row offsets.

    A row's last group is padded with its last index, which does not affect the minimum.
    """
    groups = Ragged.ranges(rows.offsets[:-1], -(-rows.sizes // group_size), group_size)
    last_indices = np.repeat(rows.offsets[1:] - 1, groups.sizes)
    return (
        np.minimum(groups.values + np.arange(group_size)[:, None], last_indices),
        groups.offsets,
    )


def _window_signatures(
    doc_shingles: Ragged, partitions: list[_Partition]
) -> Iterator[Ragged]:
    """Yield each partition's per-window signatures. Wider windows take the min of narrower ones."""
    window = partitions[0].window
    indices, offsets = _group_indices(doc_shingles, window)
    hashes = _high_32_bits(doc_shingles.values).take(indices)
    multipliers = _minhash_multipliers(
        max(partition.n_hashes for partition in partitions)
    )
    minhashes = np.array([(hashes * a).min(axis=0) for a in multipliers])
    signatures = Ragged(np.ascontiguousarray(minhashes.T), offsets)
    for partition in partitions:
        while window < partition.window:
            indices, offsets = _group_indices(signatures, 2)
            signatures = Ragged(
                signatures.values.take(indices, axis=0).min(axis=0), offsets
            )
            window *= 2
        yield signatures
