"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are ordered globally by ascending document frequency. If two sets share ``a`` shingles,
their first ``size - a + m`` shingles have at least ``m`` in common. ``m`` is chosen per document:
a longer prefix costs more index entries, but leaves fewer candidates to verify (Wang, Li and Feng,
"Can We Beat the Prefix Filtering?", 2012).

1. Deduplicate identical texts, keeping one representative for each.
2. Compute shingle frequencies over the representatives. Per-block counts are shuffled by hash
   range as packed arrays, and totals greater than one are returned to each block.
3. Select a prefix for each document, pruning documents with too many unique shingles to match.
4. Join on prefix tokens, verify pairs with enough matches against their full texts, and compute
   connected components. Pairs within a family (a cluster known to be connected) are skipped.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from spinledger.functions import integer_divide
from spinledger.llm.frames import (
    ROW_BYTES,
    block_count,
    select_id_and_text,
    salted_join,
    text_digest,
    anti_join,
)
from spinledger.llm.text import Ragged, iter_chunks, hash_shingles, hash_words
from spinledger.operators.graphs import connected_components
from spinledger.operators.lookups import join_lookups
from spinledger.operators.merging import union_all
from spinledger.session import materialize, shuffle_partitions

PARITY_WORDS = 4

_COUNTS_SCHEMA = "block long, part long, tokens binary, counts binary"
_PROFILE_SCHEMA = (
    "id long, representative long, size long, n_common long, matches long, parity array<long>, "
    "prefix array<long>, frequencies array<float>, text string"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have similarity >= ``threshold``.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width``
    words yields one shingle. A null text or one without words has no shingles and matches nothing,
    not even its exact duplicates. Rows with a null ``doc_id`` are dropped. Rows that share an id
    are treated as one document, using the greatest text in byte order. Empty input returns no
    rows, and other columns are ignored.

    Only ``width`` and ``threshold`` affect results. ``max_matches`` caps the prefix extension,
    ``block_bytes`` the text that a task holds in memory, and ``tile_size`` the index entries per
    shingle joined in one task. A shingle in more than ``crowd`` texts is treated as a hot key that
    may indicate a large family of near-duplicates.
    """

    width: int = 5
    threshold: float = 0.8
    max_matches: int = 6
    block_bytes: int = 8 * 2**20
    tile_size: int = 1024
    crowd: int = 16

    def __post_init__(self):
        if self.width < 1 or self.max_matches < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and max_matches must be positive, and 0 < threshold <= 1."
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id).

        Every candidate pair that could merge two components is verified, so the result is exact.
        """
        profiles = self._profile(docs)
        hot_entries, hot_tokens = self._long_lists(profiles)
        families = self._families(profiles, hot_entries, hot_tokens)
        edges = self._verify(self._candidates(profiles, hot_tokens, families), profiles)
        component_ids = connected_components(
            edges.select("source", "target").union(families)
        )

        labelled = join_lookups(
            profiles.select("id", "representative", "size"),
            (component_ids.toDF("representative", "component"), ["representative"]),
        )
        component = when(col("size") > 0, coalesce("component", "representative"))
        return labelled.select("id", "size", coalesce(component, "id")).toDF(
            "doc_id", "n_shingles", "component_id"
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct texts, and a document-to-representative mapping.

        Pairs have ``source < target``, ``n_shared`` and ``similarity``; the mapping has ``doc_id``
        and ``representative``. Unlike ``components``, the output is quadratic in cluster size.
        """
        profiles = self._profile(docs)
        _, hot_tokens = self._long_lists(profiles)
        empty_families = profiles.selectExpr("id", "id AS family").limit(0)
        edges = self._verify(
            self._candidates(profiles, hot_tokens, empty_families), profiles
        )
        return edges, profiles.selectExpr("id AS doc_id", "representative")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep rows with their component's smallest id or a null id, preserving all columns."""
        duplicates = self.components(docs).where("doc_id <> component_id")
        return anti_join(docs, duplicates.select("doc_id"))

    @property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding never drops a pair on the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _sets(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        word_hashes = [
            hash_words(pc.ascii_lower(chunk)) for _, chunk in iter_chunks(texts)
        ]
        return Ragged.stack(
            [hash_shingles(words, self.width).distinct() for words in word_hashes]
        )

    def _profile(self, docs: DataFrame) -> DataFrame:
        """Build one ``_PROFILE_SCHEMA`` row per document."""
        docs = select_id_and_text(docs).where(col("doc_id").isNotNull())
        docs = docs.withColumn("digest", text_digest())
        text_stats = materialize(
            docs.groupBy("digest").agg(
                F.min("doc_id").alias("representative"),
                F.count("*").alias("n_copies"),
                F.sum(octet_length("text") + ROW_BYTES).alias("n_bytes"),
            )
        )
        n_blocks = block_count(text_stats, col("n_bytes"), self.block_bytes)
        n_blocks = max(n_blocks, shuffle_partitions(docs.sparkSession))
        duplicate_digests = text_stats.where("n_copies > 1").select(
            "digest", "representative"
        )
        doc_mapping = join_lookups(docs.drop("text"), (duplicate_digests, ["digest"]))
        # Union in each duplicate's representative as an extra row to avoid shuffling text in a join.
        blocks = union_all([docs, doc_mapping.where("representative < doc_id")]).select(
            pmod(xxhash64("doc_id"), lit(n_blocks)).alias("block"),
            col("doc_id").alias("id"),
            coalesce("representative", "doc_id").alias("representative"),
            "text",
        )
        counter = _ShingleCounter(part_bits=(n_blocks - 1).bit_length())

        def count_block(rows: pa.Table) -> pa.Table:
            unique_docs = _deduplicate_by_id(rows)
            representative_texts = unique_docs["text"].filter(
                _is_representative(unique_docs)
            )
            return counter.count(
                rows["block"][0].as_py(), self._sets(representative_texts)
            )

        def profile_block(rows: pa.Table, totals: pa.Table) -> pa.Table:
            rows = _deduplicate_by_id(rows)
            shingle_sets = self._sets(rows["text"])
            return self._profiles(
                rows, shingle_sets, *counter.look_up(shingle_sets, totals)
            )

        counts = blocks.groupBy("block").applyInArrow(count_block, _COUNTS_SCHEMA)
        totals = counts.groupBy("part").applyInArrow(
            _ShingleCounter.add_up, _COUNTS_SCHEMA
        )
        by_block = totals.withColumnRenamed("block", "asker").groupBy("asker")
        profiles = (
            blocks.groupBy("block")
            .cogroup(by_block)
            .applyInArrow(profile_block, _PROFILE_SCHEMA)
        )
        return materialize(profiles)

    def _profiles(
        self,
        rows: pa.Table,
        shingle_sets: Ragged,
        tokens: np.ndarray,
        frequencies: np.ndarray,
    ) -> pa.Table:
        """Return set sizes for all documents, plus prefix, parity bitmap and text for candidates.

        Shingles unique to one text sort first but cannot match, so they are counted, not indexed.
        """
        numerator, denominator = self._ratio
        n_common = shingle_sets.sums(frequencies > 1).astype(np.int64)
        min_overlap = np.maximum(-(-numerator * shingle_sets.sizes // denominator), 1)
        is_candidate = (n_common >= min_overlap) & _is_representative(rows)
        matches = np.zeros(len(rows), np.int64)
        prefixes, counts, parities = ([None] * len(rows) for _ in range(3))
        for row in np.flatnonzero(is_candidate):
            span = shingle_sets.span(row)
            order = (
                span.start
                + np.argsort(frequencies[span], kind="stable")[-n_common[row] :]
            )
            slack = n_common[row] - min_overlap[row]
            matches[row] = choose_required_matches(
                frequencies[order], slack, self.max_matches
            )
            prefix = order[: slack + matches[row]]
            prefixes[row], counts[row] = tokens[prefix], frequencies[prefix]
            parities[row] = _parity_bitmap(shingle_sets.values[span])
        return pa.table(
            {
                "id": rows["id"],
                "representative": rows["representative"],
                "size": shingle_sets.sizes,
                "n_common": n_common,
                "matches": matches,
                "parity": pa.array(parities, pa.list_(pa.int64())),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "frequencies": pa.array(counts, pa.list_(pa.float32())),
                "text": pc.if_else(is_candidate, rows["text"], None),
            }
        )

    def _long_lists(self, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return index entries for hot tokens, and each posting list's leader and ``n_tiles``."""
        entries = _build_prefix_index(profiles.withColumn("family", col("id")))
        hot_entries = entries.where(col("frequency") > self.crowd)
        n_tiles = ceil(F.count("*") / self.tile_size).alias("n_tiles")
        hot_tokens = hot_entries.groupBy("token").agg(
            F.min("entry").alias("probe"), n_tiles
        )
        return hot_entries, materialize(hot_tokens)

    def _families(
        self, profiles: DataFrame, hot_entries: DataFrame, hot_tokens: DataFrame
    ) -> DataFrame:
        """Return ``id`` and ``family`` for each document that matches a posting list's leader.

        This pre-clustering takes only a few comparisons per document and avoids an all-pairs
        comparison of large families in the join.
        """
        texts = _select_candidate_texts(profiles)
        leader_texts = texts.join(hot_tokens.select("probe.id"), "id", "left_semi")
        candidates = (
            join_lookups(hot_entries, (hot_tokens, ["token"]))
            .where(self._may_reach_threshold())
            .groupBy("entry.id")
            .agg(collect_set("probe.id").alias("leaders"))
            .join(texts, "id")
            .select("id", "text", explode("leaders").alias("leader"))
        )
        matched = materialize(
            join_lookups(
                candidates,
                (materialize(leader_texts.toDF("leader", "other")), ["leader"]),
            )
            .where(self._compare(col("text"), col("other"))["links"])
            .groupBy("id")
            .agg(F.min("leader").alias("leader"))
        )
        two_hop = join_lookups(matched, (matched.toDF("leader", "family"), ["leader"]))
        return materialize(
            two_hop.select("id", coalesce("family", "leader").alias("family"))
        )

    def _candidates(
        self, profiles: DataFrame, hot_tokens: DataFrame, families: DataFrame
    ) -> DataFrame:
        """Return cross-family pairs that share the required number of prefix tokens.

        Long posting lists are split into tiles to spread skewed keys across tasks. Entries in the
        leader's family are excluded from the probe side, so its internal pairs are never generated.
        """

        def with_family(df: DataFrame) -> DataFrame:
            labelled = join_lookups(df, (families, ["id"]))
            return labelled.withColumn("family", coalesce("family", "id"))

        leaders = with_family(hot_tokens.select("token", "n_tiles", "probe.id"))
        entries = join_lookups(
            _build_prefix_index(
                with_family(profiles.where("matches > 0").drop("text"))
            ),
            (leaders.selectExpr("token", "n_tiles", "family AS leading"), ["token"]),
        ).fillna({"n_tiles": 1})
        entry_tile = pmod(xxhash64("entry.id"), "n_tiles").alias("tile")
        all_tiles = explode(sequence(lit(0), col("n_tiles") - 1)).alias("tile")
        probe, entry = col("probe"), col("entry")
        return (
            entries.where(~entry["family"].eqNullSafe(col("leading")))
            .select("token", all_tiles, "leading", entry.alias("probe"))
            .join(entries.select("token", entry_tile, "entry"), ["token", "tile"])
            .where(
                (entry["family"] == col("leading"))
                | (entry["family"] < probe["family"])
            )
            .where(self._may_reach_threshold())
            .groupBy(
                least(probe["id"], entry["id"]).alias("source"),
                greatest(probe["id"], entry["id"]).alias("target"),
                least(probe["matches"], entry["matches"]).alias("matches"),
            )
            .count()
            .where("count >= matches")
            .select("source", "target")
        )

    def _may_reach_threshold(self) -> Column:
        """Check whether ``probe`` and ``entry`` pass the size, positional and bitmap filters."""
        numerator, denominator = self._ratio
        probe, entry = col("probe"), col("entry")
        total_size = probe["size"] + entry["size"]
        min_overlap = (
            integer_divide(numerator * total_size - 1, numerator + denominator) + 1
        )
        hamming_distance = sum(
            bit_count(probe["parity"][word].bitwiseXOR(entry["parity"][word]))
            for word in range(PARITY_WORDS)
        )
        suffix_length = least(
            probe["size"] - probe["place"], entry["size"] - entry["place"]
        )
        return (
            (least(probe["n_common"], entry["n_common"]) >= min_overlap)
            & (suffix_length + least(probe["matches"], entry["matches"]) > min_overlap)
            & (hamming_distance <= total_size - 2 * min_overlap)
        )

    def _compare(self, left_text: Column, right_text: Column) -> Column:
        """Return a struct of ``n_shared``, ``similarity`` and ``links`` (threshold met).

        Compares the full texts, which must both contain at least one word.
        """
        numerator, denominator = self._ratio

        @arrow_udf("n_shared long, similarity double, links boolean")
        def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            n_shared, n_union = np.zeros((2, len(left_texts)), np.int64)
            for rows, chunk in iter_chunks(left_texts):
                left = self._sets(chunk)
                right = self._sets(right_texts[rows])
                n_shared[rows] = _intersection_sizes(left, right)
                n_union[rows] = left.sizes + right.sizes - n_shared[rows]
            fields = [
                n_shared,
                n_shared / n_union,
                denominator * n_shared >= numerator * n_union,
            ]
            return pa.StructArray.from_arrays(
                fields, ["n_shared", "similarity", "links"]
            )

        return compare(left_text, right_text)

    def _verify(self, candidates: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
        pair = struct("source", "target").alias("pair")
        endpoint_id = explode(array("source", "target")).alias("id")
        endpoints = materialize(candidates).select(pair, endpoint_id)
        return (
            salted_join(endpoints, _select_candidate_texts(profiles), ["id"], by="pair")
            .groupBy("pair")
            .agg(collect_list("text").alias("texts"))
            .select(
                "pair", self._compare(col("texts")[0], col("texts")[1]).alias("found")
            )
            .where("found.links")
            .select("pair.*", "found.n_shared", "found.similarity")
        )


def choose_required_matches(
    frequencies: np.ndarray, slack: int, max_matches: int
) -> int:
    """Return the required match count ``m`` that minimises a document's estimated join cost.

    ``frequencies`` must be ascending; the prefix is the first ``slack + m``. Probing costs one
    unit for each other entry in those posting lists. At most one in ``m`` entries yields a
    candidate, which costs one unit per shingle to verify.
    """
    n_entries = np.cumsum(frequencies[: slack + max_matches] - 1.0)[slack:]
    n_candidates = n_entries / np.arange(1, len(n_entries) + 1)
    return int(np.argmin(n_entries + n_candidates * len(frequencies))) + 1


@dataclass(frozen=True)
class _ShingleCounter:
    """Computes shingle document frequencies, shuffling each shingle as a four-byte key.

    A shingle's token is the high bits of its hash: ``part_bits`` for the hash range, plus 32 more.
    Colliding shingles are counted together, which can only add candidates. Counts are
    pre-aggregated, so a hot shingle is shuffled once per block rather than once per document.
    """

    part_bits: int

    def _tokens(self, shingle_sets: Ragged) -> np.ndarray:
        return (shingle_sets.values >> (32 - self.part_bits)).view(np.int64)

    def count(self, block: int, shingle_sets: Ragged) -> pa.Table:
        """Count the tokens in a block, returning one row per hash range."""
        tokens, counts = np.unique(self._tokens(shingle_sets), return_counts=True)
        starts = np.flatnonzero(np.diff(tokens >> 32, prepend=-1))
        offsets = np.append(starts, len(tokens))
        return pa.table(
            {
                "block": np.full(len(starts), block),
                "part": tokens[starts] >> 32,
                "tokens": Ragged(tokens.astype(np.uint32), offsets).to_binary(),
                "counts": Ragged(counts.astype(np.float32), offsets).to_binary(),
            }
        )

    @staticmethod
    def add_up(rows: pa.Table) -> pa.Table:
        """Sum one hash range's partial counts and return each block's tokens with a total > 1."""
        tokens = Ragged.from_binary(rows["tokens"], np.uint32)
        codes, _ = pd.factorize(tokens.values)
        totals = np.bincount(
            codes, Ragged.from_binary(rows["counts"], np.float32).values
        )[codes]
        common = tokens.where(totals > 1)
        counts = Ragged(totals[totals > 1].astype(np.float32), common.offsets)
        columns = [rows["block"], rows["part"], common.to_binary(), counts.to_binary()]
        return pa.table(columns, ["block", "part", "tokens", "counts"]).filter(
            common.sizes > 0
        )

    def look_up(
        self, shingle_sets: Ragged, totals: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token and document frequency of every shingle in a block."""
        low_bits = Ragged.from_binary(totals["tokens"], np.uint32)
        common = (
            np.repeat(totals["part"].to_numpy() << 32, low_bits.sizes) | low_bits.values
        )
        counts = np.append(
            Ragged.from_binary(totals["counts"], np.float32).values, np.float32(1)
        )
        tokens = self._tokens(shingle_sets)
        return tokens, counts[pd.Index(common).get_indexer(tokens)]


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    by_id = rows.group_by("id", use_threads=False)
    merged = by_id.aggregate([("representative", "min"), ("text", "max")])
    return merged.rename_columns(
        {"representative_min": "representative", "text_max": "text"}
    )


def _is_representative(rows: pa.Table) -> np.ndarray:
    return rows["id"].to_numpy() == rows["representative"].to_numpy()


def _parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap by toggling one bit per shingle.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    n_bits = 64 * PARITY_WORDS
    flips = np.bincount((hashes >> 16).view(np.int64) % n_bits, minlength=n_bits)
    return np.packbits(flips & 1).view(np.int64)


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    rows = range(len(left.sizes))
    pairs = (
        (left.values[left.span(row)], right.values[right.span(row)]) for row in rows
    )
    return np.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs], np.int64
    )


def _select_candidate_texts(profiles: DataFrame) -> DataFrame:
    return profiles.where("matches > 0").select("id", "text")


def _build_prefix_index(profiles: DataFrame) -> DataFrame:
    """Build an inverted index with one row per prefix token.

    ``entry`` sorts by position first, so a posting list's minimum has the fewest rarer shingles.
    """
    entry_columns = ["id", "size", "n_common", "matches", "family", "parity"]
    position = (col("size") - col("n_common") + col("rank")).alias("place")
    tokens = posexplode(arrays_zip("prefix", "frequencies")).alias("rank", "shingle")
    return profiles.select(*entry_columns, tokens).select(
        col("shingle.prefix").alias("token"),
        col("shingle.frequencies").alias("frequency"),
        struct(position, *entry_columns).alias("entry"),
    )
