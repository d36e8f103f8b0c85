"""Scores documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring").

A small network predicts each token from its left and right context, and a document's score is the
sum of these conditional log-probabilities. To scale to the full corpus vocabulary, the output is
factored by frequency classes (Mikolov et al., 2011):

    P(token | window) = P(class | window) * count(token) / count(class)

Counts are exact and cover all documents. Frequent tokens are sent to every task, while rare token
counts stay in a DataFrame and are joined. The network also trains on every token, using iterative
parameter mixing (McDonald et al., 2010): each partition trains a copy and the weights are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    try_divide,
    xxhash64,
    zeroifnull,
)

from spinledger.llm.adam import Adam
from spinledger.llm.frames import select_id_and_text
from spinledger.llm.text import (
    SPLIT_PUNCTUATION,
    Ragged,
    iter_chunks,
    flatten_with_padding,
    hash_words,
)
from spinledger.llm.window_network import NetworkShape, WindowNetwork
from spinledger.session import materialize

WEIGHTS_PER_BLOCK = 2048


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the network.

    Each epoch processes the corpus in ``n_mixes`` splits of doubling size and averages the
    per-partition weights after each. ``max_frequent`` caps the number of tokens whose counts are
    sent to the tasks. The most frequent tokens have dedicated embedding rows in ``shape``; every
    other token is hashed to one of ``n_hashed`` additional rows.
    """

    shape: NetworkShape = NetworkShape()
    max_frequent: int = 2**19
    epochs: int = 1
    n_mixes: int = 3
    batch_size: int = 2048
    learning_rate: float = 0.005
    seed: int = 0
    n_hashed: int = 2**16


def tokenize(texts: pa.Array) -> Ragged:
    """Split texts into lowercase words and ASCII punctuation marks, and return their hashes."""
    hashes = hash_words(pc.utf8_lower(texts), SPLIT_PUNCTUATION)
    return Ragged(hashes.values.view(np.int64), hashes.offsets)


@dataclass(frozen=True)
class Lexicon:
    """Frequent ``tokens`` in rank order, with their classes and within-class log-probabilities.

    The last array entry represents all rare tokens. They form the last class, and the entry holds
    the log-probability of a token seen once. Embedding row 0 is padding at text boundaries, the
    next ``n_own`` rows belong to the most frequent tokens, and the remaining ``n_hashed`` rows are
    hash buckets for all other tokens.
    """

    tokens: pd.Index
    classes: np.ndarray
    log_shares: np.ndarray
    n_own: int
    n_hashed: int

    @classmethod
    def from_counts(
        cls,
        tokens: np.ndarray,
        counts: np.ndarray,
        total: int,
        shape: NetworkShape,
        n_hashed: int,
    ) -> "Lexicon":
        """Bin ranked tokens into classes of equal mass; the most frequent get a class each."""
        classes = np.full(len(tokens) + 1, shape.n_classes - 1, np.int32)
        cum_mass = np.concatenate([[0], np.cumsum(counts)])
        start = 0
        for class_id in range(shape.n_classes - 1):
            target_mass = (cum_mass[-1] - cum_mass[start]) // (
                shape.n_classes - 1 - class_id
            )
            end = min(
                max(
                    np.searchsorted(cum_mass, cum_mass[start] + target_mass), start + 1
                ),
                len(tokens),
            )
            classes[start:end], start = class_id, end
        # Add one to the rare class count to reserve probability mass for unseen tokens.
        class_counts = np.bincount(classes, np.append(counts, total - cum_mass[-1] + 1))
        log_shares = np.log(np.append(counts, 1) / class_counts[classes]).astype(
            np.float32
        )
        return cls(pd.Index(tokens), classes, log_shares, shape.n_inputs - 1, n_hashed)

    def examples(self, tokens: Ragged, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context window, excluding the token, and its rank (-1 if rare)."""
        ranks = self.tokens.get_indexer(tokens.values)
        has_dedicated_row = (ranks >= 0) & (ranks < self.n_own)
        input_ids = 1 + np.where(
            has_dedicated_row, ranks, self.n_own + tokens.values % self.n_hashed
        )
        padded, positions = flatten_with_padding(
            Ragged(input_ids.astype(np.int32), tokens.offsets), radius, 0
        )
        shifts = [shift for shift in range(-radius, radius + 1) if shift]
        return (
            np.stack(
                [padded.take(positions.values + shift) for shift in shifts], axis=1
            ),
            ranks,
        )


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, its lexicon, and the ``token`` and ``count`` of each rare token."""

    network: WindowNetwork
    lexicon: Lexicon
    rare_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity`` per input row.

        The log-likelihood is in nats over the whole text, and the perplexity is per token. A null
        or blank text has no tokens, a log-likelihood of 0 and a null perplexity. Unseen tokens get
        a count of 1. Duplicate rows and null ids are preserved; other columns are ignored.
        """
        network, lexicon = self.network, self.lexicon

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice, chunk in iter_chunks(batch["text"]):
                    tokens = tokenize(chunk)
                    windows, ranks = lexicon.examples(tokens, network.shape.radius)
                    class_log_probs = network.log_probabilities(
                        windows, lexicon.classes.take(ranks)
                    )
                    rare_tokens = tokens.where(ranks < 0)
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][row_slice],
                            "n_tokens": tokens.sizes,
                            "nats": tokens.sums(
                                class_log_probs + lexicon.log_shares.take(ranks)
                            ),
                            "rare": pa.ListArray.from_arrays(
                                rare_tokens.offsets, rare_tokens.values
                            ),
                        }
                    )

        schema = "doc_id long, n_tokens long, nats double, rare array<long>"
        scores = select_id_and_text(docs).mapInArrow(score_batches, schema)
        scores = materialize(scores.withColumn("row", monotonically_increasing_id()))

        # Rare tokens were scored with a count of 1, so correct them using their actual counts.
        # Because they are rare, the join has no hot keys.
        rare_occurrences = scores.select("row", explode("rare").alias("token"))
        corrections = (
            rare_occurrences.join(self.rare_counts.where("count > 1"), "token")
            .groupBy("row")
            .agg(F.sum(log("count")).alias("correction"))
        )
        log_likelihood = col("nats") + zeroifnull("correction")
        return scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            exp(-try_divide(log_likelihood, "n_tokens")).alias("perplexity"),
        )


def fit(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> MaskedModel:
    """Count tokens and train on every ``text`` in full, including duplicates and ignoring nulls.

    Each partition trains its own network, so the weights vary slightly with the partitioning.
    """
    docs = select_id_and_text(docs)
    counts = docs.select("text").mapInArrow(_count_tokens, "token long, count long")
    counts = materialize(counts.groupBy("token").agg(F.sum("count").alias("count")))
    min_count, total = _find_frequency_threshold(counts, config.max_frequent)
    frequent = counts.where(col("count") >= min_count).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    tokens, frequencies = (column.to_numpy() for column in frequent.columns)
    lexicon = Lexicon.from_counts(
        tokens, frequencies, total, config.shape, config.n_hashed
    )

    priors = np.bincount(
        lexicon.classes, np.append(frequencies, total - frequencies.sum())
    )
    shape = replace(config.shape, n_inputs=config.shape.n_inputs + config.n_hashed)
    network = WindowNetwork.initial(shape, priors, config.seed)
    hash_bucket = pmod(xxhash64("doc_id", "text"), lit(2**config.n_mixes - 1)) + 1
    for split_index in list(range(config.n_mixes)) * config.epochs:
        texts = docs.where(shiftright(hash_bucket, split_index) == 1).select("text")
        network = _train_and_average(network, lexicon, texts, config)
    return MaskedModel(network, lexicon, counts.where(col("count") < min_count))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = np.concatenate(
            [tokenize(chunk).values for _, chunk in iter_chunks(batch["text"])]
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "count"]
        )


def _find_frequency_threshold(counts: DataFrame, max_frequent: int) -> tuple[int, int]:
    """Return a minimum count met by at most ``max_frequent`` tokens, and the sum of all counts."""
    bands = counts.groupBy(floor(16 * log2("count")).alias("band")).agg(
        count("*").alias("n_tokens"),
        F.max("count").alias("highest"),
        F.sum("count").alias("total"),
    )
    bands = sorted(bands.collect(), reverse=True)
    cum_tokens = np.cumsum([band.n_tokens for band in bands])
    excluded_counts = [
        band.highest for band, n in zip(bands, cum_tokens) if n > max_frequent
    ]
    return max(excluded_counts, default=0) + 1, sum(band.total for band in bands)


def _train_and_average(
    base_network: WindowNetwork,
    lexicon: Lexicon,
    texts: DataFrame,
    config: TrainingConfig,
) -> WindowNetwork:
    """Train a copy of ``base_network`` per partition and average them, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(base_network.shape, base_network.weights.copy())
        n_seen = 0
        embedding_opt, dense_opt = (
            Adam(params, config.learning_rate)
            for params in network.embeddings_and_rest()
        )
        for batch in batches:
            for _, chunk in iter_chunks(batch["text"]):
                windows, ranks = lexicon.examples(
                    tokenize(chunk), base_network.shape.radius
                )
                targets = lexicon.classes.take(ranks)
                n_steps = -(-len(ranks) // config.batch_size)
                # Use strided minibatches to sample across all documents in the chunk.
                for step in range(n_steps):
                    minibatch = slice(step, None, n_steps)
                    row_ids, row_grads, dense_grads = network.sparse_gradient(
                        windows[minibatch], targets[minibatch]
                    )
                    embedding_opt.step_rows(row_ids, row_grads)
                    dense_opt.step(dense_grads)
                n_seen += len(ranks)
        if n_seen:
            for offset in range(0, len(network.weights), WEIGHTS_PER_BLOCK):
                block = network.weights[offset : offset + WEIGHTS_PER_BLOCK].tobytes()
                yield pa.record_batch(
                    {"place": [offset], "n_seen": [n_seen], "block": [block]}
                )

    def average_blocks(replicas: pa.Table) -> pa.Table:
        blocks = Ragged.from_binary(replicas["block"], np.float32).values.reshape(
            len(replicas), -1
        )
        mean = np.average(blocks, axis=0, weights=replicas["n_seen"].to_numpy()).astype(
            np.float32
        )
        return pa.table({"place": replicas["place"][:1], "block": [mean.tobytes()]})

    averaged = (
        texts.mapInArrow(train_partition, "place long, n_seen long, block binary")
        .groupBy("place")
        .applyInArrow(average_blocks, "place long, block binary")
        .toArrow()
        .sort_by("place")
    )
    if not len(averaged):
        return base_network
    return WindowNetwork(
        base_network.shape, Ragged.from_binary(averaged["block"], np.float32).values
    )
