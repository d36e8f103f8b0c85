"""A toxicity classifier that feeds averaged character n-gram embeddings into a linear softmax.

Implements Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), with the subword
features of Bojanowski et al. (2017). A misspelt insult unseen in training still shares n-grams,
and therefore embeddings, with the known spelling.

The model is trained on a bounded sample of labelled documents. Scoring reads each full text once
and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length

from spinledger.llm.adam import Adam
from spinledger.llm.frames import semi_join, select_id_and_text, text_digest
from spinledger.llm.text import SPACE, Ragged, to_code_points, iter_chunks
from spinledger.session import materialize

NGRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 20

# G statistic range over which a label association's weight rises from 0 (chance) to 1 (significant).
SIGNIFICANCE_RAMP = (10, 40)


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and model hyperparameters."""

    max_docs_per_label: int = 5000
    max_bytes_per_label: int = 12 * 2**20
    n_vectors: int = 2**14
    dimensions: int = 16
    epochs: int = 200
    learning_rate: float = 0.05
    weight_decay: float = 1e-6
    seed: int = 0


def hash_subwords(texts: pa.Array) -> Iterator[Ragged]:
    """For each n-gram size, yield the hash buckets of each word's n-grams, including its boundaries."""
    code_points = to_code_points(texts, str.isalnum)
    n_positions = len(code_points.values)
    padded = np.concatenate(
        [code_points.values, np.full(max(NGRAM_SIZES), SPACE, np.uint32)]
    )
    hashes = np.ones(n_positions, np.uint32)
    in_word = np.ones(n_positions, bool)
    for size in range(1, max(NGRAM_SIZES) + 1):
        last_chars = padded[size - 1 : size - 1 + n_positions]
        hashes ^= last_chars
        hashes *= np.uint32(0x9E3779B1)
        if size in NGRAM_SIZES:
            yield Ragged(hashes >> (32 - BUCKET_BITS), code_points.offsets).where(
                in_word
            )
        if size > 1:
            in_word &= last_chars != SPACE


@dataclass(frozen=True)
class ToxicityModel:
    """Computes ``softmax(mean(embeddings[vector_of[bucket]]) @ output + bias)`` over a text's n-grams."""

    vector_of: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of being toxic, or 0 if it has no letters or digits."""
        # The output layer is linear, so it can be applied to the embeddings before averaging.
        bucket_logits = (self.embeddings @ (self.output[:, 1] - self.output[:, 0]))[
            self.vector_of
        ]
        scores = np.zeros(len(texts))
        for rows, chunk in iter_chunks(texts):
            total = count = 0
            for bag in hash_subwords(chunk):
                total = total + bag.sums(bucket_logits.take(bag.values))
                count = count + bag.sizes
            log_odds = total / np.maximum(count, 1) + self.bias[1] - self.bias[0]
            scores[rows] = np.exp(-np.logaddexp(0, -log_odds)) * (count > 0)
        return scores

    def score(self, text: Column | str = "text") -> Column:
        """Return a score column in [0, 1] that depends only on the text. Nulls score 0."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return toxicity(text)

    def without_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return rows that score below ``threshold``, preserving duplicates and all columns."""
        return docs.where(self.score() < threshold)


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null IDs and other labels are ignored, and texts are deduplicated per label. Both classes are
    weighted equally, regardless of imbalance. If either class has too few samples for any n-gram
    to be significant, the model classifies no text as toxic.
    """
    sample = _sample_training_data(select_id_and_text(docs), labels, config)
    texts = sample["text"]
    targets = sample["toxic"].to_numpy()
    bucket_scores = _score_buckets(texts, targets)
    top_buckets = np.argsort(-bucket_scores, kind="stable")[: config.n_vectors]
    top_buckets = top_buckets[bucket_scores[top_buckets] > 0]
    # Uninformative n-grams map to embedding 0, which stays zero, so they only dilute the mean.
    bucket_to_vector = np.zeros(2**BUCKET_BITS, np.min_scalar_type(len(top_buckets)))
    bucket_to_vector[top_buckets] = np.arange(1, len(top_buckets) + 1)
    bags, frequencies = _build_embedding_bags(texts, bucket_to_vector)
    prior = np.concatenate([[0], bucket_scores[top_buckets]])
    return ToxicityModel(
        bucket_to_vector, *_train(bags, frequencies, targets, prior, config)
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample full texts in digest order, up to the row and byte limits for each label."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    sized_docs = docs.withColumns(
        {"digest": text_digest(), "size": octet_length("text")}
    )
    examples = materialize(
        sized_docs.where(col("size") <= config.max_bytes_per_label)
        .join(valid_labels, "doc_id")
        .groupBy("toxic", "digest", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    negatives, positives = (
        examples.where(col("toxic") == label)
        .orderBy("digest")
        .limit(config.max_docs_per_label)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("digest"))
    sampled_keys = materialize(
        negatives.union(positives)
        .withColumn("fits", cumulative_bytes <= config.max_bytes_per_label)
        .where("fits")
        .select("doc_id", "digest", "toxic")
    )
    texts = semi_join(docs, sampled_keys.select("doc_id")).withColumn(
        "digest", text_digest()
    )
    sample = (
        texts.join(broadcast(sampled_keys), ["doc_id", "digest"])
        .drop("doc_id")
        .distinct()
    )
    return sample.toArrow().sort_by([("digest", "ascending"), ("toxic", "ascending")])


def _hash_all_subwords(texts: pa.Array) -> Ragged:
    by_size = Ragged.stack(list(hash_subwords(texts)))
    by_text = by_size.take(
        np.arange(len(by_size.sizes)).reshape(len(NGRAM_SIZES), -1).T.ravel()
    )
    return Ragged(by_text.values, by_text.offsets[:: len(NGRAM_SIZES)])


def _score_buckets(texts: pa.ChunkedArray, targets: np.ndarray) -> np.ndarray:
    """Score each bucket from 0 to 1 by its significance and precision as a predictor of toxicity."""
    doc_counts = np.zeros((2, 2**BUCKET_BITS), np.int32)
    for rows, chunk in iter_chunks(texts):
        bag = _hash_all_subwords(chunk).distinct()
        flat_indices = np.repeat(targets[rows] << BUCKET_BITS, bag.sizes) + bag.values
        np.add.at(doc_counts.reshape(-1), flat_indices, np.int32(1))
    candidates = np.flatnonzero(doc_counts[1] > 1)
    candidate_counts = doc_counts[:, candidates]
    scores = np.zeros(2**BUCKET_BITS, np.float32)
    class_counts = np.bincount(targets, minlength=2)[:, None]
    class_priors = class_counts / max(len(targets), 1)
    g_statistic = 0
    for observed in (candidate_counts, class_counts - candidate_counts):
        expected = observed.sum(axis=0) * class_priors
        g_statistic += 2 * (
            observed * np.log((observed + 1e-9) / (expected + 1e-9))
        ).sum(axis=0)
    precision = (candidate_counts[1] + class_priors[1]) / (
        candidate_counts.sum(axis=0) + 1
    )
    significance = np.interp(g_statistic, SIGNIFICANCE_RAMP, (0, 1))
    scores[candidates] = significance * precision**4 * (precision > class_priors[1])
    return scores


def _build_embedding_bags(
    texts: pa.ChunkedArray, bucket_to_vector: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return each text's embedding indices and their relative frequencies among its n-grams."""
    bags, frequencies = [], []
    for _, chunk in iter_chunks(texts):
        ngrams = _hash_all_subwords(chunk)
        vector_ids = Ragged(
            bucket_to_vector[ngrams.values].astype(np.int32), ngrams.offsets
        )
        bag, counts = vector_ids.where(vector_ids.values > 0).counted()
        bags.append(bag)
        frequencies.append(counts / np.repeat(ngrams.sizes, bag.sizes))
    return Ragged.stack(bags), np.concatenate(frequencies)


def _train(
    bags: Ragged,
    frequencies: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Jointly train the embeddings, output weights and bias with full-batch Adam.

    A few insults make up a tiny fraction of a long text, and the model can overfit on the other
    n-grams. Each embedding is therefore scaled in proportion to its n-gram's ``prior`` score, and
    both optimizer steps and weight decay apply to the unscaled parameters.
    """
    densities = bags.sums(frequencies * prior.take(bags.values))[targets == 1]
    scale = prior / np.median(densities[densities > 0]) if densities.any() else prior
    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((len(prior), config.dimensions))
    output_weights = rng.normal(0, 0.3, (config.dimensions, 2))
    bias = np.array([1.0, -1.0])
    sample_weights = 0.5 / np.bincount(targets)[targets]
    signs = np.array([-1.0, 1.0])

    optimizers = [
        Adam(params, config.learning_rate) for params in (vectors, output_weights, bias)
    ]
    for _ in range(config.epochs if densities.any() else 0):
        direction = output_weights @ signs
        vector_logits = scale * (vectors @ direction)
        log_odds = (
            bags.sums(frequencies * vector_logits.take(bags.values)) + bias @ signs
        )
        error = sample_weights * (np.exp(-np.logaddexp(0, -log_odds)) - targets)
        scaled_grad = scale * np.bincount(
            bags.values, frequencies * np.repeat(error, bags.sizes), len(scale)
        )
        gradients = (
            np.outer(scaled_grad, direction) + config.weight_decay * vectors,
            np.outer(scaled_grad @ vectors, signs)
            + config.weight_decay * output_weights,
            error.sum() * signs,
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient)
    return (
        (scale[:, None] * vectors).astype(np.float32),
        output_weights.astype(np.float32),
        bias,
    )
