"""Tests for the masked language model's gradient, normalisation and predictions."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from spinledger.llm import pseudo_likelihood
from spinledger.llm.pseudo_likelihood import TrainingConfig, tokenize
from spinledger.llm.queries import score_pseudo_likelihood, read_table
from spinledger.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.corpus import BLANK_TEXTS, make_documents_df
from tests.support import collect_sorted

SENTENCES = [
    "the cat drinks milk .",
    "a dog buries bones !",
    "my bird sings , loudly .",
]


def generate_document(seed):
    """Generate synthetic sentences plus one name too rare for the frequent-token vocabulary."""
    return " ".join([*random.Random(seed).choices(SENTENCES, k=8), f"name{seed % 200}"])


@pytest.fixture(scope="module")
def model(spark):
    rows = [*[(n, generate_document(n)) for n in range(600)], (None, None)]
    config = TrainingConfig(max_frequent=20, batch_size=64, learning_rate=0.02)
    return pseudo_likelihood.fit(make_documents_df(spark, rows).repartition(3), config)


def test_gradient_matches_finite_differences():
    shape = NetworkShape(1, 6, 2, 3, 4)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(WindowNetwork.initial(shape, np.ones(4), 0).weights))
    windows = rng.integers(6, size=(9, 2))
    targets = rng.integers(4, size=9)

    def compute_loss(perturbed_weights):
        return (
            -WindowNetwork(shape, perturbed_weights)
            .log_probabilities(windows, targets)
            .mean()
        )

    steps = np.eye(len(weights)) * 1e-6
    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in steps
    ]
    gradient = WindowNetwork(shape, weights).gradient(windows, targets)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def token_scores(model, text):
    """Return each token's log-probability, looking up rare-token counts individually."""
    tokens = tokenize(pa.array([text]))
    rare_counts = dict(collect_sorted(model.rare_counts))
    windows, ranks = model.lexicon.examples(tokens, model.network.shape.radius)
    class_log_probs = model.network.log_probabilities(
        windows, model.lexicon.classes[ranks]
    )
    counts = [rare_counts.get(token, 1) for token in tokens.values.tolist()]
    return class_log_probs + model.lexicon.log_shares[ranks] + np.log(counts)


def test_probabilities_sum_to_one_over_vocabulary(model):
    vocabulary = {
        *" ".join(SENTENCES).split(),
        *[f"name{n}" for n in range(200)],
        "unseen",
    }
    scores = token_scores(
        model, " ".join(f"bones ! {token} the cat" for token in vocabulary)
    )
    assert model.rare_counts.count() == 200
    assert np.exp(scores[2::5]).sum() == pytest.approx(1, abs=1e-4)


def test_prediction_uses_left_and_right_context(model):
    assert math.exp(token_scores(model, "a dog buries")[0]) > 0.8
    assert math.exp(token_scores(model, "a cat drinks")[0]) < 0.1
    assert math.exp(token_scores(model, "drinks milk . the cat")[2]) > 0.8
    assert math.exp(token_scores(model, "buries bones . the cat")[2]) < 0.1


def test_scores_sum_over_full_text_and_prefer_natural_word_order(spark, model):
    natural_text = generate_document(1000)
    words = generate_document(1000).split()
    shuffled_text = " ".join(random.Random(0).sample(words, len(words)))
    long_text = " ".join(generate_document(n) for n in range(4000))
    rows = [
        *enumerate([natural_text, shuffled_text, long_text, *BLANK_TEXTS]),
        (0, natural_text),
        (None, "Unseen!"),
    ]
    unseen_row, natural_row, duplicate_row, shuffled_row, long_row, *blank_rows = (
        collect_sorted(model.score(make_documents_df(spark, rows)))
    )
    assert (
        natural_row == duplicate_row
        and natural_row[1] == shuffled_row[1] == len(words)
        and unseen_row[1] == 2
    )
    assert natural_row[3] < 1.5 and shuffled_row[3] > 20
    assert long_row[2] == pytest.approx(token_scores(model, long_text).sum(), rel=1e-4)
    assert {row[1:] for row in blank_rows} == {(0, 0, None)}


def test_distinguishes_context_tokens_without_dedicated_embeddings(spark):
    # Synthetic names, all equally rare: even-numbered ones precede "drinks", odd ones "sings".
    rows = [(n, f"name{n % 20} {'sings' if n % 2 else 'drinks'}") for n in range(4000)]
    config = TrainingConfig(
        NetworkShape(n_inputs=8, n_classes=4), 2, batch_size=61, learning_rate=0.02
    )
    small_model = pseudo_likelihood.fit(
        make_documents_df(spark, rows).coalesce(1), config
    )
    assert math.exp(token_scores(small_model, "name0 drinks")[1]) > 0.8
    assert math.exp(token_scores(small_model, "name1 drinks")[1]) < 0.2


def test_empty_corpus_yields_usable_model_and_no_scores(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = pseudo_likelihood.fit(empty_df)
    assert untrained_model.score(empty_df).isEmpty()
    assert math.isfinite(
        untrained_model.score(make_documents_df(spark, [(1, "word")]))
        .first()
        .perplexity
    )


def test_job_scores_every_document(spark, sample_dir):
    scores = collect_sorted(score_pseudo_likelihood(spark, sample_dir))
    docs_df = read_table(spark, sample_dir, "documents")
    assert [row[:1] for row in scores] == collect_sorted(docs_df, "doc_id")
    assert all(
        log_likelihood < 0 and 1 < perplexity < math.inf
        for _, _, log_likelihood, perplexity in scores
    )
