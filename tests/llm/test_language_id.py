"""Tests for Kneser-Ney against a recursive reference, and language ID on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from spinledger.llm import language_id
from spinledger.llm.language_id import ORDER, SYMBOL_BITS, KneserNey
from spinledger.llm.queries import identify_document_languages, read_table
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, generate_text

# Syllables for synthetic languages; the first two use the same alphabet.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ak ol im en us kl", "cc": "да ло ми 語 𐐨"}


def packed(ngram):
    return sum(
        ord(symbol) << (SYMBOL_BITS * offset)
        for offset, symbol in enumerate(ngram[::-1])
    )


def reference_probability(counts, ngram):
    if not ngram:
        return 2.0**-SYMBOL_BITS
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_and_sum_to_one():
    text = generate_text(1, 150)
    counts = Counter(text[i : i + ORDER] for i in range(len(text) - ORDER + 1))
    model = KneserNey.from_counts(
        np.array(list(map(packed, counts))), np.array([*counts.values()])
    )
    query_ngrams = [*list(counts)[:30], "kaka", "xkal", "kalx", "xxxx", "a ak"]
    expected = [reference_probability(counts, ngram) for ngram in query_ngrams]
    assert model.probabilities(
        np.array(list(map(packed, query_ngrams)))
    ) == pytest.approx(expected, 1e-5)
    for context in ("kal", "xka", "xxx"):
        continuations = packed(f"{context}\0") + np.arange(2**SYMBOL_BITS)
        assert model.probabilities(continuations).sum() == pytest.approx(1, 1e-5)


def test_pruning_preserves_lower_orders_and_retained_discounted_probabilities(spark):
    text = generate_text(1, 300)
    ngram_indices, ngrams = language_id._extract_ngrams(pa.array([text]))
    reference_model = KneserNey.from_counts(ngrams, np.bincount(ngram_indices.values))
    docs_df = make_documents_df(spark, [(1, text, "aa")], lang=pa.string())
    (full_model,), (pruned_model,) = (
        language_id.fit(docs_df).models,
        language_id.fit(docs_df, max_ngrams=40).models,
    )
    assert full_model.probabilities(ngrams) == pytest.approx(
        reference_model.probabilities(ngrams)
    )
    retained_ngrams = pruned_model.levels[-1].ngrams
    assert len(retained_ngrams) == 40
    assert np.array_equal(
        pruned_model.levels[-2].ngrams, reference_model.levels[-2].ngrams
    )
    for level, reference_level in zip(pruned_model.levels, reference_model.levels):
        reference_indices = np.searchsorted(reference_level.ngrams, level.ngrams)
        assert level.shares[:-1] == pytest.approx(
            reference_level.shares[reference_indices]
        )
    for ngram in (retained_ngrams[0], *ngrams[:5]):
        continuations = (ngram >> SYMBOL_BITS << SYMBOL_BITS) + np.arange(
            2**SYMBOL_BITS
        )
        assert pruned_model.probabilities(continuations).sum() == pytest.approx(1, 1e-5)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(n, 5 + n % 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(1500)
    ]
    edge_case_rows = [(1, None, "aa"), (2, "ka lo", None), (3, "123", "dd"), rows[0]]
    return language_id.fit(
        make_documents_df(spark, rows + edge_case_rows, lang=pa.string()),
        reject_rate=0.05,
    )


def predict_languages(spark, identifier, texts):
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    rows = docs_df.select("doc_id", identifier.identify().alias("guess")).collect()
    return [row.guess for row in sorted(rows)]


def test_identifies_known_languages_with_calibrated_reject_rate(spark, identifier):
    labels = [lang for lang in SYLLABLES for _ in range(200)]
    texts = [
        generate_text(n, 5 + n % 60, SYLLABLES[lang]).upper()
        for n, lang in enumerate(labels, 5000)
    ]
    predictions = predict_languages(spark, identifier, texts)
    assert [prediction.lang for prediction in predictions] == labels
    assert all(0.5 < prediction.score <= 1 for prediction in predictions)
    assert 0.01 < np.mean([prediction.rejected for prediction in predictions]) < 0.12


def test_rejects_unknown_languages_and_marks_texts_without_letters_undetermined(
    spark, identifier
):
    mixed_text = f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(1, 400_000, SYLLABLES['bb'])}"
    unknown_text = generate_text(1, 40, "wry th gh zz ka")
    unknown_pred, mixed_pred, *blank_preds = predict_languages(
        spark, identifier, [unknown_text, mixed_text, *BLANK_TEXTS, "12 + 3 😀"]
    )
    assert (
        unknown_pred.rejected
        and unknown_pred.lang in SYLLABLES
        and mixed_pred.lang == "bb"
    )
    assert set(map(tuple, blank_preds)) == {("und", 0, None, True)}


def test_cross_entropy_is_independent_of_other_texts_in_batch(identifier):
    texts = ["k", "", "ak ol", "да"]
    batch_entropies, _ = identifier.cross_entropies(pa.array(texts))
    individual_entropies = [
        identifier.cross_entropies(pa.array([text]))[0][0] for text in texts
    ]
    assert np.allclose(batch_entropies, individual_entropies)


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    same_text_df = make_documents_df(
        spark, [(1, "ka lo", "yy"), (2, "ka lo", "xx")], lang=pa.string()
    )
    (tied_prediction,) = predict_languages(spark, language_id.fit(same_text_df), ["ka"])
    assert (tied_prediction.lang, tied_prediction.score) == ("xx", pytest.approx(0.5))
    untrained_model = language_id.fit(make_documents_df(spark, [], lang=pa.string()))
    assert [
        prediction.lang
        for prediction in predict_languages(spark, untrained_model, ["ka"])
    ] == ["und"]


def test_job_predicts_languages_of_held_out_documents(spark, sample_dir):
    predictions_df = identify_document_languages(spark, sample_dir).where("held_out")
    joined_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        joined_df.select(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.95
    )
