"""Tests for the toxicity classifier on held-out texts, misspellings and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from spinledger.llm import toxicity
from spinledger.llm.queries import read_table, score_toxicity
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, generate_text, table
from tests.support import collect_sorted

# Synthetic insults.
INSULTS = ["grumbwart", "snicklebog", "blightmong"]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int64())


def generate_toxic_text(seed, insult):
    return f"{generate_text(seed, 40)} {insult} {generate_text(-seed, 40)} {insult}."


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                generate_toxic_text(n, INSULTS[n % 3])
                if n % 5 == 0
                else generate_text(n, 80)
            ),
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    edge_case_rows = [(None, "x"), (900, None), rows[0]]
    edge_case_labels = [(None, 1), (900, 0), (1, None)]
    return toxicity.fit(
        make_documents_df(spark, rows + edge_case_rows),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_flags_unseen_misspellings_but_not_clean_texts(model):
    misspellings = ["Grumbwarrt", "sniklebog", "BLIGHTM0NG", "grumbwarts"]
    texts = [
        generate_toxic_text(1000 + n, insult) for n, insult in enumerate(misspellings)
    ]
    assert model.probabilities(pa.array(texts)).min() > 0.5
    assert (
        model.probabilities(
            pa.array([generate_text(n, 80) for n in range(2000, 2100)])
        ).max()
        < 0.5
    )


def test_score_is_softmax_over_mean_subword_embedding(model):
    texts = pa.array([f"{generate_text(1, 600)} grumbwart"])
    buckets = np.concatenate([bag.values for bag in toxicity.hash_subwords(texts)])
    words = texts[0].as_py().split()
    assert len(buckets) == sum(
        max(len(word) + 3 - n, 0) for word in words for n in (3, 4, 5, 6)
    )
    mean_embedding = model.embeddings[model.vector_of[buckets]].mean(axis=0)
    exp_logits = np.exp(mean_embedding @ model.output + model.bias)
    assert model.probabilities(texts)[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-3
    )


def test_scores_full_text_of_every_row(spark, model):
    text_with_toxic_suffix = generate_text(1, 100_000) + " grumbwart" * 5000
    rows = [
        *enumerate([*BLANK_TEXTS, "?!", text_with_toxic_suffix]),
        (None, "ka lo"),
        (5, "ka lo"),
        (5, "ka lo"),
    ]
    docs_df = make_documents_df(spark, rows)
    scores = [
        score for _, score in collect_sorted(docs_df.select("doc_id", model.score()))
    ]
    assert (
        scores[1:5] == [0, 0, 0, 0]
        and scores[5] > 0.5
        and scores[0] == scores[6] == scores[7]
    )
    non_toxic_df = model.without_toxic(docs_df)
    assert non_toxic_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted(non_toxic_df, "doc_id")] == [
        None,
        0,
        1,
        2,
        3,
        5,
        5,
    ]
    assert model.without_toxic(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 0)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, marks):
    untrained_model = toxicity.fit(
        make_documents_df(spark, [(1, "ka lo")]), make_labels_df(spark, marks)
    )
    assert 0 < untrained_model.probabilities(pa.array(["ka lo"]))[0] < 0.5


def test_job_predicts_held_out_labels(spark, large_dir):
    scores_df = score_toxicity(spark, large_dir).where("held_out")
    accuracy = avg((col("predicted") == col("toxic")).cast("int"))
    grouped_by_label = scores_df.join(
        read_table(spark, large_dir, "labels"), "doc_id"
    ).groupBy("toxic")
    (_, specificity), (_, recall) = collect_sorted(grouped_by_label.agg(accuracy))
    assert specificity > 0.98 and recall > 0.9
