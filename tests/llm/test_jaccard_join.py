"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from spinledger.llm.jaccard_join import JaccardJoin, choose_required_matches
from spinledger.llm.queries import cluster_near_duplicates, read_table
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import collect_sorted, session_settings


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, threshold):
    min_similarity = Fraction(str(threshold))
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        min_size, max_size = sorted((len(left_set), len(right_set)))
        if (
            min_size
            and min_size * min_similarity.denominator
            >= max_size * min_similarity.numerator
        ):
            n_shared = len(left_set & right_set)
            if n_shared >= min_similarity * (min_size + max_size - n_shared):
                yield left_id, right_id, n_shared


def brute_force_components(rows, width, threshold):
    shingle_sets = {
        doc_id: shingle_set(text, width) for doc_id, text in rows if doc_id is not None
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _ in brute_force_similar_pairs(shingle_sets, threshold):
        merged = components[left_id] | components[right_id]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    )


def make_edge_case_rows():
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 80)
    long_text = generate_text(3, 60_000)
    unique_words = [f"w{i}" for i in range(300)]
    texts = [
        *BLANK_TEXTS * 2,
        *["one", "ONE", "one two", "one\ntwo ", "Émile", "émile", "a\u00a0b", "a b"],
        *["of " * 10, "of " * 500, long_text, replace_random_words(long_text, 0, 500)],
        *[replace_random_words(base_text, seed, seed % 6) for seed in range(60)],
        *[
            f"{boilerplate} {generate_text(seed, seed % 20)}"
            for seed in range(100, 130)
        ],
        *[" ".join(unique_words[start : start + 100]) for start in range(0, 100, 7)],
        *[" ".join(unique_words[200:end]) for end in (223, 220)],
        *[" ".join(unique_words[250:end]) for end in (273, 269)],
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [*rows, *rows[:20], (None, base_text)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_connected_components_match_brute_force(spark, broadcast_limit):
    rows = make_edge_case_rows()
    join = JaccardJoin(width=4, threshold=0.85, block_bytes=2**16, tile_size=8)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert collect_sorted(
            join.components(make_documents_df(spark, rows))
        ) == brute_force_components(rows, 4, 0.85)


@pytest.mark.parametrize("width, threshold", [(1, 0.5), (5, 0.8)])
def test_pairs_of_distinct_texts_match_brute_force(spark, width, threshold):
    rows = make_edge_case_rows()
    edges_df, members_df = JaccardJoin(width, threshold, tile_size=8).pairs(
        make_documents_df(spark, rows)
    )
    texts = {doc_id: text or "" for doc_id, text in rows if doc_id is not None}
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    shingle_sets = {
        doc_id: shingle_set(text, width) for text, doc_id in min_id_by_text.items()
    }
    assert collect_sorted(edges_df, "source", "target", "n_shared") == list(
        brute_force_similar_pairs(shingle_sets, threshold)
    )
    assert collect_sorted(members_df) == sorted(
        (doc_id, min_id_by_text[text]) for doc_id, text in texts.items()
    )


def test_deduplicate_keeps_one_document_per_cluster_with_all_columns(spark):
    base_text = generate_text(1, 200)
    rows = [
        (3, base_text),
        (2, replace_random_words(base_text, 1, 1)),
        (4, base_text),
        (None, base_text),
        (5, "x"),
        (5, "y"),
    ]
    docs_df = make_documents_df(spark, [*rows, (6, None), (7, None)])
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        2,
        5,
        5,
        6,
        7,
    ]


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).count() == 0


def test_prefix_extends_only_while_next_posting_list_is_short():
    assert choose_required_matches(np.full(100, 3), slack=10, max_matches=6) == 6
    assert (
        choose_required_matches(
            np.array([3] * 13 + [10**6] * 87), slack=10, max_matches=6
        )
        == 3
    )
    assert (
        choose_required_matches(
            np.array([3] * 11 + [10**6] * 89), slack=10, max_matches=6
        )
        == 1
    )
    assert choose_required_matches(np.array([2]), slack=0, max_matches=6) == 1


def test_near_duplicate_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    rows = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert collect_sorted(
        cluster_near_duplicates(spark, sample_dir)
    ) == brute_force_components(rows, 4, 0.85)
