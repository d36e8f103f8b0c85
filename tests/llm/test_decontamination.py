"""Tests comparing the containment search with a brute-force check of every document-item pair."""

import re
import string

import pyarrow as pa
import pytest

from spinledger.llm.decontamination import ContainmentSearch
from spinledger.llm.queries import find_benchmark_contamination, read_table
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
    table,
)
from tests.support import collect_sorted

WORD = re.compile(f"[^{re.escape(string.punctuation + string.whitespace)}]+")

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (n, generate_text(n, size)) for n, size in enumerate((3, 5, 9, 14, 24, 37, 70, 400))
]


def shingle_set(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_matches(rows, items):
    shingled_items = [(item_id, shingle_set(text)) for item_id, text in set(items)]
    return sort_rows(
        (
            doc_id,
            item_id,
            len(item_set & doc_set),
            len(item_set),
            len(item_set & doc_set) / len(item_set),
        )
        for doc_id, doc_set in ((doc_id, shingle_set(text)) for doc_id, text in rows)
        for item_id, item_set in shingled_items
        if item_set and 5 * len(item_set & doc_set) >= 4 * len(item_set)
    )


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("slice_bytes", [2**20, 2000])
def test_containment_search_matches_brute_force(spark, slice_bytes):
    texts = [
        *BLANK_TEXTS,
        generate_text(50, 500),
        f"{generate_text(51, 150_000)} {BENCHMARK_ITEMS[3][1]}",
    ]
    for item_id, item_text in BENCHMARK_ITEMS:
        words, filler = item_text.split(), generate_text(100 + item_id, 300)
        midpoint = len(words) // 2
        texts += [
            item_text,
            f"{filler}\n“ {', '.join(words).upper()}! {filler}",
            " ".join([*words[midpoint:], filler, *words[:midpoint]]),
            *[
                f"{filler} {replace_random_words(item_text, item_id, n_edits)}"
                for n_edits in (1, 2, 3)
            ],
            *[
                f"{' '.join(words[:-n_truncated])} {filler}"
                for n_truncated in (2, 3, 4, 5)
            ],
        ]
    rows = [*enumerate(texts), (4, texts[4]), (None, BENCHMARK_ITEMS[5][1])]
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[4],
        (None, BENCHMARK_ITEMS[6][1]),
        (20, None),
        (21, "?!"),
    ]
    search = ContainmentSearch(slice_bytes=slice_bytes)
    matches = collect_sorted(
        search.matches(make_documents_df(spark, rows), make_benchmark_df(spark, items))
    )
    assert matches == brute_force_matches(rows, items)
    assert 0.8 in {containment for *_, containment in matches}


def test_only_contaminated_rows_are_dropped(spark):
    clean_text = generate_text(60, 40)
    leaked_text = f"Solution: {BENCHMARK_ITEMS[4][1]}"
    docs = make_documents_df(
        spark,
        [
            (1, clean_text),
            (1, leaked_text),
            (None, leaked_text),
            (None, clean_text),
            (2, None),
        ],
    )
    clean_docs = ContainmentSearch().decontaminate(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert clean_docs.columns == docs.columns
    assert collect_sorted(clean_docs, "doc_id", "text") == [
        (None, clean_text),
        (1, clean_text),
        (2, None),
    ]


@pytest.mark.parametrize(
    "rows, items",
    [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, []), ([(1, None)], BENCHMARK_ITEMS)],
)
def test_empty_or_null_input_returns_no_matches(spark, rows, items):
    assert (
        ContainmentSearch()
        .matches(make_documents_df(spark, rows), make_benchmark_df(spark, items))
        .isEmpty()
    )


def test_job_finds_contamination_in_sample_data(spark, sample_dir):
    rows = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    items = collect_sorted(
        read_table(spark, sample_dir, "benchmark"), "item_id", "text"
    )
    assert (
        collect_sorted(find_benchmark_contamination(spark, sample_dir))
        == brute_force_matches(rows, items)
        != []
    )
