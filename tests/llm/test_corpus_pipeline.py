"""Tests that each pipeline stage drops exactly the bad documents injected for it."""

import pyarrow as pa
import pytest

import corpus_pipeline
from spinledger.llm.queries import read_table
from spinledger.session import materialize
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    table,
)
from tests.support import collect_sorted

# A synthetic benchmark item and a made-up toxic word.
ITEM = generate_text(-1, 30, "qu ib ex or")
INSULT = "grumbwart"

CLEAN_DOCS = [
    *[(n, generate_text(n, 150)) for n in range(100)],
    (100, generate_text(100, 80_000)),
    (101, " "),
]
BAD_DOCS_BY_STAGE = {
    "toxicity": [
        (n, f"{INSULT} {generate_text(n, 90)} {INSULT}") for n in range(200, 230)
    ],
    "exact_dedup": [
        (300, CLEAN_DOCS[1][1]),
        (301, CLEAN_DOCS[2][1].replace(" ", "\n")),
        (302, None),
    ],
    "jaccard_join": [
        (400, replace_random_words(CLEAN_DOCS[3][1], 0, 2)),
        (401, CLEAN_DOCS[4][1].upper()),
    ],
    "decontamination": [
        (500, f"{generate_text(500, 900)} {ITEM} {generate_text(501, 900)}")
    ],
    "packing": [],
}


def write_corpus(spark, data_dir, rows):
    labels = [(doc_id, int(INSULT in (text or ""))) for doc_id, text in rows]
    items = [(1, ITEM)] if rows else []
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": table(spark, labels, doc_id=pa.int64(), toxic=pa.int64()),
        "benchmark": table(spark, items, item_id=pa.int64(), text=pa.string()),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_its_bad_documents(spark, tmp_path):
    bad_docs = [row for rows in BAD_DOCS_BY_STAGE.values() for row in rows]
    data_dir = write_corpus(
        spark, tmp_path, [*CLEAN_DOCS, CLEAN_DOCS[0], (None, "no id"), *bad_docs]
    )
    docs = read_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        dropped_ids = set(collect_sorted(input_docs, "doc_id")) - set(
            collect_sorted(docs, "doc_id")
        )
        assert dropped_ids == {row[:1] for row in BAD_DOCS_BY_STAGE[name]}, name
        assert name == "packing" or docs.dtypes == input_docs.dtypes
    assert docs.where("start = 0").count() == len(CLEAN_DOCS) + 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_corpus_packs_at_most_one_end_token(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, rows))
    assert collect_sorted(packed_df, "doc_id", "ids") == [(1, bytes(4))] * bool(rows)
