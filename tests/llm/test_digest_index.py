"""Tests for DigestIndex across incremental loads, restarts and sessions."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from spinledger.llm.digest_index import DigestIndex, compute_fingerprints
from spinledger.llm.queries import (
    EXACT_DUPLICATES_SQL,
    find_exact_duplicates,
    read_table,
)
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, generate_text
from tests.support import collect_sorted, session_settings


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "the index"), n_buckets=4)


def assert_exact_copies_match_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", read_table(spark, data_dir, "documents").toArrow()
        )
        expected = sorted(connection.sql(EXACT_DUPLICATES_SQL).fetchall())
    assert collect_sorted(find_exact_duplicates(spark, data_dir)) == expected


def test_exact_duplicates_match_sql_on_sample_data(spark, sample_dir):
    assert_exact_copies_match_sql(spark, sample_dir)


def test_exact_duplicates_match_sql_on_edge_cases(spark, tmp_path):
    long_text = generate_text(1, 200_000)
    texts = [
        *BLANK_TEXTS,
        "ab",
        "a b",
        "a\tb",
        "a\u00a0b",
        "AB",
        "😀",
        " 😀",
        long_text,
        long_text + "\n",
    ]
    texts += ["ab" + " " * 10**6, *["hot"] * 300]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_exact_copies_match_sql(spark, str(tmp_path))


def test_deduplication_is_incremental_and_idempotent(spark, index):
    first_df = make_documents_df(
        spark, [(2, "a b"), (1, "ab"), (3, "c"), (3, "c"), (None, "d"), (4, None)]
    )
    second_df = make_documents_df(
        spark, [(5, " a b "), (7, "e"), (6, "e"), (6, "f"), (8, "")]
    )
    deduplicated_df = index.deduplicate(first_df, load_id=1)
    assert deduplicated_df.columns == first_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, "d"),
        (2, "a b"),
        (3, "c"),
        (4, None),
    ]
    for _ in range(2):
        reopened_index = DigestIndex(spark, index.path, n_buckets=4)
        assert collect_sorted(
            reopened_index.deduplicate(second_df, 2), "doc_id", "text"
        ) == [(6, "e"), (6, "f")]
    assert collect_sorted(index.entries(), "keep_id") == [
        (None,),
        (2,),
        (3,),
        (4,),
        (6,),
        (6,),
    ]
    resolved_rows = collect_sorted(
        index.resolve(compute_fingerprints(second_df)),
        "doc_id",
        "keep_id",
        "group_size",
    )
    assert resolved_rows == [(5, 2, 1), (6, 6, 1), (6, 6, 2), (7, 6, 2), (8, 4, 1)]

    with pytest.raises(ValueError, match="too late"):
        index.append(compute_fingerprints(second_df), load_id=0)
    with pytest.raises(ValueError, match="has 4 buckets"):
        DigestIndex(spark, index.path, n_buckets=8).entries()


def test_ignores_incomplete_load(spark, index):
    incomplete_load_dir = Path(index.path) / "load_0_buckets_4_0abc"
    incomplete_load_dir.mkdir(parents=True)
    # Write a corrupt Parquet file to simulate an interrupted write.
    (incomplete_load_dir / "part-00000_00000.c000.parquet").write_text("PAR1")
    assert collect_sorted(
        index.deduplicate(make_documents_df(spark, [(1, "a")]), 0), "doc_id"
    ) == [(1,)]
    assert index.entries().count() == 1


def test_bucketed_join_does_not_shuffle_index(spark, index):
    fingerprints_df = compute_fingerprints(
        make_documents_df(spark, [(n, generate_text(n, 5)) for n in range(200)])
    )
    index.append(fingerprints_df, load_id=0)
    buckets = [
        pq.read_table(f)["digest"].to_pylist()
        for f in Path(index.path).rglob("*.parquet")
    ]
    assert len(buckets) == 4 and all(digests == sorted(digests) for digests in buckets)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unmatched_df = fingerprints_df.repartition(4, "digest").join(
            index.entries(), "digest", "left_anti"
        )
        plan = unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert unmatched_df.isEmpty()


def test_empty_loads_leave_index_empty(spark, index):
    for load_id in range(2):
        assert index.deduplicate(make_documents_df(spark, []), load_id).isEmpty()
    assert index.entries().isEmpty()


def test_deduplicate_shuffles_full_rows_once(spark, index):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = index.deduplicate(
            make_documents_df(spark, [(1, "a"), (1, "a"), (2, "a")]), load_id=0
        )
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and collect_sorted(
        deduplicated_df, "doc_id"
    ) == [(1,)]
