"""Tests that the external shuffle produces a reproducible, uniform permutation of the rows."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, create_map, length, lit

from spinledger.llm.queries import read_table, shuffle_into_shards
from spinledger.llm.sharding import assign_shard, write_shards
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, sort_rows, generate_text
from tests.support import collect_sorted

ROWS = [(n, generate_text(n, 10)) for n in range(1500)]


def test_writes_every_row_once_in_slot_order(spark, tmp_path):
    edge_case_rows = [
        *enumerate(BLANK_TEXTS, -3),
        (None, "x"),
        (None, "y"),
        (-9, generate_text(0, 300_000)),
    ]
    rows = [*ROWS, *ROWS[:5], *edge_case_rows]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"slot": lit("old"), "tags": create_map()}
    )
    docs_df = docs_df.withColumn("tags", col("tags").cast("map<string, int>"))
    sharded_df = write_shards(
        docs_df, f"{tmp_path}/out", n_shards=3, bucket_bytes=100_000
    )
    assert set(sharded_df.columns) == {*docs_df.columns, "shard"}
    assert collect_sorted(sharded_df, "doc_id", "text") == sort_rows(rows)
    for shard in range(3):
        files = sorted(Path(tmp_path, "out", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 3 and slots == list(range(len(slots)))


def test_row_order_depends_on_seed_not_partitioning(spark, tmp_path):
    def write_and_collect_slots(dir_name, docs_df, seed):
        sharded_df = write_shards(
            docs_df, f"{tmp_path}/{dir_name}", 1, seed, bucket_bytes=50_000
        )
        return [slot for _, slot in collect_sorted(sharded_df, "doc_id", "slot")]

    slots = write_and_collect_slots("one", make_documents_df(spark, ROWS), 7)
    assert (
        write_and_collect_slots(
            "same", make_documents_df(spark, ROWS[::-1]).repartition(5), 7
        )
        == slots
    )
    for other_order in (
        range(len(ROWS)),
        write_and_collect_slots("other", make_documents_df(spark, ROWS), 8),
        np.roll(slots, 1),
    ):
        assert abs(np.corrcoef(slots, other_order)[0, 1]) < 0.1


def test_skewed_ids_do_not_create_oversized_buckets(spark, tmp_path):
    rows = [
        *ROWS,
        *[(-1, generate_text(0, 10))] * len(ROWS),
        *[(None, text) for _, text in ROWS],
    ]
    tags = create_map(lit("n"), length("text"))

    def write_and_collect_layout(dir_name, docs_df):
        sharded_df = write_shards(
            docs_df.withColumn("tags", tags), f"{tmp_path}/{dir_name}", 4, 0, 40_000
        )
        assert collect_sorted(
            sharded_df.where("tags.n = length(text)"), "doc_id", "text"
        ) == sort_rows(rows)
        return collect_sorted(sharded_df, "shard", "slot", "doc_id", "text")

    layout = write_and_collect_layout("one", make_documents_df(spark, rows))
    assert (
        write_and_collect_layout(
            "same", make_documents_df(spark, rows[::-1]).repartition(5)
        )
        == layout
    )
    bucket_files = Path(tmp_path, "one").glob("*/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in bucket_files) < len(ROWS) / 3


def test_shards_are_balanced_and_resharding_moves_rows_only_to_new_shard(spark):
    ids_df = spark.range(41_000)
    assignments = collect_sorted(
        ids_df.select(
            assign_shard(ids_df.id, 40).alias("a"),
            assign_shard(ids_df.id, 41).alias("b"),
        )
    )
    assert all(new_shard in (old_shard, 40) for old_shard, new_shard in assignments)
    shard_sizes = Counter(new_shard for _, new_shard in assignments)
    assert sorted(shard_sizes) == list(range(41)) and all(
        870 < size < 1130 for size in shard_sizes.values()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_shards(make_documents_df(spark, []), f"{tmp_path}/out", 4).isEmpty()


def test_job_returns_manifest_of_written_documents(spark, sample_dir):
    rows = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    manifest = collect_sorted(shuffle_into_shards(spark, sample_dir))
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in rows
    ]
    assert [row[:4] for row in manifest] == expected
    slots_by_shard = defaultdict(list)
    for *_, shard, slot, new_shard in manifest:
        slots_by_shard[shard].append(slot)
        assert new_shard in (shard, 40)
    assert len(slots_by_shard) == 40 and all(
        sorted(s) == list(range(len(s))) for s in slots_by_shard.values()
    )
