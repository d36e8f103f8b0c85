"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark. The first four stages filter rows and preserve the input schema.
Null texts are treated as empty: they are never flagged as toxic or contaminated, and deduplicate to
a single empty-text row. Repeated rows are exact duplicates, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from spinledger.llm.decontamination import ContainmentSearch
from spinledger.llm.jaccard_join import JaccardJoin
from spinledger.llm.queries import (
    fit_toxicity,
    create_digest_index,
    pack_documents,
    read_table,
)
from spinledger.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return fit_toxicity(spark, sf_dir).without_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return create_digest_index(spark).deduplicate(docs, load_id=0)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingle Jaccard >= 0.8)."""
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return ContainmentSearch().decontaminate(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its ids and sequence position."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
