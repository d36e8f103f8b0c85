"""Jobs that run the corpus operators on a data directory with their production settings.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    avg,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    transform,
)

from spinledger.llm import (
    language_id,
    packing,
    pseudo_likelihood,
    sharding,
    toxicity,
    url_rules,
)
from spinledger.llm.decontamination import ContainmentSearch
from spinledger.llm.digest_index import DigestIndex, compute_fingerprints
from spinledger.llm.frames import text_or_empty
from spinledger.llm.jaccard_join import JaccardJoin
from spinledger.llm.sanitisation import PATTERNS, TERM, Sanitiser
from spinledger.llm.tokenization import Vocabulary
from spinledger.llm.url_rules import ALLOW, BLOCK, ListedRule
from spinledger.session import materialize, scratch_path, shuffle_partitions

LISTED_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)

# Gambling, adult, pharma spam and piracy keywords. URLs with one in the host are labelled as bad.
ABUSE_WORDS = (
    "bet bets betting casino cialis escort gambling pills poker porn roulette viagra warez xxx"
).split()

# Documents can be split at any token, so fill each sequence and allow only minimal padding.
DOCUMENT_LIMITS = packing.PackingLimits(tokens=1024, segments=64, max_padding=4)

# DuckDB SQL equivalent of find_exact_duplicates.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id, text_sha256,
        first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM (
        SELECT doc_id, length(coalesce(text, '')) AS n,
            sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM documents
    )
)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_digest_index(spark: SparkSession) -> DigestIndex:
    """Create an empty digest index in the shared scratch directory."""
    return DigestIndex(spark, scratch_path(spark, "digests"), shuffle_partitions(spark))


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on 80% of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(_fold_id(5) != 0)
    return toxicity.fit(read_table(spark, data_dir, "documents"), train_labels)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack document pieces into sequences of 1024 byte-level BPE tokens, with 0 as the EOS id."""
    vocabulary = Vocabulary.load("byte_bpe_50k", tokenizer_dir)
    return packing.pack_examples(docs, vocabulary, end_id=0, limits=DOCUMENT_LIMITS)


def score_pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return pseudo_likelihood.fit(docs).score(docs)


def find_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains 80% or more of the item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ContainmentSearch().matches(docs, benchmark)


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical duplicate: the longest text, then the lowest id.

    The index is built in two loads. Longer texts are loaded first, so the record from the earliest
    load is also the longest in its duplicate group.
    """
    fingerprints = materialize(
        compute_fingerprints(read_table(spark, data_dir, "documents"))
    )
    is_long = col("n_chars") >= lit(fingerprints.select(avg("n_chars")).first()[0] or 0)
    index = create_digest_index(spark)
    for load_id, batch in enumerate(
        (fingerprints.where(is_long), fingerprints.where(~is_long))
    ):
        index.append(batch, load_id)
    digest = lower(F.hex("digest")).alias("text_sha256")
    return index.resolve(fingerprints).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def shuffle_into_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40, path: str | None = None
) -> DataFrame:
    """Shuffle the documents into shard files and return a manifest of the written rows.

    The document id is the sharding ``key``; ``grown_shard`` is its shard with ``n_shards + 1``
    shards. ``size`` is the text length in bytes (0 if null) plus 16 bytes of record overhead.
    """
    docs = read_table(spark, data_dir, "documents")
    sharded_docs = sharding.write_shards(
        docs, path or scratch_path(spark, "shards"), n_shards
    )
    return sharded_docs.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.assign_shard(col("doc_id"), n_shards + 1).alias("grown_shard"),
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to mined rules.

    Pages are unlabelled, so weak labels are used: a page is bad if a listed rule blocks it or its
    host contains one of the ``ABUSE_WORDS``, and good otherwise. A keyword alone never blocks a
    page; that requires a mined rule with enough support and confidence.
    """
    pages = read_table(spark, data_dir, "pages")
    url = col("url")
    abuse_tokens = lit([f"host:{word}" for word in ABUSE_WORDS])
    is_blocklisted = url_rules.match_listed_rule(url, LISTED_RULES)[
        "verdict"
    ].eqNullSafe(BLOCK)
    is_bad = is_blocklisted | arrays_overlap(url_rules.tokenize_url(url), abuse_tokens)
    mined_rules = url_rules.mine_rules(pages.select("url", is_bad.alias("bad")))
    return url_rules.classify_pages(pages, LISTED_RULES, mined_rules)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was ``held_out`` of training."""
    score = fit_toxicity(spark, data_dir).score()
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", (_fold_id(5) == 0).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that aren't ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(3) == 1
    prediction = language_id.fit(docs.where(~held_out)).identify()
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id",
        "held_out",
        col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.cross_entropy",
        "guess.rejected",
    )


def cluster_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return JaccardJoin(width=4, threshold=0.85).components(
        read_table(spark, data_dir, "documents")
    )


def find_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, a digest of its entity spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    sanitised = Sanitiser().sanitise(read_table(spark, data_dir, "documents"))
    return sanitised.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(filter_spans(*PATTERNS, TERM)).alias("spans"),
    )


def summarize_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )
