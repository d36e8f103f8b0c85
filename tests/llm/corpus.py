"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id digest size token row bucket block pool score count term spans key identity folded "
    "text_hash calibrates _salt prompt start kept"
).split()

BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c "]


def generate_text(seed, n_words, syllables="ka lo mi ne su ta ri po de va zu fe"):
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark, rows, **column_types):
    columns = list(zip(*rows)) or [[] for _ in column_types]
    arrays = [
        pa.array(column, dtype) for column, dtype in zip(columns, column_types.values())
    ]
    return spark.createDataFrame(pa.table(arrays, list(column_types)))


def make_documents_df(spark, rows, **extra_types):
    """Build a ``(doc_id, text, ...)`` DataFrame, plus columns that collide with the operators'."""
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string(), **extra_types)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def sort_rows(rows):
    """Sort tuples in the same order as ``collect_sorted``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
