"""Tests that sequence packing round-trips token IDs exactly and respects all limits."""

import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spinledger.llm.packing import (
    PackingLimits,
    pack_examples,
    place_pieces,
    build_sequences,
)
from spinledger.llm.queries import summarize_packed_pieces, read_table
from spinledger.llm.tokenization import Vocabulary
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, generate_text
from tests.support import collect_sorted

FRAGMENTS = [*" \n\t\0\u00a0\u2003\x1f\x85'1é😀.", "  ", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k")


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return vocabulary.encoder(), replace(vocabulary, ranks={}).encoder()


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
    )
)
@example(texts=["x" + " " * 150_000 + "x y"])
def test_both_encoders_match_reference_tokenizer(encoders, ids_of, texts):
    for encode in encoders:
        encoded = encode(pa.array(texts, pa.string()))
        rows = [encoded.values[encoded.span(row)].tolist() for row in range(len(texts))]
        assert rows == list(map(ids_of, texts))


def summarize_sequences(pieces, sizes, prompt_sizes):
    """Count tokens, segments and loss tokens per sequence; assert no gaps in examples or sequences."""
    placed_tokens = np.zeros(len(sizes), int)
    sequence_totals = defaultdict(lambda: np.zeros(3, int))
    for example_index, start, length, _, _ in sorted(pieces):
        assert start == placed_tokens[example_index] and length > 0
        placed_tokens[example_index] += length
    assert placed_tokens.tolist() == list(sizes)
    for example_index, start, length, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[3:]
    ):
        assert offset == sequence_totals[sequence_id][0]
        sequence_totals[sequence_id] += (
            length,
            1,
            np.clip(start + length - prompt_sizes[example_index], 0, length),
        )
    return np.array(list(sequence_totals.values()))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 90), st.integers(1, 90)), min_size=1, max_size=30
    ),
    st.builds(
        PackingLimits,
        st.integers(1, 64),
        st.integers(1, 5),
        st.none() | st.integers(1, 80),
        st.none() | st.integers(0, 9),
    ),
)
def test_every_token_is_placed_once_within_all_limits(examples, limits):
    prompt_sizes, answer_sizes = np.array(examples).T
    pieces = list(place_pieces(prompt_sizes + answer_sizes, prompt_sizes, limits))
    assert (
        summarize_sequences(pieces, prompt_sizes + answer_sizes, prompt_sizes)
        <= limits.capacity
    ).all()
    if limits.max_padding is None:
        fits_in_sequence = (prompt_sizes + answer_sizes <= limits.tokens) & (
            answer_sizes <= limits.capacity[2]
        )
        assert all(
            start == 0
            for example_index, start, *_ in pieces
            if fits_in_sequence[example_index]
        )


def test_long_prompts_are_paired_with_long_answers():
    sizes = np.full(20, 50)
    prompt_sizes = np.array([45] * 10 + [5] * 10)
    pieces = list(
        place_pieces(
            sizes, prompt_sizes, PackingLimits(tokens=100, segments=2, loss_tokens=50)
        )
    )
    assert (
        summarize_sequences(pieces, sizes, prompt_sizes).tolist() == [[100, 2, 50]] * 10
    )


def test_sequences_round_trip_prompts_answers_and_loss_masks(spark, vocabulary, ids_of):
    # Synthetic instructions and answers.
    texts = [
        *BLANK_TEXTS,
        generate_text(0, 30_000),
        *[generate_text(n, n) for n in range(40)],
    ]
    rows = [
        (n, text, generate_text(-n, 3 * n % 50) or None) for n, text in enumerate(texts)
    ]
    limits = PackingLimits(tokens=256, segments=4, loss_tokens=160)

    def pack_documents(docs_df):
        return pack_examples(
            docs_df, vocabulary, 50256, limits, prompt="question", pool_bytes=50_000
        )

    docs_df = make_documents_df(spark, rows, question=pa.string())
    assert collect_sorted(pack_documents(docs_df)) == collect_sorted(
        pack_documents(docs_df.repartition(3))
    )
    tokens_by_doc = defaultdict(dict)
    for _, padded_bytes, segments in build_sequences(
        pack_documents(docs_df), 256, pad_id=7
    ).collect():
        token_ids = np.frombuffer(padded_bytes, "<u4").tolist()
        assert len(token_ids) == 256 and set(
            token_ids[sum(s.length for s in segments) :]
        ) <= {7}
        assert len(segments) <= 4 and sum(s.loss_tokens for s in segments) <= 160
        for s in segments:
            for i in range(s.length):
                tokens_by_doc[s.doc_id][s.start + i] = (
                    token_ids[s.offset + i],
                    i >= s.length - s.loss_tokens,
                )
    for doc_id, text, question in rows:
        expected = [(i, False) for i in ids_of(question)] + [
            (i, True) for i in ids_of(text)
        ]
        assert tokens_by_doc[doc_id] == dict(enumerate([*expected, (50256, True)]))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    pieces_df = pack_examples(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, None)]),
        vocabulary,
        end_id=0,
    )
    actual = collect_sorted(pieces_df, "doc_id", "length", "sequence_id", "offset")
    assert actual == [(None, 1, 0, 4), (1, 2, 0, 0), (1, 2, 0, 2)]
    assert pack_examples(make_documents_df(spark, []), vocabulary, end_id=0).isEmpty()


def test_job_packs_sample_data_with_low_padding(spark, sample_dir, ids_of):
    rows = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    index_by_doc_id = {doc_id: doc_index for doc_index, (doc_id, _) in enumerate(rows)}
    token_ids = [np.array([*ids_of(text), 0], "<u4") for _, text in rows]
    pieces = []
    for piece in summarize_packed_pieces(spark, sample_dir).collect():
        doc_index, start, length = (
            index_by_doc_id[piece.doc_id],
            piece.start,
            piece.length,
        )
        assert piece.doc_tokens == len(token_ids[doc_index])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[doc_index][start : start + length]
        )
        pieces.append((doc_index, start, length, piece.sequence_id, piece.offset))
    sequence_lengths = summarize_sequences(
        pieces, list(map(len, token_ids)), [0] * len(token_ids)
    )[:, 0]
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 0.995 * 1024
