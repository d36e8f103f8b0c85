"""Tokenize a task's batch of texts into token IDs."""

import json
import os
from base64 import b64decode
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from spinledger.llm.text import SPACE, Ragged, iter_chunks

# Pre-tokenization pattern that byte-level BPE applies before merging.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows on whitespace runs far longer than this limit.
MAX_FAST_PIECE = 100_000

_SEPARATOR, _SEPARATOR_ID = "\0", 2**31


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition, stored as a string so executors don't need the file.

    If a byte-level BPE vocabulary also provides tiktoken ``ranks``, encoding produces the same IDs
    about ten times faster.
    """

    definition: str
    special: tuple[str, ...]
    ranks: dict[bytes, int]

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load ``<name>.json`` and optional ``<name>.tiktoken`` from ``directory`` or $TOKENIZER_DIR."""
        directory = Path(directory or os.environ["TOKENIZER_DIR"])
        definition = (directory / f"{name}.json").read_text(encoding="utf-8")
        special_tokens = tuple(
            token["content"] for token in json.loads(definition)["added_tokens"]
        )
        ranks_path = directory / f"{name}.tiktoken"
        lines = map(
            bytes.split,
            ranks_path.read_bytes().splitlines() if ranks_path.exists() else [],
        )
        return cls(
            definition,
            special_tokens,
            {b64decode(token): int(rank) for token, rank in lines},
        )

    def encoder(self) -> Callable[[pa.Array | pa.ChunkedArray], Ragged]:
        """Return a batch encoder that adds no special tokens. Null texts produce no token IDs."""
        return _ByteLevelEncoder(self) if self.ranks else _PlainEncoder(self.definition)


def _to_ragged(rows: list[list[int]]) -> Ragged:
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    return Ragged.from_sizes(
        np.fromiter(chain.from_iterable(rows), np.uint32, sizes.sum()), sizes
    )


class _PlainEncoder:
    def __init__(self, definition: str):
        self.definition, self.tokenizer = definition, None

    def ids(self, text: str) -> list[int]:
        self.tokenizer = self.tokenizer or Tokenizer.from_str(self.definition)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __call__(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        encoded_chunks = (
            list(map(self.ids, chunk.to_pylist())) for _, chunk in iter_chunks(texts)
        )
        return Ragged.stack(list(map(_to_ragged, encoded_chunks)))


class _ByteLevelEncoder:
    """Byte-level BPE encoder that encodes each distinct word in a batch once.

    No byte-level token spans a visible character and a following space, so splitting there leaves
    the token IDs unchanged. Words containing a special token fall back to the plain encoder.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.fast = tiktoken.Encoding(
            "byte_level",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={_SEPARATOR: _SEPARATOR_ID},
        )
        self.plain = _PlainEncoder(vocabulary.definition)
        self.special = vocabulary.special

    def __call__(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        text_bytes = Ragged.from_binary(
            texts.cast(pa.binary()).fill_null(b""), np.uint8
        )
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[1:-1] = (text_bytes.values[1:] == SPACE) & (
            text_bytes.values[:-1].view(np.int8) > SPACE
        )
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
        unique_pieces = pieces.dictionary.cast(pa.string())
        token_ids = Ragged.stack(
            [self._encode(chunk) for _, chunk in iter_chunks(unique_pieces)]
        )

        indices = pieces.indices.to_numpy()
        offsets = np.searchsorted(boundaries, text_bytes.offsets)
        parts = []
        for rows, _ in iter_chunks(texts):
            chunk_offsets = offsets[rows.start : rows.stop + 1]
            chunk_tokens = token_ids.take(indices[chunk_offsets[0] : chunk_offsets[-1]])
            parts.append(
                Ragged(
                    chunk_tokens.values,
                    chunk_tokens.offsets[chunk_offsets - chunk_offsets[0]],
                )
            )
        return Ragged.stack(parts)

    def _encode(self, pieces: pa.Array) -> Ragged:
        """Encode all pieces in one call, delimited by an out-of-vocabulary separator token."""
        needs_fallback = pc.greater(pc.binary_length(pieces), MAX_FAST_PIECE)
        for token in (_SEPARATOR, *self.special):
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(pieces, token))
        fast_pieces = pc.if_else(needs_fallback, "", pieces).to_numpy(
            zero_copy_only=False
        )
        encoded = self.fast.encode_to_numpy(
            _SEPARATOR.join([*fast_pieces, ""]), allowed_special="all"
        )
        is_separator = encoded == _SEPARATOR_ID
        ids = Ragged.from_sizes(
            encoded[~is_separator],
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )
        if not needs_fallback.true_count:
            return ids
        rows = np.arange(len(pieces))
        rows[np.asarray(needs_fallback)] = len(pieces) + np.arange(
            needs_fallback.true_count
        )
        return Ragged.stack([ids, self.plain(pieces.filter(needs_fallback))]).take(rows)
