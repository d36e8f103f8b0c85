"""Converts batches of texts to flat NumPy arrays of characters, words or shingles.

Null texts are treated as empty throughout. Words and shingles are represented as 64-bit hashes.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that a chunk's temporary arrays fit in the per-core CPU cache.
CHUNK_BYTES = 2**19

SPACE = ord(" ")
_GAP, _WORD, _MARK = range(3)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def _build_byte_class_table(punct_class: int) -> bytes:
    classes = dict.fromkeys(string.punctuation, punct_class) | dict.fromkeys(
        string.whitespace, _GAP
    )
    return bytes(classes.get(chr(byte), _WORD) for byte in range(256))


# Lookup tables that treat ASCII punctuation as word characters, delimiters or separate tokens.
KEEP_PUNCTUATION = _build_byte_class_table(_WORD)
DROP_PUNCTUATION = _build_byte_class_table(_GAP)
SPLIT_PUNCTUATION = _build_byte_class_table(_MARK)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def ranges(
        cls, starts: np.ndarray | int, sizes: np.ndarray, step: int = 1
    ) -> "Ragged":
        """Build one integer range per row from ``starts``, ``sizes`` and ``step``."""
        bases = starts - (np.cumsum(sizes) - sizes) * step
        values = np.repeat(bases, sizes) + np.arange(0, sizes.sum() * step, step)
        return cls.from_sizes(values, sizes)

    @classmethod
    def stack(cls, parts: Sequence["Ragged"]) -> "Ragged":
        values = np.concatenate([part.values for part in parts])
        return cls.from_sizes(values, np.concatenate([part.sizes for part in parts]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def span(self, row: int) -> slice:
        return slice(self.offsets[row], self.offsets[row + 1])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values.take(indices), np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        indices = Ragged.ranges(starts, self.offsets[rows + 1] - starts)
        return Ragged(self.values[indices.values], indices.offsets)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        is_nonempty = self.sizes > 0
        totals = np.zeros(len(is_nonempty))
        totals[is_nonempty] = np.add.reduceat(
            weights, self.offsets[:-1][is_nonempty], dtype=np.float64
        )
        return totals

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        values = self.values.copy()
        bounds = self.offsets.tolist()
        for start, end in zip(bounds, bounds[1:]):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Ragged(values, self.offsets).where(is_first[:-1]), np.diff(
            np.flatnonzero(is_first)
        )

    def distinct(self) -> "Ragged":
        return self.counted()[0]

    def to_binary(self) -> pa.Array:
        """Serialise each row to a binary value that Spark treats as opaque."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    @classmethod
    def from_binary(cls, column: pa.ChunkedArray, dtype: type) -> "Ragged":
        values = np.frombuffer(b"".join(column.to_pylist()), dtype)
        return cls.from_sizes(
            values, pc.binary_length(column).to_numpy() // values.itemsize
        )


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray, n_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield one or more (row slice, chunk) pairs of about ``n_bytes``, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // n_bytes)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        chunk = texts[start:end].cast(pa.string()).fill_null("")
        is_chunked = isinstance(chunk, pa.ChunkedArray)
        yield slice(start, end), chunk.combine_chunks() if is_chunked else chunk


def _pad_and_concat(texts: pa.Array) -> tuple[bytes, pa.Array]:
    """Pad texts with a space on each side; return the joined UTF-8 bytes and the padded array."""
    padded = pc.binary_join_element_wise("", texts, "", " ")
    size = pc.sum(pc.binary_length(padded), min_count=0).as_py()
    return padded.buffers()[2][:size].to_pybytes() if size else b"", padded


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: pa.Array, punctuation: bytes = KEEP_PUNCTUATION) -> Ragged:
    """Hash each word, preserving order. Words are delimited by ASCII whitespace."""
    data, padded = _pad_and_concat(texts)
    byte_classes = np.frombuffer(data.translate(punctuation), np.uint8)
    in_word = byte_classes == _WORD
    in_token = byte_classes != _GAP
    is_boundary = ~(in_word[1:] & in_word[:-1])
    starts = np.flatnonzero(is_boundary & in_token[1:]) + 1
    lengths = np.flatnonzero(is_boundary & in_token[:-1]) + 1 - starts

    # Words are read in 8-byte blocks; only words longer than that need more than one read.
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = uint64_view[offsets] & _LOW_BYTE_MASKS.take(bytes_left, mode="clip")
        return mix64(blocks + bytes_left.view(np.uint64) * _HASH_MULTIPLIER)

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    tails = Ragged.ranges(
        starts[long_words] + 8, (lengths[long_words] - 1) // 8, step=8
    )
    bytes_left = (
        np.repeat(starts[long_words] + lengths[long_words], tails.sizes) - tails.values
    )
    hashes[long_words] += np.add.reduceat(
        hash_blocks(tails.values, bytes_left), tails.offsets[:-1]
    )
    text_ends = np.cumsum(pc.binary_length(padded).to_numpy())
    return Ragged(hashes, np.searchsorted(starts, np.concatenate([[0], text_ends])))


def flatten_with_padding(
    tokens: Ragged, pad_width: int, pad_value: int
) -> tuple[np.ndarray, Ragged]:
    """Return a flat array with ``pad_width`` padding around each row, and the token positions."""
    starts = tokens.offsets + pad_width * np.arange(1, len(tokens.offsets) + 1)
    positions = Ragged.ranges(starts[:-1], tokens.sizes)
    padded = np.full(starts[-1], pad_value, tokens.values.dtype)
    padded[positions.values] = tokens.values
    return padded, positions


def hash_shingles(tokens: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` words. A shorter text yields one shingle if it has words."""
    padded, _ = flatten_with_padding(tokens, width, 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    starts = tokens.offsets[:-1] + width * np.arange(1, len(tokens.offsets))
    positions = Ragged.ranges(
        starts, np.maximum(tokens.sizes - width + 1, tokens.sizes > 0)
    )
    return Ragged(hashes.take(positions.values), positions.offsets)


def to_code_points(texts: pa.Array, char_filter: Callable[[str], bool]) -> Ragged:
    """Return space-padded lowercase code points, collapsing each filtered-out run to one space."""
    data, padded = _pad_and_concat(texts)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points)
    lowercase_table = np.full(len(counts), SPACE, np.uint32)
    for character in filter(char_filter, map(chr, np.flatnonzero(counts))):
        lowercase_table[ord(character)] = ord(character.lower()[0])
    chars = Ragged.from_sizes(
        lowercase_table.take(code_points), pc.utf8_length(padded).to_numpy()
    )
    mask = chars.values != SPACE
    mask[1:] |= chars.values[:-1] != SPACE
    mask[chars.offsets[:-1]] = True
    return chars.where(mask)


def lookup_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(sorted_keys.take(indices, mode="clip") == keys, indices, -1)
