"""Pack examples into training sequences using vector bin packing.

Each sequence has three capacity limits: tokens, segments, and tokens that contribute to the loss.
Sequences are filled one at a time, greedily choosing the example whose demand has the largest dot
product with the remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
This pairs prompt-heavy examples with response-heavy ones and spreads out very short examples.

Examples are hash-partitioned into pools of bounded size, and a task tokenises and packs one pool
at a time. The result is therefore deterministic regardless of input partitioning or task retries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from spinledger.llm.frames import block_count, text_or_empty
from spinledger.llm.text import Ragged
from spinledger.llm.tokenization import Vocabulary

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, "
    "offset long, ids binary"
)


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for one sequence.

    By default, an example is split only if it exceeds a whole sequence. If ``max_padding`` is set,
    a sequence that would need more padding than that is filled with a prefix of another example.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int | None = None
    max_padding: int | None = None

    def __post_init__(self):
        if self.capacity.min() < 1:
            raise ValueError("Every limit must be at least 1.")

    @property
    def capacity(self) -> np.ndarray:
        loss_tokens = self.tokens if self.loss_tokens is None else self.loss_tokens
        return np.array([self.tokens, self.segments, loss_tokens])


def pack_examples(
    examples: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
    prompt: str | None = None,
    pool_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Tokenise and pack examples, assigning every token to exactly one piece of one sequence.

    An example consists of the token ids of the optional ``prompt`` column, then those of ``text``,
    then ``end_id``. Prompt tokens are excluded from the loss. Each output row is a piece with its
    example's ``doc_id`` and ``doc_tokens``, its ``start`` and ``length`` within the example, its
    ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit
    integers, of which the last ``loss_tokens`` contribute to the loss. Sequence ids are unique but
    not consecutive.

    Null texts are treated as empty and yield only the end token. Duplicate rows and null ids are
    packed normally, and ties go to the smaller id. Empty input returns no pieces, and other columns
    are ignored.
    """
    prompts = coalesce(col(prompt), lit("")) if prompt else lit("")
    inputs = examples.select(
        col("doc_id").cast("long"),
        prompts.alias("prompt"),
        text_or_empty().alias("text"),
    )
    n_pools = block_count(
        inputs, octet_length("prompt") + octet_length("text"), pool_bytes
    )
    pool_id = pmod(xxhash64("doc_id", "prompt", "text"), lit(n_pools)).cast("int")

    def pack_pool(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "prompt", "text")]
        )
        encode = vocabulary.encoder()
        prompt_ids = encode(rows["prompt"])
        response_ids = encode(rows["text"])
        ids = _concat_prompt_and_response(prompt_ids, response_ids, end_id)
        placements = np.array(list(place_pieces(ids.sizes, prompt_ids.sizes, limits)))
        example, start, length, sequence, offset = np.ascontiguousarray(
            placements[np.lexsort((placements[:, 1], placements[:, 0]))].T
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"].take(example),
                "start": start,
                "length": length,
                "loss_tokens": np.clip(
                    start + length - prompt_ids.sizes[example], 0, length
                ),
                "doc_tokens": ids.sizes[example],
                "sequence_id": (rows["pool"][0].as_py() << 32) + sequence,
                "offset": offset,
                "ids": Ragged.from_sizes(ids.values, length).to_binary(),
            }
        )

    partitioned = inputs.withColumn("pool", pool_id).repartitionById(n_pools, "pool")
    return partitioned.groupBy("pool").applyInArrow(pack_pool, _PIECES_SCHEMA)


def build_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``length`` and ``segments`` in order."""
    piece = struct("offset", "length", "loss_tokens", "doc_id", "start", "ids")
    ordered = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return ordered.select(
        "sequence_id",
        rpad(ids, 4 * length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "segments"
        ),
    )


def _concat_prompt_and_response(
    prompts: Ragged, responses: Ragged, end_id: int
) -> Ragged:
    eos = np.array([end_id], np.uint32)
    parts = [
        part
        for row in range(len(prompts.sizes))
        for part in (
            prompts.values[prompts.span(row)],
            responses.values[responses.span(row)],
            eos,
        )
    ]
    return Ragged.from_sizes(
        np.concatenate(parts, dtype="<u4"), prompts.sizes + responses.sizes + 1
    )


def _longest_fitting_prefix(
    start: int, end: int, prompt_size: int, capacity: np.ndarray
) -> int:
    """Return how many of an example's tokens from ``start`` to ``end`` fit in ``capacity``."""
    return min(end - start, capacity[0], max(prompt_size - start, 0) + capacity[2])


def place_pieces(
    sizes: np.ndarray, prompt_sizes: np.ndarray, limits: PackingLimits
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(example, start, length, sequence, offset)`` for every piece in one pool.

    Oversized examples are first split into the longest chunks that fit. Chunks that reach the token
    limit get their own sequence without a search; the rest are bin-packed.
    """
    capacity, sequence, items = limits.capacity, 0, []
    for example, (size, prompt_size) in enumerate(
        zip(sizes.tolist(), prompt_sizes.tolist())
    ):
        start = 0
        while start < size:
            length = _longest_fitting_prefix(start, size, prompt_size, capacity)
            if length == limits.tokens:
                yield example, start, length, sequence, 0
                sequence += 1
            else:
                items.append((example, start, start + length))
            start += length

    examples, starts, ends = np.array(items, np.int64).reshape(-1, 3).T.copy()
    tokens = (ends - starts).astype(np.float64)
    loss_tokens = np.clip(ends - prompt_sizes[examples], 0, tokens)
    n_unplaced, scale = len(items), 1 / capacity**2
    while n_unplaced:
        remaining = capacity.copy()
        while n_unplaced and remaining[0] and remaining[1]:
            # Every item takes one segment, so that term of the dot product is constant.
            weights = remaining * scale
            fits = (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
            item = np.argmax(
                (tokens * weights[0] + weights[1] + loss_tokens * weights[2]) * fits
            )
            if not fits[item]:
                if limits.max_padding is None or remaining[0] <= limits.max_padding:
                    break
                item = np.argmax(ends - starts)
            example, start = examples[item], starts[item]
            length = _longest_fitting_prefix(
                start, ends[item], prompt_sizes[example], remaining
            )
            if not length:
                break
            yield example, start, length, sequence, limits.tokens - remaining[0]
            piece_loss_tokens = min(
                max(start + length - prompt_sizes[example], 0), length
            )
            remaining -= (length, 1, piece_loss_tokens)
            starts[item] += length
            tokens[item] -= length
            loss_tokens[item] -= piece_loss_tokens
            if starts[item] == ends[item]:
                tokens[item], n_unplaced = limits.tokens + 1, n_unplaced - 1
        sequence += 1
