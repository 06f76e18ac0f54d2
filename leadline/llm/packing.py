"""Sequence packing that minimizes padding and balances attention cost across training sequences.

With attention masked between documents, a piece of n tokens costs a * n + b * n^2. Pieces are assigned
greedily, longest first, to the lowest-cost sequence with enough remaining capacity.

The algorithm is sequential, so it runs on shards of a few million tokens. Pieces are hash-partitioned
across shards, so neither a dominant source nor a very long document causes skew. Texts are tokenized
once, and their token ids are shuffled once.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from leadline.llm.arrays import binary_array, group_indices, concat_ranges
from leadline.llm.shipping import CachedBroadcast
from leadline.llm.text import iter_chunks, select_id_and_text
from leadline.llm.tokens import Encoder

_ROW_BYTES = 256
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, twin long, ids binary"
)
_PACKED_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence layout and cost model settings for packing."""

    end_id: int
    """End-of-document token id, appended to every document."""
    capacity: int = 2048
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / 6144
    """The default suits a hidden size of 1024, where attention costs as much as the rest at 6144 tokens."""
    slack: float = 0.005
    """Fraction of capacity budgeted for padding, so that fewer pieces must be split to fit."""
    shard_bytes: int = 8 << 20
    """Approximate bytes of text per shard."""

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 0 <= self.slack < 1:
            raise ValueError(f"capacity must be positive and slack below 1: {self}")

    def cost(self, length: int | Column) -> float | Column:
        """Return the estimated compute cost of a piece of `length` tokens."""
        return self.linear_cost * length + self.quadratic_cost * length * length


class Placement(NamedTuple):
    """The target sequence and offset for `length` tokens of a piece, starting at token index `skipped`."""

    piece: int
    skipped: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str | Path, packing: PackingConfig
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    `start` and `length` locate the piece within the `doc_tokens` tokens of `doc_id`, including the end
    token. `sequence_id` and `offset` locate it in its sequence, which has no gaps. `ids` holds its token
    ids as little-endian uint32 values, and `cost` is its estimated cost.

    Every token belongs to exactly one piece, regardless of text length. A null or empty text yields only
    the end token. Every row is packed, including duplicates and rows with a null `doc_id`. Ties in length
    are broken by `doc_id`. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs)
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + _ROW_BYTES)).first()[0] or 1
    )
    encoder = Encoder(tokenizer_path)
    id_type = (
        "<u2" if max(encoder.vocabulary_size - 1, packing.end_id) < 2**16 else "<u4"
    )
    tokenize = partial(
        _tokenize_and_split,
        CachedBroadcast(docs.sparkSession, encoder),
        packing,
        id_type,
    )
    shard = pmod(
        xxhash64("doc_id", "start", "twin", "ids"),
        math.ceil(total_bytes / packing.shard_bytes),
    )

    def pack_shard(pieces: pa.Table) -> pa.Table:
        return _pack_shard(pieces, packing, id_type)

    by_shard = (
        texts.mapInArrow(tokenize, _PIECES_SCHEMA)
        .withColumn("shard", shard)
        .groupBy("shard")
    )
    return by_shard.applyInArrow(pack_shard, _PACKED_SCHEMA).withColumn(
        "cost", packing.cost(col("length"))
    )


def assign_to_sequences(
    lengths: Sequence[int], packing: PackingConfig
) -> list[Placement]:
    """Assign each piece to the lowest-cost sequence that fits it. `lengths` must be in descending order.

    Only as many sequences are allocated as the tokens and slack require. The few pieces that fit nowhere
    are split across the largest remaining gaps at the end, which avoids opening half-empty sequences.
    """
    num_sequences = math.ceil(sum(lengths) / (packing.capacity * (1 - packing.slack)))
    free_space = [packing.capacity] * num_sequences
    costs = [0.0] * num_sequences
    placements, unplaced = [], []
    # A sequence stays in the free-space max-heap until the current piece fits, then moves to the cost min-heap.
    space_heap, cost_heap = [
        (-space, sequence) for sequence, space in enumerate(free_space)
    ], []

    def place_piece(piece: int, start: int, length: int, sequence: int) -> None:
        placements.append(
            Placement(
                piece, start, length, sequence, packing.capacity - free_space[sequence]
            )
        )
        free_space[sequence] -= length
        costs[sequence] += packing.cost(length)
        heapq.heappush(space_heap, (-free_space[sequence], sequence))

    for piece, length in enumerate(lengths):
        while space_heap and -space_heap[0][0] >= length:
            _, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        if cost_heap:
            place_piece(piece, 0, length, heapq.heappop(cost_heap)[1])
        else:
            unplaced.append(piece)

    space_heap = sorted((-space, sequence) for sequence, space in enumerate(free_space))
    for piece in unplaced:
        start = 0
        while start < lengths[piece]:
            _, sequence = heapq.heappop(space_heap)
            length = min(free_space[sequence], lengths[piece] - start)
            place_piece(piece, start, length, sequence)
            start += length
    return placements


def _tokenize_and_split(
    encoder: CachedBroadcast[Encoder],
    packing: PackingConfig,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split at the sequence capacity. `twin` salts a task's duplicate rows to spread them over shards."""
    occurrences: Counter = Counter()
    for chunk in iter_chunks(batches):
        salts = []
        for doc_id, text in zip(chunk["doc_id"].to_pylist(), chunk["text"]):
            row_key = doc_id, zlib.crc32(text.as_buffer())
            salts.append(occurrences[row_key])
            occurrences[row_key] += 1
        token_ids, token_counts = encoder.value.encode(chunk["text"])
        token_ids = np.insert(token_ids, np.cumsum(token_counts), packing.end_id)
        token_counts = token_counts + 1
        piece_counts = -(-token_counts // packing.capacity)
        doc_indices = group_indices(piece_counts)
        starts = concat_ranges(0, piece_counts) * packing.capacity
        lengths = np.minimum(token_counts[doc_indices] - starts, packing.capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "twin": np.array(salts)[doc_indices],
                "ids": binary_array(token_ids.astype(id_type), lengths),
            }
        )


def _pack_shard(pieces: pa.Table, packing: PackingConfig, id_type: str) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    pieces = pieces.sort_by([("length", "descending"), *tiebreakers])
    placements = assign_to_sequences(pieces["length"].to_pylist(), packing)
    placements.sort(key=lambda p: (p.sequence, p.offset))
    token_ids = [np.frombuffer(buffer, id_type) for buffer in pieces["ids"].to_pylist()]
    token_ids = np.concatenate(
        [token_ids[p.piece][p.skipped : p.skipped + p.length] for p in placements],
        dtype="<u4",
    )
    piece_indices, slice_starts, lengths, sequences, offsets = np.array(placements).T
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(piece_indices),
            "start": pieces["start"].to_numpy()[piece_indices] + slice_starts,
            "length": lengths,
            "doc_tokens": pieces["doc_tokens"].take(piece_indices),
            "sequence_id": (pieces["shard"][0].as_py() << 32) + sequences,
            "offset": offsets,
            "ids": binary_array(token_ids, lengths),
        }
    )
