"""Pack documents into training sequences with balanced compute cost.

With attention confined to each document, a sequence costs the sum over its pieces of a linear
term (the feed-forward layers) and a quadratic one (attention). Sequences of equal length can
therefore vary widely in cost, and a training step waits for its slowest sequence.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import binary_array, lengths_to_offsets
from leadloom.llm.frames import (
    assign_balanced_groups,
    select_id_and_text,
    group_round_robin,
    total_text_bytes,
)
from leadloom.llm.tokenizing import broadcast_tokenizer

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)
# Per-row overhead added when sizing pools, so that pools of empty texts stay bounded.
_ROW_BYTES = 32


@dataclass(frozen=True)
class AttentionCost:
    """Estimates the compute cost of a piece from its token count.

    The defaults model a transformer with hidden size 1,024, where attending to 6,144 tokens costs
    as much per token as all other layers combined.
    """

    linear: float = 1.0
    quadratic: float = 1 / 6144

    def __call__(self, tokens):
        return tokens * (self.linear + self.quadratic * tokens)


class Piece(NamedTuple):
    """A document's token slice ``[start, start + length)``, placed at ``offset`` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def assign_pieces(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> Iterator[Piece]:
    """Bin-pack documents of the given lengths into the minimum number of sequences.

    Long documents first fill dedicated sequences. Their remainders and the shorter documents are
    then assigned, longest first, to the lowest-cost sequence with enough space. Any that do not
    fit are split across the remaining gaps, so at most one sequence needs padding.
    """
    num_full, pending = 0, []
    for document, length in enumerate(lengths):
        remainder = length % capacity
        for start in range(0, length - remainder, capacity):
            yield Piece(document, start, capacity, num_full, 0)
            num_full += 1
        if remainder:
            pending.append((document, length - remainder, remainder))
    pending.sort(key=lambda item: -item[2])

    num_needed = -(-sum(length for _, _, length in pending) // capacity)
    # Sequences that can fit the current length are keyed by cost, the others by tokens used.
    cost_heap = [
        (0.0, sequence, 0) for sequence in range(num_full, num_full + num_needed)
    ]
    size_heap, unassigned = [], []
    for document, start, length in pending:
        while size_heap and size_heap[0][0] + length <= capacity:
            used, sequence, load = heapq.heappop(size_heap)
            heapq.heappush(cost_heap, (load, sequence, used))
        if not cost_heap:
            unassigned.append((document, start, length))
            continue
        load, sequence, used = heapq.heappop(cost_heap)
        yield Piece(document, start, length, sequence, used)
        heapq.heappush(size_heap, (used + length, sequence, load + cost(length)))

    gaps = cost_heap + [
        (load, seq, used) for used, seq, load in size_heap if used < capacity
    ]
    gaps.sort(reverse=True)
    for document, start, length in unassigned:
        while length:
            load, sequence, used = gaps.pop()
            piece_length = min(length, capacity - used)
            yield Piece(document, start, piece_length, sequence, used)
            start, length = start + piece_length, length - piece_length
            if used + piece_length < capacity:
                gaps.append((load + cost(piece_length), sequence, used + piece_length))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece, following ``PIECES_SCHEMA``; ``ids`` holds little-endian unsigned
    32-bit integers. Every token belongs to exactly one piece, and a sequence's pieces are
    contiguous. Sequence ids are unique but not consecutive.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, and each pool is
    packed by :func:`assign_pieces` with less than one sequence of padding. This mixes sources and
    duplicates, needs a single shuffle, and makes the result independent of input partitioning.

    Null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are packed
    normally, and identical rows are spread across pools. Documents of equal length are assigned in
    id order. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    num_pools = max(
        1, math.ceil((total_text_bytes(docs) + _ROW_BYTES * docs.count()) / pool_bytes)
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, bounds = tokenizer_bc.value.encoder.encode(
            pool["text"].combine_chunks(), end_id
        )
        doc_lengths = np.diff(bounds)
        # Sorted by document and start, the pieces are consecutive slices of the ids array.
        pieces = sorted(assign_pieces(doc_lengths.tolist(), capacity, cost))
        document, start, length, sequence, offset = np.array(pieces, np.int64).T
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(document),
                "start": start,
                "length": length,
                "doc_tokens": doc_lengths[document],
                "sequence_id": sequence + (pool["pool"][0].as_py() << 32),
                "offset": offset,
                "cost": cost(length.astype(np.float64)),
                "ids": binary_array(ids, lengths_to_offsets(length)),
            }
        )

    pooled_df = assign_balanced_groups(
        select_id_and_text(docs), "doc_id", "pool", num_pools
    )
    return group_round_robin(pooled_df, "pool").applyInArrow(pack_pool, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, piece ``lengths`` and total ``cost``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("cost").alias("cost"))
        .select(
            "sequence_id",
            padded.alias("ids"),
            F.col("parts.length").alias("lengths"),
            "cost",
        )
    )
