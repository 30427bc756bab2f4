"""Cost-balanced packing of tokenized documents into training sequences.

Attention does not cross document boundaries, so a piece of n tokens costs ``n + n**2 / attention_break_even``, and
sequences of equal length can differ widely in compute time. Pieces are hash-partitioned into pools that fit in
memory. Within each pool they are assigned, longest first, to the lowest-cost sequence with enough capacity.

An input order, such as that of a mixing schedule, can optionally be preserved: pools are then range-partitioned
by that order, and sequence ids follow it.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from comeback.functions.columns import null_to_zero
from comeback.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    text_slices,
    to_binary,
)
from comeback.llm.expressions import null_to_empty
from comeback.llm.frames import (
    DOCUMENT_OVERHEAD,
    add_offsets,
    salt_duplicates,
    compute_partition_count,
    set_default_arrow_batch_size,
    checkpoint_and_cleanup,
    share,
    estimate_text_bytes,
)
from comeback.llm.tokenizing import TOKEN_DTYPE, Encoder
from comeback.operators.relational import broadcast_if_small

# Target bytes of text per pool.
POOL_BYTES = 8 << 20

# For ordered packing: the width of the position ranges used to measure text size, and the ids reserved per pool.
POSITION_RANGE_SIZE = 1024
IDS_PER_POOL = 1 << 32

# The length at which attention costs as much as the rest of a transformer: about six times its hidden size.
ATTENTION_BREAK_EVEN = 6 * 2048

PIECE_SCHEMA = "doc_id LONG, start LONG, doc_tokens LONG, ids BINARY"
PLACED_SCHEMA = f"{PIECE_SCHEMA}, length LONG, sequence_id LONG, offset LONG"


class Placement(NamedTuple):
    """The sequence and offset assigned to ``length`` tokens of a piece, starting at token index ``skipped``."""

    piece: int
    skipped: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    attention_break_even: float = ATTENTION_BREAK_EVEN,
    position: Column | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack all tokens into sequences of at most ``capacity``.

    A document is split if it exceeds ``capacity`` or fits in no sequence, so each pool wastes less than one
    sequence. A null or empty text produces only the end token. Every row is packed, including duplicates
    and rows with null ids. Ties are broken by id and content, so the result is deterministic.
    Other columns are ignored, and empty input gives an empty result.

    If an integer ``position`` is given (null is treated as 0), sequence ids follow its order: pools cover consecutive
    ranges, and sequences within a pool are ordered by their first piece. Gaps and ties of any size are allowed.

    Returns one row per piece: ``doc_id``, ``start`` in its document, ``length``, ``doc_tokens``, the ``ids`` as
    little-endian 32-bit integers, ``sequence_id``, and ``offset`` in that sequence.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least one token")
    set_default_arrow_batch_size(documents.sparkSession)
    order_cols = (
        []
        if position is None
        else [null_to_zero(position.cast("long")).alias("position")]
    )
    texts = documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text"), *order_cols
    )
    encoder = share(documents.sparkSession, Encoder.from_file(tokenizer_path))
    tokenize = partial(_tokenize_and_chunk, encoder, end_id, capacity)
    pieces = salt_duplicates(texts).mapInArrow(
        tokenize, f"{PIECE_SCHEMA}, {'position LONG, ' if order_cols else ''}copy LONG"
    )
    piece_hash = xxhash64(*pieces.columns)
    if order_cols:
        pooled, make_ids = (
            _assign_ordered_pools(pieces, texts, piece_hash),
            _sequential_ids,
        )
    else:
        n_pools = compute_partition_count(estimate_text_bytes(texts), POOL_BYTES)
        pooled, make_ids = pieces.withColumn(
            "pool", pmod(piece_hash, n_pools)
        ), partial(_interleaved_ids, n_pools)
    pools = pooled.drop("copy").groupBy("pool")
    return pools.applyInArrow(
        lambda pool: _pack_pool(pool, make_ids, capacity, attention_break_even),
        PLACED_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per training sequence, with its token ``ids`` and the piece ``lengths`` for attention masking.

    The ids are padded to ``capacity``, unless the token count is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", F.hex("ids").alias("digits")))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    n_pads = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = repeat(lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), n_pads)
    ids = unhex(concat(array_join("pieces.digits", ""), padding))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("lengths"),
        ids.alias("ids"),
    )


def pack_balanced(
    lengths: Sequence[int], capacity: int, attention_break_even: float
) -> Iterator[Placement]:
    """Pack pieces into the fewest sequences, assigning each, longest first, to the lowest-cost sequence it fits."""
    pending = sorted((-length, piece, 0) for piece, length in enumerate(lengths))
    # Two min-heaps: sequences keyed by cost, and sequences too full for an earlier piece keyed by token count.
    cost_heap = [(0.0, sequence, 0) for sequence in range(-(-sum(lengths) // capacity))]
    size_heap = []
    while pending:
        neg_length, piece, skipped = heapq.heappop(pending)
        length = -neg_length
        while size_heap and size_heap[0][0] + length <= capacity:
            heapq.heappush(cost_heap, heapq.heappop(size_heap)[::-1])
        while cost_heap and cost_heap[0][2] + length > capacity:
            heapq.heappush(size_heap, heapq.heappop(cost_heap)[::-1])
        cost, sequence, used = (
            heapq.heappop(cost_heap) if cost_heap else heapq.heappop(size_heap)[::-1]
        )
        placed = min(length, capacity - used)
        yield Placement(piece, skipped, placed, sequence, used)
        if placed < length:
            heapq.heappush(pending, (placed - length, piece, skipped + placed))
        if used + placed < capacity:
            heapq.heappush(
                cost_heap,
                (
                    cost + placed + placed**2 / attention_break_even,
                    sequence,
                    used + placed,
                ),
            )


def _tokenize_and_chunk(
    encoder: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough_cols = batch.drop_columns(["doc_id", "text"]).column_names
        for rows in text_slices(batch["text"]):
            ids, offsets = encoder.value.encode(batch["text"][rows])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_indices = offsets_to_row_indices(piece_offsets)
            starts = capacity * (
                np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "start": starts,
                    "doc_tokens": np.diff(offsets)[doc_indices],
                    "ids": to_binary(
                        ids, np.append(offsets[doc_indices] + starts, len(ids))
                    ),
                    **{
                        name: batch[name][rows].take(doc_indices)
                        for name in passthrough_cols
                    },
                }
            )
        pa.default_memory_pool().release_unused()


def _assign_ordered_pools(
    pieces: DataFrame, texts: DataFrame, piece_hash: Column
) -> DataFrame:
    """Assign a ``pool`` by hashing each piece to a byte offset in its position range, so large ranges span pools."""
    range_id = floor(col("position") / POSITION_RANGE_SIZE)
    range_bytes = F.sum(octet_length("text") + DOCUMENT_OVERHEAD).alias("volume")
    ranges = checkpoint_and_cleanup(
        texts.groupBy(range_id.alias("stretch")).agg(range_bytes)
    )
    range_offsets = broadcast_if_small(
        checkpoint_and_cleanup(add_offsets(ranges, ["stretch"], "volume", "begin")),
        ranges.count(),
    )
    pool = floor((col("begin") + pmod(piece_hash, "volume")) / POOL_BYTES)
    return pieces.join(range_offsets, range_id == col("stretch")).select(
        *pieces.columns, pool.alias("pool")
    )


def _interleaved_ids(n_pools: int, openers: pa.Table) -> np.ndarray:
    return np.arange(openers.num_rows) * n_pools + openers["pool"].to_numpy()


def _sequential_ids(openers: pa.Table) -> np.ndarray:
    ranks = np.argsort(np.argsort(openers["position"].to_numpy(), kind="stable"))
    return openers["pool"].to_numpy() * IDS_PER_POOL + ranks


def _pack_pool(
    pool: pa.Table,
    make_ids: Callable[[pa.Table], np.ndarray],
    capacity: int,
    attention_break_even: float,
) -> pa.Table:
    """Pack one pool's pieces into sequences. ``make_ids`` generates sequence ids from each sequence's first piece."""
    pool = pool.sort_by([(name, "ascending") for name in pool.column_names])
    ids, bounds = from_binary(pool["ids"], TOKEN_DTYPE)
    placements = sorted(
        pack_balanced(np.diff(bounds).tolist(), capacity, attention_break_even)
    )
    pieces, skipped, lengths, sequences, offsets = np.array(placements).T
    first_pieces = pool.drop_columns("ids").take(
        pieces[offsets == 0][np.argsort(sequences[offsets == 0])]
    )
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(pieces),
            "start": pool["start"].to_numpy()[pieces] + skipped,
            "doc_tokens": pool["doc_tokens"].take(pieces),
            "ids": to_binary(ids, lengths_to_offsets(lengths)),
            "length": lengths,
            "sequence_id": make_ids(first_pieces)[sequences],
            "offset": offsets,
        }
    )
