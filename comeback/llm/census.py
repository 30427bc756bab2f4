"""Compute the corpus-wide frequency of each document's fingerprints.

Shuffling one row per fingerprint would move several times the corpus size. Instead, documents are
hash-partitioned into blocks and fingerprints into buckets. Each block emits one packed row per bucket
with its distinct fingerprints (four bytes each) and their counts, and each bucket returns totals only
for fingerprints that occur more than once. This pre-aggregation limits skew: even a very frequent
fingerprint contributes at most one entry per block.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from comeback.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    to_binary,
)
from comeback.llm.frames import (
    salt_duplicates,
    compute_partition_count,
    estimate_text_bytes,
)

# Target bytes of input text per block and per fingerprint bucket. Each is processed in memory.
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 6 << 20

TALLY_SCHEMA = "block LONG, bucket LONG, codes BINARY, counts BINARY"
MAX_COUNT = np.iinfo(np.uint32).max

# Maps a block's fingerprints to their corpus-wide counts.
FrequencyLookup = Callable[[np.ndarray], np.ndarray]


def map_with_frequencies(
    documents: DataFrame,
    fingerprint_fn: Callable[[pa.Table], np.ndarray],
    map_fn: Callable[[pa.Table, FrequencyLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Count the 64-bit hashes from ``fingerprint_fn`` across all blocks, then apply ``map_fn`` to each block.

    ``documents`` must have ``doc_id`` and ``text`` columns. Heavily duplicated rows are salted across all blocks.
    Frequencies are upper bounds and are consistent across blocks: about one fingerprint in 4,000 collides with
    another on both bucket and four-byte code, which merges their counts. A frequency of 1 is exact.
    """
    text_bytes = estimate_text_bytes(documents)
    n_buckets = compute_partition_count(text_bytes, BUCKET_BYTES)
    n_blocks = max(
        compute_partition_count(text_bytes, BLOCK_BYTES),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    salted = salt_duplicates(documents)
    blocks = salted.withColumn(
        "block", pmod(xxhash64(*salted.columns), lit(n_blocks))
    ).drop("copy")

    def count_block(block: pa.Table) -> pa.Table:
        return _count_block_keys(
            block["block"][0].as_py(),
            _build_bucket_keys(fingerprint_fn(block), n_buckets),
        )

    def map_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return map_fn(
            block,
            lambda hashes: _lookup_counts(
                block_counts, _build_bucket_keys(hashes, n_buckets)
            ),
        )

    partial_counts = blocks.groupBy("block").applyInArrow(count_block, TALLY_SCHEMA)
    duplicate_counts = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_duplicate_counts, TALLY_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(duplicate_counts.groupBy("block"))
        .applyInArrow(map_block, schema)
    )


def _build_bucket_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build keys with the bucket in the upper 32 bits and the fingerprint code in the lower 32 bits."""
    return (hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF


def _count_block_keys(block: int, keys: np.ndarray) -> pa.Table:
    keys, counts = np.unique(keys, return_counts=True)
    buckets = (keys >> 32).astype(np.int64)
    offsets = run_offsets(buckets)
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, block),
            "bucket": buckets[offsets[:-1]],
            "codes": to_binary(keys.astype(np.uint32), offsets),
            "counts": to_binary(counts.astype(np.uint32), offsets),
        }
    )


def _aggregate_duplicate_counts(tallies: pa.Table) -> pa.Table:
    """Replace a bucket's per-block counts with corpus-wide totals, dropping codes that occur only once."""
    codes, offsets = from_binary(tallies["codes"], np.uint32)
    counts, _ = from_binary(tallies["counts"], np.uint32)
    _, inverse = np.unique(codes, return_inverse=True)
    totals = np.bincount(inverse, counts).clip(max=MAX_COUNT).astype(np.uint32)[inverse]
    is_duplicate = totals > 1
    offsets = lengths_to_offsets(is_duplicate)[offsets]
    result = tallies.select(["block", "bucket"]).append_column(
        "codes", to_binary(codes[is_duplicate], offsets)
    )
    return result.append_column(
        "counts", to_binary(totals[is_duplicate], offsets)
    ).filter(np.diff(offsets) > 0)


def _lookup_counts(duplicate_counts: pa.Table, keys: np.ndarray) -> np.ndarray:
    if not duplicate_counts.num_rows:
        return np.ones(len(keys), np.uint32)
    duplicate_counts = duplicate_counts.sort_by("bucket")
    codes, offsets = from_binary(duplicate_counts["codes"], np.uint32)
    counts, _ = from_binary(duplicate_counts["counts"], np.uint32)
    sorted_keys = (
        duplicate_counts["bucket"]
        .to_numpy()
        .astype(np.uint64)[offsets_to_row_indices(offsets)]
        << 32
        | codes
    )
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, counts[indices], 1)
