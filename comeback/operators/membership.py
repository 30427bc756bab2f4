"""Filter a log to a cohort's rows ahead of any sort.

A small cohort is broadcast directly. A larger one is replaced by a blocked Bloom filter sized from its row
count, at one or two bytes per row, so the false positive rate does not grow with the cohort. The filter is
broadcast up to a fixed size. Above that it is applied with a shuffle hash join, which also avoids a sort.
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from comeback.config import KEY_COLUMNS
from comeback.operators.relational import is_broadcastable
from comeback.session import CountedDataFrame

# Each filter block has one 64-bit word per hash, and each of its cohort rows sets one bit in every word.
ROWS_PER_BLOCK = 32

# The false positive rate is 0.1% with eight hashes and 3% with four.
MOST_HASHES, FEWEST_HASHES = 8, 4

# 64 MB, enough for 67 million cohort rows.
MAX_BROADCAST_WORDS = 2**23


class FilterShape(NamedTuple):
    """The dimensions of a cohort's Bloom filter."""

    n_blocks: int
    n_hashes: int

    @classmethod
    def for_cohort(cls, n_rows: int) -> "FilterShape":
        """Use as many hashes as fit in a broadcast, or the maximum if even the minimum would not fit."""
        n_blocks = n_rows // ROWS_PER_BLOCK + 1
        max_broadcast_hashes = min(MOST_HASHES, MAX_BROADCAST_WORDS // n_blocks)
        return cls(
            n_blocks,
            (
                max_broadcast_hashes
                if max_broadcast_hashes >= FEWEST_HASHES
                else MOST_HASHES
            ),
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the filter is small enough to broadcast."""
        return self.n_blocks * self.n_hashes <= MAX_BROADCAST_WORDS


def prefilter_to_cohort(log_df: DataFrame, cohort: CountedDataFrame) -> DataFrame:
    """Filter a log on the cohort key, with a false positive rate of at most a few percent.

    This is sufficient before an aggregation whose result is joined back to the cohort.
    """
    if is_broadcastable(cohort.size):
        return log_df.join(
            broadcast(cohort.rows.select(KEY_COLUMNS)), KEY_COLUMNS, "left_semi"
        )
    shape = FilterShape.for_cohort(cohort.size)
    key_hash = xxhash64(*KEY_COLUMNS)
    block_index = pmod(xxhash64(key_hash), lit(shape.n_blocks))
    bit_positions = {
        f"_word_{n}": shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(shape.n_hashes)
    }

    def aggregate_word(name: str) -> Column:
        return bit_or(
            call_function("shiftleft", lit(1).cast("long"), bit_positions[name])
        ).alias(name)

    bloom_filter = cohort.rows.groupBy(block_index.alias("_block")).agg(
        *map(aggregate_word, bit_positions)
    )
    all_bits_set = reduce(
        operator.and_,
        (getbit(name, bit).eqNullSafe(1) for name, bit in bit_positions.items()),
    )
    bloom_filter = bloom_filter.hint(
        "broadcast" if shape.fits_broadcast else "shuffle_hash"
    )
    return log_df.join(
        bloom_filter, (block_index == col("_block")) & all_bits_set, "left_semi"
    )


def restrict_to_cohort(log_df: DataFrame, cohort: CountedDataFrame) -> DataFrame:
    """Filter a log on the cohort key, with no false positives."""
    candidates_df = prefilter_to_cohort(log_df, cohort)
    return (
        candidates_df
        if is_broadcastable(cohort.size)
        else candidates_df.join(cohort.rows, KEY_COLUMNS, "left_semi")
    )
