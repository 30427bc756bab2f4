"""Executor-side NumPy and Arrow helpers for ragged arrays, word tokenization and hashing.

A ragged array is a pair of flat ``values`` and ``offsets``; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Process texts in slices of about this size to bound the size of intermediate arrays.
SLICE_BYTES = 2 << 20

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split an array into runs of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], boundaries, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into one binary value per row to avoid per-element serialization in Spark."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a ragged array. The column must not contain nulls."""
    array = to_contiguous_array(column.cast(pa.large_binary()))
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices holding about ``SLICE_BYTES`` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES).tolist()
    ):
        yield slice(start, stop)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = first * ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def reduce_windows(
    values: np.ndarray, n: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``n`` values by repeated doubling. The halves may overlap in the last step."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute the hash of each n-gram from the hashes of its elements."""
    return reduce_windows(hashes, n, chain_hashes)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, dictionary-encoded as a ragged array of indices into ``vocabulary``.

    This lets per-word operations run once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize on ASCII whitespace, treating null texts as empty."""
        token_lists = pc.ascii_split_whitespace(
            to_contiguous_array(texts).fill_null("")
        )
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the start positions of n-grams that do not cross a text boundary."""
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        return np.flatnonzero(np.arange(n, len(self.codes) + n) <= text_ends)

    def joined(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Join the words in each ``[start, stop)`` range with single spaces."""
        offsets = lengths_to_offsets(stops - starts)
        positions = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], stops - starts
        )
        words = self.vocabulary.cast(pa.string()).take(self.codes[positions])
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " "
        )
