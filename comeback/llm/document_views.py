"""Extract two document feature views for co-training: content (words) and page (layout and metadata).

Each view is a vector of features in [0, 1], quantized to one byte per feature.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, pmod

from comeback.functions.columns import as_column
from comeback.llm.arrays import (
    Words,
    from_binary,
    hash_strings,
    offsets_to_row_indices,
    text_slices,
    to_binary,
)
from comeback.llm.expressions import null_to_empty

WORD_BUCKETS = 767
ENDING_BUCKETS = 256
METADATA_BUCKETS = 64

# Bins in the piecewise-linear encoding of each layout metric, which lets a linear model fit nonlinear effects.
N_BINS = 16

# Byte classes whose frequencies are used as layout features. All other bytes count as regular text.
BYTE_CLASSES = (
    b"\n",
    b" \t",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&|<>{}[]=_/\\@",
)

VIEW_DIMENSIONS = {
    "content": WORD_BUCKETS + ENDING_BUCKETS + 1,
    "page": METADATA_BUCKETS + N_BINS * (len(BYTE_CLASSES) + 2),
}
VIEWS = tuple(VIEW_DIMENSIONS)


def extract_feature_views(
    documents: DataFrame, metadata_columns: Sequence[str]
) -> DataFrame:
    """Return ``doc_id`` and both views for each row. ``metadata_columns`` are categorical, such as the source."""
    buckets = [
        pmod(F.hash(lit(name), as_column(name)), METADATA_BUCKETS)
        for name in metadata_columns
    ]

    @arrow_udf("content BINARY, page BINARY")
    def compute_views(texts: pa.Array, categories: pa.Array) -> pa.Array:
        view_pairs = (
            [
                _extract_content_features(texts[rows]),
                _extract_page_features(texts[rows], categories[rows]),
            ]
            for rows in text_slices(texts)
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(list(map(_serialize_features, pair)), VIEWS)
                for pair in view_pairs
            ]
        )

    with_views = documents.select(
        "doc_id",
        compute_views(null_to_empty("text"), array(*buckets).cast("array<int>")).alias(
            "views"
        ),
    )
    return with_views.select(col("doc_id").cast("long"), "views.*")


def features(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Deserialize a stored view into a feature matrix."""
    return from_binary(rows[view], np.uint8)[0].reshape(
        -1, VIEW_DIMENSIONS[view]
    ) / np.float32(255)


def _serialize_features(matrix: np.ndarray) -> pa.Array:
    return to_binary(
        np.rint(255 * matrix).astype(np.uint8).ravel(),
        matrix.shape[1] * np.arange(len(matrix) + 1),
    )


def _sqrt_bucket_frequencies(
    offsets: np.ndarray, buckets: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the square root of each bucket's relative frequency for each row of a ragged array."""
    counts = np.bincount(
        offsets_to_row_indices(offsets) * n_buckets + buckets,
        minlength=(len(offsets) - 1) * n_buckets,
    )
    return np.sqrt(
        counts.reshape(-1, n_buckets) / np.diff(offsets).clip(min=1)[:, None]
    )


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    """Compute frequency features for hashed words, hashed suffixes and consecutively repeated words."""
    words = Words.split(texts)
    suffixes = pc.utf8_slice_codeunits(words.vocabulary, -2).dictionary_encode()
    word_buckets = (hash_strings(words.vocabulary) % WORD_BUCKETS).astype(np.int64)
    suffix_buckets = (hash_strings(suffixes.dictionary) % ENDING_BUCKETS).astype(
        np.int64
    )[suffixes.indices.to_numpy()]
    is_repeated = np.zeros(len(words.codes), bool)
    bigram_starts = words.gram_starts(2)
    is_repeated[bigram_starts] = (
        words.codes[bigram_starts] == words.codes[bigram_starts + 1]
    )
    return np.hstack(
        [
            _sqrt_bucket_frequencies(
                words.offsets, word_buckets[words.codes], WORD_BUCKETS
            ),
            _sqrt_bucket_frequencies(
                words.offsets, suffix_buckets[words.codes], ENDING_BUCKETS
            ),
            _sqrt_bucket_frequencies(words.offsets, is_repeated, 2)[:, 1:],
        ]
    )


def _extract_page_features(texts: pa.Array, categories: pa.Array) -> np.ndarray:
    """Compute hashed metadata features and binned page size, compression ratio and byte class frequencies."""
    metadata_flags = np.zeros((len(texts), METADATA_BUCKETS))
    np.put_along_axis(
        metadata_flags,
        categories.flatten().to_numpy().reshape(len(texts), -1),
        1,
        axis=1,
    )

    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES, start=1):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = from_binary(texts, np.uint8)
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = np.array(
        [len(compress(text)) for text in texts.cast(pa.binary()).to_pylist()]
    )
    layout_metrics = np.column_stack(
        [
            np.log1p(np.diff(offsets)) / N_BINS,
            compressed_sizes / np.diff(offsets).clip(min=1),
            _sqrt_bucket_frequencies(
                offsets, byte_to_class[data], len(BYTE_CLASSES) + 1
            )[:, 1:],
        ]
    )
    binned_metrics = (N_BINS * layout_metrics[:, :, None] - np.arange(N_BINS)).clip(
        0, 1
    )
    return np.hstack([metadata_flags, binned_metrics.reshape(len(texts), -1)])
