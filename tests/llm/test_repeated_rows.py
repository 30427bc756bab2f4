"""Skew handling when a row, including its id, has more duplicates than a single task can hold."""

from collections import Counter

import numpy as np
import pyarrow as pa

from comeback.llm import census
from comeback.llm.frames import salt_duplicates
from comeback.llm.jaccard_join import cluster_documents_with_link_counts
from comeback.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import documents, generate_text
from tests.support import rows

ROWS_WITH_DUPLICATES = (
    [(1, generate_text(1, 40))] * 500
    + [(None, None)] * 300
    + [(1, "other"), (2, "twice"), (2, "twice")]
)


def test_salts_only_rows_with_skewed_ids(spark):
    salted_df = salt_duplicates(
        documents(spark, ROWS_WITH_DUPLICATES).select("doc_id", "text")
    )
    expected_salts = [*range(500), *range(300), 0, 0, 0]
    assert Counter(rows(salted_df)) == Counter(
        (*row, salt)
        for row, salt in zip(ROWS_WITH_DUPLICATES, expected_salts, strict=True)
    )


def test_map_with_frequencies_distributes_duplicates_across_blocks(
    spark, many_partitions
):
    block_sizes_df = census.map_with_frequencies(
        documents(spark, ROWS_WITH_DUPLICATES).select("doc_id", "text"),
        lambda block: np.zeros(block.num_rows, np.uint64),
        lambda block, _: pa.table({"n_rows": [block.num_rows]}),
        "n_rows LONG",
    )
    sizes = [n_rows for (n_rows,) in rows(block_sizes_df)]
    assert sum(sizes) == len(ROWS_WITH_DUPLICATES) and max(sizes) < 150


def test_deduplication_returns_one_result_per_input_row(spark):
    corpus_df = documents(spark, ROWS_WITH_DUPLICATES)
    link_counts = Counter(
        rows(cluster_documents_with_link_counts(corpus_df), "doc_id", "n_links")
    )
    assert link_counts == {(1, 499): 500, (None, 0): 300, (1, 0): 1, (2, 1): 2}
    removed_counts = Counter(
        rows(remove_duplicate_substrings(corpus_df), "doc_id", "n_removed")
    )
    assert removed_counts == {(1, 40): 500, (None, 0): 300, (1, 0): 1, (2, 0): 2}
