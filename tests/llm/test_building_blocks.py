import random
from collections import Counter
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from comeback.llm.arrays import (
    Words,
    from_binary,
    hash_ngrams,
    lengths_to_offsets,
    to_binary,
)
from comeback.llm.components import connected_components
from comeback.llm.expressions import merge_spans, prefix_scan
from comeback.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    add_offsets,
    bounded_sample,
    checkpoint_and_cleanup,
)
from comeback.session import create_small_dataframe
from tests.llm.support import words
from tests.support import rows


@given(st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0abé")))
def test_words_are_split_on_ascii_whitespace_only(texts):
    split = Words.split(pa.array(texts, pa.string()))
    assert split.joined(split.offsets[:-1], split.offsets[1:]).to_pylist() == [
        " ".join(words(text)) for text in texts
    ]


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 12))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(letters, n):
    hashes = hash_ngrams(
        Words.split(pa.array([" ".join(letters)])).hashes(), n
    ).tolist()
    ngrams = [
        tuple(letters[start : start + n]) for start in range(len(letters) - n + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


def test_from_binary_decodes_sliced_column():
    column = to_binary(np.arange(6, dtype=np.uint32), lengths_to_offsets([2, 0, 3, 1]))
    values, offsets = from_binary(column[1:3], np.uint32)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])


def test_prefix_scan_computes_running_sums_for_varying_lengths(spark):
    arrays = [list(range(1, length + 1)) for length in range(20)]
    result = create_small_dataframe(spark, zip(arrays), "numbers ARRAY<INT>").select(
        prefix_scan(col("numbers"), add)
    )
    assert rows(result) == [(list(accumulate(numbers)),) for numbers in arrays]


def test_merge_spans_handles_nested_adjacent_and_disjoint_spans(spark):
    input_spans = [[], [(20, 21), (0, 9), (2, 3), (9, 11), (5, 7), (12, 13)]]
    df = create_small_dataframe(
        spark, zip(input_spans), "spans ARRAY<STRUCT<start: INT, end: INT>>"
    )
    assert rows(df.select(merge_spans(col("spans")))) == [
        ([],),
        ([(0, 11), (12, 13), (20, 21)],),
    ]


def test_offsets_accumulate_across_range_partitions(spark, many_partitions):
    df = spark.range(500).select("id", (col("id") % 7).alias("size")).repartition(4)
    expected = list(
        zip(
            range(500),
            accumulate((number % 7 for number in range(500)), initial=0),
            strict=False,
        )
    )
    assert rows(add_offsets(df, ["id"], "size", "offset"), "id", "offset") == expected


def test_bounded_sample_caps_large_groups_and_preserves_small_groups(spark):
    df = spark.range(3000).select(
        col("id").alias("doc_id"), when(col("id") >= 7, "hot").alias("lang")
    )
    sample = rows(bounded_sample(df, 40, per="lang"))
    assert Counter(lang for _, lang in sample) == {"hot": 40, None: 7}
    assert sample == rows(bounded_sample(df.repartition(5), 40, per="lang"))


def test_checkpoint_and_cleanup_restores_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    assert checkpoint_and_cleanup(spark.range(9).repartition(2)).count() == 9
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    result = connected_components(
        create_small_dataframe(spark, edges, "one INT, other INT")
    )
    assert rows(result) == [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 130), 200]),
    ]


def test_ungrouped_sample_avoids_join_and_matches_single_group_sample(spark, capsys):
    df = spark.range(3000).select(col("id").alias("doc_id"), lit("en").alias("lang"))
    sample = bounded_sample(df, 40)
    sample.explain()
    assert "Join" not in capsys.readouterr().out
    assert len(rows(sample)) == 40 and rows(sample) == rows(
        bounded_sample(df, 40, per="lang")
    )
