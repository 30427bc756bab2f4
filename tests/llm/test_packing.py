import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from comeback.llm.packing import assemble_sequences, pack_balanced
from comeback.session import create_small_dataframe
from tests.support import rows


@given(st.lists(st.integers(1, 16), min_size=1, max_size=40))
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(lengths):
    n_sequences = -(-sum(lengths) // 16)
    used_tokens = [0] * n_sequences
    costs = [0.0] * n_sequences
    remaining = list(lengths)
    for chunk_id, start, length, sequence_id, offset in pack_balanced(lengths, 16, 4):
        feasible_costs = [
            cost
            for cost, n_tokens in zip(costs, used_tokens, strict=True)
            if n_tokens + remaining[chunk_id] <= 16
        ]
        assert (
            remaining[chunk_id] == max(remaining)
            and start == lengths[chunk_id] - remaining[chunk_id]
            and offset == used_tokens[sequence_id]
        )
        assert (
            (length, costs[sequence_id]) == (remaining[chunk_id], min(feasible_costs))
            if feasible_costs
            else length == 16 - min(used_tokens)
        )
        remaining[chunk_id] -= length
        used_tokens[sequence_id] += length
        costs[sequence_id] += length + length**2 / 4
    assert not any(remaining) and max(used_tokens) <= 16


def test_pads_sequences_unless_length_is_power_of_two(spark):
    chunks = [(0, 1, [8, 9]), (0, 0, [7]), (1, 0, [1, 2, 3, 4])]
    records = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in chunks
    ]
    chunks_df = create_small_dataframe(
        spark, records, "sequence_id LONG, offset LONG, length LONG, ids BINARY"
    )
    actual = rows(assemble_sequences(chunks_df, capacity=6, pad_id=5), "lengths", "ids")
    assert [
        (lengths, np.frombuffer(ids, "<u4").tolist()) for lengths, ids in actual
    ] == [
        ([1, 2], [7, 8, 9, 5, 5, 5]),
        ([4], [1, 2, 3, 4]),
    ]
