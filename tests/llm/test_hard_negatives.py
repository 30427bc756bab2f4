"""Compare packed inner products and mined triplets with a Python integer reference. All vectors are synthetic."""

import math
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from comeback.llm import hard_negatives
from comeback.llm.hard_negatives import mine_hard_negatives
from comeback.llm.kronecker import LONG, PackedCandidates, norm_upper_bound
from comeback.session import create_small_dataframe
from tests.llm.support import add_conflicting_columns
from tests.support import rows

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>, label STRING"


def inner_product(left, right) -> int:
    return max(
        LONG.min,
        min(LONG.max, sum(int(a) * int(b) for a, b in zip(left, right, strict=True))),
    )


def brute_force_hard_negatives(
    records: list[tuple], anchor_stride: int, k: int = 5, min_percent: int = 80
) -> list[tuple]:
    valid_by_id = {}
    for vec_id, vector, label in records:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            valid_by_id[vec_id] = min(
                valid_by_id.get(vec_id, (label, vector)), (label, vector)
            )
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, (_, vector) in valid_by_id.items()
    }
    triplets = []
    for anchor in (vec_id for vec_id in valid_by_id if vec_id % anchor_stride == 0):
        candidates = [
            candidate
            for candidate in valid_by_id
            if candidate != anchor
            and len(quantized[candidate]) == len(quantized[anchor])
        ]
        scores = {
            candidate: inner_product(quantized[anchor], quantized[candidate])
            for candidate in candidates
        }
        candidates.sort(key=lambda candidate: (-scores[candidate], candidate))
        positives = [
            candidate
            for candidate in candidates
            if valid_by_id[candidate][0] == valid_by_id[anchor][0]
        ]
        for positive in positives[:k]:
            in_band = [
                candidate
                for candidate in candidates
                if min_percent * scores[positive]
                <= 100 * scores[candidate]
                <= 100 * scores[positive]
            ]
            for rank, negative in enumerate(
                [candidate for candidate in in_band if candidate not in positives][:k],
                start=1,
            ):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(0, 6), st.integers(0, 70), st.integers(0, 70))
def test_packed_inner_products_are_exact_at_every_magnitude(
    data, n_dims, anchor_bits, candidate_bits
):
    def draw_matrix(bits: int) -> np.ndarray:
        vector_strategy = st.lists(
            st.integers(-(2**bits), 2**bits).map(float),
            min_size=n_dims,
            max_size=n_dims,
        )
        return np.array(data.draw(st.lists(vector_strategy, min_size=1, max_size=20)))

    anchors = draw_matrix(anchor_bits)
    candidates = draw_matrix(candidate_bits)
    packed = PackedCandidates(candidates, norm_upper_bound(anchors))
    for anchor in anchors:
        assert packed.scores(anchor).tolist() == [
            inner_product(anchor, candidate) for candidate in candidates
        ]


def test_packs_three_unit_vectors_per_machine_word_without_overflow():
    vector = np.full(64, 32.0)
    packed = PackedCandidates(
        np.array([vector, -vector, vector, -vector, 0 * vector]),
        norm_upper_bound(vector[None]),
    )
    assert packed.n_fields == 3 and packed.scores(-vector).tolist() == [
        -65536,
        65536,
        -65536,
        65536,
        0,
    ]


def test_handles_ties_duplicates_and_edge_cases_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 200)
    rng = Random(3)
    records = [
        (n, [rng.randint(-2, 3) / 200 for _ in range(3)], rng.choice("aaabc"))
        for n in range(-20, 200)
    ]
    records += [(n, [0.01, 0.01, 0.01], "ab"[n % 2]) for n in range(200, 300)]
    invalid_vectors = [
        None,
        [None, 1.0, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf, 1.0, 1.0],
        [-math.inf, 1.0, 1.0],
    ]
    edge_case_vectors = [
        [],
        [],
        [],
        [0.0] * 3,
        [1.0],
        [1.0],
        [0.9],
        [1e9, -1e9, 3.0],
        [3e38, 0.0, 0.0],
    ]
    records += [
        (300 + 5 * n, vector, "aab"[n % 3])
        for n, vector in enumerate(edge_case_vectors + invalid_vectors)
    ]
    records += [
        (None, [1.0] * 3, "a"),
        (500, [1.0] * 3, None),
        (505, [0.01] * 3, "lonely"),
    ]
    records += [(5, [0.5] * 3, "z"), *records[:30]]
    embeddings_df = add_conflicting_columns(
        create_small_dataframe(spark, records, SCHEMA).repartition(3),
        "score",
        "bands",
        "is_anchor",
        "place",
    )
    expected = brute_force_hard_negatives(records, 5)
    assert (
        len(expected) > 500
        and rows(mine_hard_negatives(embeddings_df, col("vec_id") % 5 == 0)) == expected
    )


def test_score_band_bounds_are_inclusive(spark):
    scores = {
        1: (100, "a"),
        2: (101, "b"),
        3: (100, "b"),
        4: (80, "b"),
        5: (79, "b"),
        6: (-10, "a"),
        7: (-9, "b"),
    }
    records = [
        (0, [1 / 256], "a"),
        *((n, [score / 256], label) for n, (score, label) in scores.items()),
    ]
    triplets_df = mine_hard_negatives(
        create_small_dataframe(spark, records, SCHEMA), col("vec_id") == 0
    )
    assert rows(triplets_df) == [(0, 1, 1, 3, 100, 100), (0, 1, 2, 4, 100, 80)]


def test_returns_no_triplets_without_anchors_and_rejects_invalid_band(spark):
    for records in ([], [(1, [1.0], "a"), (2, [1.0], "a"), (3, [1.0], "b")]):
        assert (
            rows(
                mine_hard_negatives(
                    create_small_dataframe(spark, records, SCHEMA), col("vec_id") == 0
                )
            )
            == []
        )
    with pytest.raises(ValueError, match="band"):
        mine_hard_negatives(
            create_small_dataframe(spark, [], SCHEMA), lit(True), percent_band=(90, 80)
        )
