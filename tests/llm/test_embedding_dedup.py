from collections import Counter

import numpy as np
import pytest

from comeback.llm import embedding_dedup
from comeback.llm.embedding_dedup import Passes, cluster_similar_vectors
from comeback.llm.sketches import (
    Sketcher,
    hamming_distance_bound,
    hamming_distances,
    sketch,
    normalize_vectors,
)
from comeback.session import create_small_dataframe
from tests.llm.support import groups, add_conflicting_columns
from tests.support import rows

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def make_vector_at_cosine(vector, cosine, rng):
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector / (vector @ vector) * vector
    return (
        cosine * vector / np.linalg.norm(vector)
        + (1 - cosine**2) ** 0.5 * orthogonal / np.linalg.norm(orthogonal)
    ).tolist()


def generate_clustered_vectors(n_vectors, rng, n_directions=1):
    """Generate unit vectors with no near-duplicates and a within-cluster cosine similarity of about 0.8."""
    directions = normalize_vectors(rng.standard_normal((n_directions, 64)))[
        np.arange(n_vectors) % n_directions
    ]
    return normalize_vectors(
        0.8**0.5 * directions + 0.2**0.5 * rng.standard_normal((n_vectors, 64)) / 8
    )


def test_links_match_brute_force_when_cluster_spans_many_windows(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "MAX_RUN", 40)
    monkeypatch.setattr(embedding_dedup, "STRETCH_BITS", 2)
    rng = np.random.default_rng(1)
    centers = rng.standard_normal((60, 24))
    vectors = [
        *centers.tolist(),
        *(make_vector_at_cosine(centers[0], 0.98, rng) for _ in range(130)),
        *(make_vector_at_cosine(center, 0.950001, rng) for center in centers[1:30]),
        *(make_vector_at_cosine(center, 0.949999, rng) for center in centers[30:]),
        *[centers[1].tolist()] * 20,
        *([3.0, 4.0], [0.3, 0.4], [3.0, 4.0, 0.0], [-3.0, -4.0]),
    ]
    valid_records = [*enumerate(vectors), (5, vectors[5]), (None, vectors[6])]
    records = [*valid_records, *enumerate(EDGE_CASE_VECTORS * 2, start=1000)]
    unit_vectors = [
        np.array(vector) / np.linalg.norm(vector) for _, vector in valid_records
    ]

    def is_similar(i, j):
        comparable = max(i, j) < len(unit_vectors) and len(unit_vectors[i]) == len(
            unit_vectors[j]
        )
        return comparable and unit_vectors[i] @ unit_vectors[j] >= 0.95

    ids = [vec_id for vec_id, _ in records]
    clusters_df = cluster_similar_vectors(
        add_conflicting_columns(
            create_small_dataframe(spark, records, SCHEMA), "digest", "pass", "kept"
        ),
        window=16,
    )
    assert Counter(
        rows(clusters_df, "vec_id", "n_links", "component_id", "kept")
    ) == Counter(
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (n_links, component_id) in zip(
            ids, groups(ids, is_similar), strict=True
        )
    )


def test_exact_comparison_is_limited_to_vectors_with_similar_sketches(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((3000, 64))
    vectors = [
        *base_vectors.tolist(),
        *(make_vector_at_cosine(vector, 0.951, rng) for vector in base_vectors[:50]),
    ]
    candidate_counts = []
    original_places = embedding_dedup._places
    monkeypatch.setattr(
        embedding_dedup,
        "_places",
        lambda df, *args: candidate_counts.append(df.count())
        or original_places(df, *args),
    )
    duplicates_df = cluster_similar_vectors(
        create_small_dataframe(spark, enumerate(vectors), SCHEMA), window=16
    ).filter("NOT kept")
    assert sorted(rows(duplicates_df, "vec_id", "component_id")) == [
        (3000 + n, n) for n in range(50)
    ]
    assert 100 <= sum(candidate_counts) < 110


def test_hamming_distance_bound_matches_false_negative_rate():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((2000, 64))
    neighbors = np.array(
        [make_vector_at_cosine(vector, 0.95, rng) for vector in vectors]
    )
    distances = hamming_distances(sketch(vectors, 0), sketch(neighbors, 0)).diagonal()
    assert 0.04 < (distances > hamming_distance_bound(0.95, 0.1)).mean() < 0.12
    assert distances.max() <= hamming_distance_bound(0.95, 1e-5) < 64
    assert hamming_distance_bound(1.0, 1e-5) == 0


@pytest.mark.parametrize("n_directions", [1, 3])
def test_bucket_sizes_stay_near_window_size_for_clustered_vectors(n_directions):
    vectors = generate_clustered_vectors(80_000, np.random.default_rng(4), n_directions)
    for n_vectors in (5000, 20_000, 80_000):
        passes = Passes.for_recall(n_vectors, 0.95, 256, 0.999, 0, [vectors[:1000]])
        signatures = (
            passes.signatures(vectors[:n_vectors], pass_index)
            for pass_index in range(20)
        )
        shift = embedding_dedup.SIGNATURE_BITS - passes.leading_bits
        bucket_sizes = np.concatenate(
            [
                np.unique(signature >> shift, return_counts=True)[1]
                for signature in signatures
            ]
        )
        assert bucket_sizes @ bucket_sizes / bucket_sizes.sum() < 3 * 256


def test_anisotropic_vectors_have_high_recall_and_few_false_candidates(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    base_vectors = generate_clustered_vectors(5000, rng)
    originals = [*base_vectors[:199], base_vectors.mean(axis=0)]
    vectors = np.array(
        [
            *base_vectors,
            originals[-1],
            *(make_vector_at_cosine(vector, 0.9501, rng) for vector in originals),
        ]
    )
    candidate_counts = []
    original_places = embedding_dedup._places
    monkeypatch.setattr(
        embedding_dedup,
        "_places",
        lambda df, *args: candidate_counts.append(df.count())
        or original_places(df, *args),
    )
    actual = rows(
        cluster_similar_vectors(
            create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
        ),
        "vec_id",
        "n_links",
    )
    n_links = np.array(actual)[:, 1]
    expected = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95).sum(
        axis=1
    ) - 1
    assert (n_links <= expected).all() and n_links.sum() >= 0.99 * expected.sum() >= 396
    assert sum(candidate_counts) < 1.5 * np.count_nonzero(expected)


@pytest.mark.parametrize("fitted_elsewhere", [False, True])
def test_centering_does_not_increase_false_negative_rate(fitted_elsewhere):
    rng = np.random.default_rng(6)
    vectors = generate_clustered_vectors(1000, rng)
    sketcher = Sketcher.fit(
        [generate_clustered_vectors(100, rng) if fitted_elsewhere else vectors],
        0.95,
        0.05,
        0,
    )
    neighbors = np.array(
        [make_vector_at_cosine(vector, 0.95, rng) for vector in vectors]
    )
    (sketches, radii), (neighbor_sketches, neighbor_radii) = sketcher.sketch(
        vectors
    ), sketcher.sketch(neighbors)
    assert (
        sketcher.may_be_close(
            hamming_distances(sketches, neighbor_sketches), radii, neighbor_radii
        )
        .diagonal()
        .mean()
        > 0.93
    )


def test_extreme_magnitude_vectors_are_compared_by_direction(spark):
    df = create_small_dataframe(
        spark, [(1, [3e300, 4e300]), (2, [3e-300, 4e-300])], SCHEMA
    )
    assert rows(cluster_similar_vectors(df), "vec_id", "component_id") == [
        (1, 1),
        (2, 1),
    ]


def test_pass_count_scales_with_input_size_to_maintain_recall():
    small, large = (
        Passes.for_recall(n_vectors, 0.95, 256, 0.999, 0)
        for n_vectors in (10**4, 10**9)
    )
    assert small.count < large.count < 100 and small.leading_bits < large.leading_bits


def test_handles_empty_input(spark):
    assert (
        rows(cluster_similar_vectors(create_small_dataframe(spark, [], SCHEMA))) == []
    )
