"""Tests for the nearest-neighbour join against a brute-force search."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from comeback.config import CLEAN_NUMERIC_FEATURES
from comeback.operators.cells import (
    _squared_distances,
    find_cells_in_range,
    partition_space,
    find_nearest_in_cell,
)
from comeback.plans.extracts_sql import USERS
from comeback.plans.preparation import gender_knn_impute_approx
from comeback.plans.preparation_sql import GENDER_KNN_IMPUTE
from tests.support import rows, run_sql

USERS_SCHEMA = "user_id STRING, row_id LONG, gender STRING, read LONG"


@settings(max_examples=200, deadline=None, database=None)
@given(
    arrays(int, (30, 3), elements=st.integers(-3, 6)),
    st.integers(1, 20),
    st.integers(0, 20),
)
def test_finds_all_cells_within_search_radius(points, n_cells, squared_radius):
    points = points.astype(float)
    space = partition_space(points[:20], n_cells)
    containing_cells = find_cells_in_range(
        space, points, np.zeros(len(points))
    ).to_pylist()
    assert all(len(cell_ids) == 1 for cell_ids in containing_cells)
    for point, cells in zip(
        points,
        find_cells_in_range(
            space, points, np.full(len(points), squared_radius)
        ).to_pylist(),
        strict=True,
    ):
        neighbour_indices = np.flatnonzero(
            ((points - point) ** 2).sum(axis=1) <= squared_radius
        )
        assert {containing_cells[i][0] for i in neighbour_indices} <= set(cells)


@pytest.fixture(scope="module")
def crowd():
    """Return query points and donors. A third of each are at the origin, and a few are extreme outliers."""
    rng = np.random.default_rng(3)
    points = rng.geometric(0.4, size=(1500, 5)) - 1
    points[::3] = 0
    points[1::200] *= 3_000_000
    donors = [(f"donor-{i}", point) for i, point in enumerate(points[500:].tolist())]
    return points[:500].tolist(), donors


def rank_donors_by_distance(point, donors) -> list[tuple]:
    return sorted(
        (sum((a - b) ** 2 for a, b in zip(point, donor_point, strict=True)), donor_id)
        for donor_id, donor_point in donors
    )


@pytest.mark.parametrize("offset", [0, 1_100, 500_000, 3_000_000])
def test_cell_search_is_exact_and_prunes_out_of_range_queries(monkeypatch, offset):
    def spy_squared_distances(points, candidates):
        query_counts.append(len(points))
        return _squared_distances(points, candidates)

    donor_points, nearby_points = (
        np.random.default_rng(5).integers(0, 6, (2, 40, 3)) + offset
    )
    donors = list(enumerate(donor_points.tolist()))
    points = nearby_points.tolist() + (nearby_points + 20).tolist()
    query_counts = []
    monkeypatch.setattr(
        "comeback.operators.cells._squared_distances", spy_squared_distances
    )
    queries = pa.table({"point": points, "reach": [3.0] * len(points)})
    neighbours = find_nearest_in_cell(
        queries,
        pa.table(
            {"donor_id": range(len(donor_points)), "point": donor_points.tolist()}
        ),
        5,
    )
    expected = [
        (point, sq_dist, donor_id)
        for point in points
        for sq_dist, donor_id in rank_donors_by_distance(point, donors)[:5]
        if sq_dist <= 3
    ]
    assert sorted(
        (row["point"], row["gap"], row["donor_id"]) for row in neighbours.to_pylist()
    ) == sorted(expected)
    assert sum(query_counts) == len(nearby_points)


def test_approximate_imputation_is_consistent_with_reported_donors(spark, medium_data):
    users = (
        run_sql(USERS, medium_data)
        .to_pandas()
        .fillna(dict.fromkeys(CLEAN_NUMERIC_FEATURES, 0))
    )
    users_by_id = users.set_index("user_id")
    users_by_row_id = users.set_index("row_id")
    exact = (
        run_sql(f"FROM ({GENDER_KNN_IMPUTE}) WHERE imputed", medium_data)
        .to_pandas()
        .set_index("user_id")
    )
    imputed_rows = gender_knn_impute_approx(spark, medium_data).collect()
    assert sorted(row.user_id for row in imputed_rows) == sorted(exact.index)
    for row in imputed_rows:
        donors = users_by_row_id.loc[
            [int(row_id) for row_id in row.donor_rows.split(",")]
        ]
        assert list(donors.index) == sorted(set(donors.index)) and len(donors) == 5
        assert set(donors["split"]) == {"train"}
        assert row.gender == Counter(donors["gender"]).most_common(1)[0][0]
        point = users_by_id.loc[row.user_id, CLEAN_NUMERIC_FEATURES]
        assert row.radius == pytest.approx(
            max(
                math.dist(point, donor_point)
                for donor_point in donors[CLEAN_NUMERIC_FEATURES].to_numpy()
            )
        )
        assert row.radius <= 1.5 * exact.loc[row.user_id, "radius"] + 1e-9
