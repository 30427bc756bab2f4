"""Tests for PCA and k-means segmentation against NumPy and MLlib."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from comeback.config import MODEL_NUMERIC_FEATURES
from comeback.plans import segments
from comeback.plans.matrices_sql import MINMAX_SCALE
from comeback.session import create_small_dataframe
from tests.support import rows, run_sql, write_tables


def index_by_user(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.set_index("user_id").sort_index()


@pytest.fixture(scope="module")
def points(medium_data) -> pd.DataFrame:
    return index_by_user(run_sql(MINMAX_SCALE, medium_data).to_pandas())


@pytest.fixture(scope="module")
def train(points) -> pd.DataFrame:
    return points.loc[points["split"] == "train", MODEL_NUMERIC_FEATURES]


def test_kmeans_sweep_cost_is_no_worse_than_mllib(spark, medium_data, train):
    sweep = (
        segments.kmeans_sweep(spark, medium_data, range(1, 12))
        .toPandas()
        .set_index("k")
    )
    assert (
        set(sweep["n_points"]) == {len(train)} and sweep["cost"].is_monotonic_decreasing
    )
    np.testing.assert_allclose(
        [*sweep["total_cost"], sweep.loc[1, "cost"]],
        train.var(ddof=0).sum() * len(train),
    )
    np.testing.assert_array_equal(sweep["score"], -sweep["cost"])
    vectors = create_small_dataframe(
        spark, [(row,) for row in train.to_numpy().tolist()], "x ARRAY<DOUBLE>"
    )
    for k in (4, 9):
        model = KMeans(k=k, seed=1).fit(
            vectors.select(array_to_vector("x").alias("features"))
        )
        assert sweep.loc[k, "cost"] <= 1.01 * model.summary.trainingCost


def test_small_distant_clusters_get_separate_centroids(spark, tmp_path):
    rng = Random(1)
    feature_bounds = {"read": 10, "sub": 4, "share": 3}
    users = pd.DataFrame(
        [
            {name: rng.randrange(upper) for name, upper in feature_bounds.items()}
            for _ in range(60_000)
        ]
    )
    for cluster, name in enumerate(feature_bounds):
        users.loc[20 * cluster : 20 * cluster + 19, name] = 1000
    users = users.assign(row_id=users.index, user_id=users.index.astype(str))
    data_dir = write_tables(tmp_path, feature_extract=users.to_dict("records"))

    train = (
        segments.kmeans_segments(spark, data_dir)
        .where("split = 'train'")
        .toPandas()
        .merge(users)
    )
    points = train[list(feature_bounds)] / 1000
    residuals = points - points.groupby(
        (train["row_id"] // 20).clip(upper=3)
    ).transform("mean")
    ground_truth_cost = (residuals**2).to_numpy().sum()
    assert (train["distance"] ** 2).sum() <= 1.1 * ground_truth_cost
    assert (
        segments.kmeans_sweep(spark, data_dir, [4]).first().cost
        <= 1.2 * ground_truth_cost
    )
