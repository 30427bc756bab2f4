"""PCA and k-means segmentation of users' first-day behaviour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from comeback.config import MODEL_NUMERIC_FEATURES
from comeback.ml.pca import PrincipalAxes
from comeback.ml.segments import (
    Segmenter,
    profile_segments,
    summarise_segments,
    sweep_sizes,
)
from comeback.operators.retention import retention_rates
from comeback.operators.splits import train_rows
from comeback.plans.extracts import split_users, user_labels
from comeback.session import run_concurrently, materialize, resolve_output_dir
from comeback.sources.outputs import write_report

N_SEGMENTS = 4
SWEEP_SIZES = tuple(range(2, 12))
COORDINATES = ["pc1", "pc2", "pc3"]


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(split_users(spark, data_dir, MODEL_NUMERIC_FEATURES))


def _load_train_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(train_rows(split_users(spark, data_dir, MODEL_NUMERIC_FEATURES)))


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the top three principal components of first-day behaviour."""
    return PrincipalAxes.fit(
        _load_train_users(spark, data_dir), MODEL_NUMERIC_FEATURES
    ).loadings(spark)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every user onto the top three principal components."""
    users = _users(spark, data_dir)
    pca = PrincipalAxes.fit(train_rows(users), MODEL_NUMERIC_FEATURES)
    return pca.transform(users).select("user_id", "split", *COORDINATES)


def kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = SWEEP_SIZES,
    n_starts: int = 10,
) -> DataFrame:
    """Evaluate k-means on the training users for each number of segments, as input for an elbow plot."""
    return sweep_sizes(
        _load_train_users(spark, data_dir), MODEL_NUMERIC_FEATURES, sizes, n_starts
    )


def kmeans_segments(
    spark: SparkSession,
    data_dir: str,
    k: int = N_SEGMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit ``k`` segments, save the model as ``segmenter``, and assign every user to the nearest centroid."""
    users = _users(spark, data_dir)
    segmenter = Segmenter.fit(train_rows(users), MODEL_NUMERIC_FEATURES, k)
    segmenter.save(f"{resolve_output_dir(spark, output_dir, 'segments')}/segmenter")
    return segmenter.transform(users).drop(*MODEL_NUMERIC_FEATURES)


def segment_profile(
    spark: SparkSession,
    data_dir: str,
    k: int = N_SEGMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile each segment of training users by its size, typical activity and retention.

    Writes per-feature statistics as ``segment_summary`` and, as a baseline, the ``overall_retention``.
    """
    output_path = resolve_output_dir(spark, output_dir, "segment-profile")
    train_users = _load_train_users(spark, data_dir).fillna(0, MODEL_NUMERIC_FEATURES)
    segmented = Segmenter.fit(train_users, MODEL_NUMERIC_FEATURES, k).transform(
        train_users
    )
    labelled = segmented.join(user_labels(spark, data_dir), "user_id", "left")
    labelled = materialize(labelled.select("segment", "y", *MODEL_NUMERIC_FEATURES))
    run_concurrently(
        spark,
        lambda: write_report(
            summarise_segments(labelled, MODEL_NUMERIC_FEATURES, k),
            f"{output_path}/segment_summary",
        ),
        lambda: write_report(
            retention_rates(labelled), f"{output_path}/overall_retention"
        ),
    )
    return profile_segments(labelled)


def centroid_distances(
    spark: SparkSession, data_dir: str, k: int = N_SEGMENTS
) -> DataFrame:
    """Return the pairwise distances between centroids, as a measure of segment similarity."""
    return Segmenter.fit(
        _load_train_users(spark, data_dir), MODEL_NUMERIC_FEATURES, k
    ).centre_distances(spark)


def segment_projection(
    spark: SparkSession, data_dir: str, k: int = N_SEGMENTS
) -> DataFrame:
    """Return each segment's mean coordinates on the top three principal components, for plotting."""
    train_users = _load_train_users(spark, data_dir)
    segmenter, pca = run_concurrently(
        spark,
        lambda: Segmenter.fit(train_users, MODEL_NUMERIC_FEATURES, k),
        lambda: PrincipalAxes.fit(train_users, MODEL_NUMERIC_FEATURES),
    )
    means = [avg(name).alias(f"mean_{name}") for name in COORDINATES]
    return (
        pca.transform(segmenter.transform(train_users))
        .groupBy("segment")
        .agg(count("*").alias("users"), *means)
    )
