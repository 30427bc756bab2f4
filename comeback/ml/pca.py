"""Principal component analysis (PCA) of scaled first-day features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from comeback.functions.columns import alias_columns
from comeback.functions.numeric import dot
from comeback.ml.scaling import compute_ranges, min_max_scaled_columns
from comeback.ml.stage import Stage, param
from comeback.operators.correlation import compute_pair_moments
from comeback.session import create_small_dataframe

LOADINGS_SCHEMA = (
    "component INT, feature STRING, loading DOUBLE, explained_ratio DOUBLE"
)


class PrincipalAxes(Stage):
    """Projects scaled features onto the principal axes, adding columns ``pc1``, ``pc2``, etc.

    Unlike MLlib's ``PCA``, it centres the rows on the training mean and fixes the sign of each axis,
    so projections are comparable across runs.
    """

    ranges = param("ranges", "the scaling of the inputs")
    mean = param("mean", "the mean scaled training point")
    axes = param(
        "axes", "unit vectors by falling variance, each with its largest entry positive"
    )
    ratios = param("ratios", "each axis' share of the total variance")

    @classmethod
    def fit(
        cls, train: DataFrame, columns: Sequence[str], n_components: int = 3
    ) -> "PrincipalAxes":
        """Aggregate the scatter matrix of the scaled ``columns`` and eigendecompose it on the driver."""
        ranges = compute_ranges(train, columns)
        moments = compute_pair_moments(
            train.select(alias_columns(min_max_scaled_columns(ranges))), columns
        )
        scatter = np.array([[moments[a, b].products for b in columns] for a in columns])
        variances, eigenvectors = np.linalg.eigh(scatter)
        variances, axes = (
            variances[::-1][:n_components].clip(min=0),
            eigenvectors.T[::-1][:n_components],
        )
        total_variance = scatter.trace()
        return cls(
            ranges=ranges,
            mean=[moments[name, name].mean_a for name in columns],
            axes=[
                (axis * np.sign(axis[np.abs(axis).argmax()])).tolist() for axis in axes
            ],
            ratios=[
                float(variance / total_variance) if total_variance else None
                for variance in variances
            ],
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, with the loading and the component's explained variance ratio."""
        rows = [
            (component, name, loading, ratio)
            for component, (axis, ratio) in enumerate(
                zip(self["axes"], self["ratios"], strict=True), 1
            )
            for (name, _, _), loading in zip(self["ranges"], axis, strict=True)
        ]
        return create_small_dataframe(spark, rows, LOADINGS_SCHEMA)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = min_max_scaled_columns(self["ranges"]).values()
        centred = [
            value - mean for value, mean in zip(scaled, self["mean"], strict=True)
        ]
        projections = {
            f"pc{component}": dot(centred, axis)
            for component, axis in enumerate(self["axes"], 1)
        }
        return dataset.withColumns(projections)
