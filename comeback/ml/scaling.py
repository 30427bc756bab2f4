"""Min-max scaling fitted on the training set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from comeback.functions.columns import null_to_zero
from comeback.ml.stage import Stage, param

# Ordered (column, minimum, maximum) triples.
Ranges = Sequence[Sequence]


def compute_ranges(train: DataFrame, columns: Sequence[str]) -> Ranges:
    """Compute the minimum and maximum of each column, treating nulls as 0."""
    values = [null_to_zero(name).cast("double") for name in columns]
    bounds = train.agg(*(array(F.min(value), F.max(value)) for value in values)).first()
    return [
        [name, low or 0.0, high or 0.0]
        for name, (low, high) in zip(columns, bounds, strict=True)
    ]


def min_max_scaled_columns(ranges: Ranges) -> dict[str, Column]:
    """Return ``(x - minimum) / (maximum - minimum)`` for each column, without clipping and treating nulls as 0.

    A column that was constant in training scales to 0, whereas MLlib's ``MinMaxScaler`` would return 0.5.
    """
    return {
        name: (null_to_zero(name) - low) / (high - low) if high > low else lit(0.0)
        for name, low, high in ranges
    }


class RangeScaler(Stage):
    """Min-max scales columns in place, mapping the training range to [0, 1]."""

    ranges = param("ranges", "ordered (column, minimum, maximum) triples")

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "RangeScaler":
        """Fit the scaler to the minimum and maximum of each of ``columns``."""
        return cls(ranges=compute_ranges(train, columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(min_max_scaled_columns(self["ranges"]))
