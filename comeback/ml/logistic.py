"""L1-regularized logistic regression, fitted with MLlib."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from comeback.functions.numeric import dot, log_loss, sigmoid
from comeback.ml.classifier import Classifier, TrainingSet, aggregate_examples
from comeback.ml.scaling import compute_ranges, min_max_scaled_columns
from comeback.ml.stage import param
from comeback.session import create_small_dataframe

LOSS_WEIGHT = 2.0
MAX_ITERATIONS = 500
TOLERANCE = 1e-4
COEFFICIENTS_SCHEMA = "feature STRING, weight DOUBLE, objective DOUBLE, n_rows LONG"


class SparseLogistic(Classifier):
    """L1-regularized logistic regression on min-max scaled inputs.

    Fitting minimises ``C`` times the total log loss plus the L1 norm of the weights, which drives
    the weights of uninformative features to 0. The intercept is not regularized.
    """

    ranges = param("ranges", "the scaling of the inputs")
    weights = param("weights", "one weight per scaled input")
    intercept = param("intercept", "the log odds where all scaled inputs are 0")
    c = param("c", "the weight C of the log loss against the penalty")

    @classmethod
    def fit(
        cls, train: DataFrame, inputs: Sequence[str], c: float = LOSS_WEIGHT
    ) -> "SparseLogistic":
        """Fit the scaling ranges and the weights on the labelled users."""
        ranges = compute_ranges(train, inputs)
        with aggregate_examples(
            train.withColumns(min_max_scaled_columns(ranges)), inputs
        ) as examples:
            weights, intercept = _minimise_loss(examples, len(inputs), c)
        return cls(
            inputs=list(inputs),
            ranges=ranges,
            weights=weights,
            intercept=intercept,
            c=c,
        )

    def log_odds(self) -> Column:
        """Return the log odds that ``y`` is 1, computed from the unscaled input columns."""
        return (
            dot(list(min_max_scaled_columns(self["ranges"]).values()), self["weights"])
            + self["intercept"]
        )

    def add_probability(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("probability", sigmoid(self.log_odds()))

    def weight_table(self, train: DataFrame) -> DataFrame:
        """Return the weights and intercept, along with the ``objective`` value on ``train``."""
        scored = train.select("y", self.log_odds().alias("log_odds"))
        loss, n_rows = scored.agg(
            F.sum(log_loss(col("log_odds"), col("y"))), count("*")
        ).first()
        objective = self["c"] * loss + sum(map(abs, self["weights"]))
        terms = [
            *zip(self["inputs"], self["weights"], strict=True),
            ("intercept", self["intercept"]),
        ]
        rows = [(name, weight, objective, n_rows) for name, weight in terms]
        return create_small_dataframe(train.sparkSession, rows, COEFFICIENTS_SCHEMA)


def _minimise_loss(
    examples: TrainingSet, n_inputs: int, c: float
) -> tuple[list[float], float]:
    """Return the weights and intercept that minimise the regularized log loss."""
    if len(examples.users) == 1:
        # Predict the only class with certainty. Given two-class metadata, MLlib would always predict 1.
        return [0.0] * n_inputs, math.inf if 1 in examples.users else -math.inf
    # MLlib regularizes the mean loss, so divide the penalty by the number of users.
    estimator = LogisticRegression(
        elasticNetParam=1.0,
        regParam=1 / (c * sum(examples.users.values())),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        weightCol="weight",
    )
    model = estimator.fit(examples.rows)
    return model.coefficients.toArray().tolist(), model.intercept
