"""Base class and training data preparation shared by the three retention classifiers."""

import math
from abc import abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    rint,
    row_number,
    shiftright,
    xxhash64,
)

from comeback.functions.columns import indicator, null_to_zero
from comeback.ml.stage import Stage, param
from comeback.operators.splits import balanced_weight
from comeback.session import cached, materialize

THRESHOLD = 0.5

# Maximum number of labelled users for fitting a tree ensemble. This also bounds the model size: deep trees
# grow with the training set, and the model is held in one process and shipped to every scoring task.
MAX_FIT_ROWS = 100_000

# Number of leading bits of the user ID hash that determine its bucket.
RANGE_BITS = 10

SMALLEST_PARTITION = 8_000
LARGEST_PARTITION = 500_000

# Weights are rounded to multiples of this so that sums are exact and task order cannot break ties between splits.
WEIGHT_STEP = 2.0**-20

# Declaring both labels saves MLlib a pass and keeps two probabilities even if one label is absent.
BINARY = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class TrainingSet(NamedTuple):
    """Training rows with ``features``, ``label`` and ``weight`` columns, and the user count per label."""

    rows: DataFrame
    users: dict[int, int]


def build_feature_array(inputs: Sequence[str]) -> Column:
    """Combine the input columns into an array of doubles, replacing nulls with 0."""
    return array(*(null_to_zero(name).cast("double") for name in inputs))


def build_feature_vector(inputs: Sequence[str]) -> Column:
    """Assemble the input columns into an MLlib ``features`` vector."""
    return array_to_vector(build_feature_array(inputs)).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(inputs)}}
    )


def compute_training_partition_count(n_rows: int) -> int:
    """Return the partition count for an iterative fit.

    Each partition adds a fixed overhead to every iteration, so the count grows more slowly than the row count.
    """
    return math.ceil(
        max(math.sqrt(n_rows / SMALLEST_PARTITION), n_rows / LARGEST_PARTITION)
    )


def repartition_deterministically(
    rows: DataFrame, key_columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort by ``key_columns`` so that partitioning and row order are deterministic.

    MLlib's random sampling depends on both, so this makes it reproducible on any cluster.
    """
    return rows.repartition(
        compute_training_partition_count(n_rows), *key_columns
    ).sortWithinPartitions(*key_columns)


def aggregate_examples(
    train: DataFrame, inputs: Sequence[str]
) -> AbstractContextManager[TrainingSet]:
    """Aggregate all labelled users into one row per distinct inputs and label, weighted by user count.

    This is exact for estimators that do not sample rows, and the cost of an iteration then depends only on the
    number of distinct rows.
    """
    grouped = materialize(
        _select_labelled_rows(train, inputs)
        .groupBy("y", *inputs)
        .agg(F.count("*").alias("_users"))
    )
    label_counts = _validate_label_counts(
        dict(grouped.groupBy("y").agg(F.sum("_users")).collect())
    )
    return _cached_examples(
        grouped, inputs, label_counts, grouped.count(), col("_users")
    )


def build_user_examples(
    train: DataFrame,
    inputs: Sequence[str],
    max_rows: int = MAX_FIT_ROWS,
    balanced: bool = False,
) -> AbstractContextManager[TrainingSet]:
    """Build a training set with one row per labelled user. With ``balanced``, both labels get the same total weight.

    Above ``max_rows`` users, take a sample of about that size, stratified by label, keeping the lowest ID hashes.
    ``train`` is read twice, so materialize it first if it is expensive to compute.
    """
    rows = _select_labelled_rows(train, inputs)
    bucket_counts = _count_users_per_bucket(rows)
    label_counts = _validate_label_counts(
        {y: sum(counts.values()) for y, counts in bucket_counts.items()}
    )
    n_users = sum(label_counts.values())
    if n_users > max_rows:
        label_counts = {
            y: max(1, count * max_rows // n_users) for y, count in label_counts.items()
        }
        rows = _sample_by_lowest_hash(rows, bucket_counts, label_counts)
    return _cached_examples(
        rows,
        inputs,
        label_counts,
        sum(label_counts.values()),
        balanced_weight(label_counts) if balanced else lit(1),
    )


def _hash_bucket() -> Column:
    return shiftright(xxhash64("user_id"), 64 - RANGE_BITS)


def _count_users_per_bucket(rows: DataFrame) -> dict[int, dict[int, int]]:
    """Count users per label and hash bucket, with buckets in ascending order."""
    bucket_counts = {}
    for y, bucket, count in sorted(rows.groupBy("y", _hash_bucket()).count().collect()):
        bucket_counts.setdefault(y, {})[bucket] = count
    return bucket_counts


def _sample_by_lowest_hash(
    rows: DataFrame,
    ranges: Mapping[int, Mapping[int, int]],
    sample_sizes: Mapping[int, int],
) -> DataFrame:
    """Select the ``sample_sizes[y]`` users with the lowest ID hashes for each label ``y``.

    Buckets with no sampled users are filtered out before the shuffle.
    """
    is_candidate = is_sampled = lit(False)
    for y, counts in ranges.items():
        remaining = sample_sizes[y]
        for bucket, count in counts.items():
            if remaining <= count:
                is_candidate |= (col("y") == y) & (_hash_bucket() <= bucket)
                is_sampled |= (col("y") == y) & (
                    (_hash_bucket() < bucket) | (col("_place") <= remaining)
                )
                break
            remaining -= count
    bucket_window = Window.partitionBy("y", _hash_bucket()).orderBy(
        xxhash64("user_id"), "user_id"
    )
    return (
        rows.filter(is_candidate)
        .withColumn("_place", row_number().over(bucket_window))
        .filter(is_sampled)
        .drop("_place")
    )


def _select_labelled_rows(train: DataFrame, inputs: Sequence[str]) -> DataFrame:
    if "y" in inputs:
        raise ValueError("The label y cannot be an input")
    return train.filter(col("y").isin(0, 1)).select(
        "y", *(null_to_zero(name).alias(name) for name in inputs), "user_id"
    )


def _validate_label_counts(users: dict[int, int]) -> dict[int, int]:
    if not users:
        raise ValueError("There are no labelled training users to learn from")
    return users


@contextmanager
def _cached_examples(
    rows: DataFrame,
    inputs: Sequence[str],
    users: dict[int, int],
    n_rows: int,
    weight: Column,
) -> Iterator[TrainingSet]:
    examples = repartition_deterministically(rows, rows.columns, n_rows).select(
        build_feature_vector(inputs),
        col("y").cast("double").alias("label", metadata=BINARY),
        (rint(weight / WEIGHT_STEP) * WEIGHT_STEP).alias("weight"),
    )
    with cached(materialize(examples)) as cached_df:
        yield TrainingSet(cached_df, users)


def predicted_label(probability: Column) -> Column:
    """Return 1 if the retention probability exceeds ``THRESHOLD``, otherwise 0."""
    return indicator(probability > THRESHOLD)


class Classifier(Stage):
    """Base class for classifiers that add ``probability`` (that ``y`` is 1) and ``prediction`` columns.

    Features are selected by the saved input names, so column order and extra columns do not matter.
    """

    inputs = param("inputs", "the ordered input columns")

    @abstractmethod
    def add_probability(self, dataset: DataFrame) -> DataFrame:
        """Add the ``probability`` column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.add_probability(dataset).withColumn(
            "prediction", predicted_label(col("probability"))
        )
