"""Train/test splits, cross-validation folds and class weights."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from comeback.functions.hashing import hash_to_uniform
from comeback.operators.relational import add_row_number

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.3
SPLIT_SEED = 2


def add_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split`` from a hash of the user id, so assignments stay stable when other rows change."""
    return df.withColumn(
        "split",
        when(hash_to_uniform("user_id", seed) < test_fraction, TEST).otherwise(TRAIN),
    )


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == TRAIN)


def add_folds(users: DataFrame, n_folds: int) -> DataFrame:
    """Add a stratified ``fold``, such that fold sizes differ by at most 1 within each label ``y``.

    Users are sorted by label, then by a hash of their id, and assigned to folds round-robin.
    """
    numbered = add_row_number(users, ["y", xxhash64("user_id"), "user_id"], "fold")
    return numbered.withColumn("fold", (col("fold") % n_folds).cast("int"))


def balanced_weight(label_counts: Mapping[int, int]) -> Column:
    """Return a class weight such that all labels have equal total weight and the weights sum to the row count."""
    total_per_label = sum(label_counts.values()) / max(len(label_counts), 1)
    weights = [
        when(col("y") == label, total_per_label / count)
        for label, count in label_counts.items()
    ]
    return coalesce(*weights, lit(None).cast("double"))


def add_balanced_weights(df: DataFrame) -> DataFrame:
    """Add the :func:`balanced_weight` for the labels 0 and 1 as ``weight``."""
    label_counts = dict(df.filter(col("y").isin(0, 1)).groupBy("y").count().collect())
    return df.withColumn("weight", balanced_weight(label_counts))
