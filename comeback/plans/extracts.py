"""Training extracts, deduplicated to one row per user.

Both source files contain duplicate users, sometimes with conflicting values. The first row is kept.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from comeback.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES, OUTLIER_QUANTILES
from comeback.ml.retention_model import Prepared, clean_users
from comeback.operators.relational import deduplicate_by_key
from comeback.operators.splits import add_split, train_rows
from comeback.session import materialize
from comeback.sources.tables import read_table, read_value_lists


def _first_row_per_user(extract: DataFrame, columns: Sequence[str]) -> DataFrame:
    projected = extract.select(*dict.fromkeys(["user_id", "row_id", *columns]))
    return deduplicate_by_key(projected, ["user_id"], ["row_id"]).select(
        "user_id", *columns
    )


def user_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``user_id`` and the given columns from each user's first feature row."""
    return _first_row_per_user(read_table(spark, data_dir, "feature_extract"), columns)


def user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``user_id`` and ``y`` from each user's first label row."""
    return _first_row_per_user(read_table(spark, data_dir, "label_extract"), ["y"])


def split_users(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return :func:`user_features` with a ``split`` column."""
    return add_split(user_features(spark, data_dir, columns))


def labelled_users(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return :func:`user_features` with ``split`` and ``y``, excluding users with no label row."""
    return add_split(
        user_features(spark, data_dir, columns).join(
            user_labels(spark, data_dir), "user_id"
        )
    )


def labelled_train_users(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return the training split of :func:`labelled_users`."""
    return train_rows(labelled_users(spark, data_dir, columns))


def fit_cleaning(
    spark: SparkSession,
    data_dir: str,
    quantiles: Mapping[str, float] = OUTLIER_QUANTILES,
) -> Prepared:
    """Fit the cleaning stages and return them with the cleaned extracts, leaving persistence to the caller."""
    users = user_features(
        spark, data_dir, ["row_id", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES]
    )
    return clean_users(
        users,
        user_labels(spark, data_dir),
        read_value_lists(spark, data_dir),
        quantiles,
    )


def cleaned_extract(
    spark: SparkSession,
    data_dir: str,
    quantiles: Mapping[str, float] = OUTLIER_QUANTILES,
) -> Prepared:
    """Run :func:`fit_cleaning` and materialize the users, since training scans them repeatedly."""
    cleaned = fit_cleaning(spark, data_dir, quantiles)
    return cleaned._replace(users=materialize(cleaned.users))
