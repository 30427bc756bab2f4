"""Exploratory analysis of the training extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comeback.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from comeback.operators.profiling import (
    summarise_numeric_columns,
    summarise_string_columns,
)
from comeback.operators.quantiles import estimate_quantiles
from comeback.operators.relational import top_n_per_key
from comeback.plans.extracts import split_users, user_features, user_labels
from comeback.session import materialize
from comeback.sources.tables import read_table

# The quartiles and the two quantiles used as outlier thresholds.
PER_MILLE = (250, 500, 750, 990, 999)


def labelled_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of each user's first feature row with their label (null if unlabelled)."""
    columns = [
        "row_id",
        "cohort_date",
        "os",
        "fromchannel",
        "signin",
        "purchase",
        "read",
    ]
    return user_features(spark, data_dir, columns).join(
        user_labels(spark, data_dir), "user_id", "left"
    )


def daily_feature_preview(
    spark: SparkSession, data_dir: str, n_users: int = 5
) -> DataFrame:
    """Return the first ``n_users`` users per cohort date, ordered by user id."""
    preview_cols = ["os", "city", "fromchannel", "read", "purchase"]
    users = user_features(spark, data_dir, ["cohort_date", *preview_cols]).dropna(
        subset="cohort_date"
    )
    preview = top_n_per_key(users, ["cohort_date"], ["user_id"], n_users)
    return preview.select("cohort_date", "place", "user_id", *preview_cols)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of each numeric feature across users."""
    return summarise_numeric_columns(
        materialize(user_features(spark, data_dir, NUMERIC_FEATURES).drop("user_id"))
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, distinct count and mode of the user id and each categorical feature, per split."""
    return summarise_string_columns(
        split_users(spark, data_dir, CATEGORICAL_FEATURES), by=["split"]
    )


def tail_quantiles_approx(
    spark: SparkSession, data_dir: str, per_mille: Sequence[int] = PER_MILLE
) -> DataFrame:
    """Estimate quartiles and outlier thresholds of all numeric features in one pass over the raw rows."""
    return estimate_quantiles(
        read_table(spark, data_dir, "feature_extract"), NUMERIC_FEATURES, per_mille
    )
