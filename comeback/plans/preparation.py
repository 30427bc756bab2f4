"""Preprocessing jobs that turn the feature and label extracts into a training table, step by step or end to end."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count

from comeback.config import (
    CATEGORICAL_FEATURES,
    CLEAN_NUMERIC_FEATURES,
    OUTLIER_QUANTILES,
)
from comeback.ml.imputation import GenderImputer, MeasureCleaner
from comeback.operators import cleaning, splits
from comeback.operators.profiling import (
    summarise_numeric_columns,
    summarise_string_columns,
)
from comeback.plans.extracts import (
    fit_cleaning,
    split_users,
    user_features,
    user_labels,
)
from comeback.session import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    create_small_dataframe,
)
from comeback.sources.outputs import write_column_list, write_report, write_table
from comeback.sources.tables import read_table, read_value_lists


def training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, split, impute and encode the extracts to build the training table.

    Writes ``training_table``, the fitted ``cleaning`` stages with their outlier thresholds and fill values, the
    ordered ``inputs``, and a ``numeric_summary`` and ``categorical_summary`` of the cleaned users.
    """
    output_path = resolve_output_dir(spark, output_dir, "training-table")
    users, input_columns, stages = fit_cleaning(spark, data_dir)
    table, *_ = run_concurrently(
        spark,
        lambda: write_table(
            users.select("user_id", "split", "y", *input_columns),
            f"{output_path}/training_table",
        ),
        lambda: PipelineModel(stages).save(f"{output_path}/cleaning"),
        lambda: write_column_list(spark, input_columns, f"{output_path}/inputs"),
        lambda: write_report(
            summarise_numeric_columns(users, CLEAN_NUMERIC_FEATURES),
            f"{output_path}/numeric_summary",
        ),
        lambda: write_report(
            summarise_string_columns(users, CATEGORICAL_FEATURES, ["split"]),
            f"{output_path}/categorical_summary",
        ),
    )
    return table


def upper_tail_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier thresholds for seven count features sequentially, and how many users remain after each."""
    thresholds = cleaning.compute_outlier_thresholds(
        user_features(spark, data_dir, list(OUTLIER_QUANTILES))
    )
    return create_small_dataframe(spark, thresholds, cleaning.OUTLIER_THRESHOLD_SCHEMA)


def numeric_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop users with outlier counts and impute missing numeric values for the rest."""
    users = materialize(user_features(spark, data_dir, CLEAN_NUMERIC_FEATURES))
    cleaner = MeasureCleaner.fit(users)
    return cleaner.transform(cleaner.trim(users))


def categorical_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop test traffic, fill missing devices and install sources, and group sources and cities into tiers."""
    users = user_features(spark, data_dir, ["os", "fromchannel", "city"])
    return cleaning.clean_categories(
        cleaning.drop_test_traffic(users), read_value_lists(spark, data_dir)
    )


def quick_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean without fitted statistics: fill constants, derive a read rate, bucket categories, apply a purchase limit."""
    users = user_features(
        spark, data_dir, [*CATEGORICAL_FEATURES, *CLEAN_NUMERIC_FEATURES]
    )
    return cleaning.quick_filter(
        cleaning.quick_fill(users, read_value_lists(spark, data_dir))
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = splits.TEST_FRACTION,
    seed: int = splits.SPLIT_SEED,
) -> DataFrame:
    """Deterministically assign each user, with all their rows, to the training or test split."""
    users = (
        read_table(spark, data_dir, "feature_extract")
        .groupBy("user_id")
        .agg(count("*").alias("n_rows"))
    )
    return splits.add_split(users, test_share, seed).select(
        "user_id", "split", "n_rows"
    )


def stratified_folds(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Assign the training users to cross-validation folds, stratified by label."""
    train = splits.train_rows(splits.add_split(user_labels(spark, data_dir)))
    return splits.add_folds(train.drop("split"), n_folds)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight users so that the retained and churned classes have equal total weight."""
    return splits.add_balanced_weights(materialize(user_labels(spark, data_dir)))


def status_random_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or unusable occupations with a reproducible random value."""
    users = user_features(spark, data_dir, ["status"])
    return cleaning.fill_occupation(
        users.withColumn("imputed", cleaning.is_occupation_missing())
    )


def _impute_genders(
    spark: SparkSession, data_dir: str, k: int, slack: float
) -> DataFrame:
    users = materialize(
        split_users(spark, data_dir, ["row_id", "gender", *CLEAN_NUMERIC_FEATURES])
    )
    return GenderImputer.fit(splits.train_rows(users), k=k, slack=slack).transform(
        users
    )


def gender_knn_impute(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Impute unknown genders from the ``k`` nearest neighbours in the training split, using behavioural features."""
    return _impute_genders(spark, data_dir, k, 1.0).select(
        "user_id", "split", "gender", "imputed", "radius"
    )


def gender_knn_impute_approx(
    spark: SparkSession, data_dir: str, k: int = 5, slack: float = 1.5
) -> DataFrame:
    """Impute unknown genders by approximate k-NN over the training split, and return only the imputed users.

    The search is cheaper than exact k-NN, and each radius is at most ``slack`` times the exact radius.
    """
    imputed_users = _impute_genders(spark, data_dir, k, slack).filter("imputed")
    donor_rows = array_join(col("donor_rows").cast("array<string>"), ",")
    return imputed_users.select(
        "user_id", "split", "gender", donor_rows.alias("donor_rows"), "radius"
    )
