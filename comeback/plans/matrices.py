"""Model matrices of one-hot encoded and scaled features, with encoders and scalers fitted on the training split only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, lit

from comeback.config import CATEGORICAL_FEATURES, MODEL_NUMERIC_FEATURES
from comeback.functions.numeric import sparse_binary_vector
from comeback.ml.encoding import OneHotEncoder
from comeback.ml.matrix import check_scaled_ranges, describe_matrix
from comeback.ml.scaling import RangeScaler
from comeback.operators.cleaning import QUICK_MEASURES
from comeback.operators.splits import TEST, TRAIN, add_split, train_rows
from comeback.plans.extracts import split_users, user_labels
from comeback.plans.preparation import quick_clean
from comeback.session import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    create_small_dataframe,
)
from comeback.sources.outputs import write_report, write_table


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the raw categorical features and return each user's active vector indices.

    Writes the ``encoder`` with its ordered feature names, and the binary ``matrix`` as sparse vectors.
    """
    output_path = resolve_output_dir(spark, output_dir, "one-hot")
    users = materialize(split_users(spark, data_dir, CATEGORICAL_FEATURES))
    encoder = OneHotEncoder.fit(train_rows(users), CATEGORICAL_FEATURES)
    matrix, _ = run_concurrently(
        spark,
        lambda: write_table(
            encoder.transform(users).drop(*CATEGORICAL_FEATURES),
            f"{output_path}/matrix",
        ),
        lambda: encoder.save(f"{output_path}/encoder"),
    )
    return matrix.select(
        "user_id",
        "split",
        lit(encoder["width"]).alias("width"),
        *encoder.slot_columns(),
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the min-max ``scaler``, then reload it to scale the numeric features of all users."""
    path = f"{resolve_output_dir(spark, output_dir, 'scaling')}/scaler"
    users = materialize(split_users(spark, data_dir, MODEL_NUMERIC_FEATURES))
    RangeScaler.fit(train_rows(users), MODEL_NUMERIC_FEATURES).save(path)
    return (
        RangeScaler.load(path)
        .transform(users)
        .select("user_id", "split", *MODEL_NUMERIC_FEATURES)
    )


def quick_model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply ``quick_clean``, encode and scale the features, and return each feature's range per split.

    Writes the ``matrix`` (scaled numeric columns and a sparse one-hot vector), the ``encoder`` with the
    one-hot feature names, and the matrix ``shape`` per split. Raises if the scaled ranges fail validation.
    """
    output_path = resolve_output_dir(spark, output_dir, "quick-matrix")
    users = materialize(
        add_split(
            quick_clean(spark, data_dir).join(user_labels(spark, data_dir), "user_id")
        )
    )
    split_sizes, encoder, scaler = run_concurrently(
        spark,
        lambda: dict(users.groupBy("split").count().collect()),
        lambda: OneHotEncoder.fit(train_rows(users), CATEGORICAL_FEATURES),
        lambda: RangeScaler.fit(train_rows(users), QUICK_MEASURES),
    )

    # One-hot features are already in [0, 1]. A feature set for every training user is constant, so it scales to 0.
    constant_indices = lit(encoder.slots_set_by_all(split_sizes.get(TRAIN, 0))).cast(
        "array<int>"
    )
    one_hot_vector = sparse_binary_vector(
        array_except(encoder.set_slots(), constant_indices), encoder["width"]
    ).alias("flags")
    encoded = scaler.transform(encoder.transform(users)).select(
        "user_id", "split", "y", *QUICK_MEASURES, one_hot_vector
    )
    n_rows = {TRAIN: 0, TEST: 0, **split_sizes, "all": sum(split_sizes.values())}
    shape_rows = [
        (split, size, len(QUICK_MEASURES) + encoder["width"])
        for split, size in n_rows.items()
    ]
    shape_report = create_small_dataframe(
        spark, shape_rows, "split STRING, n_rows LONG, n_columns INT"
    )
    matrix, *_ = run_concurrently(
        spark,
        lambda: write_table(encoded, f"{output_path}/matrix"),
        lambda: encoder.save(f"{output_path}/encoder"),
        lambda: write_report(shape_report, f"{output_path}/shape"),
    )

    ranges = materialize(
        describe_matrix(matrix, QUICK_MEASURES, encoder.vocabulary, split_sizes)
    )
    check_scaled_ranges(ranges)
    return ranges
