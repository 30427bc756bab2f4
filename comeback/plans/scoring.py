"""Batch scoring of later cohorts with a saved model, and drift monitoring.

``model_dir`` is the ``model`` directory of any training job; if omitted, a model is trained from the extracts
first. A rerun overwrites the output only for the days it covers.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from comeback.config import CATEGORICAL_FEATURES, KEY_COLUMNS, NUMERIC_FEATURES
from comeback.functions.dates import Day, DayRange
from comeback.ml.classifier import MAX_FIT_ROWS
from comeback.ml.metrics import quality
from comeback.ml.retention_model import segment_and_scale, tune_forest
from comeback.ml.stage import load_model, save_model
from comeback.ml.tuning import FOREST_SIZES
from comeback.operators.cohorts import new_user_cohort
from comeback.operators.drift import feature_drift
from comeback.operators.features import feature_table
from comeback.operators.labels import add_label
from comeback.plans.extracts import cleaned_extract, user_features
from comeback.plans.extras import export_extra_features
from comeback.session import run_concurrently, materialize, resolve_output_dir
from comeback.sources.csv_files import export_days, export_partitions
from comeback.sources.id_lists import publish_lists, read_listed_cohort
from comeback.sources.tables import read_feature_logs, read_table, read_value_lists


def score_new_cohorts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    first_day: Day = None,
    last_day: Day = None,
    output_dir: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Predict retention for every newly registered user in the date range, and evaluate the predictions.

    No user is filtered out, not even outliers. ``y`` is null until the outcome is known. Writes
    ``features_csv``, the ``churn_lists`` of users predicted to churn and the ``daily_quality`` metrics
    per day, and the ``quality`` metrics for the whole date range.
    """
    days = DayRange.of(first_day, last_day)
    folder = resolve_output_dir(spark, output_dir, "scores")
    cohort = new_user_cohort(read_table(spark, data_dir, "app_events", days))
    labelled = add_label(cohort, read_table(spark, data_dir, "app_events"), days=days)
    model, (features, inputs) = run_concurrently(
        spark,
        lambda: _load_or_train_model(spark, model_dir, data_dir, max_fit_rows),
        lambda: _build_features(materialize(labelled), data_dir, days),
    )
    return _score(model, features, inputs, days, folder)


def score_listed_users(
    spark: SparkSession,
    data_dir: str,
    list_dirs: Sequence[str] = (),
    model_dir: str | None = None,
    first_day: Day = None,
    last_day: Day = None,
    output_dir: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Label all users in the given ID lists, add order and campaign features, and score the newly registered ones.

    ``scored`` indicates whether the user registered on the list's date. Without ``list_dirs``, the lists archived in
    ``input_lines`` are used. Writes the same outputs as :func:`score_new_cohorts`, plus ``labels_csv``,
    ``extra_features_csv`` and ``campaign_views_csv``.
    """
    days = DayRange.of(first_day, last_day)
    folder = resolve_output_dir(spark, output_dir, "listed-scores")
    cohort = read_listed_cohort(spark, data_dir, list_dirs, days).select(KEY_COLUMNS)

    def build_labels_and_features() -> tuple[DataFrame, ...]:
        labels = materialize(
            add_label(cohort, read_table(spark, data_dir, "app_events"), days=days)
        )
        features_and_inputs, extra_features, _ = run_concurrently(
            spark,
            lambda: _build_features(labels, data_dir, days),
            lambda: export_extra_features(
                labels.select(KEY_COLUMNS), data_dir, days, folder
            ),
            lambda: export_days(labels, f"{folder}/labels_csv", days),
        )
        return labels.join(extra_features, KEY_COLUMNS), *features_and_inputs

    model, (listed_users, features, inputs) = run_concurrently(
        spark,
        lambda: _load_or_train_model(spark, model_dir, data_dir, max_fit_rows),
        build_labels_and_features,
    )
    scores = _score(model, features, inputs, days, folder)
    score_columns = [
        col("prediction").isNotNull().alias("scored"),
        "probability",
        "prediction",
    ]
    return listed_users.join(scores.drop("y"), KEY_COLUMNS, "left").select(
        *listed_users.columns, *score_columns
    )


def cohort_feature_drift(
    spark: SparkSession, data_dir: str, first_day: Day = None, last_day: Day = None
) -> DataFrame:
    """Measure per-feature drift between the training extract and the cohorts in the date range."""
    logs = read_feature_logs(spark, data_dir, DayRange.of(first_day, last_day))
    cohort_features = feature_table(
        new_user_cohort(logs.app_events), logs, read_value_lists(spark, data_dir)
    )
    return feature_drift(
        user_features(spark, data_dir, [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]),
        cohort_features,
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
    )


def _train(spark: SparkSession, data_dir: str, max_rows: int) -> str:
    model_dir = resolve_output_dir(spark, None, "model")
    model, _ = tune_forest(
        segment_and_scale(cleaned_extract(spark, data_dir)),
        FOREST_SIZES,
        max_rows=max_rows,
    )
    save_model(spark, model, model_dir)
    return model_dir


def _load_or_train_model(
    spark: SparkSession, model_dir: str | None, data_dir: str, max_rows: int
) -> PipelineModel:
    """Load the model, or train one if none is given. Training reads no logs, so it need not wait for the cohort."""
    return load_model(spark, model_dir or _train(spark, data_dir, max_rows))


def _build_features(
    labels: DataFrame, data_dir: str, days: DayRange
) -> tuple[DataFrame, DataFrame]:
    """Return the feature table and model inputs for the newly registered users in a labelled cohort."""
    spark = labels.sparkSession
    features = feature_table(
        labels,
        read_feature_logs(spark, data_dir, days),
        read_value_lists(spark, data_dir),
    )
    return features, materialize(features.drop("actions").join(labels, KEY_COLUMNS))


def _score(
    model: PipelineModel,
    features: DataFrame,
    inputs: DataFrame,
    days: DayRange,
    folder: str,
) -> DataFrame:
    """Score the users returned by :func:`_build_features` and write the outputs."""
    spark = inputs.sparkSession
    scores = materialize(
        model.transform(inputs).select(*KEY_COLUMNS, "y", "probability", "prediction")
    )
    run_concurrently(
        spark,
        lambda: publish_lists(
            scores.filter(col("prediction") == 0), f"{folder}/churn_lists", days
        ),
        lambda: export_days(
            quality(scores, ["cohort_date"]), f"{folder}/daily_quality", days
        ),
        lambda: export_partitions(
            quality(scores), f"{folder}/quality", days=lit(str(days))
        ),
    )
    # Only this export needs a user's full day of actions as one string, so it runs last and no score depends on it.
    export_days(features, f"{folder}/features_csv", days)
    return scores
