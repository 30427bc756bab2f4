"""Retraining the retention model from the logs and backtesting it against the old model."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from comeback.config import HORIZON, KEY_COLUMNS
from comeback.functions.dates import Day, DayRange
from comeback.ml.classifier import MAX_FIT_ROWS
from comeback.ml.metrics import label_report, quality
from comeback.ml.retention_model import segment_and_scale, tune_forest
from comeback.ml.tuning import FOREST_SIZES
from comeback.operators.cohorts import new_user_cohort
from comeback.operators.features import feature_table
from comeback.operators.labels import add_label
from comeback.operators.splits import TEST
from comeback.plans.extracts import cleaned_extract
from comeback.plans.features import training_extract_from_logs
from comeback.session import (
    run_concurrently,
    map_concurrently,
    materialize,
    resolve_output_dir,
)
from comeback.sources.outputs import write_report, write_table
from comeback.sources.tables import read_feature_logs, read_table, read_value_lists

logger = logging.getLogger(__name__)

# By default, the training window ends this many days before the latest event date.
BACKTEST_DAYS = 14


def retrain_and_backtest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    first_day: Day = None,
    last_day: Day = None,
    output_dir: str | None = None,
    forest_sizes: Sequence[int] = FOREST_SIZES,
    n_folds: int = 5,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train a new model on a window of the logs, and backtest it against the old model on later cohorts.

    The old model is loaded from ``model_dir``, or else trained from the extracts and saved as ``old_model``.
    Training labels look three days past ``last_day``, so to avoid leakage the backtest starts after those days and
    excludes all users the new model may have been trained on. The ``better`` column names the model with the higher
    support-weighted F1 on rows with a known ``y``; on a tie, or without such rows, it names the old model.

    Writes the window's ``extract``, the ``new_model``, the result as ``backtest``, and each model's overall and
    per-label metrics under ``reports``. Both models are reloaded for scoring, and ``score_new_cohorts`` accepts either.
    """
    output_path = resolve_output_dir(spark, output_dir, "renewal")
    window = DayRange.of(first_day, last_day or _default_last_day(spark, data_dir))

    def train_and_save(extract_dir: str, model_name: str) -> str:
        matrix = segment_and_scale(cleaned_extract(spark, extract_dir))
        model, _ = tune_forest(matrix, forest_sizes, n_folds, max_fit_rows)
        model.save(f"{output_path}/{model_name}_model")
        return f"{output_path}/{model_name}_model"

    def retrain_and_build_holdout() -> list:
        training_extract_from_logs(
            spark, data_dir, window.first, window.last, f"{output_path}/extract"
        )
        train_ids = read_table(spark, f"{output_path}/extract", "label_extract").select(
            "user_id"
        )
        return run_concurrently(
            spark,
            lambda: train_and_save(f"{output_path}/extract", "new"),
            lambda: materialize(
                _build_backtest_cohorts(spark, data_dir, window.last).join(
                    train_ids, "user_id", "left_anti"
                )
            ),
        )

    old_dir, (new_dir, holdout) = run_concurrently(
        spark,
        lambda: model_dir or train_and_save(data_dir, "old"),
        retrain_and_build_holdout,
    )
    (old_scores, old_f1), (new_scores, new_f1) = map_concurrently(
        spark,
        lambda model: _evaluate_model(holdout, *model, f"{output_path}/reports"),
        [("old", old_dir), ("new", new_dir)],
    )
    logger.info(
        "On later cohorts the old model has a weighted F1 of %.4f, the new one of %.4f",
        old_f1,
        new_f1,
    )
    comparison = old_scores.join(new_scores.drop("y"), KEY_COLUMNS).withColumn(
        "better", lit("new" if new_f1 > old_f1 else "old")
    )
    return write_table(comparison, f"{output_path}/backtest")


def _default_last_day(spark: SparkSession, data_dir: str) -> date:
    (max_event_date,) = (
        read_table(spark, data_dir, "app_events").agg(F.max("event_date")).first()
    )
    if max_event_date is None:
        raise ValueError("The event log has no days to learn from")
    return max_event_date - timedelta(BACKTEST_DAYS)


def _build_backtest_cohorts(
    spark: SparkSession, data_dir: str, last_day: date
) -> DataFrame:
    """Build features and labels for the cohorts after the training window's label horizon."""
    days = DayRange(last_day + timedelta(HORIZON + 1))
    logs = read_feature_logs(spark, data_dir, days)
    features = feature_table(
        new_user_cohort(logs.app_events), logs, read_value_lists(spark, data_dir)
    )
    return add_label(features.drop("actions"), logs.app_events, days=days)


def _evaluate_model(
    users: DataFrame, model_name: str, model_dir: str, reports_dir: str
) -> tuple[DataFrame, float]:
    """Write a saved model's reports. Return its scores, in columns suffixed with its name, and its weighted F1."""
    scores = materialize(
        PipelineModel.load(model_dir)
        .transform(users)
        .select(*KEY_COLUMNS, "y", "probability", "prediction")
    )
    overall_metrics = materialize(quality(scores))
    label_metrics = (
        label_report(scores.withColumn("split", lit(TEST)))
        .filter(col("split") == TEST)
        .drop("split")
    )
    write_report(overall_metrics, f"{reports_dir}/{model_name}_quality")
    write_report(label_metrics, f"{reports_dir}/{model_name}_report")
    renamed_scores = scores.withColumnsRenamed(
        {column: f"{column}_{model_name}" for column in ("probability", "prediction")}
    )
    return renamed_scores, overall_metrics.first().weighted_f1
