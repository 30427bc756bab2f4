"""Structured Streaming jobs.

Each job processes the available input files, ``files_per_batch`` at a time, and returns its output
table. Rerun it with the same ``output_dir`` to process new files, or set ``every`` to a trigger
interval to run it continuously. Each job requires its own ``output_dir``. The final table is
independent of arrival order, batch sizes and restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from comeback.config import HORIZON
from comeback.ml.trees import Forest
from comeback.sources.id_lists import parse_lines
from comeback.streaming import tables
from comeback.streaming.landing import run_stream, stream_lines, stream_table


def follow_cohorts(
    spark: SparkSession,
    events_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the ``cohorts`` table from first-login events."""
    events = stream_table(spark, events_dir, "app_events", files_per_batch)
    return tables.LiveCohorts(spark, output_dir).follow(events, every)


def stream_registered_logins(
    spark: SparkSession,
    events_dir: str,
    accounts_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``registered_logins``: users who registered on the day of their first login."""
    events = stream_table(spark, events_dir, "app_events", files_per_batch)
    accounts = stream_table(spark, accounts_dir, "accounts", files_per_batch)
    table = tables.LiveRegisteredLogins(spark, output_dir)
    return table.follow(table.arrivals(events, accounts), every)


def follow_first_day_counts(
    spark: SparkSession,
    events_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``first_day_counts``, including events that arrive before the first login."""
    events = stream_table(spark, events_dir, "app_events", files_per_batch)
    return tables.LiveActionCounts(spark, output_dir).follow(events, every)


def follow_retention_labels(
    spark: SparkSession,
    events_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Incrementally update ``labels`` as cohorts mature, correcting them for late-arriving events."""
    events = stream_table(spark, events_dir, "app_events", files_per_batch)
    return tables.LiveLabels(spark, output_dir, horizon).follow(events, every)


def follow_key_path_counts(
    spark: SparkSession,
    events_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``key_path_counts`` from events that may arrive out of order."""
    events = stream_table(spark, events_dir, "app_events", files_per_batch)
    return tables.LivePathCounts(spark, output_dir).follow(events, every)


def stream_cohort_files(
    spark: SparkSession,
    lists_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the id lists under ``lists_dir`` into ``cohorts`` and return daily totals."""
    table = tables.LiveListedCohorts(spark, output_dir)
    table.follow(parse_lines(stream_lines(spark, lists_dir, files_per_batch)), every)
    return table.summary()


def stream_scores(
    spark: SparkSession,
    features_dir: str,
    forest_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming feature rows with a saved forest model and append the results to ``scores``."""
    features = stream_table(spark, features_dir, "feature_extract", files_per_batch)
    scores = (
        Forest.load(forest_dir)
        .transform(features)
        .select("row_id", "user_id", "probability", "prediction")
    )
    path = f"{output_dir}/scores"
    # The file sink records committed files in its metadata log, so output from failed attempts is never read.
    run_stream(
        scores.writeStream.format("parquet").option("path", path), output_dir, every
    )
    return spark.read.schema(scores.schema).parquet(path)
