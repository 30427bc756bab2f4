"""Jobs that compute and store retention labels for new users: retained (1), churned (0) or not yet known (null)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comeback.config import HORIZON, HORIZONS, KEY_COLUMNS
from comeback.functions.dates import Day, DayRange
from comeback.operators.cohorts import new_user_cohort
from comeback.operators.labels import add_label, label_horizons, get_mature_labels
from comeback.operators.relational import union_by_name
from comeback.session import run_concurrently, materialize, resolve_output_dir
from comeback.sources.csv_files import export_days
from comeback.sources.id_lists import publish_lists, read_listed_cohort
from comeback.sources.outputs import append_new_rows
from comeback.sources.schemas import LABELS_SCHEMA
from comeback.sources.tables import read_table


def retention_label_job(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = None,
    last_day: Day = None,
    horizon: int = HORIZON,
    output_dir: str | None = None,
) -> DataFrame:
    """Label the new users in the date range by whether they were active ``horizon`` days later.

    Writes each day's user IDs to ``cohort_lists`` and its labels to ``labels_csv``.
    """
    days = DayRange.of(first_day, last_day)
    output_path = resolve_output_dir(spark, output_dir, "labels")
    events = read_table(spark, data_dir, "app_events")
    cohort = new_user_cohort(events.filter(days.covers("event_date")))
    labels = materialize(add_label(cohort, events, horizon, days))
    run_concurrently(
        spark,
        lambda: publish_lists(labels, f"{output_path}/cohort_lists", days),
        lambda: export_days(labels, f"{output_path}/labels_csv", days),
    )
    return labels


def cohort_file_labels(
    spark: SparkSession,
    data_dir: str,
    list_dirs: Sequence[str] = (),
    horizon: int = HORIZON,
    first_day: Day = None,
    last_day: Day = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Label the users in the supplied ID lists, whether or not they logged in, and export ``labels_csv``.

    Falls back to the lists archived in the ``input_lines`` table if ``list_dirs`` is empty.
    """
    days = DayRange.of(first_day, last_day)
    cohort = read_listed_cohort(spark, data_dir, list_dirs, days).select(KEY_COLUMNS)
    labels = materialize(
        add_label(cohort, read_table(spark, data_dir, "app_events"), horizon, days)
    )
    export_days(
        labels,
        f"{resolve_output_dir(spark, output_dir, 'listed-labels')}/labels_csv",
        days,
    )
    return labels


def retention_horizons(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Label every new user for several horizons at once, one row per horizon."""
    events = read_table(spark, data_dir, "app_events")
    return label_horizons(new_user_cohort(events), events, horizons)


def label_history_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the undated label extract with the log's mature labels, and append new rows to ``label_history``."""
    events = read_table(spark, data_dir, "app_events")
    labels = union_by_name(
        read_table(spark, data_dir, "label_extract"),
        get_mature_labels(new_user_cohort(events), events),
    )
    output_path = resolve_output_dir(spark, output_dir, "label-history")
    return append_new_rows(
        labels.select(LABELS_SCHEMA.names), f"{output_path}/label_history"
    )
