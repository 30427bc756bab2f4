"""First-day navigation analysis for new users. Each job reads only the given date range (all days by default)."""

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.dates import Day, DayRange
from comeback.operators import paths
from comeback.operators.cohorts import new_user_cohort
from comeback.operators.sequences import (
    build_action_strings,
    navigation_steps,
    build_sequence_chunks,
)
from comeback.sources.tables import read_table


def _read_cohort_and_steps(
    spark: SparkSession, data_dir: str, first: Day, last: Day
) -> tuple[DataFrame, DataFrame]:
    events = read_table(spark, data_dir, "app_events", DayRange.of(first, last))
    return new_user_cohort(events), navigation_steps(events)


def action_sequences(
    spark: SparkSession, data_dir: str, first_day: Day = None, last_day: Day = None
) -> DataFrame:
    """Concatenate each new user's first-day navigation steps into one string, in timestamp order."""
    return build_action_strings(
        build_sequence_chunks(
            *_read_cohort_and_steps(spark, data_dir, first_day, last_day)
        )
    )


def key_path_counts(
    spark: SparkSession, data_dir: str, first_day: Day = None, last_day: Day = None
) -> DataFrame:
    """Count occurrences of each key path per new user, requiring consecutive steps."""
    return paths.count_paths(
        *_read_cohort_and_steps(spark, data_dir, first_day, last_day)
    )


def key_path_counts_with_repeats(
    spark: SparkSession, data_dir: str, first_day: Day = None, last_day: Day = None
) -> DataFrame:
    """Count occurrences of each key path per new user, ignoring consecutive repeats such as reloads and double taps."""
    return paths.count_paths(
        *_read_cohort_and_steps(spark, data_dir, first_day, last_day),
        allow_repeats=True
    )


def key_path_funnel(
    spark: SparkSession, data_dir: str, first_day: Day = None, last_day: Day = None
) -> DataFrame:
    """Compute the funnel for each key path, showing where new users drop off."""
    return paths.path_funnel(
        *_read_cohort_and_steps(spark, data_dir, first_day, last_day)
    )


def action_transitions(
    spark: SparkSession, data_dir: str, first_day: Day = None, last_day: Day = None
) -> DataFrame:
    """Count transitions between consecutive first-day actions, to find paths worth tracking."""
    return paths.transitions(
        *_read_cohort_and_steps(spark, data_dir, first_day, last_day)
    )
