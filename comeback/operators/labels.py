"""Retention labels.

``y`` is 1 if the user has any event exactly ``horizon`` days after the cohort date, and 0 otherwise.
Until the log reaches that date, the label is immature and ``y`` is null: treating those users as
churned would make the latest cohorts appear to have zero retention.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, explode, lit, when

from comeback.config import HORIZON, HORIZONS, KEY_COLUMNS
from comeback.functions.dates import ALL_DAYS, DayRange
from comeback.operators.relational import flag_matches


def last_logged_day(events: DataFrame) -> Column:
    """Return the latest event date as a scalar subquery."""
    return events.agg(F.max("event_date")).scalar()


def label_if_mature(
    label: Column, horizon: Column | int, max_event_date: Column
) -> Column:
    """Return ``label``, or null if ``cohort_date`` plus ``horizon`` is after ``max_event_date``."""
    return when(date_add("cohort_date", horizon) <= max_event_date, label)


def _check_horizons(*horizons: int) -> None:
    if not horizons or min(horizons) < 1:
        raise ValueError(f"A horizon is a number of days from 1 up, not {horizons}")


def add_label(
    cohort: DataFrame,
    events: DataFrame,
    horizon: int = HORIZON,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Add the retention label ``y`` to rows that have the cohort key.

    ``events`` is the full log. If all cohort dates are known to fall within ``days``, user IDs are read
    only for the corresponding return dates, and earlier dates are not scanned.
    """
    _check_horizons(horizon)
    return_days = days.shifted(horizon)
    return_events = events.filter(return_days.covers("event_date"))
    flagged_df = flag_matches(
        cohort,
        return_events.withColumn("cohort_date", date_sub("event_date", horizon)),
        KEY_COLUMNS,
        "y",
    )
    max_event_date = last_logged_day(
        events.filter(DayRange(return_days.first).covers("event_date"))
    )
    return flagged_df.withColumn(
        "y", label_if_mature(col("y"), horizon, max_event_date)
    )


def get_mature_labels(
    cohort: DataFrame, events: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Return the cohort rows whose label is mature, with ``y`` added."""
    mature_cohort = cohort.filter(
        date_add("cohort_date", horizon) <= last_logged_day(events)
    )
    return add_label(mature_cohort, events, horizon)


def label_horizons(
    cohort: DataFrame, events: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return one row with ``horizon`` and ``y`` per cohort row and horizon, using a single join."""
    _check_horizons(*horizons)
    targets = cohort.withColumn("horizon", explode(lit(sorted(set(horizons)))))
    targets = targets.withColumn("event_date", date_add("cohort_date", "horizon"))
    flagged_df = flag_matches(targets, events, ["user_id", "event_date"], "y")
    label = label_if_mature(col("y"), col("horizon"), last_logged_day(events))
    return flagged_df.select(*cohort.columns, "horizon", label.alias("y"))
