"""Staging tables of new users' first-day log data, partitioned by day.

Most log rows belong to other users, and the logs may be unpartitioned. Rescanning them for every batch of days
would make a backfill quadratic in its length. Instead, all days are staged in a single load, and each batch then
reads only its own partitions of a much smaller table.
"""

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.dates import DayRange
from comeback.operators import features
from comeback.operators.cohorts import new_user_cohort
from comeback.session import run_concurrently, materialize_with_count
from comeback.sources.day_tables import DayPartitionedTable
from comeback.sources.schemas import FIRST_DAY_EVENTS_SCHEMA, FIRST_DAY_USERS_SCHEMA
from comeback.sources.tables import read_feature_logs, read_value_lists


class FirstDayTables:
    """The ``first_day_users`` and ``first_day_events`` staging tables stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.users = DayPartitionedTable(
            spark, f"{folder}/first_day_users", FIRST_DAY_USERS_SCHEMA
        )
        self.events = DayPartitionedTable(
            spark, f"{folder}/first_day_events", FIRST_DAY_EVENTS_SCHEMA
        )

    def load(self, data_dir: str, days: DayRange) -> None:
        """Overwrite the partitions for ``days``. Scans the event log twice (first for logins) and other logs once."""
        logs = read_feature_logs(self._spark, data_dir, days)
        value_lists = read_value_lists(self._spark, data_dir)
        new_users = materialize_with_count(
            features.join_new_accounts(
                new_user_cohort(logs.app_events), logs.accounts, value_lists
            )
        )
        run_concurrently(
            self._spark,
            lambda: self.users.replace_days(
                features.add_auxiliary_features(new_users.rows, logs), days
            ),
            lambda: self.events.replace_days(
                features.own_events(new_users, logs.app_events), days
            ),
        )

    def features(self, days: DayRange) -> DataFrame:
        """Build the feature table for days that have already been loaded."""
        return features.add_event_features(
            self.users.read(days), self.events.read(days)
        )


def split_into_commit_batches(
    users_per_day: Mapping[date, int], max_users: int, max_days: int
) -> Iterator[DayRange]:
    """Group days, in date order, into the fewest batches within both limits. An oversized day is never split."""
    batch_days, n_users = [], 0
    for day, n_day_users in sorted(users_per_day.items()):
        if batch_days and (
            len(batch_days) >= max_days or n_users + n_day_users > max_users
        ):
            yield DayRange(batch_days[0], batch_days[-1])
            batch_days, n_users = [], 0
        batch_days.append(day)
        n_users += n_day_users
    if batch_days:
        yield DayRange(batch_days[0], batch_days[-1])
