"""Live table implementations. Each defines how to reduce a batch to journal entries and derive rows from them."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit

from comeback.config import FIRST_LOGIN, HORIZON, KEY_COLUMNS, KEY_PATHS
from comeback.functions.columns import alias_columns
from comeback.operators.cohorts import add_cohort_key, is_first_login, new_user_cohort
from comeback.operators.features import ACTIONS, action_count_aggregates, action_events
from comeback.operators.labels import label_if_mature
from comeback.operators.paths import count_paths
from comeback.operators.relational import add_totals, flag_matches, union_by_name
from comeback.operators.sequences import APP_NAVIGATION, navigation_steps
from comeback.session import cached, materialize
from comeback.sources import id_lists
from comeback.sources.day_tables import DayPartitionedTable
from comeback.sources.schemas import (
    COHORTS_SCHEMA,
    DATE,
    INT,
    LABELS_SCHEMA,
    LOCAL_TIME,
    LONG,
    TEXT,
    build_schema,
)
from comeback.streaming.live_table import JOURNAL, LiveTable, write_batch

LANDED_LISTS = build_schema(cohort_date=DATE, folder=TEXT, n_lines=LONG)


def _mark_cohort_members(cohort: DataFrame) -> DataFrame:
    return cohort.withColumn("joins_cohort", lit(True))


class LiveCohorts(LiveTable):
    """Daily cohorts built from an event stream."""

    name = "cohorts"
    schema = COHORTS_SCHEMA

    def reduce(self, batch: DataFrame) -> DataFrame:
        return _mark_cohort_members(new_user_cohort(batch))

    def derive(self, cohort: DataFrame, entries: DataFrame) -> DataFrame:
        return cohort


class LiveListedCohorts(LiveCohorts):
    """Daily cohorts built from a stream of parsed id list lines.

    Also writes rejected lines to ``quarantine`` and per-list line counts to ``landed_lists``.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.landed = DayPartitionedTable(
            spark, f"{output_dir}/landed_lists", LANDED_LISTS
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        return _mark_cohort_members(id_lists.build_listed_cohort(batch))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as lines:
            counts = (
                id_lists.valid_lines(lines)
                .groupBy("cohort_date", "folder")
                .agg(count("*").alias("n_lines"))
            )
            write_batch(counts, batch_id, self.landed.path, "cohort_date")
            write_batch(
                id_lists.rejected_lines(lines),
                batch_id,
                f"{self.output_dir}/quarantine",
            )
            super().apply(lines, batch_id)

    def summary(self) -> DataFrame:
        """Return daily counts of ingested lists, valid lines and distinct stored users."""
        # Count distinct folders: each holds one list per day, whose parts may arrive in different batches.
        aggregates = {"n_files": count_distinct("folder"), "n_lines": F.sum("n_lines")}
        daily_totals = (
            self.landed.read().groupBy("cohort_date").agg(*alias_columns(aggregates))
        )
        return add_totals(
            daily_totals, self.table.read(), ["cohort_date"], {"n_users": count("*")}
        )


class LiveRegisteredLogins(LiveTable):
    """Cohort rows with a same-day registration, built from the :meth:`arrivals` stream."""

    name = "registered_logins"
    schema = build_schema(COHORTS_SCHEMA, registered_at=LOCAL_TIME)
    journal_schema = build_schema(JOURNAL, registered_at=LOCAL_TIME)

    @staticmethod
    def arrivals(events: DataFrame, accounts: DataFrame) -> DataFrame:
        """Union first logins and registrations into one stream. Either may arrive first."""
        logins = _mark_cohort_members(
            add_cohort_key(events.filter(is_first_login()), "event_date").select(
                KEY_COLUMNS
            )
        )
        return union_by_name(
            logins, add_cohort_key(accounts, "ts").select(*KEY_COLUMNS, "ts")
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(KEY_COLUMNS).agg(
            bool_or("joins_cohort").alias("joins_cohort"),
            F.min("ts").alias("registered_at"),
        )

    def totals(self) -> dict[str, Column]:
        return {"registered_at": F.min("registered_at")}

    def derive(self, cohort: DataFrame, entries: DataFrame) -> DataFrame:
        return cohort.join(
            self.fold(entries.dropna(subset="registered_at")), KEY_COLUMNS
        ).select(self.schema.names)


class LiveActionCounts(LiveTable):
    """First-day action counts per cohort row, built from an event stream."""

    name = "first_day_counts"
    schema = build_schema(COHORTS_SCHEMA, **dict.fromkeys(ACTIONS, LONG))
    journal_schema = build_schema(JOURNAL, **dict.fromkeys(ACTIONS, LONG))

    def reduce(self, batch: DataFrame) -> DataFrame:
        events = add_cohort_key(
            batch.filter(col("event").isin(FIRST_LOGIN, *action_events())), "event_date"
        )
        return events.groupBy(KEY_COLUMNS).agg(
            bool_or(is_first_login()).alias("joins_cohort"),
            *alias_columns(action_count_aggregates()),
        )

    def totals(self) -> dict[str, Column]:
        return {name: F.sum(name) for name in ACTIONS}

    def derive(self, cohort: DataFrame, entries: DataFrame) -> DataFrame:
        return cohort.join(self.fold(entries), KEY_COLUMNS).select(self.schema.names)


class LiveLabels(LiveTable):
    """Retention labels per cohort row, built from an event stream."""

    name = "labels"
    schema = LABELS_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str, horizon: int = HORIZON):
        super().__init__(spark, output_dir)
        self.horizon = horizon
        self.day_offsets = (0, horizon)

    def reduce(self, batch: DataFrame) -> DataFrame:
        # Keep events with a null user_id, as one entry per day, because they also advance the latest event date.
        user_days = batch.dropna(subset="event_date").groupBy(
            "user_id", col("event_date").alias("cohort_date")
        )
        return user_days.agg(bool_or(is_first_login()).alias("joins_cohort"))

    def can_change_row(self) -> Column:
        """Match first logins and horizon-day activity. Other cohort-day events cannot change a label."""
        return col("joins_cohort") | (col("day_offset") == self.horizon)

    def outdated_days(self, batch_id: int) -> set[date]:
        """Return the cohort days whose labels mature in this batch."""
        previous_max_day = self.journal.latest_day(before_batch=batch_id)
        if previous_max_day is None:
            return set()
        days = self.journal.days()
        return {
            day
            for day in days
            if previous_max_day < day + timedelta(self.horizon) <= days[-1]
        }

    def derive(self, cohort: DataFrame, entries: DataFrame) -> DataFrame:
        flagged = flag_matches(
            cohort, entries.filter(col("day_offset") == self.horizon), KEY_COLUMNS, "y"
        )
        return flagged.withColumn(
            "y", label_if_mature(col("y"), self.horizon, lit(self.journal.days()[-1]))
        )


class LivePathCounts(LiveTable):
    """Key path counts per cohort row, built from an event stream.

    A late-arriving step can complete or break a path, so the journal stores every step, and the sequences
    affected by a batch are re-sorted and recounted.
    """

    name = "key_path_counts"
    schema = build_schema(COHORTS_SCHEMA, **dict.fromkeys(KEY_PATHS, INT))
    journal_schema = build_schema(JOURNAL, ts=LOCAL_TIME, event_id=LONG, token=TEXT)
    fold = None

    def reduce(self, batch: DataFrame) -> DataFrame:
        return union_by_name(
            _mark_cohort_members(materialize(new_user_cohort(batch))),
            navigation_steps(batch),
        )

    def read_batch(self, batch: DataFrame) -> DataFrame:
        # Logins and steps are separate branches of the plan, so materialize first to scan the batch only once.
        events = batch.filter(is_first_login() | APP_NAVIGATION.is_step())
        events = events.select(
            "user_id",
            "event_date",
            "ts",
            "event_id",
            "event",
            "screen_name",
            "action_type",
        )
        return self.reduce(materialize(events)).select(self.journal_schema.names)

    def derive(self, cohort: DataFrame, entries: DataFrame) -> DataFrame:
        # Counting takes several passes. Materialize the steps to avoid rescanning whole journal partitions each time.
        steps = materialize(
            entries.dropna(subset="token").select(
                *KEY_COLUMNS, "ts", "event_id", "token"
            )
        )
        return count_paths(cohort, steps)
