"""Base class for cohort tables that are upserted after every micro-batch.

Events are accepted no matter how late they arrive, so no watermark could expire streaming state and
it would grow without bound with every user-day. State is stored in files instead: each batch is
reduced and appended to a *journal* partitioned by day. The affected cohort rows are then recomputed
from the journal and upserted. Unaffected days are not read, and only buckets that contain a changed
row are rewritten.

Rows depend only on the journal, so replaying a batch after a failure is idempotent, provided the
file system renames directories atomically.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    date_sub,
    lit,
)
from pyspark.sql.types import StructType

from comeback.config import KEY_COLUMNS
from comeback.functions.columns import alias_columns
from comeback.operators.membership import prefilter_to_cohort
from comeback.operators.relational import flag_matches, is_broadcastable, union_by_name
from comeback.session import CountedDataFrame, materialize, materialize_with_metrics
from comeback.sources.bucketed_tables import BucketedTable
from comeback.sources.day_tables import partition_writer
from comeback.sources.schemas import BOOLEAN, COHORTS_SCHEMA, build_schema
from comeback.streaming.journal import Journal
from comeback.streaming.landing import run_stream

# Base journal schema. joins_cohort marks entries that add their user to that day's cohort.
JOURNAL = build_schema(COHORTS_SCHEMA, joins_cohort=BOOLEAN)


def write_batch(df: DataFrame, batch_id: int, path: str, *partition_by: str) -> None:
    """Write rows partitioned by batch id, so a replayed batch overwrites its earlier output."""
    partition_writer(
        df.withColumn("batch", lit(batch_id)), *partition_by, "batch"
    ).parquet(path)


class LiveTable(ABC):
    """An incrementally updated table with one row per cohort key, stored in ``<output_dir>/<name>``."""

    name: str
    schema: StructType
    journal_schema: StructType = JOURNAL

    # A cohort row depends on its user's journal entries at these day offsets from the cohort date.
    day_offsets: tuple[int, ...] = (0,)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.table = BucketedTable(spark, f"{output_dir}/{self.name}", self.schema)
        self.journal = Journal(spark, f"{output_dir}/journal", self.journal_schema)

    @abstractmethod
    def reduce(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch to the minimal journal entries that :meth:`derive` needs."""

    @abstractmethod
    def derive(self, cohort: DataFrame, entries: DataFrame) -> DataFrame:
        """Compute the table rows for ``cohort`` from all of its journal entries.

        ``entries`` is not yet aggregated by :meth:`fold`, is keyed like ``cohort`` and includes ``day_offset``.
        """

    def read_batch(self, batch: DataFrame) -> DataFrame:
        """Apply :meth:`reduce` in a single scan of the batch. The result is cheap to reuse."""
        return materialize(self.reduce(batch).select(self.journal_schema.names))

    def totals(self) -> dict[str, Column]:
        """Return the aggregate expressions for the table-specific journal columns."""
        return {}

    def fold(self, entries: DataFrame) -> DataFrame:
        """Aggregate journal entries by user and day. Subclasses that need every entry set this to None."""
        aggregates = {"joins_cohort": bool_or("joins_cohort"), **self.totals()}
        return entries.groupBy(KEY_COLUMNS).agg(*alias_columns(aggregates))

    def can_change_row(self) -> Column:
        """Return a predicate for new entries that can change a dependent cohort row. It may use ``day_offset``."""
        return lit(True)

    def outdated_days(self, batch_id: int) -> set[date]:
        """Return the days to fully recompute for this batch, even if it has no entries for them."""
        return set()

    def follow(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Apply each micro-batch of the stream and return the stored table when the query terminates."""
        run_stream(
            stream.writeStream.foreachBatch(self.apply),
            self.output_dir,
            trigger_interval,
        )
        return self.table.read()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Append one micro-batch to the journal and upsert the affected rows."""
        new_entries = self.read_batch(batch)
        new_counts = self.journal.append(new_entries, batch_id, self.fold)
        changed = self._changed_rows(new_entries, new_counts, batch_id)
        changed, n_changed, days = materialize_with_metrics(
            changed, count("*"), collect_set("cohort_date")
        )
        if not n_changed:
            return
        entries = self._entries_for([date.fromisoformat(day) for day in days])
        # Optimization only: without this filter, ``derive`` processes all users' entries before joining.
        entries = prefilter_to_cohort(entries, CountedDataFrame(changed, n_changed))
        self.table.upsert(self.derive(changed, entries), changed)

    def _changed_rows(
        self, new_entries: DataFrame, new_counts: Mapping[date, int], batch_id: int
    ) -> DataFrame:
        """Return the keys of the cohort rows affected by the batch, plus all keys on outdated days."""
        outdated = self.outdated_days(batch_id)
        days = {
            day - timedelta(offset) for day in new_counts for offset in self.day_offsets
        } | outdated
        # Missing buckets are fully recomputed, which also restores any lost in a failed commit.
        layout = self.table.layout(days)
        current_days = {bucket.day for bucket in layout.files} - outdated
        is_current = col("cohort_date").isin(sorted(current_days)) & layout.is_stored()

        # Only new entries for current rows need a lookup; the other rows are recomputed regardless.
        affected = union_by_name(
            *(_shift_cohort_key(new_entries, offset) for offset in self.day_offsets)
        )
        affected = affected.filter(is_current & self.can_change_row())
        max_rows = sum(
            new_counts.get(day + timedelta(offset), 0)
            for day in current_days
            for offset in self.day_offsets
        )

        def select_changed_keys(members: DataFrame, lookup: DataFrame) -> DataFrame:
            flagged = flag_matches(members, lookup, KEY_COLUMNS, "has_news")
            return flagged.filter((col("has_news") == 1) | ~is_current).select(
                KEY_COLUMNS
            )

        members = (
            self.journal.read(days).filter("joins_cohort").select(KEY_COLUMNS).dropna()
        )
        if is_broadcastable(max_rows):
            # Broadcast so that a few late events do not shuffle every cohort member of their days.
            return select_changed_keys(members, broadcast(affected)).distinct()
        return select_changed_keys(members.distinct(), affected)

    def _entries_for(self, days: Collection[date]) -> DataFrame:
        def read_at_offset(offset: int) -> DataFrame:
            return _shift_cohort_key(
                self.journal.read({day + timedelta(offset) for day in days}), offset
            )

        return union_by_name(*map(read_at_offset, self.day_offsets))


def _shift_cohort_key(entries: DataFrame, offset: int) -> DataFrame:
    """Shift ``cohort_date`` back by ``offset`` days so entries join to the cohort rows that depend on them."""
    shifted_columns = {
        "cohort_date": date_sub("cohort_date", offset),
        "day_offset": lit(offset),
    }
    return entries.dropna(subset="user_id").withColumns(shifted_columns)
