"""A journal of streamed entries, partitioned by day, with size-tiered segment compaction.

Each batch writes one new segment per day that it has entries for, merging in that day's latest segments while they
are less than twice its size. After n batches, a day has about log n segments and each entry has been written about
log n times.

A segment is written to a slot with no live segment and is committed by a marker file that records its batch range.
Compacted segments remain intact until a later batch reuses their slots, so a batch that is replayed after a
failure reads the same input segments.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from datetime import date
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from comeback.functions.dates import value_by_day
from comeback.session import map_concurrently, create_small_dataframe
from comeback.sources.day_tables import (
    DayPartitionedTable,
    list_partition_files,
    partition_writer,
    count_rows_per_day,
)
from comeback.sources.folders import create_marker

STAMP = "_batch-"

# Segments below this size are always merged into the next one to avoid small files.
MIN_SEGMENT_ENTRIES = 1000

# Aggregation shuffles the whole new segment but removes at most as many entries as came from older segments.
# Only aggregate when those make up at least this fraction of the segment.
MIN_SHARE_TO_FOLD = 0.2

AggregateFn = Callable[[DataFrame], DataFrame]


class Segment(NamedTuple):
    """One day's entries from a range of batches. ``n_entries`` is the count before any aggregation."""

    day: date
    slot: int
    last_batch: int
    first_batch: int = 0
    n_entries: int = 0


class Journal:
    """Stores entries by cohort key (user and day). Keys may repeat, even within a segment."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folders = DayPartitionedTable(spark, path, schema)

    def days(self) -> list[date]:
        """Return the days that have entries, in ascending order."""
        return self._folders.days()

    def latest_day(self, before_batch: int) -> date | None:
        """Return the latest day with entries from batches before ``before_batch``."""
        return next(
            (
                day
                for day in reversed(self.days())
                if self.segments([day], before_batch)
            ),
            None,
        )

    def segments(
        self, days: Collection[date], before_batch: float = math.inf
    ) -> dict[date, list[Segment]]:
        """Return each non-empty day's live segments, oldest first, optionally as of the start of ``before_batch``."""
        committed = []
        for day, path, _ in list_partition_files(
            self._spark, self._folders.path, days, f"slot=*/{STAMP}*"
        ):
            slot, marker = path.removeprefix("slot=").split(f"/{STAMP}")
            committed.append(Segment(day, int(slot), *map(int, marker.split("-"))))
        live = defaultdict(list)
        for segment in sorted(committed, key=lambda segment: -segment.last_batch):
            if segment.last_batch < (
                live[segment.day][0].first_batch
                if segment.day in live
                else before_batch
            ):
                live[segment.day].insert(0, segment)
        return dict(live)

    def read(self, days: Collection[date]) -> DataFrame:
        """Read all entries for the given days."""
        return self._read(chain.from_iterable(self.segments(days).values()))

    def append(
        self, entries: DataFrame, batch_id: int, aggregate_fn: AggregateFn | None
    ) -> dict[date, int]:
        """Append a batch's materialized entries and return their count per day.

        If given, ``aggregate_fn`` merges the entries that are rewritten during compaction.
        """
        new_counts = count_rows_per_day(entries)
        live = self.segments(new_counts, batch_id)
        to_compact = []
        new_segments = []
        for day, n_entries in new_counts.items():
            existing, first_batch = live.get(day, []), batch_id
            slot = next(
                slot
                for slot in count()
                if all(segment.slot != slot for segment in existing)
            )
            while existing and existing[-1].n_entries < max(
                2 * n_entries, MIN_SEGMENT_ENTRIES
            ):
                to_compact.append(existing.pop())
                first_batch = to_compact[-1].first_batch
                n_entries = n_entries + to_compact[-1].n_entries
            new_segments.append(Segment(day, slot, batch_id, first_batch, n_entries))

        df = self._read(to_compact).unionByName(entries) if to_compact else entries
        days_to_aggregate = [
            s.day
            for s in new_segments
            if 1 - new_counts[s.day] / s.n_entries >= MIN_SHARE_TO_FOLD
        ]
        if aggregate_fn and days_to_aggregate:
            should_aggregate = col("cohort_date").isin(days_to_aggregate)
            df = aggregate_fn(df.filter(should_aggregate)).unionByName(
                df.filter(~should_aggregate)
            )
        df = df.withColumn(
            "slot",
            value_by_day({segment.day: segment.slot for segment in new_segments}, 0),
        )
        # Sort by joins_cohort so that reads of the few membership entries can skip the rest.
        partition_writer(
            df, "cohort_date", "slot", order_by=["joins_cohort", "user_id"]
        ).parquet(self._folders.path)
        map_concurrently(self._spark, self._stamp, new_segments)
        return new_counts

    def _folder(self, segment: Segment) -> str:
        return f"{self._folders.day_path(segment.day)}/slot={segment.slot}"

    def _stamp(self, segment: Segment) -> None:
        marker = (
            f"{STAMP}{segment.last_batch}-{segment.first_batch}-{segment.n_entries}"
        )
        create_marker(self._spark, f"{self._folder(segment)}/{marker}")

    def _read(self, segments: Iterable[Segment]) -> DataFrame:
        paths = list(map(self._folder, segments))
        schema = self._folders.schema
        if not paths:
            return create_small_dataframe(self._spark, [], schema)
        return self._spark.read.load(
            paths, "parquet", schema, basePath=self._folders.path
        ).select(schema.names)
