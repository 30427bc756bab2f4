"""Tables of cohort rows that take upserts, in ``cohort_date=YYYY-MM-DD/bucket=N`` folders.

Parquet cannot change a row in place, so an upsert rewrites the folders that its rows lie in. A day is therefore
divided by a hash of the user, and one changed row costs one bucket, however large its day. A small day has a
single bucket. As it grows, their number doubles, and a marker in the day's folder records it.

Readers take from each bucket only the rows that belong there by that marker. Dividing a day thus leaves the
table right after each of its steps: copying rows to the new buckets, setting the marker, and thinning the old ones.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, pmod, xxhash64
from pyspark.sql.types import StructType

from comeback.config import KEY_COLUMNS
from comeback.functions.dates import value_by_day
from comeback.operators.relational import broadcast_if_small
from comeback.session import map_concurrently, create_small_dataframe
from comeback.sources.day_tables import (
    list_partition_files,
    partition_writer,
    count_rows_per_day,
)
from comeback.sources.folders import create_marker
from comeback.sources.schemas import INT, build_schema

BUCKET_BYTES = 16 << 20

# Estimated on-disk size of an incoming row.
ROW_BYTES = 32

MARKER = "_buckets-"


class Bucket(NamedTuple):
    """A table partition, identified by day and bucket number."""

    day: date
    number: int


class BucketLayout(NamedTuple):
    """Storage layout of a set of days: bucket counts for multi-bucket days, and file sizes per bucket."""

    n_buckets: dict[date, int]
    files: dict[Bucket, dict[str, int]]

    def bucket(self) -> Column:
        """Return an expression for each row's bucket number."""
        return pmod(xxhash64("user_id"), value_by_day(self.n_buckets, 1)).cast("int")

    def is_stored(self) -> Column:
        """Return a predicate that is true if the row's bucket has been written."""
        return concat_ws("/", "cohort_date", self.bucket()).isin(
            [f"{day}/{number}" for day, number in self.files]
        )


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table with one row per cohort key. Reads as empty if it does not exist yet."""

    spark: SparkSession
    path: str
    schema: StructType
    bucket_bytes: int = BUCKET_BYTES

    def layout(self, days: Collection[date] | None = None) -> BucketLayout:
        """Return the bucket layout of ``days`` (default: all), without listing files in other partitions."""
        n_buckets, files = {}, defaultdict(dict)
        for day, name, _ in list_partition_files(
            self.spark, self.path, days, f"{{{MARKER},part-}}*"
        ):
            if not name.startswith(MARKER):
                raise ValueError(
                    f"{self.path} is not divided into buckets; upsert its rows into a new folder"
                )
            n_buckets[day] = max(n_buckets.get(day, 1), int(name.removeprefix(MARKER)))
        for day, path, size in list_partition_files(
            self.spark, self.path, days, "bucket=*/part-*"
        ):
            number, name = path.removeprefix("bucket=").split("/")
            files[Bucket(day, int(number))][name] = size
        return BucketLayout(n_buckets, dict(files))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows for ``days`` (default: all)."""
        layout = self.layout(days)
        return self._read(layout, layout.files)

    def upsert(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert ``df`` by cohort key, rewriting only the affected buckets.

        ``df`` is evaluated more than once unless ``keys``, a cheap-to-read DataFrame of all its keys, is given.
        Existing rows whose key is in ``keys`` but not in ``df`` are deleted.
        """
        keys = (df if keys is None else keys).select(KEY_COLUMNS)
        incoming_counts = count_rows_per_day(keys)
        if not incoming_counts:
            return
        layout = self._make_room(incoming_counts)
        affected_buckets = [Bucket(day, 0) for day in incoming_counts]
        if layout.n_buckets:
            affected_buckets = [
                Bucket(*row)
                for row in keys.select("cohort_date", layout.bucket())
                .distinct()
                .collect()
            ]
        unchanged_df = self._read(layout, affected_buckets).join(
            broadcast_if_small(keys, sum(incoming_counts.values())),
            KEY_COLUMNS,
            "left_anti",
        )
        self.replace_buckets(
            unchanged_df.unionByName(df.select(self.schema.names)),
            layout,
            affected_buckets,
        )

    def replace_buckets(
        self, df: DataFrame, layout: BucketLayout, target_buckets: Collection[Bucket]
    ) -> None:
        """Overwrite the buckets present in ``df`` and truncate any other existing ``target_buckets``."""
        df = df.select(self.schema.names)
        writer = partition_writer(
            df.withColumn("bucket", layout.bucket()),
            "cohort_date",
            "bucket",
            order_by=KEY_COLUMNS[:1],
        )
        writer.parquet(self.path)

        def truncate_bucket(bucket: Bucket) -> None:
            df.drop("cohort_date").limit(0).write.parquet(
                self._folder(bucket), "overwrite"
            )

        # Every write generates new file names, so an unchanged listing means the bucket received no rows.
        existing_buckets = [
            bucket for bucket in target_buckets if bucket in layout.files
        ]
        files_after = self.layout({bucket.day for bucket in existing_buckets}).files
        map_concurrently(
            self.spark,
            truncate_bucket,
            [
                bucket
                for bucket in existing_buckets
                if files_after.get(bucket) == layout.files[bucket]
            ],
        )

    def _folder(self, bucket: Bucket) -> str:
        return f"{self.path}/cohort_date={bucket.day}/bucket={bucket.number}"

    def _read(self, layout: BucketLayout, buckets: Collection[Bucket]) -> DataFrame:
        paths = [self._folder(bucket) for bucket in buckets if bucket in layout.files]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        df = self.spark.read.load(
            paths, "parquet", build_schema(self.schema, bucket=INT), basePath=self.path
        )
        return df.filter(col("bucket") == layout.bucket()).select(self.schema.names)

    def _make_room(self, incoming_counts: Mapping[date, int]) -> BucketLayout:
        """Rebucket days that would exceed the target bucket size, and return the layout of all incoming days."""
        old_layout = self.layout(incoming_counts)
        bytes_by_day = Counter(
            {day: n_rows * ROW_BYTES for day, n_rows in incoming_counts.items()}
        )
        for bucket, files in old_layout.files.items():
            bytes_by_day[bucket.day] += sum(files.values())
        required_counts = {
            day: 1 << (size // self.bucket_bytes).bit_length()
            for day, size in bytes_by_day.items()
        }
        increased_counts = {
            day: count
            for day, count in required_counts.items()
            if count > old_layout.n_buckets.get(day, 1)
        }
        if not increased_counts:
            return old_layout

        new_layout = BucketLayout(
            old_layout.n_buckets | increased_counts, old_layout.files
        )
        old_buckets = {
            Bucket(day, number)
            for day in increased_counts
            for number in range(old_layout.n_buckets.get(day, 1))
        }
        new_buckets = {
            Bucket(day, number)
            for day, count in increased_counts.items()
            for number in range(count)
        } - old_buckets
        has_rows = not old_buckets.isdisjoint(old_layout.files)
        if has_rows:
            self.replace_buckets(
                self._read(old_layout, old_buckets).filter(
                    new_layout.bucket() != old_layout.bucket()
                ),
                new_layout,
                new_buckets,
            )
        for day, count in increased_counts.items():
            create_marker(self.spark, f"{self.path}/cohort_date={day}/{MARKER}{count}")
        if has_rows:
            self.replace_buckets(
                self._read(new_layout, old_buckets), new_layout, old_buckets
            )
        return self.layout(incoming_counts)
