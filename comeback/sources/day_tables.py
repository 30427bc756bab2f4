"""Tables partitioned by day, with one ``<day column>=YYYY-MM-DD`` directory per partition.

Writes use Spark's dynamic partition overwrite, which replaces the partitions present in the data.
Existing partitions in the target range that receive no rows are truncated. All other partitions
are left untouched, which makes every daily job idempotent.
"""

from collections.abc import Collection, Container, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from comeback.functions.dates import ALL_DAYS
from comeback.session import map_concurrently, create_small_dataframe
from comeback.sources.folders import find_files, list_names

# Spark's partition name for rows with a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def distinct_days(df: DataFrame, day_column: str = "cohort_date") -> list[date]:
    """Return a column's distinct non-null dates, sorted. Dates are low-cardinality, so collecting is safe."""
    days_df = df.select(day_column).filter(col(day_column).isNotNull()).distinct()
    return sorted(day for (day,) in days_df.collect())


def count_rows_per_day(df: DataFrame) -> dict[date, int]:
    """Return the row count for each ``cohort_date``."""
    return dict(df.groupBy("cohort_date").count().collect())


def list_partition_files(
    spark: SparkSession, path: str, days: Collection[date] | None, pattern: str
) -> Iterator[tuple[date, str, int]]:
    """Yield (day, partition-relative path, size) for files matching a glob in the ``days`` partitions (None: all)."""
    if days is None or days:
        day_glob = "*" if days is None else "{" + ",".join(map(str, days)) + "}"
        for file_path, size in find_files(
            spark, path, f"cohort_date={day_glob}/{pattern}"
        ).items():
            day, _, relative_path = file_path.removeprefix("cohort_date=").partition(
                "/"
            )
            yield date.fromisoformat(day), relative_path, size


def partition_writer(
    df: DataFrame, *partition_by: str, order_by: Sequence[Column | str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``.

    Rebalancing produces one file for a small partition and spreads a large one across many tasks.
    """
    sorted_df = df.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *order_by
    )
    writer = sorted_df.write.partitionBy(*partition_by)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table partitioned by day. Reads as empty if it does not exist yet."""

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str = "cohort_date"
    file_format: str = "parquet"
    write_options: Mapping[str, object] = field(default_factory=dict)

    def days(self) -> list[date]:
        """Return the existing partition dates in ascending order."""
        parts = (name.partition("=") for name in list_names(self.spark, self.path))
        return [
            date.fromisoformat(day)
            for column, _, day in parts
            if column == self.day_column and day != NULL_PARTITION
        ]

    def day_path(self, day: date | str) -> str:
        """Return the partition path for ``day``."""
        return f"{self.path}/{self.day_column}={day}"

    def read(self, days: Container[date] = ALL_DAYS) -> DataFrame:
        """Read the rows for ``days``, without listing files in other partitions."""
        paths = [self.day_path(day) for day in self.days() if day in days]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        df = self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.path
        )
        return df.select(self.schema.names)

    def replace_days(
        self,
        df: DataFrame,
        target_days: Container[date] | None = None,
        order_by: Sequence[Column | str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any other existing ones in ``target_days``.

        The null partition falls in no date range, so every write with ``target_days`` replaces it as well.
        """
        df = df.select(self.schema.names)
        target_partitions = (
            [NULL_PARTITION, *(day for day in self.days() if day in target_days)]
            if target_days
            else []
        )
        files_before = {
            folder: list_names(self.spark, folder)
            for folder in map(self.day_path, target_partitions)
        }
        writer = partition_writer(df, self.day_column, order_by=order_by)
        writer.save(self.path, self.file_format, **self.write_options)

        def truncate_partition(folder: str) -> None:
            df.drop(self.day_column).limit(0).write.save(
                folder, self.file_format, "overwrite", **self.write_options
            )

        # Every write generates new file names, so an unchanged listing means the partition received no rows.
        stale_paths = [
            folder
            for folder, files in files_before.items()
            if files and list_names(self.spark, folder) == files
        ]
        map_concurrently(self.spark, truncate_partition, stale_paths)
