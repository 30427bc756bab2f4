"""Campaign page views, stored so that any slice of the pivot table can be read without rescanning the event log.

The pivot is sparse, so only non-zero counts are stored. It consists of three tables: the ``cohort`` rows, the
``pages`` dictionary, and ``page_views`` keyed by page index and partitioned into groups of consecutive pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit
from pyspark.sql.types import StructType

from comeback.operators import campaigns
from comeback.session import (
    CountedDataFrame,
    run_concurrently,
    materialize,
    create_small_dataframe,
)
from comeback.sources.outputs import write_table
from comeback.sources.schemas import COHORTS_SCHEMA, LONG, TEXT, build_schema

PAGES_SCHEMA = build_schema(title=TEXT, page=LONG)
PAGE_VIEWS_SCHEMA = build_schema(COHORTS_SCHEMA, page=LONG, views=LONG)


@dataclass(frozen=True)
class PageTable:
    """A sparse pivot table of page views stored under ``folder``."""

    spark: SparkSession
    folder: str

    def write(
        self,
        cohort: DataFrame,
        events: DataFrame,
        titles: Sequence[str],
        pages_per_group: int,
    ) -> None:
        """Write the cohort's view counts for ``titles``, in the given order, or for all pages if ``titles`` is empty.

        ``cohort`` and ``events`` are each evaluated once, regardless of the number of pages.
        """
        views = materialize(
            campaigns.page_views(write_table(cohort, f"{self.folder}/cohort"), events)
        )
        if titles:
            page_rows = [
                (title, page) for page, title in enumerate(dict.fromkeys(titles))
            ]
            pages = CountedDataFrame(
                create_small_dataframe(self.spark, page_rows, PAGES_SCHEMA),
                len(page_rows),
            )
        else:
            pages = campaigns.build_page_dictionary(views)
        page_group = call_function("div", "page", lit(pages_per_group))
        encoded_views = (
            campaigns.encode_page_titles(views, pages)
            .withColumn("page_group", page_group)
            .hint("rebalance", "page_group")
        )
        run_concurrently(
            self.spark,
            lambda: pages.rows.withColumn("page_group", page_group).write.parquet(
                f"{self.folder}/pages"
            ),
            lambda: encoded_views.write.parquet(
                f"{self.folder}/page_views", partitionBy="page_group"
            ),
        )

    def columns(self, groups: Sequence[int] = ()) -> DataFrame:
        """Return every cohort row with a zero-filled count column per page in ``groups`` (all groups by default)."""

        def read_page_groups(name: str, schema: StructType) -> DataFrame:
            table = self.spark.read.schema(
                build_schema(schema, page_group=LONG)
            ).parquet(f"{self.folder}/{name}")
            return (
                table.filter(col("page_group").isin(list(groups))) if groups else table
            ).select(schema.names)

        cohort = self.spark.read.schema(COHORTS_SCHEMA).parquet(f"{self.folder}/cohort")
        # Titles become column names, so collect only those in the requested groups to the driver.
        titles_by_page = {
            page: title
            for title, page in read_page_groups("pages", PAGES_SCHEMA).collect()
        }
        return campaigns.add_page_columns(
            cohort, read_page_groups("page_views", PAGE_VIEWS_SCHEMA), titles_by_page
        )
