"""First-day views of campaign pages."""

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sha2,
    sort_array,
    struct,
    try_element_at,
    unhex,
)

from comeback.config import CAMPAIGN, KEY_COLUMNS, PLACEHOLDER_TITLES, SCREEN_VIEW
from comeback.functions.columns import null_to_zero
from comeback.operators.cohorts import add_cohort_key
from comeback.operators.relational import add_totals, broadcast_if_small, add_row_number
from comeback.session import CountedDataFrame, materialize_with_count

# Number of page columns stored together, roughly the most that Spark can plan efficiently.
PAGES_PER_GROUP = 2_000
LABEL_LENGTH = 32


def page_views(cohort: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row with ``title`` and ``views`` per cohort row and campaign page viewed on the cohort date."""
    is_campaign_view = (
        (col("event") == SCREEN_VIEW)
        & (col("screen_name") == CAMPAIGN)
        & ~col("title").isin(*PLACEHOLDER_TITLES)
    )
    views = add_cohort_key(events.filter(is_campaign_view), "event_date").groupBy(
        *KEY_COLUMNS, "title"
    )
    return cohort.join(views.agg(count("*").alias("views")), KEY_COLUMNS)


def add_view_totals(cohort: DataFrame, views: DataFrame) -> DataFrame:
    """Add ``campaign_views`` (total views) and ``campaign_pages`` (distinct pages viewed)."""
    totals = {"campaign_views": F.sum("views"), "campaign_pages": count("*")}
    return add_totals(cohort, views, KEY_COLUMNS, totals)


def page_column_name(title: str) -> str:
    """Build a page's column name from a readable slug and a hash of the full title.

    Titles may differ only in case or contain characters that are invalid in column names. The name
    depends only on the title, so it is stable across runs.
    """
    slug = re.sub(r"\W+", "_", title).strip("_")[:LABEL_LENGTH]
    return f"views_{slug}_{hashlib.blake2b(title.encode(), digest_size=6).hexdigest()}"


def build_page_dictionary(views: DataFrame) -> CountedDataFrame:
    """Assign each distinct ``title`` a zero-based ``page`` index in code point order."""
    titles, n_titles = materialize_with_count(views.select("title").distinct())
    return CountedDataFrame(add_row_number(titles, ["title"], "page"), n_titles)


def encode_page_titles(
    views: DataFrame, page_dictionary: CountedDataFrame
) -> DataFrame:
    """Replace ``title`` with its ``page`` index, dropping views of pages that are not in the dictionary.

    Titles can be very long, so their hash is used as the join key to keep the lookup table small.
    """
    views, page_lookup = (
        df.withColumn("title", unhex(sha2("title", 256)))
        for df in (views, page_dictionary.rows)
    )
    return views.join(
        broadcast_if_small(page_lookup, page_dictionary.size), "title"
    ).drop("title")


def add_seen_pages(cohort: DataFrame, encoded_views: DataFrame) -> DataFrame:
    """Add ``seen``, an array of (``page``, ``views``) structs sorted by page, or null if there are no views."""
    seen_pages = sort_array(collect_list(struct("page", "views")))
    return cohort.join(
        encoded_views.groupBy(KEY_COLUMNS).agg(seen_pages.alias("seen")),
        KEY_COLUMNS,
        "left",
    )


def add_page_columns(
    cohort: DataFrame, encoded_views: DataFrame, titles: Mapping[int, str]
) -> DataFrame:
    """Add a zero-filled view count column for each page in ``titles``, ordered by page index.

    Each column's metadata holds the exact ``title``.
    """
    count_columns = [
        null_to_zero(try_element_at("seen", lit(page))).alias(
            page_column_name(title), metadata={"title": title}
        )
        for page, title in sorted(titles.items())
    ]
    # The counts are sparse, so shuffle only the viewed pages and fill in zeros after the join.
    with_views = add_seen_pages(cohort, encoded_views).withColumn(
        "seen", map_from_entries("seen")
    )
    return with_views.select(*cohort.columns, *count_columns)
