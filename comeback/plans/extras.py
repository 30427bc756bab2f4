"""Order and campaign feature exports shared by several jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    ceil,
    col,
    octet_length,
    when,
)

from comeback.functions.columns import null_to_zero
from comeback.functions.dates import DayRange
from comeback.operators import campaigns, orders
from comeback.operators.relational import broadcast_if_small
from comeback.session import (
    CountedDataFrame,
    run_concurrently,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from comeback.sources.csv_files import export_days
from comeback.sources.tables import read_table
from comeback.sources.wide_csv import read_wide_csv, write_wide_csv

# Bytes of title text that count as one narrow row when estimating broadcast size.
NARROW_ROW_BYTES = 100


def export_extra_features(
    cohort: DataFrame, data_dir: str, days: DayRange, output_dir: str
) -> DataFrame:
    """Add order and campaign features to the cohort for ``days``.

    Writes the result to ``extra_features_csv`` and the per-page views to ``campaign_views_csv``.
    """
    spark = cohort.sparkSession
    views = materialize(
        campaigns.page_views(cohort, read_table(spark, data_dir, "app_events", days))
    )
    order_flags = orders.add_order_flags(
        cohort, read_table(spark, data_dir, "shop_orders", days)
    )
    extra_features = materialize(campaigns.add_view_totals(order_flags, views))
    run_concurrently(
        spark,
        lambda: export_days(extra_features, f"{output_dir}/extra_features_csv", days),
        lambda: export_days(views, f"{output_dir}/campaign_views_csv", days),
    )
    return extra_features


def export_wide_extras(
    cohort: DataFrame, data_dir: str, days: DayRange, path: str
) -> DataFrame:
    """Overwrite the wide CSV at ``path`` with a cohort's order flags and per-page view counts, then read it back.

    Returns each record's named fields, its comma-separated counts as ``page_views``, and the column header of its
    largest count as ``top_title`` (the first on a tie, or null for a user with no page views).
    """
    spark = cohort.sparkSession
    cohort, n_rows = materialize_with_count(cohort)
    views = materialize(
        campaigns.page_views(cohort, read_table(spark, data_dir, "app_events", days))
    )
    pages = campaigns.build_page_dictionary(views)
    order_flags = orders.add_order_flags(
        cohort, read_table(spark, data_dir, "shop_orders", days)
    )
    table = campaigns.add_seen_pages(
        order_flags, campaigns.encode_page_titles(views, pages)
    )
    write_wide_csv(
        CountedDataFrame(table, n_rows),
        CountedDataFrame(pages.rows.select("page", "title"), pages.size),
        path,
    )

    records, headers = read_wide_csv(spark, path, order_flags.schema)
    size_in_rows = null_to_zero(F.sum(ceil(octet_length("heading") / NARROW_ROW_BYTES)))
    max_views = array_max("counts")
    records = records.select(
        *order_flags.columns,
        array_join(col("counts").cast("array<string>"), ",").alias("page_views"),
        when(max_views > 0, array_position("counts", max_views) - 1).alias("place"),
    )
    with_titles = records.join(
        broadcast_if_small(*materialize_with_metrics(headers, size_in_rows)),
        "place",
        "left",
    )
    return with_titles.select(
        *order_flags.columns, "page_views", col("heading").alias("top_title")
    )
