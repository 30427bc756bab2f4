"""First-day feature jobs: the full table, individual feature groups, and extra order and campaign features.

Every job takes a range of cohort dates (all dates by default) and reads only that range from the logs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comeback.config import KEY_COLUMNS
from comeback.functions.dates import Day, DayRange
from comeback.operators import campaigns, channels, features, orders
from comeback.operators.cohorts import new_user_cohort
from comeback.operators.labels import add_label
from comeback.operators.relational import add_row_number
from comeback.plans.extras import export_extra_features, export_wide_extras
from comeback.plans.first_days import FirstDayTables, split_into_commit_batches
from comeback.plans.page_table import PageTable
from comeback.session import run_concurrently, materialize, resolve_output_dir
from comeback.sources.csv_files import export_days
from comeback.sources.day_tables import DayPartitionedTable, count_rows_per_day
from comeback.sources.id_lists import read_listed_cohort
from comeback.sources.outputs import write_table
from comeback.sources.progress import Progress
from comeback.sources.schemas import FEATURES_SCHEMA, TABLE_SCHEMAS
from comeback.sources.tables import (
    read_feature_logs,
    read_table,
    read_value_lists,
    table_path,
)

# Commit batch limits, which bound the work lost if the feature job is interrupted after reading the logs.
DAYS_PER_COMMIT = 366
USERS_PER_COMMIT = 20_000_000


def _read_cohort_and_tables(
    spark: SparkSession, data_dir: str, days: DayRange, *tables: str
) -> list[DataFrame]:
    cohort = new_user_cohort(read_table(spark, data_dir, "app_events", days))
    return [cohort, *(read_table(spark, data_dir, name, days) for name in tables)]


def first_day_events(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = None,
    last_day: Day = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract newly registered users' first-day events so they can be analysed without scanning the full log.

    Writes and returns ``first_day_events``. Also writes ``first_day_users`` with user data from the other logs.
    """
    days = DayRange.of(first_day, last_day)
    staging = FirstDayTables(spark, resolve_output_dir(spark, output_dir, "first-days"))
    staging.load(data_dir, days)
    return staging.events.read(days)


def first_day_feature_table(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = None,
    last_day: Day = None,
    output_dir: str | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
    users_per_commit: int = USERS_PER_COMMIT,
) -> DataFrame:
    """Build the wide first-day feature table for newly registered users and write it partitioned by day.

    The logs for all days are first staged in the tables of :func:`first_day_events`. The ``features`` table is then
    committed in batches of at most ``days_per_commit`` days and ``users_per_commit`` users, and exported to
    ``features_csv``. Rerunning an interrupted job with the same date range processes the remaining days without
    rereading the logs; rerunning a completed job overwrites all days in the range.
    """
    days = DayRange.of(first_day, last_day)
    output_root = resolve_output_dir(spark, output_dir, "features")
    staging = FirstDayTables(spark, output_root)
    table = DayPartitionedTable(spark, f"{output_root}/features", FEATURES_SCHEMA)
    progress = Progress(spark, f"{output_root}/progress/{days}")
    if not progress.is_prepared:
        staging.load(data_dir, days)
        progress.mark_prepared()

    users_per_day = dict.fromkeys(table.days(), 0) | count_rows_per_day(
        staging.users.read(days)
    )
    pending = {
        day: n_users
        for day, n_users in users_per_day.items()
        if day in days and not progress.is_done(day)
    }
    for batch_days in split_into_commit_batches(
        pending, users_per_commit, days_per_commit
    ):
        table.replace_days(staging.features(batch_days), batch_days)
        progress.mark_done(batch_days)

    features_df = table.read(days)
    export_days(features_df, f"{output_root}/features_csv", days)
    progress.finish()
    return features_df


def training_extract_from_logs(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = None,
    last_day: Day = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build new training extracts from the logs for a date range, so that models can be retrained.

    Returns the feature rows with a known label ``y``. ``row_id`` is ordered by cohort date, so training
    uses the earliest row of a user in several cohorts. Writes ``feature_extract``, ``label_extract``
    and ``value_lists`` to ``output_dir``, which can then serve as the training jobs' data directory.
    """
    days = DayRange.of(first_day, last_day)
    output_root = resolve_output_dir(spark, output_dir, "training-extract")
    logs = read_feature_logs(spark, data_dir, days)
    features_df = features.feature_table(
        new_user_cohort(logs.app_events), logs, read_value_lists(spark, data_dir)
    )
    labelled = add_label(
        features_df, read_table(spark, data_dir, "app_events"), days=days
    ).dropna(subset="y")
    extract = add_row_number(
        materialize(labelled), ["cohort_date", "user_id"], "row_id"
    )

    def write_output(table_name: str, df: DataFrame) -> None:
        write_table(
            df.select(TABLE_SCHEMAS[table_name].names),
            table_path(output_root, table_name),
        )

    run_concurrently(
        spark,
        lambda: write_output("feature_extract", extract),
        lambda: write_output("label_extract", extract),
        lambda: write_output("value_lists", read_table(spark, data_dir, "value_lists")),
    )
    return extract.select("row_id", *FEATURES_SCHEMA.names, "y")


def listed_user_features(
    spark: SparkSession,
    data_dir: str,
    list_dirs: Sequence[str] = (),
    first_day: Day = None,
    last_day: Day = None,
) -> DataFrame:
    """Build the feature table for users in the supplied id lists who registered on their list's date."""
    days = DayRange.of(first_day, last_day)
    cohort = read_listed_cohort(spark, data_dir, list_dirs, days)
    return features.feature_table(
        cohort,
        read_feature_logs(spark, data_dir, days),
        read_value_lists(spark, data_dir),
    )


def basic_features(
    spark: SparkSession, data_dir: str, first_day: Day = None, last_day: Day = None
) -> DataFrame:
    """Return each newly registered user's device, city, gender and occupation, excluding old accounts."""
    days = DayRange.of(first_day, last_day)
    cohort, events, accounts = _read_cohort_and_tables(
        spark, data_dir, days, "app_events", "accounts"
    )
    new_users = features.join_new_accounts(
        cohort, accounts, read_value_lists(spark, data_dir)
    )
    return features.add_device(new_users, events).select(
        *KEY_COLUMNS, "os", "city", "gender", "status"
    )


def member_features(
    spark: SparkSession, data_dir: str, first_day: Day = None, last_day: Day = None
) -> DataFrame:
    """Return each new user's first-day profile completion flag and check-in count."""
    days = DayRange.of(first_day, last_day)
    return features.add_loyalty(
        *_read_cohort_and_tables(spark, data_dir, days, "points_logs", "checkin_logs")
    )


def external_features(
    spark: SparkSession, data_dir: str, first_day: Day = None, last_day: Day = None
) -> DataFrame:
    """Return each new user's acquisition features: weekend flag, install source and two promotions."""
    days = DayRange.of(first_day, last_day)
    cohort, accounts, coins, invites = _read_cohort_and_tables(
        spark, data_dir, days, "accounts", "coin_links", "invite_logs"
    )
    acquisition_features = features.add_arrival_reasons(
        features.add_install_source(cohort, accounts), coins, invites
    )
    return acquisition_features.select(
        *KEY_COLUMNS, "weekend", "fromchannel", "coin", "lucky_money"
    )


def demand_features(
    spark: SparkSession, data_dir: str, first_day: Day = None, last_day: Day = None
) -> DataFrame:
    """Count each new user's first-day follows, purchases, shares, favourites, reads and default curators."""
    days = DayRange.of(first_day, last_day)
    cohort, events, channel_logs = _read_cohort_and_tables(
        spark, data_dir, days, "app_events", "channel_logs"
    )
    counts = channels.add_default_channel_counts(
        features.add_action_counts(cohort, events), channel_logs
    )
    return counts.select(
        [name for name in FEATURES_SCHEMA.names if name in counts.columns]
    )


def channel_pair_overlap(
    spark: SparkSession, data_dir: str, first_day: Day = None, last_day: Day = None
) -> DataFrame:
    """Return each new user's default curator subscriptions, the curators they read, and the overlap."""
    days = DayRange.of(first_day, last_day)
    return channels.first_day_channels(
        *_read_cohort_and_tables(spark, data_dir, days, "channel_logs")
    )


def cohort_group_orders(
    spark: SparkSession, data_dir: str, first_day: Day = None, last_day: Day = None
) -> DataFrame:
    """Return new users' first-day group purchases; users with none get one row with empty order fields."""
    days = DayRange.of(first_day, last_day)
    return orders.join_group_orders(
        *_read_cohort_and_tables(spark, data_dir, days, "shop_orders")
    )


def campaign_page_views(
    spark: SparkSession, data_dir: str, first_day: Day = None, last_day: Day = None
) -> DataFrame:
    """Count first-day views per new user and viewed campaign page."""
    days = DayRange.of(first_day, last_day)
    return campaigns.page_views(
        *_read_cohort_and_tables(spark, data_dir, days, "app_events")
    )


def campaign_page_pivot(
    spark: SparkSession,
    data_dir: str,
    titles: Sequence[str] = (),
    first_day: Day = None,
    last_day: Day = None,
    output_dir: str | None = None,
    columns_per_group: int = campaigns.PAGES_PER_GROUP,
    groups: Sequence[int] = (),
) -> DataFrame:
    """Pivot view counts to one row per new user and one zero-filled column per campaign page (all by default).

    Columns are named ``views_<label>_<digest>`` and carry the exact title in their metadata. The counts are stored
    in groups of ``columns_per_group`` pages. If the full pivot is too wide to work with, pass the 0-based
    ``groups`` to return, and read the rest with :func:`stored_page_columns`.
    """
    table = PageTable(spark, resolve_output_dir(spark, output_dir, "page-pivot"))
    cohort, events = _read_cohort_and_tables(
        spark, data_dir, DayRange.of(first_day, last_day), "app_events"
    )
    table.write(cohort, events, titles, columns_per_group)
    return table.columns(groups)


def stored_page_columns(
    spark: SparkSession, pivot_dir: str, groups: Sequence[int] = ()
) -> DataFrame:
    """Read selected column groups from a stored :func:`campaign_page_pivot`, scanning only those groups' views."""
    return PageTable(spark, pivot_dir).columns(groups)


def extra_feature_table(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = None,
    last_day: Day = None,
    output_dir: str | None = None,
    list_dirs: Sequence[str] = (),
) -> DataFrame:
    """Build each new user's first-day order, group-purchase and campaign features, including old accounts.

    If ``list_dirs`` is given, cohorts come from those id lists instead of the event log. Exports the
    result to ``extra_features_csv`` and the per-page views to ``campaign_views_csv``.
    """
    days = DayRange.of(first_day, last_day)
    log_cohort = new_user_cohort(read_table(spark, data_dir, "app_events", days))
    cohort = (
        read_listed_cohort(spark, data_dir, list_dirs, days).select(KEY_COLUMNS)
        if list_dirs
        else log_cohort
    )
    return export_extra_features(
        cohort, data_dir, days, resolve_output_dir(spark, output_dir, "extra-features")
    )


def extra_features_wide_export(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = None,
    last_day: Day = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each new user's order flags and view counts per campaign page as one wide CSV table.

    ``extra_features_wide_csv`` has one column per title, with no column limit. Headers are the exact titles, ordered
    by code point. A rerun overwrites the whole export. Returns the export as read back: each record's flags, its
    comma-separated counts as ``page_views``, and its most-viewed page as ``top_title``.
    """
    days = DayRange.of(first_day, last_day)
    path = f"{resolve_output_dir(spark, output_dir, 'wide-extras')}/extra_features_wide_csv"
    return export_wide_extras(
        new_user_cohort(read_table(spark, data_dir, "app_events", days)),
        data_dir,
        days,
        path,
    )
