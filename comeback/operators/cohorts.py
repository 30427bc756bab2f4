"""Daily user cohorts based on first-login date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from comeback.config import FIRST_LOGIN, KEY_COLUMNS
from comeback.functions.columns import nulls_last_sort_fields
from comeback.operators.relational import add_totals, flag_matches


def is_first_login() -> Column:
    """Return whether an event is a first login."""
    return col("event") == FIRST_LOGIN


def add_cohort_key(log_df: DataFrame, date_column: str) -> DataFrame:
    """Add the cohort join key to a log by deriving ``cohort_date`` from ``date_column``.

    Rows with a null user ID or date cannot match a cohort row and are dropped.
    """
    valid_df = log_df.filter(col("user_id").isNotNull() & col(date_column).isNotNull())
    return valid_df.withColumn("cohort_date", col(date_column).cast("date"))


def new_user_cohort(events: DataFrame) -> DataFrame:
    """Return one row per user and first-login date. A reinstall puts a user in a second cohort."""
    return (
        add_cohort_key(events.filter(is_first_login()), "event_date")
        .select(KEY_COLUMNS)
        .distinct()
    )


def earliest_cohorts(events: DataFrame) -> DataFrame:
    """Return each user's earliest first login, with counts of their cohorts and first-login events."""
    logins = add_cohort_key(events.filter(is_first_login()), "event_date")
    daily_logins = (
        logins.select(*KEY_COLUMNS, "ts", "event_id")
        .distinct()
        .groupBy(KEY_COLUMNS)
        .agg(
            F.min(struct(*nulls_last_sort_fields("ts"), "event_id"))["event_id"].alias(
                "event_id"
            ),
            count("*").alias("n_logins"),
        )
    )
    return daily_logins.groupBy("user_id").agg(
        F.min("cohort_date").alias("cohort_date"),
        min_by("event_id", "cohort_date").alias("event_id"),
        count("*").alias("n_cohorts"),
        F.sum("n_logins").alias("n_logins"),
    )


def build_date_spine(events: DataFrame) -> DataFrame:
    """Return one ``cohort_date`` row for every date from the earliest to the latest event."""
    date_range_df = events.agg(
        sequence(F.min("event_date"), F.max("event_date")).alias("days")
    )
    return date_range_df.select(explode("days").alias("cohort_date"))


def logins_by_account_age(
    cohort: DataFrame, accounts: DataFrame, date_spine: DataFrame
) -> DataFrame:
    """Count cohort rows per date in ``date_spine`` by registration date: same day, earlier or unknown."""
    registrations = add_cohort_key(accounts, "ts")
    first_registrations = registrations.groupBy("user_id").agg(
        F.min("cohort_date").alias("registered_on")
    )
    logins = flag_matches(cohort, registrations, KEY_COLUMNS, "is_new").join(
        first_registrations, "user_id", "left"
    )
    account_age = (
        when(col("is_new") == 1, "new")
        .when(col("registered_on") < col("cohort_date"), "old")
        .otherwise("unknown")
    )
    counts_by_age = {
        f"{name}_accounts": count_if(account_age == name)
        for name in ("new", "old", "unknown")
    }
    return add_totals(
        date_spine, logins, ["cohort_date"], {"logins": count("*"), **counts_by_age}
    )


def reconcile_id_lists(listed_users: DataFrame, cohort: DataFrame) -> DataFrame:
    """Reconcile the daily user ID lists, with their ``n_lines``, against the cohort derived from the log."""
    # ``listed_users`` has one row per user and date, so the number of dates bounds each window partition.
    listed_users = listed_users.withColumn(
        "n_days", count("*").over(Window.partitionBy("user_id"))
    )
    joined_df = listed_users.join(
        cohort.select(*KEY_COLUMNS, lit(True).alias("logged_in")), KEY_COLUMNS, "full"
    )
    daily_counts = joined_df.groupBy("cohort_date").agg(
        F.sum("n_lines").alias("n_lines"),
        count("n_lines").alias("n_users"),
        count_if(col("n_lines") > 1).alias("n_repeated"),
        count_if(col("n_days") > 1).alias("n_other_days"),
        count_if(col("logged_in").isNull()).alias("n_without_login"),
        count_if(col("n_lines").isNull()).alias("n_unlisted"),
    )
    return daily_counts.filter(col("n_users") > 0)
