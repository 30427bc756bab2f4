"""Usage metrics for default channels (curators), which the app subscribes users to at sign-up."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if

from comeback.config import CHANNEL_READ_PATTERN, CHANNEL_SUBSCRIBE, KEY_COLUMNS
from comeback.operators.cohorts import add_cohort_key


def daily_channel_usage(channel_logs: DataFrame) -> DataFrame:
    """Compute ``subscribed`` (by default) and ``reviewed`` (read) flags per user, day and channel.

    Every row has at least one flag set. Subscriptions with a null channel form one row per user and day.
    """
    is_default_subscription = (col("action") == CHANNEL_SUBSCRIBE) & col(
        "batchsubscribe"
    )
    is_read = col("action").like(CHANNEL_READ_PATTERN)
    return (
        add_cohort_key(
            channel_logs.filter(is_default_subscription | is_read), "log_date"
        )
        .groupBy(*KEY_COLUMNS, "channel")
        .agg(
            bool_or(is_default_subscription).alias("subscribed"),
            bool_or(is_read).alias("reviewed"),
        )
    )


def first_day_channels(cohort: DataFrame, channel_logs: DataFrame) -> DataFrame:
    """Return one row per cohort row and non-null channel that was subscribed to by default, read, or both."""
    return cohort.join(
        daily_channel_usage(channel_logs).filter(col("channel").isNotNull()),
        KEY_COLUMNS,
    )


def add_default_channel_counts(cohort: DataFrame, channel_logs: DataFrame) -> DataFrame:
    """Add ``default_buyer`` (number of default channels) and ``today_read`` (how many of them were read).

    ``default_buyer`` stays null if there is no default subscription, so that cleaning can distinguish
    missing log data from a true 0.
    """
    counts = (
        daily_channel_usage(channel_logs)
        .filter("subscribed")
        .groupBy(KEY_COLUMNS)
        .agg(
            count("channel").alias("default_buyer"),
            count_if(col("reviewed") & col("channel").isNotNull()).alias("today_read"),
        )
    )
    return cohort.join(counts, KEY_COLUMNS, "left").fillna({"today_read": 0})


def channel_performance(
    labelled_cohort: DataFrame, channel_logs: DataFrame
) -> DataFrame:
    """Count new subscribers, readers and the retained users among each per default channel, and add the read rate."""
    is_retained = col("y") == 1
    return (
        first_day_channels(labelled_cohort, channel_logs)
        .filter("subscribed")
        .groupBy("channel")
        .agg(
            count("*").alias("subscribers"),
            count_if("reviewed").alias("readers"),
            count_if(is_retained).alias("retained"),
            count_if(is_retained & col("reviewed")).alias("retained_readers"),
        )
        .withColumn("read_rate", col("readers") / col("subscribers"))
    )
