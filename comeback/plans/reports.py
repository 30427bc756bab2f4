"""Retention reports. Cohorts whose labels have not matured are excluded from all retention and churn rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from comeback.config import CATEGORICAL_FEATURES, HORIZON, NUMERIC_FEATURES
from comeback.operators import campaigns, channels, features, orders, retention
from comeback.operators.cohorts import new_user_cohort
from comeback.operators.labels import add_label, get_mature_labels
from comeback.plans.extracts import labelled_users
from comeback.sources.tables import read_table, read_value_lists


def _mature_cohort(events: DataFrame, horizon: int) -> DataFrame:
    return get_mature_labels(new_user_cohort(events), events, horizon)


def daily_retention_rate(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Compute the primary metric: the share of each day's new users who returned ``horizon`` days later."""
    labelled = _mature_cohort(read_table(spark, data_dir, "app_events"), horizon)
    return retention.retention_rates(labelled, ["cohort_date"]).drop("churned")


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's retention rate and first returns by day offset, to help choose a horizon."""
    events = read_table(spark, data_dir, "app_events")
    return retention.compute_retention_curve(new_user_cohort(events), events)


def retention_by_attribute(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Compute the retention of newly registered users by device, city, gender, occupation and install source."""
    events = read_table(spark, data_dir, "app_events")
    accounts = read_table(spark, data_dir, "accounts")
    value_lists = read_value_lists(spark, data_dir)
    new_users = features.join_new_accounts(
        _mature_cohort(events, horizon), accounts, value_lists
    )
    return retention.retention_rates_by_attribute(
        features.add_device(new_users, events), CATEGORICAL_FEATURES
    )


def retention_by_first_day_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the retention of users with and without each action in the training extract."""
    return retention.retention_rates_by_action(
        labelled_users(spark, data_dir, NUMERIC_FEATURES), NUMERIC_FEATURES
    )


def retention_by_campaign_page(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Count the new users who viewed each campaign page on their first day, and compute their retention."""
    events = read_table(spark, data_dir, "app_events")
    views_by_page = campaigns.page_views(
        _mature_cohort(events, horizon), events
    ).groupBy("title")
    reach_aggregates = [F.sum("views").alias("views"), count("*").alias("viewers")]
    return views_by_page.agg(*reach_aggregates, *retention.retention_aggregates()).drop(
        "churned"
    )


def default_channel_performance(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Report first-day readership and retention among the new subscribers of each default channel."""
    labelled = _mature_cohort(read_table(spark, data_dir, "app_events"), horizon)
    return channels.channel_performance(
        labelled, read_table(spark, data_dir, "channel_logs")
    )


def daily_conversion_and_churn(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Compute the conversion rate (first order paid that day) and churn rate per cohort date, as percentages."""
    events = read_table(spark, data_dir, "app_events")
    labelled = add_label(new_user_cohort(events), events, horizon)
    buyer_count = count_if(col("payorder") == 1)
    return (
        orders.add_order_flags(labelled, read_table(spark, data_dir, "shop_orders"))
        .groupBy("cohort_date")
        .agg(
            count("*").alias("users"),
            buyer_count.alias("buyers"),
            (100 * buyer_count / count("*")).alias("transform_rate"),
            try_divide(100 * count_if(col("y") == 0), count("y")).alias("churn_rate"),
        )
    )
