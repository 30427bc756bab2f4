"""Retention rates over labelled rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    sequence,
    try_divide,
    when,
)

from comeback.operators.labels import last_logged_day
from comeback.operators.relational import add_totals


def retention_aggregates() -> list[Column]:
    """Return the ``churned``, ``retained`` and ``retention_rate`` aggregates, which ignore rows with null ``y``."""
    return [
        count_if(col("y") == 0).alias("churned"),
        count_if(col("y") == 1).alias("retained"),
        avg("y").alias("retention_rate"),
    ]


def retention_rates(labelled: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``users`` count and retention aggregates per group, or overall by default."""
    return labelled.groupBy(*group_by).agg(
        count("*").alias("users"), *retention_aggregates()
    )


def retention_rates_by_attribute(
    labelled: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute retention per value of each string attribute (nulls as ``missing``), plus an overall ``all`` row."""
    filled = labelled.fillna("missing", list(attributes)).withColumn("all", lit("all"))
    unpivoted = filled.unpivot("y", [*attributes, "all"], "attribute", "category")
    return retention_rates(unpivoted, ["attribute", "category"]).drop("users")


def retention_rates_by_action(
    labelled: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """For each numeric feature, compare retention between users with a positive value and all other users."""
    has_action = coalesce(col("value") > 0, lit(False))
    rates = (
        labelled.unpivot("y", list(feature_cols), "feature", "value")
        .groupBy("feature")
        .agg(
            count_if(has_action).alias("users_with"),
            count_if(~has_action).alias("users_without"),
            avg(when(has_action, col("y"))).alias("rate_with"),
            avg(when(~has_action, col("y"))).alias("rate_without"),
        )
    )
    return rates.withColumn("lift", try_divide("rate_with", "rate_without"))


def compute_retention_curve(cohort: DataFrame, events: DataFrame) -> DataFrame:
    """Count active users and first-time returns for each cohort date and each later day in the log."""
    # Both sides have one row per user and day, so the number of days bounds the join fan-out per user.
    visits = events.select("user_id", "event_date").dropna().distinct()
    previous_visit = lag("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    return_visits = (
        cohort.join(visits.withColumn("previous_visit", previous_visit), "user_id")
        .withColumn("day_offset", datediff("event_date", "cohort_date"))
        .filter(col("day_offset") > 0)
    )
    is_first_return = coalesce("previous_visit", "cohort_date") <= col("cohort_date")

    cohort_sizes = cohort.groupBy("cohort_date").agg(count("*").alias("users"))
    offset_spine = (
        cohort_sizes.withColumn("age", datediff(last_logged_day(events), "cohort_date"))
        .filter(col("age") > 0)
        .select(
            "cohort_date", explode(sequence(lit(1), "age")).alias("day_offset"), "users"
        )
    )
    totals = {"active": count("*"), "first_returns": count_if(is_first_return)}
    curve = add_totals(
        offset_spine, return_visits, ["cohort_date", "day_offset"], totals
    )
    return curve.withColumn("retention_rate", col("active") / col("users"))
