"""Daily volume and active user metrics for the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from comeback.operators.cohorts import is_first_login

# 2^15 registers give a standard error of about 0.6% at roughly 16 kB per sketch.
HLL_LG_CONFIG_K = 15
DAYS_PER_WEEK = 7


def daily_volumes(events: DataFrame) -> DataFrame:
    """Compute exact daily counts of rows, distinct events, distinct users and late-arriving rows."""
    # Duplicates of an event have the same user, so the distinct counts roll up without an Expand step.
    per_event = events.groupBy("event_date", "user_id", "event_id").agg(
        count("*").alias("n_rows"),
        count_if(col("load_date") > col("event_date")).alias("n_late"),
    )
    per_user = per_event.groupBy("event_date", "user_id").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_events"),
        F.sum("n_late").alias("n_late"),
    )
    return per_user.groupBy("event_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_events").alias("n_events"),
        count("user_id").alias("n_users"),
        F.sum("n_late").alias("n_late"),
    )


def estimate_daily_users(events: DataFrame) -> DataFrame:
    """Compute each day's row count and approximate counts of active, new and weekly active users.

    A single pass builds two HyperLogLog sketches per day, so user IDs are never shuffled. Weekly counts
    come from the union of the daily sketches over a trailing seven-day window.
    """
    user_hash = xxhash64("user_id")
    sketches = (
        events.filter(col("user_id").isNotNull() & col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(user_hash, HLL_LG_CONFIG_K).alias("active"),
            hll_sketch_agg(when(is_first_login(), user_hash), HLL_LG_CONFIG_K).alias(
                "new"
            ),
        )
    )
    exploded = sketches.withColumn("age", explode(lit(list(range(DAYS_PER_WEEK)))))
    is_window_end = col("age") == 0
    estimates = exploded.groupBy(date_add("event_date", "age").alias("event_date")).agg(
        F.max(when(is_window_end, col("n_rows"))).alias("n_rows"),
        F.max(when(is_window_end, hll_sketch_estimate("active"))).alias("active_users"),
        F.max(when(is_window_end, hll_sketch_estimate("new"))).alias("new_users"),
        hll_sketch_estimate(hll_union_agg("active")).alias("weekly_users"),
    )
    return estimates.filter(col("n_rows").isNotNull())
