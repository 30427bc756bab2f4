"""First-day orders and group purchases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from comeback.config import KEY_COLUMNS, ORDER_COMPLETE
from comeback.functions.columns import indicator
from comeback.operators.cohorts import add_cohort_key
from comeback.operators.relational import add_totals, broadcast_if_small, union_by_name
from comeback.session import materialize


def _is_group_order() -> Column:
    return col("group_id").isNotNull() & col("groupstate").isNotNull()


def add_order_flags(cohort: DataFrame, orders: DataFrame) -> DataFrame:
    """Add three 0/1 flags for orders placed on the cohort date.

    ``payorder`` marks a paid first order, ``general_isgroup`` any group order, and ``succeed_group``
    a group order that is itself both paid and complete.
    """
    conditions = {
        "payorder": col("firstorder") & col("paid"),
        "general_isgroup": _is_group_order(),
        "succeed_group": _is_group_order()
        & col("paid")
        & (col("state") == ORDER_COMPLETE),
    }
    flags = {
        name: F.max(indicator(condition)) for name, condition in conditions.items()
    }
    return add_totals(cohort, add_cohort_key(orders, "ts"), KEY_COLUMNS, flags)


def join_group_orders(cohort: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per matching group order, plus a row with null order fields per unmatched cohort row."""
    # The output has one row per order, so the log cannot be pre-aggregated before the join.
    cohort = materialize(cohort.select(KEY_COLUMNS))
    group_orders = add_cohort_key(orders.filter(_is_group_order()), "ts")
    matched_df = group_orders.join(
        broadcast_if_small(cohort, cohort.count()), KEY_COLUMNS, "left_semi"
    )
    unmatched_df = cohort.join(
        group_orders.select(KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_anti"
    )
    return union_by_name(
        matched_df.select(
            *KEY_COLUMNS, lit(1).alias("general_isgroup"), "ts", "paid", "state"
        ),
        unmatched_df.withColumn("general_isgroup", lit(0)),
    )
