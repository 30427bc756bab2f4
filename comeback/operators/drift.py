"""Feature drift between a baseline (old) and a current (new) dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from comeback.functions.columns import alias_columns, null_to_zero
from comeback.operators.relational import union_by_name
from comeback.session import materialize, create_small_dataframe

SIDES = ("old", "new")


def feature_drift(
    old_df: DataFrame,
    new_df: DataFrame,
    integer_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> DataFrame:
    """Compute drift metrics per feature, along with each dataset's row count, null count and mean.

    ``n_outside`` counts new values that are outside the old range or are unseen categories. ``distance`` is
    the total variation distance between the distributions, treating null as a value: 0 if they are identical
    and 1 if they are disjoint. Both datasets are pre-aggregated to value counts before the shuffle.
    """
    numeric_value = col("number")
    categorical_value = col("text")
    entries = [(name, col(name).cast("long"), lit(None)) for name in integer_columns]
    entries += [(name, lit(None), col(name)) for name in categorical_columns]
    structs = [
        struct(lit(name).alias("feature"), n.alias("number"), t.alias("text"))
        for name, n, t in entries
    ]
    # Placeholder rows with a null ``side`` keep every feature in the output even if both inputs are empty.
    unpivoted_df = union_by_name(
        old_df.select(inline(array(*structs)), lit("old").alias("side")),
        new_df.select(inline(array(*structs)), lit("new").alias("side")),
        create_small_dataframe(
            old_df.sparkSession,
            zip([*integer_columns, *categorical_columns]),
            "feature STRING",
        ),
    )
    counts_by_side = [count_if(col("side") == side).alias(side) for side in SIDES]
    value_counts = materialize(
        unpivoted_df.groupBy("feature", numeric_value, categorical_value).agg(
            *counts_by_side
        )
    )

    is_null = numeric_value.isNull() & categorical_value.isNull()
    aggregates = {
        **{f"rows_{side}": F.sum(side) for side in SIDES},
        **{f"nulls_{side}": F.sum(when(is_null, col(side))) for side in SIDES},
        **{f"mean_{side}": _weighted_mean(numeric_value, col(side)) for side in SIDES},
    }
    old_value = when(col("old") > 0, numeric_value)
    feature_stats = value_counts.groupBy("feature").agg(
        *alias_columns(
            {**aggregates, "low": F.min(old_value), "high": F.max(old_value)}
        )
    )
    is_outside = (
        ~is_null
        & (col("old") == 0)
        & ~numeric_value.between(col("low"), col("high")).eqNullSafe(True)
    )
    frequency_diff = F.abs(
        try_divide("old", "rows_old") - try_divide("new", "rows_new")
    )
    return (
        value_counts.join(broadcast(feature_stats), "feature")
        .groupBy("feature", *aggregates)
        .agg(
            null_to_zero(F.sum(when(is_outside, col("new")))).alias("n_outside"),
            (F.sum(frequency_diff) / 2).alias("distance"),
        )
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(
        F.sum(value.cast("double") * weight), F.sum(when(value.isNotNull(), weight))
    )
