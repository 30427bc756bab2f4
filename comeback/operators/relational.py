"""Relational helpers shared by several operators."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from comeback.functions.columns import (
    alias_columns,
    as_column,
    nulls_last_sort_fields,
    null_to_zero,
)
from comeback.session import materialize, create_small_dataframe

# This many narrow rows take a few tens of megabytes, which fits in memory on every executor.
MAX_BROADCAST_ROWS = 250_000

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
ROW_BITS = 33


def deduplicate_by_key(
    df: DataFrame, keys: list[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by`` ascending with nulls last."""
    value_cols = [name for name in df.columns if name not in keys]
    row = struct(
        *nulls_last_sort_fields(*order_by),
        *(as_column(name) for name in value_cols if name not in order_by),
    )
    first_rows = df.groupBy(keys).agg(F.min(row).alias("_first"))
    return first_rows.select(
        *keys, *(col("_first")[name].alias(name) for name in value_cols)
    )


def top_n_per_key(
    df: DataFrame, keys: list[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def flag_matches(
    df: DataFrame, facts: DataFrame, keys: list[str], name: str
) -> DataFrame:
    """Add a 0/1 column indicating whether the row has a match in ``facts`` on ``keys``."""
    matches = facts.select(keys).distinct().withColumn(name, lit(1))
    return df.join(matches, keys, "left").withColumn(name, null_to_zero(name))


def add_totals(
    df: DataFrame, facts: DataFrame, keys: list[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Aggregate ``facts`` by ``keys`` and left join the totals to ``df``, filling nulls with 0."""
    aggregated = facts.groupBy(keys).agg(*alias_columns(totals))
    return df.join(aggregated, keys, "left").withColumns(
        {name: null_to_zero(name) for name in totals}
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def is_broadcastable(n_rows: int) -> bool:
    """Return whether a narrow table of ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(table: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to the materialized lookup ``table`` if its row count ``n_rows`` is small enough.

    Intended for joins whose other side may be skewed. A larger table falls back to a plain shuffle
    join, which lets adaptive query execution split a hot key across many tasks.
    """
    return broadcast(table) if is_broadcastable(n_rows) else table


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 0-based row number without moving all rows to a single partition.

    The rows are range-partitioned and sorted; only the partition sizes are collected to compute offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright(name, ROW_BITS))
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    offset_rows = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0), strict=False
    )
    offsets = create_small_dataframe(
        df.sparkSession, offset_rows, "_range LONG, _offset LONG"
    )
    row_number = col("_offset") + col(name).bitwiseAND(2**ROW_BITS - 1)
    numbered = sorted_df.join(
        broadcast_if_small(offsets, len(partition_sizes)), "_range"
    ).withColumn(name, row_number)
    return numbered.drop("_range", "_offset")
