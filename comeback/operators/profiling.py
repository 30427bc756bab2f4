"""Data profiling summaries for inspecting a table before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    min_by,
    posexplode,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from comeback.functions.columns import alias_columns, as_column
from comeback.operators.quantiles import compute_distributions
from comeback.session import create_small_dataframe

NUMERIC_SUMMARY_SCHEMA = (
    "feature STRING, n_values LONG, n_nulls LONG, mean DOUBLE, std DOUBLE, "
    "lowest DOUBLE, q25 DOUBLE, q50 DOUBLE, q75 DOUBLE, highest DOUBLE"
)


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of columns of the given type, such as ``NumericType`` or ``StringType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's null and empty-string counts, along with the table's shape, in a single pass."""
    string_columns = columns_of_type(df, StringType)
    profiles = [
        {
            "column_name": lit(name),
            "n_rows": count("*"),
            "n_columns": lit(len(df.columns)),
            "n_nulls": count_if(as_column(name).isNull()),
            "n_empty": (
                count_if(as_column(name) == "")
                if name in string_columns
                else lit(0).cast("long")
            ),
        }
        for name in df.columns
    ]
    totals = df.agg(
        array(*(struct(*alias_columns(profile)) for profile in profiles)).alias(
            "profiles"
        )
    )
    return totals.select(inline("profiles"))


def find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return duplicated non-null keys. ``n_variants`` is 1 for exact duplicates and higher for conflicting rows."""
    variants = (
        df.dropna(subset=keys).groupBy(df.columns).agg(count("*").alias("_copies"))
    )
    key_counts = variants.groupBy(keys).agg(
        F.sum("_copies").alias("n_rows"), count("*").alias("n_variants")
    )
    return key_counts.filter(col("n_rows") > 1)


def summarise_numeric_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per numeric column.

    ``df`` is scanned at least twice, so materialize it first if it is expensive to compute.
    """
    columns = list(columns or columns_of_type(df, NumericType))
    values_df = df.select(
        posexplode(array(*(as_column(name).cast("double") for name in columns)))
    )
    moments_df = (
        values_df.filter(~isnan("col"))
        .groupBy("pos")
        .agg(avg("col"), stddev_samp("col"))
    )
    mean_and_std = {columns[index]: stats for index, *stats in moments_df.collect()}
    rows = [
        (
            name,
            distribution.n_values,
            distribution.n_rows - distribution.n_values,
            *mean_and_std.get(name, (None, None)),
            *(distribution.quantile(level) for level in (0, 0.25, 0.5, 0.75, 1)),
        )
        for name, distribution in compute_distributions(df, columns).items()
    ]
    return create_small_dataframe(df.sparkSession, rows, NUMERIC_SUMMARY_SCHEMA)


def summarise_string_columns(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-null count, distinct count and mode per group and string column.

    Ties for the mode resolve to the smallest value.
    """
    columns = columns or [
        name for name in columns_of_type(df, StringType) if name not in by
    ]
    value_counts = (
        df.unpivot(list(by), list(columns), "feature", "value")
        .groupBy(*by, "feature", "value")
        .count()
    )
    frequency = when(col("value").isNotNull(), col("count")).otherwise(0)
    return value_counts.groupBy(*by, "feature").agg(
        F.sum(frequency).alias("n_values"),
        count("value").alias("n_unique"),
        min_by("value", struct(-frequency, "value")).alias("top_value"),
        F.max(frequency).alias("top_count"),
    )
