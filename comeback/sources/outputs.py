"""Read and write unpartitioned outputs. Existing data is never overwritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comeback.session import create_small_dataframe
from comeback.sources.csv_files import read_csv, write_csv
from comeback.sources.folders import exists
from comeback.sources.schemas import INT, TEXT, build_schema

COLUMN_LIST_SCHEMA = build_schema(position=INT, feature=TEXT)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table of any size as Parquet and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_new_rows(df: DataFrame, path: str) -> DataFrame:
    """Append the distinct rows not already in the Parquet table at ``path``, and return that table.

    The comparison is null-safe, so the append is idempotent, including when retried after a failure.
    """
    reader = df.sparkSession.read.schema(df.schema)
    new_rows_df = (
        df.distinct().subtract(reader.parquet(path))
        if exists(df.sparkSession, path)
        else df.distinct()
    )
    new_rows_df.write.mode("append").parquet(path)
    return reader.parquet(path)


def write_report(df: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write a human-readable CSV report in as few files as its size allows.

    Rows in each file are sorted by ``order_by``, or by all columns from left to right by default.
    """
    write_csv(df.hint("rebalance").sortWithinPartitions(order_by or df.columns), path)


def write_column_list(spark: SparkSession, columns: Sequence[str], path: str) -> None:
    """Write an ordered list of column names as (``position``, ``feature``) rows."""
    write_report(
        create_small_dataframe(spark, enumerate(columns), COLUMN_LIST_SCHEMA), path
    )


def read_column_list(spark: SparkSession, path: str) -> list[str]:
    """Read the column names written by :func:`write_column_list`."""
    return [
        feature
        for _, feature in sorted(read_csv(spark, path, COLUMN_LIST_SCHEMA).collect())
    ]
