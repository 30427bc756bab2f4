"""Read input tables, each stored as a ``<name>.parquet`` file or directory under the data directory."""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.dates import ALL_DAYS, DayRange
from comeback.sources.schemas import DAY_COLUMNS, TABLE_SCHEMAS, check_schema

# Configuration lists keyed by name. Unknown names default to an empty list.
ValueLists = defaultdict[str, list[str]]

MAX_LIST_ENTRIES = 100_000


class FeatureLogs(NamedTuple):
    """Source log tables for the first-day features."""

    app_events: DataFrame
    accounts: DataFrame
    points_logs: DataFrame
    checkin_logs: DataFrame
    coin_links: DataFrame
    invite_logs: DataFrame
    channel_logs: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Read a table with its declared schema. Log tables can be filtered to ``days``."""
    schema = TABLE_SCHEMAS[name]
    df = (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(schema.names)
    )
    return df if days == ALL_DAYS else df.filter(days.covers(DAY_COLUMNS[name]))


def read_validated_table(
    spark: SparkSession, data_dir: str, name: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Validate the stored schema against the declared schema, then call :func:`read_table`."""
    check_schema(
        name, spark.read.parquet(table_path(data_dir, name)).schema, TABLE_SCHEMAS[name]
    )
    return read_table(spark, data_dir, name, days)


def read_feature_logs(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> FeatureLogs:
    """Read all source logs for the first-day features, filtered to ``days``."""
    return FeatureLogs(
        *(read_table(spark, data_dir, name, days) for name in FeatureLogs._fields)
    )


def read_value_lists(spark: SparkSession, data_dir: str) -> ValueLists:
    """Read the manually maintained lists of city tiers, install sources and occupation codes.

    These are configuration values that become literals in the query plan, so a size limit is enforced.
    """
    entries = (
        read_table(spark, data_dir, "value_lists").dropna().take(MAX_LIST_ENTRIES + 1)
    )
    if len(entries) > MAX_LIST_ENTRIES:
        raise ValueError(
            f"value_lists is configuration and may hold {MAX_LIST_ENTRIES} entries at most"
        )
    value_lists: ValueLists = defaultdict(list)
    for list_name, entry in sorted(set(entries)):
        value_lists[list_name].append(entry)
    return value_lists
