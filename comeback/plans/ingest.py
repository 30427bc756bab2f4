"""Ingestion, export and data quality jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from comeback.config import PURCHASE
from comeback.functions.dates import Day, DayRange, as_date
from comeback.operators.activity import daily_volumes, estimate_daily_users
from comeback.operators.profiling import null_profile, find_duplicate_keys
from comeback.operators.relational import add_totals, deduplicate_by_key, union_by_name
from comeback.session import (
    run_concurrently,
    map_concurrently,
    materialize,
    resolve_output_dir,
)
from comeback.sources.csv_files import read_csv, write_csv
from comeback.sources.day_tables import DayPartitionedTable
from comeback.sources.handover import read_handover
from comeback.sources.kpi_sheets import clean_sheets, read_sheets
from comeback.sources.schemas import LOG_SCHEMAS, TABLE_SCHEMAS
from comeback.sources.tables import read_validated_table, read_table, table_path
from comeback.sources.warehouse import register_table, run_sql

EVENT_NAMESPACE = "sc"

EVENTS_BY_NAME = """
    SELECT event_id, user_id AS distinct_id, event_date, ts, os, city
    FROM app_events
    WHERE event = :event AND event_date BETWEEN :first_day AND :last_day AND user_id IS NOT NULL
"""

ONE_ROW_PER_USER = ("accounts", "feature_extract", "label_extract")


def event_log_load(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = None,
    last_day: Day = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the raw event log partitioned by day, and return the volume counts for each partition.

    The table is written to ``app_events.parquet``, so that ``output_dir`` can serve as the data directory
    of the daily jobs, which then benefit from partition pruning. Files are sorted by user and timestamp.
    Rows with a null ``user_id`` or ``event_date`` go to ``quarantine``.
    """
    days = DayRange.of(first_day, last_day)
    output_path = resolve_output_dir(spark, output_dir, "event-log")
    events = read_validated_table(spark, data_dir, "app_events")
    events = events.where(days.covers("event_date") | col("event_date").isNull())
    reject_reason = when(col("event_date").isNull(), "no day").when(
        col("user_id").isNull(), "no user"
    )

    table = DayPartitionedTable(
        spark,
        table_path(output_path, "app_events"),
        TABLE_SCHEMAS["app_events"],
        "event_date",
    )
    sort_columns = ["user_id", col("ts").asc_nulls_last(), "event_id"]
    invalid_events = events.withColumn("reason", reject_reason).dropna(subset="reason")
    quarantine = DayPartitionedTable(
        spark, f"{output_path}/quarantine", invalid_events.schema, "event_date"
    )
    run_concurrently(
        spark,
        lambda: table.replace_days(
            events.where(reject_reason.isNull()), days, sort_columns
        ),
        lambda: quarantine.replace_days(invalid_events, days),
    )
    return daily_volumes(table.read(days))


def warehouse_query(
    spark: SparkSession,
    data_dir: str,
    event: str = PURCHASE,
    first_day: Day = None,
    last_day: Day = None,
    sql: str = EVENTS_BY_NAME,
    namespace: str = EVENT_NAMESPACE,
    parameters: dict | None = None,
    other_tables: Sequence[str] = (),
) -> DataFrame:
    """Run SQL against the warehouse. The default query selects events by name and date range.

    ``app_events`` and ``other_tables`` are registered in ``namespace``. The query may use the named parameters
    ``:event``, ``:first_day`` and ``:last_day``, plus any in ``parameters``. The date bounds default to the
    earliest and latest dates in the event log.
    """
    for name in ("app_events", *other_tables):
        register_table(spark, namespace, name, table_path(data_dir, name))
    first_day = as_date(first_day)
    last_day = as_date(last_day)
    if not (first_day and last_day):
        date_bounds = run_sql(
            spark, "SELECT min(event_date), max(event_date) FROM app_events", namespace
        ).first()
        first_day = first_day or date_bounds[0]
        last_day = last_day or date_bounds[1]
    query_params = {
        "event": event,
        "first_day": first_day,
        "last_day": last_day,
        **(parameters or {}),
    }
    return run_sql(spark, sql, namespace, query_params)


def clean_kpi_sheets(
    spark: SparkSession, sheets_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the conversion and churn sheets under ``sheets_dir`` into a typed table and export it as CSV."""
    cleaned = materialize(clean_sheets(read_sheets(spark, sheets_dir)))
    write_csv(
        cleaned, f"{resolve_output_dir(spark, output_dir, 'daily-kpi')}/daily_kpi_csv"
    )
    return cleaned


def feature_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the feature extract as CSV with an unnamed index, as pandas users expect, and read it back."""
    path = f"{resolve_output_dir(spark, output_dir, 'feature-csv')}/feature_extract_csv"
    write_csv(read_table(spark, data_dir, "feature_extract"), path, index="row_id")
    return read_csv(spark, path, TABLE_SCHEMAS["feature_extract"], unnamed_index=True)


def load_handover_csv(
    spark: SparkSession,
    features_csv: str,
    labels_csv: str,
    output_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Load an analyst's feature and label CSV files as training extracts.

    Writes ``feature_extract`` and ``label_extract`` and copies ``value_lists`` from ``lists_dir``, if given, so
    that ``output_dir`` can serve as the data directory of the training jobs. Invalid rows go to ``quarantine``
    with a reason. A rerun overwrites all of these. Returns each stored user's first feature and label rows,
    along with their row count in each extract.
    """
    output_path = resolve_output_dir(spark, output_dir, "handover")

    def ingest_extract(table: str, path: str) -> DataFrame:
        valid_rows, invalid_rows = read_handover(spark, path, table)
        valid_rows.write.parquet(table_path(output_path, table), "overwrite")
        invalid_rows.write.parquet(f"{output_path}/quarantine/{table}", "overwrite")
        return read_table(spark, output_path, table).drop("actions")

    features, labels = run_concurrently(
        spark,
        lambda: ingest_extract("feature_extract", features_csv),
        lambda: ingest_extract("label_extract", labels_csv),
    )
    if lists_dir:
        value_lists = materialize(read_table(spark, lists_dir, "value_lists"))
        value_lists.write.parquet(table_path(output_path, "value_lists"), "overwrite")
    first_labels = deduplicate_by_key(labels, ["user_id"], ["row_id"]).drop("row_id")
    users = deduplicate_by_key(features, ["user_id"], ["row_id"]).join(
        first_labels, "user_id", "full"
    )
    users_with_counts = add_totals(
        users, features, ["user_id"], {"n_feature_rows": count("*")}
    )
    users_with_counts = add_totals(
        users_with_counts, labels, ["user_id"], {"n_label_rows": count("*")}
    )
    return users_with_counts.select(
        "user_id", "n_feature_rows", "n_label_rows", *users.columns[1:]
    )


def _add_source_column(source_name: str, report: DataFrame) -> DataFrame:
    return report.select(lit(source_name).alias("source"), "*")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate user IDs in tables that expect one row per user, and whether the rows are identical."""
    tables = {
        name: read_table(spark, data_dir, name).drop("row_id")
        for name in ONE_ROW_PER_USER
    }
    return union_by_name(
        *(
            _add_source_column(name, find_duplicate_keys(df, ["user_id"]))
            for name, df in tables.items()
        )
    )


def source_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every log against its declared schema, and report its size and null and empty-string counts."""

    def profile_table(name: str) -> DataFrame:
        return _add_source_column(
            name, null_profile(read_validated_table(spark, data_dir, name))
        )

    return union_by_name(*map_concurrently(spark, profile_table, LOG_SCHEMAS))


def daily_user_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily new, daily active and weekly active users, to spot campaign spikes cheaply."""
    return estimate_daily_users(read_table(spark, data_dir, "app_events"))
