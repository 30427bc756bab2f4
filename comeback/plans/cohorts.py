"""Jobs that build and publish daily new-user cohorts and ingest manually maintained id lists."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.dates import Day, DayRange
from comeback.operators import cohorts
from comeback.session import run_concurrently, resolve_output_dir
from comeback.sources import id_lists
from comeback.sources.day_tables import DayPartitionedTable
from comeback.sources.schemas import COHORTS_SCHEMA, LONG, build_schema
from comeback.sources.tables import read_table

LISTED_COHORTS = build_schema(COHORTS_SCHEMA, n_lines=LONG)


def cohort_files_export(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = None,
    last_day: Day = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each day's new users as an id list in ``cohort_lists``, and return the lists as written."""
    days = DayRange.of(first_day, last_day)
    cohort = cohorts.new_user_cohort(read_table(spark, data_dir, "app_events", days))
    output_root = resolve_output_dir(spark, output_dir, "cohort-lists")
    return id_lists.publish_lists(cohort, f"{output_root}/cohort_lists", days).read(
        days
    )


def load_cohort_files(
    spark: SparkSession, list_dirs: Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Load directories of ``userid_YYYY-MM-DD`` lists into the ``cohorts`` table and return it.

    Invalid lines and lines from misnamed files are written to ``quarantine`` with a rejection reason,
    in one partition per load.
    """
    output_root = resolve_output_dir(spark, output_dir, "listed-cohorts")
    parsed = id_lists.parse_lines(id_lists.read_lines(spark, list_dirs))
    table = DayPartitionedTable(spark, f"{output_root}/cohorts", LISTED_COHORTS)
    quarantine_path = (
        f"{output_root}/quarantine/load={datetime.now(UTC):%Y%m%dT%H%M%S%fZ}"
    )
    run_concurrently(
        spark,
        lambda: table.replace_days(id_lists.build_listed_cohort(parsed)),
        lambda: id_lists.rejected_lines(parsed)
        .hint("rebalance")
        .write.parquet(quarantine_path),
    )
    return table.read()


def cohort_files_audit(
    spark: SparkSession, data_dir: str, list_dirs: Sequence[str] = ()
) -> DataFrame:
    """Reconcile the supplied id lists with the event log.

    For each listed day, count duplicate ids, ids also listed on other days, ids with no first login
    that day, and new users missing from the list.
    """
    listed = id_lists.read_listed_cohort(spark, data_dir, list_dirs)
    return cohorts.reconcile_id_lists(
        listed, cohorts.new_user_cohort(read_table(spark, data_dir, "app_events"))
    )


def earliest_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to their earliest cohort only, and report repeated first-login events."""
    return cohorts.earliest_cohorts(read_table(spark, data_dir, "app_events"))


def old_account_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first logins from new, old and unknown accounts for each day in the log."""
    events = read_table(spark, data_dir, "app_events")
    accounts = read_table(spark, data_dir, "accounts")
    return cohorts.logins_by_account_age(
        cohorts.new_user_cohort(events), accounts, cohorts.build_date_spine(events)
    )
