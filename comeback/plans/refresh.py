"""Incremental refresh of stored tables from new and late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from comeback.config import HORIZON, KEY_COLUMNS
from comeback.functions.dates import ALL_DAYS, Day, DayRange, as_date
from comeback.operators.cohorts import new_user_cohort
from comeback.operators.features import add_action_counts
from comeback.operators.labels import add_label
from comeback.session import materialize
from comeback.sources.bucketed_tables import BucketedTable
from comeback.sources.day_tables import DayPartitionedTable, distinct_days
from comeback.sources.schemas import (
    BOOLEAN,
    COHORTS_SCHEMA,
    LABELS_SCHEMA,
    LONG,
    TEXT,
    build_schema,
)
from comeback.sources.tables import read_table

COUNTED_ACTIONS = ("purchase", "share", "favorite", "read")
STORED_COUNTS = build_schema(
    COHORTS_SCHEMA, **dict.fromkeys(COUNTED_ACTIONS, LONG), rebuilt=BOOLEAN
)
STORED_LABELS = build_schema(LABELS_SCHEMA, inserted_by=TEXT, changed_by=TEXT)


def _read_loaded_events(
    spark: SparkSession, data_dir: str, loaded_through: Day
) -> DataFrame:
    return read_table(spark, data_dir, "app_events").filter(
        DayRange.of(None, loaded_through).covers("load_date")
    )


def refresh_first_day_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    loaded_after: Day = None,
    loaded_through: Day = None,
) -> DataFrame:
    """Incrementally refresh ``first_day_counts``, recomputing only the date partitions affected by new loads.

    A run reads the events loaded up to ``loaded_through``. Pass that date as the next run's ``loaded_after``
    watermark: it recomputes the days that have events in later loads, flags their rows as ``rebuilt``, and
    leaves all other partitions untouched. Without ``loaded_after``, it performs a full refresh.
    """
    events = _read_loaded_events(spark, data_dir, loaded_through)
    days = ALL_DAYS
    if loaded_after:
        days = distinct_days(
            events.filter(col("load_date") > lit(as_date(loaded_after))), "event_date"
        )
        events = events.filter(col("event_date").isin(days))
    counts = add_action_counts(new_user_cohort(events), events, COUNTED_ACTIONS)
    table = DayPartitionedTable(spark, f"{output_dir}/first_day_counts", STORED_COUNTS)
    table.replace_days(counts.withColumn("rebuilt", lit(bool(loaded_after))), days)
    return table.read()


def merge_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_id: str,
    first_day: Day = None,
    horizon: int = HORIZON,
    loaded_through: Day = None,
) -> DataFrame:
    """Upsert new cohorts, newly matured labels and late corrections into the ``labels`` table.

    Only changed buckets are rewritten, and cohorts before ``first_day`` are treated as final. Returns
    the stored table with each row's ``outcome`` in this run: ``inserted``, ``updated`` or ``kept``.
    Rows record the ``run_id`` that wrote them, so a rerun with the same ID reports the same outcomes.
    """
    days = DayRange.of(first_day, None)
    events = _read_loaded_events(spark, data_dir, loaded_through)
    labels = add_label(
        new_user_cohort(events.filter(days.covers("event_date"))), events, horizon, days
    )

    table = BucketedTable(spark, f"{output_dir}/labels", STORED_LABELS)
    stored_labels = (
        table.read()
        .filter(days.covers("cohort_date"))
        .withColumnRenamed("y", "stored_y")
    )
    changes = (
        labels.join(stored_labels, KEY_COLUMNS, "left")
        .filter(col("inserted_by").isNull() | ~col("y").eqNullSafe(col("stored_y")))
        .withColumns(
            {
                "inserted_by": coalesce("inserted_by", lit(run_id)),
                "changed_by": lit(run_id),
            }
        )
    )
    table.upsert(materialize(changes.select(STORED_LABELS.names)))

    outcome = (
        when(col("inserted_by") == run_id, "inserted")
        .when(col("changed_by") == run_id, "updated")
        .otherwise("kept")
    )
    return table.read().select(*LABELS_SCHEMA.names, outcome.alias("outcome"))
