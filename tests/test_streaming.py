"""Tests that streaming tables converge to the batch results regardless of arrival order or batching."""

import os
import shutil
import time
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from comeback.config import ARTICLE, CURATOR, HOME
from comeback.operators import relational
from comeback.plans.cohorts_sql import COHORT
from comeback.plans.features_sql import ACTION_COUNTS
from comeback.plans.labels_sql import RETENTION_LABEL_JOB
from comeback.plans.navigation_sql import KEY_PATH_COUNTS
from comeback.sources.bucketed_tables import BucketedTable
from comeback.streaming import jobs, journal
from tests.awkward import HEX_IDS
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    list_files_by_partition,
    day,
    event,
    rows,
    run_sql,
    write_rows,
)


def write_landing_files(landing_dir: Path, table: str, *files: list[dict]) -> str:
    """Add one Parquet file per list of records to the landing directory and return its path."""
    landing_dir.mkdir(exist_ok=True)
    for records in files:
        write_rows(
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet", table, records
        )
    return str(landing_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.follow_cohorts, COHORT),
        (jobs.follow_first_day_counts, ACTION_COUNTS),
        (jobs.follow_retention_labels, RETENTION_LABEL_JOB),
        (jobs.follow_key_path_counts, KEY_PATH_COUNTS),
    ],
    ids=["cohorts", "counts", "labels", "paths"],
)
def test_matches_batch_result_after_out_of_order_events_and_restart(
    spark, tmp_path, awkward_data, monkeypatch, job, sql
):
    events = run_sql("FROM app_events", awkward_data).to_pylist()
    Random(4).shuffle(events)
    job(
        spark,
        write_landing_files(tmp_path / "in", "app_events", events[:300]),
        str(tmp_path / "out"),
    )
    # Lower the limit so the small batch's changed rows can be broadcast but the large batch's cannot.
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 40)
    landing_dir = write_landing_files(
        tmp_path / "in", "app_events", events[300:-20], [], events[-20:]
    )
    assert_matches_sql(
        job(spark, landing_dir, str(tmp_path / "out"), files_per_batch=1),
        sql,
        awkward_data,
    )


@pytest.mark.parametrize(
    "written",
    ["false", f"cohort_date = '{day(0)}'", "true"],
    ids=["none", "half", "all"],
)
def test_retry_is_idempotent_after_write_failure(spark, tmp_path, monkeypatch, written):
    def run_stream(*files):
        return jobs.follow_first_day_counts(
            spark,
            write_landing_files(tmp_path / "in", "app_events", *files),
            str(tmp_path / "out"),
        )

    def fail_after_partial_write(table, updates_df, layout, covered):
        original_replace_buckets(table, updates_df.filter(written), layout, [])
        raise InterruptedError

    run_stream([event("a"), event("b"), event("a", 0, "share"), event("c", 1, "share")])
    original_replace_buckets = BucketedTable.replace_buckets
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BucketedTable, "replace_buckets", fail_after_partial_write)
        run_stream([event("a", 0, "share"), event("c", 1)])
    assert rows(run_stream(), "user_id", "share") == [("a", 2), ("b", 0), ("c", 1)]


def test_retry_restores_partitions_lost_in_failed_commit(spark, tmp_path, monkeypatch):
    def run_stream(*files):
        return jobs.follow_retention_labels(
            spark,
            write_landing_files(tmp_path / "in", "app_events", *files),
            str(tmp_path / "out"),
        )

    def fail_after_deleting_buckets(table, *args):
        for bucket_dir in list(Path(table.path).glob("*/bucket=*")):
            shutil.rmtree(bucket_dir)
        raise InterruptedError

    run_stream([event("matures"), event("untouched", 2)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BucketedTable, "replace_buckets", fail_after_deleting_buckets)
        run_stream([event("new", 2), event(None, 3, None)])
    assert rows(run_stream(), "user_id", "y") == [
        ("matures", 0),
        ("new", None),
        ("untouched", None),
    ]


def test_retry_is_idempotent_after_partial_journal_commit(spark, tmp_path, monkeypatch):
    def run_stream(*files):
        return jobs.follow_first_day_counts(
            spark,
            write_landing_files(tmp_path / "in", "app_events", *files),
            str(tmp_path / "out"),
        )

    def fail_after_first_marker(*args):
        original_create_marker(*args)
        raise InterruptedError

    run_stream([event("a"), event("b", 1), event("b", 1, "share")])
    original_create_marker = journal.create_marker
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(journal, "create_marker", fail_after_first_marker)
        run_stream([event("a", 0, "share"), event("b", 1, "share")])
    assert rows(run_stream(), "user_id", "share") == [("a", 1), ("b", 2)]


def test_batch_reads_one_journal_file_per_day_regardless_of_prior_batches(
    spark, tmp_path, monkeypatch
):
    def spy_read(*args):
        state_df = original_read(*args)
        file_counts.append(len(state_df.inputFiles()))
        return state_df

    original_read = journal.Journal.read
    file_counts = []
    monkeypatch.setattr(journal.Journal, "read", spy_read)
    landing_dir = write_landing_files(
        tmp_path / "in",
        "app_events",
        *([event("a"), event("a", 0, "share")] for _ in range(20)),
    )
    assert rows(
        jobs.follow_first_day_counts(spark, landing_dir, str(tmp_path / "out"), 1),
        "share",
    ) == [(20,)]
    assert (
        max(file_counts) == 1
        and spark.read.parquet(str(tmp_path / "out" / "journal")).count() == 2
    )


def test_files_with_old_modification_times_are_processed_exactly_once(spark, tmp_path):
    (tmp_path / "lists").mkdir()
    for i, age_in_days in enumerate([0, 30, 0]):
        write_landing_files(
            tmp_path / "events", "app_events", [event("a"), event("a", 0, "share")]
        )
        (tmp_path / "lists" / f"userid_{day(i)}").write_text(HEX_IDS[0])
        for path in (
            tmp_path / "events" / f"{i}.parquet",
            tmp_path / "lists" / f"userid_{day(i)}",
        ):
            os.utime(path, (time.time() - age_in_days * 86_400,) * 2)
        counts = jobs.follow_first_day_counts(
            spark, str(tmp_path / "events"), str(tmp_path / "counted")
        )
        cohort_totals = jobs.stream_cohort_files(
            spark, str(tmp_path / "lists"), str(tmp_path / "listed")
        )
        assert rows(counts, "share") == [(i + 1,)] and rows(
            cohort_totals, "n_lines"
        ) == [(1,)] * (i + 1)


def test_events_from_returning_users_do_not_rewrite_files(spark, tmp_path):
    def ingest_and_list_files(*events):
        jobs.follow_first_day_counts(
            spark,
            write_landing_files(tmp_path / "in", "app_events", list(events)),
            str(tmp_path / "out"),
        )
        return list_files_by_partition(tmp_path / "out" / "first_day_counts")

    assert ingest_and_list_files(event("new")) == ingest_and_list_files(
        event("old", 0, "share"), event("new", 1, "share")
    )


def test_labels_mature_with_event_time_and_are_updated_by_late_events(spark, tmp_path):
    def ingest_and_get_labels(*events):
        landing_dir = write_landing_files(tmp_path / "in", "app_events", list(events))
        return dict(
            rows(
                jobs.follow_retention_labels(spark, landing_dir, str(tmp_path / "out")),
                "user_id",
                "y",
            )
        )

    assert ingest_and_get_labels(event("old", -5), event("a"), event("b", 1)) == {
        "old": 0,
        "a": None,
        "b": None,
    }
    mature_cohort_files = list_files_by_partition(tmp_path / "out" / "labels")[
        f"cohort_date={day(-5)}"
    ]
    assert ingest_and_get_labels(event(None, 3, None)) == {"old": 0, "a": 0, "b": None}
    assert ingest_and_get_labels(event("a", 3, "share"), event("c", 3, "share")) == {
        "old": 0,
        "a": 1,
        "b": None,
    }
    assert ingest_and_get_labels(event("c"), event("d", 9, "share")) == {
        "old": 0,
        "a": 1,
        "b": 0,
        "c": 1,
    }
    assert (
        list_files_by_partition(tmp_path / "out" / "labels")[f"cohort_date={day(-5)}"]
        == mature_cohort_files
    )


def test_late_event_invalidates_previously_counted_path(spark, tmp_path):
    def ingest_and_get_path_counts(*events):
        landing_dir = write_landing_files(tmp_path / "in", "app_events", list(events))
        return rows(
            jobs.follow_key_path_counts(spark, landing_dir, str(tmp_path / "out")),
            "path1",
        )

    home_view, curator_view, article_view = (
        event("a", 0, "$AppViewScreen", screen_name=name)
        for name in (HOME, CURATOR, ARTICLE)
    )
    assert ingest_and_get_path_counts(article_view, home_view, event("a")) == [(1,)]
    assert ingest_and_get_path_counts(curator_view) == [(0,)]


def test_logins_join_registrations_regardless_of_arrival_order(spark, tmp_path):
    def ingest_and_get_matches(events, accounts):
        records = [{"user_id": user, "ts": ts} for user, ts in accounts]
        landing_dirs = write_landing_files(
            tmp_path / "events", "app_events", events
        ), write_landing_files(tmp_path / "accounts", "accounts", records)
        return rows(
            jobs.stream_registered_logins(spark, *landing_dirs, str(tmp_path / "out")),
            "user_id",
            "registered_at",
        )

    first_result = ingest_and_get_matches(
        [event("a"), event("c"), event("old")],
        [
            ("b", make_timestamp(0, 5)),
            ("c", make_timestamp(0, 9)),
            (None, make_timestamp(0)),
        ],
    )
    assert first_result == [("c", make_timestamp(0, 9))]
    second_result = ingest_and_get_matches(
        [event("b"), event("b")],
        [
            ("a", make_timestamp(0, 7)),
            ("c", make_timestamp(0, 2)),
            ("old", make_timestamp(-30)),
            ("a", None),
        ],
    )
    assert second_result == [
        ("a", make_timestamp(0, 7)),
        ("b", make_timestamp(0, 5)),
        ("c", make_timestamp(0, 2)),
    ]


def test_cohort_files_are_merged_incrementally_and_counted_once(spark, tmp_path):
    def ingest_and_get_totals(files: dict[str, str]):
        for relative_path, content in files.items():
            (tmp_path / "in" / relative_path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / relative_path).write_text(content)
        return rows(
            jobs.stream_cohort_files(
                spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1
            )
        )

    # Synthetic cohort files, intentionally malformed.
    user_a, user_b, *_ = HEX_IDS
    filename = f"userid_{day(0)}"
    assert ingest_and_get_totals(
        {f"a/{filename}": f"{user_a}\nb'{user_a}'\nNone\n", "a/notes": f"{user_b}\n"}
    ) == [(day(0), 1, 2, 1)]
    part_files = {
        f"b/{filename}/part-0": f"{user_a}\n",
        f"b/{filename}/part-1": f"{user_b}\n",
    }
    assert ingest_and_get_totals({**part_files, f"c/{filename}": "\n"}) == [
        (day(0), 2, 4, 2)
    ]
    assert ingest_and_get_totals({}) == [(day(0), 2, 4, 2)]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert rows(quarantine_df, "reason") == [
        ("blank line",),
        ("invalid id",),
        ("misnamed file",),
    ]
