"""Tests for the daily label and feature jobs: hand-computed cases and rerun behavior."""

import pytest

from comeback.plans import features, labels, navigation, refresh
from comeback.plans.features_sql import FIRST_DAY_FEATURE_TABLE
from comeback.plans.ingest import daily_user_counts_approx
from comeback.plans.ingest_sql import EXACT_DAILY_USER_COUNTS
from comeback.plans.labels_sql import RETENTION_LABEL_JOB
from comeback.sources.csv_files import read_csv
from comeback.sources.day_tables import DayPartitionedTable
from comeback.sources.schemas import FEATURES_SCHEMA, LABELS_SCHEMA
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    list_files_by_partition,
    day,
    event,
    read_report,
    rows,
    run_sql,
    write_tables,
)


def test_retention_requires_activity_on_exact_horizon_day(spark, tmp_path):
    logins = [event(user) for user in ("early", "exact", "late")] + [event("young", 2)]
    visits = [
        event("early", 2, "share"),
        event("exact", 3, None),
        event("late", 4, "share"),
    ]
    data_dir = write_tables(tmp_path, app_events=logins + visits)
    assert rows(labels.retention_label_job(spark, data_dir), "user_id", "y") == [
        ("early", 0),
        ("exact", 1),
        ("late", 0),
        ("young", None),
    ]
    assert rows(
        labels.retention_label_job(spark, data_dir, horizon=2).filter("y = 1"),
        "user_id",
    ) == [("early",)]
    with pytest.raises(ValueError, match="horizon"):
        labels.retention_label_job(spark, data_dir, horizon=0)


def test_overlapping_runs_do_not_duplicate_labels(spark, tmp_path, awkward_data):
    labels.retention_label_job(
        spark, awkward_data, last_day=day(3), output_dir=str(tmp_path)
    )
    labels.retention_label_job(
        spark, awkward_data, first_day=day(1), output_dir=str(tmp_path)
    )
    assert_matches_sql(
        read_csv(spark, str(tmp_path / "labels_csv"), LABELS_SCHEMA),
        RETENTION_LABEL_JOB,
        awkward_data,
    )
    assert len(list_files_by_partition(tmp_path / "cohort_lists")) == len(
        list_files_by_partition(tmp_path / "labels_csv")
    )


def test_label_history_append_is_idempotent(spark, tmp_path, awkward_data):
    first_run_rows = rows(
        labels.label_history_union(spark, awkward_data, str(tmp_path))
    )
    assert (
        rows(labels.label_history_union(spark, awkward_data, str(tmp_path)))
        == first_run_rows
    )


def test_demand_features_count_distinct_default_curators(spark, tmp_path):
    def make_channel_log(user, channel, action="CHANNEL_SUBSCRIBE", batch=True):
        return {
            "user_id": user,
            "channel": channel,
            "action": action,
            "batchsubscribe": batch,
            "log_date": day(0),
        }

    subscriptions = [make_channel_log("keen", channel) for channel in "abcc"] + [
        make_channel_log("blank", None),
        make_channel_log("own", "a", batch=False),
    ]
    reads = [
        make_channel_log("keen", "b", "REVIEW_OPEN"),
        make_channel_log("keen", "b", "REVIEWED"),
        make_channel_log("keen", "c", "REVIEW"),
    ]
    reads += [
        make_channel_log("keen", "z", "REVIEWED"),
        make_channel_log("blank", None, "REVIEWED"),
        make_channel_log("own", "a", "REVIEWED"),
    ]
    data_dir = write_tables(
        tmp_path,
        app_events=map(event, ["keen", "blank", "own"]),
        channel_logs=subscriptions + reads,
    )
    counts = rows(
        features.demand_features(spark, data_dir),
        "user_id",
        "default_buyer",
        "today_read",
    )
    assert counts == [("blank", 0, 0), ("keen", 3, 1), ("own", None, 0)]


def test_group_purchase_success_requires_same_order_paid_and_complete(spark, tmp_path):
    group_order = {
        "user_id": "a",
        "ts": make_timestamp(0),
        "group_id": "g",
        "groupstate": "",
    }
    orders = [
        group_order | {"paid": True, "state": "open"},
        group_order | {"paid": False, "state": "complete", "firstorder": True},
    ]
    views = [
        event("a", 0, "$AppViewScreen", screen_name="活动页", title=title)
        for title in ("x", "x", "X", "跳转中")
    ]
    data_dir = write_tables(
        tmp_path / "data", app_events=[event("a"), *views], shop_orders=orders
    )
    assert rows(
        features.extra_feature_table(spark, data_dir, output_dir=str(tmp_path))
    ) == [("a", day(0), 0, 1, 0, 3, 2)]
    exported = read_report(tmp_path / "campaign_views_csv")
    assert dict(zip(exported["title"], exported["views"], strict=True)) == {
        "x": 2,
        "X": 1,
    }
    assert len(read_report(tmp_path / "extra_features_csv")) == 1


@pytest.mark.parametrize(
    "job",
    [
        features.first_day_feature_table,
        features.extra_feature_table,
        labels.retention_label_job,
    ],
)
def test_rerun_on_corrected_logs_matches_fresh_run(spark, tmp_path, job):
    accounts = [
        {"user_id": "a", "ts": make_timestamp(0)},
        {"user_id": "b", "ts": make_timestamp(1)},
    ]
    erroneous_events = [
        event("a"),
        event("b", 1, "$AppViewScreen", screen_name="活动页", title="x"),
    ]
    original_dir = write_tables(
        tmp_path / "old",
        app_events=[event("b", 1), *erroneous_events],
        accounts=accounts,
    )
    corrected_dir = write_tables(
        tmp_path / "new", app_events=[event("b", 1)], accounts=accounts
    )

    def run_and_collect(data_dir: str, output_name: str) -> tuple:
        result = rows(job(spark, data_dir, output_dir=str(tmp_path / output_name)))
        csv_exports = [
            path.read_text().splitlines()[1:]
            for path in (tmp_path / output_name).rglob("part-*.csv")
        ]
        text_exports = [
            path.read_text().splitlines()
            for path in (tmp_path / output_name).rglob("part-*.txt")
        ]
        return result, sorted(
            line for lines in csv_exports + text_exports for line in lines
        )

    assert (
        run_and_collect(original_dir, "rerun")
        != run_and_collect(corrected_dir, "rerun")
        == run_and_collect(corrected_dir, "fresh")
    )


@pytest.mark.parametrize(
    "job",
    [
        features.basic_features,
        features.member_features,
        features.external_features,
        features.demand_features,
        features.campaign_page_views,
        navigation.key_path_counts,
    ],
)
def test_union_of_date_ranges_matches_full_run(spark, awkward_data, job):
    earlier_df = job(spark, awkward_data, last_day=day(0))
    later_df = job(spark, awkward_data, first_day=day(1))
    assert earlier_df.count() and rows(earlier_df.union(later_df)) == rows(
        job(spark, awkward_data)
    )


def test_feature_job_resumes_after_failure_and_recomputes_after_success(
    spark, tmp_path, awkward_data, monkeypatch
):
    def run_job(**options):
        return features.first_day_feature_table(
            spark, awkward_data, output_dir=str(tmp_path), **options
        )

    def fail_after_first_commit(table, *args):
        if table.days():
            raise InterruptedError
        replace_days(table, *args)

    replace_days = DayPartitionedTable.replace_days
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayPartitionedTable, "replace_days", fail_after_first_commit)
        run_job(days_per_commit=3)
    files_after_failure = list_files_by_partition(tmp_path / "features")
    assert len(files_after_failure) == 3

    assert_matches_sql(
        run_job(days_per_commit=3), FIRST_DAY_FEATURE_TABLE, awkward_data
    )
    files_after_resume = list_files_by_partition(tmp_path / "features")
    assert all(
        files_after_resume[partition] == files
        for partition, files in files_after_failure.items()
    )

    run_job()
    assert all(
        files.isdisjoint(files_after_resume[partition])
        for partition, files in list_files_by_partition(tmp_path / "features").items()
    )
    assert_matches_sql(
        read_csv(spark, str(tmp_path / "features_csv"), FEATURES_SCHEMA),
        FIRST_DAY_FEATURE_TABLE,
        awkward_data,
    )


def test_refresh_rewrites_only_partitions_with_newly_loaded_events(spark, tmp_path):
    on_time_events = [
        event("a"),
        event("a", 0, "share"),
        event("b", 1),
        event("c", 1, "share"),
    ]
    late_events = [
        event("c", 1, load_date=day(5)),
        event("b", 1, "payOrder", load_date=day(5)),
    ]
    data_dir = write_tables(tmp_path / "data", app_events=on_time_events + late_events)
    output_dir = str(tmp_path)

    initial_df = refresh.refresh_first_day_counts(
        spark, data_dir, output_dir, loaded_through=day(4)
    )
    assert rows(initial_df) == [
        ("a", day(0), 0, 1, 0, 0, False),
        ("b", day(1), 0, 0, 0, 0, False),
    ]
    files_before = list_files_by_partition(tmp_path / "first_day_counts")[
        f"cohort_date={day(0)}"
    ]
    for _ in range(2):
        assert rows(
            refresh.refresh_first_day_counts(
                spark, data_dir, output_dir, loaded_after=day(4)
            )
        ) == [
            ("a", day(0), 0, 1, 0, 0, False),
            ("b", day(1), 1, 0, 0, 0, True),
            ("c", day(1), 0, 1, 0, 0, True),
        ]
    assert (
        list_files_by_partition(tmp_path / "first_day_counts")[f"cohort_date={day(0)}"]
        == files_before
    )


def test_merge_upserts_new_matured_and_corrected_labels(spark, tmp_path):
    on_time_events = [
        event("settled", -1),
        event("corrected"),
        event("gone"),
        event("matured", 2),
        event(None, 3, None),
    ]
    late_events = [event("corrected", 3, "share", load_date=day(5)), event("new", 5)]
    data_dir = write_tables(tmp_path / "data", app_events=on_time_events + late_events)
    output_dir = str(tmp_path)

    refresh.merge_labels(spark, data_dir, output_dir, "monday", loaded_through=day(3))
    files_before = list_files_by_partition(tmp_path / "labels")[
        f"cohort_date={day(-1)}"
    ]
    for _ in range(2):
        assert rows(
            refresh.merge_labels(spark, data_dir, output_dir, "tuesday"),
            "user_id",
            "y",
            "outcome",
        ) == [
            ("corrected", 1, "updated"),
            ("gone", 0, "kept"),
            ("matured", 0, "updated"),
            ("new", None, "inserted"),
            ("settled", 0, "kept"),
        ]
    assert (
        list_files_by_partition(tmp_path / "labels")[f"cohort_date={day(-1)}"]
        == files_before
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_approximate_user_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = (
        run_sql(EXACT_DAILY_USER_COUNTS, data_dir).sort_by("event_date").to_pylist()
    )
    for actual, expected in zip(
        rows(daily_user_counts_approx(spark, data_dir)), exact_counts, strict=True
    ):
        expected_values = tuple(expected.values())
        assert actual[:2] == expected_values[:2]
        assert actual[2:] == pytest.approx(expected_values[2:], rel=0.02)
