"""Tests that the feature job scans each log a fixed number of times and filters the event log to the cohort."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from comeback.config import KEY_COLUMNS
from comeback.functions.dates import DayRange
from comeback.operators import membership, relational
from comeback.operators.membership import (
    FilterShape,
    prefilter_to_cohort,
    restrict_to_cohort,
)
from comeback.plans import features
from comeback.plans.features_sql import FIRST_DAY_EVENTS, FIRST_DAY_FEATURE_TABLE
from comeback.plans.first_days import FirstDayTables, split_into_commit_batches
from comeback.session import materialize_with_count
from comeback.sources.tables import FeatureLogs
from tests.support import (
    DAY,
    assert_matches_sql,
    make_timestamp,
    day,
    event,
    write_tables,
)


def make_daily_logs(n_days: int) -> dict[str, list[dict]]:
    """Build logs with one new user per day, plus daily events from the demo account."""
    users = [(f"user-{offset}", offset) for offset in range(n_days)]
    log_records = [
        {"user_id": user, "ts": make_timestamp(offset), "log_date": day(offset)}
        for user, offset in users
    ]
    visits = [(user_id, offset) for user, offset in users for user_id in (user, "demo")]
    events = [
        event(*visit, event_name)
        for visit in visits
        for event_name in ("firstLogin", "share")
    ]
    return dict.fromkeys(FeatureLogs._fields, log_records) | {"app_events": events}


@pytest.mark.parametrize("n_days", [7, 90])
def test_scan_count_is_independent_of_date_range(spark, tmp_path, rows_read, n_days):
    logs = make_daily_logs(n_days)
    data_dir = write_tables(tmp_path, **logs)
    assert_matches_sql(
        features.first_day_feature_table(spark, data_dir, days_per_commit=30),
        FIRST_DAY_FEATURE_TABLE,
        data_dir,
    )
    scan_counts = {
        name: rows_read[name].value / len(records) for name, records in logs.items()
    }
    assert scan_counts == dict.fromkeys(logs, 1) | {"app_events": 2}


def test_resumed_job_does_not_rescan_logs(spark, tmp_path, monkeypatch):
    def fail_on_second_day(tables, day_range):
        if day_range.first > day(0):
            raise InterruptedError
        return build_features(tables, day_range)

    data_dir = write_tables(tmp_path / "data", **make_daily_logs(3))
    output_dir = str(tmp_path)
    build_features = FirstDayTables.features
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FirstDayTables, "features", fail_on_second_day)
        features.first_day_feature_table(
            spark, data_dir, output_dir=output_dir, users_per_commit=1
        )
    resumed_df = features.first_day_feature_table(
        spark, str(tmp_path / "nothing-here"), output_dir=output_dir
    )
    assert_matches_sql(resumed_df, FIRST_DAY_FEATURE_TABLE, data_dir)


def test_commit_batches_respect_user_and_day_limits():
    cohort_sizes = dict(
        zip(map(day, [0, 1, 2, 3, 5, 6, 7]), [4, 6, 50, 1, 0, 1, 1], strict=True)
    )
    expected = [
        DayRange(day(first), day(last))
        for first, last in [(0, 1), (2, 2), (3, 6), (7, 7)]
    ]
    assert (
        list(split_into_commit_batches(cohort_sizes, max_users=10, max_days=3))
        == expected
    )
    assert not list(split_into_commit_batches({}, 10, 3))


def test_bloom_filter_scales_with_cohort_and_respects_broadcast_limit():
    shapes = [
        FilterShape.for_cohort(n_rows)
        for n_rows in (0, 10**6, 60 * 10**6, 10**8, 10**11)
    ]
    assert [shape.n_hashes for shape in shapes] == [8, 8, 4, 8, 8]
    assert [shape.fits_broadcast for shape in shapes] == [
        True,
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("max_words", "join", "strangers"),
    [
        (10_000, "BroadcastHashJoin", 0.003),
        (700, "BroadcastHashJoin", 0.04),
        (10, "ShuffledHashJoin", 0.003),
    ],
)
def test_prefilter_bounds_false_positive_rate_without_sorting_at_any_broadcast_limit(
    spark, monkeypatch, capsys, max_words, join, strangers
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(membership, "MAX_BROADCAST_WORDS", max_words)
    log_df = spark.range(105_000).select(
        "id", F.hex("id").alias("user_id"), lit(DAY).alias("cohort_date")
    )
    cohort = materialize_with_count(log_df.filter("id < 5000").select(KEY_COLUMNS))
    is_member = col("id") < 5000

    candidates_df = prefilter_to_cohort(log_df, cohort)
    candidates_df.explain()
    plan = capsys.readouterr().out
    assert join in plan and not re.search(r"\bSort", plan)
    n_members, n_false_positives = candidates_df.agg(
        count_if(is_member), count_if(~is_member)
    ).first()
    assert n_members == 5000 and n_false_positives < strangers * 100_000
    assert restrict_to_cohort(log_df, cohort).agg(count("*"), F.max("id")).first() == (
        5000,
        4999,
    )


def test_first_day_events_match_sql_with_broadcast_disabled(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(membership, "MAX_BROADCAST_WORDS", 0)
    assert_matches_sql(
        features.first_day_events(spark, awkward_data), FIRST_DAY_EVENTS, awkward_data
    )
