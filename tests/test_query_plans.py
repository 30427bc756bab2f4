"""Tests for the physical plan properties that determine job cost on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, lit, timestamp_add, when

from comeback.functions.dates import DayRange
from comeback.operators import relational
from comeback.operators.cohorts import new_user_cohort
from comeback.operators.features import (
    add_auxiliary_features,
    feature_table,
    own_events,
)
from comeback.operators.labels import add_label
from comeback.operators.orders import join_group_orders
from comeback.plans import exploration, features, navigation, reports
from comeback.plans.ingest import event_log_load
from comeback.session import materialize_with_count
from comeback.sources.schemas import TABLE_SCHEMAS
from comeback.sources.tables import read_feature_logs, read_table, read_value_lists
from tests.support import DAY, day


@pytest.fixture(autouse=True)
def as_if_tables_were_large(spark):
    """Disable auto-broadcast to simulate large tables, and dynamic partition pruning so plans show only the jobs' filters."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.optimizer.dynamicPartitionPruning.enabled": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.maxMetadataStringLength": 1000,
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        reports.daily_retention_rate,
        reports.retention_curve,
        reports.retention_by_attribute,
        reports.default_channel_performance,
        features.listed_user_features,
        features.cohort_group_orders,
        navigation.key_path_funnel,
    ],
)
def test_log_jobs_avoid_python_udfs_and_non_equi_joins(spark, small_data, plan_of, job):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", plan_of(job(spark, small_data))
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.daily_retention_rate,
        features.basic_features,
        features.demand_features,
        features.member_features,
    ],
)
def test_logs_are_aggregated_before_every_shuffle(spark, small_data, plan_of, job):
    materialized_cohort_pattern = (
        r"Exchange .*\n(.*(Project|Filter) .*\n)*.*Scan ExistingRDD"
    )
    plan = re.sub(materialized_cohort_pattern, "", plan_of(job(spark, small_data)))
    exchange_children = re.findall(r"Exchange .*\n[ :+-]*(\w+)", plan)
    assert exchange_children and all(
        operator.endswith("Aggregate") for operator in exchange_children
    )


def test_feature_table_does_not_shuffle_join_output(spark, small_data, plan_of):
    logs = read_feature_logs(spark, small_data)
    cohort = new_user_cohort(logs.app_events)
    plan = plan_of(feature_table(cohort, logs, read_value_lists(spark, small_data)))
    plan += plan_of(add_auxiliary_features(cohort, logs)) + plan_of(
        own_events(materialize_with_count(cohort), logs.app_events)
    )
    assert not re.search(
        r"Exchange .*\n([ :+-]*Project .*\n)?[ :+-]*SortMergeJoin", plan
    )
    assert "title" not in plan


def test_labelling_reads_only_cohort_and_return_day_partitions(
    spark, tmp_path, awkward_data, plan_of
):
    event_log_load(spark, awkward_data, output_dir=str(tmp_path))
    events = read_table(spark, str(tmp_path), "app_events")
    date_range = DayRange(day(0), day(0))
    plan = plan_of(
        add_label(
            new_user_cohort(events.where(date_range.covers("event_date"))),
            events,
            3,
            date_range,
        )
    )
    partition_ranges = re.findall(
        r"PartitionFilters: \[[^\]]*>= ([0-9-]+)\), \(event_date#\d+ < ([0-9-]+)\)",
        plan,
    )
    assert sorted(partition_ranges) == [
        (str(day(0)), str(day(1))),
        (str(day(3)), str(day(4))),
    ]
    assert "EqualTo(event,firstLogin)" in plan and "PartitionFilters: []" not in plan


def test_events_are_filtered_by_cohort_and_date_before_sorting(
    spark, tmp_path, awkward_data, plan_of, monkeypatch
):
    def spy_own_events(cohort, events):
        plans.append(plan_of(own_events(cohort, events)))
        return own_events(cohort, events)

    event_log_load(spark, awkward_data, output_dir=str(tmp_path))
    for name in set(TABLE_SCHEMAS) - {"app_events"}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{awkward_data}/{name}.parquet")
    plans = [plan_of(features.basic_features(spark, str(tmp_path), day(0), day(0)))]
    monkeypatch.setattr("comeback.operators.features.own_events", spy_own_events)
    features.first_day_feature_table(spark, str(tmp_path), day(0), day(0))
    basic_features_plan, cohort_events_plan = plans
    assert re.search(
        r"partial_min\(.*event_id.*\n.*Sort .*\n(.*Project .*\n)?.*BroadcastHashJoin.*LeftSemi",
        basic_features_plan,
    )
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", cohort_events_plan
    ) and not re.search("Sort|hashpartitioning", cohort_events_plan)
    for plan in plans:
        scans = [line for line in plan.splitlines() if "app_events.parquet" in line]
        assert "FullOuter" not in plan
        assert scans and all(
            re.search(rf"PartitionFilters: [^]]*>= {day(0)}", scan) for scan in scans
        )


def test_preview_applies_limit_before_shuffle(spark, small_data, plan_of):
    assert re.search(
        "WindowGroupLimit .* 5, Partial",
        plan_of(exploration.daily_feature_preview(spark, small_data)),
    )


def test_orders_use_skew_join_when_cohort_is_too_large_to_broadcast(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    id_col = col("id")
    cohort = spark.range(100).select(
        id_col.cast("string").alias("user_id"), lit(DAY).alias("cohort_date")
    )
    orders = spark.range(20_000, numPartitions=8).withColumns(
        {
            "user_id": when(id_col < 100, id_col).otherwise(0).cast("string"),
            "ts": timestamp_add("second", id_col, lit(DAY).cast("timestamp_ntz")),
            "paid": lit(True),
            **dict.fromkeys(["group_id", "groupstate", "state"], lit("open")),
        }
    )
    result = join_group_orders(cohort.distinct(), orders)
    assert len(result.collect()) == 20_000
    assert "skew=true" in plan_of(result)
