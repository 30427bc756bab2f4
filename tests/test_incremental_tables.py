"""Tests for write amplification and failure recovery in upserts and journals."""

import math
import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5

from comeback.config import ARTICLE, HOME
from comeback.operators import relational
from comeback.operators.sequences import CHUNK_SIZE
from comeback.plans.features_sql import ACTION_COUNTS
from comeback.plans.labels_sql import RETENTION_LABEL_JOB
from comeback.plans.navigation_sql import KEY_PATH_COUNTS
from comeback.session import create_small_dataframe
from comeback.sources import bucketed_tables
from comeback.sources.bucketed_tables import BucketedTable
from comeback.sources.day_tables import DayPartitionedTable
from comeback.sources.schemas import LABELS_SCHEMA, LONG, build_schema
from comeback.sources.tables import read_table
from comeback.streaming import journal, live_table
from comeback.streaming.journal import Journal
from comeback.streaming.live_table import JOURNAL
from comeback.streaming.tables import LiveActionCounts, LiveLabels, LivePathCounts
from tests.support import (
    DAY,
    assert_matches_sql,
    list_files_by_partition,
    day,
    event,
    rows,
    write_tables,
)


def labels(user_indices: range, offset: int = 0, y: int = 0) -> list[tuple]:
    return [(f"user-{i:04d}", day(offset), y) for i in user_indices]


def get_file_sizes(table_dir: Path) -> dict[Path, int]:
    return {path: path.stat().st_size for path in table_dir.rglob("part-*")}


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), LABELS_SCHEMA)
    assert rows(table.read()) == []
    table.upsert(
        create_small_dataframe(
            spark, [("a", day(0), 0), ("b", day(0), 0), ("a", day(1), 0)], LABELS_SCHEMA
        )
    )
    files_before = list_files_by_partition(tmp_path)
    table.upsert(
        create_small_dataframe(
            spark, [("b", day(0), 1), ("c", day(2), None)], LABELS_SCHEMA
        )
    )
    table.upsert(create_small_dataframe(spark, [], LABELS_SCHEMA))
    assert rows(table.read()) == [
        ("a", day(0), 0),
        ("a", day(1), 0),
        ("b", day(0), 1),
        ("c", day(2), None),
    ]
    assert (
        list_files_by_partition(tmp_path)[f"cohort_date={day(1)}"]
        == files_before[f"cohort_date={day(1)}"]
        != set()
    )
    table.upsert(
        create_small_dataframe(spark, [], LABELS_SCHEMA),
        keys=create_small_dataframe(spark, [("c", day(2), None)], LABELS_SCHEMA),
    )
    assert rows(table.read([day(1), day(2)])) == [("a", day(1), 0)]


def test_single_user_upsert_rewrites_only_one_bucket(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), LABELS_SCHEMA, bucket_bytes=5000)
    table.upsert(
        create_small_dataframe(
            spark, labels(range(1000)) + labels(range(5), 1), LABELS_SCHEMA
        )
    )
    files_before = get_file_sizes(tmp_path)
    assert table.layout().n_buckets == {day(0): 8} and len(files_before) == 9

    table.upsert(create_small_dataframe(spark, labels(range(1), y=1), LABELS_SCHEMA))
    (removed_file,), (added_file,) = (
        files_before.keys() - get_file_sizes(tmp_path),
        get_file_sizes(tmp_path).keys() - files_before,
    )
    assert removed_file.parent == added_file.parent
    assert rows(table.read([day(0)])) == labels(range(1), y=1) + labels(range(1, 1000))


@pytest.mark.parametrize(
    "marker_is_set", [False, True], ids=["before-marker", "after-marker"]
)
def test_growing_partition_is_rebucketed_without_data_loss_on_failure(
    spark, tmp_path, monkeypatch, marker_is_set
):
    def fail_at_marker(*args):
        if marker_is_set:
            create_marker(*args)
        raise InterruptedError

    table = BucketedTable(spark, str(tmp_path), LABELS_SCHEMA, bucket_bytes=8000)
    create_marker = bucketed_tables.create_marker
    table.upsert(create_small_dataframe(spark, labels(range(100)), LABELS_SCHEMA))
    updates_df = create_small_dataframe(
        spark, labels(range(50, 700), y=1), LABELS_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bucketed_tables, "create_marker", fail_at_marker)
        table.upsert(updates_df)
    assert rows(table.read()) == labels(range(100))

    table.upsert(updates_df)
    assert table.layout().n_buckets == {day(0): 4}
    expected = labels(range(50)) + labels(range(50, 700), y=1)
    assert (
        rows(table.read())
        == rows(spark.read.parquet(str(tmp_path)), *LABELS_SCHEMA.names)
        == expected
    )


def test_read_rejects_unbucketed_table(spark, tmp_path):
    DayPartitionedTable(spark, str(tmp_path), LABELS_SCHEMA).replace_days(
        create_small_dataframe(spark, labels(range(1)), LABELS_SCHEMA)
    )
    with pytest.raises(ValueError, match="not divided"):
        BucketedTable(spark, str(tmp_path), LABELS_SCHEMA).read()


def test_journal_writes_n_log_n_bytes_for_equal_batches(spark, tmp_path):
    step_journal = Journal(spark, str(tmp_path), build_schema(JOURNAL, step=LONG))
    n_batches = 20
    batch_size = 2000
    written_sizes = {}
    for batch_id in range(n_batches):
        ids_df = spark.range(
            batch_id * batch_size, (batch_id + 1) * batch_size, numPartitions=1
        )
        entries_df = ids_df.select(md5(F.hex("id")), lit(DAY), lit(False), "id").toDF(
            *JOURNAL.names, "step"
        )
        step_journal.append(entries_df, batch_id, lambda df: df)
        written_sizes |= get_file_sizes(tmp_path)
        assert len(step_journal.segments([DAY])[DAY]) == (batch_id + 1).bit_count()
    batch_bytes = min(written_sizes.values())
    # Rewriting the whole partition on every batch would write 210 times the size of one batch.
    assert (
        sum(written_sizes.values())
        < 1.05 * batch_bytes * n_batches * (1 + math.log2(n_batches) / 2)
        < 70 * batch_bytes
    )
    assert sum(get_file_sizes(tmp_path).values()) < 2 * n_batches * batch_bytes
    assert rows(step_journal.read([DAY]), "step") == [
        (step,) for step in range(n_batches * batch_size)
    ]


def test_live_tables_match_sql_across_segments_buckets_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "MIN_SEGMENT_ENTRIES", 0)
    rng = Random(2)
    users = [f"user-{i}" for i in range(120)]
    events = [event(user) for user in users[:100]]
    screens = rng.choices([HOME, ARTICLE], k=900)
    events += [
        event(rng.choice(users), 0, "reviewDetail", screen_name=screen)
        for screen in screens
    ]
    for i, late_event in enumerate(rng.sample(events, 40)):
        late_event["load_date"] = day(1 + i % 2)
    data_dir = write_tables(tmp_path / "data", app_events=events)
    batches = [
        read_table(spark, data_dir, "app_events").filter(col("load_date") == day(i))
        for i in range(3)
    ]

    path_counts = LivePathCounts(spark, str(tmp_path / "paths"))
    action_counts = LiveActionCounts(spark, str(tmp_path / "counts"))
    for live in (path_counts, action_counts):
        live.table = BucketedTable(
            spark, live.table.path, live.schema, bucket_bytes=3000
        )
        for i in (0, 1, 2, 2):
            live.apply(batches[i], i)
        assert (
            len(live.journal.segments([DAY])[DAY]) > 1
            and live.table.layout().n_buckets[DAY] > 1
        )
    assert_matches_sql(path_counts.table.read(), KEY_PATH_COUNTS, data_dir)
    assert_matches_sql(action_counts.table.read(), ACTION_COUNTS, data_dir)


@pytest.mark.parametrize(
    ("n_steps", "max_broadcast_rows"),
    [(10, 100), (CHUNK_SIZE + 10, 0)],
    ids=["usual", "large"],
)
def test_path_counts_scan_batch_and_journal_steps_once(
    spark, tmp_path, monkeypatch, rows_read, n_steps, max_broadcast_rows
):
    def count_entries(batches):
        for batch in batches:
            entries_read.add(len(batch))
            yield batch

    def make_path_events(user, n_events, **details):
        return [
            event(
                user,
                0,
                "reviewDetail",
                screen_name=(HOME, ARTICLE)[step % 2],
                **details,
            )
            for step in range(n_events)
        ]

    live = LivePathCounts(spark, str(tmp_path / "paths"))
    entries_read = spark.sparkContext.accumulator(0)
    read_journal = live.journal.read
    monkeypatch.setattr(
        live.journal,
        "read",
        lambda days: read_journal(days).mapInArrow(count_entries, live.journal_schema),
    )
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    events = [
        event("a"),
        event("a"),
        event("odd"),
        event("idle"),
        event(None),
        event("a", 0, None),
    ]
    events += (
        make_path_events("a", n_steps)
        + make_path_events("old", 4)
        + make_path_events(None, 2)
        + make_path_events("a", 2, event_date=None)
    )
    events += (
        2 * make_path_events("odd", 2)
        + make_path_events("odd", 2, ts=None)
        + make_path_events("odd", 1, action_type="")
    )
    data_dir = write_tables(tmp_path / "data", app_events=events)
    live.apply(read_table(spark, data_dir, "app_events"), 0)

    assert rows_read["app_events"].value == len(events)
    # The journal is scanned once to find the cohort members and once to fetch their steps.
    assert entries_read.value == 2 * read_journal([DAY]).count()
    assert_matches_sql(live.table.read(), KEY_PATH_COUNTS, data_dir)


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_label_batch_shuffles_only_affected_rows(
    spark, tmp_path, monkeypatch, capsys, max_broadcast_rows
):
    def apply_batch(events, batch_id):
        live.apply(
            read_table(
                spark,
                write_tables(tmp_path / str(batch_id), app_events=events),
                "app_events",
            ),
            batch_id,
        )

    def spy_flag_matches(members_df, affected_df, *args):
        lookup_keys.extend(rows(affected_df, "user_id", "cohort_date"))
        flagged_df = relational.flag_matches(members_df, affected_df, *args)
        flagged_df.explain()
        return flagged_df

    def spy_fold(entries_df):
        aggregated_dates.extend(rows(entries_df.select("cohort_date").distinct()))
        return LiveLabels.fold(live, entries_df)

    def spy_replace_buckets(table, replacement_df, *args):
        replacement_df.explain()
        replace_buckets(table, replacement_df, *args)

    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    live = LiveLabels(spark, str(tmp_path / "out"))
    lookup_keys = []
    aggregated_dates = []
    first_batch = [
        event("back"),
        event("gone"),
        event("busy", 1),
        event(None),
        event(None, 5, None),
    ]
    apply_batch(first_batch, 0)
    files_before = list_files_by_partition(Path(live.table.path))[
        f"cohort_date={day(1)}"
    ]
    replace_buckets = BucketedTable.replace_buckets
    monkeypatch.setattr(live_table, "flag_matches", spy_flag_matches)
    monkeypatch.setattr(live, "fold", spy_fold)
    monkeypatch.setattr(BucketedTable, "replace_buckets", spy_replace_buckets)
    late_events = 2 * [
        event("back", 3, None),
        event("late"),
        event("gone"),
        event("busy", 1, "share"),
        event(None, 3),
    ]
    second_batch = [
        *late_events,
        event("undated", event_date=None),
        *(event(f"user-{n}", (5, 9)[n % 2]) for n in range(20)),
    ]
    apply_batch(second_batch, 1)

    assert lookup_keys == [("back", DAY), ("gone", DAY), ("late", DAY)]
    assert aggregated_dates == [(day(0),), (day(1),)]
    assert (
        list_files_by_partition(Path(live.table.path))[f"cohort_date={day(1)}"]
        == files_before
    )
    if max_broadcast_rows:
        lookup_plan, rewrite_plan = capsys.readouterr().out.split(
            "== Physical Plan =="
        )[1:]
        assert "BroadcastHashJoin" in lookup_plan and re.search(
            "BroadcastHashJoin.*LeftAnti", rewrite_plan
        )
    data_dir = write_tables(tmp_path / "all", app_events=first_batch + second_batch)
    assert_matches_sql(live.table.read(), RETENTION_LABEL_JOB, data_dir)
