"""Tests for event sequences and paths, especially user-days that span multiple chunks."""

from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from comeback.config import ARTICLE, CURATOR, HOME, KEY_COLUMNS
from comeback.operators import paths, relational
from comeback.operators.sequences import (
    CHUNK_SIZE,
    build_action_strings,
    build_sequence_chunks,
)
from comeback.plans import navigation
from comeback.plans.features import first_day_feature_table
from comeback.plans.features_sql import FIRST_DAY_FEATURE_TABLE
from comeback.session import materialize, create_small_dataframe
from tests.support import (
    DAY,
    assert_matches_sql,
    make_timestamp,
    event,
    rows,
    write_tables,
)

STEPS_SCHEMA = (
    "user_id STRING, cohort_date DATE, ts TIMESTAMP_NTZ, event_id LONG, token STRING"
)
PATHS = {
    "one": "a",
    "two": "ab",
    "overlapping": "aba",
    "doubled": "aab",
    "long": "abcab",
}


def test_repeated_step_breaks_path_unless_repeats_are_allowed(spark, tmp_path):
    screens = [HOME, HOME, "an unlisted screen", ARTICLE, ARTICLE, CURATOR]
    views = [event("a", 0, "$AppViewScreen", screen_name=screen) for screen in screens]
    data_dir = write_tables(tmp_path, app_events=[*reversed(views), event("a")])
    assert rows(navigation.key_path_counts(spark, data_dir), "path1", "path2") == [
        (1, 0)
    ]
    assert rows(
        navigation.key_path_counts_with_repeats(spark, data_dir), "path1", "path2"
    ) == [(1, 1)]


def test_feature_table_includes_all_first_day_events_for_bots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    rng = Random(6)
    view_counts = {
        "bot": 3 * CHUNK_SIZE,
        "bot without login": CHUNK_SIZE + 1,
        "person": 20,
    }
    views = [
        event(
            user,
            0,
            "$AppViewScreen",
            screen_name=rng.choice([HOME, ARTICLE, CURATOR]),
            ts=make_timestamp(0, i % 50),
        )
        for user, n_views in view_counts.items()
        for i in range(n_views)
    ]
    accounts = [{"user_id": user, "ts": make_timestamp(0)} for user in view_counts]
    data_dir = write_tables(
        tmp_path, app_events=[event("bot"), event("person"), *views], accounts=accounts
    )
    assert_matches_sql(
        first_day_feature_table(spark, data_dir), FIRST_DAY_FEATURE_TABLE, data_dir
    )


def test_long_sequence_from_old_account_is_not_sorted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "comeback.operators.sequences._cut_days",
        lambda *_: pytest.fail("The day was sorted"),
    )
    views = [
        event("demo", 0, "$AppViewScreen", screen_name=HOME)
        for _ in range(CHUNK_SIZE + 1)
    ]
    accounts = [
        {"user_id": "demo", "ts": make_timestamp(-30)},
        {"user_id": "person", "ts": make_timestamp(0)},
    ]
    data_dir = write_tables(
        tmp_path, app_events=[event("demo"), event("person"), *views], accounts=accounts
    )
    assert rows(first_day_feature_table(spark, data_dir), "user_id") == [("person",)]


@pytest.fixture(scope="module")
def walks(spark):
    """Return a cohort, unordered steps, and the expected token sequence for each user."""
    rng = Random(5)
    ts_factories = {
        "busy": lambda: rng.choice([None, make_timestamp(0, rng.randrange(40))]),
        "stuck clock": lambda: make_timestamp(0),
        "outside the cohort": lambda: make_timestamp(0),
    }
    steps = [
        (
            user,
            DAY,
            ts_factory(),
            event_id,
            rng.choice(["a", "a", "a", "b", "b", "c", "", "ab"]),
        )
        for user, ts_factory in ts_factories.items()
        for event_id in rng.sample(range(1000), 300)
    ]
    steps += [("copies", DAY, make_timestamp(0), 1, "a")] * 150 + [
        ("copies", DAY, make_timestamp(0), 2, "b")
    ] * 50
    steps += [("copies", DAY, None, 0, "a"), ("brief", DAY, None, 1, "a")]
    sorted_steps = sorted(
        steps,
        key=lambda step: (
            step[0],
            step[2] is None,
            step[2] or make_timestamp(0),
            step[3],
        ),
    )
    sequences = {
        user: [step[4] for step in group]
        for user, group in groupby(sorted_steps, lambda step: step[0])
    }
    del sequences["outside the cohort"]
    cohort = create_small_dataframe(
        spark,
        [(user, DAY) for user in [*sequences, "idle"]],
        "user_id STRING, cohort_date DATE",
    )
    return (
        cohort,
        materialize(create_small_dataframe(spark, steps, STEPS_SCHEMA).repartition(5)),
        sequences,
    )


@pytest.fixture(autouse=True)
def ranges_stay_apart(spark):
    """Disable AQE partition coalescing so that chunks are processed by different tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def occurrences(tokens: list[str], path: str) -> int:
    return sum(
        tokens[start : start + len(path)] == list(path) for start in range(len(tokens))
    )


@pytest.mark.parametrize("allow_repeats", [False, True])
@pytest.mark.parametrize("piece_size", [1, 7, 10_000])
def test_path_counts_are_independent_of_chunk_size(walks, piece_size, allow_repeats):
    cohort, steps, sequences = walks
    if allow_repeats:
        sequences = {
            user: [token for token, _ in groupby(tokens)]
            for user, tokens in sequences.items()
        }
    expected = [
        (user, DAY, *(occurrences(tokens, path) for path in PATHS.values()))
        for user, tokens in sequences.items()
    ]
    assert (
        rows(paths.count_paths(cohort, steps, PATHS, allow_repeats, piece_size))
        == expected
    )


def test_chunks_respect_size_limit_and_reconstruct_action_string(walks):
    cohort, steps, sequences = walks
    chunks = build_sequence_chunks(cohort, steps, piece_size=7)
    assert chunks.agg(F.max(size("tokens"))).first()[0] == 7
    assert chunks.select(*KEY_COLUMNS, "piece").distinct().count() == chunks.count()
    assert rows(build_action_strings(chunks)) == [
        (user, DAY, len(tokens), "".join(tokens)) for user, tokens in sequences.items()
    ]


def test_transitions_span_chunk_boundaries(walks):
    cohort, steps, sequences = walks
    transition_counts = Counter(
        pair for tokens in sequences.values() for pair in pairwise(tokens)
    )
    sequence_counts = Counter(
        pair for tokens in sequences.values() for pair in set(pairwise(tokens))
    )
    outgoing_counts = Counter(
        token for tokens in sequences.values() for token in tokens[:-1]
    )
    expected = sorted(
        (*pair, n, sequence_counts[pair], n / outgoing_counts[pair[0]])
        for pair, n in transition_counts.items()
    )
    assert rows(paths.transitions(cohort, steps, piece_size=3)) == expected


def test_funnels_span_chunk_boundaries(walks):
    cohort, steps, sequences = walks
    counts_by_step = [
        [occurrences(tokens, "abc"[:step]) for tokens in sequences.values()]
        for step in (1, 2, 3)
    ]
    expected = [
        (step, sum(counts), sum(map(bool, counts)))
        for step, counts in enumerate(counts_by_step, 1)
    ]
    funnel = paths.path_funnel(cohort, steps, {"walk": "abc"}, piece_size=2)
    assert rows(funnel, "step", "occurrences", "sequences") == expected
