"""Tests that independent steps of long-running jobs run concurrently."""

from threading import Barrier

import pytest

from comeback.plans import renewal, scoring


class OverlapDetected(Exception):
    """Raised to abort a job once two of its steps are running concurrently."""


def assert_overlap(monkeypatch, module, steps: list[str], job):
    barrier = Barrier(len(steps), timeout=60)

    def wait_and_abort(*_, **__):
        barrier.wait()
        raise OverlapDetected

    for step in steps:
        monkeypatch.setattr(module, step, wait_and_abort)
    with pytest.raises(OverlapDetected):
        job()


def test_new_cohort_features_are_built_concurrently_with_training(
    spark, monkeypatch, small_data
):
    steps = ["cleaned_extract", "feature_table"]
    assert_overlap(
        monkeypatch,
        scoring,
        steps,
        lambda: scoring.score_new_cohorts(spark, small_data),
    )


def test_listed_user_features_are_built_concurrently_with_training(
    spark, monkeypatch, small_data
):
    steps = ["cleaned_extract", "feature_table"]
    assert_overlap(
        monkeypatch,
        scoring,
        steps,
        lambda: scoring.score_listed_users(spark, small_data),
    )


def test_old_model_is_trained_concurrently_with_window_extraction(
    spark, monkeypatch, small_data
):
    steps = ["cleaned_extract", "training_extract_from_logs"]
    assert_overlap(
        monkeypatch,
        renewal,
        steps,
        lambda: renewal.retrain_and_backtest(spark, small_data),
    )


@pytest.mark.parametrize("job", [scoring.score_listed_users, scoring.score_new_cohorts])
def test_missing_model_is_trained_concurrently_with_labelling(
    spark, monkeypatch, empty_data, job
):
    assert_overlap(
        monkeypatch,
        scoring,
        ["cleaned_extract", "materialize"],
        lambda: job(spark, empty_data),
    )
