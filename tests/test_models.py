"""Tests for classifiers, tuning and metrics. Ensemble sizes are configurable and kept small here."""

import logging

import numpy as np
import pandas as pd
import pytest

from comeback.config import MODEL_NUMERIC_FEATURES
from comeback.ml.classifier import aggregate_examples, build_user_examples
from comeback.plans.extracts_sql import LABELLED_USERS
from comeback.session import create_small_dataframe
from tests.support import roc_auc, rows, run_sql


@pytest.fixture(scope="module")
def users(medium_data) -> pd.DataFrame:
    labelled_users = run_sql(LABELLED_USERS, medium_data).to_pandas()
    return (
        labelled_users.fillna(dict.fromkeys(MODEL_NUMERIC_FEATURES, 0))
        .set_index("user_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Build synthetic users who are retained if and only if ``read >= 3``. A third have a null read count."""
    records = [
        (str(n), n % 7 if n % 3 else None, n % 5, int(n % 3 > 0 and n % 7 >= 3))
        for n in range(1500)
    ]
    return create_small_dataframe(
        spark, records, "user_id STRING, read LONG, noise LONG, y INT"
    )


def assert_beats_read_baseline(predictions_df, users: pd.DataFrame):
    scored = predictions_df.toPandas().set_index("user_id").sort_index()
    pd.testing.assert_frame_equal(scored[["split", "y"]], users[["split", "y"]])
    assert scored["probability"].between(0, 1).all()
    assert (scored["prediction"] == (scored["probability"] > 0.5)).all()
    assert (
        scored["probability"]
        .groupby([users[name] for name in MODEL_NUMERIC_FEATURES])
        .nunique()
        .max()
        == 1
    )
    is_test = users["split"] == "test"
    assert roc_auc(scored["probability"][is_test], users["y"][is_test]) > roc_auc(
        users["read"][is_test], users["y"][is_test]
    )


def test_aggregated_example_weights_sum_to_user_counts(planted):
    with aggregate_examples(planted, ["read"]) as examples:
        assert (
            examples.rows.count() == 7
            and dict(rows(examples.rows.groupBy("label").sum("weight")))
            == examples.users
        )
        assert sum(examples.users.values()) == 1500


def test_tree_examples_have_one_row_per_user_up_to_max_rows(planted):
    with build_user_examples(
        planted, ["read"], max_rows=1500, balanced=True
    ) as examples:
        assert examples.rows.count() == 1500
        assert dict(
            rows(examples.rows.groupBy("label").sum("weight"))
        ) == pytest.approx({0: 750, 1: 750})
