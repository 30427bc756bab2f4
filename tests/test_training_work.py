"""Tests for the number of users checkpointed for training and evaluated in hyperparameter search."""

import pytest
from pyspark.sql.functions import xxhash64

from comeback.ml import classifier
from comeback.operators.splits import add_folds


@pytest.fixture(scope="module")
def users(spark):
    columns = [
        "STRING(NULLIF(id, 7)) AS user_id",
        "INT(id % 5 < 2 OR id % 7 = 0) AS y",
        "id AS a",
        "id % 5 AS b",
    ]
    return spark.range(1000).selectExpr(*columns)


@pytest.mark.parametrize(("bits", "max_rows"), [(1, 150), (3, 1), (3, 999), (10, 150)])
def test_row_limited_fit_checkpoints_only_users_with_lowest_id_hashes(
    users, monkeypatch, bits, max_rows
):
    sorted_rows = users.orderBy(xxhash64("user_id"), "user_id").collect()
    values_by_label = [[row.a for row in sorted_rows if row.y == y] for y in (0, 1)]
    expected = sorted(
        value
        for values in values_by_label
        for value in values[: max(1, len(values) * max_rows // len(sorted_rows))]
    )

    checkpoint_row_counts = []
    original_checkpoint = type(users).checkpoint
    monkeypatch.setattr(
        type(users),
        "checkpoint",
        lambda df: checkpoint_row_counts.append(df.count()) or original_checkpoint(df),
    )
    monkeypatch.setattr(classifier, "RANGE_BITS", bits, raising=False)
    with classifier.build_user_examples(users, ["a"], max_rows) as examples:
        assert sorted(row.features[0] for row in examples.rows.collect()) == expected
    assert checkpoint_row_counts == [len(expected)]
