"""Tests for quantiles, outlier thresholds, moments, row numbering and folds against NumPy and hand-computed results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from comeback.config import NUMERIC_FEATURES
from comeback.operators import cleaning, quantiles, relational
from comeback.operators.correlation import compute_pair_moments
from comeback.operators.splits import add_balanced_weights, add_folds, add_split
from comeback.plans import exploration, preparation
from comeback.plans.extracts_sql import SPLIT, USER_LABELS
from comeback.session import create_small_dataframe
from tests.support import assert_matches_sql, rows, run_sql


def make_single_column_df(spark, values, data_type="LONG"):
    return create_small_dataframe(
        spark, [(value,) for value in values], f"x {data_type}"
    )


def test_quantile_is_interpolated(spark):
    distribution = quantiles.compute_distributions(
        make_single_column_df(spark, [0, 1, None, 2, 173]), ["x"]
    )["x"]
    assert (distribution.n_rows, distribution.n_values) == (5, 4)
    assert distribution.quantile(0.999) == pytest.approx(172.487)


@pytest.mark.parametrize("centre", [0.0, -1e12])
def test_quantiles_are_exact_when_values_share_bins(spark, monkeypatch, centre):
    monkeypatch.setattr(quantiles, "BINS_PER_SPLIT", 16)
    sample = centre + np.random.default_rng(1).normal(size=3000).round(3)
    distribution = quantiles.compute_distributions(
        make_single_column_df(spark, [*sample, np.nan, None], "DOUBLE"), ["x"]
    )["x"]
    for level in (0, 0.3, 0.999, 1):
        assert distribution.quantile(level) == pytest.approx(
            np.quantile(sample, level), rel=1e-15
        )
    assert (
        distribution.count_at_most(centre + 0.1005) == (sample <= centre + 0.1005).sum()
    )


def assert_within_rank_error(
    values: np.ndarray, per_mille: int, estimate: int, relative_error: float
):
    assert estimate in values
    assert (values < estimate).sum() <= (per_mille / 1000 + relative_error) * len(
        values
    ) + 1
    assert (values <= estimate).sum() >= (per_mille / 1000 - relative_error) * len(
        values
    ) - 1


def test_quantile_estimates_are_within_rank_error_for_distinct_values(spark):
    sample = np.random.default_rng(2).integers(10**9, 2 * 10**9, 20_000)
    estimates = rows(
        quantiles.estimate_quantiles(
            make_single_column_df(spark, sample), ["x"], [250, 990, 999], 0.001
        )
    )
    for _, per_mille, _, estimate in estimates:
        assert_within_rank_error(sample, per_mille, estimate, 0.001)


def test_tail_quantiles_are_estimated_for_every_numeric_feature(spark, awkward_data):
    extract = run_sql("FROM feature_extract", awkward_data).to_pandas()
    estimates = rows(exploration.tail_quantiles_approx(spark, awkward_data))
    assert len(estimates) == 5 * len(NUMERIC_FEATURES)
    for feature, per_mille, n_values, estimate in estimates:
        values = extract[feature].dropna().to_numpy()
        assert n_values == len(values) and (estimate is None) == (n_values == 0)
        if n_values:
            assert_within_rank_error(values, per_mille, estimate, 0.0001)


def test_each_outlier_threshold_is_computed_on_remaining_rows(spark):
    df = create_small_dataframe(spark, [(n, n) for n in range(1, 6)], "a LONG, b LONG")
    thresholds = cleaning.compute_outlier_thresholds(df, {"a": 0.75, "b": 0.75})
    assert thresholds == [(1, "a", 0.75, 4.0, 5, 4), (2, "b", 0.75, 3.25, 4, 3)]


def test_all_null_column_filters_out_all_rows(spark):
    df = create_small_dataframe(spark, [(None, 1)], "a LONG, b LONG")
    thresholds = cleaning.compute_outlier_thresholds(df, {"a": 0.5, "b": 0.5})
    assert [(step.cut, step.rows_before, step.rows_after) for step in thresholds] == [
        (None, 1, 0),
        (None, 0, 0),
    ]


def test_mode_breaks_ties_by_smallest_value(spark):
    assert (
        cleaning.compute_mode(
            make_single_column_df(spark, [12, 12, 3, 3, 7, None, None, None]), "x"
        )
        == 3
    )


def test_correlation_is_stable_for_large_offsets_and_null_for_constants(spark):
    records = [(1e12 + n, -2.0 * n, 0.1, None if n else 1.0) for n in range(50)]
    df = create_small_dataframe(
        spark, records, "a DOUBLE, b DOUBLE, flat DOUBLE, once DOUBLE"
    )
    moments = compute_pair_moments(df, df.columns)
    assert moments["a", "b"].correlation == pytest.approx(-1, abs=1e-4)
    assert moments["b", "a"].mean_a == pytest.approx(-49)
    assert moments["a", "flat"].correlation is None
    assert (moments["once", "b"].n, moments["once", "b"].correlation) == (1, None)


def test_deduplicate_keeps_entire_first_row_with_nulls_last(spark):
    records = [("a", None, "x"), ("a", 2, "y"), ("a", 1, None), ("b", None, "z")]
    df = create_small_dataframe(spark, records, "k STRING, o INT, v STRING")
    assert rows(relational.deduplicate_by_key(df, ["k"], ["o"])) == [
        ("a", 1, None),
        ("b", None, "z"),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered_df = relational.add_row_number(
            spark.range(1000), [desc("id")], "number"
        )
        assert rows(numbered_df) == [(n, 999 - n) for n in range(1000)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_folds_are_stratified_and_deterministic(spark, awkward_data):
    folds = preparation.stratified_folds(spark, awkward_data)
    assert_matches_sql(
        folds.drop("fold"),
        f"FROM ({USER_LABELS}) WHERE {SPLIT} = 'train'",
        awkward_data,
    )
    counts = Counter(rows(folds, "y", "fold"))
    for label in (0, 1):
        assert np.ptp([counts[label, fold] for fold in range(5)]) <= 1
    assert rows(add_folds(folds.drop("fold").repartition(7), 5)) == rows(folds)


def test_weights_balance_classes(spark):
    weighted_df = add_balanced_weights(
        make_single_column_df(spark, [0, 1, 1, 1], "INT").toDF("y")
    )
    assert rows(weighted_df) == [(0, 2.0), *[(1, 2 / 3)] * 3]


def test_occupation_imputation_is_uniform_and_independent_of_split(spark):
    users = spark.range(10_000).select(
        col("id").cast("string").alias("user_id"), lit("other").alias("status")
    )
    counts = Counter(
        rows(cleaning.fill_occupation(add_split(users)), "split", "status")
    )
    assert counts["test", "worker"] == pytest.approx(1500, abs=120)
    assert counts["train", "worker"] == pytest.approx(3500, abs=150)
    assert (
        cleaning.fill_occupation(users, per_user=False)
        .select("status")
        .distinct()
        .count()
        == 1
    )


def test_quantile_estimates_preserve_integers_beyond_double_precision(spark):
    values = [2**53 + 1, 2**53 + 3, 2**53 + 5, 2**63 - 1]
    estimates = quantiles.estimate_quantiles(
        make_single_column_df(spark, values), ["x"], [0, 334, 667, 1000]
    )
    assert rows(estimates, "estimate") == [(value,) for value in values]
