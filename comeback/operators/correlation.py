"""Pairwise moments and correlations of numeric columns."""

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
)

from comeback.functions.columns import as_column
from comeback.session import create_small_dataframe

COLLINEARITY_LIMIT = 0.6


class PairMoments(NamedTuple):
    """Means and centered sums of squares and products for two columns, over rows where both are non-null."""

    n: int = 0
    mean_a: float = 0.0
    mean_b: float = 0.0
    squares_a: float = 0.0
    squares_b: float = 0.0
    products: float = 0.0

    @property
    def correlation(self) -> float | None:
        """Pearson's r, or None if either column has zero variance."""
        if not (self.squares_a and self.squares_b):
            return None
        return max(
            -1.0, min(1.0, self.products / math.sqrt(self.squares_a * self.squares_b))
        )

    def swapped(self) -> "PairMoments":
        """Return the same moments with the two columns swapped."""
        return PairMoments(
            self.n,
            self.mean_b,
            self.mean_a,
            self.squares_b,
            self.squares_a,
            self.products,
        )


Moments = dict[tuple[str, str], PairMoments]


def compute_pair_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of every ordered column pair in a single pass.

    Each task keeps one partial aggregate per column pair, so only those are shuffled. The
    updates are numerically stable and give a constant column a variance of exactly 0.
    """
    n_columns = len(columns)
    pair_indices = [
        a * n_columns + b for a, b in combinations_with_replacement(range(n_columns), 2)
    ]
    arrays_df = df.select(
        array(*(as_column(name).cast("double") for name in columns)).alias("row")
    )
    pairs_df = arrays_df.withColumn("cell", explode(lit(pair_indices))).select(
        "cell",
        get("row", (col("cell") / n_columns).cast("int")).alias("a"),
        get("row", col("cell") % n_columns).alias("b"),
    )
    aggregates = (regr_count, regr_avgx, regr_avgy, regr_sxx, regr_syy, regr_sxy)
    moments_df = (
        pairs_df.dropna()
        .groupBy("cell")
        .agg(*(aggregate("b", "a") for aggregate in aggregates))
    )

    moments = {(a, b): PairMoments() for a in columns for b in columns}
    for pair_index, *stats in moments_df.collect():
        a, b = (columns[index] for index in divmod(pair_index, n_columns))
        moments[a, b] = PairMoments(*stats)
        moments[b, a] = moments[a, b].swapped()
    return moments


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered column pair, over the ``n_pairs`` rows where both are non-null."""
    rows = [
        (a, b, pair.n, pair.correlation)
        for (a, b), pair in compute_pair_moments(df, columns).items()
    ]
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "feature_a STRING, feature_b STRING, n_pairs LONG, r DOUBLE",
    )


def find_correlated_pairs(
    moments: Moments, columns: Sequence[str], threshold: float
) -> list[tuple[str, str, float]]:
    """Return the pairs whose absolute correlation exceeds ``threshold``, with the earlier column first."""
    pairs = ((a, b, moments[a, b].correlation) for a, b in combinations(columns, 2))
    return [(a, b, r) for a, b, r in pairs if r is not None and abs(r) > threshold]


def collinear_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = COLLINEARITY_LIMIT
) -> DataFrame:
    """Return highly correlated pairs, with the later column of each proposed for removal."""
    rows = find_correlated_pairs(compute_pair_moments(df, columns), columns, threshold)
    return create_small_dataframe(
        df.sparkSession, rows, "keep_feature STRING, drop_feature STRING, r DOUBLE"
    )
