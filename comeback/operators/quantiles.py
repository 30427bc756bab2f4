"""Exact and approximate quantiles.

Spark's exact ``percentile`` collects every distinct value of a column in one task, and
``percentile_approx`` sorts every value into its sketch. This module instead uses histograms with
a bounded number of bins. The initial histogram is log-scaled and gives every count below 256
its own bin, so count columns usually need only one pass. If a requested rank falls in a bin with
multiple distinct values, only that bin is split further.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    log1p,
    nanvl,
    posexplode,
    rint,
    signum,
)
from pyspark.sql.types import IntegralType

from comeback.functions.columns import as_column
from comeback.session import create_small_dataframe

# Bins per factor of e: about 22,000 bins cover all 64-bit integers, and 360,000 cover all doubles.
LOG_RESOLUTION = 256
BINS_PER_SPLIT = 4096


class Bin(NamedTuple):
    """The minimum, maximum and count of the values in a histogram bin."""

    low: float
    high: float
    size: int


class Distribution:
    """The histogram-backed distribution of a numeric column. NaN is treated as missing."""

    def __init__(self, values_df: DataFrame, place: int, bins: list[Bin]):
        self._values = values_df
        self._place = place
        self._bins = sorted(entry for entry in bins if entry.low is not None)
        self._splits: dict[Bin, list[Bin]] = {}
        self.n_rows = sum(entry.size for entry in bins)
        self.n_values = sum(entry.size for entry in self._bins)

    def quantile(self, level: float) -> float | None:
        """Return the quantile interpolated at position ``level * (n - 1)``, or None if there are no values."""
        if not 0 <= level <= 1:
            raise ValueError(f"A quantile's level lies between 0 and 1, not at {level}")
        if not self.n_values:
            return None
        position = level * (self.n_values - 1)
        lower = self.value_at(math.floor(position))
        upper = self.value_at(math.ceil(position))
        return (
            float(lower) if lower == upper else lower + (upper - lower) * (position % 1)
        )

    def value_at(self, rank: int, rank_tolerance: int = 0) -> float:
        """Return the value at zero-based ``rank`` in sorted order, to within ``rank_tolerance`` positions."""
        bins = iter(self._bins)
        while True:
            entry = next(bins)
            if rank >= entry.size:
                rank -= entry.size
            elif rank <= rank_tolerance or entry.low == entry.high:
                return entry.low
            elif rank >= entry.size - 1 - rank_tolerance:
                return entry.high
            else:
                bins = iter(self._split(entry))

    def count_at_most(self, threshold: float) -> int:
        """Count the values at or below ``threshold``."""
        count, bins = 0, self._bins
        while bins:
            count += sum(entry.size for entry in bins if entry.high <= threshold)
            boundary_bins = [
                entry for entry in bins if entry.low <= threshold < entry.high
            ]
            bins = self._split(boundary_bins[0]) if boundary_bins else []
        return count

    def _split(self, entry: Bin) -> list[Bin]:
        if entry not in self._splits:
            is_in_bin = (col("place") == self._place) & col("value").between(
                entry.low, entry.high
            )
            scaled_value = (col("value") - entry.low) / (entry.high - entry.low)
            histograms = _compute_histograms(
                self._values.filter(is_in_bin), floor(scaled_value * BINS_PER_SPLIT)
            )
            self._splits[entry] = sorted(histograms[self._place])
        return self._splits[entry]


def _compute_histograms(
    values_df: DataFrame, bin_index: Column
) -> dict[int, list[Bin]]:
    bins_df = values_df.groupBy("place", bin_index).agg(
        F.min("value"), F.max("value"), F.sum("weight")
    )
    histograms = defaultdict(list)
    for column_index, _, low, high, size in bins_df.collect():
        histograms[column_index].append(Bin(low, high, size))
    return histograms


def compute_distributions(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, Distribution]:
    """Compute each column's distribution in a single pass. ``weight`` names an optional frequency weight column.

    If all columns have integer types, their values stay exact beyond a double's 53 bits of precision.
    """
    if all(isinstance(df.schema[name].dataType, IntegralType) for name in columns):
        numeric_columns = [as_column(name).cast("long") for name in columns]
    else:
        numeric_columns = [
            nanvl(as_column(name).cast("double"), lit(None)) for name in columns
        ]
    row_weight = col(weight) if weight else lit(1)
    values_df = df.select(
        posexplode(array(*numeric_columns)).alias("place", "value"),
        row_weight.alias("weight"),
    )
    histograms = _compute_histograms(
        values_df, rint(signum("value") * log1p(F.abs("value")) * LOG_RESOLUTION)
    )
    return {
        name: Distribution(values_df, index, histograms[index])
        for index, name in enumerate(columns)
    }


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    per_mille: Sequence[int],
    relative_error: float = 0.0001,
) -> DataFrame:
    """Estimate quantiles of integer columns, returning an observed value per column and per-mille level.

    ``relative_error`` bounds the rank error as a fraction of the column's non-null count. This tolerance
    avoids the extra passes that sparse tails would need.
    """

    def estimate_quantile(distribution: Distribution, level: int) -> int | None:
        if not distribution.n_values:
            return None
        return int(
            distribution.value_at(
                level * (distribution.n_values - 1) // 1000,
                int(relative_error * distribution.n_values),
            )
        )

    rows = [
        (name, level, distribution.n_values, estimate_quantile(distribution, level))
        for name, distribution in compute_distributions(df, columns).items()
        for level in per_mille
    ]
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "feature STRING, per_mille INT, n_values LONG, estimate LONG",
    )
