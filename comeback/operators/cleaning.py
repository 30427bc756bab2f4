"""Cleaning rules for the feature table.

There are two pipelines. The training pipeline fits outlier thresholds and imputation values on the
data and groups install sources by quality. The quick pipeline uses fixed rules and needs no statistics.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit, nullif, when

from comeback import config
from comeback.functions.columns import map_to_group, null_to_zero, recode
from comeback.functions.hashing import random_choice
from comeback.operators.quantiles import compute_distributions
from comeback.session import materialize
from comeback.sources.tables import ValueLists

ANDROID, IOS = "Android", "iOS"
MISSING = "missing"

# Defaults for a missing install source: organic traffic on Android, the app store on iOS.
ORGANIC, APP_STORE = "normal", "iOS_plat"

OCCUPATIONS = ("worker", "student")
OCCUPATION_SEED = "occupation"

# Constants for the quick pipeline, and the numeric features it passes through.
DEFAULT_CURATOR_COUNT = 12
MAX_PURCHASES = 12
QUICK_COUNTS = [
    name
    for name in config.CLEAN_NUMERIC_FEATURES
    if name not in ("default_buyer", "today_read")
]
QUICK_MEASURES = [*QUICK_COUNTS, "today_read_rate"]


class OutlierThreshold(NamedTuple):
    """One outlier removal step: keep rows where ``feature`` is at or below ``cut``, its p-quantile."""

    step: int
    feature: str
    p: float
    cut: float | None
    rows_before: int
    rows_after: int


OUTLIER_THRESHOLD_SCHEMA = (
    "step INT, feature STRING, p DOUBLE, cut DOUBLE, rows_before LONG, rows_after LONG"
)


def compute_outlier_thresholds(
    df: DataFrame, quantiles: Mapping[str, float] = config.OUTLIER_QUANTILES
) -> list[OutlierThreshold]:
    """Compute outlier thresholds sequentially, each on the rows that pass the previous thresholds."""
    # Each threshold needs its own pass. The count features have far fewer distinct combinations than
    # there are users, so scan the table once and run the passes over the pre-aggregated rows.
    remaining_df = materialize(df.groupBy(*quantiles).agg(count("*").alias("_rows")))
    thresholds = []
    for step, (feature, level) in enumerate(quantiles.items(), start=1):
        distribution = compute_distributions(remaining_df, [feature], weight="_rows")[
            feature
        ]
        cutoff = distribution.quantile(level)
        rows_after = 0 if cutoff is None else distribution.count_at_most(cutoff)
        thresholds.append(
            OutlierThreshold(
                step, feature, level, cutoff, distribution.n_rows, rows_after
            )
        )
        remaining_df = remove_outliers(remaining_df, thresholds[-1:])
    return thresholds


def remove_outliers(df: DataFrame, thresholds: Sequence[OutlierThreshold]) -> DataFrame:
    """Keep rows at or below every threshold. Rows with a null in a checked feature are dropped."""
    for threshold in thresholds:
        df = df.filter(col(threshold.feature) <= lit(threshold.cut))
    return df


def compute_mode(df: DataFrame, column: str):
    """Return the most frequent non-null value (the smallest on a tie), or None if there is none."""
    mode_row = (
        df.dropna(subset=column)
        .groupBy(column)
        .count()
        .orderBy(desc("count"), column)
        .first()
    )
    return mode_row[column] if mode_row else None


def compute_fill_values(df: DataFrame) -> dict[str, int]:
    """Compute imputation values: 0 for path counts and the mode for the default curator count."""
    fill_values = {
        "path1": 0,
        "path2": 0,
        "default_buyer": compute_mode(df, "default_buyer"),
    }
    return {name: value for name, value in fill_values.items() if value is not None}


def drop_test_traffic(df: DataFrame) -> DataFrame:
    """Drop internal test installs, keeping users whose install source is null."""
    return df.filter(~col("fromchannel").eqNullSafe(config.TEST_TRAFFIC_CHANNEL))


def _city_tier(value_lists: ValueLists) -> Column:
    tiers = {tier: value_lists[name] for tier, name in config.CITY_TIER_LISTS.items()}
    return map_to_group("city", tiers, default=lit("others"))


def _impute_install_source(on_ios: str) -> Column:
    return coalesce(
        "fromchannel",
        when(col("os") == IOS, on_ios).when(col("os") == ANDROID, ORGANIC),
    )


def clean_categories(df: DataFrame, value_lists: ValueLists) -> DataFrame:
    """Impute ``os`` and ``fromchannel`` from each other, then group install sources and cities."""
    is_android_channel = col("fromchannel").isin(
        value_lists[config.ANDROID_CHANNEL_LIST]
    )
    channel_groups = {name: value_lists[name] for name in config.CHANNEL_GROUP_LISTS}
    return (
        df.withColumn(
            "os", coalesce("os", when(is_android_channel, ANDROID).otherwise(IOS))
        )
        .withColumn("fromchannel", _impute_install_source(on_ios=APP_STORE))
        .withColumns(
            {
                "fromchannel": recode("fromchannel", channel_groups),
                "city": _city_tier(value_lists),
            }
        )
    )


def is_occupation_missing() -> Column:
    """Return whether ``status`` is null or not an occupation supported by the models."""
    return ~coalesce(col("status").isin(*OCCUPATIONS), lit(False))


def fill_occupation(
    df: DataFrame, seed: int | str = OCCUPATION_SEED, per_user: bool = True
) -> DataFrame:
    """Impute missing occupations at random, sampling either per user or once for all users."""
    sampled_occupation = random_choice(
        col("user_id") if per_user else lit(""), seed, OCCUPATIONS
    )
    return df.withColumn(
        "status",
        when(is_occupation_missing(), sampled_occupation).otherwise(col("status")),
    )


def known_gender() -> Column:
    """Return ``gender`` with the unknown placeholder replaced by null."""
    return nullif("gender", lit(config.UNKNOWN_GENDER))


def quick_fill(df: DataFrame, value_lists: ValueLists) -> DataFrame:
    """Fill nulls with constants, group categorical values, and derive ``today_read_rate``."""
    curator_count = coalesce(
        nullif("default_buyer", lit(0)), lit(DEFAULT_CURATOR_COUNT)
    )
    channel = _impute_install_source(on_ios=MISSING)
    is_allowed_channel = channel.isin(*value_lists["goodchannel"], ORGANIC, MISSING)
    cleaned_df = df.withColumns(
        {
            "city": _city_tier(value_lists),
            "gender": known_gender(),
            "fromchannel": when(is_allowed_channel, channel).otherwise("badchannel"),
            "today_read_rate": null_to_zero("today_read") / curator_count,
        }
    )
    return (
        cleaned_df.drop("today_read", "default_buyer")
        .fillna(MISSING, config.CATEGORICAL_FEATURES)
        .fillna(0, QUICK_COUNTS)
    )


def quick_filter(df: DataFrame, max_purchases: int = MAX_PURCHASES) -> DataFrame:
    """Drop bulk buyers from :func:`quick_fill` output and label missing install sources ``unknown_ios``."""
    return df.filter(col("purchase") <= max_purchases).replace(
        MISSING, "unknown_ios", ["fromchannel"]
    )
