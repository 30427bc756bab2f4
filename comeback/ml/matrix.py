"""Summary statistics and validation for a feature matrix of scaled numeric columns and a sparse ``flags`` vector."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    unwrap_udt,
)

from comeback.operators.relational import add_totals
from comeback.operators.splits import TEST, TRAIN


def describe_matrix(
    matrix: DataFrame,
    numeric_columns: Sequence[str],
    vocabulary: DataFrame,
    split_sizes: Mapping[str, int],
) -> DataFrame:
    """Compute ``n_rows`` and the ``lowest``, ``highest`` and ``mean`` value per split and feature.

    Only nonzero flags are counted; the zeros are inferred from the split sizes.
    """
    numeric_stats = (
        matrix.unpivot("split", list(numeric_columns), "feature", "value")
        .groupBy("split", "feature")
        .agg(
            count("*").alias("n_rows"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            avg("value").alias("mean"),
        )
    )
    split_structs = [
        struct(
            lit(split).alias("split"),
            lit(split_sizes.get(split, 0)).cast("long").alias("n_rows"),
        )
        for split in (TRAIN, TEST)
    ]
    flags_by_split = vocabulary.select(
        "slot", "flag", inline(array(*split_structs))
    ).filter(col("n_rows") > 0)
    nonzero_flags = matrix.select(
        "split", explode(unwrap_udt("flags")["indices"]).alias("slot")
    )
    flag_stats = add_totals(
        flags_by_split, nonzero_flags, ["split", "slot"], {"n_set": count("*")}
    ).select(
        "split",
        col("flag").alias("feature"),
        "n_rows",
        (col("n_set") == col("n_rows")).cast("double").alias("lowest"),
        (col("n_set") > 0).cast("double").alias("highest"),
        (col("n_set") / col("n_rows")).alias("mean"),
    )
    return numeric_stats.unionByName(flag_stats)


def check_scaled_ranges(feature_stats: DataFrame) -> None:
    """Raise ``ValueError`` if the training maximum is not exactly 1 or the test maximum is 0.

    The check is skipped if all maxima are 0, which is expected when every feature is constant in the training set.
    """
    max_by_split = dict(feature_stats.groupBy("split").agg(F.max("highest")).collect())
    if not any(max_by_split.values()):
        return
    if max_by_split.get(TRAIN) != 1:
        raise ValueError(
            f"Scaled training values should reach 1, but reach {max_by_split.get(TRAIN)}"
        )
    if max_by_split.get(TEST) == 0:
        raise ValueError("No scaled test value is above 0")
