"""Deterministic, hash-based pseudorandom values.

``rand`` and ``randomSplit`` depend on partitioning, so their results can change on a task retry
or a rerun. These functions depend only on a seed and the row's ID.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, floor, get, lit, md5, substring

from comeback.functions.columns import as_column


def hash_to_uniform(id_column: Column | str, seed: int | str) -> Column:
    """Map an ID to a uniform value in [0, 1) using the first eight hex digits of the MD5 of ``<seed>:<id>``."""
    digest = md5(concat(lit(f"{seed}:"), as_column(id_column).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / 2**32


def random_choice(
    id_column: Column | str, seed: int | str, choices: Sequence[str]
) -> Column:
    """Deterministically assign each ID one of ``choices`` with equal probability."""
    index = floor(hash_to_uniform(id_column, seed) * len(choices)).cast("int")
    return get(lit(list(choices)), index)
