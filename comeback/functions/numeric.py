"""Vector arithmetic and statistical functions over plain columns."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    exp,
    from_json,
    greatest,
    lit,
    log1p,
    reflect,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from comeback.functions.columns import as_column

MIN_P_VALUE = 1e-300


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum one or more expressions from left to right."""
    return reduce(operator.add, terms)


def dot(columns: Sequence[Column | str], weights: Sequence[float]) -> Column:
    """Compute the dot product of the columns and weights."""
    pairs = zip(columns, weights, strict=True)
    return sum_columns(as_column(column) * float(weight) for column, weight in pairs)


def squared_distance(columns: Sequence[Column | str], point: Sequence[float]) -> Column:
    """Compute the squared Euclidean distance from each row to a fixed point."""
    diffs = (
        as_column(column) - float(value)
        for column, value in zip(columns, point, strict=True)
    )
    return sum_columns(diff * diff for diff in diffs)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the log loss of a binary label in nats, using a form that avoids overflow."""
    negative_margin = when(label == 1, -log_odds).otherwise(log_odds)
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))


def chi2_upper_tail(statistic: Column) -> Column:
    """Return the p-value of a chi-square statistic with one degree of freedom, or 0 on underflow."""
    # Spark SQL has no built-in erfc, but ships with Commons Math.
    erfc = reflect(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), sqrt(statistic / 2)
    )
    p_value = when(statistic.isNotNull(), erfc.cast("double"))
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def sparse_binary_vector(indices: Column, size: int) -> Column:
    """Build a sparse ML vector with ones at ``indices``, which must be in ascending order."""
    # A struct cannot be cast to a vector, so round-trip through JSON to avoid a Python UDF.
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        array_repeat(lit(1.0), F.size(indices)).alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema)["vector"]
