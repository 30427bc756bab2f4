"""Column helpers for indicators, ratios, recoding and sort keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def as_column(column: Column | str) -> Column:
    """Return a Column for an expression or name. Names may contain dots, spaces or ``$``."""
    return (
        column
        if isinstance(column, Column)
        else col("`" + column.replace("`", "``") + "`")
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def null_to_zero(column: Column | str) -> Column:
    """Replace nulls with 0, preserving the column's type."""
    return coalesce(as_column(column), lit(0))


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return null_to_zero(try_divide(numerator, denominator))


def map_to_group(
    column: Column | str, groups: Mapping[str, Sequence[str]], default: Column
) -> Column:
    """Return the name of the first group containing the value, or ``default`` if none does."""
    value = as_column(column)
    matches = [
        when(value.isin(*members), name) for name, members in groups.items() if members
    ]
    return coalesce(*matches, default)


def recode(column: Column | str, groups: Mapping[str, Sequence[str]]) -> Column:
    """Replace each value with its group name, leaving unmatched values unchanged."""
    return map_to_group(column, groups, default=as_column(column))


def nulls_last_sort_fields(*names: str) -> list[Column]:
    """Return struct fields that sort by the given columns in ascending order, nulls last."""
    return [
        field
        for name in names
        for field in (as_column(name).isNull().alias(f"_no_{name}"), as_column(name))
    ]
