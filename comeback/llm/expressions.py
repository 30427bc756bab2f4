"""Column expressions for words, arrays and spans. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
)

from comeback.functions.columns import as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(as_column(text), lit(""))


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract all non-overlapping regex matches from left to right. Null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), group)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return extract_matches(text, WORD_PATTERN)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(array: Column) -> Column:
    """Return the zero-based indices of an array."""
    return transform(array, lambda _, index: index)


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of an array of non-negative integers.

    Appending to an array copies it, so this uses log n steps with a doubling stride instead (Hillis-Steele scan).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial) + 1))), initial, scan_step
        )

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a struct representing the half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        group_starts = F.filter(
            indices(sorted_spans),
            lambda i: (i == 0) | (sorted_spans[i]["start"] > get(max_ends, i - 1)),
        )

        def merge_groups(start_indices: Column) -> Column:
            def build_span(first_index: Column, group_index: Column) -> Column:
                last_index = (
                    coalesce(get(start_indices, group_index + 1), size(sorted_spans))
                    - 1
                )
                return span(sorted_spans[first_index]["start"], max_ends[last_index])

            return transform(start_indices, build_span)

        return let(group_starts, merge_groups)

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def select_words(
    text: Column | str, select_indices: Callable[[Column], Column]
) -> Column:
    """Concatenate the words that ``select_indices`` picks from all word indices, keeping their trailing whitespace."""
    words_with_whitespace = extract_matches(text, WORD_PATTERN + r"[\x20\x09-\x0D]*")
    return let(
        words_with_whitespace,
        lambda words: array_join(
            transform(select_indices(indices(words)), lambda i: words[i]), ""
        ),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it once. Existing columns with the same names are replaced."""
    fields = inline(F.array(struct))
    field_names = df.select(fields).columns
    other_columns = [
        as_column(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_columns, fields)
