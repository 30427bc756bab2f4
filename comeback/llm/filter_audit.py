"""Audit filter interactions: how many documents, overall and by label, each filter removes in every ordering.

Each corpus part has one sorted posting list per filter, holding the documents that fail it, and one per
label. The lists are partitioned by id range, so task size stays bounded regardless of the size of the part.

What a filter removes depends on the set of preceding filters, not their order: it is its own posting list minus the
union of theirs. Each task computes these set differences for its range and emits only counts, which are summed across
ranges. Five filters need 80 differences, from which all 600 steps of their 120 permutations are derived.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations, permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    sort_array,
    unhex,
    when,
)

from comeback.functions.columns import as_column
from comeback.llm.expressions import let, null_to_empty, split_words
from comeback.llm.frames import look_up, checkpoint_and_cleanup
from comeback.llm.postings import difference, intersection, union
from comeback.operators.relational import add_row_number
from comeback.session import create_small_dataframe

# The number of ids per range, which caps the size of a posting list in a single row.
RANGE_WIDTH = 2048

# Every permutation is reported, so this limit caps the broadcast table of steps at 35,280 rows.
MAX_FILTERS = 7

# Thresholds for the default text filters.
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOL_PATTERN = r"[#$%&*|]"

DUPLICATE_FILTER = "E"

# Posting lists of labelled documents: list name -> the ``labels`` column that is 1 for its members.
LABEL_LISTS = {"good": "quality", "toxic": "toxic"}
LOSS_COLUMNS = [f"{name}_lost" for name in LABEL_LISTS]
COUNT_COLUMNS = ["kept", "removed", "redundant", *LOSS_COLUMNS]


def text_filters() -> dict[str, Column]:
    """Return failure conditions on ``text``: A (too short), B (repetitive), C (too many capitals), D (has a symbol)."""
    text = null_to_empty("text")

    def is_repetitive(words: Column) -> Column:
        return 100 * F.size(array_distinct(words)).cast(
            "long"
        ) < MIN_DISTINCT_PERCENT * F.size(words).cast("long")

    n_capitals = regexp_count(text, lit("[A-Z]")).cast("long")
    return {
        "A": F.size(split_words(text)) < MIN_WORDS,
        "B": let(split_words(text), is_repetitive),
        "C": 100 * n_capitals > MAX_CAPITALS_PERCENT * length(text).cast("long"),
        "D": text.rlike(SYMBOL_PATTERN),
    }


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    duplicate_filter: str | None = DUPLICATE_FILTER,
    part_column: str = "source",
    range_width: int = RANGE_WIDTH,
) -> DataFrame:
    """Audit every permutation of ``filters``, a mapping from single-letter filter id to failure condition.

    If set, ``duplicate_filter`` is the id of an extra filter that fails a document whose ``text`` also appears
    under a smaller ``doc_id`` anywhere in the table.

    Returns one row per ``part``, ``filter_order`` and 1-based ``step``, with document counts (including zeros):
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but were already removed),
    ``unique_fails`` (fail only its filter), ``good_lost`` and ``toxic_lost`` (removed documents with that label), and
    ``shapley`` (its filter's removals summed over all permutations; divide by their number for the Shapley value).

    Texts are not truncated, and a null text or part is treated as an empty string. A null condition counts as a pass.
    Every row is counted, including repeated rows; rows with the same id or a null id are not duplicates of each other.
    A document has a label if it is 1 in any of its ``labels`` rows. Other columns are ignored, and empty input gives
    an empty result.
    """
    filter_ids = sorted([*filters, *filter(None, [duplicate_filter])])
    if (
        not 0 < len(filter_ids) <= MAX_FILTERS
        or {*"".join(filter_ids)} != {*filter_ids}
        or len({*filter_ids}) < len(filter_ids)
    ):
        raise ValueError(
            f"Name 1 to {MAX_FILTERS} filters, each by a letter of its own, not {filter_ids}"
        )
    evaluated = _add_labels(
        _evaluate_filters(documents, filters, duplicate_filter, part_column), labels
    )
    ranges = build_posting_lists(evaluated, [*filter_ids, *LABEL_LISTS], range_width)
    schema = "part STRING, letter STRING, earlier STRING, " + ", ".join(
        f"{name} LONG" for name in COUNT_COLUMNS
    )
    range_counts = ranges.mapInArrow(
        lambda batches: (
            _compute_range_counts(batch.slice(row, 1), filter_ids)
            for batch in batches
            for row in range(len(batch))
        ),
        schema,
    )
    totals = range_counts.groupBy("part", "letter", "earlier").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    return _expand_filter_permutations(totals, filter_ids)


def build_posting_lists(
    evaluated: DataFrame, list_names: Sequence[str], range_width: int = RANGE_WIDTH
) -> DataFrame:
    """Build an inverted index from rows with ``part``, ``doc_id`` and ``lists`` (the posting lists they belong to).

    Rows are numbered consecutively by part and id, which gives each a unique posting and keeps the ranges dense.
    Returns one row per ``part`` and ``range``, with ``n_documents`` and the ``postings`` in ``list_names`` order.
    """
    # Duplicate rows are interchangeable, so their order is irrelevant. The position tiebreaker spreads them across tasks.
    rows = checkpoint_and_cleanup(
        evaluated.select("part", "doc_id", "lists")
    ).withColumn("position", monotonically_increasing_id())
    numbered = add_row_number(rows, ["part", "doc_id", "position"], "number")
    entries = (
        when(array_contains("lists", name), col("number")) for name in list_names
    )
    postings = [sort_array(collect_list(entry)) for entry in entries]
    # Merging lists is expensive relative to their size, so set the partition count to stop AQE coalescing small partitions.
    n_partitions = int(evaluated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_range = numbered.withColumn(
        "range", call_function("div", "number", lit(range_width))
    )
    by_range = with_range.repartition(n_partitions, "part", "range").groupBy(
        "part", "range"
    )
    return by_range.agg(
        count("*").alias("n_documents"), array(*postings).alias("postings")
    )


def _get_matching_names(conditions: Mapping[str, Column]) -> Column:
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*names).cast("array<string>"))


def _evaluate_filters(
    documents: DataFrame,
    filters: Mapping[str, Column],
    duplicate_filter: str | None,
    part_column: str,
) -> DataFrame:
    """Return each document's ``part`` and its failed filters as ``lists``. Text is read once and never shuffled."""
    result_columns = [
        "doc_id",
        null_to_empty(as_column(part_column).cast("string")).alias("part"),
        _get_matching_names(filters).alias("lists"),
    ]
    if not duplicate_filter:
        return documents.select(result_columns)
    evaluated = checkpoint_and_cleanup(
        documents.select(
            *result_columns, unhex(sha2(null_to_empty("text"), 256)).alias("digest")
        )
    )
    digest_stats = evaluated.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
    )
    with_first_id = look_up(
        evaluated,
        digest_stats.filter(col("n_rows") > 1),
        "digest",
        spread_by=col("doc_id"),
    )
    duplicate_failures = _get_matching_names(
        {duplicate_filter: col("doc_id") > col("first_id")}
    )
    return with_first_id.select(
        "doc_id", "part", concat("lists", duplicate_failures).alias("lists")
    )


def _add_labels(evaluated: DataFrame, labels: DataFrame) -> DataFrame:
    label_names = _get_matching_names(
        {name: bool_or(col(column) == 1) for name, column in LABEL_LISTS.items()}
    )
    labelled = evaluated.join(
        checkpoint_and_cleanup(
            labels.groupBy("doc_id").agg(label_names.alias("marks"))
        ),
        "doc_id",
        "left",
    )
    return labelled.withColumn("lists", coalesce(concat("lists", "marks"), "lists"))


def _compute_range_counts(
    row: pa.RecordBatch, filter_ids: Sequence[str]
) -> pa.RecordBatch:
    """Compute ``COUNT_COLUMNS`` within one range, for each filter and each set of preceding filters."""
    (record,) = row.to_pylist()
    postings = dict(zip([*filter_ids, *LABEL_LISTS], record["postings"], strict=True))
    labelled_failures = {
        filter_id: [
            intersection(postings[filter_id], postings[name]) for name in LABEL_LISTS
        ]
        for filter_id in filter_ids
    }
    steps = []
    for preceding in (
        subset
        for size in range(len(filter_ids))
        for subset in combinations(filter_ids, size)
    ):
        already_removed = union(postings[filter_id] for filter_id in preceding)
        for filter_id in sorted({*filter_ids} - {*preceding}):
            n_removed = len(difference(postings[filter_id], already_removed))
            removed_by_label = [
                len(difference(ids, already_removed))
                for ids in labelled_failures[filter_id]
            ]
            counts = [
                record["n_documents"] - len(already_removed) - n_removed,
                n_removed,
                len(postings[filter_id]) - n_removed,
                *removed_by_label,
            ]
            steps.append((record["part"], filter_id, "".join(preceding), *counts))
    return pa.record_batch(
        [list(column) for column in zip(*steps, strict=True)],
        ["part", "letter", "earlier", *COUNT_COLUMNS],
    )


def _expand_filter_permutations(
    totals: DataFrame, filter_ids: Sequence[str]
) -> DataFrame:
    """Expand the totals per filter and set of preceding filters into the steps of every permutation."""
    n_others = len(filter_ids) - 1
    n_preceding = length("earlier")
    n_permutations = lit(
        [
            factorial(size) * factorial(n_others - size)
            for size in range(len(filter_ids))
        ]
    )[n_preceding]
    filter_window = Window.partitionBy("part", "letter")
    filter_stats = totals.withColumns(
        {
            "unique_fails": F.max(when(n_preceding == n_others, col("removed"))).over(
                filter_window
            ),
            "shapley": F.sum(n_permutations * col("removed")).over(filter_window),
        }
    )
    filter_orders = ("".join(order) for order in permutations(filter_ids))
    steps = [
        (order, i + 1, filter_id, "".join(sorted(order[:i])))
        for order in filter_orders
        for i, filter_id in enumerate(order)
    ]
    steps = create_small_dataframe(
        totals.sparkSession,
        steps,
        "filter_order STRING, step INT, letter STRING, earlier STRING",
    )
    return filter_stats.join(broadcast(steps), ["letter", "earlier"]).select(
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *LOSS_COLUMNS,
        "shapley",
    )
