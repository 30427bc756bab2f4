"""First-day navigation as ordered token sequences, split into chunks of bounded size.

A typical user-day fits in one array, but a bot or a shared demo account may produce a third of
the log. These hot keys are detected by counting steps first. Their steps are sorted across the
cluster and split into chunks, each carrying the few tokens that precede it. Counts over a
sequence can then be computed per chunk and summed, with exactly the same result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)

from comeback.config import FAVORITE, KEY_COLUMNS, NAVIGATION_EVENTS, NAVIGATION_SCREENS
from comeback.functions.columns import nulls_last_sort_fields
from comeback.operators.cohorts import add_cohort_key
from comeback.operators.relational import broadcast_if_small
from comeback.session import materialize, materialize_with_count

CHUNK_SIZE = 10_000


@dataclass(frozen=True)
class NavigationFilter:
    """Defines which events are navigation steps. Other events are ignored and do not break a path."""

    events: tuple[str, ...] = NAVIGATION_EVENTS
    screens: tuple[str, ...] = NAVIGATION_SCREENS

    def is_step(self) -> Column:
        """Return a predicate that matches navigation steps."""
        return col("event").isin(*self.events) & col("screen_name").isin(*self.screens)


APP_NAVIGATION = NavigationFilter()


def action_token() -> Column:
    """Return a step's token: its action type, falling back to ``favorite`` for that event, then its screen name."""
    return coalesce(
        "action_type", when(col("event") == FAVORITE, FAVORITE), "screen_name"
    )


def navigation_steps(
    events: DataFrame, navigation_filter: NavigationFilter = APP_NAVIGATION
) -> DataFrame:
    """Return one row per step, with the cohort key for its event date, ``ts``, ``event_id`` and ``token``."""
    steps = add_cohort_key(events.filter(navigation_filter.is_step()), "event_date")
    return steps.select(*KEY_COLUMNS, "ts", "event_id", action_token().alias("token"))


def build_sequence_chunks(
    cohort: DataFrame,
    steps: DataFrame,
    lead_in: int = 0,
    collapse_repeats: bool = False,
    piece_size: int = CHUNK_SIZE,
    day_sizes: DataFrame | None = None,
) -> DataFrame:
    """Build a chunked sequence for each cohort row with steps, ordered by ``ts`` (nulls last) and ``event_id``.

    Each row has the cohort key, the chunk id ``piece`` (ascending along the sequence), at most
    ``piece_size`` ``tokens``, and up to ``lead_in`` immediately preceding tokens in ``before``. With
    ``collapse_repeats``, consecutive duplicate tokens collapse to one, even across chunk boundaries.

    Pass precomputed ``n_steps`` per user and day as ``day_sizes`` to avoid an extra scan.
    """
    if day_sizes is None:
        day_sizes = steps.groupBy(KEY_COLUMNS).agg(count("*").alias("n_steps"))
    hot_keys, n_hot_keys = materialize_with_count(
        day_sizes.filter(col("n_steps") > piece_size).select(KEY_COLUMNS)
    )
    if not n_hot_keys:
        return _build_daily_chunks(
            steps.join(cohort, KEY_COLUMNS, "left_semi"), collapse_repeats
        )

    regular_steps = steps.join(
        broadcast_if_small(hot_keys, n_hot_keys), KEY_COLUMNS, "left_anti"
    )
    hot_cohort_keys = materialize(hot_keys.join(cohort, KEY_COLUMNS, "left_semi"))
    hot_steps = steps.join(
        broadcast_if_small(hot_cohort_keys, n_hot_keys), KEY_COLUMNS, "left_semi"
    )
    regular_chunks = _build_daily_chunks(
        regular_steps.join(cohort, KEY_COLUMNS, "left_semi"), collapse_repeats
    )
    return regular_chunks.unionByName(
        _cut_days(hot_steps, lead_in, collapse_repeats, piece_size)
    )


def concat_actions() -> Column:
    """Return an aggregate that concatenates the tokens of a cohort row's chunks, in order, into one string."""
    chunk_strings = collect_list(
        struct("piece", array_join("tokens", "").alias("text"))
    )
    return array_join(sort_array(chunk_strings)["text"], "")


def build_action_strings(chunks: DataFrame) -> DataFrame:
    """Return each cohort row's token count as ``n_actions`` and its concatenated tokens as ``actions``."""
    return chunks.groupBy(KEY_COLUMNS).agg(
        F.sum(size("tokens")).alias("n_actions"), concat_actions().alias("actions")
    )


def _collect_tokens(steps: DataFrame) -> DataFrame:
    step = struct(*nulls_last_sort_fields("ts"), "event_id", "token")
    return steps.groupBy(*KEY_COLUMNS, "piece").agg(
        sort_array(collect_list(step))["token"].alias("tokens")
    )


def _build_daily_chunks(steps: DataFrame, collapse_repeats: bool) -> DataFrame:
    chunks = _add_preceding_tokens(
        _collect_tokens(steps.withColumn("piece", lit(0).cast("long"))), 0
    )
    return _drop_consecutive_duplicates(chunks) if collapse_repeats else chunks


def _cut_days(
    steps: DataFrame, lead_in: int, collapse_repeats: bool, piece_size: int
) -> DataFrame:
    sort_keys = [*KEY_COLUMNS, col("ts").asc_nulls_last(), "event_id"]
    chunk_id = call_function("div", monotonically_increasing_id(), lit(piece_size))
    # Duplicates of an event are identical, so their order does not matter. Using the source partition id
    # as a tiebreaker lets a heavily duplicated event spread across several range partitions too.
    partitioned = steps.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    # Range boundaries are sampled, so checkpoint to ensure all consumers see the same chunks.
    chunks = materialize(
        _collect_tokens(
            partitioned.sortWithinPartitions(*sort_keys).withColumn("piece", chunk_id)
        )
    )
    if collapse_repeats:
        chunks = (
            _drop_consecutive_duplicates(_add_preceding_tokens(chunks, 1))
            .drop("before")
            .filter(size("tokens") > 0)
        )
    return _add_preceding_tokens(chunks, lead_in)


def _last_n_tokens(tokens: Column, n: int) -> Column:
    return F.slice(tokens, greatest(size(tokens) - n + 1, lit(1)), n)


def _add_preceding_tokens(chunks: DataFrame, n: int) -> DataFrame:
    """Add the ``n`` tokens preceding each chunk as ``before``. Only chunk suffixes pass through the window."""
    if n == 0:
        return chunks.withColumn("before", array().cast("array<string>"))
    suffixes = chunks.select(
        *KEY_COLUMNS, "piece", _last_n_tokens(col("tokens"), n).alias("ending")
    )
    prev_suffixes = collect_list("ending").over(
        Window.partitionBy(KEY_COLUMNS).orderBy("piece").rowsBetween(-n, -1)
    )
    preceding = suffixes.select(
        *KEY_COLUMNS, "piece", _last_n_tokens(flatten(prev_suffixes), n).alias("before")
    )
    return chunks.join(preceding, [*KEY_COLUMNS, "piece"])


def _drop_consecutive_duplicates(chunks: DataFrame) -> DataFrame:
    def differs_from_previous(token: Column, index: Column) -> Column:
        previous = coalesce(get("tokens", index - 1), try_element_at("before", lit(-1)))
        return ~token.eqNullSafe(previous)

    return chunks.withColumn("tokens", F.filter("tokens", differs_from_previous))
