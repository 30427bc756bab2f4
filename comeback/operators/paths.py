"""Path counts, funnels and transitions over first-day sequences.

A path matches wherever its steps appear consecutively as whole tokens.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    left,
    lit,
    regexp_count,
    size,
    struct,
    transform,
    try_divide,
)

from comeback.config import KEY_COLUMNS, KEY_PATHS
from comeback.functions.columns import alias_columns, map_to_group, null_to_zero
from comeback.operators.sequences import (
    CHUNK_SIZE,
    concat_actions,
    build_sequence_chunks,
)
from comeback.session import materialize

Paths = Mapping[str, Sequence[str]]

# There are no regex metacharacters at or above this code point.
FIRST_CODE_POINT = 0x100


class PathMatcher:
    """Encodes each token as a single character so that paths can be matched with a regex."""

    def __init__(self, paths: Paths):
        if not paths or not all(paths.values()):
            raise ValueError("Give at least one path, and each path at least one step")
        tokens = sorted({token for path in paths.values() for token in path})
        self._letters = {
            token: chr(FIRST_CODE_POINT + index) for index, token in enumerate(tokens)
        }
        self._words = {
            name: "".join(map(self._letters.get, path)) for name, path in paths.items()
        }
        self.lead_in = max(map(len, paths.values())) - 1

    def letter(self, token: Column) -> Column:
        """Encode a token as a single character. Tokens that are not in any path share a placeholder."""
        return map_to_group(
            token, {char: [name] for name, char in self._letters.items()}, lit("-")
        )

    def add_counts(self, chunks: DataFrame, encoded_tokens: Column) -> DataFrame:
        """Add per-path counts of the matches ending in each chunk. ``encoded_tokens`` includes the leading overlap."""
        encoded_sequence = col("walk")
        overlap = left(encoded_sequence, size("before"))
        # The lookahead means only the first step is consumed, so overlapping matches are all counted.
        patterns = {
            name: lit(f"{encoded_path[0]}(?={encoded_path[1:]})")
            for name, encoded_path in self._words.items()
        }
        counts = {
            name: regexp_count(encoded_sequence, pattern)
            - regexp_count(overlap, pattern)
            for name, pattern in patterns.items()
        }
        return chunks.withColumn("walk", array_join(encoded_tokens, "")).withColumns(
            counts
        )


def count_paths(
    cohort: DataFrame,
    steps: DataFrame,
    paths: Paths = KEY_PATHS,
    allow_repeats: bool = False,
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return one count column per path for every cohort row that has steps.

    With ``allow_repeats``, a step may repeat consecutively, as happens with reloads and double taps.
    """
    chunk_counts = _count_paths_per_chunk(
        cohort, steps, paths, allow_repeats, piece_size
    )
    return chunk_counts.groupBy(KEY_COLUMNS).agg(*_path_totals(paths))


def add_navigation(
    cohort: DataFrame,
    steps: DataFrame,
    paths: Paths = KEY_PATHS,
    day_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add the day's concatenated ``actions`` and the path counts, all null for rows without steps."""
    matcher = PathMatcher(paths)
    chunks = build_sequence_chunks(
        cohort.select(KEY_COLUMNS), steps, matcher.lead_in, day_sizes=day_sizes
    )
    chunk_counts = matcher.add_counts(
        chunks, transform(concat("before", "tokens"), matcher.letter)
    )
    navigation_df = chunk_counts.groupBy(KEY_COLUMNS).agg(
        concat_actions().alias("actions"), *_path_totals(paths)
    )
    return cohort.join(navigation_df, KEY_COLUMNS, "left")


def path_funnel(
    cohort: DataFrame,
    steps: DataFrame,
    paths: Paths = KEY_PATHS,
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Build a funnel for each path, counting the occurrences and sequences that reach each step.

    ``conversion`` is the fraction of the previous step's sequences that reach the current step.
    """
    stages = [
        (name, step) for name, path in paths.items() for step in range(1, len(path) + 1)
    ]
    prefixes = {
        f"stage_{index}": paths[name][:step]
        for index, (name, step) in enumerate(stages)
    }
    chunk_counts = _count_paths_per_chunk(cohort, steps, prefixes, False, piece_size)
    sequence_counts = chunk_counts.groupBy(KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in prefixes)
    )
    totals = sequence_counts.agg(
        array(*(null_to_zero(F.sum(name)) for name in prefixes)).alias("occurrences"),
        array(*(count_if(col(name) > 0) for name in prefixes)).alias("sequences"),
    )

    def build_stage_row(index: int, name: str, step: int) -> Column:
        current_count = get("sequences", index)
        previous_count = get("sequences", index - 1) if step > 1 else lit(0)
        columns = {
            "path": lit(name),
            "step": lit(step),
            "occurrences": get("occurrences", index),
            "sequences": current_count,
            "conversion": try_divide(current_count, previous_count),
        }
        return struct(*alias_columns(columns))

    rows = [
        build_stage_row(index, name, step) for index, (name, step) in enumerate(stages)
    ]
    return totals.select(inline(array(*rows)))


def transitions(
    cohort: DataFrame, steps: DataFrame, piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return each adjacent token pair's count, sequence count, and fraction of transitions out of ``from_token``."""
    chunks = build_sequence_chunks(cohort, steps, lead_in=1, piece_size=piece_size)
    tokens_df = chunks.select(*KEY_COLUMNS, concat("before", "tokens").alias("walk"))
    n_transitions = size("walk") - 1
    token_pairs = arrays_zip(
        F.slice("walk", 1, n_transitions), F.slice("walk", 2, n_transitions)
    )
    pair_counts = (
        tokens_df.select(
            *KEY_COLUMNS, inline(token_pairs).alias("from_token", "to_token")
        )
        .groupBy(*KEY_COLUMNS, "from_token", "to_token")
        .count()
        .groupBy("from_token", "to_token")
        .agg(F.sum("count").alias("transitions"), count("*").alias("sequences"))
    )
    pair_counts = materialize(pair_counts)
    outgoing_counts = pair_counts.groupBy("from_token").agg(
        F.sum("transitions").alias("departures")
    )
    fraction = col("transitions") / col("departures")
    return pair_counts.join(outgoing_counts, "from_token").select(
        *pair_counts.columns, fraction.alias("fraction")
    )


def _path_totals(paths: Paths) -> list[Column]:
    return [F.sum(name).cast("int").alias(name) for name in paths]


def _count_paths_per_chunk(
    cohort: DataFrame,
    steps: DataFrame,
    paths: Paths,
    allow_repeats: bool,
    piece_size: int,
) -> DataFrame:
    """Count path matches per sequence chunk. Tokens are encoded first, so only one character per step is shuffled."""
    matcher = PathMatcher(paths)
    encoded_steps = steps.withColumn("token", matcher.letter(col("token")))
    chunks = build_sequence_chunks(
        cohort, encoded_steps, matcher.lead_in, allow_repeats, piece_size
    )
    return matcher.add_counts(chunks, concat("before", "tokens"))
