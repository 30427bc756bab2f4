"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

The cutoffs of all rules tighten together along a ladder of levels. Following Learn then Test
(Angelopoulos et al., 2021), a level is certified for a stratum if an exact binomial test on labelled
documents rules out that it rejects too many good ones. No Python runs in tasks.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    concat_ws,
    count_if,
    create_map,
    desc,
    exp,
    explode,
    factorial,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from comeback.functions.columns import alias_columns, as_column
from comeback.llm.expressions import (
    WORD_PATTERN,
    indices,
    let,
    extract_matches,
    null_to_empty,
    total,
    with_struct_fields,
    split_words,
)
from comeback.llm.frames import checkpoint_and_cleanup
from comeback.operators.relational import broadcast_if_small, top_n_per_key

# The base rules, which hold at every level: a least number of words, and a most of them in repeated windows.
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

SYMBOL_PATTERN = r"[#*$%&|<>]"
N_LEVELS = 20


class Rule(NamedTuple):
    """Rejects a document whose ``count`` per ``unit`` is above a cutoff, from ``lenient`` to ``strict``."""

    name: str
    count: str
    unit: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """The cutoff at a level from 1 to ``N_LEVELS``."""
        return self.lenient + (self.strict - self.lenient) * (level - 1) / (
            N_LEVELS - 1
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", 1.5, 0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
    Rule("capitals", "n_capitals", "word_chars", 0.8, 0.15),
    Rule("non_letters", "n_non_letters", "word_chars", 0.8, 0.2),
    Rule("long_words", "word_chars", "n_words", 30.0, 10.0),
)


def add_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules read, and ``base_failed``, replacing columns of the same names.

    Each whole ``text`` is measured on its own, without a shuffle. A null or empty one counts 0 throughout
    and fails. ``n_lines`` counts lines with a word, and ``n_dup_lines`` those of them equal to an earlier one.
    """

    def counts(words: Column, lines: Column) -> Column:
        measures = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": size(extract_matches("text", SYMBOL_PATTERN)),
            "n_capitals": size(extract_matches("text", r"\p{Lu}")),
            "n_non_letters": size(extract_matches("text", r"[^\p{L}\p{M}\s]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *alias_columns(
                {name: count.cast("long") for name, count in measures.items()}
            )
        )

    worded_lines = F.filter(
        split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    measured = let(
        split_words("text"),
        lambda words: let(worded_lines, lambda lines: counts(words, lines)),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return with_struct_fields(documents, measured).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    """The number of words in windows that occur twice or more among these words."""
    starts = F.slice(
        indices(words), 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    )
    every_window = transform(
        starts,
        lambda at: concat_ws(" ", *(words[at + n] for n in range(REPEAT_WINDOW))),
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["window"].isin(
                get(ordered, at - 1)["window"], get(ordered, at + 1)["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        return total(
            transform(
                found,
                lambda start, at: least(get(found, at + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    def count(windows: Column) -> Column:
        entries = transform(
            windows,
            lambda window, at: struct(window.alias("window"), at.alias("start")),
        )
        all_differ = size(array_distinct(windows)) == size(windows)
        return when(all_differ, 0).otherwise(
            let(let(sort_array(entries), repeated_starts), covered)
        )

    return let(every_window, count)


def binomial_cdf(successes: Column, trials: Column, chance: float) -> Column:
    """The probability of at most ``successes``, as the sum of its terms.

    Terms further from the mean than five times the root of ``trials`` add up to less than 1e-21 and are skipped.
    """

    def log_factorial(n: Column) -> Column:
        series = 1 / (12 * n) - 1 / (360 * F.pow(n, 3)) + 1 / (1260 * F.pow(n, 5))
        stirling = n * log(n) - n + log(2 * math.pi * n) / 2 + series
        return when(n <= 20, log(factorial(n.cast("int")))).otherwise(stirling)

    def term(count: Column) -> Column:
        log_ways = (
            log_factorial(trials) - log_factorial(count) - log_factorial(trials - count)
        )
        return exp(
            log_ways + count * math.log(chance) + (trials - count) * math.log1p(-chance)
        )

    mean = floor(trials * chance)
    reach = ceil(5 * sqrt(trials)) + 1
    counts = sequence(
        greatest(least(successes, mean) - reach, lit(0)), least(successes, mean + reach)
    )
    return total(transform(counts, term), "double")


def calibrate_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str,
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Choose each stratum's cutoffs from all measured documents that have a ``quality`` label (1 is good).

    With the given ``confidence``, in all strata at once, the cutoffs reject at most ``max_false_rejection`` of
    the good documents that pass the base rules. The strata share the error by Bonferroni's rule; the levels
    of one stratum are nested, so testing them in turn costs nothing more. Of the certified levels, the one
    that catches most bad documents wins, then the one that loses fewest good ones, then the strictest.

    Null labels and ids are ignored; a document with several labels has the lowest. A repeated row is no
    further evidence and counts as one trial, so repeating rows changes no cutoff. Null is a stratum like any other.
    A stratum with too few good labels to certify any level has no row in the result.
    """
    verdicts = (
        labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("is_good")).dropna()
    )
    signals = sorted({name for rule in rules for name in (rule.count, rule.unit)})
    holdout = measured.filter(~col("base_failed")).select(
        "doc_id", as_column(stratum).alias("stratum"), *signals
    )
    trials = holdout.distinct().join(verdicts, "doc_id")
    ladder = trials.withColumn("level", explode(sequence(lit(1), lit(N_LEVELS))))
    cutoffs = create_map(
        *(
            part
            for rule in rules
            for part in (lit(rule.name), rule.cutoff(col("level")))
        )
    )
    rejected = size(_get_failed_rules(col, cutoffs, rules)) > 0
    outcomes = checkpoint_and_cleanup(
        ladder.groupBy("stratum", "level").agg(
            count_if("is_good").alias("n_good"),
            count_if(rejected & col("is_good")).alias("good_rejected"),
            count_if(rejected & ~col("is_good")).alias("bad_rejected"),
        )
    )
    n_strata = max(outcomes.count() // N_LEVELS, 1)
    tested = outcomes.withColumn(
        "p_value",
        binomial_cdf(col("good_rejected"), col("n_good"), max_false_rejection),
    )
    certified = tested.filter(col("p_value") <= (1 - confidence) / n_strata)
    chosen = top_n_per_key(
        certified,
        ["stratum"],
        [desc("bad_rejected"), "good_rejected", desc("level")],
        1,
    )
    return checkpoint_and_cleanup(chosen.drop("place").withColumn("cutoffs", cutoffs))


def apply_cutoffs(
    measured: DataFrame, cutoffs: DataFrame, stratum: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``broken_rules`` and ``kept``, replacing columns of those names. Every row is judged on its own.

    A stratum without cutoffs is held to the base rules alone, and a value exactly at a cutoff passes.
    """
    own = broadcast_if_small(cutoffs.select("stratum", "cutoffs"), cutoffs.count())
    rows = measured.select(struct("*").alias("row"))
    joined = rows.join(own, col("row")[stratum].eqNullSafe(col("stratum")), "left")
    others = [
        col("row")[name].alias(name)
        for name in measured.columns
        if name.lower() != "broken_rules"
    ]
    judged = joined.select(
        *others,
        _get_failed_rules(col("row").getField, col("cutoffs"), rules).alias(
            "broken_rules"
        )
    )
    return judged.withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))


def _get_failed_rules(
    measure: Callable[[str], Column], cutoffs: Column, rules: Sequence[Rule]
) -> Column:
    broken = [
        when(measure(rule.count) > cutoffs[rule.name] * measure(rule.unit), rule.name)
        for rule in rules
    ]
    return array_compact(array(*broken))
