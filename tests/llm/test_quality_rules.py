import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col
from comeback.llm.quality_rules import (
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    add_quality_metrics,
)
from comeback.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_workers,
    add_conflicting_columns,
    words,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id LONG, quality INT"
SIGNALS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_quality_signals_match_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(["a ", "b ", "é\n", "\n", " \n", "<#> "], k=length))
            for length in range(150)
        ),
        *(f"a b c d e {generate_text(1, n_words)} a b c d e" for n_words in (39, 40)),
        generate_text(2, 40_000) + " " + generate_text(2, 7),
    ]
    records = [*enumerate(texts), (50, texts[50]), (None, texts[60])]
    metrics_df = add_quality_metrics(
        add_conflicting_columns(documents(spark, records), "n_words", "base_failed")
    )
    assert not uses_python_workers(metrics_df)
    assert Counter(rows(metrics_df, "doc_id", *SIGNALS)) == Counter(
        (doc_id, *reference_signals(text)) for doc_id, text in records
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (0, 0),
        (0, 59),
        (3, 20),
        (20, 20),
        (4, 21),
        (30, 1000),
        (190, 3000),
        (2900, 3000),
    ]
    df = create_small_dataframe(spark, cases, "k LONG, n LONG").withColumn(
        "p", binomial_cdf(col("k"), col("n"), 0.05)
    )
    for k, n, actual in rows(df):
        expected = Fraction(
            sum(math.comb(n, count) * 19 ** (n - count) for count in range(k + 1)),
            20**n,
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_cutoffs_bound_false_rejection_rate_per_stratum(spark):
    # Good code has many symbols and good prose has few. Bad documents in both have about one symbol per word.
    rng = random.Random(4)
    max_symbols = {"code": 20, None: 1, "rare": 1}
    records, true_labels = [], {}
    for doc_id, stratum in enumerate(["code"] * 1500 + [None] * 1500 + ["rare"] * 40):
        true_labels[doc_id] = int(doc_id % 5 > 0)
        n_symbols = (
            rng.randint(0, max_symbols[stratum])
            if true_labels[doc_id]
            else rng.randint(4, 60)
        )
        records.append((doc_id, generate_text(doc_id, 40) + "#" * n_symbols, stratum))
    calibration_labels = [
        (doc_id, quality) for doc_id, quality in true_labels.items() if doc_id % 2
    ]
    labels_df = create_small_dataframe(
        spark,
        [*calibration_labels, *calibration_labels[:99], (None, 1), (0, None)],
        LABELS_SCHEMA,
    )
    metrics_df = add_quality_metrics(
        add_conflicting_columns(
            documents(spark, records), "stratum", "cutoffs", "level", "kept"
        )
    )
    cutoffs_df = calibrate_cutoffs(metrics_df, labels_df, "lang")
    cutoffs_by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    assert (
        set(cutoffs_by_stratum) == {"code", None}
        and cutoffs_by_stratum["code"].cutoffs["symbols"]
        > cutoffs_by_stratum[None].cutoffs["symbols"]
    )
    assert all(row.p_value <= 0.1 / 3 for row in cutoffs_by_stratum.values())

    predictions = rows(
        apply_cutoffs(metrics_df, cutoffs_df, "lang"), "doc_id", "lang", "kept"
    )
    held_out_counts = Counter(
        (stratum, true_labels[doc_id], is_kept)
        for doc_id, stratum, is_kept in predictions
        if doc_id % 2 == 0
    )
    for stratum in ("code", None):
        assert (
            held_out_counts[stratum, 1, False]
            <= 0.05 * held_out_counts[stratum, 1, True]
        )
        assert held_out_counts[stratum, 0, False] > held_out_counts[stratum, 0, True]
    assert held_out_counts["rare", 0, False] == 0 < held_out_counts["rare", 0, True]


def test_duplicate_rows_do_not_affect_cutoffs(spark):
    records = [(n, generate_text(n, 40) + "#" * (n % 9), "en") for n in range(100)] + [
        (100, generate_text(100, 40), "one label")
    ]
    labels_df = create_small_dataframe(
        spark, [(doc_id, 1) for doc_id, *_ in records], LABELS_SCHEMA
    )
    baseline, with_duplicates = (
        calibrate_cutoffs(
            add_quality_metrics(documents(spark, input_records)), labels_df, "lang"
        ).collect()
        for input_records in (records, records + [records[8], records[-1]] * 200)
    )
    assert baseline == with_duplicates and [
        (row.stratum, row.n_good) for row in baseline
    ] == [("en", 100)]


def test_handles_empty_input(spark):
    metrics_df = add_quality_metrics(documents(spark, []))
    cutoffs_df = calibrate_cutoffs(
        metrics_df, create_small_dataframe(spark, [], LABELS_SCHEMA), "lang"
    )
    assert rows(apply_cutoffs(metrics_df, cutoffs_df, "lang")) == []
