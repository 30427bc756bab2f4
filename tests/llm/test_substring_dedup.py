import random
from collections import Counter

import pytest

from comeback.llm import substring_dedup
from comeback.llm.substring_dedup import remove_duplicate_substrings
from comeback.llm.suffix_tree import NO_WORD, Suffix, internal_nodes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import rows


def reference_substring_dedup(texts, window):
    tokenized = [words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(tokens[pos : pos + window]) for pos in range(len(tokens) - window + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for tokens, ngrams in zip(tokenized, ngrams_by_doc, strict=True):
        duplicate_positions = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield len(tokens), len(duplicate_positions), tuple(
            word for pos, word in enumerate(tokens) if pos not in duplicate_positions
        )


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(35, 120), (13, 80_000), (4, 400)]
)
def test_dedup_matches_brute_force_reference(
    spark, monkeypatch, many_partitions, window, group_suffixes
):
    monkeypatch.setattr(substring_dedup, "GROUP_SUFFIXES", group_suffixes)
    rng = random.Random(3)
    passage = generate_text(1, 120).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            " ".join(passage[rng.randrange(50) : rng.randrange(60, 120)])
            + " "
            + generate_text(n, 9)
            for n in range(10, 110)
        ),
        *(" ".join(rng.choices("ab", k=300)) for _ in range(5)),
        *(" ".join(["la"] * length) + " end" for length in (3, 36, 500)),
        *(
            generate_text(2, 35),
            "x\n" + generate_text(2, 35).replace(" ", "\t"),
            generate_text(3, 34),
            generate_text(3, 34) + " y",
        ),
        generate_text(4, 20_000) + " " + generate_text(4, 40),
    ]
    records = [
        *enumerate(texts),
        *[(7000, generate_text(5, 50))] * 2,
        (7000, generate_text(6, 50)),
        (None, " ".join(passage)),
    ]
    input_df = add_conflicting_columns(
        documents(spark, records), "row_key", "removed", "n_words", "block"
    )
    actual = rows(
        remove_duplicate_substrings(input_df, window),
        "doc_id",
        "row_key",
        "n_words",
        "n_removed",
        "text",
    )
    expected = zip(
        records,
        reference_substring_dedup([text for _, text in records], window),
        strict=True,
    )
    assert Counter((*row, tuple(words(text))) for *row, text in actual) == Counter(
        (doc_id, "extra", *result) for (doc_id, _), result in expected
    )


def test_preserves_whitespace_in_remaining_text(spark):
    deduplicated_df = remove_duplicate_substrings(
        documents(
            spark, [(1, "p\n\nq a b c r\ts"), (2, "a b\nc"), (3, " a b "), (4, None)]
        ),
        3,
    )
    assert rows(deduplicated_df, "doc_id", "text", "removed") == [
        (1, "p\n\nq r\ts", [(2, 5)]),
        (2, "", [(0, 3)]),
        (3, " a b ", []),
        (4, None, []),
    ]


def test_suffix_tree_internal_nodes_for_banana():
    letters = [f"{letter} ".encode() for letter in "banana"]
    suffixes = sorted(
        Suffix(b"".join(letters[pos:]), letters[pos - 1] if pos else NO_WORD, 0, pos)
        for pos in range(6)
    )
    nodes = [
        (node.depth, [leaf.position for leaf in node.leaves], node.is_maximal_repeat)
        for node in internal_nodes(suffixes)
    ]
    assert nodes == [(3, [3, 1], True), (1, [5], True), (2, [4, 2], False)]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_duplicate_substrings(documents(spark, []))) == []
