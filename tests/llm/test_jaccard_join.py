import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from comeback.llm import inverted_index, jaccard_join
from comeback.llm.arrays import lengths_to_offsets
from comeback.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_documents,
    cluster_documents_with_link_counts,
)
from comeback.operators import relational
from comeback.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    groups,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import rows


def shingles(text):
    tokens = words((text or "").encode().lower().decode())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def apply_random_edits(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["x", "y", "z", ""])
    return " ".join(tokens)


def test_links_match_brute_force(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(jaccard_join, "SHARD_SHINGLES", 4000)
    base_words = generate_text(2, 400).split()
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "äö", "ÄÖ", "A B C D E"),
        *(
            apply_random_edits(generate_text(1, 90), seed, seed % 4)
            for seed in range(120)
        ),
        *(" ".join(base_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            generate_text(4, 40) + " " + generate_text(seed, seed % 30)
            for seed in range(100, 140)
        ),
        *(long_text, apply_random_edits(long_text, 5, 200), long_text[:100_000]),
    ]
    records = [
        *enumerate(texts),
        (20, texts[20]),
        (None, texts[21]),
        (None, "alone"),
        (3, generate_text(9, 20)),
    ]
    ids = [doc_id for doc_id, _ in records]
    shingle_sets = [shingles(text) for _, text in records]

    def is_similar(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    expected = groups(ids, is_similar)
    corpus_df = add_conflicting_columns(
        documents(spark, records), "digest", "block", "shard", "rank", "component_id"
    )
    clusters_df = cluster_documents_with_link_counts(corpus_df)
    assert Counter(
        rows(clusters_df, "doc_id", "n_shingles", "n_links", "component_id")
    ) == Counter(
        (doc_id, len(shingle_set), *cluster_info)
        for doc_id, shingle_set, cluster_info in zip(
            ids, shingle_sets, expected, strict=True
        )
    )
    assert rows(cluster_documents(corpus_df)) == rows(clusters_df.drop("n_links"))


@pytest.fixture
def n_searches(monkeypatch):
    """Record the number of shard searches per phase, using shards small enough that one cluster spans dozens."""
    counts, original_cells = [], jaccard_join._cells
    monkeypatch.setattr(jaccard_join, "SHARD_SHINGLES", 10_000)
    monkeypatch.setattr(
        jaccard_join,
        "_cells",
        lambda sets_df, probes_df: counts.append(probes_df.count())
        or original_cells(sets_df, probes_df),
    )
    return counts


def test_counts_dense_cluster_links_with_about_one_search_per_set(spark, n_searches):
    near_duplicates_df = documents(
        spark,
        [
            (seed, apply_random_edits(generate_text(1, 200), seed, 2))
            for seed in range(2000)
        ],
    )
    assert (
        rows(
            cluster_documents_with_link_counts(near_duplicates_df),
            "n_links",
            "component_id",
        )
        == [(1999, 0)] * 2000
    )
    assert sum(n_searches) < 2400


def test_finds_loose_cluster_with_about_one_search_per_set(spark, n_searches):
    near_duplicates_df = documents(
        spark,
        [
            (seed, apply_random_edits(generate_text(1, 200), seed, 1 + seed % 4))
            for seed in range(2000)
        ],
    )
    assert rows(cluster_documents(near_duplicates_df), "component_id") == [(0,)] * 2000
    assert sum(n_searches) < 2400


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000], ids=["shuffled", "broadcast"])
def test_cluster_ranks_are_unique_with_large_clusters_first(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    sizes = [500, 40, *[2] * 30]
    members_df = create_small_dataframe(
        spark,
        [(root,) for root, size in enumerate(sizes) for _ in range(size)],
        "root LONG",
    )
    ranks = [rank for _, rank in rows(jaccard_join._rank_clusters(members_df))]
    assert (
        len(set(ranks)) == len(sizes)
        and ranks[0] < ranks[1] < min(ranks[2:])
        and max(ranks) < 0
    )


def test_deduplicates_pair_exactly_at_threshold(spark):
    records = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(
            documents(spark, [*records, records[0], (None, "no id")]), "ranked"
        )
    )
    assert rows(deduplicated_df, "doc_id", "ranked") == [
        (1, "extra"),
        (3, "extra"),
        (4, "extra"),
        (5, "extra"),
        (None, "extra"),
    ]


def test_deduplicates_by_text_when_ids_are_repeated_or_null(spark):
    first, second, third, fourth, fifth = (generate_text(seed, 60) for seed in range(5))
    unique_records = [
        (1, first),
        (1, second),
        (2, third),
        (None, fourth),
        (None, fifth),
    ]
    duplicates = [
        (2, f"{first} more"),
        (None, f"{third} more"),
        (None, fourth),
        *[(1, second)] * 20,
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(
            documents(spark, unique_records + duplicates),
            "document",
            "text_hash",
            "tie",
        )
    )
    assert Counter(rows(deduplicated_df, "doc_id", "text")) == Counter(unique_records)


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(3, 4), Fraction(1)])
@pytest.mark.parametrize(("page", "probe_cost"), [(1, 0.5), (8, 0.0085), (512, 0.1)])
def test_divide_skip_finds_all_preceding_matches(
    monkeypatch, threshold, page, probe_cost
):
    monkeypatch.setattr(inverted_index, "PAGE", page)
    monkeypatch.setattr(inverted_index, "PROBE_COST", probe_cost)
    rng = random.Random(7)
    sets = [
        {int(rng.paretovariate(0.8)) for _ in range(rng.randint(1, 14))}
        for _ in range(150)
    ]
    sizes = np.array([len(members) for members in sets])
    index = inverted_index.InvertedIndex(
        np.array([x for members in sets for x in members]),
        lengths_to_offsets(sizes),
        sizes,
    )
    for query_id, query in enumerate(sets):
        expected = [
            set_id
            for set_id in range(query_id)
            if len(query & sets[set_id]) >= threshold * len(query | sets[set_id])
        ]
        assert (
            index.search(
                np.array(list(query)), len(query), threshold, query_id
            ).tolist()
            == expected
        )


def test_handles_empty_input(spark):
    assert (
        rows(cluster_documents_with_link_counts(documents(spark, [])))
        == rows(cluster_documents(documents(spark, [])))
        == []
    )
