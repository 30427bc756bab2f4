from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import create_map, lit
from comeback.llm.mixing import cyclic_weights, mix_sources, build_mixed_documents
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


def test_weights_cycle_over_sources_by_code_point(spark):
    df = documents(
        spark,
        [(1, "", "en", source) for source in [None, "\U0001f600", "～", "a", "Z", "a"]],
    )
    assert rows(cyclic_weights(df, (5, 2, 1))) == [
        ("Z", 5),
        ("a", 2),
        ("～", 1),
        ("\U0001f600", 5),
        (None, 2),
    ]


def test_caps_small_source_at_three_epochs_and_redistributes_budget(
    spark, many_partitions
):
    records = [
        *((n % 7, generate_text(n % 7, 50), "en", "scarce") for n in range(10)),
        *((n, generate_text(n, 40), "en", None) for n in range(10, 110)),
        *(
            (n, text, "en", "blank")
            for n, text in enumerate(EDGE_CASE_TEXTS[:3], start=200)
        ),
        (None, generate_text(300, 7400), "en", "long"),
        (301, generate_text(301, 100), "en", "unweighted"),
    ]
    weights_df = create_small_dataframe(
        spark,
        [("scarce", 5), (None, 2), ("long", 1), ("blank", 9)],
        "source STRING, weight INT",
    )
    corpus_df = add_conflicting_columns(
        documents(spark, records),
        "size",
        "document",
        "origin",
        "taken",
        "copy",
        "text_hash",
        "count",
    )
    mix = mix_sources(corpus_df, weights_df, block_words=10)
    assert not uses_python_workers(mix.usage())

    targets = {"scarce": 1500, None: 7000, "long": 3500, "blank": 0, "unweighted": 0}
    usage = mix.usage().collect()
    sampled_words = Counter()
    assert len(usage) == len(records)
    for row in usage:
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 3 * row.size
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == Counter(targets)

    schedule = rows(mix.schedule)
    slot_sizes = defaultdict(int)
    word_positions = defaultdict(list)
    for slot, offset, doc_id, source, _, copy_index, epoch, start, length in schedule:
        assert offset == slot_sizes[slot, source]
        slot_sizes[slot, source] += length
        word_positions[doc_id, copy_index, epoch].extend(range(start, start + length))
    assert (
        set(slot_sizes.values()) == {10}
        and len({slot for slot, _ in slot_sizes}) == 1200
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in word_positions.values()
    )
    running_counts = Counter()
    for n_slots, (_, source) in enumerate(slot_sizes, start=1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - n_slots * target / 12_000) < 5
            for name, target in targets.items()
        )
    assert schedule == rows(
        mix_sources(corpus_df.repartition(5), weights_df, block_words=10).schedule
    )

    output_words = Counter()
    texts = {doc_id: text for doc_id, text, *_ in records}
    for doc_id, text, source, extra in rows(
        build_mixed_documents(corpus_df, mix), "doc_id", "text", "source", "taken"
    ):
        assert texts[doc_id].startswith(text) and extra == "extra"
        output_words[source] += len(words(text))
    assert output_words == Counter(targets)


def test_full_epoch_preserves_rows_with_duplicate_or_null_ids(spark):
    records = [
        (1, "a b"),
        (1, "c d e"),
        (None, "f"),
        (None, "g h"),
        *[(2, "very often")] * 400,
    ]
    corpus_df = documents(spark, records).withColumn(
        "headers", create_map(lit("server"), "source")
    )
    mix = mix_sources(corpus_df, cyclic_weights(corpus_df, (1,)), block_words=7)
    expected = Counter(
        (doc_id, len(words(text)), 808, len(words(text))) for doc_id, text in records
    )
    assert (
        Counter(rows(mix.usage(), "doc_id", "size", "source_size", "taken")) == expected
    )
    assert Counter(
        rows(build_mixed_documents(corpus_df, mix), "doc_id", "text")
    ) == Counter(records)


def test_slots_match_reference_van_der_corput_schedule(spark):
    sources = "a" * 25 + "b" * 10 + "c" * 5
    corpus_df = documents(
        spark,
        [(n, generate_text(n, 4), "en", source) for n, source in enumerate(sources)],
    )
    usage_df = mix_sources(
        corpus_df, cyclic_weights(corpus_df, (5, 2, 1)), block_words=4
    ).usage()
    bit_reversed_indices = {slot: int(f"{slot:06b}"[::-1], 2) for slot in range(64)}
    expected = [
        (slot, slot, sources[index])
        for slot, index in bit_reversed_indices.items()
        if index < len(sources)
    ]
    assert rows(usage_df, "first_slot", "last_slot", "source") == expected


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert rows(mix_sources(empty_df, cyclic_weights(empty_df, (1,))).usage()) == []
