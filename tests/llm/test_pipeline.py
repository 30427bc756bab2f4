from collections import Counter

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import assert_true, col, create_map, lit

import corpus_pipeline
from tests.llm.support import documents, generate_text, add_conflicting_columns, words
from tests.support import rows

# Fake credential used only for testing.
CREDENTIAL = 'password = "hunter2hunter2"'


def run_pipeline(spark, data_dir, records):
    corpus_df = add_conflicting_columns(
        documents(spark, records), "score", "secrets", "size", "digest", "ids"
    )
    corpus_df = corpus_df.withColumn("headers", create_map(lit("server"), "source"))
    corpus_df.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    *stage_dfs, packed_df = (
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(stage_df.dtypes == corpus_df.dtypes for stage_df in stage_dfs)
    return *stage_dfs, packed_df


def test_applies_all_stages(spark, tmp_path):
    clean_records = [
        (n, generate_text(n, 100), "en", "a" if n < 10 else None) for n in range(40)
    ]
    edge_cases = [
        (50, None, "en", "a"),
        (51, "12 345 !", None, None),
        (52, clean_records[0][1] + " more", "en", "a"),
        (53, f"{generate_text(53, 50)} {CREDENTIAL}", None, "a"),
        (54, generate_text(54, 20_000), "en", None),
        (None, generate_text(55, 30), "en", "a"),
        clean_records[1],
    ]
    language_filtered_df, deduplicated_df, masked_df, mixed_df, packed_df = (
        run_pipeline(spark, tmp_path, clean_records + edge_cases)
    )
    assert rows(language_filtered_df, "doc_id", "lang") == [
        (n, "en") for n in (0, 1, *range(1, 40), 52, 53, 54, None)
    ]
    assert rows(deduplicated_df, "doc_id") == [(n,) for n in (*range(40), 53, 54, None)]
    changed_rows = set(rows(masked_df, "text", "n_chars")) - set(
        rows(deduplicated_df, "text", "n_chars")
    )
    assert changed_rows == {
        (text := f'{generate_text(53, 50)} password = "[SECRET]"', len(text))
    }

    counts_before, counts_after = Counter(), Counter()
    for word_counts, stage_df in ((counts_before, masked_df), (counts_after, mixed_df)):
        for source, text in rows(stage_df, "source", "text"):
            word_counts[source] += len(words(text))
    assert counts_after["a"] == 3 * counts_before[
        "a"
    ] and counts_after.total() == pytest.approx(counts_before.total(), abs=1)
    assert rows(packed_df.filter("start = 0"), "doc_id") == rows(mixed_df, "doc_id")


def test_resume_reruns_only_failed_stage(spark, tmp_path, monkeypatch):
    documents(spark, [(n, "text") for n in range(9)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    calls = []

    def always_succeed(spark, docs_df, data_dir):
        calls.append("sound")
        return docs_df.filter("doc_id > 2")

    def fail_once(spark, docs_df, data_dir):
        calls.append("fails_once")
        return docs_df.filter(
            assert_true((col("doc_id") < 8) | lit(len(calls) > 2)).isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", always_succeed), ("second", fail_once)]
    )
    run_args = spark, str(tmp_path), f"{tmp_path}/out"
    with pytest.raises(SparkRuntimeException):
        corpus_pipeline.run(*run_args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.run(*run_args)
    for _ in range(2):
        assert rows(corpus_pipeline.run(*run_args, resume=True), "doc_id") == [
            (n,) for n in range(3, 9)
        ]
    assert calls == ["sound", "fails_once", "sound", "fails_once"]


def test_handles_empty_input(spark, tmp_path):
    assert [stage_df.count() for stage_df in run_pipeline(spark, tmp_path, [])] == [
        0
    ] * 5


def test_drops_only_texts_without_letters_when_no_language_is_known(spark):
    df = documents(
        spark,
        [
            (1, "some words", None),
            (2, "12 !", "en"),
            (3, None, None),
            (None, "более", None),
        ],
    )
    assert rows(
        corpus_pipeline.keep_known_languages(spark, df, ""), "doc_id", "lang"
    ) == [(1, None), (None, None)]


def test_drops_texts_with_tied_language_scores(spark):
    ambiguous_text = generate_text(1, 200)
    unambiguous_text = generate_text(2, 200, "да не ри со")
    df = documents(
        spark,
        [
            (1, ambiguous_text, "aa"),
            (2, ambiguous_text, "bb"),
            (3, unambiguous_text, "cc"),
        ],
    )
    assert rows(corpus_pipeline.keep_known_languages(spark, df, ""), "doc_id") == [(3,)]
