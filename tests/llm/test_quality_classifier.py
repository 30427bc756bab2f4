from collections import Counter

import numpy as np
from pyspark.sql.functions import col
from comeback.llm.document_views import extract_feature_views
from comeback.llm.frames import checkpoint_and_cleanup
from comeback.llm.quality_classifier import (
    Scorer,
    classify_quality,
    co_train,
    score_views,
)
from comeback.llm.tables import read_table
from comeback.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id LONG, quality INT"


def test_content_view_learns_unlabeled_vocabulary_from_page_view(spark):
    # Each quality class has two document types. Only one is labeled, but the source predicts quality for both.
    doc_types = [
        ("ta ne", "library", 1),
        ("ri so", "farm", 0),
        ("mu la", "library", 1),
        ("ke di", "farm", 0),
    ]
    records = [
        (n, generate_text(n, 60, syllables), "en", source)
        for n, (syllables, source, _) in enumerate(doc_types * 150)
    ]
    labels_df = create_small_dataframe(
        spark,
        [(n, doc_types[n % 4][2]) for n in range(400) if n % 4 < 2],
        LABELS_SCHEMA,
    )
    views_df = checkpoint_and_cleanup(
        extract_feature_views(documents(spark, records), ["source"])
    )

    def compute_content_mae(model):
        scores = rows(score_views(views_df, model), "doc_id", "content_score")
        return np.mean(
            [
                abs(score - doc_types[doc_id % 4][2])
                for doc_id, score in scores
                if doc_id % 4 >= 2
            ]
        )

    baseline = co_train(views_df, labels_df, rounds=0)
    co_trained = co_train(views_df, labels_df, rounds=2, labels_per_round=150)
    assert set(baseline.n_pseudo_labels.values()) == {0}
    assert all(0 < count <= 2 * 151 for count in co_trained.n_pseudo_labels.values())
    assert compute_content_mae(co_trained) < 0.1 < 0.3 < compute_content_mae(baseline)


def test_predicts_held_out_labels_and_scores_edge_cases(spark, medium_data):
    edge_cases = [
        *((5000 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (None, generate_text(1, 50_000), "en", "web"),
    ]
    corpus_df = read_table(spark, medium_data, "documents").unionByName(
        documents(spark, edge_cases * 2)
    )
    labels_df = read_table(spark, medium_data, "labels").select("doc_id", "quality")
    edge_case_labels_df = create_small_dataframe(
        spark, [(None, 1), (5000, None), (5001, 0)] * 2, LABELS_SCHEMA
    )
    train_labels_df = labels_df.filter(col("doc_id") % 3 > 0).union(edge_case_labels_df)
    classified_df = classify_quality(
        add_conflicting_columns(corpus_df, "page", "score", "views"), train_labels_df
    )
    predictions = Counter(rows(classified_df, "doc_id", "score", "kept"))
    assert predictions.total() == corpus_df.count() and sorted(
        Counter(predictions.values()).items()
    ) == [(1, 1000), (2, len(edge_cases))]
    assert all(
        0 <= score <= 1 and is_kept == (score >= 0.5)
        for _, score, is_kept in predictions
    )
    scores = {doc_id: score for doc_id, score, _ in predictions}
    errors = np.array(
        [
            abs(scores[doc_id] - quality)
            for doc_id, quality in rows(labels_df)
            if doc_id % 3 == 0
        ]
    )
    assert (errors < 0.5).mean() > 0.96 and (errors**2).mean() < 0.03


def test_keeps_all_documents_without_labels_and_handles_empty_input(spark):
    empty_labels_df = create_small_dataframe(spark, [], LABELS_SCHEMA)
    assert rows(
        classify_quality(documents(spark, [(1, "text")]), empty_labels_df, []),
        "score",
        "kept",
    ) == [(0.5, True)]
    assert rows(classify_quality(documents(spark, []), empty_labels_df)) == []


def test_score_is_independent_of_batch_size_and_row_position():
    rng = np.random.default_rng(0)
    for _ in range(50):
        scorer, row = Scorer(rng.normal(size=209), 0.3), rng.random(209, np.float32)
        assert (
            len(
                {
                    score
                    for batch_size in range(1, 8)
                    for score in scorer(np.tile(row, (batch_size, 1)))
                }
            )
            == 1
        )


def test_duplicate_documents_yield_one_pseudo_label_per_round(spark):
    doc_types = [("ta ne", "library"), ("ri so", "farm")]
    records = [
        (n, generate_text(n, 60, syllables), "en", source)
        for n, (syllables, source) in enumerate(doc_types * 60)
    ]
    duplicates = [(1000 + n, *records[0][1:]) for n in range(300)]
    labels_df = create_small_dataframe(
        spark, [(n, 1 - n % 2) for n in range(len(records))], LABELS_SCHEMA
    )
    model = co_train(
        checkpoint_and_cleanup(
            extract_feature_views(documents(spark, records + duplicates), ["source"])
        ),
        labels_df,
        rounds=1,
    )
    assert set(model.n_pseudo_labels.values()) == {1}
