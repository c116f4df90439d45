"""Quality classifier tests. The low-quality texts are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from meterworks.llm.frames import stored
from meterworks.llm.quality import (
    CoTrainingConfig,
    classify_quality,
    co_train,
    extract_document_features,
    score_documents,
)
from meterworks.llm.queries import read_table
from tests.llm.support import (
    make_corpus_df,
    filter_rows_with_id,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_holdout_predictions_are_accurate_and_calibrated(spark, data_dirs):
    docs_df, labels_df = (
        read_table(spark, data_dirs["small"], name) for name in ("documents", "labels")
    )
    is_holdout = col("doc_id") % 3 == 0
    scores_df = classify_quality(docs_df, labels_df.filter(~is_holdout))
    holdout_rows = scores_df.join(labels_df.filter(is_holdout), "doc_id").collect()
    assert scores_df.count() == docs_df.count()
    assert sum(row.keep == row.quality for row in holdout_rows) >= 0.98 * len(
        holdout_rows
    )
    assert sum((row.score - row.quality) ** 2 for row in holdout_rows) < 0.02 * len(
        holdout_rows
    )


def make_mixed_quality_corpus(spark, shouted: int):
    """Return features and labels for a corpus of clean and low-quality documents.

    Labelled low-quality documents are all uppercase. Unlabelled ones have `###` between words instead,
    and at most their first `shouted` characters are uppercased.
    """

    def make_row(doc_id: int) -> tuple:
        text = generate_text(doc_id, 60)
        if doc_id % 2:
            return doc_id, text, "library"
        noisy_text = (text[:shouted].upper() + text[shouted:]).replace(" ", " ### ")
        return doc_id, text.upper() if doc_id < 300 else noisy_text, "farm"

    rows = [
        *map(make_row, range(600)),
        (1000, generate_text(1000, 60).replace(" ", " ### "), None),
    ]
    features_df = stored(
        extract_document_features(
            table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
        )
    )
    return features_df, make_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(300)]
    )


def test_confident_content_view_errors_do_not_degrade_metadata_view(spark):
    features_df, labels_df = make_mixed_quality_corpus(spark, shouted=0)
    scores_df = score_documents(
        features_df.filter("doc_id < 600"),
        co_train(features_df, labels_df, CoTrainingConfig(rounds=2)),
    )
    assert all(
        abs(row.metadata_score - row.doc_id % 2) < 0.05 for row in scores_df.collect()
    )


def test_content_view_learns_unlabelled_noise_pattern_from_metadata_pseudo_labels(
    spark,
):
    features_df, labels_df = make_mixed_quality_corpus(spark, shouted=40)
    baseline_model, co_trained_model = (
        co_train(features_df, labels_df, CoTrainingConfig(rounds=rounds))
        for rounds in (0, 2)
    )
    null_source_df = features_df.filter("doc_id = 1000")
    assert (
        co_trained_model.content.pseudo_labels == 300
        and co_trained_model.metadata.pseudo_labels > 0
    )
    assert (
        score_documents(null_source_df, co_trained_model).first().score
        < 0.1
        < 0.5
        < score_documents(null_source_df, baseline_model).first().score
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 1), (None, 0), (10**15, None), (77, 0)]]
)
def test_keeps_all_non_blank_texts_without_negative_examples(spark, labels):
    rows = with_edge_case_rows(
        [generate_text(1, 20), generate_text(2, 50_000), generate_text(3, 20)]
    )
    scores_df = classify_quality(
        make_corpus_df(spark, rows),
        make_labels_df(spark, labels),
        CoTrainingConfig(rounds=1),
    )
    expected = [
        (doc_id, bool(text.strip())) for doc_id, text in filter_rows_with_id(rows)
    ]
    assert_same_rows(scores_df.select("doc_id", "keep"), expected)


def test_empty_corpus_returns_no_scores(spark):
    assert (
        classify_quality(
            make_corpus_df(spark, []),
            make_labels_df(spark, [(1, 0)]),
            CoTrainingConfig(rounds=1),
        ).collect()
        == []
    )
