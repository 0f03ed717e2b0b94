import zlib

import numpy as np
import pytest

from reelstats.llm import quality, queries
from reelstats.llm.corpus import read_trusted_doc_ids
from reelstats.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_corpus_df,
    make_random_text,
    stored,
)


@pytest.mark.parametrize("share", [0.3, 0.6, 0.85])
def test_detects_negatives_without_negative_labels(share):
    rng = np.random.default_rng(0)
    positives, unlabelled = rng.normal(0, 0.05, (2, 3000, 20)).astype(np.float32)
    is_positive = np.arange(3000) < share * 3000
    unlabelled[~is_positive, 0] += 0.5

    prior = quality.estimate_prior(positives, unlabelled)
    assert share - 0.06 < prior <= share + 0.01
    weights, bias = quality.minimise_risk(positives, unlabelled, prior)
    assert np.mean((unlabelled @ weights + bias > 0) == is_positive) > 0.98


def test_estimated_negative_class_risk_is_non_negative():
    positives, unlabelled = np.random.default_rng(0).normal(0, 0.05, (2, 40, 200))
    weights, bias = quality.minimise_risk(positives, unlabelled, 0.8)
    positive_loss, unlabelled_loss = np.logaddexp(
        0, np.stack([positives, unlabelled]) @ weights + bias
    ).mean(axis=1)
    assert unlabelled_loss - 0.8 * positive_loss > -0.02


def test_scores_edge_cases_and_drops_low_quality_documents(spark):
    clean_rows = [(doc_id, make_random_text(doc_id, 80)) for doc_id in range(200)]
    low_quality_rows = [
        (doc_id, make_random_text(doc_id, 80).replace(" ", " 404 >> "))
        for doc_id in range(200, 260)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 300),
        (None, make_random_text(0, 80)),
        clean_rows[0],
        (400, make_random_text(1, 100_000)),
    ]
    edge_case_rows.append((401, make_random_text(2, 500) + " 404 >>" * 50_000))
    docs_df = make_corpus_df(spark, clean_rows + low_quality_rows + edge_case_rows)
    trusted_df = create_local_df(
        spark, [(doc_id,) for doc_id in [*range(80), 0, None, 999]], "doc_id long"
    )

    model = quality.fit_quality_model(docs_df, trusted_df, sample_rows=250)
    scores = quality.score_documents(docs_df, model).collect()
    assert len(scores) == len(clean_rows + low_quality_rows + edge_case_rows) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert (
        dict(scores)[None] == dict(scores)[0] and dict(scores)[300] == dict(scores)[301]
    )

    filtered_df = quality.filter_by_quality(docs_df, model)
    retained_ids = {row.doc_id for row in filtered_df.collect()}
    assert retained_ids >= {*range(200), 400} and not retained_ids & {
        *range(200, 260),
        401,
    }
    assert_extra_columns_preserved(filtered_df)


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_scores_default_to_one_half_without_training_examples(spark, rows):
    docs_df = make_corpus_df(spark, rows)
    model = quality.fit_quality_model(docs_df, docs_df.limit(0))
    assert quality.score_documents(docs_df, model).collect() == [
        (doc_id, 0.5) for doc_id, _ in rows
    ]


def test_predicts_held_out_labels_without_leakage(spark, medium_dir):
    labels = stored(medium_dir, "labels")
    actual = queries.quality_scores(spark, medium_dir).collect()
    assert len(actual) == len(stored(medium_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    trusted_rows = read_trusted_doc_ids(spark, medium_dir).collect()
    assert all(zlib.crc32(b"%d" % row.doc_id) % 5 for row in trusted_rows)

    held_out_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    for label, min_recall in [(0, 0.85), (1, 0.98)]:
        predictions = [
            row.predicted
            for row in held_out_rows
            if labels[row.doc_id]["quality"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
