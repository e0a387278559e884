"""Tests the quality classifier, trained on positive labels only and evaluated on held-out labels."""

import zlib

import numpy as np
import pytest

from cubeloom.llm.quality import fit_quality_model, non_negative_risk, score_quality
from cubeloom.llm.queries import quality_scores
from cubeloom.sources.scratch import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generated,
    generate_prose,
    words,
)
from tests.support import collect_sorted_rows


def test_negative_class_risk_is_clamped_at_zero():
    assert non_negative_risk(np.array(0.9), np.array(0.65), 0.5) == pytest.approx(
        0.05 + 0.2
    )
    assert non_negative_risk(np.array(0.9), np.array(0.25), 0.5) == pytest.approx(0.05)


def test_held_out_accuracy(spark, test_data):
    scored_by_id = {
        row.doc_id: row
        for row in quality_scores(spark, str(test_data / "sf0.1")).collect()
    }
    for doc_id, row in scored_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = generated(test_data, "labels", "sf0.1")
    held_out_labels = [row for row in labels if scored_by_id[row["doc_id"]].held_out]
    for quality in (0, 1):
        predictions = [
            scored_by_id[row["doc_id"]].predicted
            for row in held_out_labels
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.95 * len(predictions)


def test_estimates_prior_and_scores_edge_case_rows(spark, rng):
    clean_texts = [generate_prose(rng, rng.randint(40, 200)) for _ in range(600)]
    # Synthetic low-quality texts: all caps with exclamation marks, or a single repeated word.
    low_quality_texts = [
        generate_prose(rng, 80).upper().replace(" ", "! ") for _ in range(200)
    ]
    low_quality_texts += [" ".join(words(rng, 1) * 80) for _ in range(200)]
    docs = documents(
        spark,
        dict(enumerate([*clean_texts, *low_quality_texts, *EDGE_CASE_TEXTS])),
        "score",
        "is_trusted",
    )
    trusted_ids = [*range(0, 600, 3), 0, None, -5]
    model = fit_quality_model(
        docs,
        create_local_dataframe(
            spark, [(doc_id,) for doc_id in trusted_ids], "doc_id long"
        ),
    )
    assert model.prior == pytest.approx(0.6, abs=0.05)

    scores = np.array(
        collect_sorted_rows(score_quality(docs, model), "doc_id", "score")
    )[:, 1]
    assert (scores[:600] > 0.5).all() and (scores[600:1000] < 0.3).all()
    assert ((scores[1000:] >= 0) & (scores[1000:] <= 1)).all()
    assert len(set(scores[1000:1004])) == 1


@pytest.mark.parametrize("texts", [{}, {1: "some text", 2: None}])
def test_accepts_all_rows_when_no_documents_are_trusted(spark, texts):
    docs = documents(spark, texts)
    scored_df = score_quality(docs, fit_quality_model(docs, docs.limit(0)))
    assert collect_sorted_rows(scored_df, "score", "predicted") == [(0.5, 1)] * len(
        texts
    )
