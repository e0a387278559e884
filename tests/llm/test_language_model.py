"""Tests language model scores against a counter-based Stupid Backoff reference implementation."""

import math

import pytest
from pyspark.sql.functions import col, when

from cubeloom.llm.language_model import score_documents
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_generated_texts,
    assign_random_ids,
)
from tests.support import collect_sorted_rows


def test_score_matches_manual_calculation(spark):
    docs = documents(spark, {1: "a b c x b", 2: "A b c", 3: "a b d"})
    row = score_documents(docs).filter("doc_id = 1").first()
    expected_score = (2 / 6) * (2 / 2) * (1 / 2) * (0.4**3 / 6) * (0.4**2 * 2 / 6)
    assert row.log10_score == pytest.approx(math.log10(expected_score))
    assert row.perplexity == pytest.approx(expected_score ** (-1 / 5))
    assert (row.n_words, row.matches) == (5, [1, 2, 1, 1])


@pytest.mark.parametrize(
    ("order", "passes", "learns_from_all"), [(3, 2, True), (5, 1, False)]
)
def test_matches_brute_force_on_generated_and_edge_case_texts(
    spark, rng, test_data, order, passes, learns_from_all
):
    texts = assign_random_ids(
        rng,
        [*load_generated_texts(test_data).values(), *EDGE_CASE_TEXTS, "the " * 70_000],
    )
    docs = documents(spark, texts, "block", "is_counted", "n_words", "perplexity")
    training_filter = None if learns_from_all else when(col("doc_id") > 0, True)
    training_ids = [doc_id for doc_id in texts if learns_from_all or doc_id > 0]
    scored_rows = score_documents(
        docs, order, learn_from=training_filter, passes=passes
    ).collect()
    expected = brute_force.compute_backoff_scores(texts, order, counted=training_ids)
    assert {row.doc_id: row.log10_score for row in scored_rows} == pytest.approx(
        expected
    )
    assert all((row.perplexity is None) == (row.n_words == 0) for row in scored_rows)


@pytest.mark.parametrize("texts", [{}, {1: None}, {1: "all alone"}])
def test_handles_corpus_without_training_data(spark, texts):
    scored_df = score_documents(documents(spark, texts), order=1, passes=1)
    expected = brute_force.compute_backoff_scores(texts, order=1)
    assert dict(
        collect_sorted_rows(scored_df, "doc_id", "log10_score")
    ) == pytest.approx(expected)
