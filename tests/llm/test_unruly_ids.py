"""Tests how cross-document operators handle duplicate rows, duplicate IDs and null IDs."""

import random

import pytest

import corpus_pipeline
from cubeloom.llm.language_model import score_documents
from cubeloom.llm.paragraph_dedup import remove_repeated_paragraphs
from cubeloom.llm.quality import fit_quality_model, score_quality
from cubeloom.llm.suffix_dedup import remove_repeated_bytes
from cubeloom.sources.scratch import create_local_dataframe
from tests.llm.corpus import generate_prose
from tests.support import collect_sorted_rows

TEXT, OTHER = (generate_prose(random.Random(seed), 60) for seed in (1, 2))
ROWS = [
    (None, TEXT),
    (None, OTHER),
    (1, TEXT),
    (1, TEXT),
    (2, TEXT),
    (2, "reused id"),
    (3, OTHER),
]


@pytest.fixture
def docs(spark):
    return create_local_dataframe(spark, ROWS, "doc_id long, text string")


def test_near_dedup_handles_duplicate_and_null_ids(spark, docs):
    docs = docs.selectExpr(
        "*", "'en' AS lang", "'web' AS source", "length(text) AS n_chars"
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (3,),
    ]


def test_paragraph_dedup_handles_duplicate_and_null_ids(docs):
    removed_counts = collect_sorted_rows(
        remove_repeated_paragraphs(docs), "doc_id", "n_removed_words"
    )
    assert removed_counts == [
        (None, 0),
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 60),
        (3, 0),
    ]


def test_suffix_dedup_handles_duplicate_and_null_ids(docs):
    changed_df = remove_repeated_bytes(docs).filter("string(kept) <> text")
    assert collect_sorted_rows(changed_df, "doc_id", "kept") == [(2, b"")] * 2


def test_language_model_handles_duplicate_and_null_ids(docs):
    scored_df = score_documents(docs, passes=1).selectExpr("doc_id", "matches[3]")
    assert collect_sorted_rows(scored_df) == [(1, 58), (1, 58), (2, 0), (2, 58), (3, 0)]


def test_quality_scoring_handles_duplicate_and_null_ids(docs):
    scored_rows = collect_sorted_rows(
        score_quality(docs, fit_quality_model(docs, docs)), "text", "score"
    )
    assert (len(scored_rows), len(set(scored_rows))) == (len(ROWS), 3)
