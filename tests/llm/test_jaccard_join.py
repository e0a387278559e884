"""Tests the grouped prefix join's connected components against an all-pairs comparison."""

import pytest

from cubeloom.llm import linking
from cubeloom.llm.jaccard_join import jaccard_components
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    load_generated_texts,
    assign_random_ids,
    generate_prose,
    words,
)
from tests.support import collect_sorted_rows


def test_matches_brute_force_on_duplicates_chains_ties_and_edge_cases(
    spark, rng, test_data
):
    base_text = generate_prose(rng, 120)
    long_text = generate_prose(rng, 30_000)
    chain_words = words(rng, 200)
    threshold_words = words(rng, 44)
    texts = [
        *EDGE_CASE_TEXTS,
        *load_generated_texts(test_data).values(),
        *[base_text] * 50,
        *(edited(rng, base_text, rng.randint(1, 6)) for _ in range(150)),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)),
        *(
            " ".join(threshold_words),
            " ".join(threshold_words[:34]),
            " ".join(threshold_words[11:]),
        ),
        *(
            long_text,
            edited(rng, long_text, 20),
            base_text.upper(),
            "a b c",
            "a  B\tc\n",
            "a b",
        ),
    ]
    texts = assign_random_ids(rng, texts)
    docs = documents(
        spark, texts, "size", "block", "digest", "component_id", "n_shingles"
    )
    assert collect_sorted_rows(
        jaccard_components(docs)
    ) == brute_force.find_jaccard_components(texts)


@pytest.mark.parametrize("affordable_pairs", [0, 10**9])
def test_finds_edges_missed_by_pivots(spark, rng, monkeypatch, affordable_pairs):
    """A small vocabulary gives long posting lists of dissimilar texts, so later passes find most edges."""
    monkeypatch.setattr(linking, "_AFFORDABLE_PAIRS", affordable_pairs)
    monkeypatch.setattr(linking, "_TILE", 16)
    vocabulary = words(rng, 22)
    texts = assign_random_ids(
        rng, [" ".join(rng.sample(vocabulary, rng.randint(4, 9))) for _ in range(400)]
    )
    expected = brute_force.find_jaccard_components(texts, width=1, percent=65)
    assert 50 < len({component for *_, component in expected}) < 350
    assert (
        collect_sorted_rows(
            jaccard_components(documents(spark, texts), width=1, percent=65)
        )
        == expected
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_corpus_without_words(spark, texts):
    assert collect_sorted_rows(jaccard_components(documents(spark, texts))) == [
        (doc_id, 0, doc_id) for doc_id in texts
    ]
