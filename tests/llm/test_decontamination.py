"""Tests leak detection against brute-force edit distance. All benchmark items are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubeloom.llm.decontamination import find_leaks, myers_distance
from cubeloom.llm.queries import benchmark_leaks
from cubeloom.sources.scratch import create_local_dataframe
from tests.llm.brute_force import compute_substring_distance
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generated,
    load_generated_texts,
    generate_prose,
    words,
)
from tests.support import get_physical_plan, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", max_size=90), st.text("abc", max_size=90))
def test_myers_distance_matches_brute_force(pattern, text):
    assert myers_distance(pattern, text) == compute_substring_distance(pattern, text)


@pytest.mark.parametrize("bytes_per_pass", [10**6, 300])
def test_finds_items_within_edit_distance_threshold(spark, rng, bytes_per_pass):
    vocabulary = words(rng, 12)
    items = [rng.choices(vocabulary, k=size) for size in (8, 10, 14, 20, 33)]

    def make_noisy_copy(item: list[str]) -> list[str]:
        item = list(item)
        for _ in range(rng.randrange(len(item) // 3 + 1)):
            pos = rng.randrange(len(item))
            item[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        return [*rng.choices(vocabulary, k=rng.randrange(3)), *item]

    texts = {
        doc_id: make_noisy_copy(rng.choice(items)) + make_noisy_copy(rng.choice(items))
        for doc_id in range(200)
    }
    docs = documents(spark, {doc_id: " ".join(text) for doc_id, text in texts.items()})
    benchmark_df = create_local_dataframe(
        spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )

    def get_expected_leaks(text: list[str]) -> list[tuple[int, int]]:
        distances = enumerate(compute_substring_distance(item, text) for item in items)
        return [
            (item_id, edits)
            for item_id, edits in distances
            if edits <= len(items[item_id]) // 5
        ]

    leaks_df = find_leaks(docs, benchmark_df, bytes_per_pass=bytes_per_pass)
    assert collect_sorted_rows(leaks_df, "doc_id", "leaks") == [
        (doc_id, get_expected_leaks(text)) for doc_id, text in texts.items()
    ]


def test_handles_edge_case_rows(spark, rng):
    question = "Which river flows through the old town of Évora?"
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E14)))
    items = [
        (1, question),
        (1, question),
        (None, cjk_text),
        *enumerate([None, "", "one", "?"], 3),
    ]
    benchmark_df = create_local_dataframe(spark, items, ITEM_SCHEMA)
    overlap_cases = {
        -1: (
            f"{generate_prose(rng, 50_000)} -- {question.upper().replace(' ', ', ')}",
            [(1, 0)],
        ),
        -2: (f"前{cjk_text[:9]}{cjk_text[10:]}後", [(None, 1)]),
        -3: (question[:24], []),
        -4: (question[24:], []),
    }
    cases = overlap_cases | {
        doc_id: (text, []) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    docs = documents(
        spark, {doc_id: text for doc_id, (text, _) in cases.items()}, "leaks", "item_id"
    )
    leaks_df = find_leaks(docs.coalesce(1), benchmark_df)
    assert collect_sorted_rows(leaks_df, "doc_id", "leaks") == [
        (doc_id, cases[doc_id][1]) for doc_id in sorted(cases)
    ]
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert find_leaks(docs, benchmark_df.limit(0)).filter(
        "size(leaks) = 0"
    ).count() == len(cases)
    assert find_leaks(docs.limit(0), benchmark_df).isEmpty()


def test_finds_leaks_in_generated_corpus(spark, test_data):
    items = [row["text"] for row in generated(test_data, "benchmark")]
    texts = load_generated_texts(test_data, "sf0.01")
    exact_match_ids = {
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    }
    leaks_df = benchmark_leaks(spark, str(test_data / "sf0.01"))
    flagged_ids = set(collect_sorted_rows(leaks_df.filter("contaminated"), "doc_id"))
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert len(flagged_ids) <= 1.2 * len(exact_match_ids)
