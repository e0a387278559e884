"""Tests that closed syncmers match their definition and are context-independent."""

import pytest
from pyspark.sql.functions import col

from cubeloom.llm.fingerprints import (
    closed_syncmers,
    add_fingerprints,
    likeness,
    matching_positions,
)
from cubeloom.sources.scratch import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, words
from tests.support import get_physical_plan, collect_sorted_rows


def compared(spark, pairs: list[tuple], compare_fn) -> list:
    pairs_df = create_local_dataframe(spark, pairs, "first string, second string")
    anchors = (closed_syncmers(col(name)) for name in pairs_df.columns)
    return [value for (value,) in pairs_df.select(compare_fn(*anchors)).collect()]


@pytest.mark.parametrize(("k", "s"), [(5, 2), (8, 1), (3, 1), (3, 2)])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, rng, k, s):
    tokens = rng.choices(words(rng, 6), k=300)
    smers = [(tokens[pos : pos + s],) for pos in range(len(tokens) - s + 1)]
    hash_expr = "xxhash64(transform(smer, word -> xxhash64(word)))"
    smer_hashes = (
        create_local_dataframe(spark, smers, "smer array<string>")
        .selectExpr(hash_expr)
        .collect()
    )
    windows = [smer_hashes[pos : pos + k - s + 1] for pos in range(len(tokens) - k + 1)]
    expected = [
        pos
        for pos, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]

    [(anchors,)] = collect_sorted_rows(
        add_fingerprints(documents(spark, {1: " ".join(tokens)}), k, s), "anchors"
    )
    assert [anchor.position for anchor in anchors] == expected
    kmers = [tuple(tokens[pos : pos + k]) for pos in expected]
    hashes = [anchor.hash for anchor in anchors]
    assert (
        len(set(kmers)) == len(set(hashes)) == len(set(zip(kmers, hashes, strict=True)))
    )


def test_locates_copied_passage_in_any_context(spark, rng):
    passages = [generate_prose(rng, 7) for _ in range(30)]
    pairs = [
        (f"{generate_prose(rng, 40)} {text}", f"{generate_prose(rng, 9)} {text} end")
        for text in passages
    ]
    for matches in compared(spark, pairs, matching_positions):
        assert {match.first - match.second for match in matches} == {40 - 9}


def test_fingerprint_similarity(spark, rng):
    base_text = generate_prose(rng, 400)
    cjk_text = "".join(map(chr, rng.sample(range(0x4E00, 0x9000), 200)))
    pairs = [
        (base_text, base_text.upper().replace(" ", "\n ")),
        (None, " "),
        (base_text, generate_prose(rng, 400)),
        ("two words", ""),
        (
            f"{base_text} {generate_prose(rng, 200)}",
            f"{base_text} {generate_prose(rng, 200)}",
        ),
        (cjk_text, cjk_text[:100]),
    ]
    approx_half = pytest.approx(0.5, abs=0.08)
    assert compared(spark, pairs, likeness) == [1, 1, 0, 0, approx_half, approx_half]


def test_handles_edge_case_rows_without_python_udfs_or_shuffles(spark, rng):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, generate_prose(rng, 100_000)]))
    docs = documents(spark, texts, "anchors").coalesce(2)
    counts_df = add_fingerprints(docs).selectExpr("doc_id", "size(anchors)")
    *edge_case_counts, long_text_count = (
        count for _, count in collect_sorted_rows(counts_df)
    )
    assert edge_case_counts == [
        int(bool(text and text.strip())) for text in EDGE_CASE_TEXTS
    ]
    assert long_text_count == pytest.approx(50_000, rel=0.03)
    assert not any(
        keyword in get_physical_plan(counts_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )
    assert add_fingerprints(docs.limit(0)).isEmpty()
