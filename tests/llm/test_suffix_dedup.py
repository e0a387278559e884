"""Tests suffix arrays against a naive sort, and deduplication against a lookup of all earlier windows."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubeloom.llm.arrays import flatten_bytes
from cubeloom.llm.queries import repeated_byte_digests
from cubeloom.llm.suffix_array import suffix_arrays
from cubeloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    load_generated_texts,
    assign_random_ids,
    generate_prose,
)
from tests.support import collect_sorted_rows

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"])
).map(b"".join)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(repetitive_bytes | st.binary(), min_size=1))
def test_suffix_arrays_match_sorted_suffixes(texts):
    data, offsets = flatten_bytes(pa.array(texts))
    assert suffix_arrays(data, offsets).tolist() == [
        offset + start
        for text, offset in zip(texts, offsets, strict=False)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"hot_anchor": 3, "segments_per_array": 1}, {"length": 8}, {"length": 21}],
)
def test_matches_brute_force_on_edge_case_and_repetitive_texts(spark, rng, options):
    base_text = generate_prose(rng, 300)
    boilerplate = generate_prose(rng, 12)
    window_text = rng.randbytes(25).hex()
    texts = [
        *EDGE_CASE_TEXTS,
        *(edited(rng, base_text, rng.randrange(8)) for _ in range(30)),
        *(
            f"{generate_prose(rng, 9)} {boilerplate} {generate_prose(rng, 9)}"
            for _ in range(60)
        ),
        *("".join(rng.choices("ab", (9, 1), k=300)) for _ in range(20)),
        *(
            window_text,
            f"<{window_text}>",
            f"[{window_text[:-1]}]",
            window_text[:25],
            window_text[25:],
        ),
        *(
            "x" * 60,
            "xy" * 5000,
            "yx" * 30,
            "é" * 40 + "è",
            "é" * 40 + "ê",
            base_text * 40,
        ),
    ]
    texts = assign_random_ids(rng, texts)
    docs = documents(spark, texts, "kept", "removed_spans", "start", "block")
    result_df = remove_repeated_bytes(docs, **options)
    expected = brute_force.repeated_bytes(texts, options.get("length", 50))
    assert collect_sorted_rows(result_df, "doc_id", "kept", "removed_spans") == expected


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "short", 3: "short"}])
def test_handles_corpus_without_full_length_window(spark, texts):
    result_df = remove_repeated_bytes(documents(spark, texts))
    assert collect_sorted_rows(
        result_df, "doc_id", "kept", "removed_spans"
    ) == brute_force.repeated_bytes(texts)


def test_digests_match_brute_force_on_generated_corpus(spark, test_data):
    texts = load_generated_texts(test_data, "sf0.01")
    expected = []
    for doc_id, retained_bytes, spans in brute_force.repeated_bytes(texts):
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append((doc_id, size, size - len(retained_bytes), len(spans), digest))
    assert (
        collect_sorted_rows(repeated_byte_digests(spark, str(test_data / "sf0.01")))
        == expected
    )
