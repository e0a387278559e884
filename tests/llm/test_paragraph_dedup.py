"""Tests that duplicate passages are kept only in the first document and other text is preserved."""

import random

import pytest

from cubeloom.llm.paragraph_dedup import remove_repeated_paragraphs, tune_bands
from tests.llm.brute_force import repeated_words, shingle_set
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


def build_dedup_cases() -> dict[str, list[tuple[str | None, str | None]]]:
    """Map each case name to its (input text, expected text) pairs, in document order."""
    rng = random.Random(3)

    def make_unique_text() -> str:
        """Generate text with unique boundary words so it cannot extend an adjacent duplicate by chance."""
        marker = rng.randrange(10**9)
        return f"{marker} {generate_prose(rng, 68)} {marker}"

    def embed_passages(passages: list[str], separator: str) -> list[tuple[str, str]]:
        doc_parts = [
            (make_unique_text(), passage, make_unique_text()) for passage in passages
        ]
        later_pairs = [
            (separator.join(parts), separator.join(parts[::2]))
            for parts in doc_parts[1:]
        ]
        return [(separator.join(doc_parts[0]),) * 2, *later_pairs]

    def expect_unchanged(*texts: str | None) -> list[tuple]:
        return [(text, text) for text in texts]

    def build_copies_case(n_copies: int) -> list[tuple[str, str]]:
        first_pair, later_pair = embed_passages([generate_prose(rng, 60)] * 2, " ")
        return [first_pair, *[(first_pair[0], "")] * (n_copies - 1), later_pair]

    def build_edited_copies_case() -> list[tuple[str, str]]:
        """The first copy has no duplicate 50-word window; only its inner span resembles the earlier line."""
        head = generate_prose(rng, 30)
        tail = generate_prose(rng, 30)
        _, copy_pair, later_pair = embed_passages([f"{head} new {tail}"] * 3, " ")
        return [
            *expect_unchanged(f"{head} old {tail}"),
            copy_pair,
            *[(copy_pair[0], "")] * 3,
            later_pair,
        ]

    def build_overlapping_excerpts_case() -> list[tuple[str, str]]:
        source = words(rng, 180)
        prefix = make_unique_text()
        suffix = make_unique_text()
        head, overlap, tail = (" ".join(source[pos : pos + 60]) for pos in (0, 60, 120))
        second_pair = (
            f"{prefix} {overlap} {tail} {suffix}",
            f"{prefix} {tail} {suffix}",
        )
        return [
            *expect_unchanged(
                f"{make_unique_text()} {head} {overlap} {make_unique_text()}"
            ),
            second_pair,
            (" ".join(source), ""),
        ]

    def build_shared_neighbours_case() -> list[tuple[str, str]]:
        """Two other documents extend the duplicate span: leftward in one occurrence, rightward in the other."""
        passage = words(rng, 60)
        left = generate_prose(rng, 35)
        right = generate_prose(rng, 35)
        prefix = make_unique_text()
        full_text = " ".join(passage)
        head = " ".join(passage[:5])
        tail = " ".join(passage[-5:])
        earlier_texts = (
            f"{make_unique_text()} {left} {head}",
            f"{make_unique_text()} {tail} {right}",
            f"{make_unique_text()} {left} {full_text}",
        )
        return [
            *expect_unchanged(*earlier_texts),
            (f"{prefix} {full_text} {right}", f"{prefix} {right}"),
        ]

    def make_line_break_variants(passage: list[str], *positions: int) -> list[str]:
        return [
            f"{' '.join(passage[:pos])}\n{' '.join(passage[pos:])}" for pos in positions
        ]

    paragraph = generate_prose(rng, 120)
    footer = generate_prose(rng, 30)
    repeated_line = make_unique_text()
    long_line = generate_prose(rng, 40_000)
    short_lines, multiline_text = (
        "\n".join(generate_prose(rng, 3) for _ in range(30)) for _ in range(2)
    )
    (source_doc, _), later_pair = embed_passages([generate_prose(rng, 60)] * 2, " ")
    shared_prefix = generate_prose(rng, 40)
    return {
        "equal paragraphs": embed_passages([make_unique_text()] * 200, "\n"),
        "edited paragraphs": embed_passages(
            [edited(rng, paragraph, i % 3) for i in range(9)], "\n"
        ),
        "inside a paragraph": embed_passages([generate_prose(rng, 50)] * 3, " "),
        "across short lines": embed_passages([short_lines] * 2, " "),
        "inside a copied document": [
            (source_doc, source_doc),
            (source_doc, ""),
            later_pair,
        ],
        "whole copies": [
            (multiline_text, multiline_text),
            (multiline_text, ""),
            (long_line, long_line),
            (long_line, ""),
        ],
        "short boilerplate": expect_unchanged(
            *(f"{make_unique_text()}\n{footer}" for _ in range(3))
        ),
        "loosely alike": expect_unchanged(
            *(f"{shared_prefix} {generate_prose(rng, 40)}" for _ in range(2))
        ),
        "within one document": expect_unchanged(f"{repeated_line}\n{repeated_line}"),
        "odd texts": expect_unchanged(*EDGE_CASE_TEXTS),
        **{
            f"inside {n_copies} copies": build_copies_case(n_copies)
            for n_copies in (4, 7, 1000)
        },
        "edited inside copies": build_edited_copies_case(),
        "overlapping excerpts": build_overlapping_excerpts_case(),
        "shared neighbours": build_shared_neighbours_case(),
        "other line breaks": embed_passages(
            make_line_break_variants(words(rng, 50), 15, 35), " "
        ),
        "one word too short": expect_unchanged(
            *(text for text, _ in embed_passages([generate_prose(rng, 49)] * 2, " "))
        ),
    }


CASES = build_dedup_cases()


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list]:
    texts = dict(enumerate(text for case in CASES.values() for text, _ in case))
    docs = documents(
        spark, texts, "start", "digest", "block", "removed_spans", "n_removed_words"
    )
    rows = iter(
        sorted(remove_repeated_paragraphs(docs).collect(), key=lambda row: row.doc_id)
    )
    return {name: [next(rows) for _ in case] for name, case in CASES.items()}


@pytest.mark.parametrize("name", CASES)
def test_dedup_case_matches_expected_output(results, name):
    for row, (text, expected_text) in zip(results[name], CASES[name], strict=True):
        assert row.text == expected_text
        remaining_words = (text or "").encode().split()
        for start, end in reversed(row.removed_spans):
            del remaining_words[start:end]
        assert remaining_words == (expected_text or "").encode().split()
        assert row.n_removed_words == len((text or "").encode().split()) - len(
            remaining_words
        )
        assert row.digest == "extra"


def get_removed_word_positions(
    spark, texts: dict[int, str | None]
) -> dict[int, set[int]]:
    rows = remove_repeated_paragraphs(documents(spark, texts)).collect()
    return {
        row.doc_id: {pos for span in row.removed_spans for pos in range(*span)}
        for row in rows
    }


def test_removes_all_windows_seen_in_earlier_documents(spark, rng, test_data):
    source = words(rng, 6000)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        excerpt_words = source[start : start + rng.randint(30, 150)]
        return "".join(word + rng.choice(" " * 30 + "\n") for word in excerpt_words)

    excerpt_texts = [
        f"{sample_excerpt()}{generate_prose(rng, rng.randint(0, 20))} {sample_excerpt()}"
        for _ in range(100)
    ]
    texts = assign_random_ids(
        rng, [*excerpt_texts, *load_generated_texts(test_data).values()]
    )
    removed_positions = get_removed_word_positions(spark, texts)
    duplicate_positions = repeated_words(texts)
    assert any(duplicate_positions.values())
    assert [
        doc_id
        for doc_id in texts
        if duplicate_positions[doc_id] - removed_positions[doc_id]
    ] == []


def test_recall_and_precision_near_similarity_threshold(spark, rng):
    """LSH banding can miss a pair by chance, so recall is measured over many pairs; precision is exact."""
    originals = [generate_prose(rng, 120) for _ in range(1500)]
    variants = [edited(rng, text, 3 + i % 2) for i, text in enumerate(originals)]
    shingle_pairs = zip(
        map(shingle_set, originals), map(shingle_set, variants), strict=True
    )
    near_duplicate_ids = {
        (doc_id,)
        for doc_id, (a, b) in enumerate(shingle_pairs)
        if 4 * len(a & b) >= 3 * len(a | b)
    }
    docs = documents(spark, dict(enumerate(originals + variants, -len(originals))))
    removed_ids = set(
        collect_sorted_rows(
            remove_repeated_paragraphs(docs, 120).filter("text = ''"), "doc_id"
        )
    )
    assert removed_ids <= near_duplicate_ids
    assert len(removed_ids) >= 0.995 * len(near_duplicate_ids)


def test_handles_empty_table(spark):
    assert remove_repeated_paragraphs(documents(spark, {})).isEmpty()


@pytest.mark.parametrize(
    ("similarity", "recall"), [(0.75, 0.995), (0.5, 0.99), (0.9, 0.9999)]
)
def test_tune_bands_returns_minimum_bands_for_target_recall(similarity, recall):
    bands, rows = tune_bands(similarity, recall)
    assert (
        1 - (1 - similarity**rows) ** bands
        >= recall
        > 1 - (1 - similarity**rows) ** (bands - 1)
    )
