"""Brute-force reference implementations of the corpus operators. Texts are keyed by ``doc_id``."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

Texts = dict[int, str | None]


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_jaccard_components(
    texts: Texts, width: int = 5, percent: int = 75
) -> list[tuple]:
    """Return each document's ID, shingle count and component, using all-pairs Jaccard similarity."""
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    edges = (
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if (overlap := len(x & y))
        and 100 * overlap >= percent * (len(x) + len(y) - overlap)
    )
    return sorted(
        (doc, len(shingles[doc]), root)
        for doc, root in find_connected_components(shingles, edges).items()
    )


def repeated_bytes(texts: Texts, length: int = 50) -> list[tuple]:
    """Remove byte windows that occur in an earlier document.

    Returns each document's ID, remaining bytes and removed spans.
    """
    seen, results = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                mask[i : i + length] = b"\1" * length
        seen.update(windows)
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, mask, strict=True) if not is_removed
        )
        results.append(
            (doc_id, remaining, [(run[0], run[-1] + 1) for run in removed_runs])
        )
    return results


def repeated_words(texts: Texts, length: int = 50) -> dict[int, set[int]]:
    """Return, per document, the word positions covered by a window seen in an earlier document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        starts = (i for i, window in enumerate(windows) if window in seen)
        results[doc_id] = {i for start in starts for i in range(start, start + length)}
        seen.update(windows)
    return results


def compute_backoff_scores(
    texts: Texts,
    order: int = 3,
    backoff: float = 0.4,
    counted: Iterable[int] | None = None,
) -> dict[int, float]:
    """Return each document's leave-one-out log10 score under a Stupid Backoff n-gram model.

    N-gram counts come from the documents in ``counted``, or from all documents by default.
    """

    def count_ngrams(words: list[bytes]) -> Counter:
        sizes = range(order + 1)
        ends = range(1, len(words) + 1)
        return Counter(
            tuple(words[end - n : end]) for end in ends for n in sizes if n <= end
        )

    counts_by_doc = {
        doc: count_ngrams(split_words(texts[doc]))
        for doc in (texts if counted is None else counted)
    }
    corpus_counts = Counter()
    for counts in counts_by_doc.values():
        corpus_counts.update(counts)

    def score_ngram(ngram: tuple, doc_counts: Counter) -> float:
        ngram_count, context_count = (
            corpus_counts[key] - doc_counts[key] for key in (ngram, ngram[:-1])
        )
        if ngram_count:
            return ngram_count / context_count
        return backoff * (
            score_ngram(ngram[1:], doc_counts)
            if ngram[1:]
            else 1 / max(context_count, 1)
        )

    def score_document(words: list[bytes], doc_counts: Counter) -> float:
        ngrams = (
            tuple(words[max(i + 1 - order, 0) : i + 1]) for i in range(len(words))
        )
        return sum(math.log10(score_ngram(ngram, doc_counts)) for ngram in ngrams)

    return {
        doc: score_document(split_words(text), counts_by_doc.get(doc, Counter()))
        for doc, text in texts.items()
    }


def compute_substring_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Evaluates every cell of the dynamic programming table.
    """
    column = list(range(len(pattern) + 1))
    min_distance = len(pattern)
    for symbol in text:
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (symbol != pattern_symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        min_distance = min(min_distance, column[-1])
    return min_distance
