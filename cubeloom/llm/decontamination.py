"""Detect benchmark contamination in documents using approximate string matching.

If an item occurs with at most k edits and is split into k + 1 segments, at least one segment
matches exactly. Each task therefore looks up its documents' word n-grams in a segment index and
computes the edit distance around every hit with Myers's bit-parallel algorithm. This finds every
match within the edit budget without shuffling the documents.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from cubeloom.llm.arrays import (
    list_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
    chunk_texts,
)
from cubeloom.llm.words import UNSPACED_SCRIPTS, hash_strings, shingles, split_words
from cubeloom.sources.scratch import materialize


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    min_words: int = 8,
    bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Add a ``leaks`` column with each matching item's ``item_id`` and minimum edit ``distance``.

    ``benchmark`` has the columns ``item_id`` and ``text``. An item matches if inserting, deleting
    or substituting at most ``error_percent`` of its words turns it into a span of the document,
    ignoring case and punctuation. Null items are skipped, as are items with fewer than
    ``min_words`` words, which would match clean text by chance. Items are deduplicated. Every
    row of ``docs`` is preserved, and null or empty text has no leaks.

    Items are broadcast to all executors, so a benchmark larger than ``bytes_per_pass`` is
    sharded across multiple passes over the documents.
    """
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError(
            "the error percent must be in [0, 100) and min_words at least 1"
        )
    items = benchmark.filter("text <> ''").selectExpr(
        "item_id", "make_valid_utf8(text) AS text"
    )
    items = items.distinct()
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    passes = math.ceil(n_bytes / bytes_per_pass)
    for pass_idx in range(passes):
        shard = items.filter(pmod(xxhash64("item_id", "text"), lit(passes)) == pass_idx)
        leaks_col = _leaks_column(shard, error_percent, min_words)
        if pass_idx:
            docs = materialize(docs)
            leaks_col = concat("leaks", leaks_col)
        docs = docs.withColumn("leaks", sort_array(leaks_col))
    return docs


def myers_distance(pattern: Sequence[Hashable], text: Iterable[Hashable]) -> int:
    """Return the minimum edit distance between a pattern and any span of a text (Myers, 1999).

    The current column of the distance matrix is stored as two bit vectors, marking the rows
    with a positive and a negative vertical delta.
    """
    symbol_masks = defaultdict(int)
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance


class _BenchmarkIndex(NamedTuple):
    """Word hashes and edit budgets of benchmark items, plus their segments sorted by hash."""

    words: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    piece_hashes: np.ndarray
    piece_items: np.ndarray
    piece_places: np.ndarray
    piece_widths: frozenset[int]
    is_used_slot: np.ndarray
    """Bitmap prefilter on the low hash bits, so that most n-grams skip the binary search."""

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each matching (text index, item index) pair."""
        words, offsets = _hash_normalized_words(texts)
        positions, segments = self._piece_hits(words)
        items = self.piece_items[segments]
        rows = np.searchsorted(offsets, positions, "right") - 1
        aligned_starts = positions - self.piece_places[segments]
        max_edits = self.budgets[items]
        item_lengths = self.offsets[items + 1] - self.offsets[items]
        # Merge overlapping candidate windows so they are verified once. Shifting each
        # (item, text) pair into its own range prevents merging across pairs.
        shift = (items * len(texts) + rows) * (len(words) + 1)
        starts, ends = merge_spans(
            shift + np.maximum(aligned_starts - max_edits, offsets[rows]),
            shift
            + np.minimum(aligned_starts + item_lengths + max_edits, offsets[rows + 1]),
        )
        matches = {}
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            pair_idx, pos = divmod(start, len(words) + 1)
            item, row = divmod(pair_idx, len(texts))
            pattern = self.words[self.offsets[item] : self.offsets[item + 1]]
            distance = myers_distance(
                pattern.tolist(), words[pos : pos + end - start].tolist()
            )
            if distance <= matches.get((row, item), self.budgets[item]):
                matches[row, item] = distance
        return matches

    def _piece_hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and segment index of every segment match."""
        ngrams, hits = words, [np.empty((2, 0), int)]
        for width in range(1, max(self.piece_widths, default=0) + 1):
            if width in self.piece_widths:
                slots = (ngrams & (len(self.is_used_slot) - 1)).view(int)
                positions = np.flatnonzero(self.is_used_slot[slots])
                starts = np.searchsorted(self.piece_hashes, ngrams[positions])
                hit_counts = (
                    np.searchsorted(self.piece_hashes, ngrams[positions], "right")
                    - starts
                )
                hits.append(
                    np.stack(
                        (
                            positions.repeat(hit_counts),
                            concat_ranges(starts, hit_counts),
                        )
                    )
                )
            ngrams = mix64(ngrams[:-1]) + words[width:]
        return tuple(np.hstack(hits))


def _leaks_column(items: DataFrame, error_percent: int, min_words: int) -> Column:
    """Build a column expression that matches ``text`` against one broadcast benchmark shard."""
    table = items.toArrow().combine_chunks()
    index = _build_index(table["text"].combine_chunks(), error_percent, min_words)
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        (table["item_id"].combine_chunks(), *index)
    )
    id_type = items.schema["item_id"].dataType.simpleString()

    @arrow_udf(f"array<struct<item_id: {id_type}, distance: int>>")
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids, *fields = broadcast_index.value
        for texts in (chunk for batch in batches for chunk in chunk_texts(batch)):
            matches = sorted(
                (*pair, edits)
                for pair, edits in _BenchmarkIndex(*fields).search(texts).items()
            )
            rows, item_indices, distances = np.array(matches, np.int32).reshape(-1, 3).T
            yield list_array(
                struct_array(item_id=item_ids.take(item_indices), distance=distances),
                np.searchsorted(rows, np.arange(len(texts) + 1)),
            )

    return find_leaks_udf(make_valid_utf8("text"))


def _build_index(
    texts: pa.Array, error_percent: int, min_words: int
) -> _BenchmarkIndex:
    words, offsets = _hash_normalized_words(texts)
    lengths = np.diff(offsets)
    max_edits = lengths * error_percent // 100
    n_segments = (max_edits + 1) * (lengths >= min_words)
    items = parent_indices(n_segments)
    segment_idx = concat_ranges(np.zeros_like(n_segments), n_segments)
    starts = lengths[items] * segment_idx // n_segments[items]
    widths = lengths[items] * (segment_idx + 1) // n_segments[items] - starts
    hashes, _ = shingles(words, offsets[items] + starts, widths, widths.max(initial=1))
    is_used_slot = np.zeros(32 << len(hashes).bit_length(), bool)
    is_used_slot[hashes & (len(is_used_slot) - 1)] = True
    order = np.argsort(hashes)
    segment_fields = (
        hashes[order],
        items[order],
        starts[order],
        frozenset(widths.tolist()),
    )
    return _BenchmarkIndex(words, offsets, max_edits, *segment_fields, is_used_slot)


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the lowercased, punctuation-stripped words, and each text's offset."""
    words = split_words(
        pc.replace_substring_regex(texts, f"[{UNSPACED_SCRIPTS}]", r" \0 ")
    )
    normalized = pc.utf8_lower(words.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(normalized))
    stripped = pc.replace_substring_regex(
        normalized.filter(has_non_alnum), r"[^\pL\pM\pN]+", ""
    )
    normalized = pc.replace_with_mask(normalized, has_non_alnum, stripped)
    is_word = (pc.binary_length(normalized).to_numpy() > 0)[words.ids]
    return (
        hash_strings(normalized)[words.ids[is_word]],
        lengths_to_offsets(is_word)[words.offsets],
    )
