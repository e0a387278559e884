"""Paragraph-level deduplication using MinHash LSH.

Paragraphs whose signatures match in a band are joined, verified by exact Jaccard similarity and
clustered into connected components. In each component, the document with the lowest id keeps its
paragraphs.

Corpus-wide shingle counts drive two preprocessing steps. First, a paragraph with too many shingles
unique to its document cannot reach the threshold, so no signature is computed for it. Second, the
similarity of a passage pasted into the middle of a paragraph would be diluted by the surrounding
words, so paragraphs are also split at the boundaries of long runs of shared shingles, and the
resulting segments become candidates too.

Two copies of a passage may be split differently: their line breaks may differ, and adjacent words
may be shared with other documents. Exact duplicates are therefore also detected independently of
paragraph boundaries, by hashing every sliding window of words in those runs and finding the lowest
document id for each hash.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from cubeloom.llm.arrays import (
    flatten_bytes,
    list_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
    find_runs,
    sliding_min,
    struct_array,
)
from cubeloom.llm.counting import CountLookup, partition_into_blocks, with_corpus_counts
from cubeloom.llm.linking import (
    SKETCH_TYPE,
    deduplicate_sets,
    set_digests,
    set_sketches,
    similar_components,
)
from cubeloom.llm.shuffles import salted_lookup, checkpoint_and_release_shuffles
from cubeloom.llm.words import Words, shingles, split_words, word_bounds
from cubeloom.sources.scratch import run_with_scratch_cleanup

# Each row is either a MinHashed paragraph or a shared run with only its span and ``windows``.
_PARAGRAPH_SCHEMA = f"""
    doc_id long, start long, end long, digest binary, size long, typicality float,
    tokens array<long>, sketch {SKETCH_TYPE}, keys array<long>, windows array<long>
"""
# Nested passages can total many times the block size, so hash them in chunks of this many words.
_WORDS_PER_CHUNK = 1 << 20


def remove_repeated_paragraphs(
    docs: DataFrame,
    min_words: int = 50,
    width: int = 5,
    percent: int = 75,
    recall: float = 0.995,
) -> DataFrame:
    """Remove passages from ``text`` that have a near-duplicate in a document with a lower id.

    Each line is a paragraph. It is a candidate if it has at least ``min_words`` words or belongs
    to a shared passage of that length, so short boilerplate is kept. Paragraphs from different
    documents are linked if their ``width``-word shingle sets have a Jaccard similarity of at least
    ``percent`` percent. A pair exactly at the threshold is found with probability ``recall``, and
    identical paragraphs are always found. Adjacent duplicates are merged, then removed if they
    total at least ``percent`` percent of ``min_words``.

    Any ``min_words`` consecutive words that also appear in a document with a lower ``doc_id`` are
    always removed, regardless of line breaks or context. They are compared by a 64-bit hash.

    Adds ``removed_spans`` (half-open word ranges in the original text) and ``n_removed_words``.
    All rows and other columns are preserved. Texts without duplicates, including null and empty
    texts, are unchanged, as are duplicates within a single document and rows with a null id. Rows
    with the same id are treated as one document and have the same spans removed.
    """
    if not 1 < width <= min_words or not 0 < percent <= 100:
        raise ValueError(
            "the width must be from 2 to min_words and the percent in (0, 100]"
        )
    hasher = _ParagraphHasher(
        min_words, width, percent, *tune_bands(percent / 100, recall)
    )
    spans = run_with_scratch_cleanup(
        lambda: checkpoint_and_release_shuffles(_find_duplicate_spans(docs, hasher))
    )
    min_span_words = math.ceil(min_words * percent / 100)

    @arrow_udf("text binary, spans array<struct<start: long, end: long>>")
    def remove_spans(texts: pa.Array, duplicate_spans: pa.Array) -> pa.Array:
        return _remove_duplicate_spans(texts, duplicate_spans, min_span_words)

    # Prevent Spark from evaluating the UDF twice when a downstream filter uses its result.
    remove_spans = remove_spans.asNondeterministic()
    affected_text = when(col("removed_spans").isNotNull(), col("text"))
    base_docs = docs.drop("removed_spans", "n_removed_words")
    return (
        base_docs.join(spans, "doc_id", "left")
        .withColumn("removed_spans", remove_spans(affected_text, "removed_spans"))
        .withColumn("text", expr("nvl(string(removed_spans.text), text)"))
        .withColumn("removed_spans", col("removed_spans.spans"))
        .withColumn(
            "n_removed_words",
            expr("aggregate(removed_spans, 0L, (n, s) -> n + s.end - s.start)"),
        )
    )


def tune_bands(
    similarity: float, recall: float, max_hashes: int = 64
) -> tuple[int, int]:
    """Return the LSH band count and rows per band that achieve ``recall`` at ``similarity``.

    Chooses the most rows per band that fit within ``max_hashes``, to minimize false positives.
    """
    if not 0 < recall < 1:
        raise ValueError("the recall must be in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - similarity**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")


@dataclass(frozen=True)
class _ParagraphHasher:
    """Extracts candidate paragraphs from a block of documents and computes their MinHash keys."""

    min_words: int
    width: int
    percent: int
    bands: int
    rows_per_band: int

    def keys_of(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes to count and their row indices."""
        words = split_words(block["text"])
        return shingles(
            words.hashes(), words.offsets[:-1], self._lengths(words), self.width
        )

    def paragraphs(self, block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        """Return paragraphs and segments with enough shared shingles, plus the shared runs."""
        words = split_words(block["text"])
        hashes = words.hashes()
        lengths = self._lengths(words)
        counts = lookup_counts(
            *shingles(hashes, words.offsets[:-1], lengths, self.width)
        )
        # Corpus frequency of the shingle starting at each word; 0 if unique to its document.
        frequency = np.zeros(len(hashes), int)
        shingle_starts = concat_ranges(
            words.offsets[:-1], np.maximum(lengths - self.width + 1, 0)
        )
        frequency[shingle_starts] = counts.total * (counts.elsewhere > 0)

        start, end = self._candidates(words, frequency)
        hashed_chunks = [
            self._linkable(block, words, hashes, frequency, start[chunk], end[chunk])
            for chunk in list(chunk_slices(end - start, _WORDS_PER_CHUNK)) or [slice(0)]
        ]
        shared_runs = self._shared_runs(block, words, hashes, frequency)
        return pa.concat_tables(
            [*hashed_chunks, shared_runs], promote_options="default"
        )

    def _shared_runs(
        self, block: pa.Table, words: Words, hashes: np.ndarray, frequency: np.ndarray
    ) -> pa.Table:
        """Find long runs of shared shingles and hash each ``min_words``-word sliding window."""
        window_starts = np.flatnonzero(
            sliding_min(frequency > 0, self.min_words - self.width + 1)
        )
        run_starts, n_windows = find_runs(window_starts - np.arange(len(window_starts)))
        start = window_starts[run_starts]
        length = n_windows - 1 + self.min_words
        windows, _ = shingles(hashes, start, length, self.min_words)
        return pa.table(
            {
                **_span_columns(block, words, start, start + length),
                "windows": list_array(windows.view(int), lengths_to_offsets(n_windows)),
            }
        )

    def _linkable(
        self,
        block: pa.Table,
        words: Words,
        hashes: np.ndarray,
        frequency: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> pa.Table:
        """Compute signatures for candidates with enough shared shingles to reach the threshold."""
        tokens, paragraph_ids = shingles(hashes, start, end - start, self.width)
        frequency = frequency[concat_ranges(start, np.bincount(paragraph_ids))]
        # Paragraphs shorter than one shingle have no corpus count, so treat them as shared.
        frequency[(end - start < self.width)[paragraph_ids]] = 2
        distinct = np.sort(
            np.unique(tokens + paragraph_ids.astype(np.uint64), return_index=True)[1]
        )
        size = np.bincount(paragraph_ids[distinct])
        n_shared = np.bincount(paragraph_ids[distinct], frequency[distinct] > 0).astype(
            int
        )
        can_match = 100 * n_shared >= self.percent * size
        distinct = distinct[can_match[paragraph_ids[distinct]]]

        return pa.table(
            {
                **_span_columns(block, words, start[can_match], end[can_match]),
                **self._signed(tokens[distinct], frequency[distinct], size[can_match]),
            }
        )

    def _lengths(self, words: Words) -> np.ndarray:
        return words.counts * (words.counts >= self.min_words)

    def _candidates(
        self, words: Words, frequency: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of candidate spans.

        Candidates are long lines with a shared shingle and lines that overlap a shared passage,
        the latter both in full and clipped to the passage.
        """
        line_breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A))
        line_offsets = np.union1d(line_breaks, words.offsets)
        has_shared_shingle = (
            np.diff(lengths_to_offsets(frequency > 0)[line_offsets]) > 0
        )
        long_lines = np.flatnonzero(
            (np.diff(line_offsets) >= self.min_words) & has_shared_shingle
        )
        start, end = self._passages(frequency)
        first_line = np.searchsorted(line_offsets, start, "right") - 1
        last_line = np.searchsorted(line_offsets, end) - 1
        merged_start, merged_end = merge_spans(first_line, last_line + 1)
        lines = np.append(
            long_lines, concat_ranges(merged_start, merged_end - merged_start)
        )
        packed_spans = [
            line_offsets[lines] << 32 | line_offsets[lines + 1],
            start << 32 | np.minimum(end, line_offsets[first_line + 1]),
            np.maximum(start, line_offsets[last_line]) << 32 | end,
        ]
        return np.divmod(np.unique(np.concatenate(packed_spans)), 1 << 32)

    def _passages(self, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find long runs of shared shingles and their nested runs of increasing frequency.

        Nested runs detect a passage inside a document that is itself fully duplicated. One extra
        occurrence is enough to distinguish it, so each run is split at its own minimum count.
        """
        min_frequency = sliding_min(frequency, self.min_words - self.width + 1)
        windows = np.flatnonzero(min_frequency)
        starts, ends = [windows[:0]], [windows[:0]]
        while len(windows):
            run_starts, run_lengths = find_runs(windows - np.arange(len(windows)))
            starts.append(windows[run_starts])
            ends.append(windows[run_starts] + run_lengths - 1 + self.min_words)
            counts = min_frequency[windows]
            windows = windows[
                counts > np.minimum.reduceat(counts, run_starts).repeat(run_lengths)
            ]
        return np.concatenate(starts), np.concatenate(ends)

    def _signed(
        self, tokens: np.ndarray, frequency: np.ndarray, size: np.ndarray
    ) -> dict:
        """Build the signature columns for sets of distinct tokens, with one LSH key per band."""
        offsets = lengths_to_offsets(size)
        is_shared = frequency > 0
        starts = offsets[:-1]
        shared_offsets = lengths_to_offsets(is_shared)[offsets]
        multipliers = (
            mix64(np.arange(1, 1 + self.bands * self.rows_per_band, dtype=np.uint64))
            | 1
        )
        keys = np.zeros((self.bands, len(size)), np.uint64)
        for row, multiplier in enumerate(multipliers):
            band = row // self.rows_per_band
            keys[band] = mix64(
                keys[band] + np.minimum.reduceat(tokens * multiplier, starts)
            )
        return {
            "digest": set_digests(tokens, size),
            "size": size,
            "typicality": (np.add.reduceat(np.log1p(frequency), starts) / size).astype(
                np.float32
            ),
            "tokens": list_array(tokens[is_shared].view(int), shared_offsets),
            "sketch": set_sketches(tokens[is_shared], np.diff(shared_offsets)),
            "keys": list_array(
                keys.T.ravel().view(int), self.bands * np.arange(len(offsets))
            ),
        }


def _span_columns(
    block: pa.Table, words: Words, start: np.ndarray, end: np.ndarray
) -> dict:
    """Convert block-level word spans to ``doc_id`` and document-relative ``start`` and ``end``."""
    row = np.searchsorted(words.offsets, start, "right") - 1
    return {
        "doc_id": block["doc_id"].take(row),
        "start": start - words.offsets[row],
        "end": end - words.offsets[row],
    }


def _find_duplicate_spans(docs: DataFrame, hasher: _ParagraphHasher) -> DataFrame:
    """Collect each document's spans with an exact or near-duplicate in a lower-id document."""
    blocks = partition_into_blocks(docs)
    candidates = checkpoint_and_release_shuffles(
        with_corpus_counts(blocks, hasher.keys_of, hasher.paragraphs, _PARAGRAPH_SCHEMA)
    )
    shared_runs = candidates.filter("size IS NULL").select("doc_id", "start", "windows")
    exact_duplicates = checkpoint_and_release_shuffles(
        _find_exact_duplicates(shared_runs, hasher.min_words, blocks.count)
    )
    near_duplicates = _find_near_duplicates(
        candidates.filter("size IS NOT NULL").drop("windows"), hasher.percent
    )
    return (
        near_duplicates.unionByName(exact_duplicates)
        .groupBy("doc_id")
        .agg(collect_list(array("start", "end")).alias("removed_spans"))
    )


def _find_exact_duplicates(
    shared_runs: DataFrame, min_words: int, n_blocks: int
) -> DataFrame:
    """Return spans of consecutive windows that also occur in a document with a lower id.

    Each window's minimum ``doc_id`` is sent only to that document's block; all other documents
    treat the window as a duplicate. This avoids joining a window to every document containing it,
    so it costs one row per task regardless of its frequency.
    """

    def find_block_duplicates(runs: pa.Table, first_seen: pa.Table) -> pa.Table:
        n_windows = pc.list_value_length(runs["windows"]).to_numpy()
        run_ids = parent_indices(n_windows)
        window_starts = concat_ranges(runs["start"].to_numpy(), n_windows)
        match_indices = pc.index_in(
            pc.list_flatten(runs["windows"]), first_seen["window"].combine_chunks()
        )
        is_duplicate = pc.not_equal(
            first_seen["doc_id"].take(match_indices), runs["doc_id"].take(run_ids)
        )
        duplicates = np.flatnonzero(is_duplicate.fill_null(True).to_numpy())
        span_offsets, lengths = find_runs(
            run_ids[duplicates], duplicates - np.arange(len(duplicates))
        )
        start = window_starts[duplicates[span_offsets]]
        return pa.table(
            {
                "doc_id": runs["doc_id"].take(run_ids[duplicates[span_offsets]]),
                "start": start,
                "end": start + lengths - 1 + min_words,
            }
        )

    def group_by_block(df: DataFrame) -> GroupedData:
        block = pmod(xxhash64("doc_id"), lit(n_blocks))
        return df.withColumn("block", block).groupBy("block")

    windows = shared_runs.select("doc_id", explode("windows").alias("window"))
    first_docs = windows.groupBy("window").agg(F.min("doc_id").alias("doc_id"))
    cogrouped = group_by_block(shared_runs).cogroup(group_by_block(first_docs))
    return cogrouped.applyInArrow(
        find_block_duplicates, "doc_id long, start long, end long"
    )


def _find_near_duplicates(paragraphs: DataFrame, percent: int) -> DataFrame:
    """Return the paragraphs whose connected component includes a document with a lower id."""

    def overlap_filter(first: Column, second: Column) -> Column:
        """Check that both sets have enough shared shingles to reach the threshold."""
        max_overlap = least(first.traits.n_shared, second.traits.n_shared).cast("long")
        return (100 + percent) * max_overlap >= percent * (
            first.traits.size + second.traits.size
        )

    sets = deduplicate_sets(paragraphs.drop("start", "end")).selectExpr(
        "*",
        "monotonically_increasing_id() AS id",
        "struct(size, size(tokens) AS n_shared) AS traits",
    )
    members = similar_components(
        checkpoint_and_release_shuffles(sets).withColumn("group", col("id")),
        overlap_filter,
        percent,
    )
    canonical_docs = members.groupBy("component").agg(
        F.min("first_doc").alias("keeper")
    )
    canonical_docs = salted_lookup(members, canonical_docs, "component", "id").select(
        "digest", "keeper"
    )
    spans = paragraphs.select("doc_id", "start", "end", "digest")
    return (
        salted_lookup(spans, canonical_docs, "digest", "doc_id")
        .filter("keeper < doc_id")
        .select("doc_id", "start", "end")
    )


def _remove_duplicate_spans(
    texts: pa.Array, duplicate_spans: pa.ListArray, min_span_words: int
) -> pa.StructArray:
    """Merge each text's duplicate spans and remove those of at least ``min_span_words`` words.

    Returns the cleaned text (null if nothing was removed) and the removed spans.
    """
    data, offsets = flatten_bytes(texts)
    cleaned_texts = [None] * len(texts)
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.diff(offsets)):
        text = data[offsets[row] : offsets[row + 1]]
        starts, ends = word_bounds(text, np.array([0, len(text)]))
        span_starts, span_ends = merge_spans(
            *duplicate_spans[row].values.flatten().to_numpy().reshape(-1, 2).T
        )
        merged = zip(
            span_starts.tolist(), span_ends.clip(max=len(starts)).tolist(), strict=True
        )
        spans[row] = [
            (start, end) for start, end in merged if end - start >= min_span_words
        ]
        if spans[row]:
            cleaned_texts[row] = _remove_word_spans(text, starts, ends, spans[row])
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return struct_array(
        text=pa.array(cleaned_texts, pa.binary()),
        spans=pa.array(spans, pa.list_(span_type)),
    )


def _remove_word_spans(
    text: np.ndarray, starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove each span and the whitespace on one side of it, without merging adjacent lines."""
    next_start = np.append(starts, len(text))
    previous_end = np.insert(ends, 0, 0)
    keep_mask = np.ones(len(text), bool)
    for start, end in spans:
        ends_line = (
            end == len(starts) or 0x0A in text[previous_end[end] : next_start[end]]
        )
        byte_offsets = previous_end if start and ends_line else next_start
        keep_mask[byte_offsets[start] : byte_offsets[end]] = False
    return text[keep_mask].tobytes()
