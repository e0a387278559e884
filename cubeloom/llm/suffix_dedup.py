"""Exact substring deduplication across documents using suffix arrays.

A corpus-wide suffix array is too large for one task, so the corpus is partitioned to co-locate
identical substrings. Each window of ``length`` bytes has an anchor (a minimizer): the minimum
hash of its shorter substrings. Consecutive windows with the same anchor form a segment. Segments
whose anchor occurs in no other document cannot contain duplicates and are skipped. The rest are
shuffled by anchor, and each anchor gets a suffix array in which identical windows are adjacent.

Anchors only control partitioning; duplicates are identified by comparing bytes. Identical texts
and identical segments are searched only once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    octet_length,
    sha2,
    struct,
    unhex,
)

from cubeloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
    find_runs,
    runs_from_start_mask,
    sliding_min,
    struct_array,
)
from cubeloom.llm.counting import CountLookup, partition_into_blocks, with_corpus_counts
from cubeloom.llm.shuffles import salted_lookup, checkpoint_and_release_shuffles
from cubeloom.llm.suffix_array import suffix_arrays

_SEGMENT_SCHEMA = (
    "doc_id long, start int, end int, anchor long, bytes binary, shard int"
)
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 19
_SPLIT_BATCH_SIZE = 1 << 18


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    hot_anchor: int = 10_000,
    segments_per_array: int = 8,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Matching uses the original UTF-8 bytes; matches may overlap but never span documents. Adds
    ``kept``, the remaining bytes (which may split a multibyte character), and ``removed_spans``,
    the maximal half-open ranges removed. All rows and other columns are preserved. Identical
    texts are emptied except for the first, unless they are shorter than ``length``. Null text is
    treated as empty, and duplicates within a document are retained. Rows with the same id count
    as one document and have the same spans removed. Nothing is removed from rows with a null id.

    The last two parameters only affect performance. An anchor with more than ``hot_anchor``
    segments would overload a task, and one with more than ``segments_per_array`` distinct
    segments slows down suffix sorting, so their windows are rekeyed by a hash of the full window.
    """
    if length < 8:
        raise ValueError("the length must be at least 8 bytes")
    exact_duplicates = checkpoint_and_release_shuffles(
        _duplicate_document_spans(docs, length)
    )
    # Empty marker rows tell each block which duplicates to skip, avoiding a second text shuffle.
    skip_markers = exact_duplicates.selectExpr(
        "doc_id", "'' AS text", "false AS is_text"
    )
    blocks = partition_into_blocks(
        skip_markers.union(docs.selectExpr("doc_id", "text", "true")), col("is_text")
    )
    search = _DuplicateSearch(length, blocks.count, hot_anchor, segments_per_array)
    spans = checkpoint_and_release_shuffles(
        with_corpus_counts(
            blocks, search.anchors, search.shared_segments, _SEGMENT_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: search.repeats(shard), "doc_id long, start int, end int"
        )
        .unionByName(exact_duplicates)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("removed_spans"))
    )

    @arrow_udf("kept binary, spans array<struct<start: long, end: long>>")
    def remove_spans(texts: pa.Array, duplicate_spans: pa.Array) -> pa.Array:
        return _remove_duplicate_spans(texts, duplicate_spans)

    return (
        docs.drop("kept", "removed_spans")
        .join(spans, "doc_id", "left")
        .withColumn("kept", remove_spans("text", "removed_spans"))
        .withColumns({"removed_spans": col("kept.spans"), "kept": col("kept.kept")})
    )


def _duplicate_document_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return full-text spans for exact duplicates, so only the first occurrence is searched."""
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = docs.select("doc_id", octet_length("text").alias("end"), digest)
    digests = checkpoint_and_release_shuffles(digests.filter(col("end") >= length))
    first_docs = digests.groupBy("digest").agg(
        expr("min(doc_id) AS first"), expr("count(*) AS n")
    )
    duplicates = salted_lookup(
        digests, first_docs.filter("n > 1"), "digest", "doc_id"
    ).filter("first < doc_id")
    return duplicates.selectExpr("doc_id", "0 AS start", "end")


def _bytes_to_search(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    is_duplicate = pc.is_in(
        block["doc_id"], block["doc_id"].filter(pc.invert(block["is_counted"]))
    )
    return flatten_bytes(pc.if_else(is_duplicate, "", block["text"]))


@dataclass(frozen=True)
class _DuplicateSearch:
    """Executor-side search steps. A segment with null ``bytes`` is a known duplicate span."""

    length: int
    n_shards: int
    hot_anchor: int
    segments_per_array: int

    def anchors(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor and row index of each segment in a block."""
        return self._segments(*_bytes_to_search(block))[:2]

    def shared_segments(self, block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        """Return segments whose anchor also occurs in another document, each assigned a shard."""
        data, offsets = _bytes_to_search(block)
        anchors, rows, starts, sizes = self._segments(data, offsets)
        counts = lookup_counts(anchors, rows)
        shared = np.flatnonzero(counts.elsewhere)
        rows = rows[shared]
        starts = starts[shared]
        sizes = sizes[shared]
        segments = _segment_table(
            block["doc_id"].take(rows),
            starts - offsets[rows],
            anchors[shared],
            _gather_slices(data, starts, sizes),
        )
        is_hot = counts.total[shared] > self.hot_anchor
        regular_segments, duplicates = _deduplicate_segments(segments.filter(~is_hot))
        hot_segments, hot_duplicates = _deduplicate_segments(segments.filter(is_hot))
        windows, duplicate_windows = self._single_windows(hot_segments)
        duplicates = _merge_document_spans(
            pa.concat_tables([duplicates, hot_duplicates, duplicate_windows])
        )
        doc_id_hashes = mix64(duplicates["doc_id"].to_numpy().view(np.uint64)).view(int)
        parts = [
            regular_segments,
            windows,
            duplicates.append_column("anchor", pa.array(doc_id_hashes)),
        ]
        segments = pa.concat_tables(parts, promote_options="default")
        shards = segments["anchor"].to_numpy() % self.n_shards
        return segments.append_column("shard", pa.array(shards, pa.int32()))

    def repeats(self, shard: pa.Table) -> pa.Table:
        """Return the spans in a shard that also occur in a document with a smaller id."""
        has_bytes = shard["bytes"].is_valid()
        segments = shard.filter(has_bytes).drop_columns("shard")
        anchors = segments["anchor"].to_numpy()
        first_indices = np.unique(
            _dictionary_encode_segments(segments).indices, return_index=True
        )[1]
        unique_anchors, n_distinct = np.unique(
            anchors[first_indices], return_counts=True
        )
        is_oversized = np.isin(
            anchors, unique_anchors[n_distinct > self.segments_per_array]
        )
        windows, duplicate_windows = self._single_windows(segments.filter(is_oversized))
        new_spans = self._repeated_windows(
            pa.concat_tables([segments.filter(~is_oversized), windows])
        )
        known_spans = shard.filter(pc.invert(has_bytes)).select(new_spans.column_names)
        return _merge_document_spans(
            pa.concat_tables([new_spans, duplicate_windows, known_spans])
        )

    def _segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return segment anchors, rows, starts and sizes. Each window is in exactly one segment."""
        width = max(self.length // 16 * 8, 8)
        hashes_per_window = self.length - width + 1
        starts = [np.empty(0, int)]
        anchors = [np.empty(0, np.uint64)]
        for chunk_start in range(0, len(data) - self.length + 1, _HASH_BATCH_SIZE):
            chunk = data[chunk_start : chunk_start + _HASH_BATCH_SIZE + self.length - 1]
            min_hashes = sliding_min(_substring_hashes(chunk, width), hashes_per_window)
            run_starts = find_runs(min_hashes)[0]
            starts.append(chunk_start + run_starts)
            anchors.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        run_starts = find_runs(anchors)[0]
        starts = starts[run_starts]
        anchors = anchors[run_starts]

        # Clip runs to text boundaries and split the long runs produced by periodic text.
        last_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        first_runs = np.searchsorted(starts, offsets[:-1], "right") - 1
        n_runs = (np.searchsorted(starts, last_ends) - first_runs) * (
            last_ends > offsets[:-1]
        )
        run_ids = concat_ranges(first_runs, n_runs)
        rows = parent_indices(n_runs)
        ends = np.minimum(np.append(starts, len(data))[run_ids + 1], last_ends[rows])
        starts = np.maximum(starts[run_ids], offsets[rows])
        n_parts = -((starts - ends) // hashes_per_window)
        parents = parent_indices(n_parts)
        starts = starts[parents] + hashes_per_window * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        sizes = np.minimum(ends[parents] - starts, hashes_per_window) + self.length - 1
        return mix64(anchors[run_ids[parents]]), rows[parents], starts, sizes

    def _single_windows(self, segments: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Split segments into windows, each anchored by its own hash, and deduplicate per batch."""
        n_windows = pc.binary_length(segments["bytes"]).to_numpy() - self.length + 1
        results = [_deduplicate_segments(segments[:0])]
        for chunk in chunk_slices(n_windows, _SPLIT_BATCH_SIZE):
            batch, counts = segments[chunk], n_windows[chunk]
            data, offsets = flatten_bytes(batch["bytes"])
            window_starts = concat_ranges(offsets[:-1], counts)
            windows = _segment_table(
                batch["doc_id"].take(parent_indices(counts)),
                concat_ranges(batch["start"].to_numpy(), counts),
                mix64(_substring_hashes(data, self.length)[window_starts]),
                _gather_slices(
                    data, window_starts, np.full(len(window_starts), self.length)
                ),
            )
            results.append(_deduplicate_segments(windows))
        return tuple(map(pa.concat_tables, zip(*results, strict=True)))

    def _repeated_windows(self, segments: pa.Table) -> pa.Table:
        """Return the spans of windows that also occur in a document with a smaller id."""
        doc_id_ranges = segments.group_by("anchor", use_threads=False).aggregate(
            [("doc_id", "min_max")]
        )
        is_shared = pc.not_equal(
            *doc_id_ranges["doc_id_min_max"].combine_chunks().flatten()
        )
        shared_anchors = doc_id_ranges["anchor"].filter(is_shared)
        segments = segments.filter(pc.is_in(segments["anchor"], shared_anchors))
        segments = segments.sort_by([("anchor", "ascending"), ("doc_id", "ascending")])

        # Add each distinct segment to the suffix array once, under its smallest document id.
        encoded = _dictionary_encode_segments(segments)
        doc_ids = segments["doc_id"].to_numpy()
        codes = encoded.indices.to_numpy()
        first_indices = np.unique(codes, return_index=True)[1]
        n_windows = pc.binary_length(encoded.dictionary).to_numpy() - self.length + 1
        min_doc_ids = self._first_documents(
            encoded.dictionary,
            segments["anchor"].to_numpy()[first_indices],
            doc_ids[first_indices],
        )
        counts = n_windows[codes]
        segment_ids = parent_indices(counts)
        positions = concat_ranges(np.zeros_like(counts), counts)
        is_duplicate = (
            min_doc_ids[lengths_to_offsets(n_windows)[codes][segment_ids] + positions]
            < doc_ids[segment_ids]
        )
        segment_ids = segment_ids[is_duplicate]
        positions = positions[is_duplicate]
        run_starts, run_lengths = find_runs(
            segment_ids, positions - np.arange(len(positions))
        )
        starts = (
            segments["start"].to_numpy()[segment_ids[run_starts]]
            + positions[run_starts]
        )
        return _span_table(
            doc_ids[segment_ids[run_starts]],
            starts,
            starts + run_lengths + self.length - 1,
        )

    def _first_documents(
        self, segments: pa.BinaryArray, anchors: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the smallest doc id containing each window. Segments must be sorted by anchor."""
        sizes = pc.binary_length(segments).to_numpy()
        n_windows = sizes - self.length + 1
        window_offsets = lengths_to_offsets(n_windows)
        min_doc_ids = doc_ids.repeat(n_windows)
        group_starts, n_segments = find_runs(anchors)
        group_sizes = np.add.reduceat(sizes, group_starts)
        by_size = np.argsort(group_sizes)
        for chunk in chunk_slices(group_sizes[by_size], _SORT_BATCH_SIZE):
            groups = by_size[chunk]
            segment_ids = concat_ranges(group_starts[groups], n_segments[groups])
            data, offsets = flatten_bytes(segments.take(segment_ids))
            window_ids = np.full(len(data), -1)
            window_ids[concat_ranges(offsets[:-1], n_windows[segment_ids])] = (
                concat_ranges(window_offsets[segment_ids], n_windows[segment_ids])
            )
            suffixes = suffix_arrays(data, lengths_to_offsets(group_sizes[groups]))
            suffixes = suffixes[window_ids[suffixes] >= 0]
            prefixes = sliding_window_view(data, self.length)[suffixes]
            run_starts, run_lengths = runs_from_start_mask(
                np.insert((prefixes[1:] != prefixes[:-1]).any(axis=1), 0, True)
            )
            windows = window_ids[suffixes]
            min_doc_ids[windows] = np.minimum.reduceat(
                min_doc_ids[windows], run_starts
            ).repeat(run_lengths)
        return min_doc_ids


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes, reading eight bytes at a time."""
    n = len(data) - width + 1
    chunk_hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, 0, 1).copy())
    hashes = chunk_hashes[width - 8 :]
    for start in range(0, width - 8, 8):
        hashes = hashes * 0x9E3779B97F4A7C15 + chunk_hashes[start : start + n]
    return hashes


def _gather_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.BinaryArray:
    max_size = sizes.max(initial=1)
    padded = sliding_window_view(np.pad(data, (0, max_size)), max_size)[starts]
    return binary_array(
        padded[np.arange(max_size) < sizes[:, None]], lengths_to_offsets(sizes)
    )


def _span_table(
    doc_ids: np.ndarray | pa.ChunkedArray, starts: np.ndarray, ends: np.ndarray
):
    spans = {"start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())}
    return pa.table({"doc_id": doc_ids, **spans})


def _segment_table(
    doc_ids: pa.ChunkedArray,
    starts: np.ndarray,
    anchors: np.ndarray,
    contents: pa.BinaryArray,
) -> pa.Table:
    spans = _span_table(doc_ids, starts, starts + pc.binary_length(contents).to_numpy())
    spans = spans.append_column("anchor", pa.array(anchors.view(int)))
    return spans.append_column("bytes", contents)


def _dictionary_encode_segments(segments: pa.Table) -> pa.DictionaryArray:
    return segments["bytes"].combine_chunks().dictionary_encode()


def _deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Keep each segment for its smallest doc id; return the rest as spans to shrink the shuffle."""
    codes = _dictionary_encode_segments(segments).indices.to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_first = min_doc_ids[codes] == doc_ids
    return segments.filter(is_first), segments.select(
        ["doc_id", "start", "end"]
    ).filter(~is_first)


def _merge_document_spans(spans: pa.Table) -> pa.Table:
    """Merge overlapping spans within each document."""
    doc_ids, rank = np.unique(spans["doc_id"].to_numpy(), return_inverse=True)
    starts, ends = merge_spans(
        *(rank << 32 | spans[bound].to_numpy() for bound in ("start", "end"))
    )
    return _span_table(doc_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)


def _remove_duplicate_spans(
    texts: pa.Array, duplicate_spans: pa.ListArray
) -> pa.StructArray:
    """Remove duplicate spans from each text and return the remaining bytes and merged spans."""
    data, offsets = flatten_bytes(texts)
    rows = parent_indices(duplicate_spans.value_lengths().fill_null(0).to_numpy())
    spans = _merge_document_spans(
        _span_table(
            rows, *(bound.to_numpy() for bound in duplicate_spans.flatten().flatten())
        )
    )
    rows, starts, ends = (column.to_numpy().astype(int) for column in spans.columns)
    starts, ends = (
        np.minimum(bound, np.diff(offsets)[rows]) for bound in (starts, ends)
    )
    bounds = np.column_stack((starts, ends)) + offsets[rows, None]
    run_lengths = np.diff(bounds.ravel(), prepend=0, append=len(data))
    keep_mask = (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths)
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    return struct_array(
        kept=binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
        spans=list_array(struct_array(start=starts, end=ends), span_offsets),
    )
