"""Compute corpus-wide counts for each document's n-grams or other hashed keys.

One row per key would make the shuffle many times larger than the text. Instead, documents are
partitioned into blocks of a few megabytes, and keys are packed into one row per block and hash
partition:

1. Extract and count the keys of each block's documents.
2. Aggregate these partial counts into a hash-partitioned table of corpus counts.
3. Join the partial counts to that table, partition by partition.
4. Join the resulting counts, without their keys, back to the blocks.

Even a hot key takes at most one entry per block. The numbers of blocks and hash partitions scale
with the corpus, so group sizes stay constant.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl, octet_length, pmod, xxhash64

from cubeloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from cubeloom.llm.shuffles import checkpoint_and_release_shuffles
from cubeloom.operators.frames import union_all

_BLOCK_BYTES = 4 << 20
_MIN_BLOCK_BYTES = 4 << 10
_ROW_OVERHEAD_BYTES = 64

# Counts are stored in one byte. This sentinel means the actual count is in ``large_counts``.
_LARGE_COUNT_THRESHOLD = 255
_COUNTS_SCHEMA = "small_counts binary, large_counts array<long>"


class DocumentBlocks(NamedTuple):
    """Documents (``block``, ``doc_id``, ``text``, ``is_counted``) and the number of blocks."""

    rows: DataFrame
    count: int


class OccurrenceCounts(NamedTuple):
    """Corpus statistics for each occurrence of a key in a block."""

    total: np.ndarray
    """Number of occurrences of the key across all counted documents."""
    elsewhere: np.ndarray
    """Number of occurrences in counted documents other than this one."""
    is_first: np.ndarray
    """Whether this is the key's first occurrence in this document."""


KeyExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
"""Returns the uint64 keys of a block's documents in text order, and each key's row index."""

CountLookup = Callable[[np.ndarray, np.ndarray], OccurrenceCounts]
"""Looks up counts for the keys and row indices returned by the ``KeyExtractor``."""


def partition_into_blocks(
    docs: DataFrame, count_filter: Column | None = None
) -> DocumentBlocks:
    """Hash-partition documents into blocks. Only those matching ``count_filter`` add to counts."""
    df = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        nvl("text", lit("")).alias("text"),
        (lit(True) if count_filter is None else count_filter.eqNullSafe(True)).alias(
            "is_counted"
        ),
    )
    n_bytes = df.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 1
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(n_bytes / _BLOCK_BYTES, min(n_bytes / _MIN_BLOCK_BYTES, parallelism))
    )
    return DocumentBlocks(
        df.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks))), n_blocks
    )


def with_corpus_counts(
    blocks: DocumentBlocks,
    extract_keys: KeyExtractor,
    finalize: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
    key_bytes: int = 4,
    passes: int = 1,
) -> DataFrame:
    """Count keys across all blocks, then apply ``finalize`` to each block with output ``schema``.

    Within a hash partition of about a million keys, each key is truncated to ``key_bytes`` bytes.
    Colliding keys share one count, which is inflated but consistent across blocks. This affects
    one key in a few thousand with four bytes, and one in a few hundred million with six.

    With multiple ``passes``, each pass counts a subset of the hash partitions. This reduces the
    local disk needed for partial counts, at the cost of shuffling the text once per pass.
    """
    pass_results = []
    for pass_idx in range(passes):
        block_counts = _count_block_keys(
            blocks, extract_keys, key_bytes, pass_idx, passes
        )
        joined = _join_counts(
            block_counts, _aggregate_corpus_counts(block_counts, key_bytes), key_bytes
        )
        pass_results.append(
            joined
            if pass_idx == passes - 1
            else checkpoint_and_release_shuffles(joined)
        )

    def finalize_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        in_other_blocks = _unpack_counts(counts.sort_by("partition"))
        is_counted = block["is_counted"].to_numpy()
        return finalize(block, partial(_occurrence_counts, in_other_blocks, is_counted))

    by_block = blocks.rows.groupBy("block").cogroup(
        union_all(pass_results).groupBy("block")
    )
    return by_block.applyInArrow(finalize_block, schema)


def _count_block_keys(
    blocks: DocumentBlocks,
    extract_keys: KeyExtractor,
    key_bytes: int,
    pass_idx: int,
    passes: int,
) -> DataFrame:
    """Return each block's sorted distinct keys and their counts, split by hash partition."""
    n_partitions = blocks.count

    def get_partition_ids(keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * n_partitions >> 32).astype(np.int32)

    def count_keys(block: pa.Table) -> pa.Table:
        keys, rows = extract_keys(block)
        is_excluded = ~block["is_counted"].to_numpy()[rows]
        if passes > 1:
            in_pass = (np.arange(n_partitions) % passes == pass_idx)[
                get_partition_ids(keys)
            ]
            keys = keys[in_pass]
            is_excluded = is_excluded[in_pass]
        unique_keys, counts = np.unique(keys, return_counts=True)
        np.subtract.at(counts, np.searchsorted(unique_keys, keys[is_excluded]), 1)
        starts, lengths = find_runs(get_partition_ids(unique_keys))
        return pa.table(
            {
                "block": np.full(len(starts), block["block"][0].as_py()),
                "partition": get_partition_ids(unique_keys[starts]),
                "keys": _pack_keys(unique_keys, lengths, key_bytes),
                **_pack_counts(counts, lengths),
            }
        )

    schema = f"block long, partition int, keys binary, {_COUNTS_SCHEMA}"
    return blocks.rows.groupBy("block").applyInArrow(count_keys, schema)


def _aggregate_corpus_counts(block_counts: DataFrame, key_bytes: int) -> DataFrame:
    """Sum the counts of keys that occur in multiple blocks.

    Keys that occur in a single block are omitted, since that block can count them locally.
    """

    def sum_counts(partition: pa.Table) -> pa.Table:
        keys = _unpack_keys(partition, key_bytes)
        order = np.argsort(keys)
        starts, blocks_per_key = find_runs(keys[order])
        totals = np.add.reduceat(_unpack_counts(partition)[order], starts)[
            blocks_per_key > 1
        ]
        lengths = np.array([len(totals)])
        return pa.table(
            {
                "partition": partition["partition"][:1],
                "keys": _pack_keys(
                    keys[order[starts[blocks_per_key > 1]]], lengths, key_bytes
                ),
                **_pack_counts(totals, lengths),
            }
        )

    schema = f"partition int, keys binary, {_COUNTS_SCHEMA}"
    return block_counts.groupBy("partition").applyInArrow(sum_counts, schema)


def _join_counts(
    block_counts: DataFrame, corpus_counts: DataFrame, key_bytes: int
) -> DataFrame:
    """Return, for each key of each block, its count in all other blocks, preserving key order."""

    def join_partition(left: pa.Table, right: pa.Table) -> pa.Table:
        indices = pc.index_in(
            *(pa.array(_unpack_keys(side, key_bytes)) for side in (left, right))
        )
        totals = np.append(_unpack_counts(right), 0)[indices.fill_null(-1).to_numpy()]
        in_other_blocks = np.maximum(totals - _unpack_counts(left), 0)
        lengths = pc.binary_length(left["keys"]).to_numpy() // key_bytes
        id_columns = {name: left[name] for name in ("block", "partition")}
        return pa.table(id_columns | _pack_counts(in_other_blocks, lengths))

    by_partition = block_counts.groupBy("partition").cogroup(
        corpus_counts.groupBy("partition")
    )
    return by_partition.applyInArrow(
        join_partition, f"block long, partition int, {_COUNTS_SCHEMA}"
    )


def _occurrence_counts(
    in_other_blocks: np.ndarray,
    is_counted: np.ndarray,
    keys: np.ndarray,
    rows: np.ndarray,
) -> OccurrenceCounts:
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    rank = parent_indices(lengths)
    # Restoring text order among equal keys afterwards is much faster than a stable sort.
    order = np.sort(rank << 32 | order) & 0xFFFFFFFF
    rows = rows[order]
    first_in_doc, in_doc = find_runs(rank, rows)
    in_block = np.add.reduceat(is_counted[rows], starts, dtype=int)

    counts = OccurrenceCounts(
        np.empty_like(order), np.empty_like(order), np.zeros(len(order), bool)
    )
    counts.total[order] = total = (in_other_blocks + in_block).repeat(lengths)
    counts.elsewhere[order] = total - (in_doc * is_counted[rows[first_in_doc]]).repeat(
        in_doc
    )
    counts.is_first[order[first_in_doc]] = True
    return counts


def _pack_keys(keys: np.ndarray, lengths: np.ndarray, key_bytes: int) -> pa.Array:
    low_bytes = (
        keys.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :key_bytes]
    )
    return binary_array(low_bytes, lengths_to_offsets(lengths * key_bytes))


def _unpack_keys(rows: pa.Table, key_bytes: int) -> np.ndarray:
    data = flatten_bytes(rows["keys"])[0]
    strided_view = np.ndarray(
        len(data) // key_bytes, "<u8", np.pad(data, (0, 8)), 0, key_bytes
    )
    return strided_view & ((1 << 8 * key_bytes) - 1)


def _pack_counts(counts: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    offsets = lengths_to_offsets(lengths)
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    return {
        "small_counts": binary_array(
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), offsets
        ),
        "large_counts": list_array(
            counts[large_indices], np.searchsorted(large_indices, offsets)
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = flatten_bytes(rows["small_counts"])[0].astype(int)
    counts[counts == _LARGE_COUNT_THRESHOLD] = pc.list_flatten(
        rows["large_counts"]
    ).to_numpy()
    return counts
