"""Bloom filter cascade for exact set membership over a known universe of keys.

The first level holds the member keys, the second holds the first level's false positives, the
third holds the members that pass the second, and so on until a level has no false positives
(Larisch et al., "CRLite", 2017). A key is a member if it passes an odd number of levels. The
cascade takes a few bytes per member, regardless of the size of the universe.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, bit_or, lit, struct, xxhash64

from cubeloom.llm.arrays import list_array, mix64, lengths_to_offsets
from cubeloom.sources.scratch import materialize

# Deeper levels are small, so they trade a few bits for fewer passes.
_DEEP_ERROR_RATE = 1 / 16


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter in the cascade, stored as 64-bit words."""

    depth: int
    probes: int
    words: np.ndarray

    def passes(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the indices of the keys whose probed bits are all set."""
        indices = np.arange(len(high))
        for probe in range(self.probes):
            word, mask = _probe_position(
                high[indices], low[indices], self.depth, probe, len(self.words)
            )
            indices = indices[(self.words[word] & mask) != 0]
        return indices


def hashed_key(*cols: Column) -> Column:
    """Hash columns to a 128-bit key, wide enough that no two keys collide at every level."""
    return struct(
        xxhash64(lit(0), *cols).alias("high"), xxhash64(lit(1), *cols).alias("low")
    )


def build_cascade(members: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Build a cascade separating the ``key`` values in ``members`` from the rest of ``universe``.

    Duplicate keys are allowed. The universe is only scanned: just the keys that pass the first
    level are shuffled, and that level is sized to yield fewer false positives than members.
    """
    members = materialize(members.select("key").distinct())
    included = members
    excluded = universe.select("key")
    levels = []
    while n_keys := included.count():
        error_rate = _DEEP_ERROR_RATE
        if not levels:
            error_rate = min(error_rate, n_keys / (2 * universe.count() + 1))
        levels.append(_build_bloom_filter(included, n_keys, error_rate, len(levels)))
        false_positives = excluded.filter(
            cascade_contains(levels[-1:], array("key"))[0]
        )
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                members, "key", "left_anti"
            )
        included, excluded = materialize(false_positives), included
    return levels


def cascade_contains(levels: Sequence[BloomLevel], keys: Column) -> Column:
    """Return a membership flag for each key in an array. Keys must belong to the universe."""

    @arrow_udf("array<boolean>")
    def check_membership(key_lists: pa.Array) -> pa.Array:
        high, low = _split_keys(key_lists.flatten())
        indices = np.arange(len(high))
        is_member = np.zeros(len(high), bool)
        for level in levels:
            indices = indices[level.passes(high[indices], low[indices])]
            is_member[indices] ^= True
        return list_array(
            is_member, lengths_to_offsets(key_lists.value_lengths().to_numpy())
        )

    return check_membership(keys)


def _build_bloom_filter(
    keys: DataFrame, n_keys: int, error_rate: float, depth: int
) -> BloomLevel:
    n_probes = math.ceil(-math.log2(error_rate))
    n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe in range(n_probes):
                word, mask = _probe_position(
                    *_split_keys(batch["key"]), depth, probe, n_words
                )
                yield pa.record_batch({"word": word, "mask": mask.view(np.int64)})

    word_masks = keys.mapInArrow(compute_bitmasks, "word long, mask long").groupBy(
        "word"
    )
    word_masks = word_masks.agg(bit_or("mask").alias("mask")).toArrow()
    words = np.zeros(n_words, np.uint64)
    words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy().view(np.uint64)
    return BloomLevel(depth, n_probes, words)


def _split_keys(keys: pa.StructArray) -> list[np.ndarray]:
    return [field.to_numpy().view(np.uint64) for field in keys.flatten()]


def _probe_position(
    high: np.ndarray, low: np.ndarray, depth: int, probe: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bitmask for the given level and probe."""
    hashes = mix64(mix64(high + (depth << 8 | probe)) ^ low)
    return ((hashes >> 6) % n_words).view(np.int64), np.uint64(1) << (hashes & 63)
