"""Vectorised word tokenisation and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cubeloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Scripts written without spaces (Thai through Myanmar, and CJK). Each character counts as a word.
UNSPACED_SCRIPTS = r"\x{0E00}-\x{109F}\x{2E80}-\x{9FFF}"

_ASCII_WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order. Words are delimited by ASCII whitespace."""

    data: np.ndarray
    """Concatenated bytes of all texts."""
    text_offsets: np.ndarray
    """Start offset of each text in ``data``."""
    starts: np.ndarray
    ends: np.ndarray
    """Start and end offsets of each word in ``data``."""
    offsets: np.ndarray
    """Index of each text's first word."""
    vocabulary: pa.StringArray
    ids: np.ndarray
    """Index of each word in ``vocabulary``."""

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each ASCII-lowercased word."""
        return hash_strings(pc.ascii_lower(self.vocabulary))[self.ids]


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    data, text_offsets = flatten_bytes(texts)
    starts, ends = word_bounds(data, text_offsets)
    word_bytes = np.frombuffer(
        data.tobytes().translate(None, _ASCII_WHITESPACE), np.uint8
    )
    encoded = binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        data=data,
        text_offsets=text_offsets,
        starts=starts,
        ends=ends,
        offsets=np.searchsorted(starts, text_offsets),
        vocabulary=encoded.dictionary.view(pa.string()),
        ids=encoded.indices.to_numpy(),
    )


def word_bounds(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the concatenated texts."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    items = strings.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def shingles(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of the word spans, in order, and each shingle's span index.

    A span shorter than ``width`` words produces one shingle; an empty span produces none.
    """
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingle_starts = concat_ranges(starts, counts)
    span_ids = parent_indices(counts)
    short_indices = np.flatnonzero(lengths[span_ids] < width)
    shingle_hashes = hashes[shingle_starts]
    for step in range(1, width):
        complete_indices = short_indices[lengths[span_ids[short_indices]] <= step]
        extended_hashes = mix64(shingle_hashes) + hashes.take(
            shingle_starts + step, mode="clip"
        )
        extended_hashes[complete_indices] = shingle_hashes[complete_indices]
        shingle_hashes = extended_hashes
    return shingle_hashes, span_ids
