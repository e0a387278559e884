"""Language-independent quality signals that measure how closely a text resembles prose."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cubeloom.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from cubeloom.llm.words import shingles, split_words

SIGNALS = (
    "capital_words",
    "capitalised_words",
    "words_with_symbols",
    "words_with_digits",
    "words_without_letters",
    "exclaimed_words",
    "sentence_ends",
    "short_words",
    "long_words",
    "line_starts",
    "doubled_words",
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
    "brevity",
)

_SYMBOLS = "#$%&*+<=>@[\\]^_`{|}~"
# Smoothing term added to the word count so that very short texts do not yield extreme ratios.
_DAMPING_WORDS = 4
_PHRASE_WORDS = 4
# Count repeated words per span of this size, so length alone does not make a text look repetitive.
_SPAN_WORDS = 128


def text_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per full text: smoothed word ratios and a brevity score."""
    words = split_words(texts)
    rows = parent_indices(words.counts)
    hashes = words.hashes()
    n_texts = len(texts)
    signal_counts = {
        name: np.bincount(rows[mask[words.ids]], minlength=n_texts)
        for name, mask in _word_category_masks(words.vocabulary).items()
    }
    line_starts = np.unique(
        np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A))
    )
    signal_counts["line_starts"] = np.bincount(
        rows[np.setdiff1d(line_starts, words.offsets)], minlength=n_texts
    )
    is_doubled = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    signal_counts["doubled_words"] = np.bincount(
        rows[1:][is_doubled], minlength=n_texts
    )
    span_ids = (np.arange(len(rows)) - words.offsets[rows]).view(
        np.uint64
    ) // _SPAN_WORDS
    signal_counts["repeated_words"], _ = _count_repeats(
        hashes + (span_ids << 40), rows, n_texts
    )
    _, signal_counts["commonest_word"] = _count_repeats(hashes, rows, n_texts)
    ngrams = shingles(hashes, words.offsets[:-1], words.counts, _PHRASE_WORDS)
    signal_counts["repeated_phrases"], _ = _count_repeats(*ngrams, n_texts)
    signal_counts["brevity"] = np.full(n_texts, _DAMPING_WORDS)
    counts = np.column_stack([signal_counts[name] for name in SIGNALS])
    return counts / (words.counts[:, None] + _DAMPING_WORDS)


def _word_category_masks(vocabulary: pa.StringArray) -> dict[str, np.ndarray]:
    """Return a boolean mask over the vocabulary for each word category."""
    data, offsets = flatten_bytes(vocabulary)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    last_bytes = data[offsets[1:] - 1]

    def contains_any(characters: bytes) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(characters))
        return np.diff(lengths_to_offsets(byte_mask[data])[offsets]) > 0

    letters = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
    return {
        "capital_words": np.asarray(pc.utf8_is_upper(vocabulary)) & (lengths > 2),
        "capitalised_words": np.asarray(pc.utf8_is_title(vocabulary)),
        "words_with_symbols": contains_any(_SYMBOLS.encode()),
        "words_with_digits": contains_any(string.digits.encode()),
        "words_without_letters": ~contains_any(letters),
        "exclaimed_words": last_bytes == ord("!"),
        "sentence_ends": np.isin(last_bytes, list(b".?")),
        "short_words": lengths <= 3,
        "long_words": lengths >= 15,
    }


def _count_repeats(
    hashes: np.ndarray, rows: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats after the first occurrence per text: the total and the per-item maximum."""
    row_bits = max(n_texts.bit_length(), 1)
    keys = np.sort(rows.astype(np.uint64) << (64 - row_bits) | hashes >> row_bits)
    repeats = keys[1:][keys[1:] == keys[:-1]]
    rows, (run_starts, counts) = (repeats >> (64 - row_bits)).astype(int), find_runs(
        repeats
    )
    max_repeats = np.zeros(n_texts, int)
    np.maximum.at(max_repeats, rows[run_starts], counts)
    return np.bincount(rows, minlength=n_texts), max_repeats
