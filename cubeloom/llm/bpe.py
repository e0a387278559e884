"""Byte-level BPE encoding and decoding, using a word trie to share work between prefixes.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix. Storing
the last token of each prefix is therefore enough to recover every encoding, and words with a
common prefix share that state. Each task builds a trie of the distinct words in a chunk of text,
computes the states depth first, and backtracks to get each word's tokens. No shuffle is needed.
"""

import gc
import json
import math
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Regex, normalizers

from cubeloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    chunk_slices,
    chunk_texts,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# English contraction suffixes that byte-level pre-tokenizers split into separate words.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# More text per trie means more shared prefixes, each of which is traversed only once.
_BYTES_PER_TRIE = 3 << 20
# Base for packing two token ids into one integer. It is odd so that the packed keys hash well.
_PAIR_BASE = 10_000_019


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add a ``token_ids`` column matching the ``tokenizers`` encoding of each full ``text``.

    Special tokens are not inserted, but any that appear literally in a text map to their ids.
    Null or empty text yields an empty array. Rows are encoded independently, so duplicate rows
    are preserved.
    """
    vocabulary = load_vocabulary(tokenizer_file)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield from encoder.encode(texts)

    return docs.withColumn("token_ids", encode_udf(make_valid_utf8("text")))


def decode(df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    pieces = pa.array([*load_vocabulary(tokenizer_file).pieces, b""], pa.binary())
    unk_id = len(pieces) - 1

    def decode_chunk(id_lists: pa.ListArray, lengths: np.ndarray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        data, offsets = flatten_bytes(
            pieces.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        texts = binary_array(data, offsets[lengths_to_offsets(lengths)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            for chunk in chunk_slices(lengths, 1 << 19):
                yield decode_chunk(id_lists[chunk], lengths[chunk])

    return df.withColumn("decoded", decode_udf("token_ids"))


@dataclass
class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer."""

    pieces: list[bytes]
    specials: dict[bytes, int]
    reachable: dict[bytes, int]
    """The tokens that merging can produce."""
    character_classes: np.ndarray
    ranks: dict[tuple[int, int], int] = field(default_factory=dict)
    origins: dict[int, tuple[int, int, int]] = field(default_factory=dict)
    """Maps each merged token id to its (merge rank, left token id, right token id)."""

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes their merges in reverse order. If at any step the two tokens at the boundary have
        a merge that would have been applied earlier, BPE would merge across the boundary.
        """
        rank_limit, no_merge = math.inf, (-1, -1, -1)
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self.origins.get(left, no_merge)
            right_rank, right_prefix, _ = self.origins.get(right, no_merge)
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # When ranks tie, the leftmost merge is applied first.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def load_vocabulary(tokenizer_file: str | None = None) -> Vocabulary:
    """Read a tokenizer file, by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``.

    Its truncation and padding are not used. Other kinds of tokenizer raise ``ValueError``.
    """
    return _read_vocabulary(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@lru_cache(maxsize=4)
def _read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    pieces = {token: piece for piece, token in special_tokens.items()}
    for token_str, token in ids.items():
        if token not in pieces:
            pieces[token] = token_str.translate(alphabet).encode("latin-1")
    vocabulary = Vocabulary(
        pieces=[pieces.get(token, b"") for token in range(max(pieces) + 1)],
        specials=special_tokens,
        reachable={
            bytes([byte]): ids[chr(code_point)] for code_point, byte in alphabet.items()
        },
        character_classes=_character_classes(),
    )
    for rank, merge in enumerate(config["model"]["merges"]):
        pair = merge.split(" ") if isinstance(merge, str) else merge
        left, right, token = ids[pair[0]], ids[pair[1]], ids["".join(pair)]
        if not {pieces[left], pieces[right]} <= vocabulary.reachable.keys():
            raise ValueError(f"the merges of {path} are not in the order of training")
        if vocabulary.stay_apart(left, right):
            vocabulary.ranks[left, right] = rank
            vocabulary.origins[token] = rank, left, right
            vocabulary.reachable[pieces[token]] = token
    return vocabulary


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, model_options))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _byte_alphabet() -> dict[int, int]:
    """Map the code points used in token strings to bytes. Printable bytes map to themselves."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 0x100))


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of the ``tokenizers`` library."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    is_character = np.ones(len(classes), bool)
    is_character[0xD800:0xE000] = False
    for code_points in np.array_split(np.flatnonzero(is_character).astype("<u4"), 64):
        chars = code_points.tobytes().decode("utf-32-le")
        for char_class, exclude in (
            (_LETTER, r"\P{L}+"),
            (_NUMBER, r"\P{N}+"),
            (_SPACE, r"\S+"),
        ):
            class_chars = normalizers.Replace(Regex(exclude), "").normalize_str(chars)
            classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


class _BoundedCache(dict):
    """Memoizes a single-argument function, evicting all entries when the cache is full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= 1 << 18:
            self.clear()
        return self.setdefault(key, self._function(key))


class Encoder:
    """Per-task BPE encoder that keeps intermediate results in bounded caches."""

    def __init__(self, vocabulary: Vocabulary):
        # Python workers are reused, and reference cycles keep earlier tasks' vocabularies alive.
        gc.collect()
        self._vocabulary = vocabulary
        token_prefixes = {
            piece[:end]
            for piece in vocabulary.reachable
            for end in range(1, len(piece) + 1)
        }
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)")
        self._stay_apart = _BoundedCache(
            lambda pair: vocabulary.stay_apart(*divmod(pair, _PAIR_BASE))
        )
        self._extensions = _BoundedCache(
            partial(_match_token_suffixes, vocabulary.reachable, token_prefixes)
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, one chunk of texts at a time."""
        for chunk in chunk_texts(texts, _BYTES_PER_TRIE):
            words, text_offsets = zip(
                *map(self._words, chunk_texts(chunk, 1 << 20)), strict=True
            )
            dict_array = pa.chunked_array(words).dictionary_encode().combine_chunks()
            encodings = self._encode_words(dict_array.dictionary)
            word_ids = dict_array.indices
            for offsets in text_offsets:
                tokens = encodings.take(word_ids[: offsets[-1]])
                word_ids = word_ids[offsets[-1] :]
                yield list_array(tokens.values, tokens.offsets.to_numpy()[offsets])
            pa.default_memory_pool().release_unused()

    def _words(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenize texts, returning a flat word array and each text's offset into it."""
        data, offsets = flatten_bytes(texts)
        boundaries = self._word_edges(data, offsets)
        return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _word_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries.

        A word is a special token or a run of letters, numbers, whitespace or other characters.
        """
        special_spans = [
            match.span()
            for start, end in zip(
                offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
            )
            for match in self._special.finditer(data, start, end)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[np.array(special_spans, int)] = (
            True
        )
        classes = self._byte_classes(data)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word. An ASCII space joins that word.
        spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:-1]
        )
        is_boundary[spaces[data[spaces] == 0x20] + 1] = False
        while (is_continuation := (data[spaces] & 0xC0) == 0x80).any():
            spaces -= is_continuation
        is_boundary[spaces] = True

        for start, end in (match.span() for match in _CONTRACTION.finditer(data)):
            if is_boundary[start] and not (
                is_hard_boundary[start + 1] or is_hard_boundary[end - 1]
            ):
                is_boundary[start + 1], is_boundary[end] = False, True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each UTF-8 byte, the class of the character it belongs to."""
        char_classes = self._vocabulary.character_classes
        byte_classes = char_classes[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_classes[non_ascii] = char_classes[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return byte_classes

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode an array of distinct words into lists of token ids."""
        labels, depths, nodes = build_trie(words)
        last_tokens, backpointers = self._walk(labels, depths)
        for piece, token in self._vocabulary.specials.items():
            if (word_idx := words.index(piece).as_py()) >= 0:
                last_tokens[nodes[word_idx]], backpointers[nodes[word_idx]] = token, -1

        pending = np.arange(len(words))
        steps = []
        lengths = np.zeros(len(words), int)
        while len(pending):
            steps.append((pending, last_tokens[nodes]))
            lengths[pending] += 1
            nodes = backpointers[nodes]
            pending = pending[nodes >= 0]
            nodes = nodes[nodes >= 0]
        offsets = lengths_to_offsets(lengths)
        tokens = np.empty(offsets[-1], np.int32)
        for from_end, (pending, step_tokens) in enumerate(steps, 1):
            tokens[offsets[pending + 1] - from_end] = step_tokens
        return list_array(tokens, offsets)

    def _walk(
        self, labels: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each trie node's last token and a backpointer to the ancestor where it starts.

        Of the tokens that end at a node, exactly one is compatible (see ``stay_apart``) with
        the last token of the prefix before it.
        """
        height = depths.max(initial=0) + 1
        path = [-1] * height
        path_tokens = [-1] * height
        suffixes = [b""] * height
        suffix_matches = self._extensions
        is_compatible = self._stay_apart
        label_bytes = memoryview(labels).cast("c")
        last_tokens, backpointers = [], []
        for node, (byte, depth) in enumerate(
            zip(label_bytes, depths.tolist(), strict=True)
        ):
            suffixes[depth], candidates = suffix_matches[suffixes[depth - 1] + byte]
            for token, size in candidates:
                start = depth - size
                if (
                    not start
                    or size == 1
                    or is_compatible[path_tokens[start] * _PAIR_BASE + token]
                ):
                    break
            path[depth], path_tokens[depth] = node, token
            last_tokens.append(token)
            backpointers.append(path[start])
        return np.array(last_tokens, np.int32), np.array(backpointers, int)


def _match_token_suffixes(
    tokens: dict[bytes, int], token_starts: set[bytes], tail: bytes
) -> tuple[bytes, list[tuple[int, int]]]:
    """Find the longest suffix of ``tail`` that is a prefix of some token.

    Returns that suffix and the (id, length) of every token it ends with, longest first.
    """
    while tail not in token_starts:
        tail = tail[1:]
    suffixes = (tail[start:] for start in range(len(tail)))
    return tail, [
        (tokens[suffix], len(suffix)) for suffix in suffixes if suffix in tokens
    ]


def build_trie(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a trie from distinct, non-empty words, with its nodes in depth-first order.

    Returns each node's byte and depth, and each word's terminal node. Words are inserted in
    sorted order, so each adds only the bytes after its common prefix with the previous word.
    """
    order = pc.sort_indices(words).to_numpy()
    data, offsets = flatten_bytes(words.take(order))
    lengths = np.diff(offsets)
    idx = np.arange(len(data))
    depths = idx - offsets[:-1].repeat(lengths) + 1
    prev_lengths = np.concatenate(([0], lengths))[:-1].repeat(lengths)
    cum_mismatches = lengths_to_offsets(
        (depths > prev_lengths) | (data != data[idx - prev_lengths])
    )
    is_new = cum_mismatches[1:] > cum_mismatches[offsets[:-1]].repeat(lengths)
    terminal_nodes = np.empty(len(words), int)
    terminal_nodes[order] = lengths_to_offsets(is_new)[offsets[1:]] - 1
    return data[is_new], depths[is_new], terminal_nodes
