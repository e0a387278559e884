"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A word k-mer is a closed syncmer if its minimum s-mer is in the first or last position
(Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends only on the k-mer
itself, so an edit affects only the anchors it overlaps, and any run of ``2k - s - 1`` words shared
by two texts contains a common anchor.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_union,
    col,
    concat,
    get,
    least,
    lit,
    lower,
    nvl,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cubeloom.llm.words import UNSPACED_SCRIPTS

_WORD_PATTERN = rf"[^\s{UNSPACED_SCRIPTS}]+|\S"


def add_fingerprints(docs: DataFrame, k: int = 5, s: int = 2) -> DataFrame:
    """Add an ``anchors`` column with the closed syncmers of ``text``. Requires no shuffle."""
    return docs.withColumn("anchors", closed_syncmers(col("text"), k, s))


def closed_syncmers(text: Column, k: int = 5, s: int = 2) -> Column:
    """Return a text's anchors in order, each with a word ``position`` and a 64-bit ``hash``.

    Case and whitespace type are ignored. Ties between an edge s-mer and an interior s-mer favour
    the edge. A text too short to contain a syncmer gets a single anchor for the whole text. Null,
    empty and blank texts have no anchors.
    """
    if not 0 < s < k:
        raise ValueError("s must be at least 1 and less than k")

    def ngram_starts(words: Column, width: int) -> Column:
        return when(size(words) >= width, sequence(lit(0), size(words) - width))

    def hash_ngram(words: Column, pos: Column, width: int) -> Column:
        return xxhash64(
            words[pos], *(words[pos + offset] for offset in range(1, width))
        )

    def make_anchor(position: Column, hash_value: Column) -> Column:
        return struct(position.alias("position"), hash_value.alias("hash"))

    def is_closed(smers: Column, pos: Column) -> Column:
        edge_min = least(smers[pos], smers[pos + (k - s)])
        interior = [smers[pos + offset] for offset in range(1, k - s)] or [edge_min]
        return edge_min <= (least(*interior) if len(interior) > 1 else interior[0])

    def select_anchors(words: Column) -> Column:
        syncmer_starts = _bind(
            transform(ngram_starts(words, s), lambda pos: hash_ngram(words, pos, s)),
            lambda smers: F.filter(
                ngram_starts(words, k), lambda pos: is_closed(smers, pos)
            ),
        )
        fallback = F.filter(
            array(make_anchor(lit(0), xxhash64(words))), lambda _: size(words) > 0
        )
        return _bind(
            transform(
                syncmer_starts, lambda pos: make_anchor(pos, hash_ngram(words, pos, k))
            ),
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(fallback),
        )

    words = regexp_extract_all(lower(nvl(text, lit(""))), lit(_WORD_PATTERN), 0)
    return _bind(transform(words, lambda word: xxhash64(word)), select_anchors)


def likeness(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor sets, or 1 if both are empty."""
    hashes = first["hash"], second["hash"]
    n_shared = size(array_intersect(*hashes))
    n_union = size(array_union(*hashes))
    return nvl(try_divide(n_shared, n_union), lit(1.0))


def format_fingerprint(anchors: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal hashes, in anchor order."""
    return array_join(
        transform(anchors["hash"], lambda hash_value: F.hex(hash_value)), " "
    )


def matching_positions(first: Column, second: Column) -> Column:
    """Return the ``first`` and ``second`` positions of each anchor shared by two texts.

    A repeated anchor is matched once, pairing its last occurrence in the first text with its first
    occurrence in the second. Matches are sorted by ``first``; a copied passage appears as a run of
    matches with a constant offset between the two positions.
    """

    def tag_with_side(anchors: Column, side: int) -> Column:
        return transform(
            anchors,
            lambda anchor: struct(
                anchor["hash"].alias("hash"),
                lit(side).alias("side"),
                anchor["position"].alias("position"),
            ),
        )

    def match(left: Column, right: Column) -> Column:
        return when(
            (left["hash"] == right["hash"]) & (left["side"] < right["side"]),
            struct(left["position"].alias("first"), right["position"].alias("second")),
        )

    adjacent_matches = _bind(
        sort_array(concat(tag_with_side(first, 0), tag_with_side(second, 1))),
        lambda merged: transform(
            merged, lambda anchor, i: match(anchor, get(merged, i + 1))
        ),
    )
    return sort_array(array_compact(adjacent_matches))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it for every array element."""
    return transform(array(value), body)[0]
