"""Connected components of similar sets, built from posting lists without enumerating all pairs.

Sets that share a key are candidates, and candidates are linked if their exact Jaccard similarity
meets the threshold. A thousand near-duplicates have half a million edges but need only 999 to be
connected, so each posting list is first compared against a single pivot. Pairs within a component
cannot change the result, so only the remaining cross-component pairs are fully expanded. The
components are identical to those produced by verifying every candidate pair.
"""

import math
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    expr,
    lit,
    nvl,
    posexplode,
    struct,
    xxhash64,
)

from cubeloom.llm.arrays import (
    binary_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    struct_array,
)
from cubeloom.llm.shuffles import salted_lookup, checkpoint_and_release_shuffles
from cubeloom.operators.components import connected_components
from cubeloom.operators.joins import lookup_join

# Fully expand the posting lists once doing so yields at most this many pairs per posting.
_AFFORDABLE_PAIRS = 256
# Split long posting lists into tiles of about this size to spread the work across tasks.
_TILE = 256
_SKETCH_WORDS = 8
_POSTING_COLUMNS = ("id", "component", "traits", "position")

SKETCH_TYPE = f"struct<{', '.join(f'word{i}: long' for i in range(_SKETCH_WORDS))}>"

CandidateFilter = Callable[[Column, Column], Column]


def set_digests(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute an order-independent 128-bit digest for each set of distinct tokens."""
    offsets = lengths_to_offsets(sizes)
    sums = [
        np.diff(np.insert(part.cumsum(), 0, 0)[offsets])
        for part in (tokens, mix64(tokens))
    ]
    return binary_array(
        np.column_stack(sums).view(np.uint8), 16 * np.arange(len(offsets))
    )


def set_sketches(tokens: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
    """Build an XOR bitmap sketch for each set of distinct tokens, flipping one bit per token."""
    words = np.zeros((_SKETCH_WORDS, len(sizes)), np.uint64)
    indices = (tokens >> 6) % _SKETCH_WORDS, parent_indices(sizes)
    np.bitwise_xor.at(words, indices, np.uint64(1) << (tokens & 63))
    return struct_array(**{f"word{i}": word.view(int) for i, word in enumerate(words)})


def deduplicate_sets(sets: DataFrame) -> DataFrame:
    """One row per ``digest``, with its ``first_doc`` and the other columns, which it determines."""
    value_aggs = (
        any_value(name).alias(name) for name in sets.drop("digest", "doc_id").columns
    )
    return sets.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), *value_aggs)


def similar_components(
    sets: DataFrame, candidate_filter: CandidateFilter, percent: int
) -> DataFrame:
    """Return each set's ``id``, ``digest``, ``first_doc`` and ``component`` (minimum reachable id).

    ``sets`` is read several times and must also have these columns:

    * ``size``, ``tokens`` and their ``sketch``; tokens unique to one set may be omitted;
    * ``keys``, the set's posting list keys, and ``traits``, the inputs to ``candidate_filter``;
    * ``group``: sets with equal keys and traits may share a group, which is indexed only once;
    * ``typicality``: the set with the highest value in a posting list is its initial pivot.

    ``candidate_filter`` takes two postings from the same list, each with ``traits`` and the key's
    ``position``. For similar sets, it must be true on at least one posting list they share.
    """
    edges = _verify_pairs(
        _initial_candidate_pairs(sets, candidate_filter), sets, percent
    )
    members = sets.selectExpr(
        "id", "digest", "first_doc", "keys", "traits", "id AS component"
    )
    members = checkpoint_and_release_shuffles(
        _relabel_components(members, connected_components(edges))
    )
    postings = _build_postings(members.drop("digest", "first_doc"))
    prev_n_pairs = math.inf
    for iteration in count():
        list_stats = checkpoint_and_release_shuffles(_multi_component_lists(postings))
        n_sets, n_pairs = list_stats.agg(F.sum("n_sets"), F.sum("n_pairs")).first()
        if not n_sets:
            break
        postings = checkpoint_and_release_shuffles(
            salted_lookup(postings, list_stats.drop("n_pairs"), "key", "id")
        )
        is_last = n_pairs <= _AFFORDABLE_PAIRS * n_sets or n_pairs > prev_n_pairs / 2
        if is_last:
            pairs = _cross_component_pairs(postings, sets, candidate_filter, percent)
        else:
            pairs = _pivot_pairs(
                postings, xxhash64("key", "id", lit(iteration)), candidate_filter
            )
        edges = _verify_pairs(pairs, sets, percent).selectExpr(
            "a_component AS a", "b_component AS b"
        )
        component_map = connected_components(edges)
        members = _relabel_components(members, component_map)
        if is_last:
            break
        postings = _relabel_components(postings.drop("major", "n_sets"), component_map)
        prev_n_pairs = n_pairs
    return members.drop("keys", "traits")


def _initial_candidate_pairs(
    sets: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    """Pair each group with itself and its posting lists' pivots, then expand to member sets.

    Each group is represented by the id of its set with the highest ``typicality``.
    """
    representative = F.max(struct("typicality", "id"))
    groups = sets.groupBy(col("group").alias("component"), "keys", "traits").agg(
        *(representative[name].alias(name) for name in ("id", "typicality")),
        expr("count(*) AS n_sets"),
    )
    inter_group = _pivot_pairs(
        _build_postings(groups.drop("n_sets")), col("typicality"), candidate_filter
    )
    intra_group = groups.filter("n_sets > 1").select("id", "component")
    group_pairs = inter_group.selectExpr("a", "b_component AS group").union(intra_group)
    pairs = lookup_join(
        group_pairs, sets.selectExpr("group", "id AS b"), ["group"], "inner"
    )
    return pairs.filter("a <> b").drop("group")


def _build_postings(sets: DataFrame) -> DataFrame:
    return sets.select("*", posexplode("keys").alias("position", "key")).drop("keys")


def _pivot_pairs(
    postings: DataFrame, rank: Column, candidate_filter: CandidateFilter
) -> DataFrame:
    """Pair each list's top-ranked posting with that list's postings from other components."""
    pivots = postings.groupBy("key").agg(
        F.max(struct(rank.alias("rank"), *_POSTING_COLUMNS)).alias("x"),
        expr("count(*) AS length"),
    )
    candidates = salted_lookup(postings, pivots.filter("length > 1"), "key", "id")
    candidates = candidates.select("x", struct(*_POSTING_COLUMNS).alias("y")).filter(
        "x.component <> y.component"
    )
    return _distinct_pairs(candidates, candidate_filter)


def _multi_component_lists(postings: DataFrame) -> DataFrame:
    """Return the posting lists that span multiple components, with the largest as ``major``."""
    return (
        postings.groupBy("key", "component")
        .agg(expr("count(*) AS size"))
        .groupBy("key")
        .agg(
            expr("max_by(component, size) AS major"),
            expr("sum(size) AS n_sets"),
            expr("double(sum(size) - max(size)) * sum(size) AS n_pairs"),
        )
        .filter("n_pairs > 0")
    )


def _cross_component_pairs(
    postings: DataFrame,
    sets: DataFrame,
    candidate_filter: CandidateFilter,
    percent: int,
) -> DataFrame:
    """Pair each set outside a posting list's largest component with sets from other components.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric
    difference. This prunes most pairs inside the join, with no false negatives.
    """
    sketches = sets.selectExpr("id", "size", "size - size(tokens) AS n_own", "sketch")
    postings = lookup_join(postings, sketches, ["id"], "inner")
    posting = struct(*_POSTING_COLUMNS, "size", "n_own", "sketch")
    n_tiles = f"ceil(n_sets / {_TILE})"
    minority_postings = postings.filter("component <> major").select(
        "key", expr(f"explode(sequence(0, {n_tiles} - 1)) AS tile"), posting.alias("x")
    )
    all_postings = postings.select(
        "key",
        expr(f"pmod(xxhash64(id), {n_tiles}) AS tile"),
        posting.alias("y"),
        "major",
    )
    hamming_terms = (
        f"bit_count(x.sketch.word{i} ^ y.sketch.word{i})" for i in range(_SKETCH_WORDS)
    )
    min_difference = " + ".join(["x.n_own", "y.n_own", *hamming_terms])
    candidates = (
        lookup_join(minority_postings, all_postings, ["key", "tile"], "inner")
        .filter("y.component = major OR x.component < y.component")
        .filter(
            f"{100 + percent} * ({min_difference}) <= {100 - percent} * (x.size + y.size)"
        )
    )
    return _distinct_pairs(candidates, candidate_filter)


def _distinct_pairs(
    candidates: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    columns = (
        "x.id AS a",
        "x.component AS a_component",
        "y.id AS b",
        "y.component AS b_component",
    )
    return (
        candidates.filter(candidate_filter(col("x"), col("y")))
        .selectExpr(*columns)
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose sets ``a`` and ``b`` meet the Jaccard similarity threshold."""
    token_sets = sets.select("id", struct("size", "tokens"))
    pairs = salted_lookup(
        checkpoint_and_release_shuffles(pairs), token_sets.toDF("a", "x"), "a", "b"
    )
    pairs = lookup_join(pairs, token_sets.toDF("b", "y"), ["b"], "inner")
    overlap = "bigint(size(array_intersect(x.tokens, y.tokens)))"
    return pairs.filter(f"{100 + percent} * {overlap} >= {percent} * (x.size + y.size)")


def _relabel_components(df: DataFrame, component_map: DataFrame) -> DataFrame:
    joined = lookup_join(df, component_map.toDF("component", "merged"), ["component"])
    return joined.withColumn("component", nvl("merged", "component")).drop("merged")
