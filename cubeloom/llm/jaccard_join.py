"""Exact Jaccard self-join on word shingles, using a grouped prefix join (Bouros et al., 2012).

Shingles are sorted by ascending corpus frequency, and two similar sets must share a shingle in
their prefixes. Documents are grouped by prefix and set size. Candidate pairs are generated and
filtered at the group level, then expanded to group members and verified.

A shingle unique to one document cannot match, so it is counted but left out of the token list.
As a result, near-duplicates with the same number of edits fall into one group, and documents whose
prefix contains only unique shingles (the majority) are excluded from the join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, xxhash64

from cubeloom.llm.arrays import list_array, lengths_to_offsets
from cubeloom.llm.counting import CountLookup, partition_into_blocks, with_corpus_counts
from cubeloom.llm.linking import (
    SKETCH_TYPE,
    deduplicate_sets,
    set_digests,
    set_sketches,
    similar_components,
)
from cubeloom.llm.shuffles import salted_lookup, checkpoint_and_release_shuffles
from cubeloom.llm.words import shingles, split_words
from cubeloom.sources.scratch import run_with_scratch_cleanup

_PROFILE_SCHEMA = f"""
    doc_id long, digest binary, size long, n_prefix long, typicality float,
    tokens array<long>, sketch {SKETCH_TYPE}
"""


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Cluster similar documents and return ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by the
    64-bit hashes of its distinct ``width``-word shingles; a shorter text is a single shingle. Two
    documents are linked if their Jaccard similarity is at least ``percent`` percent (inclusive).
    The component id is the minimum ``doc_id`` in the connected component. A text that is null or
    has no words has an empty set and is never linked. Duplicate rows are preserved, rows with a
    null id are dropped, and other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("the width must be at least 1 and the percent in (0, 100]")
    return run_with_scratch_cleanup(
        lambda: checkpoint_and_release_shuffles(
            _compute_components(docs, width, percent)
        )
    )


def _compute_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def positional_filter(first: Column, second: Column) -> Column:
        """Check that both sets have enough shingles from their first common shingle onwards."""
        max_overlap = least(
            *(posting.traits.n_shared - posting.position for posting in (first, second))
        )
        return (100 + percent) * max_overlap >= percent * (
            first.traits.size + second.traits.size
        )

    profiles = checkpoint_and_release_shuffles(
        _build_shingle_profiles(docs, width, percent)
    )
    sets = checkpoint_and_release_shuffles(
        deduplicate_sets(profiles.filter("n_prefix > 0"))
        .withColumn("id", col("first_doc"))
        .withColumn("keys", expr("slice(tokens, 1, int(n_prefix))"))
        .withColumn("traits", expr("struct(size, bigint(size(tokens)) AS n_shared)"))
        .withColumn("group", xxhash64("traits", "keys"))
    )
    components = similar_components(sets, positional_filter, percent).select(
        "digest", "component"
    )
    doc_digests = profiles.select("doc_id", "size", "digest")
    return salted_lookup(
        doc_digests, components, "digest", "doc_id", "left"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "nvl(component, doc_id) AS component_id"
    )


def _build_shingle_profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each document's set size and, if it can match, its shared shingles, rarest first.

    ``n_prefix`` is the number of shared shingles in the document's prefix.
    """

    def extract_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(block["text"])
        return shingles(words.hashes(), words.offsets[:-1], words.counts, width)

    def profile_block(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        tokens, rows = extract_shingles(block)
        total_counts, other_doc_counts, is_first = lookup_counts(tokens, rows)
        is_shared = is_first & (other_doc_counts > 0)
        size = np.bincount(rows[is_first], minlength=len(block))
        n_shared = np.bincount(rows[is_shared], minlength=len(block))
        min_overlap = np.maximum(-(-percent * size // 100), 1)
        n_prefix = np.maximum(n_shared - min_overlap + 1, 0)
        selected = np.flatnonzero(is_shared & (n_prefix > 0)[rows])
        selected = selected[
            np.lexsort((tokens[selected], total_counts[selected], rows[selected]))
        ]
        n_selected = n_shared * (n_prefix > 0)
        log_count_sums = np.bincount(
            rows[selected], np.log(total_counts[selected]), len(block)
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "digest": set_digests(tokens[is_first], size),
                "size": size,
                "n_prefix": n_prefix,
                "typicality": (log_count_sums / np.maximum(size, 1)).astype(np.float32),
                "tokens": list_array(
                    tokens[selected].view(int), lengths_to_offsets(n_selected)
                ),
                "sketch": set_sketches(tokens[selected], n_selected),
            }
        )

    return with_corpus_counts(
        partition_into_blocks(docs), extract_shingles, profile_block, _PROFILE_SCHEMA
    )
