"""Document scoring with a stupid-backoff n-gram model of the corpus (Brants et al., 2007).

Documents are exploded into n-grams and joined to hash-partitioned count tables (see ``counting``),
then word scores are summed per document. The model is never materialized on a single node, so its
size is not a limiting factor.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log10, try_divide

from cubeloom.llm.arrays import list_array, mix64, parent_indices
from cubeloom.llm.counting import CountLookup, partition_into_blocks, with_corpus_counts
from cubeloom.llm.shuffles import checkpoint_and_release_shuffles
from cubeloom.llm.words import Words, split_words


def score_documents(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    learn_from: Column | None = None,
    passes: int = 2,
) -> DataFrame:
    """Score each document using n-gram counts from all others, or those matching ``learn_from``.

    A word's score is the count of the longest n-gram that ends at it and occurs in another
    document, divided by the count of that n-gram's context and multiplied by ``backoff`` for each
    context word dropped. An out-of-vocabulary word backs off once more, to a count of one. Counts
    are leave-one-out, since any text would score well on its own n-grams; duplicates of the
    document still count. Text is split on whitespace, A-Z is lowercased, and contexts do not cross
    document boundaries.

    Returns ``doc_id``, ``n_words``, ``log10_score``, ``perplexity`` and ``matches``, a histogram
    of words by matched n-gram length (0 to ``order``). A text that is null or has no words scores
    0 and has a null perplexity. Duplicate rows count as duplicate documents. Rows with a null id
    are ignored, as are other columns. ``passes`` trades runtime for local disk usage and does not
    affect the result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("the order must be at least 1 and the backoff in (0, 1]")

    def extract_ngrams(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _exploded_ngrams(split_words(block["text"]), order)[:2]

    def sum_scores(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        keys, rows, end_positions = _exploded_ngrams(split_words(block["text"]), order)
        counts = lookup_counts(keys, rows).elsewhere
        scores, match_lengths = _word_scores(counts, end_positions, math.log10(backoff))
        rows = rows[: len(scores)]
        n_docs = len(block)
        n_bins = order + 1
        match_counts = np.bincount(
            rows * n_bins + match_lengths, minlength=n_docs * n_bins
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "is_counted": block["is_counted"],
                "n_words": np.bincount(rows, minlength=n_docs),
                "partial_score": np.bincount(rows, scores, n_docs).astype(float),
                "matches": list_array(match_counts, np.arange(n_docs + 1) * n_bins),
            }
        )

    schema = "doc_id long, is_counted boolean, n_words long, partial_score double, matches array<long>"
    blocks = partition_into_blocks(docs, learn_from)
    partial_scores = checkpoint_and_release_shuffles(
        with_corpus_counts(blocks, extract_ngrams, sum_scores, schema, 6, passes)
    )
    n_corpus_words = (
        partial_scores.filter("is_counted").agg(F.sum("n_words")).first()[0] or 0
    )
    n_other_words = expr(f"greatest({n_corpus_words}L - if(is_counted, n_words, 0), 1)")
    score = col("partial_score") - expr("matches[0] + matches[1]") * log10(
        n_other_words
    )
    return partial_scores.select(
        "doc_id",
        "n_words",
        score.alias("log10_score"),
        F.pow(10.0, try_divide(-score, "n_words")).alias("perplexity"),
        "matches",
    )


def _exploded_ngrams(
    words: Words, order: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return n-gram hashes and row indices ordered by n, plus last-word positions for each n."""
    hashes = words.hashes()
    rows = parent_indices(words.counts)
    pos_in_doc = np.arange(len(hashes)) - words.offsets[rows]
    ngrams = hashes
    keys = [hashes]
    end_positions = [np.arange(len(hashes))]
    for context_length in range(1, order):
        ngrams = mix64(ngrams[:-1]) + hashes[context_length:]
        end_positions.append(np.flatnonzero(pos_in_doc >= context_length))
        keys.append(ngrams[end_positions[-1] - context_length])
    return np.concatenate(keys), rows[np.concatenate(end_positions)], end_positions


def _word_scores(
    counts: np.ndarray, end_positions: list[np.ndarray], log_backoff: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log score and match length. Unigram scores are not yet normalized."""
    counts_by_length = np.split(
        counts, np.cumsum([len(ends) for ends in end_positions[:-1]])
    )
    context_counts = counts_by_length[0]
    match_lengths = (context_counts > 0).astype(int)
    scores = np.log10(np.maximum(context_counts, 1)) + log_backoff * (1 - match_lengths)
    for length, (ends, ngram_counts) in enumerate(
        zip(end_positions[1:], counts_by_length[1:], strict=True), 2
    ):
        scores[ends] += log_backoff
        ends, ngram_counts = ends[ngram_counts > 0], ngram_counts[ngram_counts > 0]
        scores[ends] = np.log10(
            ngram_counts / np.maximum(context_counts[ends - 1], ngram_counts)
        )
        match_lengths[ends] = length
        context_counts = np.zeros_like(context_counts)
        context_counts[ends] = ngram_counts
    return scores, match_lengths
