"""A document quality classifier trained with positive-unlabelled (PU) learning.

The corpus is a mixture of high- and low-quality documents. Given the class prior (the fraction
of positives), the loss on negatives can be estimated without negative labels: it is the corpus
loss minus the prior times the loss on the trusted documents. Clipping that estimate at zero
prevents the model from overfitting its noise (Kiryo et al., 2017).

The model is linear in ``text_signals`` and uses the sigmoid loss. Training is full-batch: each
step aggregates statistics over all documents on the executors, without sampling.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, arrow_udf, col, lit, make_valid_utf8

from cubeloom.llm.arrays import list_array, chunk_texts
from cubeloom.llm.shuffles import checkpoint_and_release_shuffles
from cubeloom.llm.text_signals import SIGNALS, text_signals

_N_WEIGHTS = len(SIGNALS) + 1
# Line search step sizes, all evaluated in a single pass over the data.
_STEP_SIZES = (0.0, 0.25, 1.0, 3.0)
# Regularises the ranking: overfitting a small trusted set would underestimate the prior.
_SHRINKAGE = 16
_RATIO_BINS = np.linspace(-1, 3, 401)


@dataclass(frozen=True)
class QualityModel:
    """A linear model: one weight per entry in ``SIGNALS``, a bias and the training class prior."""

    weights: tuple[float, ...]
    bias: float
    prior: float


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    ridge: float = 1e-4,
    max_passes: int = 10,
) -> QualityModel:
    """Minimise the non-negative PU risk, using the ``doc_id`` values in ``trusted`` as positives.

    All of ``docs`` is the unlabelled set. The class prior is estimated if not provided. Trusted
    ids that are null, duplicated or missing from ``docs`` have no effect. If there are no trusted
    documents, the returned model scores every text 0.5.
    """
    labels = trusted.select("doc_id", lit(True).alias("is_trusted")).distinct()
    examples = docs.select("doc_id", _signals_column(col("text")).alias("signals"))
    examples = checkpoint_and_release_shuffles(
        examples.join(labels, "doc_id", "left").drop("doc_id").fillna(False)
    )
    moments = _aggregate_statistic(examples, lambda x: x.T @ x)
    if not moments[0, -1, -1]:
        return QualityModel((0.0,) * len(SIGNALS), 0.0, 0.5 if prior is None else prior)
    sample_sizes = moments[:, -1, -1]
    trusted_moments, corpus_moments = moments / sample_sizes[:, None, None]
    # Scaling the penalty by each signal's variance is equivalent to standardising the signals.
    variances = np.diag(np.diag(corpus_moments) - corpus_moments[-1] ** 2 + 1e-6)

    # Fit the trusted-to-corpus density ratio by least squares, for ranking and initialisation.
    shrinkage = _SHRINKAGE / math.sqrt(sample_sizes[0]) * variances
    ratio_weights = np.linalg.solve(corpus_moments + shrinkage, trusted_moments[-1])
    prior = _estimate_prior(examples, ratio_weights) if prior is None else prior
    initial_weights = 4 * (prior * ratio_weights - np.eye(_N_WEIGHTS)[-1] / 2)
    *weights, bias = _minimise_risk(
        examples, sample_sizes, prior, initial_weights, ridge * variances, max_passes
    )
    return QualityModel(tuple(map(float, weights)), float(bias), prior)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    The score depends only on the full ``text``, so identical texts get the same score. Null text
    is scored as an empty string. All rows are preserved.
    """
    weights = np.array(model.weights)

    @arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (chunk for batch in batches for chunk in chunk_texts(batch)):
            yield pa.array(
                _sigmoid((text_signals(texts) * weights).sum(axis=1) + model.bias)
            )

    scored = docs.withColumn("score", score_texts(make_valid_utf8("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def non_negative_risk(
    trusted_score: np.ndarray, corpus_score: np.ndarray, prior: float
):
    """Compute the sigmoid-loss PU risk from the mean trusted score and mean corpus score."""
    return prior * (1 - trusted_score) + np.maximum(
        corpus_score - prior * trusted_score, 0
    )


def _estimate_prior(examples: DataFrame, ratio_weights: np.ndarray) -> float:
    """Estimate the class prior using best-bin estimation (Garg et al., 2021).

    Only positives score above a high enough threshold, so the fraction of the corpus above it is
    the prior times the fraction of the trusted set above it. The chosen threshold minimises the
    upper bound on the ratio of these fractions.
    """

    def histogram(x: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.digitize(x @ ratio_weights, _RATIO_BINS), minlength=len(_RATIO_BINS) + 1
        )

    tail_counts = _aggregate_statistic(examples, histogram)[:, ::-1].cumsum(axis=1)
    sample_sizes = tail_counts[:, -1]
    trusted_fraction, corpus_fraction = (tail_counts / sample_sizes[:, None])[
        :, tail_counts[0] > 0
    ]
    best = np.argmin(
        (corpus_fraction + np.sum(1 / np.sqrt(sample_sizes))) / trusted_fraction
    )
    return float(min(corpus_fraction[best] / trusted_fraction[best], 1))


def _minimise_risk(
    examples: DataFrame,
    sample_sizes: np.ndarray,
    prior: float,
    weights: np.ndarray,
    penalty: np.ndarray,
    max_passes: int,
) -> np.ndarray:
    """Run preconditioned gradient descent, taking the best of several step sizes on each pass."""
    candidates = weights[None]
    for iteration in range(max_passes):
        sums = _aggregate_statistic(
            examples,
            lambda x, trial_weights=candidates: _candidate_moments(x, trial_weights),
        )
        trusted_stats, corpus_stats = sums / sample_sizes[:, None, None, None]
        risks = non_negative_risk(
            trusted_stats[:, -1, -1], corpus_stats[:, -1, -1], prior
        )
        best = np.argmin(risks + ((candidates @ penalty) * candidates).sum(axis=1) / 2)
        weights = candidates[best]
        trusted_stats = trusted_stats[best]
        corpus_stats = corpus_stats[best]
        if iteration and not best:
            break
        gradient = penalty @ weights - prior * trusted_stats[-2]
        if corpus_stats[-1, -1] > prior * trusted_stats[-1, -1]:
            gradient += corpus_stats[-2] - prior * trusted_stats[-2]
        candidates = weights - np.outer(
            _STEP_SIZES, np.linalg.solve(corpus_stats[:-1] + penalty, gradient)
        )
    return weights


def _candidate_moments(x: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute the second moments of ``x`` weighted by the sigmoid derivative, per candidate.

    The last column of ``x`` is constant, so the last moment row is the gradient of the summed
    score. One extra row is appended, whose last element is that sum.
    """
    return np.stack(
        [
            np.vstack(((x.T * (scores * (1 - scores))) @ x, scores @ x))
            for scores in _sigmoid(candidates @ x.T)
        ]
    )


def _aggregate_statistic(
    examples: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum an additive statistic over the trusted examples and over all examples, in that order."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.ones((len(batch), _N_WEIGHTS))
            x[:, :-1] = (
                batch["signals"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), _N_WEIGHTS - 1)
            )
            sums = np.array(
                [statistic(x[np.asarray(batch["is_trusted"])]), statistic(x)], float
            )
            yield pa.record_batch(
                {"sums": list_array(sums.ravel(), np.array([0, sums.size]))}
            )

    shape = (2, *statistic(np.empty((0, _N_WEIGHTS))).shape)
    partial_sums = examples.mapInArrow(compute_partial_sums, "sums array<double>")
    zeros = examples.sparkSession.range(0, 1, 1, 1).select(
        array_repeat(lit(0.0), math.prod(shape))
    )
    total = (
        partial_sums.union(zeros)
        .agg(Summarizer.sum(array_to_vector(col("sums"))))
        .first()[0]
    )
    return total.toArray().reshape(shape)


def _signals_column(text: Column) -> Column:
    @arrow_udf("array<float>")
    def compute_signals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (chunk for batch in batches for chunk in chunk_texts(batch)):
            values = text_signals(texts).astype(np.float32).ravel()
            yield list_array(values, len(SIGNALS) * np.arange(len(texts) + 1))

    return compute_signals(make_valid_utf8(text))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
