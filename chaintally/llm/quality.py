"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) of document statistics.

High-quality prose forms one tight cluster in feature space, while low-quality text deviates in many directions.
Per-class covariances capture this, which a linear classifier can't. Fitting needs only sums and sums of products, so
it uses every labelled row, and only statistics are shuffled, never texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col

from chaintally.llm.arrays import list_array, reduce_segments, run_start_mask, sigmoid
from chaintally.llm.frames import binary_labels, map_text_chunks
from chaintally.llm.texts import DIGIT, OTHER, SPACE, UPPER, RangeHasher, TextBatch
from chaintally.operators.joins import lookup_join
from chaintally.storage.scratch import drop_materialized, materialize

# Ordinary sentence punctuation. Any other character that is not a letter, digit or space counts as a symbol.
SENTENCE_MARKS = ".,;:?'\"()-"

STATISTICS = (
    "words",
    "word_length",
    "upper_case",
    "digits",
    "sentence_marks",
    "symbols",
    "short_words",
    "repeated_words",
    "commonest_word",
    "stutter",
)

# Pseudo-count of plain five-letter words added to every text, to smooth the ratios of short texts.
PLAIN_WORDS = 20

THRESHOLD = 0.3


@dataclass(frozen=True)
class Gaussian:
    """A class density weighted by its prior. The covariance is factored once, so scoring takes one matrix product."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        whitened = (statistics - self.mean) @ self.inverse_cholesky.T
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class Discriminant:
    bad: Gaussian
    good: Gaussian

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of statistics."""
        return sigmoid(
            self.good.log_density(statistics) - self.bad.log_density(statistics)
        )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on ``doc_id, label`` rows, and return each ``doc_id`` with its probability of being good as ``score``.

    A null or empty text is scored as a text without words. Duplicate rows get equal scores, and a row with a null id
    is scored but excluded from training. Without examples of both classes, every score is the smoothed fraction of
    good labels, which is 0.5 if there are no labels.
    """
    stats_df = _materialize_statistics(docs)
    model = _fit_from_statistics(stats_df, labels)
    return stats_df.select("doc_id", _score_statistics(model).alias("score"))


def fit_discriminant(
    docs: DataFrame, labels: DataFrame, **regularisation: float
) -> Discriminant:
    """Fit the model used by :func:`score_quality`. Optional ``pooling`` and ``shrinkage`` each range from 0 to 1."""
    stats_df = _materialize_statistics(docs)
    model = _fit_from_statistics(stats_df, labels, **regularisation)
    drop_materialized(stats_df)
    return model


def filter_by_quality(
    docs: DataFrame, model: Discriminant, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the unmodified rows whose text scores at least ``threshold``."""
    prediction = map_text_chunks(
        lambda texts: [model.probability(compute_text_statistics(texts))],
        "score double",
    )
    return docs.filter(prediction["score"] >= threshold)


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """Compute each text's :data:`STATISTICS`: log sizes, and arcsine square roots of ratios to stabilise variance."""
    texts = TextBatch.of_characters(column)
    char_classes = texts.classes()
    words = texts.runs(char_classes != SPACE)
    non_space_counts = reduce_segments(np.add, words.lengths, words.bounds)
    is_punctuation = np.isin(
        texts.codes, [ord(char) for char in SENTENCE_MARKS], kind="sort"
    )

    hashes = RangeHasher(texts.codes)(words.starts, words.ends)
    keys = (words.owners.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))
    run_starts = np.flatnonzero(run_start_mask(np.sort(keys)))
    repeat_counts = np.diff(run_starts, append=len(keys)) - 1
    distinct_bounds = np.searchsorted(run_starts, words.bounds)

    smoothed_words = words.counts + PLAIN_WORDS
    smoothed_chars = non_space_counts + 5 * PLAIN_WORDS

    def arcsine_word_ratio(count: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / smoothed_words))

    def arcsine_char_ratio(mask: np.ndarray) -> np.ndarray:
        return np.arcsin(
            np.sqrt(
                np.diff(np.searchsorted(np.flatnonzero(mask), texts.bounds))
                / smoothed_chars
            )
        )

    statistics = {
        "words": np.log(smoothed_words),
        "word_length": np.log(smoothed_chars / smoothed_words),
        "upper_case": arcsine_char_ratio(char_classes == UPPER),
        "digits": arcsine_char_ratio(char_classes == DIGIT),
        "sentence_marks": arcsine_char_ratio(is_punctuation),
        "symbols": arcsine_char_ratio((char_classes == OTHER) & ~is_punctuation),
        "short_words": arcsine_word_ratio(
            reduce_segments(np.add, words.lengths <= 3, words.bounds)
        ),
        "repeated_words": arcsine_word_ratio(
            reduce_segments(np.add, repeat_counts, distinct_bounds)
        ),
        "commonest_word": arcsine_word_ratio(
            reduce_segments(np.maximum, repeat_counts, distinct_bounds)
        ),
        "stutter": arcsine_word_ratio(
            reduce_segments(np.add, ~run_start_mask(keys), words.bounds)
        ),
    }
    return np.column_stack([statistics[name] for name in STATISTICS])


def _materialize_statistics(docs: DataFrame) -> DataFrame:
    def compute_batch_statistics(texts: pa.Array) -> list[pa.Array]:
        return [
            list_array(
                np.arange(len(texts) + 1) * len(STATISTICS),
                compute_text_statistics(texts).ravel(),
            )
        ]

    return materialize(
        docs.select(
            "doc_id",
            map_text_chunks(compute_batch_statistics, "x array<double>")["x"].alias(
                "statistics"
            ),
        )
    )


def _score_statistics(model: Discriminant) -> Column:
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(
            model.probability(
                statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
            )
        )

    return arrow_udf(score, "double")("statistics")


def _fit_from_statistics(
    stats_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit the model, shrinking each class covariance towards the pooled covariance and then the overall variances."""
    counts, sums, products = _moments(stats_df, labels)
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        zero_mean = np.zeros(len(STATISTICS))
        identity = np.eye(len(STATISTICS))
        return Discriminant(
            *(Gaussian.of(zero_mean, identity, prior) for prior in priors)
        )

    means = sums / counts[:, None]
    scatter_matrices = products - sums[:, :, None] * means[:, None, :]
    pooled_cov = scatter_matrices.sum(axis=0) / counts.sum()
    variances = (
        np.diag(pooled_cov)
        + np.square(means[0] - means[1]) * counts.prod() / counts.sum() ** 2
    )
    gaussians = []
    for count, mean, scatter, prior in zip(counts, means, scatter_matrices, priors):
        blended_cov = (1 - pooling) * scatter / count + pooling * pooled_cov
        # A class with few rows has an unreliable covariance estimate, so apply more shrinkage.
        weight = max(shrinkage, len(STATISTICS) / (len(STATISTICS) + count))
        gaussians.append(
            Gaussian.of(
                mean,
                (1 - weight) * blended_cov + weight * np.diag(variances + 1e-3),
                prior,
            )
        )
    return Discriminant(*gaussians)


def _moments(
    stats_df: DataFrame, labels: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row counts, sums and sums of products of the statistics for labels 0 and 1."""
    num_features = len(STATISTICS)
    features = [col("statistics")[index] for index in range(num_features)]
    pairs = list(combinations_with_replacement(range(num_features), 2))
    valid_labels = materialize(binary_labels(labels))
    totals = (
        lookup_join(stats_df, valid_labels, "doc_id")
        .groupBy("label")
        .agg(
            F.count("*"),
            array(*map(F.sum, features)),
            array(*(F.sum(features[i] * features[j]) for i, j in pairs)),
        )
        .collect()
    )
    drop_materialized(valid_labels)

    counts = np.zeros(2)
    sums = np.zeros((2, num_features))
    products = np.zeros((2, num_features, num_features))
    rows, columns = np.transpose(pairs)
    for label, count, label_sums, label_products in totals:
        counts[label], sums[label] = count, label_sums
        products[label, rows, columns] = products[label, columns, rows] = label_products
    return counts, sums, products
