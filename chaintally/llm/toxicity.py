"""Toxicity scoring with a CNN and a decision threshold calibrated per language.

The network is trained on a bounded sample of labelled texts, and the remaining labelled rows are used for calibration.
Per-language thresholds compensate for the weaker logits of languages with few examples. Language is detected from the
text, so a missing or incorrect language tag can't affect a score. Only the sampled texts are shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from chaintally.llm.arrays import sigmoid
from chaintally.llm.frames import (
    binary_labels,
    bounded_sample,
    map_text_chunks,
    valid_utf8_text,
)
from chaintally.llm.language import LanguageModel, discover_languages
from chaintally.llm.text_cnn import TextCNN, hash_words
from chaintally.llm.texts import iter_chunks
from chaintally.operators.joins import lookup_join
from chaintally.storage.scratch import drop_materialized, materialize

# Grid of candidate thresholds, in log-odds.
GRID_STEP = 0.05
GRID = np.arange(-300, 301) * GRID_STEP
# One fold is always held out of training, so that even a small label set leaves rows for calibration.
CALIBRATION_FOLDS = 5
# Weight, in rows, of the global error curve used to smooth each language's error curve.
SHARED_ROWS = 100
LANGUAGE_SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class ToxicityModel:
    network: TextCNN
    languages: LanguageModel
    thresholds: dict[str, float]
    default_threshold: float


def score_toxicity(
    docs: DataFrame, labels: DataFrame, **sample_options: int
) -> DataFrame:
    """Train on ``doc_id, label`` rows and return each document's ``doc_id``, ``score``, ``language`` and ``threshold``.

    The score is the sigmoid of the logit minus the language's threshold; a score of 0.5 or more means toxic. Null or
    empty text is scored as having no words. Duplicate rows get identical scores, and rows with a null id are scored but
    excluded from training. If either class is missing, all documents get the same score, which is below 0.5 when there
    are no labels. See :func:`fit_toxicity` for ``sample_options``.
    """
    return _calibrate_scores(*_fit(docs, labels, **sample_options))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, **sample_options: int
) -> ToxicityModel:
    """Fit a model for use with :func:`apply_toxicity`.

    The network is trained on untruncated texts, up to ``sample_rows`` (4,000) and ``sample_bytes`` (16 MB) per class.
    """
    model, raw_scores = _fit(docs, labels, **sample_options)
    drop_materialized(raw_scores)
    return model


def apply_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score documents with a fitted model, returning the same columns as :func:`score_toxicity`."""
    return _calibrate_scores(
        model, _predict_raw_scores(docs, model.network, model.languages)
    )


def _fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 16 << 20,
) -> tuple[ToxicityModel, DataFrame]:
    matched_labels = materialize(
        binary_labels(labels).join(docs.select("doc_id").distinct(), "doc_id")
    )
    eligible_labels = matched_labels.filter(
        pmod(F.hash("doc_id"), lit(CALIBRATION_FOLDS)) != 0
    )
    train_labels = materialize(bounded_sample(eligible_labels, sample_rows))
    examples = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        broadcast(train_labels), "doc_id"
    )
    sample = bounded_sample(examples.select("label", "text"), sample_rows, sample_bytes)
    sample = (
        sample.withColumn("lot", xxhash64("text", "label")).toArrow().sort_by("lot")
    )

    texts = sample["text"].combine_chunks()
    hashed_texts = [
        buckets for chunk in iter_chunks(texts) for buckets in hash_words(chunk)
    ]
    network = TextCNN.trained(hashed_texts, sample["label"].to_numpy())
    languages = discover_languages(texts[:LANGUAGE_SAMPLE_ROWS])
    raw_scores = materialize(_predict_raw_scores(docs, network, languages))
    held_out = lookup_join(raw_scores, matched_labels, "doc_id").join(
        broadcast(train_labels), "doc_id", "left_anti"
    )
    model = ToxicityModel(network, languages, *_fit_thresholds(held_out))
    drop_materialized(matched_labels, train_labels)
    return model, raw_scores


def _predict_raw_scores(
    docs: DataFrame, network: TextCNN, languages: LanguageModel
) -> DataFrame:
    def predict_batch(texts: pa.Array) -> list:
        return [
            [network.logit(buckets) for buckets in hash_words(texts)],
            languages.nearest(texts)[0],
        ]

    prediction = map_text_chunks(predict_batch, "logit double, language string").alias(
        "response"
    )
    return docs.select("doc_id", prediction).select("doc_id", "response.*")


def _fit_thresholds(labelled_scores: DataFrame) -> tuple[dict[str, float], float]:
    """Return the per-language thresholds and the global threshold that minimise classification error.

    Errors are smoothed with a sigmoid, which centres a threshold in the gap between classes rather than at its edge.
    """
    bin_index = F.round((col("logit") - GRID[0]) / GRID_STEP)
    bin_index = greatest(least(bin_index, lit(len(GRID) - 1)), lit(0)).cast("int")
    histogram = (
        labelled_scores.groupBy("language", "label", bin_index).count().collect()
    )

    losses = {row["language"]: np.zeros(len(GRID)) for row in histogram}
    for language, label, bin_index, count in sorted(histogram):
        losses[language] += count * sigmoid(
            (GRID - GRID[bin_index]) * (4 if label else -4)
        )
    # The L2 penalty favours the network's default threshold of zero when the data is inconclusive.
    penalty = 0.02 * np.square(GRID)
    global_loss = sum(losses[language] for language in sorted(losses)) + penalty
    prior_loss = (
        global_loss
        * SHARED_ROWS
        / max(sum(row["count"] for row in histogram), SHARED_ROWS)
    )
    thresholds = {
        language: float(GRID[np.argmin(loss + prior_loss + penalty)])
        for language, loss in losses.items()
    }
    return thresholds, float(GRID[global_loss.argmin()])


def _calibrate_scores(model: ToxicityModel, raw_scores: DataFrame) -> DataFrame:
    threshold = lit(model.default_threshold)
    for language, language_threshold in model.thresholds.items():
        threshold = when(col("language") == language, language_threshold).otherwise(
            threshold
        )
    score = 1 / (1 + exp(threshold - col("logit")))
    return raw_scores.select(
        "doc_id", score.alias("score"), "language", threshold.alias("threshold")
    )
