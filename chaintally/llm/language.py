"""Nearest-centroid language identification with multiple TF-IDF centroids per language.

Document frequencies and rejection thresholds are computed from all labelled documents. Only the centroids are fitted
on a bounded sample, with one task per language. No text outside that sample is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, log, median, when

from chaintally.llm.arrays import list_array, reduce_segments
from chaintally.llm.centroids import ngram_counts, spherical_k_means
from chaintally.llm.frames import bounded_sample, map_text_chunks, valid_utf8_text
from chaintally.llm.texts import iter_chunks
from chaintally.storage.scratch import materialize

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 15


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier. ``languages[i]`` is the language of ``centroids[i]``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    longest_ngram: int = MAX_NGRAM_LENGTH

    def nearest(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's nearest language, cosine similarity to that centroid, and n-gram count."""
        counts = ngram_counts(texts, self.longest_ngram, len(self.idf).bit_length() - 1)
        num_ngrams = reduce_segments(np.add, counts.values, counts.bounds)
        # The last column is a fallback, selected only if the text has no letters or the model has no languages.
        similarities = np.column_stack(
            [
                counts.weighted(self.idf).dot(self.centroids),
                np.where(num_ngrams, -1, 1e-300),
            ]
        )
        languages = pa.array([*self.languages, UNDETERMINED]).take(
            similarities.argmax(axis=1)
        )
        return (
            languages,
            np.clip(similarities[:, :-1].max(axis=1, initial=0), 0, 1),
            num_ngrams,
        )


def identify_languages(
    docs: DataFrame, tolerance: float = 0.25, **fit_kwargs: int
) -> DataFrame:
    """Train on documents with a non-null ``lang``, then predict every document's language from its text alone.

    Returns ``doc_id``, the ``nearest`` language, the cosine similarity ``score`` to its centroid, and the final
    ``language``. The final language is ``und`` if the score is below ``1 - tolerance`` times the median for correctly
    classified documents of that language and similar length. This rejects gibberish and unseen languages.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if there is no usable training data.
    Ties are broken by language name, ascending. ``fit_kwargs`` are forwarded to :func:`fit_languages`.
    """
    model = fit_languages(docs, **fit_kwargs)
    prediction = map_text_chunks(
        model.nearest, "nearest string, score double, ngrams long"
    ).alias("match")
    length_bucket = floor(log(4.0, col("match.ngrams") + 1)).alias("length_class")
    scored_df = materialize(
        docs.select("doc_id", "lang", prediction).select(
            "doc_id", "lang", "match.*", length_bucket
        )
    )

    # One median per language and power-of-four length bucket. Rounding limits the distinct values it must buffer.
    correct_df = scored_df.filter(col("lang").cast("string") == col("nearest"))
    medians_df = correct_df.groupBy("nearest", "length_class").agg(
        median(F.round("score", 3)).alias("usual")
    )
    below_threshold = col("score") < (1 - tolerance) * coalesce(
        "usual", medians_df.agg(F.min("usual")).scalar()
    )
    language = (
        when(below_threshold, UNDETERMINED).otherwise(col("nearest")).alias("language")
    )
    joined_df = scored_df.join(
        broadcast(medians_df), ["nearest", "length_class"], "left"
    )
    return joined_df.select("doc_id", "nearest", "score", language)


def fit_languages(
    docs: DataFrame,
    centroids: int = 4,
    sample_rows: int = 2000,
    sample_bytes: int = 8 << 20,
) -> LanguageModel:
    """Fit ``centroids`` clusters per ``lang``, sampling up to ``sample_rows`` and ``sample_bytes`` of whole texts."""
    label = col("lang").cast("string").alias("label")
    labelled_df = docs.filter("lang IS NOT NULL").select(
        label, valid_utf8_text().alias("text")
    )
    idf = _inverse_document_frequencies(labelled_df)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        counts = ngram_counts(
            sample["text"].sort().combine_chunks(), MAX_NGRAM_LENGTH, BUCKET_BITS
        )
        lang_centroids, _ = spherical_k_means(counts.weighted(idf), centroids)
        vectors = list_array(
            np.arange(len(lang_centroids) + 1) * len(idf), lang_centroids.ravel()
        )
        return pa.table(
            {"label": sample["label"][: len(lang_centroids)], "centroid": vectors}
        )

    samples_by_label = bounded_sample(labelled_df, sample_rows, sample_bytes).groupBy(
        "label"
    )
    centroid_table = (
        samples_by_label.applyInArrow(
            fit_centroids, "label string, centroid array<float>"
        )
        .toArrow()
        .sort_by("label")
    )
    vectors = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(idf))
    )
    return LanguageModel(idf, vectors, centroid_table["label"].to_pylist())


def discover_languages(
    texts: pa.Array, max_clusters: int = 24, similarity_threshold: float = 0.85
) -> LanguageModel:
    """Fit a model on an unlabelled sample, numbering the discovered languages by descending cluster size.

    Texts are over-clustered on character bigrams, which depend far more on language than on topic. A cluster is dropped
    if its cosine similarity to a larger retained cluster is at least ``similarity_threshold``.
    """
    uniform_idf = np.ones(1 << 12, np.float32)
    if not len(texts):
        return LanguageModel(
            uniform_idf, np.zeros((0, len(uniform_idf)), np.float32), [], 2
        )
    centroids, sizes = spherical_k_means(
        ngram_counts(texts, 2, 12).weighted(uniform_idf), max_clusters
    )
    distinct_centroids = []
    for centroid in centroids[np.argsort(-sizes, kind="stable")]:
        if all(centroid @ other < similarity_threshold for other in distinct_centroids):
            distinct_centroids.append(centroid)
    names = [f"language {i}" for i in range(1, len(distinct_centroids) + 1)]
    return LanguageModel(
        uniform_idf, np.reshape(distinct_centroids, (-1, len(uniform_idf))), names, 2
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    num_buckets = 1 << BUCKET_BITS

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count a partition's documents per n-gram bucket. An extra last bucket holds the total document count."""
        doc_freqs = np.zeros(num_buckets + 1, np.int64)
        for batch in batches:
            doc_freqs[num_buckets] += len(batch)
            for chunk in iter_chunks(batch["text"]):
                doc_freqs += np.bincount(
                    ngram_counts(chunk, MAX_NGRAM_LENGTH, BUCKET_BITS).buckets,
                    minlength=num_buckets + 1,
                )
        nonzero_buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            [nonzero_buckets, doc_freqs[nonzero_buckets]], ["bucket", "documents"]
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "bucket long, documents long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(num_buckets + 1)
    doc_freqs[totals["bucket"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[num_buckets]) / (1 + doc_freqs[:num_buckets]))
    ).astype(np.float32)
