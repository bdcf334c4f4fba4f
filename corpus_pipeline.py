"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact and tokenize.

Each stage takes the session, the previous stage's output, and the corpus directory, which contains the labels and
the benchmark. All stages except the last preserve their input columns.

Null or empty text goes through the quality filter like any other text, never matches as a duplicate, benchmark
overlap or PII, and is encoded as just the EOS token. The second stage deduplicates identical rows and rows that share
an id. Rows with a null id are never treated as duplicates. Nulls in other columns and extra columns pass through,
except that the last stage reserves the column names ``ids``, ``n_tokens``, ``decoded`` and ``lossless``. Empty input
produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from chaintally.llm import (
    decontamination,
    near_duplicates,
    personal_data,
    quality,
    tokenization,
)
from chaintally.llm.corpus import Corpus
from chaintally.storage.scratch import drop_materialized, materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents' labels and drop the documents it rejects."""
    model = quality.fit_discriminant(
        docs, Corpus(spark, sf_dir).training_labels("quality")
    )
    return quality.filter_by_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return decontamination.remove_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    redacted = personal_data.redact(docs, personal_data.fit_tagger(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ``ids`` (including EOS), their count ``n_tokens``, and the round-trip flag ``lossless``."""
    tokenized = tokenization.round_trip(docs, tokenization.load_default_model())
    lossless = col("decoded") == coalesce("text", lit(""))
    return tokenized.withColumns(
        {"n_tokens": size("ids").cast("long"), "lossless": lossless}
    ).drop("decoded")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared directory."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs
