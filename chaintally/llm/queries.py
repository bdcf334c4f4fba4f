"""Entry points that run each operator with its production settings, given a Spark session and a corpus directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
    when,
)

from chaintally.llm import (
    chat,
    decontamination,
    language,
    language_model,
    near_duplicates,
    personal_data,
    quality,
    tokenization,
    toxicity,
    vector_search,
)
from chaintally.llm.corpus import Corpus, in_fold, in_holdout_fold
from chaintally.llm.minhash import SimilarityConfig
from chaintally.llm.patterns import PATTERN_KINDS


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels."""
    corpus = Corpus(spark, folder)
    return _predictions(
        quality.score_quality(corpus.documents, corpus.training_labels("quality")),
        quality.THRESHOLD,
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, counting matches of at least 10 consecutive words."""
    corpus = Corpus(spark, folder)
    return decontamination.find_contamination(
        corpus.documents.select("doc_id", "text"), corpus.benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(col("item_ids"), ",").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce("longest_match.length", lit(0)).alias("longest_match"),
        col("longest_match.start").alias("longest_match_start"),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation once per participant, with that participant as the assistant, and add loss masks."""
    return chat.render_participant_views(Corpus(spark, folder).conversations)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document. Return counts and a digest of the pattern matches, plus all spans as a string."""
    docs = Corpus(spark, folder).documents
    return personal_data.find_personal_data(
        docs, personal_data.fit_tagger(docs)
    ).select(
        "doc_id",
        *(
            _count_occurrences(col("pattern_spans.kind"), kind).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        _digest(_format_spans("pattern_spans"), ",").alias("base_sha256"),
        array_join(_format_spans("spans"), ",").alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions, holding out 25% of the labels."""
    held_out = in_fold(2, 4)
    docs = Corpus(spark, folder).documents.withColumn(
        "lang", when(~held_out, col("lang"))
    )
    return language.identify_languages(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        "score",
        (col("language") == language.UNDETERMINED).alias("rejected"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 20% of the labels."""
    corpus = Corpus(spark, folder)
    return _predictions(
        toxicity.score_toxicity(corpus.documents, corpus.training_labels("toxic")), 0.5
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out 10% of the documents."""
    held_out = in_fold(0, 10)
    scores = language_model.score_texts(
        Corpus(spark, folder).documents, training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    vectors = Corpus(spark, folder).embeddings.select(
        "vec_id", vector_search.quantize("embedding", 64).alias("vector")
    )
    return vector_search.top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents that share 80% of their four-word shingles and pick one to keep per cluster."""
    return near_duplicates.find_near_duplicates(
        Corpus(spark, folder).documents, SimilarityConfig(shingle_words=4)
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenization.round_trip(
        Corpus(spark, folder).documents, tokenization.load_default_model()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _digest(col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def sql_definition(name: str) -> str:
    """Load a query's DuckDB SQL equivalent, which reads views named after the corpus tables. Not all have one."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    extra_columns = [name for name in scores.columns if name not in ("doc_id", "score")]
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        in_holdout_fold().alias("held_out"),
        "score",
        predicted,
        *extra_columns,
    )


def _digest(values: Column, separator: str) -> Column:
    return sha2(array_join(values, separator), 256)


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")


def _format_spans(column_name: str) -> Column:
    return transform(
        column_name,
        lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
    )
