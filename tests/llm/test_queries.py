"""Test the queries and pipeline on the sample corpus, an empty corpus and a synthetic corpus with injected defects."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from random import Random
from zlib import crc32

import pandas as pd
import pytest

import corpus_pipeline
from chaintally.llm import queries
from chaintally.llm.__main__ import main
from chaintally.llm.corpus import Corpus
from chaintally.llm.patterns import pattern_spans
from chaintally.llm.tokenization import decode, load_default_model
from chaintally.storage.scratch import materialize
from chaintally.storage.tables import read_table
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    SCHEMAS,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)

QUERIES_WITH_SQL = [
    "benchmark_contamination",
    "nearest_embeddings",
    "near_duplicate_components",
]
QUERIES_WITHOUT_SQL = [
    "quality_scores",
    "chat_perspectives",
    "personal_data_spans",
    "document_languages",
    "toxicity_scores",
    "language_model_scores",
    "piece_round_trip",
]


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, sample, tmp_path_factory):
    """Run every query on the sample and an empty corpus, concurrently because they mostly wait on query planning."""
    corpus_dirs = {
        "sample": sample,
        "empty": write_corpus(tmp_path_factory.mktemp("corpus")),
    }
    with ThreadPoolExecutor(4) as pool:
        futures = {
            ("pipeline", "empty"): pool.submit(
                corpus_pipeline.run, spark, corpus_dirs["empty"]
            )
        }
        for name in QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL:
            futures |= {
                (name, key): pool.submit(getattr(queries, name), spark, path)
                for key, path in corpus_dirs.items()
            }
    return futures


@pytest.fixture(scope="module")
def with_truth(results, sample):
    """Return a function that joins a query's result one-to-one with the documents and their ground-truth labels."""
    ground_truth = pd.read_parquet(f"{sample}/documents.parquet").merge(
        pd.read_parquet(f"{sample}/labels.parquet"), "left"
    )

    def join_ground_truth(name):
        rows = (
            results[name, "sample"]
            .result()
            .toPandas()
            .merge(ground_truth, on="doc_id", validate="one_to_one")
        )
        assert len(rows) == len(ground_truth)
        return rows

    return join_ground_truth


def assign_folds(rows, num_folds):
    return rows.doc_id.map(lambda doc_id: crc32(str(doc_id).encode()) % num_folds)


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL, "pipeline"])
def test_empty_corpus_returns_no_rows(results, name):
    assert results[name, "empty"].result().collect() == []


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, sample, name):
    assert assert_matches_sql(
        results[name, "sample"].result(), queries.sql_definition(name), sample, SCHEMAS
    )


@pytest.mark.parametrize(
    ("name", "label", "accuracy"),
    [("quality_scores", "quality", 0.98), ("toxicity_scores", "toxic", 0.95)],
)
def test_classifiers_are_accurate_on_held_out_labels(with_truth, name, label, accuracy):
    rows = with_truth(name)
    assert (
        rows.held_out.equals(assign_folds(rows, 5) == 0)
        and rows.score.between(0, 1).all()
    )
    held_out = rows[rows.held_out].dropna(subset=label)
    assert (held_out.predicted == held_out[label]).mean() > accuracy


def test_language_detection_is_accurate_on_held_out_documents(with_truth):
    rows = with_truth("document_languages")
    assert rows.held_out.equals(assign_folds(rows, 4) == 2)
    assert (rows.lang_pred == rows.lang)[
        rows.held_out
    ].mean() > 0.98 and rows.rejected.mean() < 0.05


def test_high_quality_documents_have_lower_bits_per_byte(with_truth):
    rows = with_truth("language_model_scores")
    mean_bpb = rows[rows.held_out].groupby("quality").bits_per_byte.mean()
    assert rows.held_out.equals(assign_folds(rows, 10) == 0) and mean_bpb[1] < min(
        mean_bpb[0], 2.6
    )


def test_digests_match_pii_spans_and_decoded_texts(with_truth):
    rows = with_truth("personal_data_spans")
    spans = rows.text.map(
        lambda text: ",".join(":".join(map(str, span)) for span in pattern_spans(text))
    )
    assert rows.base_sha256.equals(spans.map(digest)) and rows.n_ip.equals(
        spans.str.count("ip:")
    )
    assert rows.spans.str.contains("secret").equals(rows.text.str.contains("token = "))
    assert all(
        set(base.split(",")) <= {"", *detected.split(",")}
        for base, detected in zip(spans, rows.spans)
    )
    assert (rows.spans == spans)[~rows.text.str.contains("token = |[0-9]{16}")].all()
    rows = with_truth("piece_round_trip")
    assert rows.decoded_sha256.equals(rows.text.map(digest))


def test_cli_writes_query_result(spark, sample, tmp_path):
    main(["nearest_embeddings", "--input", sample, "--output", str(tmp_path)], spark)
    output_df = read_table(spark, str(tmp_path))
    assert assert_matches_sql(
        output_df, queries.sql_definition("nearest_embeddings"), sample, SCHEMAS
    )


def test_every_pipeline_stage_takes_effect(spark, tmp_path):
    rng = Random(0)
    benchmark_text = generate_prose(rng, 20)
    high_quality = {
        doc_id: generate_prose(rng, rng.randint(0, 300)) for doc_id in range(150)
    }
    low_quality = {
        doc_id: generate_prose(rng, 100).upper().replace(" ", "!! ")
        for doc_id in range(200, 240)
    }
    original = generate_prose(rng, 200)
    pii_prefix = generate_prose(rng, 200)
    injected = {
        300: original,
        301: original,
        302: f"{original} More.",
        303: f"{generate_prose(rng, 90)} {benchmark_text}",
        304: None,
    }
    rows = [
        *(high_quality | low_quality | injected).items(),
        (0, high_quality[0]),
        (None, f"{pii_prefix} kim@example.com"),
    ]
    labels = [
        (doc_id, int(doc_id in high_quality)) for doc_id in high_quality | low_quality
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs_df = with_conflicting_columns(
        Corpus(spark, corpus_dir).documents,
        "score",
        "kept",
        "spans",
        "n_hit",
        "label",
        "ids",
    )
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))

    expected = [
        *high_quality.items(),
        (300, original),
        (304, None),
        (None, f"{pii_prefix} [EMAIL]"),
    ]
    assert_rows(
        decode(docs_df, load_default_model()).select(
            "doc_id", "text", "decoded", "n_chars", "score", "lossless"
        ),
        [
            (
                doc_id,
                text,
                text or "",
                None if text is None else len(text),
                "extra",
                True,
            )
            for doc_id, text in expected
        ],
    )
