"""Helpers for building small test corpora. All texts, words and languages are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.ledgers import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>",
}

SYLLABLES = {
    "north": "sk or vin ht ga lund br ek sta fj".split(),
    "south": "la mi ño ra de ci ón pu e za".split(),
    "east": "жи ко ва ре ст но ми да лу пы".split(),
}

# Null, empty, whitespace only, punctuation only, a single word, and characters of every UTF-8 byte length.
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "?!", "x", "ÉÉ 😀 漢字 \x00z"]


def generate_prose(rng: Random, words: int, language: str = "north") -> str:
    """Generate random sentences from words of one to four syllables."""
    sentences, remaining = [], words
    while remaining:
        length = min(remaining, rng.randint(4, 14))
        sentence = (
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(" ".join(sentence).capitalize() + ".")
        remaining -= length
    return " ".join(sentences)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return make_df(spark, "doc_id long, text string", rows).coalesce(3)


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return make_df(spark, "doc_id long, label int", rows).coalesce(1)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add extra columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(names, lit("extra")))


def write_corpus(corpus_dir: Path, **tables: list) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)
