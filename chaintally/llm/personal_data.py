"""Detection and redaction of personal data (PII) with a skip-chain conditional random field (CRF).

Regular expressions detect e-mail and IP addresses, card numbers and international phone numbers. The CRF adds entities
with no fixed format: names, passwords and keys, local phone numbers and social security numbers. Its skip edges
propagate a label from a mention with a context cue ("Dr. Okafor", or "okafor@...") to mentions without one elsewhere
in the document. Each document is labelled independently and in full, so no shuffle is needed.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from chaintally.llm.frames import (
    bounded_sample,
    map_text_chunks,
    unique_column_name,
    valid_utf8_text,
    with_struct_fields,
)
from chaintally.llm.mention_graph import EDGE_KINDS, LABELS, Mentions
from chaintally.llm.patterns import Span
from chaintally.llm.planted_mentions import generate_synthetic_examples
from chaintally.llm.skip_chain import RandomField

EXAMPLES_PER_STEP = 16

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def fit_tagger(
    docs: DataFrame,
    sample_rows: int = 500,
    sample_bytes: int = 2 << 20,
    num_examples: int = 2000,
) -> RandomField:
    """Train on synthetic mentions injected into a document sample capped at ``sample_rows`` and ``sample_bytes``."""
    sample = bounded_sample(
        docs.select(lit(0).alias("label"), valid_utf8_text().alias("text")),
        sample_rows,
        sample_bytes,
    )
    return train_tagger(
        generate_synthetic_examples(
            sorted(row["text"] for row in sample.collect()), num_examples
        )
    )


def train_tagger(examples: Iterable[tuple[str, Sequence[Span]]]) -> RandomField:
    """Train on annotated texts, whose spans have kinds from :data:`~chaintally.llm.mention_graph.LABELS`."""
    graphs, examples = [], iter(examples)
    while batch := list(islice(examples, EXAMPLES_PER_STEP)):
        texts, spans = zip(*batch)
        mentions = Mentions(pa.array(texts))
        graphs.append((mentions.graph, mentions.labels_of(spans)))
    return RandomField.trained(graphs, len(LABELS), len(EDGE_KINDS))


def find_personal_data(docs: DataFrame, tagger: RandomField) -> DataFrame:
    """Add the columns ``pattern_spans`` (regex matches) and ``spans`` (regex matches plus tagger predictions).

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start, with ties
    broken by the order of kinds in ``LABELS``. A null or empty text has no spans.
    """
    return with_struct_fields(
        docs,
        map_text_chunks(
            partial(_find_spans, tagger=tagger),
            f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}",
        ),
    )


def redact(docs: DataFrame, tagger: RandomField) -> DataFrame:
    """Replace every span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``, merging overlapping spans.

    Texts without personal data (including nulls) and all other columns are left unchanged.
    """

    def redact_batch(texts: pa.Array) -> list:
        _, spans_per_text = _find_spans(texts, tagger)
        return [
            [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, spans_per_text)
            ]
        ]

    redacted_col = unique_column_name()
    redacted = docs.withColumn(
        redacted_col, map_text_chunks(redact_batch, "text string")["text"]
    )
    return redacted.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _find_spans(
    texts: pa.Array, tagger: RandomField
) -> tuple[list[list[Span]], list[list[Span]]]:
    mentions = Mentions(texts)
    predicted_spans = mentions.spans_of(tagger.marginals(mentions.graph).argmax(axis=0))
    all_spans = [
        sorted(
            matched + predicted, key=lambda span: (span.start, LABELS.index(span.kind))
        )
        for matched, predicted in zip(mentions.patterns, predicted_spans)
    ]
    return mentions.patterns, all_spans


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
