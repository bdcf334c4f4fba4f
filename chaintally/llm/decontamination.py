"""Detect benchmark contamination in training documents with suffix arrays, and filter out contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every suffix of every benchmark item. The corpus is never shuffled. The benchmark is sent to the tasks in blocks of
bounded size, and each block requires one pass over the corpus.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. They are compared by value, not
by hash. Positions are zero-based word offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_min,
    array_sort,
    array_union,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    min_by,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from chaintally.llm.arrays import (
    list_array,
    reduce_segments,
    run_start_mask,
    expand_ranges,
    struct_array,
)
from chaintally.llm.frames import (
    map_text_chunks,
    unique_column_name,
    valid_utf8_text,
    with_struct_fields,
)
from chaintally.llm.suffix_array import SENTINEL, SuffixArray
from chaintally.llm.texts import Spans, TextBatch, iter_chunk_slices
from chaintally.storage.scratch import drop_materialized, materialize

WINDOW = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20

_OVERLAP_SCHEMA = """n_words long, item_ids array<string>, hit_spans array<struct<start: long, end: long>>,
    longest_match struct<length: long, start: long, item_id: string, item_start: long>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (``item_id, text``).

    A match is at least ``window`` consecutive words of an item, or the entire item if it is shorter. Adds the columns
    ``n_words``, ``hit_spans`` (word ranges covered by matches), ``n_hit`` (number of words in those ranges),
    ``item_ids`` (sorted ids of the matching items, as strings) and ``longest_match`` (the earliest if tied, or null
    if the document has no match).

    Null and empty texts have no words and never match, and an empty benchmark produces no matches. Rows that share an
    item id count as one item. Items with a null id produce hits but are omitted from ``item_ids``.
    """
    overlap_col = unique_column_name()
    block_col = unique_column_name()
    result_df = materialized_df = None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        overlap = map_text_chunks(
            partial(_compute_overlap, items=items, window=window),
            _OVERLAP_SCHEMA,
            SHARD_BYTES,
        )
        if result_df is None:
            result_df = docs.withColumn(overlap_col, overlap)
        else:
            materialized_df = _materialize_pass(result_df, materialized_df)
            result_df = (
                materialized_df.withColumn(block_col, overlap)
                .withColumn(overlap_col, _merge_overlaps(overlap_col, block_col))
                .drop(block_col)
            )
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        with_struct_fields(result_df, col(overlap_col))
        .drop(overlap_col)
        .withColumn("n_hit", n_hit)
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Filter out documents in which :func:`find_contamination` finds a match, leaving the other rows unchanged."""
    materialized_df = None
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_idx:
            docs = materialized_df = _materialize_pass(docs, materialized_df)
        overlap = map_text_chunks(
            partial(_compute_overlap, items=items, window=window),
            _OVERLAP_SCHEMA,
            SHARD_BYTES,
        )
        docs = docs.where(overlap["longest_match"].isNull())
    return docs


def longest_item_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each item's longest exact match in the corpus, with no minimum length, to measure benchmark leakage.

    The columns are ``item_id, length, item_start, doc_id, start``. Ties are broken by the last three, ascending. Items
    that share no words with the corpus are omitted, and documents with a null id are skipped.
    """
    valid_docs = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    schema = "item_id string, length long, item_start long, doc_id long, start long"
    match_dfs = [
        valid_docs.mapInArrow(partial(_longest_per_item, items=items), schema)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    location_cols = ["item_start", "doc_id", "start"]
    best_match = min_by(
        struct("length", *location_cols), struct(-col("length"), *location_cols)
    ).alias("best")
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("item_id")
        .agg(best_match)
        .select("item_id", "best.*")
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of tokenized benchmark items, sorted by id, with one suffix per word."""

    ids: pa.Array
    lengths: np.ndarray
    vocabulary: pa.Array
    tokens: np.ndarray
    suffix_item: np.ndarray
    suffix_offset: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> _BenchmarkBlock:
        block = block.sort_by(
            [("item_id", "ascending"), ("text", "ascending")], null_placement="at_start"
        )
        spans, words = _words(block["text"].combine_chunks())
        encoded = words.dictionary_encode()
        item_idx = spans.owners
        tokens = np.insert(encoded.indices.to_numpy() + 1, spans.bounds[1:], SENTINEL)
        offsets = np.arange(len(words)) - spans.bounds[item_idx]
        return cls(
            block["item_id"].combine_chunks(),
            spans.counts,
            encoded.dictionary,
            tokens,
            item_idx,
            offsets,
        )


class _DocumentShard:
    """Documents indexed for one benchmark block. Out-of-vocabulary words can't match and act as separators."""

    def __init__(self, texts: pa.Array, items: _BenchmarkBlock):
        spans, words = _words(texts)
        token_ids = (
            pc.index_in(words, value_set=items.vocabulary).fill_null(-1).to_numpy() + 1
        )
        self.word_counts = spans.counts
        self.bounds = spans.bounds + np.arange(len(spans.bounds))
        self.index = SuffixArray(
            np.insert(token_ids, spans.bounds[1:], SENTINEL),
            items.lengths.max(initial=0),
        )
        self.matches = self.index.search(
            items.tokens, np.flatnonzero(items.tokens != SENTINEL)
        )

    def occurrences(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and shard position of every entry in the given suffix array ranges."""
        range_idx, ranks = expand_ranges(low, high)
        return range_idx, self.index.order[ranks]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each shard position to a document index and a word offset within that document."""
        doc_idx = np.searchsorted(self.bounds, positions, side="right") - 1
        return doc_idx, positions - self.bounds[doc_idx]


def _words(column: pa.Array) -> tuple[Spans, pa.Array]:
    texts = TextBatch.of_bytes(pc.ascii_lower(column))
    codes = texts.codes
    return texts.words(
        ((codes >= 0x30) & (codes <= 0x39))
        | ((codes >= 0x61) & (codes <= 0x7A))
        | (codes >= 0x80)
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    items_df = benchmark.select(
        col("item_id").cast("string"), valid_utf8_text().alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    for block_idx in range(num_blocks):
        yield _BenchmarkBlock.of(
            items_df.where(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
            ).toArrow()
        )


def _materialize_pass(df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
    """Materialize a pass so that a task never holds more than one block, then drop the previous pass's output."""
    materialized_df = materialize(df)
    if previous_df is not None:
        drop_materialized(previous_df)
    return materialized_df


def _compute_overlap(texts: pa.Array, items: _BenchmarkBlock, window: int) -> list:
    shard = _DocumentShard(texts, items)
    min_lengths = np.minimum(items.lengths, window)[items.suffix_item]
    # For each shard position, the length of the longest match starting there and the item suffix it matches.
    match_lengths, match_suffixes = np.zeros((2, shard.bounds[-1]), np.int64)
    doc_item_pairs = [pd.DataFrame({"document": [], "item": []}, dtype=np.int64)]
    for length, suffixes, low, high in shard.matches:
        is_long_enough = min_lengths[suffixes] <= length
        suffixes = suffixes[is_long_enough]
        low = low[is_long_enough]
        high = high[is_long_enough]
        # Identical phrases share a suffix array range, so deduplicate them before listing their occurrences.
        _, unique_idx, inverse_idx = np.unique(
            low, return_index=True, return_inverse=True
        )
        phrase_idx, positions = shard.occurrences(low[unique_idx], high[unique_idx])
        match_lengths[positions], match_suffixes[positions] = (
            length,
            suffixes[unique_idx][phrase_idx],
        )
        if (is_new := min_lengths[suffixes] == length).any():
            doc_phrases = pd.DataFrame(
                {"phrase": phrase_idx, "document": shard.locate(positions)[0]}
            )
            item_phrases = pd.DataFrame(
                {
                    "phrase": inverse_idx[is_new],
                    "item": items.suffix_item[suffixes[is_new]],
                }
            )
            doc_item_pairs.append(
                doc_phrases.drop_duplicates().merge(item_phrases.drop_duplicates())[
                    ["document", "item"]
                ]
            )
    item_ids = _matched_item_ids(pd.concat(doc_item_pairs), items, len(texts))
    return [
        shard.word_counts,
        item_ids,
        _covered_spans(shard, match_lengths),
        _longest_matches(shard, items, match_lengths, match_suffixes),
    ]


def _matched_item_ids(
    pairs: pd.DataFrame, items: _BenchmarkBlock, num_docs: int
) -> pa.Array:
    pairs = pairs.drop_duplicates().sort_values(["document", "item"])
    id_pairs = (
        pairs.assign(item=items.ids.take(pairs["item"].to_numpy()).to_pylist())
        .dropna()
        .drop_duplicates()
    )
    offsets = np.searchsorted(id_pairs["document"], np.arange(num_docs + 1))
    return list_array(offsets, pa.array(id_pairs["item"].tolist(), pa.string()))


def _covered_spans(shard: _DocumentShard, match_lengths: np.ndarray) -> pa.Array:
    positions = np.arange(len(match_lengths))
    spans = TextBatch(shard.index.tokens, shard.bounds).runs(
        np.maximum.accumulate(positions + match_lengths) > positions
    )
    doc_starts = shard.bounds[spans.owners]
    return list_array(
        spans.bounds,
        struct_array(start=spans.starts - doc_starts, end=spans.ends - doc_starts),
    )


def _longest_matches(
    shard: _DocumentShard,
    items: _BenchmarkBlock,
    match_lengths: np.ndarray,
    match_suffixes: np.ndarray,
) -> pa.Array:
    max_lengths = reduce_segments(np.maximum, match_lengths, shard.bounds)
    positions = np.flatnonzero(
        match_lengths == np.repeat(np.maximum(max_lengths, 1), np.diff(shard.bounds))
    )
    positions = positions[run_start_mask(shard.locate(positions)[0])]
    matches = struct_array(
        length=match_lengths[positions],
        start=shard.locate(positions)[1],
        item_id=items.ids.take(items.suffix_item[match_suffixes[positions]]),
        item_start=items.suffix_offset[match_suffixes[positions]],
    )
    return matches.take(pa.array(np.cumsum(max_lengths > 0) - 1, mask=max_lengths == 0))


def _longest_per_item(
    batches: Iterator[pa.RecordBatch], items: _BenchmarkBlock
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], SHARD_BYTES):
            shard = _DocumentShard(batch["text"][rows], items)
            lengths, low, high = np.zeros((3, len(items.suffix_item)), np.int64)
            for match in shard.matches:
                lengths[match.patterns], low[match.patterns], high[match.patterns] = (
                    match.length,
                    match.low,
                    match.high,
                )
            sort_order = np.lexsort((-lengths, items.suffix_item))
            best_suffixes = sort_order[run_start_mask(items.suffix_item[sort_order])]

            range_idx, positions = shard.occurrences(
                low[best_suffixes], high[best_suffixes]
            )
            doc_idx, starts = shard.locate(positions)
            doc_ids = batch["doc_id"][rows].to_numpy()[doc_idx]
            sort_order = np.lexsort((starts, doc_ids, range_idx))
            first_idx = sort_order[run_start_mask(range_idx[sort_order])]
            best_suffixes = best_suffixes[range_idx[first_idx]]
            item_columns = [
                items.ids.take(items.suffix_item[best_suffixes]),
                lengths[best_suffixes],
                items.suffix_offset[best_suffixes],
            ]
            names = ["item_id", "length", "item_start", "doc_id", "start"]
            yield pa.record_batch(
                [*item_columns, doc_ids[first_idx], starts[first_idx]], names
            )


def _merge_overlaps(left_col: str, right_col: str) -> Column:
    """Merge two overlap structs computed from different benchmark blocks."""
    left, right = col(left_col), col(right_col)
    spans = array_sort(concat(left["hit_spans"], right["hit_spans"]))
    matches = array_compact(array(left["longest_match"], right["longest_match"]))
    keyed_matches = transform(
        matches, lambda match: struct(-match["length"], match.alias("match"))
    )
    return struct(
        left["n_words"].alias("n_words"),
        array_sort(array_union(left["item_ids"], right["item_ids"])).alias("item_ids"),
        aggregate(spans, F.slice(spans, 1, 0), _append_or_merge_span).alias(
            "hit_spans"
        ),
        array_min(keyed_matches)["match"].alias("longest_match"),
    )


def _append_or_merge_span(spans: Column, span: Column) -> Column:
    """Append a span, or merge it into the last span if they overlap or are adjacent."""
    last_span = try_element_at(spans, lit(-1))
    extended_span = last_span.withField("end", greatest(last_span["end"], span["end"]))
    merged_spans = array_append(F.slice(spans, 1, size(spans) - 1), extended_span)
    return when(last_span["end"] >= span["start"], merged_spans).otherwise(
        array_append(spans, span)
    )
