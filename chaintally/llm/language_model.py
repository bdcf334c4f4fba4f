"""Score texts with a byte-level context-mixing model and a word-level unigram baseline.

Text is normalized by lowercasing A-Z, following each word with one space, and appending an end-of-text marker.
Contexts are truncated so that the text splits into *pieces* whose cost is independent of their position:

- a *boundary* piece is a word's first byte, or the end marker, given the previous word's last two bytes and the space;
- a *word* piece is the rest of the word and its trailing space, given the first byte.

Bits are therefore counted and predicted once per distinct piece in the corpus rather than once per occurrence.
The highest-order predictor grows with the corpus and is never built in full: each task builds the part needed for
its block of sorted pieces. The costs of a bounded number of the most frequent pieces are sent to every task, and the
rest are looked up with a join.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    count_if,
    explode,
    floor,
    length,
    lit,
    log10,
    log1p,
    monotonically_increasing_id,
    pmod,
    substring,
    when,
    xxhash64,
)

from chaintally.functions.amounts import sum_or_zero
from chaintally.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    offsets_to_segment_ids,
)
from chaintally.llm.context_mixing import (
    ERROR_SLOTS,
    SLOTS,
    ContextMixer,
    PrefixPredictor,
    PackedStrings,
    add_counts,
)
from chaintally.llm.frames import map_text_chunks, valid_utf8_text
from chaintally.llm.prefix_counts import (
    BLOCK_BYTES,
    iter_blocks,
    assign_blocks,
    count_selected_prefixes,
    count_prefixes,
)
from chaintally.llm.texts import TextBatch, iter_chunk_slices, iter_chunks
from chaintally.operators.joins import lookup_join
from chaintally.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_result,
)

# Additive smoothing constant for the unigram model.
SMOOTHING = 0.1

CHUNK_BYTES = 2 << 20
PAGE_SLOTS = 1 << 14
PIECES_PER_UPDATE = 128
# Longer pieces are still counted, trained on and scored, but are excluded from the mixer's warm-start sample.
MAX_STREAM_PIECE_LENGTH = 256
# Training stops when a pass over all training pieces reduces the loss by less than this, in bits per byte.
TOLERANCE = 0.02

_END, _SPACE = ord("\n"), ord(" ")
_COST_COLUMNS = ("bits", "log_count", "known")


def score_texts(
    docs: DataFrame,
    training: Column,
    stream_pieces: int = 200_000,
    common_pieces: int = 200_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score all documents with models trained on the rows where ``training`` is true.

    The bit predictors and the mixer are both trained on every training text. The mixer uses Newton steps with sums
    aggregated across tasks, and is warm-started by online learning on about ``stream_pieces`` pieces to reduce the
    number of passes. Its weights are frozen during scoring, so scores don't depend on document order.
    ``common_pieces`` and ``block_bytes`` affect only the execution plan.

    The result contains ``doc_id``, the text's log10 probability ``score``, ``bits`` and ``bits_per_byte``. The unigram
    columns are ``n_tokens`` (words plus one end marker), ``n_known`` (how many of those occur in training),
    ``train_tokens`` (the training token count) and the log10 probability ``base_score``.

    A null or empty text consists of just the end marker. Duplicate rows are each counted and returned. A null
    ``training`` is treated as false. With no training rows, every byte costs eight bits.
    """
    flagged = docs.select(
        valid_utf8_text().alias("text"), training.eqNullSafe(True).alias("training")
    )
    partial_counts = flagged.mapInArrow(_count_pieces, "piece binary, count long")
    counted = materialize(
        _to_mixer_strings(
            partial_counts.groupBy("piece").agg(F.sum("count").alias("count"))
        )
    )
    is_word = _is_word()
    count_exprs = (
        sum_or_zero(when(condition, col("count"))) for condition in (is_word, ~is_word)
    )
    vocab_size, n_words, n_boundaries = (
        counted.filter("count > 0").agg(count_if(is_word), *count_exprs).first()
    )

    stream_share = stream_pieces / max(n_words + n_boundaries, stream_pieces)
    piece_costs = materialize_result(
        partial(_compute_piece_costs, counted, stream_share, block_bytes)
    )
    drop_materialized(counted)
    totals = _document_totals(docs, piece_costs, common_pieces)

    # Every token has one boundary piece, so those not accounted for by words are end markers.
    n_end_markers = n_boundaries - n_words
    log_normalizer = np.log10(
        n_boundaries + SMOOTHING * (vocab_size + (n_end_markers > 0) + 1)
    )
    return totals.select(
        "doc_id",
        "n_tokens",
        (col("known").cast("long") + int(n_end_markers > 0)).alias("n_known"),
        lit(n_boundaries).cast("long").alias("train_tokens"),
        (
            col("log_count")
            + np.log10(n_end_markers + SMOOTHING)
            - col("n_tokens") * log_normalizer
        ).alias("base_score"),
        (col("bits") * -np.log10(2)).alias("score"),
        "bits",
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _pieces(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into pieces and return ``(text_indices, pieces)``, with word pieces first."""
    texts = TextBatch.of_bytes(pc.ascii_lower(column))
    spans, words = texts.words(texts.not_blank())
    penultimate_bytes = np.where(spans.lengths > 1, texts.codes[spans.ends - 2], _SPACE)
    boundaries = np.full((len(words) + len(column), 4), _SPACE, np.uint8)
    boundaries[:, 0] = np.insert(penultimate_bytes, spans.bounds[:-1], _END)
    boundaries[:, 1] = np.insert(texts.codes[spans.ends - 1], spans.bounds[:-1], _END)
    boundaries[:, 3] = np.insert(texts.codes[spans.starts], spans.bounds[1:], _END)
    text_indices = np.concatenate(
        [spans.owners, offsets_to_segment_ids(lengths_to_offsets(spans.counts + 1))]
    )
    return text_indices, pa.concat_arrays(
        [words, binary_array(4 * np.arange(len(boundaries) + 1), boundaries.ravel())]
    )


def _to_mixer_strings(counted: DataFrame) -> DataFrame:
    """Convert pieces to mixer input, appending a space to words. Only boundary pieces already contain a space."""
    is_boundary = contains("piece", lit(b" "))
    string = when(is_boundary, col("piece")).otherwise(concat("piece", lit(b" ")))
    return counted.select(
        string.alias("string"),
        when(is_boundary, 3).otherwise(1).alias("given"),
        "count",
    )


def _is_word() -> Column:
    return col("given") == 1


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial piece counts. Pieces from non-training rows get a count of zero, since they still need a cost."""
    for batch in batches:
        for is_training in (True, False):
            for chunk in iter_chunks(
                batch["text"].filter(pc.equal(batch["training"], is_training)),
                CHUNK_BYTES,
            ):
                pieces, counts = _pieces(chunk)[1].value_counts().flatten()
                yield pa.record_batch(
                    [pieces.cast(pa.binary()), counts.to_numpy() * is_training],
                    ["piece", "count"],
                )


def _train_mixer(
    counted: DataFrame, blocks: DataFrame, stream_share: float
) -> ContextMixer:
    """Fit the mixer to all training pieces, each weighted by its count."""
    mixer = _init_mixer(counted, blocks, stream_share)

    def accumulate_errors(sums: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for block in iter_blocks(batches):
            pieces = block.filter(pc.invert(block["elsewhere"]))
            mixer.add_errors(
                sums,
                PackedStrings.of(pieces),
                pieces["count"].to_numpy(),
                PrefixPredictor(count_prefixes(block)),
            )

    train_blocks = (
        blocks.filter("count > 0").repartition("block").sortWithinPartitions("block")
    )
    improvement = np.inf
    while improvement >= TOLERANCE:
        improvement = mixer.correct(
            _aggregate_array(train_blocks, accumulate_errors, ERROR_SLOTS)
        )
    return mixer


def _init_mixer(
    counted: DataFrame, blocks: DataFrame, stream_share: float
) -> ContextMixer:
    mixer = ContextMixer(_context_counts(counted))
    sample_count = floor(
        col("count") * stream_share + pmod(xxhash64("string"), lit(1 << 40)) / (1 << 40)
    )
    is_sampled = (sample_count > 0) & (length("string") <= MAX_STREAM_PIECE_LENGTH)
    prefix_predictor = PrefixPredictor(
        count_selected_prefixes(blocks, is_sampled).toArrow()
    )
    pieces = (
        counted.filter(is_sampled)
        .withColumn("count", sample_count)
        .toArrow()
        .sort_by("string")
    )
    order = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(pieces)), pieces["count"].to_numpy())
    )
    for start in range(0, len(order), PIECES_PER_UPDATE):
        mixer.learn(
            PackedStrings.of(pieces.take(order[start : start + PIECES_PER_UPDATE])),
            prefix_predictor,
        )
    return mixer


def _context_counts(counted: DataFrame) -> np.ndarray:
    """Build the context count tables for the bit predictors."""

    def accumulate_counts(
        counts: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["string"]):
                add_counts(
                    counts,
                    PackedStrings.of(pa.table(batch[chunk])),
                    batch["count"][chunk].to_numpy().astype(float),
                )

    return _aggregate_array(counted, accumulate_counts, SLOTS)


def _aggregate_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
    size: int,
) -> np.ndarray:
    """Aggregate all rows into an array of sums. Each task computes partial sums, which are then merged by page."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulate(sums := np.zeros(size), batches)
        yield _to_pages(sums)

    def merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_pages(_from_pages(batches, size))

    schema = "page long, slots array<int>, counts array<double>"
    pages = (
        df.mapInArrow(aggregate_partition, schema)
        .repartition("page")
        .mapInArrow(merge_pages, schema)
    )
    return _from_pages(pages.toArrow().to_batches(), size)


def _to_pages(counts: np.ndarray) -> pa.RecordBatch:
    slots = np.flatnonzero(counts)
    pages, sizes = np.unique(slots // PAGE_SLOTS, return_counts=True)
    list_columns = [
        list_array(lengths_to_offsets(sizes), values)
        for values in (slots.astype(np.int32), counts[slots])
    ]
    return pa.record_batch([pages, *list_columns], ["page", "slots", "counts"])


def _from_pages(batches: Iterator[pa.RecordBatch], size: int) -> np.ndarray:
    counts = np.zeros(size)
    for batch in batches:
        np.add.at(
            counts,
            batch["slots"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    return counts


def _compute_piece_costs(
    counted: DataFrame, stream_share: float, block_bytes: int
) -> DataFrame:
    blocks = assign_blocks(counted, block_bytes)
    is_word = _is_word()
    mixer = _train_mixer(counted.filter("count > 0"), blocks, stream_share)

    def score_block(block: pa.Table) -> pa.Table:
        pieces = block.filter(pc.invert(block["elsewhere"])).select(
            ["string", "given", "count"]
        )
        bits = mixer.bits(
            PackedStrings.of(pieces), PrefixPredictor(count_prefixes(block))
        )
        return pieces.append_column("bits", pa.array(bits))

    scored = blocks.groupBy("block").applyInArrow(
        score_block, "string binary, given int, count long, bits double"
    )
    return scored.select(
        substring("string", 1, length("string") - is_word.cast("int")).alias("piece"),
        "count",
        "bits",
        when(is_word, log10(col("count") + SMOOTHING))
        .otherwise(0.0)
        .alias("log_count"),
        (is_word & (col("count") > 0)).cast("double").alias("known"),
    )


def _most_frequent_pieces(piece_costs: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent pieces, using a histogram of counts to avoid a global sort."""
    short_pieces = piece_costs.filter(length("piece") <= 32).withColumn(
        "level", floor(8 * log1p("count"))
    )
    histogram = sorted(short_pieces.groupBy("level").count().collect(), reverse=True)
    top_levels = [
        level
        for (level, _), total in zip(
            histogram, np.cumsum([size for _, size in histogram])
        )
        if total <= limit
    ]
    return (
        short_pieces.filter(col("level").isin(top_levels))
        .select("piece", *_COST_COLUMNS)
        .toArrow()
    )


def _document_totals(
    docs: DataFrame, piece_costs: DataFrame, common_pieces: int
) -> DataFrame:
    lookup = _most_frequent_pieces(piece_costs, common_pieces)
    lookup_keys = lookup["piece"].combine_chunks().cast(pa.large_binary())
    lookup_costs = [np.append(lookup[name].to_numpy(), 0) for name in _COST_COLUMNS]

    def score_common_pieces(texts: pa.Array) -> list:
        text_indices, pieces = _pieces(texts)
        lookup_indices = (
            pc.index_in(pieces, value_set=lookup_keys).fill_null(-1).to_numpy()
        )
        rare_indices = np.flatnonzero(lookup_indices < 0)
        rare_indices = rare_indices[
            np.argsort(text_indices[rare_indices], kind="stable")
        ]
        n_tokens = (np.bincount(text_indices) + 1) // 2
        # Three of a boundary piece's four bytes are context and don't count towards the text length.
        n_bytes = (
            np.bincount(text_indices, pc.binary_length(pieces).to_numpy())
            - 3 * n_tokens
        )
        rare_lists = list_array(
            np.searchsorted(text_indices[rare_indices], np.arange(len(texts) + 1)),
            pieces.take(rare_indices),
        )
        return [
            n_tokens,
            n_bytes,
            rare_lists,
            *(
                np.bincount(text_indices, costs[lookup_indices])
                for costs in lookup_costs
            ),
        ]

    schema = "n_tokens long, n_bytes double, rare array<binary>, bits double, log_count double, known double"
    subtotals = docs.select(
        "doc_id",
        map_text_chunks(score_common_pieces, schema, CHUNK_BYTES).alias("priced"),
    )
    subtotals = materialize(
        subtotals.select(
            monotonically_increasing_id().alias("row"), "doc_id", "priced.*"
        )
    )

    rare_costs = lookup_join(
        subtotals.select("row", explode("rare").alias("piece")),
        piece_costs.drop("count"),
        "piece",
    )
    all_costs = subtotals.drop("rare").unionByName(
        rare_costs.drop("piece"), allowMissingColumns=True
    )
    doc_columns = [
        F.max(name).alias(name) for name in ("doc_id", "n_tokens", "n_bytes")
    ]
    return all_costs.groupBy("row").agg(
        *doc_columns, *(F.sum(name).alias(name) for name in _COST_COLUMNS)
    )
