"""Text batches stored as flat arrays for vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaintally.llm.arrays import (
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_weight,
    mix64,
)

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Character classes. Uncased letters are treated as lowercase.
OTHER, SPACE, DIGIT, LOWER, UPPER = range(5)

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Spans:
    """Half-open ranges into a :class:`TextBatch`'s codes. Text ``i`` has spans ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.bounds)


@dataclass(frozen=True)
class TextBatch:
    """The concatenated bytes or code points of a batch of texts, with a newline delimiter after each text."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> TextBatch:
        offsets, data = unpack_binary_array(
            pc.binary_join_element_wise(column.cast(pa.string()), "", "\n")
        )
        return cls(data, offsets)

    @classmethod
    def of_characters(cls, column: pa.Array) -> TextBatch:
        utf32_bytes = str(cls.of_bytes(column).codes, "utf-8").encode("utf-32-le")
        return cls(
            np.frombuffer(utf32_bytes, np.uint32),
            lengths_to_offsets(pc.utf8_length(column).to_numpy() + 1),
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of true values in ``mask``, which must be false at newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self, mask: np.ndarray) -> tuple[Spans, pa.Array]:
        """Return the spans and contents of the byte runs selected by ``mask``."""
        spans = self.runs(mask)
        return spans, binary_array(lengths_to_offsets(spans.lengths), self.codes[mask])

    def not_blank(self) -> np.ndarray:
        """Return a mask that is true everywhere except at ASCII whitespace."""
        return (self.codes != 0x20) & ((self.codes < 0x09) | (self.codes > 0x0D))

    def classes(self) -> np.ndarray:
        """Return the character class of each code point."""
        chars = np.arange(self.codes.max() + 1, dtype=np.uint32).view("U1")
        is_letter = np.char.isalpha(chars)
        conditions = [
            is_letter & np.char.isupper(chars),
            is_letter,
            np.char.isdigit(chars),
            np.char.isspace(chars),
        ]
        return (
            np.select(conditions, [UPPER, LOWER, DIGIT, SPACE], OTHER)
            .astype(np.uint8)
            .take(self.codes)
        )


class RangeHasher:
    """Computes a 64-bit polynomial hash of any array range in constant time using prefix sums."""

    def __init__(self, codes: np.ndarray):
        terms = np.cumprod(np.full(len(codes) + 1, _HASH_BASE, np.uint64))
        terms[1:] *= codes
        self._sums = np.cumsum(terms, out=terms)
        self._inverse_powers = np.cumprod(
            np.full(len(codes) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomial = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ]
        return mix64(polynomial + (ends - starts).astype(np.uint64))


def iter_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of roughly ``chunk_bytes`` without splitting any text."""
    return (column[row_slice] for row_slice in iter_chunk_slices(column, chunk_bytes))


def iter_chunk_slices(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield the row slices for :func:`iter_chunks`. A fixed per-row overhead caps the empty rows in a chunk."""
    return slice_by_weight(pc.binary_length(column).to_numpy() + 16, chunk_bytes)
