"""Encoding and decoding with a SentencePiece model of the merge (BPE) type, id for id as that library does.

The library only reads the model file, where the job is started, so executors need neither. Each task encodes its
different words once with :mod:`~chaintally.llm.prefix_table`, and nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass
from itertools import pairwise
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from chaintally.llm.arrays import (
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    list_array,
)
from chaintally.llm.frames import map_text_chunks, with_struct_fields
from chaintally.llm.prefix_table import PrefixTableEncoder

# What stands for a space in a model's pieces.
SPACE_MARK = "▁"

CHUNK_BYTES = 2 << 20
# What a task may spend on remembering encoded words.
CACHE_BYTES = 96 << 20

# Comes out differently under any normalisation, any other handling of spaces, or another type of model.
_PROBE_TEXT = "  Ｕnﬁnished   tokenizations\tof 12345 élèves,\r\n\U0001d538 antidisestablishmentarianism "


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with plain spaces for space marks. ``surfaces`` has the bytes that each id decodes to."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    unknown_id: int
    start_id: int
    end_id: int


def load_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback that leaves text unnormalised. Any other model raises ``ValueError``."""
    library = SentencePieceProcessor(model_file=path)
    scores, ids, byte_ids, surfaces = {}, {}, {}, []
    for number in range(library.vocab_size()):
        piece = library.id_to_piece(number).replace(SPACE_MARK, " ")
        if library.is_byte(number):
            byte_ids[value := int(piece[1:-1], 16)] = number
            surfaces.append(bytes([value]))
        elif library.is_control(number) or library.is_unknown(number):
            surfaces.append(library.decode([number]).encode())
        else:
            scores[piece], ids[piece] = library.get_score(number), number
            surfaces.append(piece.encode())

    within_words = not any(" " in piece.lstrip(" ") for piece in ids)
    if len(byte_ids) == 256 and within_words and set("".join(ids)) <= ids.keys():
        fallback = [byte_ids[value] for value in range(256)]
        model = PieceModel(
            scores,
            ids,
            fallback,
            surfaces,
            library.unk_id(),
            library.bos_id(),
            library.eos_id(),
        )
        if _Encoder(model, add_start=False, add_end=False)(
            pa.array([_PROBE_TEXT])
        ).to_pylist() == library.encode([_PROBE_TEXT]):
            return model
    raise ValueError(
        f"{path} is not a BPE model with byte fallback and without normalisation"
    )


def load_default_model(folder: str | None = None) -> PieceModel:
    """The 32,000-piece model in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return load_model(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def encode(
    docs: DataFrame, model: PieceModel, add_start: bool = False, add_end: bool = True
) -> DataFrame:
    """Add each text's ``ids``. A null or empty text has only the start and end ids that are asked for."""
    encoder = _Encoder(model, add_start, add_end)
    return with_struct_fields(
        docs,
        map_text_chunks(lambda texts: [encoder(texts)], "ids array<int>", CHUNK_BYTES),
    )


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``decoded`` text of ``ids``.

    Control ids and nulls decode to nothing, and each byte that isn't part of a character to U+FFFD. An id outside the
    vocabulary is an error.
    """
    decoder = _Decoder(model)

    def decoded(ids: pa.Array) -> pa.Array:
        return decoder(ids)

    ids = coalesce(array_compact("ids"), F.array())
    return rows.withColumn("decoded", arrow_udf(decoded, "string")(ids))


def round_trip(
    docs: DataFrame, model: PieceModel, add_start: bool = False, add_end: bool = True
) -> DataFrame:
    """:func:`encode` and :func:`decode` in one pass. Only space marks in a text don't come back; they become spaces."""
    encoder = _Encoder(model, add_start, add_end)
    decoder = _Decoder(model)

    def there_and_back(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        return [ids, decoder(ids)]

    return with_struct_fields(
        docs,
        map_text_chunks(there_and_back, "ids array<int>, decoded string", CHUNK_BYTES),
    )


class _Encoder:
    """Builds its automaton on first use, which is in the task, and remembers as many words as fit its cache."""

    def __init__(self, model: PieceModel, add_start: bool, add_end: bool):
        self._model = model
        self._add_start = add_start
        self._add_end = add_end
        self._table: PrefixTableEncoder | None = None
        self._packed_pieces: dict[str, bytes] = {}
        self._packed_words: dict[str, bytes] = {}
        self._cached_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        word_bounds, words = _split(texts)
        numbered = words.dictionary_encode()
        packed = self._pack(
            numbered.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        )
        byte_bounds, data = unpack_binary_array(
            pa.array(packed, pa.large_binary()).take(numbered.indices)
        )
        ids = data.view(np.int32)
        bounds = byte_bounds[word_bounds] // 4
        if self._add_start:
            ids = np.insert(ids, bounds[:-1], self._model.start_id)
            bounds = bounds + np.arange(len(bounds))
        if self._add_end:
            ids = np.insert(ids, bounds[1:], self._model.end_id)
            bounds = bounds + np.arange(len(bounds))
        return list_array(bounds, ids)

    def _pack(self, words: np.ndarray) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit integers."""
        if self._table is None:
            self._table = PrefixTableEncoder(self._model.scores)
            self._packed_pieces = {
                piece: array("i", [id_]).tobytes()
                for piece, id_ in self._model.ids.items()
            }
        if self._cached_bytes > CACHE_BYTES:
            self._packed_words, self._cached_bytes = {}, 0
        known = self._packed_words.get
        return [known(word) or self._pack_new(word) for word in words]

    def _pack_new(self, word: str) -> bytes:
        known = self._packed_pieces.get
        packed = b"".join(
            [
                known(piece) or self._pack_bytes(piece)
                for piece in self._table.encode(word)
            ]
        )
        self._packed_words[word] = packed
        self._cached_bytes += getsizeof(word) + getsizeof(packed)
        return packed

    def _pack_bytes(self, character: str) -> bytes:
        return array(
            "i", [self._model.byte_ids[value] for value in character.encode()]
        ).tobytes()


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of each text, each with the spaces before it. No piece reaches across such words.

    The model puts a space before every text that isn't empty.
    """
    bounds, data = unpack_binary_array(pc.replace_substring(texts, SPACE_MARK, " "))
    filled = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][filled], ord(" "))
    bounds = bounds + lengths_to_offsets(filled)
    is_space = data == ord(" ")
    starts_word = np.append(is_space & np.diff(is_space, prepend=False), True)
    starts_word[bounds] = True
    starts = np.flatnonzero(starts_word)
    return np.searchsorted(starts, bounds), binary_array(starts, data)


class _Decoder:
    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._literal_spaces = [model.byte_ids[ord(" ")], model.unknown_id]

    def __call__(self, lists: pa.Array) -> pa.Array:
        ids = lists.flatten()
        byte_bounds, data = unpack_binary_array(self._surfaces.take(ids))
        bounds = byte_bounds[lengths_to_offsets(pc.list_value_length(lists).to_numpy())]
        first_visible = np.searchsorted(byte_bounds, bounds[:-1], side="right") - 1
        # The space that encoding added is dropped, but not one that was never a space mark.
        spelt = np.isin(
            np.append(ids.to_numpy(), -1)[first_visible], self._literal_spaces
        )
        # Bytes don't combine into a character across a control id.
        cuts = np.union1d(bounds, byte_bounds[:-1][np.diff(byte_bounds) == 0])
        runs = [_decode_utf8(raw) for raw in binary_array(cuts, data).to_pylist()]
        texts = (
            "".join(runs[first:last])
            for first, last in pairwise(np.searchsorted(cuts, bounds))
        )
        return pa.array(
            [
                text if own else text.removeprefix(" ")
                for text, own in zip(texts, spelt)
            ],
            pa.string(),
        )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))
