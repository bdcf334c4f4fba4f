"""Test encoding and decoding against the SentencePiece library, using synthetic text."""

import os
from itertools import product
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from chaintally.llm.prefix_table import PrefixTableEncoder
from chaintally.llm.tokenization import (
    decode,
    load_default_model,
    encode,
    load_model,
    round_trip,
)
from tests.comparison import collect_rows
from tests.ledgers import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model():
    return load_default_model()


def merged(text, scores):
    symbols = list(text)
    while candidates := [
        (-scores[a + b], n)
        for n, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in scores
    ]:
        _, index = min(candidates)
        symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
    return symbols


@pytest.mark.parametrize("seed", range(10))
def test_prefix_table_matches_reference_bpe_for_random_scores_with_ties(seed):
    rng = Random(seed)
    multichar_pieces = [
        "".join(letters)
        for length in (2, 3, 4, 5)
        for letters in product("ab", repeat=length)
    ]
    scores = {
        piece: rng.randrange(4)
        for piece in ["a", "b", *rng.sample(multichar_pieces, 35)]
    }
    encoder = PrefixTableEncoder(scores)
    for _ in range(200):
        text = "".join(rng.choices("ab?", [10, 10, 1], k=rng.randrange(25)))
        assert encoder.encode(text) == merged(text, scores)


def test_token_ids_and_decoded_texts_match_sentencepiece(spark, library, model):
    rng = Random(0)
    pieces = [
        library.id_to_piece(token_id) for token_id in range(259, library.vocab_size())
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" " * length + suffix for length in range(70) for suffix in ("", "the")),
        *("".join(rng.choices(pieces, k=30)) for _ in range(300)),
        *(
            "".join(rng.choices([*"  ▁ab\n\r\t.1é漢𝔸�", "<s>", "<0x41>"], k=40))
            for _ in range(300)
        ),
        *[generate_prose(rng, 100_000, "south"), "a" * 100_000, "=" * 999],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "ids", "decoded"
    )
    expected = [[*library.encode(text or ""), library.eos_id()] for text in texts]
    assert collect_rows(round_trip(docs_df, model).select("ids", "decoded")) == [
        (ids, library.decode(ids)) for ids in expected
    ]


def test_bos_and_eos_tokens_are_optional(spark, library, model):
    encoded_df = encode(
        documents(spark, ["Hello", None]), model, add_start=True, add_end=False
    )
    assert collect_rows(decode(encoded_df, model)) == [
        (0, "Hello", [1, *library.encode("Hello")], "Hello"),
        (1, None, [1], ""),
    ]


def test_decoding_arbitrary_token_ids_matches_sentencepiece(spark, library, model):
    rng = Random(1)
    pieces = (
        "<unk> <s> </s> ▁ ▁▁ ▁the a <0x20> <0xC3> <0xA9> <0xE2> <0x82> <0xFF>".split()
    )
    sequences = [
        library.piece_to_id(rng.choices(pieces, k=rng.randrange(1, 7)))
        for _ in range(2000)
    ]
    ids_df = make_df(
        spark, "ids array<int>", [(ids,) for ids in [*sequences, [], None, [None]]]
    )
    assert [row.decoded for row in decode(ids_df, model).collect()] == [
        *map(library.decode, sequences),
        "",
        "",
        "",
    ]


def test_rejects_model_with_text_normalization(model_file, tmp_path):
    # The appended bytes are a normalizer spec that enables removal of extra whitespace.
    (tmp_path / "other.model").write_bytes(
        model_file.read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="without normalisation"):
        load_model(str(tmp_path / "other.model"))
