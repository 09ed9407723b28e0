"""Tests for Viterbi token counting against two reference unigram tokenizers."""

from itertools import product
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from lanelog.llm import queries
from lanelog.llm.corpus import tokenizer_file
from lanelog.llm.token_counts import UnigramCounter, token_totals, with_token_counts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc,
    documents,
    prose,
    read_sample_column,
    with_conflicting_columns,
)

# Appending this protobuf field to a serialized SentencePiece model sets its model type to unigram.
UNIGRAM_MODEL_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library_count(model_file):
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [
        (model.id_to_piece(i), model.get_score(i))
        for i in range(model.get_piece_size())
    ]
    unigram = Unigram(pieces, model.unk_id(), byte_fallback=True)
    return lambda text: len(unigram.tokenize(model.normalize(text or "")))


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("spanning", [False, True])
def test_counts_match_reference_for_ties_and_unknown_characters(
    byte_fallback, spanning
):
    rng = Random(3)
    candidates = [
        "".join(letters) for n in range(1, 5) for letters in product("ab▁", repeat=n)
    ]
    allowed_pieces = [
        piece for piece in candidates if spanning or "▁" not in piece.lstrip("▁")
    ]
    for _ in range(40):
        pieces = rng.sample(allowed_pieces, 25)
        scores = {piece: -float(rng.randint(1, len(piece))) for piece in pieces}
        reserved_pieces = [
            ("<unk>", 0.0),
            *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
        ]
        unigram = Unigram([*reserved_pieces, *scores.items()], 0, byte_fallback)
        counter = UnigramCounter(scores, byte_fallback)
        for _ in range(40):
            text = "".join(rng.choices("ab▁é😀", [8, 8, 4, 1, 1], k=rng.randrange(30)))
            assert counter.count(text) == len(unigram.tokenize(text)), (scores, text)


def test_ties_prefer_path_with_longer_last_piece():
    letter_scores = dict.fromkeys("abcde", -1.0)
    assert UnigramCounter({**letter_scores, "abcd": -4.0}).count("abcde") == 2
    assert (
        UnigramCounter({**letter_scores, "abcd": -4.0, "de": -2.0}).count("abcde") == 4
    )


def test_counts_match_sentencepiece_when_float32_sums_are_exact(model_file):
    unigram = SentencePieceProcessor(
        model_proto=Path(model_file).read_bytes() + UNIGRAM_MODEL_SPEC
    )
    counter = UnigramCounter.from_model_file(model_file)
    for seed in range(100):
        assert counter.count(prose(seed, 60)) == len(unigram.encode(prose(seed, 60)))


def test_counts_edge_case_and_long_texts_without_truncation(model_file, library_count):
    # Skip texts with special-token literals, which the reference tokenizer would parse as special tokens.
    plain_texts = [text for text in EDGE_CASE_TEXTS if "<s>" not in (text or "")]
    texts = [*plain_texts, *plain_texts, prose(1, 50_000), "ab" * 30_000]
    counter = UnigramCounter.from_model_file(model_file)
    counts_df = with_token_counts(
        with_conflicting_columns(documents(texts), "n_tokens"), counter
    )
    expected = dict(enumerate(map(library_count, texts)))
    assert collect_by_doc(counts_df, "n_tokens") == expected
    assert token_totals(counts_df, ["row"]).collect() == [
        ("mine", len(texts), sum(expected.values()), max(expected.values()))
    ]
    assert with_token_counts(documents([]), counter).collect() == []


def test_sample_token_counts_match_reference(spark, sample_data, library_count):
    texts = read_sample_column(sample_data, "documents", "text")
    actual = collect_by_doc(queries.token_counts(spark, sample_data), "n_tokens")
    assert actual == {doc_id: library_count(text) for doc_id, text in texts.items()}
