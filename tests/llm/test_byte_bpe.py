"""Tests for tree-reduced BPE, using tiktoken as the reference implementation."""

from hashlib import sha256
from itertools import product
from random import Random
from unicodedata import category

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lanelog.llm import queries
from lanelog.llm.byte_bpe import ByteBpe, with_decoded, with_round_trip, with_token_ids
from lanelog.llm.corpus import tokenizer_file
from tests.builders import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc,
    documents,
    prose,
    read_sample_column,
    with_conflicting_columns,
)


def tiktoken_encoder(vocabulary: ByteBpe):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_rank_file(tokenizer_file(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken_encoder(vocabulary)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.text() | st.text("ab= \n'sé9"))
def test_encode_matches_tiktoken_and_round_trips(vocabulary, expected_ids, text):
    ids = vocabulary.encode(text).tolist()
    assert ids == expected_ids(text)
    assert vocabulary.decode(ids) == text.encode()


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_pretokenization_matches_tiktoken_for_every_character(
    vocabulary, expected_ids, plane
):
    """Probe each character's class with a contraction, one token only after a letter or digit."""
    characters = map(chr, range(plane << 16, (plane + 1) << 16))
    text = "".join(f"{char}'s" for char in characters if category(char) != "Cs")
    assert np.array_equal(vocabulary.encode(text), expected_ids(text))


@pytest.mark.parametrize("seed", range(5))
def test_join_matches_tiktoken_at_every_split_with_random_ranks(seed):
    rng = Random(seed)
    strings = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(strings, 35)
    random_bpe = ByteBpe(
        {token: rank for rank, token in enumerate(tokens)}, pattern=".+"
    )
    reference_encode = tiktoken_encoder(random_bpe)
    for _ in range(30):
        data = bytes(rng.choices(b"ab", [4, 1], k=60))
        for split in range(len(data) + 1):
            halves = random_bpe.encode_bytes(data[:split]), random_bpe.encode_bytes(
                data[split:]
            )
            assert list(random_bpe.join(*halves)) == reference_encode(data.decode())


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError):
        ByteBpe({b"a": 0})


def test_edge_case_and_long_texts_round_trip(vocabulary, expected_ids):
    long_word = prose(2, 5000).replace(" ", "").replace(".", "").replace("\n", "")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, 100_000),
        "=" * 20_001,
        "a" * 20_001,
        long_word,
    ]
    docs = with_conflicting_columns(documents(texts), "token_ids", "decoded")
    expected = {
        doc_id: (
            ids := expected_ids(text or ""),
            len(ids),
            (text or "").encode(),
            "mine",
        )
        for doc_id, text in enumerate(texts)
    }
    for input_df, expected_rows in ((docs, expected), (docs.limit(0), {})):
        two_step_df = with_decoded(with_token_ids(input_df, vocabulary), vocabulary)
        for df in (two_step_df, with_round_trip(input_df, vocabulary)):
            assert (
                collect_by_doc(df, "token_ids", "n_tokens", "decoded", "row")
                == expected_rows
            )


def test_invalid_token_ids_decode_to_null(vocabulary):
    ids_df = make_df(
        "doc_id int, token_ids array<int>", enumerate([None, [None], [-1], [50256], []])
    )
    assert list(
        collect_by_doc(with_decoded(ids_df, vocabulary), "decoded").values()
    ) == [None] * 4 + [b""]


def test_digests_match_tiktoken_on_sample_data(spark, sample_data, expected_ids):
    def build_expected_row(text: str) -> tuple:
        ids = np.array(expected_ids(text), "<u4")
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    result_df = queries.byte_bpe_digests(spark, sample_data)
    texts = read_sample_column(sample_data, "documents", "text")
    assert collect_by_doc(result_df, *result_df.columns[1:]) == {
        i: build_expected_row(text) for i, text in texts.items()
    }
