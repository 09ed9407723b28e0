"""Tests for the FM-index and benchmark decontamination against brute-force scans."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanelog.llm import queries
from lanelog.llm.decontamination import decontaminate, with_contamination
from lanelog.llm.fm_index import FmIndex, build_suffix_array
from tests.builders import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_words,
    collect_by_doc,
    documents,
    prose,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import final_plan

WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = " ".join(f"q{i}" for i in range(15))


def benchmark(*items: tuple):
    return make_df("item_id bigint, text string", items)


def reference_search(texts: dict, items: list[tuple], window_words: int) -> dict:
    """Return each text's word count, matched word positions and matching benchmark item ids."""
    ngram_index, results = defaultdict(set), {}
    for item_id, text in items:
        words = tuple(ascii_words(text, WORD_PATTERN))
        for start in range(max(len(words) - window_words + 1, bool(words))):
            ngram_index[words[start : start + window_words]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = tuple(ascii_words(text, WORD_PATTERN))
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids.update(matched_ids)
        results[doc_id] = (
            len(words),
            sorted(hit_positions),
            sorted(map(str, item_ids - {None})),
        )
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(0, 4), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(symbols, pattern):
    terminated = [*symbols, 0]
    expected_suffix_array = sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    assert build_suffix_array(np.array(terminated)).tolist() == expected_suffix_array
    index = FmIndex(np.array(symbols))
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    positions = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == positions


@pytest.mark.parametrize("plan", [{}, {"shard_bytes": 300}, {"block_bytes": 200}])
def test_hits_are_independent_of_shard_and_block_size(plan):
    rng = Random(4)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbcdé") + rng.choice(" ,\n_") for _ in range(n_words)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng.randrange(40)) for _ in range(80)),
        "a " * 3000,
    ]
    items = [
        (item_id, make_random_text(rng.randrange(3, 9))) for item_id in range(5, 16)
    ]
    items += [
        items[0],
        (1, items[1][1]),
        (2, None),
        (3, "?!"),
        (None, "WORDS"),
        (4, "a a a a"),
    ]
    docs = with_conflicting_columns(documents(texts), "spans", "n_hit", "digest")
    result_df = with_contamination(docs, benchmark(*items), window_words=4, **plan)
    hits_expr = "flatten(transform(spans, span -> sequence(span.first_word, span.end_word - 1)))"
    non_adjacent_expr = "NOT arrays_overlap(spans.first_word, spans.end_word)"
    expected = reference_search(dict(enumerate(texts)), items, 4)
    assert collect_by_doc(
        result_df, "n_words", hits_expr, "item_ids", "n_hit", non_adjacent_expr
    ) == {doc_id: (*row, len(row[1]), True) for doc_id, row in expected.items()}


def test_decontaminate_drops_documents_at_five_percent_overlap_and_removes_spans_below():
    filler = "Été " * 285
    texts = [
        f"{filler}{QUESTION}",
        f"{filler}({QUESTION.upper()}), end",
        f"{prose(1, 200_000)} {QUESTION}. Then {QUESTION}",
        " ".join(QUESTION.split()[:7]),
        " ".join(QUESTION.split()[7:]),
        None,
    ]
    docs = with_conflicting_columns(documents(texts), "spans", "contaminated")
    cleaned_df = decontaminate(docs, benchmark((1, QUESTION)))
    assert cleaned_df.columns == docs.columns and "Exchange" not in final_plan(
        cleaned_df
    )
    assert collect_by_doc(cleaned_df, "text") == {
        1: f"{filler}(), end",
        2: f"{prose(1, 200_000)} . Then ",
        **{doc_id: texts[doc_id] for doc_id in (3, 4, 5)},
    }


def test_empty_inputs_produce_no_hits():
    assert with_contamination(documents([]), benchmark((1, QUESTION))).collect() == []
    for benchmark_df in (benchmark(), benchmark((1, None))):
        result_df = with_contamination(documents([QUESTION, None]), benchmark_df)
        assert collect_by_doc(result_df, "n_words", "n_hit", "contaminated") == {
            0: (15, 0, False),
            1: (0, 0, False),
        }


def test_contamination_matches_reference_on_sample_data(spark, sample_data):
    def build_expected_row(n_words: int, hits: list[int], item_ids: list[str]) -> tuple:
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        return (
            n_words,
            len(hits),
            len(item_ids),
            digest,
            bool(hits) and 20 * len(hits) >= n_words,
        )

    items = list(
        read_sample_column(sample_data, "benchmark", "text", key="item_id").items()
    )
    expected = reference_search(
        read_sample_column(sample_data, "documents", "text"), items, 13
    )
    result_df = queries.benchmark_contamination(spark, sample_data)
    assert collect_by_doc(result_df, *result_df.columns[1:]) == {
        i: build_expected_row(*row) for i, row in expected.items()
    }
    assert any(hits for _, hits, _ in expected.values())
