"""Tests for the license scan, using notices inserted at known offsets."""

import re
from random import Random

import pytest

from lanelog.llm import licenses, queries
from lanelog.llm.license_templates import STANDARD_LICENSE_TEXTS, standard_templates
from lanelog.llm.licenses import Banding, jaccard_lower_bound, scan_licenses
from tests.builders import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import final_plan

TEMPLATE_SCHEMA = "license string, text string"
WORDINGS = [
    (name, text) for name, texts in STANDARD_LICENSE_TEXTS.items() for text in texts
]


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def collect_match_spans(matches_df) -> list[tuple]:
    return sorted(
        matches_df.select("doc_id", "license", "first_word", "end_word").collect()
    )


@pytest.mark.parametrize("shingles", range(1, licenses.PIECE_SHINGLES + 1))
def test_banding_uses_fewest_bands_that_meet_target_probability(shingles):
    similarity = jaccard_lower_bound(shingles, 0.8)
    banding = Banding.guaranteeing(similarity, 0.999)
    smaller_banding = Banding(banding.bands - 1, banding.rows)
    assert banding.collision_probability(similarity) >= 0.999
    assert smaller_banding.collision_probability(similarity) < 0.999


@pytest.mark.parametrize("plan", [{}, {"max_broadcast_keys": 2000}])
def test_each_template_matches_only_its_own_license_at_every_offset(spark, plan):
    cases = [(*template, offset) for template in WORDINGS for offset in range(11)]
    texts = [
        f"{prose(1, n)}\n{text.upper()}\n{prose(2, n % 3 * 9)}" for _, text, n in cases
    ]
    assert collect_match_spans(
        scan_licenses(documents(texts), standard_templates(spark), **plan)
    ) == [
        (doc_id, name, offset, offset + len(tokenize(text)))
        for doc_id, (name, text, offset) in enumerate(cases)
    ]


def test_edited_copies_match_iff_containment_meets_threshold():
    def get_shingles(words: list[str]) -> set[tuple]:
        return set(zip(words, words[1:], words[2:]))

    rng = Random(8)
    template = [f"term{i}" for i in range(52)]
    copies = [list(template) for _ in range(300)]
    for words in copies:
        for _ in range(rng.randrange(9)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["edit"] * rng.randrange(2)
    docs = documents(
        f"{prose(n, n % 17)} {' '.join(words)}" for n, words in enumerate(copies)
    )
    matches_df = scan_licenses(
        docs, make_df(TEMPLATE_SCHEMA, [("own", " ".join(template))])
    )
    containments = [
        len(get_shingles(words) & get_shingles(template)) / 50 for words in copies
    ]
    expected = [
        (doc_id, containment)
        for doc_id, containment in enumerate(containments)
        if containment >= 0.8
    ]
    assert sorted(matches_df.select("doc_id", "containment").collect()) == expected
    assert 100 < len(expected) < 280


def test_finds_multiple_notices_in_long_text_and_none_in_edge_cases(spark):
    notices = (
        "Licensed under the MIT License. Licensed under CC BY 4.0. All rights reserved."
    )
    texts = [
        f"{prose(1, 200_000)} {notices}",
        "all rights",
        "under the MIT License",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(texts), "words", "license", "start")
    edge_case_templates = make_df(
        TEMPLATE_SCHEMA,
        [("blank", None), ("short", "two words"), ("MIT", WORDINGS[-4][1])],
    )
    assert collect_match_spans(
        scan_licenses(
            docs.union(docs), standard_templates(spark).union(edge_case_templates)
        )
    ) == [
        (0, "CC-BY-4.0", 200_005, 200_011),
        (0, "LicenseRef-All-Rights-Reserved", 200_011, 200_014),
        (0, "MIT", 200_000, 200_005),
    ]


def test_empty_inputs_return_no_notices(spark):
    assert scan_licenses(documents([]), standard_templates(spark)).collect() == []
    assert (
        scan_licenses(
            documents(["All rights reserved."]), make_df(TEMPLATE_SCHEMA, [])
        ).collect()
        == []
    )


def test_finds_all_sample_notices_without_python_udfs_or_cross_joins(
    spark, sample_data
):
    matches_df = queries.license_notices(spark, sample_data)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", final_plan(matches_df)
    )
    texts = read_sample_column(sample_data, "documents", "text")
    expected = [
        (i, name)
        for i, text in texts.items()
        for name, template in WORDINGS
        if template in text
    ]
    assert expected and sorted(
        matches_df.select("doc_id", "license").collect()
    ) == sorted(expected)
