"""Tests for SimHash near-duplicate grouping against an all-pairs reference."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from lanelog.llm import queries
from lanelog.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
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


def plain_fingerprint(text: str | None) -> int:
    words = ascii_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and groups[
            a
        ] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def actual_components(fingerprints: list[int], **options) -> dict[int, int]:
    signed_rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    fingerprints_df = make_df("doc_id bigint, fingerprint bigint", signed_rows)
    return collect_by_doc(
        group_fingerprints(fingerprints_df, **options), "component_id"
    )


@pytest.mark.parametrize(
    ("distance", "max_per_point"), [(0, 16), (1, 16), (2, 16), (2, 0), (3, 16)]
)
def test_components_match_reference_for_each_hamming_distance(distance, max_per_point):
    rng = Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    actual = actual_components(
        fingerprints, max_distance=distance, max_per_point=max_per_point
    )
    assert actual == reference_components(dict(enumerate(fingerprints)), distance)


def test_components_match_reference_with_skewed_grid_point():
    rng, balanced_nibbles = Random(1), "3569ac"
    skewed = [
        int("3" * 10 + "".join(rng.choices(balanced_nibbles, k=6)), 16)
        for _ in range(500)
    ]
    perturbed = [
        value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for value in skewed
    ]
    fingerprints = [*skewed, *perturbed, *(rng.getrandbits(64) for _ in range(500))]
    expected = reference_components(dict(enumerate(fingerprints)))
    assert (
        actual_components(fingerprints) == expected
        and len(set(expected.values())) > 700
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts():
    texts = [*EDGE_CASE_TEXTS, "A b C d", "a B c D", prose(1, 70_000)]
    docs = with_conflicting_columns(
        documents(texts), "fingerprint", "component_id", "cell"
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    actual = near_duplicate_groups(docs.union(docs)).collect()
    assert sorted(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == sorted(
        [
            (doc_id, fingerprints[doc_id], group)
            for doc_id, group in reference_components(fingerprints).items()
        ]
        * 2
    )
    assert near_duplicate_groups(documents([])).collect() == []


def test_deduplication_keeps_one_row_per_group_and_preserves_columns():
    first, second, third = (prose(seed, 3000) for seed in range(3))
    rows = [(5, first), (3, f"{first} end"), (7, second), (7, second), (None, second)]
    rows += [(None, third), (8, None), (9, "")]
    docs = with_conflicting_columns(
        make_df("doc_id bigint, text string", rows), "stays", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_doc(deduplicated_df, "text") == {
        3: f"{first} end",
        7: second,
        None: third,
        8: None,
    }


def test_sample_document_groups_match_reference(spark, sample_data):
    texts = read_sample_column(sample_data, "documents", "text")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    actual = collect_by_doc(
        queries.simhash_groups(spark, sample_data), "fingerprint", "component_id"
    )
    assert actual == {
        i: (f"{fingerprints[i]:016x}", c)
        for i, c in reference_components(fingerprints).items()
    }
