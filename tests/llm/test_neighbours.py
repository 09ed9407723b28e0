"""Tests for multi-index nearest-neighbour search against a brute-force reference."""

import heapq
import tracemalloc
from collections import defaultdict
from functools import reduce
from operator import add, mul
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from lanelog.llm import multi_index, queries
from lanelog.llm.multi_index import Codebooks
from lanelog.llm.neighbours import (
    MultiIndex,
    _IndexLayout,
    _rerank,
    nearest_neighbours,
    select_valid_vectors,
)
from tests.builders import make_df
from tests.llm.texts import read_sample_column, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> dict[int, list[tuple]]:
    def get_top_k(query_id: int) -> list[tuple]:
        dot_products = {
            i: reduce(add, map(mul, vectors[query_id], v)) for i, v in vectors.items()
        }
        del dot_products[query_id]
        return sorted(dot_products.items(), key=lambda item: (-item[1], item[0]))[:k]

    return {query_id: get_top_k(query_id) for query_id in query_ids}


def collect_ranked_neighbours(neighbours_df) -> dict[int, list[tuple]]:
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(neighbours_df.collect()):
        neighbours_by_query[query_id].append((vec_id, score))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


def recall(actual: dict, expected: dict) -> float:
    return np.mean(
        [
            neighbour in actual[query_id]
            for query_id in expected
            for neighbour in expected[query_id]
        ]
    )


def test_traversal_yields_each_cell_once_in_summed_distance_order():
    rng = np.random.default_rng(1)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    distances = -np.add.outer(
        codebooks.first @ query[:3], codebooks.second @ query[3:]
    ).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(distances).tolist()


def test_traversal_uses_few_heap_pops_and_skips_distant_cells(monkeypatch):
    rng = np.random.default_rng(4)
    codebooks = Codebooks(*rng.normal(size=(2, 512, 3)))
    query = rng.normal(size=6)
    monkeypatch.setattr(heapq, "heappop", pop_spy := Mock(wraps=heapq.heappop))
    all_cells = list(codebooks.traverse(query))
    full_pop_count = pop_spy.call_count
    assert full_pop_count < codebooks.cells / 100
    nearest_cells = codebooks.traverse(query, np.ones(codebooks.cells, int), 500)
    assert (
        list(nearest_cells) == all_cells[:500]
        and pop_spy.call_count - full_pop_count < full_pop_count / 10
    )


@pytest.mark.parametrize("block_side", [1, 3, 64])
@pytest.mark.parametrize(
    "query", [[1.0, -2.0, 1.0, 1.0], [1.0, 1.0, 0.0, 0.0], [0.0] * 4]
)
def test_probes_target_correct_shards_for_tied_empty_and_oversized_cells(
    monkeypatch, block_side, query
):
    monkeypatch.setattr(multi_index, "_BLOCK_SIDE", block_side)
    rng = np.random.default_rng(5)
    codebooks = Codebooks(
        *(
            rng.integers(-2, 3, size=(num_centroids, 2)) * 1.0
            for num_centroids in (10, 7)
        )
    )
    sizes = rng.choice([0, 0, 1, 4, 25], size=70)
    layout = _IndexLayout(codebooks, sizes, dimensions=4, shard_rows=10)
    end_offsets = np.cumsum(sizes)
    left = -codebooks.first @ query[:2]
    right = -codebooks.second @ query[2:]
    pairs = sorted(
        (a + b, a, i, b, j) for i, a in enumerate(left) for j, b in enumerate(right)
    )
    order = [i * 7 + j for _, _, i, _, j in pairs]
    entries_before = dict(zip(order, np.cumsum([0, *sizes[order]])))
    for cells in ([], [5, 69, 5], order):
        assert layout.entries_before(np.array(query), cells) == [
            entries_before[cell] for cell in cells
        ]
    for depth in (1, entries_before[order[20]], entries_before[order[20]] + 1, 10_000):
        [(shards, *_, cell_lists)] = layout.probes(
            pa.table({"vec_id": [1], "vector": [query]}), depth
        )
        probed = [
            (shard, cell)
            for shard, shard_cells in zip(shards, cell_lists.to_pylist())
            for cell in shard_cells
        ]
        visited_cells = (cell for cell in order if entries_before[cell] < depth)
        positions = (
            (end_offsets[cell] - 1 - offset, cell)
            for cell in visited_cells
            for offset in range(sizes[cell])
        )
        assert sorted(probed) == sorted(
            {(position // 10, cell) for position, cell in positions}
        )


def vector_table(points: np.ndarray, **columns) -> pa.Table:
    return pa.table(
        {"vec_id": np.arange(len(points)), "vector": points.tolist(), **columns}
    )


@pytest.mark.parametrize("k", [1, 3, 200])
@pytest.mark.parametrize("cells", [[99], [0], [2, 5, 20], list(range(21))])
def test_reranking_is_exact_with_ties_duplicates_and_few_candidates(k, cells):
    points = np.random.default_rng(6).integers(-2, 3, size=(167, 3)) + 0.1
    points[16:24], points[-1] = 2.5, 3
    entries = vector_table(points, cell=np.arange(167) // 8)
    [(query_ids, neighbour_ids, scores, _)] = _rerank(
        vector_table(points, cells=[cells] * 167), entries, k, 3
    )
    for query_id in (0, 16, 23, 166):
        candidates = {
            i: point
            for i, point in enumerate(points)
            if i // 8 in cells or i == query_id
        }
        top_k = list(
            zip(neighbour_ids[query_ids == query_id], scores[query_ids == query_id])
        )
        assert top_k == brute_force_neighbours(candidates, [query_id], k)[query_id]


def test_top_k_selection_does_not_allocate_second_score_matrix():
    entries = vector_table(
        np.random.default_rng(7).normal(size=(4000, 2)), cell=[0] * 4000
    )
    list(_rerank(entries[:1], entries, 5, 2))
    tracemalloc.start()
    list(_rerank(entries[:500], entries, 5, 2))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 1.5 * 500 * 4000 * 8


def test_clustered_vectors_reach_high_recall_at_low_search_depth():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=3000)]
    vectors = dict(enumerate((points + 0.1 * rng.normal(size=points.shape)).tolist()))
    entries = select_valid_vectors(make_df(VECTOR_SCHEMA, vectors.items()))
    index = MultiIndex.build(entries, max_training_vectors=1000)
    depth = index.depth_for(entries.where("vec_id % 20 = 1"), 10, recall=0.97)
    actual = collect_ranked_neighbours(
        index.search(entries.where("vec_id % 20 = 0"), 10, depth)
    )
    assert index.entries.count() == 3000 and depth < 1000
    assert (
        recall(actual, brute_force_neighbours(vectors, list(range(0, 3000, 20)), 10))
        >= 0.9
    )


def test_duplicate_vectors_are_split_across_shards_and_ties_break_by_lowest_id():
    points = np.random.default_rng(3).integers(-3, 4, size=(240, 6)) + 0.1
    points[::3] = 5
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(VECTOR_SCHEMA, vectors.items())
    entries = MultiIndex.build(
        select_valid_vectors(vectors_df), shard_values=120
    ).entries
    assert max(size for _, size in entries.groupBy("shard").count().collect()) < 40
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df, k=5, recall=1, shard_values=120
    )
    assert collect_ranked_neighbours(neighbours_df) == brute_force_neighbours(
        vectors, list(vectors), 5
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k():
    valid = {1: [1.0, 2.0, 0.0], 2: [-1.0, 0.0, 1e-30], 3: [2.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, -np.inf],
    ]
    rows = [*valid.items(), *valid.items(), *enumerate(invalid, 10), (None, [1.0, 1.0])]
    df = with_conflicting_columns(
        make_df(VECTOR_SCHEMA, rows), "vector", "score", "cell"
    )
    assert collect_ranked_neighbours(
        nearest_neighbours(df, df)
    ) == brute_force_neighbours(valid, [1, 2, 3], 20)


@pytest.mark.parametrize(("entries", "asking"), [(0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_without_candidates_or_queries(entries, asking):
    neighbours_df = nearest_neighbours(
        *(make_df(VECTOR_SCHEMA, [(1, [1.0])] * n) for n in (entries, asking))
    )
    assert neighbours_df.collect() == []
    assert neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]


def test_sample_embeddings_meet_target_recall_with_exact_scores(spark, sample_data):
    vectors = read_sample_column(sample_data, "embeddings", "embedding", key="vec_id")
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = collect_ranked_neighbours(queries.embedding_neighbours(spark, sample_data))
    assert {
        query_id: len(top_k) for query_id, top_k in actual.items()
    } == dict.fromkeys(expected, 20)
    assert recall(actual, expected) >= 0.95
