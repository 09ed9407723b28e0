"""Approximate maximum inner product search (MIPS) over an inverted multi-index.

Entries are ordered by cell and split into fixed-size shards, which also splits skewed cells. Each
query probes cells, nearest first, until they cover enough entries. It is routed only to the shards
holding those cells, where their entries are reranked exactly. The search depth (the number of
entries to cover) is calibrated against brute-force search on a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanelog.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    lengths_to_parent_indices,
    concat_ranges,
)
from lanelog.llm.batches import make_batch_builder, with_computed_columns
from lanelog.llm.multi_index import Codebooks
from lanelog.llm.sampling import bounded_sample
from lanelog.operators.joins import join_lookup
from lanelog.operators.tasks import spread
from lanelog.sources.scratch import checkpointed, checkpointed_with, empty_dataframe

NEIGHBOURS = 20
TARGET_RECALL = 0.97

# Limits on rows collected to the driver: vectors to fit the codebooks, queries to measure recall.
MAX_TRAINING_VECTORS = 32_768
MAX_CALIBRATION_QUERIES = 256

ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 1024

# Approximate number of vector components per shard. A task holds one shard and as many queries.
SHARD_VALUES = 2**19

# Entry groups per requested neighbour; high enough that two neighbours rarely share a group.
_GROUPS_PER_NEIGHBOUR = 16

_SCORES_PER_BATCH = 2**21
_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double, cell int"
_PROBES_SCHEMA = "shard bigint, vec_id bigint, vector array<double>, cells array<int>"
_RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def select_valid_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return distinct (`vec_id`, `vector`) rows with a non-null id and a finite, non-zero vector."""
    vectors = df.select(
        F.col(key).cast("bigint").alias("vec_id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    return vectors.where(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> abs(x) < double('inf'))"
    ).distinct()


@dataclass(frozen=True)
class _IndexLayout:
    """Index metadata shipped to every task: codebooks, cell sizes and the cell-to-shard mapping."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    dimensions: int
    shard_rows: int

    def probes(self, queries: pa.RecordBatch, depth: int) -> Iterator[tuple]:
        """Yield each query's probe columns: one row per shard, with the cells to scan in full."""
        cell_offsets = lengths_to_offsets(self.cell_sizes)
        vectors = _to_matrix(queries["vector"], self.dimensions)
        for query_id, vector in zip(queries["vec_id"].to_pylist(), vectors):
            cells = np.sort(self.codebooks.traverse(vector, self.cell_sizes, depth))
            cells = cells[self.cell_sizes[cells] > 0]
            first_shards = cell_offsets[cells] // self.shard_rows
            shard_counts = (
                (cell_offsets[cells + 1] - 1) // self.shard_rows - first_shards + 1
            )
            shards = concat_ranges(first_shards, shard_counts)
            is_shard_start = is_run_start(shards)
            num_rows = np.count_nonzero(is_shard_start)
            cells_by_shard = to_list_array(
                np.repeat(cells, shard_counts), np.cumsum(is_shard_start) - 1, num_rows
            )
            yield shards[is_shard_start], [query_id] * num_rows, [
                vector
            ] * num_rows, cells_by_shard

    def entries_before(self, query: np.ndarray, cells: list[int]) -> list[int]:
        """Return the number of entries that precede each of `cells` in the query's probe order."""
        is_target = np.zeros(len(self.cell_sizes), bool)
        is_target[cells] = True
        probe_order = self.codebooks.traverse(query, is_target, len(set(cells)))
        offsets = lengths_to_offsets(self.cell_sizes[probe_order])
        target_indices = np.flatnonzero(is_target[probe_order])
        offset_by_cell = dict(
            zip(probe_order[target_indices].tolist(), offsets[target_indices].tolist())
        )
        return [offset_by_cell[cell] for cell in cells]


@dataclass(frozen=True)
class MultiIndex:
    """Index of `entries` (`vec_id`, `vector`, `cell`, `shard`). Prepare queries with `select_valid_vectors`."""

    entries: DataFrame
    layout: _IndexLayout

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_training_vectors: int = MAX_TRAINING_VECTORS,
        shard_values: int = SHARD_VALUES,
    ) -> "MultiIndex | None":
        """Build an index over all the validated `vectors`, or return None if there are none.

        The codebooks are fitted on a deterministic sample of at most `max_training_vectors`.
        """
        vectors, stats = checkpointed_with(
            vectors, "count(1) AS rows", "max(size(vector)) AS width"
        )
        if not stats["rows"]:
            return None
        dimensions = max(stats["width"], 2)
        sample = bounded_sample(vectors, max_training_vectors).toArrow()
        num_centroids = min(
            math.ceil(math.sqrt(stats["rows"] / ENTRIES_PER_CELL)), MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(
            _to_matrix(sample["vector"], dimensions), num_centroids
        )
        quantized = with_computed_columns(
            vectors,
            F.col("vector"),
            lambda batch: [codebooks.cells_of(_to_matrix(batch, dimensions))],
            "cell int",
        )
        cell_counts = quantized.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.cells, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        layout = _IndexLayout(
            codebooks, cell_sizes, dimensions, max(shard_values // dimensions, 1)
        )
        return cls(checkpointed(_assign_shards(quantized, layout)), layout)

    def search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        """Return each query's top `k` from the nearest cells covering at least `depth` entries."""
        layout = self.layout
        to_probe_batch = make_batch_builder(_PROBES_SCHEMA)
        to_scored_batch = make_batch_builder(_SCORED_SCHEMA)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(to_probe_batch, layout.probes(batch, max(depth, k + 1)))

        def rerank_tile(tile_probes: pa.Table, tile_entries: pa.Table) -> pa.Table:
            results = _rerank(tile_probes, tile_entries, k, layout.dimensions)
            return pa.Table.from_batches(list(map(to_scored_batch, results)))

        probes = checkpointed(
            spread(queries, ["vec_id"]).mapInArrow(route_queries, _PROBES_SCHEMA)
        )
        # Salt hot shards to avoid skew: each replica serves one hash bucket (`lane`) of the queries.
        replica_counts = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / layout.shard_rows).alias("lanes")
        )
        tile_expr = "struct(shard, pmod(xxhash64(vec_id), lanes) AS lane) AS tile"
        salted_probes = join_lookup(probes, replica_counts, ["shard"]).selectExpr(
            tile_expr, "vec_id", "vector", "cells"
        )
        replicas = self.entries.join(replica_counts, "shard").selectExpr(
            "*", "explode(sequence(0, lanes - 1)) AS lane"
        )
        salted_entries = replicas.selectExpr(
            "struct(shard, lane) AS tile", "vec_id", "vector", "cell"
        )
        scored = (
            salted_probes.groupBy("tile")
            .cogroup(salted_entries.groupBy("tile"))
            .applyInArrow(rerank_tile, _SCORED_SCHEMA)
        )
        return _ranked(scored, k).drop("cell")

    def search_exactly(self, queries: pa.Table, k: int) -> DataFrame:
        """Run a brute-force search for a few collected queries, including each result's `cell`."""
        dimensions = self.layout.dimensions
        to_scored_batch = make_batch_builder(_SCORED_SCHEMA)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(
                    to_scored_batch, _rerank(queries, pa.table(batch), k, dimensions)
                )

        return _ranked(self.entries.mapInArrow(scan_partition, _SCORED_SCHEMA), k)

    def depth_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Return the minimum search depth that achieves `recall` on a sample of the queries."""
        sample = bounded_sample(queries, MAX_CALIBRATION_QUERIES).toArrow()
        ground_truth = (
            self.search_exactly(sample, k)
            .groupBy("query_id")
            .agg(F.collect_list("cell"))
        )
        cells_by_query = dict(ground_truth.collect())
        vectors = _to_matrix(sample["vector"], self.layout.dimensions)
        depths = [
            depth
            for query_id, vector in zip(sample["vec_id"].to_pylist(), vectors)
            for depth in self.layout.entries_before(
                vector, cells_by_query.get(query_id, [])
            )
        ]
        return int(np.quantile(depths or [0], recall, method="higher")) + 1


def nearest_neighbours(
    entries: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    recall: float = TARGET_RECALL,
    key: str = "vec_id",
    vector: str = "embedding",
    **index_options: int,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the exact inner product in double precision, and ties go to the smaller id.
    Entries with the query's own id are excluded. Rows with a null id are dropped, as are vectors
    that are null, zero or contain a null or non-finite component. Shorter vectors are zero-padded.
    Input rows are deduplicated, other columns are ignored, and an empty input returns no rows.
    `index_options` are passed to `MultiIndex.build`.
    """
    index = MultiIndex.build(
        select_valid_vectors(entries, key, vector), **index_options
    )
    if index is None:
        return empty_dataframe(entries.sparkSession, _RANKED_SCHEMA)
    valid_queries = checkpointed(select_valid_vectors(queries, key, vector))
    return index.search(valid_queries, k, index.depth_for(valid_queries, k, recall))


def _assign_shards(quantized: DataFrame, layout: _IndexLayout) -> DataFrame:
    """Assign each entry to a shard by hashing it to a position within its cell."""
    sizes = layout.cell_sizes
    cell_ranges = {
        "cell": np.arange(len(sizes)),
        "start": lengths_to_offsets(sizes)[:-1],
        "size": sizes,
    }
    cell_ranges_df = F.broadcast(
        quantized.sparkSession.createDataFrame(pa.table(cell_ranges))
    )
    shard_expr = f"(start + pmod(xxhash64(vec_id, vector), size)) DIV {layout.shard_rows} AS shard"
    return quantized.join(cell_ranges_df, "cell").selectExpr(
        "vec_id", "vector", "cell", shard_expr
    )


def _ranked(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score", "cell")
    return ranked.where(F.col("rank") <= k)


def _to_matrix(lists: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a list array to a matrix, truncating or zero-padding each row to `dimensions`."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix[:, :dimensions]


def _rerank(
    queries: pa.Table, entries: pa.Table, k: int, dimensions: int
) -> Iterator[tuple]:
    """Yield each query's top `k` entries, restricted to its `cells` if that column is present."""
    entries = entries.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    vectors = _to_matrix(entries["vector"], dimensions)
    # Duplicate vectors tie, so only the first k are needed, plus one for a possible self-match.
    is_candidate = _within_duplicate_limit(vectors, k + 1)
    vectors = vectors[is_candidate]
    max_norm = np.linalg.norm(vectors, axis=1).max()
    ids, cells = (entries[name].to_numpy()[is_candidate] for name in ("vec_id", "cell"))
    batch_size = max(_SCORES_PER_BATCH // len(ids), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = _to_matrix(batch["vector"], dimensions)
        if "cells" in batch.column_names:
            approx_scores = _score_probed_cells(
                query_vectors, batch["cells"], vectors, cells
            )
        else:
            approx_scores = query_vectors @ vectors.T
        approx_scores[query_ids[:, None] == ids] = -np.inf
        query_idx, entry_idx, scores = _rescore_candidates(
            query_vectors, vectors, max_norm, approx_scores, k
        )
        del approx_scores
        order = np.lexsort([ids[entry_idx], -scores])
        top_k = order[_rank_within_groups(query_idx[order]) < k]
        yield query_ids[query_idx[top_k]], ids[entry_idx[top_k]], scores[top_k], cells[
            entry_idx[top_k]
        ]


def _score_probed_cells(
    query_vectors: np.ndarray,
    probed_cells: pa.ChunkedArray,
    vectors: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Compute each query's inner products with the entries in its probed cells; -inf elsewhere."""
    cell_offsets = np.append(np.flatnonzero(is_run_start(cells)), len(cells))
    cell_idx = pc.index_in(
        pc.list_flatten(probed_cells), pa.array(cells[cell_offsets[:-1]])
    ).fill_null(-1)
    probe_mask = np.zeros((len(cell_offsets), len(query_vectors)), bool)
    probe_mask[
        cell_idx.to_numpy(),
        lengths_to_parent_indices(pc.list_value_length(probed_cells).to_numpy()),
    ] = True
    scores = np.full((len(query_vectors), len(vectors)), -np.inf)
    for query_mask, start, end in zip(probe_mask, cell_offsets, cell_offsets[1:]):
        scores[query_mask, start:end] = query_vectors[query_mask] @ vectors[start:end].T
    return scores


def _rescore_candidates(
    query_vectors: np.ndarray,
    vectors: np.ndarray,
    max_norm: float,
    approx_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query index, entry index and score for top-`k` candidates, allowing for rounding.

    The summation order of a matrix product depends on its shape. Summing these pairs again from
    left to right makes scores and ties independent of how the entries are sharded.
    """
    tolerance = 1e-12 * np.linalg.norm(query_vectors, axis=1) * max_norm
    thresholds = np.maximum(
        _top_k_lower_bound(approx_scores, k) - tolerance, np.finfo(float).min
    )
    query_idx, entry_idx = np.divmod(
        np.flatnonzero(approx_scores >= thresholds[:, None]), len(vectors)
    )
    scores = np.zeros(len(query_idx))
    for query_components, entry_components in zip(query_vectors.T, vectors.T):
        scores += query_components[query_idx] * entry_components[entry_idx]
    return query_idx, entry_idx, scores


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's top `k` scores that few other scores reach.

    Uses the k-th largest of the maxima of column groups, avoiding a selection over all columns.
    """
    num_groups = min(_GROUPS_PER_NEIGHBOUR * max(k, 1), scores.shape[1])
    aligned_width = scores.shape[1] // num_groups * num_groups
    maxima = scores[:, :aligned_width].reshape(len(scores), -1, num_groups).max(axis=1)
    remainder = scores[:, aligned_width:]
    maxima[:, : remainder.shape[1]] = np.maximum(
        maxima[:, : remainder.shape[1]], remainder
    )
    maxima.partition(-min(k, num_groups), axis=1)
    return maxima[:, -min(k, num_groups)]


def _within_duplicate_limit(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return a mask selecting the first `max_copies` occurrences of each distinct row.

    Sorting whole rows is slow, so it is skipped unless a row sum occurs more often than the limit.
    """
    if np.unique(vectors.sum(axis=1), return_counts=True)[1].max() <= max_copies:
        return np.ones(len(vectors), bool)
    return (
        _rank_within_groups(np.unique(vectors, axis=0, return_inverse=True)[1])
        < max_copies
    )


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each item's 0-based rank within its group, in input order."""
    sizes = np.bincount(group_ids)
    ranks = np.empty(len(group_ids), np.int64)
    ranks[np.argsort(group_ids, kind="stable")] = concat_ranges(
        np.zeros_like(sizes), sizes
    )
    return ranks
