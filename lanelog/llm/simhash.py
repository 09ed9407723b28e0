"""Group near-duplicate texts by the Hamming distance of their SimHash fingerprints.

The popcounts of a fingerprint's segments map it to a point on a grid. Flipping one bit moves the
point by one step, so the Manhattan distance between two points is a lower bound on the Hamming
distance. Each point is replicated to all cells within half the maximum distance, so any two points
in range share a cell, where they are compared exactly.

Hot cells are skipped and their points are retried on a grid with twice as many segments. The last
grid has one bit per segment and cannot have hot cells. This bounds cell size without losing edges.
"""

from functools import partial, reduce
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lanelog.llm.arrays import lengths_to_parent_indices
from lanelog.llm.batches import (
    map_slices,
    pack_rows_with_text,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from lanelog.operators.graph import find_component_roots, with_components
from lanelog.operators.joins import join_lookup, materialize_lookup
from lanelog.sources.scratch import checkpointed, checkpoint_with_count

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Number of segments in each grid, from coarsest to finest.
GRIDS = (16, 32, 64)

# The cells around a point are hot if more than this many distinct fingerprints map to the point.
MAX_PER_POINT = 16

_SHINGLES_PER_BATCH = 2**16
_CELL_BYTES_PER_BATCH = 2**17


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for batch in batched(hashes, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.array(batch, ">u8").view(np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def with_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a `fingerprint` column computed from the full text, replacing any existing one.

    Words are split on ASCII whitespace and A-Z is lowercased. Shingles are weighted by frequency.
    A text shorter than a shingle is treated as one shingle; null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [[fingerprint(text_bytes, shingle_words) for text_bytes in encoded]]

    return with_computed_columns(
        docs, sanitize_text(text), fingerprint_batch, "fingerprint bigint"
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_per_point: int = MAX_PER_POINT,
) -> DataFrame:
    """Return edges (a, b) over distinct `fingerprint` values with the same connected components as
    all pairs within `max_distance` bits. Each task reduces the clusters it finds to trees.
    """
    edge_dfs = []
    for segments in GRIDS:
        weights = _axis_weights(segments)
        offsets = F.lit(_neighbour_offsets(weights, radius=(max_distance + 1) // 2))
        points = fingerprints.selectExpr(
            "fingerprint", f"{_cell_id_expr(weights)} AS point"
        )
        hot_points = (
            points.groupBy("point").count().where(F.col("count") > max_per_point)
        )
        hot_points, num_hot_points = (
            (hot_points, 0) if segments == BITS else checkpoint_with_count(hot_points)
        )
        assignments = _expand_to_neighbour_cells(points, offsets)
        if num_hot_points:
            hot_cells = materialize_lookup(
                _expand_to_neighbour_cells(hot_points, offsets)
                .select("cell")
                .distinct()
            )
            deferred = assignments.join(hot_cells, "cell", "left_semi").select(
                "fingerprint"
            )
            fingerprints = checkpointed(deferred.distinct())
            assignments = assignments.join(hot_cells, "cell", "left_anti")
        cells = assignments.groupBy("cell").agg(
            F.collect_list("fingerprint").alias("members")
        )
        link_members = partial(
            _link_cell_members, segments=segments, max_distance=max_distance
        )
        candidate_cells = cells.where("size(members) > 1")
        members = F.col("members")
        edge_dfs.append(
            map_slices(
                candidate_cells,
                members,
                link_members,
                "a bigint, b bigint",
                _CELL_BYTES_PER_BATCH,
            )
        )
        if not num_hot_points:
            break
    return reduce(DataFrame.union, edge_dfs).distinct()


def _axis_weights(segments: int) -> list[int]:
    """Return the weights of the linear cell id hash, where a step along an axis adds its weight.

    56-bit weights cannot overflow. Cell id collisions only add candidate pairs to compare.
    """
    return [xxh64_intdigest(bytes([segments, axis])) >> 8 for axis in range(segments)]


def _cell_id_expr(weights: list[int]) -> str:
    width = BITS // len(weights)
    return " + ".join(
        f"bit_count(shiftrightunsigned(fingerprint, {axis * width}) & {2**width - 1}) * {weight}L"
        for axis, weight in enumerate(weights)
    )


def _neighbour_offsets(weights: list[int], radius: int) -> list[int]:
    """Return the id offsets from a cell to all cells within Manhattan distance `radius`."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * weight
            for offset in offsets
            for weight in weights
            for sign in (1, -1)
        }
    return sorted(offsets)


def _expand_to_neighbour_cells(points: DataFrame, offsets: Column) -> DataFrame:
    exploded = points.withColumn("step", F.explode(offsets))
    return exploded.withColumn("cell", F.expr("point + step")).drop("point", "step")


def _link_cell_members(
    cells: pa.Array, segments: int, max_distance: int
) -> tuple[np.ndarray, ...]:
    """Link the members of each cell that pass the Manhattan bound and the exact Hamming check."""
    fingerprints, members = np.unique(cells.flatten().to_numpy(), return_inverse=True)
    cell_indices = np.append(
        lengths_to_parent_indices(cells.value_lengths().to_numpy()), -1
    )
    bits = np.unpackbits(fingerprints.view(np.uint8))
    points = bits.reshape(len(fingerprints), segments, -1).sum(axis=2, dtype=np.int8)
    edges = []
    positions = np.arange(len(members))
    offset = 0
    while len(positions):
        offset += 1
        positions = positions[
            cell_indices[positions + offset] == cell_indices[positions]
        ]
        pairs = np.stack([members[positions], members[positions + offset]])
        pairs = pairs[
            :, np.abs(points[pairs[0]] - points[pairs[1]]).sum(axis=1) <= max_distance
        ]
        differing_bits = (fingerprints[pairs[0]] ^ fingerprints[pairs[1]]).view(
            np.uint64
        )
        edges.append(pairs[:, np.bitwise_count(differing_bits) <= max_distance])
    roots = fingerprints[find_component_roots(*np.hstack(edges), len(fingerprints))]
    return roots[roots != fingerprints], fingerprints[roots != fingerprints]


def group_fingerprints(
    doc_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_per_point: int = MAX_PER_POINT,
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in the connected component, to each
    (`doc_id`, `fingerprint`) row. Fingerprints are deduplicated before the search."""
    doc_fingerprints = checkpointed(doc_fingerprints.select("doc_id", "fingerprint"))
    fingerprints = checkpointed(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    )
    edges = find_spanning_edges(fingerprints, max_distance, max_per_point)
    components = checkpointed(
        with_components(fingerprints.withColumn("node", F.col("fingerprint")), edges)
    )
    component_ids = components.groupBy("component").agg(
        F.min("first_doc").alias("component_id")
    )
    component_lookup = join_lookup(components, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(doc_fingerprints, component_lookup, ["fingerprint"])


def near_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicates.

    Texts are linked if their fingerprints differ in at most `max_distance` bits, so null and blank
    texts form one group. `component_id` is null only if every id in the group is null. Other
    columns are ignored.
    """
    doc_fingerprints = with_fingerprints(
        docs.select("doc_id", text), text, shingle_words
    )
    return group_fingerprints(doc_fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each group, with all its columns.

    If several rows in a group share that id, or all ids are null, one is kept per fingerprint.
    """
    groups = near_duplicate_groups(docs, text, shingle_words, max_distance)
    join_key = temp_column_name()
    is_canonical = "doc_id <=> component_id"
    duplicate_ids, num_ambiguous_ids = checkpoint_with_count(
        groups.groupBy(F.col("doc_id").alias(join_key))
        .agg(F.expr(f"bool_or({is_canonical}) AS stays"), F.expr("count(1) AS copies"))
        .where("copies > 1 OR NOT stays"),
        "stays",
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(join_key))
    unique_docs = docs.join(
        materialize_lookup(duplicate_ids.select(join_key)), join_condition, "left_anti"
    )
    if not num_ambiguous_ids:
        return unique_docs
    # A non-unique id does not identify the row to keep, so fingerprint these few rows again.
    ambiguous_docs = docs.join(
        materialize_lookup(duplicate_ids.where("stays").select(join_key)),
        join_condition,
        "left_semi",
    )
    packed = pack_rows_with_text(ambiguous_docs, text).withColumn(
        "doc_id", F.col("row.doc_id")
    )
    canonical_keys = (
        groups.where(is_canonical).select("doc_id", "fingerprint").distinct()
    )
    canonical_rows = join_lookup(
        with_fingerprints(packed, "text", shingle_words),
        canonical_keys,
        canonical_keys.columns,
    )
    return unique_docs.union(
        canonical_rows.dropDuplicates(canonical_keys.columns).select("row.*")
    )
