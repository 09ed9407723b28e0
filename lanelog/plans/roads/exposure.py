"""Count accidents downstream of each segment, whose traffic queues could spill back onto it.

Segment codes form a directed graph: one code links to another if it ends at a junction where the
other starts. A depth-limited traversal runs from each code. A hub (a junction or code with a high
out-degree) can reach, and be reached from, much of the network. To limit fan-out, each code's
traversal stops at hubs. A second traversal continues from them once per `approach`, a key shared by
all codes that reach the same hubs at the same distances. It is skipped if there are no hubs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.events import IS_ACCIDENT
from lanelog.operators.joins import join_lookup, materialize_lookup
from lanelog.operators.segments import END_VERTEX, START_VERTEX
from lanelog.sources.scratch import checkpointed, checkpoint_with_count, empty_dataframe

# Nodes with an out-degree above this are hubs. The value affects performance, not results.
HUB_DEGREE = 12

# Breadth-first search (BFS) levels: the downstream nodes, in one array per hop count.
_RINGS_TYPE = "array<array<string>>"


def count_downstream_accidents(
    valid_segments: DataFrame,
    events: DataFrame,
    max_hops: int = 5,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Count the codes and accidents within `max_hops` segments downstream of each segment code."""
    accidents = materialize_lookup(
        events.where(IS_ACCIDENT).groupBy("tmc").agg(F.expr("count(1) AS accidents"))
    )
    endpoints, hub_rows = checkpoint_with_count(
        _get_segment_endpoints(valid_segments, hub_degree), "is_hub"
    )
    reachable = _traverse_to_hubs(endpoints, max_hops)
    if hub_rows:
        contributions = _compute_contributions_with_hubs(
            checkpointed(reachable), endpoints, accidents, max_hops
        )
    else:
        contributions = _compute_contributions(
            reachable.where("tmc IS NOT NULL"), accidents, "origin"
        )
    return _aggregate_contributions(contributions, "origin").withColumnRenamed(
        "origin", "tmc"
    )


def _get_segment_endpoints(valid_segments: DataFrame, hub_degree: int) -> DataFrame:
    """Return each code's start and end junctions, with `is_hub` set on a hub's outgoing edges.

    A start is an outgoing edge of its junction, and an end is an outgoing edge of its code.
    """
    # Adding zero normalizes -0.0 to 0.0, so both produce the same junction key.
    junction_key = "concat(vertex.lon + 0D, ' ', vertex.lat + 0D)"
    endpoints = checkpointed(
        valid_segments.selectExpr(
            "tmc",
            f"stack(2, true, {START_VERTEX}, false, {END_VERTEX}) AS (is_start, vertex)",
        )
        .selectExpr("tmc", "is_start", f"{junction_key} AS junction")
        .distinct()
        .selectExpr(
            "*", "IF(is_start, 'junction ' || junction, 'code ' || tmc) AS place"
        )
    )
    hubs = (
        endpoints.groupBy("place")
        .agg(F.expr(f"count(1) > {hub_degree} AS is_hub"))
        .where("is_hub")
    )
    return join_lookup(endpoints, hubs, ["place"], "left").fillna({"is_hub": False})


def _traverse_to_hubs(endpoints: DataFrame, max_hops: int) -> DataFrame:
    """Find the minimum `steps` from each `origin` to each `tmc` or `hub` without crossing a hub.

    Downstream nodes are computed once per junction and shared by the codes that end there. Each
    hop is a separate shuffle, so no task holds several hops of all its traversals at once.
    """
    # A hub code gets a single placeholder exit that represents all its end junctions.
    exits = (
        endpoints.where("NOT is_start")
        .selectExpr("tmc", "'c' || tmc AS stop", "IF(is_hub, place, junction) AS exit")
        .distinct()
    )
    starts = endpoints.where("is_start AND NOT is_hub").selectExpr(
        "junction AS origin", "tmc"
    )
    hub_edges = endpoints.where("is_hub").selectExpr(
        "IF(is_start, junction, place) AS origin",
        "'h' || place AS stop",
        "string(NULL) AS exit",
    )
    segment_edges = join_lookup(starts, exits, ["tmc"]).drop("tmc")
    edges = checkpointed(segment_edges.unionByName(hub_edges.distinct()))
    downstream = empty_dataframe(
        endpoints.sparkSession, f"origin string, rings {_RINGS_TYPE}"
    )
    for depth in range(max_hops):
        downstream = _propagate_rings_upstream(edges, downstream, depth)
    return (
        _propagate_rings_upstream(
            exits.withColumnRenamed("tmc", "origin"), downstream, max_hops
        )
        .selectExpr("origin", "posexplode(rings) AS (steps, ring)")
        .selectExpr("origin", "steps", "explode(ring) AS stop")
        .selectExpr(
            "origin",
            "IF(startswith(stop, 'c'), substr(stop, 2), NULL) AS tmc",
            "IF(startswith(stop, 'h'), substr(stop, 2), NULL) AS hub",
            "steps",
        )
    )


def _propagate_rings_upstream(
    edges: DataFrame, downstream: DataFrame, depth: int
) -> DataFrame:
    """Build BFS levels (`rings`) per `origin`: its own nodes, then `depth` levels from its exits.

    A node is kept only in the first level that contains it. An origin has at most `hub_degree`
    squared edges.
    """
    exit_levels = [f"flatten(collect_list(rings[{level}]))" for level in range(depth)]
    levels_expr = f"""
        aggregate(array({", ".join(["collect_list(stop)", *exit_levels])}), CAST(array() AS {_RINGS_TYPE}),
                  (nearer, ring) -> concat(nearer, array(array_except(ring, flatten(nearer)))))"""
    joined = join_lookup(
        edges, downstream.withColumnRenamed("origin", "exit"), ["exit"], "left"
    )
    return joined.groupBy("origin").agg(F.expr(f"{levels_expr} AS rings"))


def _compute_contributions_with_hubs(
    reachable: DataFrame, endpoints: DataFrame, accidents: DataFrame, max_hops: int
) -> DataFrame:
    """Combine each origin's direct and via-hub contributions without double-counting codes."""
    approaches = checkpointed(
        reachable.where("hub IS NOT NULL")
        .groupBy("origin")
        .agg(F.expr("sort_array(collect_list(struct(hub AS place, steps))) AS hubs"))
        .selectExpr("*", "sha2(to_json(hubs), 256) AS approach")
    )
    entry_hubs = approaches.selectExpr("approach", "inline(hubs)").distinct()
    via_hubs = _traverse_from_hubs(entry_hubs, endpoints, max_hops)
    origin_approaches = approaches.select("origin", "approach")
    direct = join_lookup(
        reachable.where("tmc IS NOT NULL").join(origin_approaches, "origin", "left"),
        via_hubs.selectExpr("approach", "tmc", "true AS is_beyond"),
        ["approach", "tmc"],
        "left",
    )
    approach_totals = _aggregate_contributions(
        _compute_contributions(via_hubs, accidents, "approach"), "approach"
    )
    return _compute_contributions(
        direct, accidents, "origin", counted="is_beyond IS NULL"
    ).unionByName(
        join_lookup(origin_approaches, approach_totals, ["approach"]).drop("approach")
    )


def _traverse_from_hubs(
    entry_hubs: DataFrame, endpoints: DataFrame, max_hops: int
) -> DataFrame:
    """Find the minimum `steps` to each code reachable through a hub, per `approach`."""
    starts, ends = (
        endpoints.where(side).select("tmc", "junction")
        for side in ("is_start", "NOT is_start")
    )

    def get_min_hops(df: DataFrame, node_col: str) -> DataFrame:
        return df.groupBy("approach", node_col).agg(F.expr("min(steps) AS steps"))

    exits = endpoints.where("is_hub").select("place", "junction").distinct()
    junctions = seeds = join_lookup(entry_hubs, exits, ["place"]).select(
        "approach", "junction", "steps"
    )
    for _ in range(max_hops):
        codes = join_lookup(get_min_hops(junctions, "junction"), starts, ["junction"])
        codes = checkpointed(get_min_hops(codes, "tmc"))
        next_hop = join_lookup(codes, ends, ["tmc"]).selectExpr(
            "approach", "junction", "steps + 1"
        )
        junctions = seeds.union(next_hop).where(f"steps <= {max_hops}")
    return codes


def _compute_contributions(
    reachable: DataFrame, accidents: DataFrame, group_col: str, counted: str = "true"
) -> DataFrame:
    """Compute each reachable code's contribution to the totals per `group_col`."""
    return join_lookup(reachable, accidents, ["tmc"], "left").selectExpr(
        group_col,
        f"IF({counted}, 1L, 0) AS reached_codes",
        "IF(steps = 0, nvl(accidents, 0), 0) AS own_accidents",
        f"IF({counted}, nvl(accidents, 0), 0) AS reach_accidents",
        "IF(accidents > 0, steps, NULL) AS steps_to_accident",
    )


def _aggregate_contributions(contributions: DataFrame, group_col: str) -> DataFrame:
    sum_cols = ("reached_codes", "own_accidents", "reach_accidents")
    return contributions.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        F.min("steps_to_accident").alias("steps_to_accident"),
    )
