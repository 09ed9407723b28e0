"""Model the road map as a graph in which segments are connected by shared endpoints (junctions)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.operators.graph import with_components
from lanelog.operators.joins import join_lookup
from lanelog.operators.segments import END_VERTEX, START_VERTEX
from lanelog.sources.scratch import checkpointed


def find_network_components(valid_segments: DataFrame) -> DataFrame:
    """Return each segment's connected component. Small components suggest digitising errors.

    Each segment at a junction gets one edge to the lowest segment ID there, avoiding pairwise edges.
    """
    endpoints = valid_segments.selectExpr(
        "segment_id AS a", f"explode(array({START_VERTEX}, {END_VERTEX})) AS junction"
    )
    junction_min_ids = endpoints.groupBy("junction").agg(F.expr("min(a) AS b"))
    nodes = valid_segments.selectExpr("segment_id", "tmc", "segment_id AS node")
    labelled = checkpointed(
        with_components(nodes, join_lookup(endpoints, junction_min_ids, ["junction"]))
    )
    components = labelled.groupBy("component").agg(
        F.expr("min(segment_id) AS component_id"), F.expr("count(1) AS component_size")
    )
    return join_lookup(labelled, components, ["component"]).drop("component", "node")
