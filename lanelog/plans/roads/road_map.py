"""Load the road map and update it to new editions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog import schemas
from lanelog.functions.geo import length_m
from lanelog.operators.joins import semi_join_batch
from lanelog.operators.latest import latest_per_key
from lanelog.operators.segments import (
    deduplicate_by_tmc,
    prepare_segments,
    get_invalid_segments,
)
from lanelog.sources.road_index import load_road_index
from lanelog.sources.scratch import checkpointed
from lanelog.sources.table import Table


def get_rejected_segments_table(roads: Table) -> Table:
    """Return the table of rows rejected by the last road map load, with their `status`."""
    schema = f"{schemas.ROAD_SEGMENT}, status string"
    return Table(roads.spark, roads.folder / "rejected", schema, roads.key)


def load_road_map(segments: DataFrame, roads: Table) -> DataFrame:
    """Write the valid segments as a new edition and return a summary of every input row.

    The edition includes buffered bounding boxes and a spatial index. It overwrites the previous
    edition, so reloading a map creates no duplicates.
    """
    rejected = (
        get_rejected_segments_table(roads)
        .overwrite(get_invalid_segments(segments))
        .rows
    )
    stored = roads.overwrite(prepare_segments(segments)).rows
    load_road_index(roads)
    return stored.selectExpr(
        "segment_id",
        "tmc",
        "'ok' AS status",
        "size(polylines) AS line_count",
        "size(flatten(polylines)) AS vertex_count",
        f"{length_m('polylines')} AS length_m",
        "min_lon",
        "min_lat",
        "max_lon",
        "max_lat",
    ).unionByName(
        rejected.select("segment_id", "tmc", "status"), allowMissingColumns=True
    )


def apply_edition(revisions: DataFrame, roads: Table, events: Table) -> DataFrame:
    """Publish the revised map as a new edition and rematch events on revised TMC codes.

    The old edition stays readable as the table's previous version. If the job fails between its
    two commits, a rerun completes it. Returns `old_tmc` and `new_tmc` for each affected event.
    """
    latest_revisions = checkpointed(
        latest_per_key(revisions.where("tmc != ''"), ["tmc"], ["revision_id"])
    )
    roads.overwrite(_apply_revisions(roads.read(), latest_revisions))

    affected = semi_join_batch(
        events.read(), latest_revisions, ["tmc"]
    ).withColumnRenamed("tmc", "old_tmc")
    matched = (
        load_road_index(roads)
        .with_nearest(affected)
        .withColumnRenamed("nearest_tmc", "tmc")
    )
    upserted = events.upsert(matched).rows.selectExpr("event_id", "tmc AS new_tmc")
    return affected.select("event_id", "old_tmc").join(upserted, "event_id")


def _apply_revisions(current_segments: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply revisions, keeping the attributes of each TMC's first row; new TMCs get a hashed ID."""
    replaced = semi_join_batch(current_segments, revisions, ["tmc"])
    attributes = replaced.select(
        "tmc", "segment_id", "road_name", "direction", "county"
    )
    updated = (
        revisions.where("NOT retired")
        .select("tmc", "polylines")
        .join(deduplicate_by_tmc(attributes), "tmc", "left")
        .withColumn("segment_id", F.expr("coalesce(segment_id, xxhash64(tmc))"))
    )
    unchanged = current_segments.join(revisions.select("tmc"), "tmc", "left_anti")
    return unchanged.unionByName(prepare_segments(updated))
