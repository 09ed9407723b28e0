"""Run the road-map and assignment jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lanelog.functions.events import HAS_POINT, is_pending
from lanelog.operators.geodesic import GeodesicMatcher
from lanelog.operators.matching import MetreMatcher
from lanelog.operators.segments import prepare_segments, get_valid_segments
from lanelog.plans.roads import assignment, exposure, network, suggestions
from lanelog.plans.roads.extents import find_covered_segments
from lanelog.plans.roads.road_map import apply_edition, load_road_map
from lanelog.sources.dataset import Dataset
from lanelog.sources.scratch import new_scratch_path
from lanelog.sources.table import road_table


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign segments to all pending events and return each event's segment and outcome."""
    dataset = Dataset(spark, data_dir)
    assigned = assignment.assign_pending(dataset.working_table(), dataset.roads())
    return assignment.get_assignment_outcomes(dataset["stored_events"], assigned.rows)


def geodesic_buffer_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign segments as in `assign_segments`, selecting candidates with geodesic buffers."""
    dataset = Dataset(spark, data_dir)
    matcher = GeodesicMatcher(get_valid_segments(dataset["road_segments"]))
    assigned = assignment.assign_pending(dataset.working_table(), matcher)
    return assignment.get_assignment_outcomes(dataset["stored_events"], assigned.rows)


def segment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending event's candidate segments, reporting distances below 1 cm as 0."""
    dataset = Dataset(spark, data_dir)
    candidates = dataset.roads().candidates(dataset["stored_events"], is_pending())
    return candidates.selectExpr(
        "event_id",
        "segment_id",
        "tmc",
        *(
            f"IF({name} < 1e-7, 0, {name}) AS {name}"
            for name in ("distance", "min_distance")
        ),
        "candidates",
        "is_nearest",
    )


def nearest_segment_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geolocated event's nearest segment by distance in metres, if within 150 m."""
    dataset = Dataset(spark, data_dir)
    geolocated_events = dataset["stored_events"].where(HAS_POINT)
    matcher = MetreMatcher(get_valid_segments(dataset["road_segments"]))
    return matcher.with_nearest(geolocated_events).selectExpr(
        "event_id",
        "nearest_tmc AS tmc",
        "IF(distance < 0.01, 0, distance) AS distance_m",
    )


def stale_segment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose stored segment differs from the current match."""
    dataset = Dataset(spark, data_dir)
    return assignment.find_stale_assignments(dataset["stored_events"], dataset.roads())


def assignment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with an assigned segment by county, by state and overall."""
    dataset = Dataset(spark, data_dir)
    return assignment.compute_coverage_by_area(
        dataset["stored_events"], dataset.roads()
    )


def locate_by_mile_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest segments for events without a point, using events at nearby mile markers."""
    return suggestions.suggest_by_mile_marker(Dataset(spark, data_dir)["stored_events"])


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired points and suggested segments for events off the road network."""
    dataset = Dataset(spark, data_dir)
    return suggestions.suggest_points(dataset["stored_events"], dataset.roads())


def directional_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's segment matched by road name and direction, plus the standard match."""
    dataset = Dataset(spark, data_dir)
    segments = prepare_segments(dataset["road_segments"])
    return suggestions.suggest_by_direction(dataset["stored_events"], segments)


def event_extent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments between each event's two mile markers, or the reason none matched."""
    dataset = Dataset(spark, data_dir)
    valid_segments = get_valid_segments(dataset["road_segments"])
    return find_covered_segments(
        dataset["stored_events"], valid_segments, dataset["segment_markers"]
    )


def load_road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the road map and return each row's status, size and buffered bounding box."""
    roads = road_table(spark, new_scratch_path(spark, "roads"))
    return load_road_map(Dataset(spark, data_dir)["road_segments"], roads)


def road_edition_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the next map edition and return the outcome for events on revised segments."""
    dataset = Dataset(spark, data_dir)
    roads = road_table(spark, new_scratch_path(spark, "roads"))
    roads.overwrite(prepare_segments(dataset["road_segments"]))
    return apply_edition(
        dataset["road_revisions"], roads, dataset.working_table()
    ).selectExpr(
        "*",
        "CASE WHEN new_tmc IS NULL THEN 'lost' WHEN new_tmc = old_tmc THEN 'same' "
        "ELSE 'moved' END AS outcome",
    )


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each valid segment."""
    return network.find_network_components(
        get_valid_segments(Dataset(spark, data_dir)["road_segments"])
    )


def downstream_accident_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents up to five segments downstream of each TMC code."""
    dataset = Dataset(spark, data_dir)
    return exposure.count_downstream_accidents(
        get_valid_segments(dataset["road_segments"]), dataset["stored_events"]
    )
