"""Spatiotemporal proximity joins and clustering for events.

Points are indexed in a grid of geocentric cubes, which is continuous at the date line and does not
shrink towards the poles. A chord is never longer than its arc, so the cubes within a given radius
of a point contain everything within that great-circle distance. Times are in microseconds.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.geo import geocentric_m, great_circle_m
from lanelog.functions.times import DAY, slot_index
from lanelog.operators.graph import with_components
from lanelog.operators.joins import join_lookup
from lanelog.sources.scratch import checkpointed, checkpointed_with

_AXES = ("x", "y", "z")
_CUBE = [f"cube_{axis}" for axis in _AXES]

# Each level of time slots is this many times wider than the one before.
_SLOT_GROWTH_FACTOR = 16

# A cube is considered dense if it has more than this many events in one time slot.
DENSITY_THRESHOLD = 200


def _cube_index_exprs(
    position: Mapping[str, str], side_m: float, prefix: str = "cube"
) -> list[str]:
    return [f"floor({position[axis]} / {side_m}D) AS {prefix}_{axis}" for axis in _AXES]


def _explode_nearby_cubes(
    df: DataFrame, position: Mapping[str, str], side_m: float, radius_m: float
) -> DataFrame:
    """Explode each row into one row per cube within `radius_m` of its position on every axis."""
    for axis in _AXES:
        low, high = (
            f"floor(({position[axis]} {sign} {radius_m}D) / {side_m}D)" for sign in "-+"
        )
        df = df.selectExpr("*", f"explode(sequence({low}, {high})) AS cube_{axis}")
    return df


def join_nearby_spans(
    instants: DataFrame, spans: DataFrame, radius_m: float
) -> DataFrame:
    """Join instants to the spans that cover them and lie at most `radius_m` away.

    Instants have `instant` and `point`; spans have `span_start`, `span_end` (exclusive) and
    `span_point`. Each span is binned into time slots sized to its duration, so whether it lasts
    seconds or years, it is not compared with instants far outside its range.
    """
    side_m = 4 * radius_m
    level = f"floor(log({_SLOT_GROWTH_FACTOR}, 4D * (span_end - span_start)))"
    spans = spans.where("span_start < span_end").selectExpr(
        "*", f"CAST(pow({_SLOT_GROWTH_FACTOR}, {level}) AS bigint) AS slot_width"
    )
    widths = spans.selectExpr("collect_set(slot_width)").first()[0] or [1]

    first_slot, last_slot = (
        slot_index(time, "slot_width") for time in ("span_start", "span_end - 1")
    )
    binned_spans = _explode_nearby_cubes(
        spans, geocentric_m("span_point"), side_m, radius_m
    ).selectExpr("*", f"explode(sequence({first_slot}, {last_slot})) AS slot")
    probes = (
        instants.selectExpr("*", *_cube_index_exprs(geocentric_m("point"), side_m))
        .selectExpr(
            "*", f"explode(array({', '.join(f'{w}L' for w in widths)})) AS slot_width"
        )
        .selectExpr("*", f"{slot_index('instant', 'slot_width')} AS slot")
    )
    join_keys = [*_CUBE, "slot_width", "slot"]
    return (
        probes.join(binned_spans.hint("merge"), join_keys)
        .where("instant >= span_start AND instant < span_end")
        .where(f"{great_circle_m('point', 'span_point')} <= {radius_m}D")
        .drop(*join_keys)
    )


def find_latest_nearby_span(
    instants: DataFrame,
    spans: DataFrame,
    radius_m: float,
    crowd: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Find the `span_id` of the latest-starting nearby span per distinct `instant` and `point`.

    Only spans that cover the instant qualify, and the lowest id breaks ties. Above the density
    threshold `crowd`, joining all covering spans would be quadratic, so short lookback windows are
    tried first. This is safe because a span found that way starts later than any not yet checked.
    """
    unmatched = instants.select("instant", "point").distinct()
    spans = checkpointed(
        spans.groupBy("span_point", "span_start", "span_end").agg(
            F.expr("min(span_id) AS span_id")
        )
    )

    def find_latest(candidates: DataFrame) -> DataFrame:
        return (
            join_nearby_spans(unmatched, candidates, radius_m)
            .groupBy("instant", "point")
            .agg(F.expr("min_by(span_id, struct(-span_start, span_id)) AS span_id"))
        )

    lookback_matches = []
    for lookback in _iter_lookback_windows(spans, radius_m, crowd):
        capped_end = F.expr(f"least(span_end, span_start + {lookback}L)")
        lookback_matches.append(
            checkpointed(find_latest(spans.withColumn("span_end", capped_end)))
        )
        unmatched = checkpointed(
            unmatched.join(lookback_matches[-1], ["instant", "point"], "left_anti")
        )
    result = find_latest(spans)
    for matches in lookback_matches:
        result = result.unionByName(matches)
    return result


def _iter_lookback_windows(
    spans: DataFrame, radius_m: float, crowd: int
) -> Iterator[int]:
    """Yield exponentially growing lookbacks, based on the mean start gap in the densest cube."""
    lookback, max_duration = (
        spans.selectExpr(
            "*", *_cube_index_exprs(geocentric_m("span_point"), 4 * radius_m)
        )
        .groupBy(*_CUBE, F.expr(slot_index("span_start", DAY)))
        .agg(
            F.expr("count(1) AS starts"),
            F.expr("max(span_start) - min(span_start) AS spread"),
            F.expr("max(span_end - span_start) AS longest"),
        )
        .where(f"starts > {crowd}")
        .selectExpr("min(spread DIV starts) + 1", "max(longest)")
        .first()
    )
    while lookback and (lookback := lookback * _SLOT_GROWTH_FACTOR) < max_duration:
        yield lookback


def with_proximity_groups(
    events: DataFrame,
    group_key: str,
    radius_m: float,
    max_gap: int,
    crowd: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Add `component`, the id of each event's connected component in the proximity graph.

    Events have a unique `event_id`, an `instant` and a `point`. Two are linked if they match on the
    `group_key` column and are at most `radius_m` and `max_gap` apart.

    Events are first clustered by cubes and time slots small enough that all members are linked.
    Only clusters are compared, and each has a bounded number of neighbours, so the cost per event
    does not grow with density. Most cluster pairs are resolved from their bounds or one sample
    event each; only the remaining ambiguous pairs need a point-by-point comparison.
    """
    cluster_side_m = 0.57 * radius_m
    cluster_keys = [group_key, "slot", *(f"clump_{axis}" for axis in _AXES)]
    binned_events = events.selectExpr(
        "*",
        f"{slot_index('instant', max_gap)} AS slot",
        *_cube_index_exprs(geocentric_m("point"), cluster_side_m, "clump"),
    )
    clusters = checkpointed(
        binned_events.groupBy(*cluster_keys).agg(
            F.expr("min(event_id) AS node"),
            F.expr("count(1) AS size"),
            F.expr("min(struct(instant, point)) AS earliest"),
            F.expr("max(struct(instant, point)) AS latest"),
            *(
                F.expr(f"{bound}({position}) AS {bound}_{axis}")
                for bound in ("min", "max")
                for axis, position in geocentric_m("point").items()
            ),
        )
    )
    members = join_lookup(
        binned_events, clusters.select(*cluster_keys, "node"), cluster_keys
    ).select(*events.columns, "node")
    candidate_pairs, metrics = checkpointed_with(
        _find_candidate_cluster_pairs(clusters, group_key, radius_m, max_gap),
        "nvl(max(IF(is_linked, 0, smaller_size)), 0) AS doubtful_size",
    )
    links = candidate_pairs.where("is_linked").select("a", "b")
    ambiguous_pairs = candidate_pairs.where("NOT is_linked").select("a", "b")
    if metrics["doubtful_size"] > crowd:
        ambiguous_pairs = _filter_unconnected_pairs(
            ambiguous_pairs, clusters.select("node"), links
        )
    if metrics["doubtful_size"]:
        links = links.union(
            _verify_candidate_links(ambiguous_pairs, members, radius_m, max_gap)
        )
    return with_components(members, links).drop("node")


def _filter_unconnected_pairs(
    pairs: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the pairs not already connected through `links`; few remain in dense areas."""
    components = checkpointed(with_components(nodes, links))
    for endpoint in ("a", "b"):
        pairs = join_lookup(
            pairs, components.toDF(endpoint, f"{endpoint}_part"), [endpoint]
        )
    return checkpointed(pairs.where("a_part != b_part"))


def _verify_candidate_links(
    pairs: DataFrame, members: DataFrame, radius_m: float, max_gap: int
) -> DataFrame:
    """Return the cluster pairs that contain a linked pair of events, comparing distinct points."""
    candidate_nodes = pairs.selectExpr("explode(array(a, b)) AS node").distinct()
    points = checkpointed(
        join_lookup(members, candidate_nodes, ["node"])
        .groupBy("node", "point")
        .agg(F.min("instant"), F.max("instant"))
    )
    join_condition = (
        f"b = b_node AND b_first - a_last <= {max_gap} "
        f"AND {great_circle_m('a_point', 'b_point')} <= {radius_m}D"
    )
    return (
        pairs.join(points.toDF("a", "a_point", "a_first", "a_last"), "a")
        .join(
            points.toDF("b_node", "b_point", "b_first", "b_last"),
            F.expr(join_condition),
            "left_semi",
        )
        .select("a", "b")
        .distinct()
    )


def _find_candidate_cluster_pairs(
    clusters: DataFrame, group_key: str, radius_m: float, max_gap: int
) -> DataFrame:
    """Find candidate cluster pairs, the earlier one as `a`; `is_linked` flags confirmed links."""
    corner = {axis: f"min_{axis}" for axis in _AXES}
    search_radius_m = 1.6 * radius_m
    side_m = 6 * radius_m
    earlier = _explode_nearby_cubes(
        clusters.selectExpr("*", "struct(*) AS one"), corner, side_m, search_radius_m
    ).selectExpr(group_key, *_CUBE, "one", "explode(array(slot, slot + 1)) AS slot")
    later = clusters.selectExpr(
        group_key, "slot", *_cube_index_exprs(corner, side_m), "struct(*) AS other"
    )
    gaps = [
        f"greatest(0D, one.min_{axis} - other.max_{axis}, other.min_{axis} - one.max_{axis})"
        for axis in _AXES
    ]
    sample_distance = great_circle_m("one.latest.point", "other.earliest.point")
    return (
        earlier.join(later.hint("merge"), [group_key, "slot", *_CUBE])
        .where("one.slot < other.slot OR one.node < other.node")
        .where(f"other.earliest.instant - one.latest.instant <= {max_gap}")
        .where(f"hypot(hypot({gaps[0]}, {gaps[1]}), {gaps[2]}) <= {radius_m + 0.001}D")
        .selectExpr(
            "one.node AS a",
            "other.node AS b",
            "least(one.size, other.size) AS smaller_size",
            f"{sample_distance} <= {radius_m}D AS is_linked",
        )
    )
