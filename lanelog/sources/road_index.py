"""The grid index persisted alongside each version of a stored road map."""

from lanelog.operators.matching import RoadMatcher
from lanelog.sources.folders import Folder
from lanelog.sources.scratch import make_cached_materializer
from lanelog.sources.table import Table


def load_road_index(roads: Table) -> RoadMatcher:
    """Return an indexed matcher for the current road map version. The distinct geometries, their
    grid cells and size metrics are persisted on first use, so later loads do not recompute them.
    """
    index_dir = Folder(roads.spark, roads.folder / "indexes")
    materializer = make_cached_materializer(
        index_dir, f"edition-{roads.require().head.version}"
    )
    return RoadMatcher(roads.read()).indexed(materializer)
