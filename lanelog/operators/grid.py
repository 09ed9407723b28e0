"""Find the bounding boxes that contain each point with an equi-join on grid cells.

A range condition alone would compare every point with every box. Instead, boxes are indexed by the
cells they overlap and each point probes its own cell, so a pair is compared at most once. Large
boxes use coarser grids, so an outlier vertex across the globe adds a few rows, not millions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanelog.operators.joins import BROADCAST_LIMIT_BYTES
from lanelog.sources.scratch import Materializer, checkpointed_with

# Ratio of cell widths between consecutive grid levels. Each box is assigned to the finest level
# at which it is at most this many cells wide.
_COARSENING_FACTOR = 8


class BoxGrid:
    """A grid index of bounding boxes, materialized and sized once for reuse across point joins.

    Boxes have the columns `min_<axis>` and `max_<axis>`; points have a column for each axis.
    `row_bytes` is a SQL expression for the size of one box row. The boxes are broadcast only if
    their total size after exploding by cell is within `broadcast_limit`. Otherwise both sides are
    shuffled by cell, and adaptive query execution splits skewed partitions. `materialize` persists
    the boxes with their cells and measures their size.
    """

    def __init__(
        self,
        boxes: DataFrame,
        axes: Sequence[str],
        finest_cell: float,
        row_bytes: str,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
        materialize: Materializer = checkpointed_with,
    ) -> None:
        self._axes, self._finest_cell = axes, finest_cell
        extents = ", ".join(
            f"(max_{axis} - min_{axis}) / {finest_cell}D" for axis in axes
        )
        boxes_with_level = boxes.selectExpr(
            "*", f"int(log({_COARSENING_FACTOR}, greatest(1D, {extents}))) AS level"
        ).selectExpr("*", f"{self._cell_width('level')} AS cell_width")
        cell_exprs = (f"{self._touched_cells(axis)} AS cells_{axis}" for axis in axes)
        cell_count = " * ".join(f"size(cells_{axis})" for axis in axes)
        self._boxes, stats = materialize(
            boxes_with_level.selectExpr("* EXCEPT (cell_width)", *cell_exprs),
            "collect_set(level) AS levels",
            f"nvl(sum({cell_count} * bigint({row_bytes})), 0) AS bytes",
        )
        self._levels = sorted(stats["levels"]) or [0]
        self.is_broadcast = stats["bytes"] <= broadcast_limit

    def join(self, points: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        """Return one row per point and containing box. Box bounds are inclusive."""
        cell_cols = [f"cell_{axis}" for axis in self._axes]
        box_cells = self._boxes
        for axis in self._axes:
            array_col = f"cells_{axis}"
            box_cells = box_cells.selectExpr(
                "*", f"explode({array_col}) AS cell_{axis}"
            ).drop(array_col)
        box_cells = box_cells.hint("broadcast" if self.is_broadcast else "merge")

        level_structs = ", ".join(
            f"struct({level} AS level, {self._cell_width(level)} AS cell_width)"
            for level in self._levels
        )
        probes = points.selectExpr("*", f"inline(array({level_structs}))").selectExpr(
            "*", *(f"floor({axis} / cell_width) AS cell_{axis}" for axis in self._axes)
        )
        in_bounds = " AND ".join(
            f"{axis} BETWEEN min_{axis} AND max_{axis}" for axis in self._axes
        )
        pairs = probes.join(box_cells, ["level", *cell_cols, *extra_keys]).where(
            in_bounds
        )
        return pairs.drop("level", "cell_width", *cell_cols)

    def _cell_width(self, level: int | str) -> str:
        return f"{self._finest_cell}D * pow({_COARSENING_FACTOR}, {level})"

    @staticmethod
    def _touched_cells(axis: str) -> str:
        return (
            f"sequence(floor(min_{axis} / cell_width), floor(max_{axis} / cell_width))"
        )
