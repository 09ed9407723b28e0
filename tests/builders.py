"""Builders for small test tables. Rows are dictionaries; omitted columns default to null."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanelog import schemas
from lanelog.operators.matching import RoadMatcher
from lanelog.operators.segments import prepare_segments
from lanelog.sources.dataset import TABLES
from lanelog.sources.table import Table, event_table

at = datetime.fromisoformat


def arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(schema: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    """Create a DataFrame from dictionaries, or from tuples in schema order."""
    column_names = StructType.fromDDL(schema).names
    row_dicts = (
        dict(zip(column_names, row)) if isinstance(row, tuple) else row for row in rows
    )
    return SparkSession.active().createDataFrame(arrow_table(schema, row_dicts), schema)


def write_data_folder(path: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write each table as a Parquet file under `path` and return the folder path."""
    for name, rows in tables.items():
        pq.write_table(arrow_table(TABLES[name], rows), path / f"{name}.parquet")
    return str(path)


def point(lon: float | None, lat: float | None) -> dict:
    return {"lon": lon, "lat": lat}


def record(
    event_id: str | None, start: str | None = "2018/06/01 10:00:00", **fields
) -> dict:
    """Build a valid feed record for an open accident; `fields` override the defaults."""
    defaults = {
        "event_type": "Crash",
        "state": "NY",
        "last_update": "2018/06/01 10:05:00",
    }
    return {"id": event_id, "start_date_time": start, **defaults, **fields}


def closed_at(lon: float, lat: float) -> dict:
    """Return the close date and coordinates that make a record eligible for road matching."""
    position = {"point_lon": str(lon), "point_lat": str(lat)}
    return {"manual_close_date": "2018/12/31 00:00:00", **position}


def as_json(fields: Mapping) -> dict:
    """Map a feed record's column names to the JSON keys used by the source services."""
    return {f.json_key: fields[f.feed] for f in schemas.FIELDS if f.feed in fields}


def list_body(*records: Mapping) -> str:
    return json.dumps({"list": [as_json(fields) for fields in records]})


def feed(*records: Mapping) -> DataFrame:
    """Create a DataFrame of feed records, assigning `record_no` in argument order."""
    metadata = {"fetched_at": at("2018-06-01 10:15")}
    numbered_rows = (
        {"record_no": i, **metadata, **row} for i, row in enumerate(records, 1)
    )
    return make_df(schemas.FEED_RECORD, numbered_rows)


def event(event_id: str, creation: str | None = "2018-06-01 09:00", **columns) -> dict:
    return {"event_id": event_id, "creation": creation and at(creation), **columns}


def pending(event_id: str, lon: float, lat: float, **columns) -> dict:
    """Build a stored event that is pending road matching; `columns` override the defaults."""
    defaults = {"close_time": at("2018-06-02"), "point_geom": point(lon, lat)}
    return event(event_id, **{**defaults, **columns})


def events(*rows: Mapping) -> DataFrame:
    return make_df(schemas.EVENT, rows)


def stored(base_dir: Path, *rows: Mapping) -> Table:
    """Return an event table under `base_dir`, populated with `rows` if any are given."""
    table = event_table(SparkSession.active(), str(base_dir / "events"))
    if rows:
        table.overwrite(events(*rows))
    return table


def segment(tmc: str | None, *vertices: tuple[float, float], **columns) -> dict:
    return {
        "tmc": tmc,
        "polylines": [[point(*vertex) for vertex in vertices]],
        **columns,
    }


def segments(*rows: Mapping) -> DataFrame:
    numbered_rows = ({"segment_id": i, **row} for i, row in enumerate(rows, 1))
    return make_df(schemas.ROAD_SEGMENT, numbered_rows)


def two_road_matcher() -> RoadMatcher:
    """Build a matcher for two short northbound roads: `WEST` at (-74, 42), `EAST` at (-73, 42)."""
    west, east = (
        segment(tmc, (lon, 41.99), (lon, 42.01))
        for tmc, lon in (("WEST", -74), ("EAST", -73))
    )
    return RoadMatcher(prepare_segments(segments(west, east)))


def category_map() -> DataFrame:
    return make_df(
        schemas.CATEGORY_ENTRY,
        [(1, "crash", "accident"), (2, "paving", "construction")],
    )
