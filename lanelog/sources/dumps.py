"""Plain SQL dumps of one PostgreSQL table, for moving events and roads in and out of PostGIS.

A dump has a `COPY <table> (<columns>) FROM stdin;` line, then one line per row. It is a single file
or, as written here, a directory of gzip part files. Load those with `zcat <dir>/*/*.gz | psql`.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanelog import schemas
from lanelog.errors import LanelogError
from lanelog.functions import wkb
from lanelog.sources.extracts import write_lines
from lanelog.sources.folders import Folder
from lanelog.sources.scratch import checkpointed

DUMP_SUFFIXES = (".sql", ".sql.gz")

# Maps each code point that COPY escapes to the letter that follows the backslash.
_ESCAPED = {8: "b", 9: "t", 10: "n", 11: "v", 12: "f", 13: "r"}

# Maps the event table's Spark types to PostgreSQL types.
_SQL_TYPES = {
    "string": "text",
    "timestamp_ntz": "timestamp",
    "double": "double precision",
    "struct": "geometry(Point, 4326)",
}

_END_OF_ROWS = r"\."
_POINT_TEXT = r"r'POINT\((\S+) (\S+)\)'"


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows of a dump, with all columns as strings.

    A gzip file is not splittable, so it is read once and its lines are rebalanced across tasks.
    """
    lines = checkpointed(
        spark.read.text(path, recursiveFileLookup=True).hint("rebalance")
    )
    markers_df = lines.where(
        f"value LIKE 'COPY % (%) FROM stdin;' OR value = r'{_END_OF_ROWS}'"
    )
    markers = sorted(row.value for row in markers_df.take(3))
    if len(markers) != 2 or markers.count(_END_OF_ROWS) != 1:
        raise LanelogError(f"{path} is not a complete plain SQL dump of one table")
    columns = [
        name.strip('"') for name in re.search(r"\((.*)\)", markers[0])[1].split(", ")
    ]
    return (
        lines.selectExpr(r"split(value, '\t') AS fields")
        .where("size(fields) > 1")
        .selectExpr(
            f"IF(size(fields) = {len(columns)}, fields, "
            "raise_error('a dumped row does not fit the columns: ' || fields[0])) AS fields"
        )
        .select(
            [
                F.expr(_unescape_copy_text(f"fields[{i}]")).alias(name)
                for i, name in enumerate(columns)
            ]
        )
    )


def read_event_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read an event table dump and cast it to the event schema. Missing columns are null."""
    raw_df = read_dump(spark, path)
    lon, lat = (
        f"double(regexp_extract(point_geom, {_POINT_TEXT}, {group}))"
        for group in (1, 2)
    )
    point_expr = f"""IF(contains(point_geom, '('), struct({lon} AS lon, {lat} AS lat),
                   {wkb.point("point_geom")})"""
    column_exprs = {
        name: point_expr if name == "point_geom" else name for name in raw_df.columns
    }
    return raw_df.select(
        [
            F.expr(column_exprs.get(field.name, "NULL"))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schemas.EVENT)
        ]
    )


def read_road_dump(
    spark: SparkSession,
    path: str,
    id_col: str = "ogc_fid",
    geometry_col: str = "wkb_geometry",
) -> DataFrame:
    """Read a road map dump as `road_segments`. The default columns match an imported shapefile."""
    raw_df = read_dump(spark, path)
    label_cols = ("road_name", "direction", "county")
    return raw_df.selectExpr(
        f"bigint(`{id_col}`) AS segment_id",
        "tmc",
        *(
            name if name in raw_df.columns else f"string(NULL) AS {name}"
            for name in label_cols
        ),
        f"{wkb.polylines(f'`{geometry_col}`')} AS polylines",
    )


def write_event_dump(
    events: DataFrame, output_dir: str, name: str, table: str = "events"
) -> str:
    """Publish a dump that creates and populates the database table `table`, and return its path."""
    schema = StructType.fromDDL(schemas.EVENT)
    column_defs = ", ".join(
        f"{c.name} {_SQL_TYPES[c.dataType.typeName()]}" for c in schema
    )
    statements = {
        "1_create": f"CREATE TABLE {table} ({column_defs}, PRIMARY KEY (event_id));",
        "2_copy": f"COPY {table} ({', '.join(schema.names)}) FROM stdin;",
        "4_end": _END_OF_ROWS,
    }
    statements_df = events.sparkSession.range(1, numPartitions=1).select(
        F.stack(
            F.lit(len(statements)),
            *(F.lit(text) for pair in statements.items() for text in pair),
        ).alias("section", "line")
    )
    exprs = {
        c.name: (
            _escape_copy_text(c.name)
            if c.dataType.typeName() == "string"
            else f"string({c.name})"
        )
        for c in schema
    }
    exprs["point_geom"] = (
        "concat('SRID=4326;POINT(', point_geom.lon, ' ', point_geom.lat, ')')"
    )
    fields = ", ".join(rf"nvl({expr}, r'\N')" for expr in exprs.values())
    rows_df = events.selectExpr(
        "'3_rows' AS section", rf"concat_ws('\t', {fields}) AS line"
    )
    output = Folder(events.sparkSession, output_dir)
    with output.publishing(name) as temp_path:
        write_lines(statements_df.union(rows_df), temp_path, ["section"])
    return output / name


def _escape_copy_text(expr: str) -> str:
    expr = rf"replace({expr}, '\\', '\\\\')"
    for code, letter in _ESCAPED.items():
        expr = rf"replace({expr}, chr({code}), r'\{letter}')"
    return expr


def _unescape_copy_text(field: str) -> str:
    """Build a SQL expression that unescapes a field in COPY text format.

    Escaped backslashes are first replaced with a placeholder so they cannot start another escape.
    """
    expr = rf"replace(nullif({field}, r'\N'), '\\\\', r'\s')"
    for code, letter in _ESCAPED.items():
        expr = rf"replace({expr}, r'\{letter}', chr({code}))"
    return rf"replace({expr}, r'\s', '\\')"
