"""Compact overlapping extracts into a raw archive, deduplicated to one line per event.

An archive folder contains `lines` (compressed JSON Lines partitioned by start month), `index` (each
line's source) and `set_aside` (quarantined lines that are malformed or have no ID). A line-delimited
file cannot store embedded newlines, so the index preserves such lines in its `original` column.
"""

from pyspark.sql import DataFrame, SparkSession

from lanelog.functions.json_text import parse_record
from lanelog.functions.records import is_missing
from lanelog.functions.times import format_month, time_or_null
from lanelog.operators.latest import latest_per_key
from lanelog.sources.extracts import parse_extract_lines, read_lines, write_lines
from lanelog.sources.folders import Folder
from lanelog.sources.scratch import staged

_INDEX_SCHEMA = (
    "id string, source_file string, copies bigint, files bigint, original string"
)


def compact_into_archive(
    lines: DataFrame, output_folder: str, archive_name: str
) -> str:
    """Publish each event's last line from the latest download, and return the archive's path."""
    parsed = parse_extract_lines(lines).select(
        "id",
        "line",
        "file_name",
        "start_date_time",
        "download_stamp",
        "line_id",
        "is_object",
    )
    folder = Folder(lines.sparkSession, output_folder)
    with folder.publishing(archive_name) as staging_path, staged(parsed) as rows:
        _write_latest_lines(rows.where("id != ''"), staging_path)
        quarantined = rows.where(is_missing("id")).selectExpr(
            "file_name", "line", "IF(is_object, 'missing_id', 'unreadable') AS reason"
        )
        quarantined.write.parquet(f"{staging_path}/set_aside")
    return folder / archive_name


def _write_latest_lines(lines: DataFrame, archive_path: str) -> None:
    agg_exprs = ["count(1) AS copies", "count(DISTINCT file_name) AS files"]
    month_expr = (
        f"coalesce({format_month(time_or_null('start_date_time'))}, 'unknown') AS month"
    )
    original_expr = r"IF(contains(line, '\n'), line, NULL) AS original"
    with staged(
        latest_per_key(lines, ["id"], ["download_stamp", "line_id"], agg_exprs)
    ) as latest:
        write_lines(
            latest.selectExpr(month_expr, "line").hint("rebalance", "month"),
            f"{archive_path}/lines",
        )
        index = latest.selectExpr(
            "id", "file_name AS source_file", "copies", "files", original_expr
        )
        index.write.parquet(f"{archive_path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's lines with their event `id`, `month` and source metadata."""
    lines = read_lines(spark, f"{path}/lines").selectExpr(
        "*", f"explode(array({parse_record('line')}.id)) AS id"
    )
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    return lines.join(index.hint("merge"), "id").selectExpr(
        "id",
        "coalesce(original, line) AS line",
        "source_file",
        "month",
        "copies",
        "files",
    )
