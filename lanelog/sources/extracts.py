"""Read and write extracts: gzip-compressed JSON lines named START-END.DOWNLOAD.ndjson.gz.

An extract is a single file or, as written here, a directory of part files partitioned by month.
Reading the parts in name order preserves line order, and they concatenate into a valid gzip file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog.functions.json_text import parse_record, pushdown_barrier
from lanelog.operators.requests import EXTRACT_SUFFIX
from lanelog.sources.folders import Folder

# Gzip is not splittable, so this bounds the work of the task that later reads a part file.
LINES_PER_PART = 250_000

DOWNLOAD_STAMP = "split_part(file_name, '.', 2)"


def write_lines(
    lines: DataFrame, path: str, partition_cols: Sequence[str] = ("month",)
) -> None:
    """Write `line` as gzip text partitioned by `partition_cols`, preserving each task's row order.

    Embedded line feeds become carriage returns, which JSON treats alike but which do not end lines.
    """
    indexed_df = lines.selectExpr(
        *partition_cols,
        "monotonically_increasing_id() AS arrival",
        r"replace(line, '\n', '\r') AS line",
    )
    (
        indexed_df.sortWithinPartitions(*partition_cols, "arrival")
        .drop("arrival")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", LINES_PER_PART)
        .text(path, compression="gzip", lineSep="\n")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `line` and `month` from one extract or archive partitioned by month."""
    month_expr = (
        "substring_index(substring_index(_metadata.file_path, '/month=', -1), '/', 1)"
    )
    return _read_text_lines(spark, path).selectExpr("line", f"{month_expr} AS month")


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("line string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read `file_name`, `line_id` and `line` from all files under `path`, including non-extracts.

    `line_id` is a struct of the part name and the line's position in it, and sorts like a number.
    """
    root = Folder(spark, path).path
    indexed_df = _read_text_lines(spark, root).selectExpr(
        "line",
        f"element_at(split(_metadata.file_path, '/', {root.count('/') + 2}), -1) AS below_root",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS arrival",
    )
    name_expr = _percent_decode("substring_index(below_root, '/', 1)")
    partition_value_expr = _percent_decode("split_part(name, '=', 2)")
    return indexed_df.selectExpr("*", f"{name_expr} AS name").selectExpr(
        f"IF(startswith(name, 'file_name='), {partition_value_expr}, name) AS file_name",
        "struct(regexp_replace(below_root, '^[^/]*', '') AS part, split_start, arrival) AS line_id",
        "line",
    )


def _percent_decode(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


def write_extracts(lines: DataFrame, path: str) -> None:
    """Write a table of extract lines (`file_name`, `line_id`, `line`) as compressed files.

    Each part is named by its first `line_id` and ends where another extract with the same download
    timestamp has a line, so that `read_extracts` can restore the line order across those extracts.
    """
    window_keys = f"{DOWNLOAD_STAMP}, line_id DIV {LINES_PER_PART}"
    window = f"OVER (PARTITION BY {window_keys} ORDER BY line_id)"
    sortable_id = f"lpad(string(CAST(first_id AS decimal(20)) + {2**63}BD), 20, '0')"
    parts_df = (
        lines.selectExpr(
            "*", f"NOT file_name <=> lag(file_name) {window} AS opens_part"
        )
        .selectExpr("*", f"max(IF(opens_part, line_id, NULL)) {window} AS first_id")
        .selectExpr("file_name", f"{sortable_id} AS part", "line")
    )
    write_lines(parts_df, path, ("file_name", "part"))


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """Drop lines from non-extract files; add `download_stamp`, `is_object` and the feed columns."""
    published_df = lines.where(F.col("file_name").endswith(EXTRACT_SUFFIX))
    parsed_df = published_df.selectExpr(
        "*", f"{pushdown_barrier(parse_record('line'))} AS record"
    )
    return parsed_df.selectExpr(
        *lines.columns,
        f"{DOWNLOAD_STAMP} AS download_stamp",
        "record IS NOT NULL AS is_object",
        "record.*",
    )
