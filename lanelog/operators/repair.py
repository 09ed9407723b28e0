"""Repair invalid records, but only where the intended value is unambiguous."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.records import is_malformed, is_well_formed
from lanelog.schemas import FIELDS, NUMBER, TEXT, TIME
from lanelog.sources.scratch import checkpointed

# Placeholders that operators and exports use for missing values, in lower case.
NULL_PLACEHOLDERS = ("", "-", "n/a", "nan", "null", "tbd", "0000-00-00 00:00:00")

# Regex replacements, applied in order. They handle a date without a time, an ISO timestamp without
# a zone, a time without seconds, a mile marker prefix and a decimal comma.
REPAIR_RULES = {
    TIME: (
        (r"\A(\d{4}[-/]\d\d[-/]\d\d)\z", "$1 00:00:00"),
        (r"\A(\d{4}[-/]\d\d[-/]\d\d)T", "$1 "),
        (r"( \d\d:\d\d)\z", "$1:00"),
    ),
    NUMBER: (
        (r"\AMM ?", ""),
        (r"\A(-?\d+),(\d{1,2}|\d{4,})\z", "$1.$2"),
    ),
}


def repair_records(invalid_records: DataFrame) -> DataFrame:
    """Apply the repair rules and return the records that become valid; other columns pass through.

    Fields that already parse are left unchanged.
    """
    repairs = {
        field.feed: F.expr(
            f"IF({is_malformed(field.feed, field.kind)}, "
            f"{_repair_expr(field.feed, field.kind)}, {field.feed})"
        )
        for field in FIELDS
        if field.kind != TEXT
    }
    return checkpointed(invalid_records.withColumns(repairs)).where(is_well_formed())


def _repair_expr(column: str, field_type: str) -> str:
    expr = f"trim({column})"
    for pattern, replacement in REPAIR_RULES[field_type]:
        expr = f"regexp_replace({expr}, r'{pattern}', '{replacement}')"
    return f"IF(lower(trim({column})) IN {NULL_PLACEHOLDERS}, NULL, {expr})"
