"""Column-by-column comparison of two states of the same events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanelog.schemas import EVENT_COLUMNS, TYPED_COLUMNS


def _packed(events: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    return events.selectExpr("event_id", f"struct({', '.join(columns)}) AS {name}")


def _differing(columns: Sequence[str]) -> str:
    names = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in columns
    )
    return f"concat_ws(',', {names})"


def table_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """The events 'added', 'removed' or 'changed' from `old` to `new`, with the changed columns."""
    columns = EVENT_COLUMNS[1:]
    return (
        _packed(old, columns, "old")
        .join(_packed(new, columns, "new"), "event_id", "full")
        .where("NOT old <=> new")
        .selectExpr(
            "event_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' "
            "ELSE 'changed' END AS change",
            f"IF(old IS NULL OR new IS NULL, NULL, {_differing(columns)}) AS changed_columns",
        )
    )


def upsert_preview(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """What upserting each row of `batch` would do, including the harm: lost values, older data."""
    columns = (*TYPED_COLUMNS[1:], "event_category")
    nulled = " + ".join(
        f"int(old.{name} IS NOT NULL AND new.{name} IS NULL)" for name in columns
    )
    return (
        _packed(batch, columns, "new")
        .join(_packed(stored, columns, "old"), "event_id", "left")
        .selectExpr(
            "event_id",
            "CASE WHEN old IS NULL THEN 'insert' WHEN old <=> new THEN 'unchanged' "
            "ELSE 'update' END AS action",
            f"IF(old IS NULL, '', {_differing(columns)}) AS changed_columns",
            f"{nulled} AS nulled",
            "(new.open_time < old.open_time) IS TRUE AS goes_back",
        )
    )
