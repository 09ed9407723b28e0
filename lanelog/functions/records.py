"""Validation and type casting expressions for raw records."""

from lanelog.functions.times import is_time_text, parse_time
from lanelog.schemas import FIELDS, NUMBER, TEXT, TIME, Field

_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_REJECT_REASONS = {TEXT: "missing_id", TIME: "bad_time", NUMBER: "bad_number"}
_VALIDATED_FIELDS = tuple(
    field for field in FIELDS if field.kind != TEXT or field.feed == "id"
)


def is_missing(text: str) -> str:
    """Check whether `text` is null or empty. Whitespace does not count as missing."""
    return f"({text} IS NULL OR {text} = '')"


def is_number_text(text: str) -> str:
    """Check whether `text` is a decimal number that casts to a finite double."""
    is_finite = f"abs(try_cast({text} AS double)) < double('inf')"
    return f"({text} RLIKE r'{_NUMBER_PATTERN}' AND {is_finite})"


def is_malformed(text: str, kind: str) -> str:
    """Check whether `text` is present but cannot be parsed as `kind` (TIME or NUMBER)."""
    is_parseable = is_time_text(text) if kind == TIME else is_number_text(text)
    return f"(NOT ({is_missing(text)} OR {is_parseable}))"


def _is_invalid(field: Field, text: str) -> str:
    return is_missing(text) if field.kind == TEXT else is_malformed(text, field.kind)


def is_well_formed(record: str | None = None) -> str:
    """Check whether a record has an id and no malformed timestamps or numbers. Never returns null.

    Validates the fields of the struct `record` if given, otherwise the row's feed columns.
    """
    prefix = f"{record}." if record else ""
    any_invalid = " OR ".join(
        _is_invalid(field, prefix + field.feed) for field in _VALIDATED_FIELDS
    )
    return f"(NOT ({any_invalid}))"


def faults() -> str:
    """Return the row's validation errors as an array of (field, reason, value) structs."""
    checks = ", ".join(
        f"IF({_is_invalid(field, field.feed)}, named_struct('field', '{field.feed}', "
        f"'reason', '{_REJECT_REASONS[field.kind]}', 'value', {field.feed}), NULL)"
        for field in _VALIDATED_FIELDS
    )
    return f"array_compact(array({checks}))"


def cast_field(field: Field) -> str:
    """Cast a field of a well-formed record to its storage type; missing values become null."""
    if field.kind == TIME:
        value = parse_time(field.feed)
    elif field.kind == NUMBER:
        value = f"try_cast({field.feed} AS double)"
    else:
        value = field.feed
    return f"IF({field.feed} != '', {value}, NULL)"
