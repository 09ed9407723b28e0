"""Strict JSON parsing built on `from_json`.

By itself, `from_json` stops after the first value, tolerates some syntax errors and cannot
distinguish the string "5" from the number 5. These expressions handle those cases, so that a
truncated or concatenated response is never accepted as valid.
"""

from lanelog.schemas import FIELDS, RAW_RECORD

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'problem')"
)
_END_MARKER = "lanelog_end_of_text"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
_NUMBER_AFTER_KEY_PATTERN = (
    rf'"(?<=[A-Za-z]")[ \t\r\n]*:[ \t\r\n]*{_NUMBER_PATTERN}(?=\s*[,}}])'
)
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+){_NUMBER_PATTERN}'
_NUMBER_WRAPPER_KEY = "lanelog_number"
_RECORD_KEYS = ", ".join(f"{field.json_key}: string" for field in FIELDS)


def pushdown_barrier(value: str) -> str:
    """Block predicate pushdown through `value`, so downstream filters do not reparse the JSON."""
    return f"explode(array({value}))"


def _let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_with_end_marker(text: str, value_type: str) -> str:
    """Parse `text` plus an end marker, which is the second item only if `text` is one value."""
    wrapped = f"""concat('{{"items":[', {text}, ',{{"{_END_MARKER}":true}}]}}')"""
    return f"from_json({wrapped}, 'items array<{value_type}>, problem string', {_STRICT_JSON_OPTIONS})"


def _parse_single_object(text: str, fields: str) -> str:
    """Parse `text` as a struct; null unless it is exactly one JSON object matching `fields`."""
    return _let(
        "parsed",
        _parse_with_end_marker(text, f"struct<{fields}, {_END_MARKER}: boolean>"),
        f"IF(parsed.problem IS NULL AND size(parsed.items) = 2 AND get(parsed.items, 1).{_END_MARKER}, "
        "get(parsed.items, 0), NULL)",
    )


def _quote_numbers(text: str) -> str:
    """Quote numeric member values to preserve their original digits."""
    return f"""regexp_replace({text}, r'{_NUMBER_AFTER_KEY_PATTERN}', '":"$1"')"""


def _wrap_numbers(text: str) -> str:
    """Wrap each numeric literal in an object as a string, so that parsing does not alter it."""
    return f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1{{"{_NUMBER_WRAPPER_KEY}":"$3"}}')"""


def _unwrap_numbers(text: str) -> str:
    return (
        rf"""regexp_replace({text}, r'\{{"{_NUMBER_WRAPPER_KEY}":"([^"]*)"}}', '$1')"""
    )


def _prefix_strings(text: str) -> str:
    """Prefix every string and key with `s`, so that strings can be identified after parsing."""
    return f"""regexp_replace({text}, r'{_STRING_PATTERN}', '"s$1"')"""


def is_json(text: str) -> str:
    """Check whether `text` is exactly one complete JSON value. Never returns null."""
    return _let(
        "parsed",
        _parse_with_end_marker(text, "string"),
        "(parsed.problem IS NULL AND size(parsed.items) = 2 "
        f"""AND get(parsed.items, 1) = '{{"{_END_MARKER}":true}}') IS TRUE""",
    )


def parse_record(text: str) -> str:
    """Parse a JSON object into a struct of the sixteen feed columns; null for any other input."""
    record = _parse_single_object(_quote_numbers(text), _RECORD_KEYS)
    renamed_fields = ", ".join(
        f"'{field.feed}', found.{field.json_key}" for field in FIELDS
    )
    return _let(
        "found", record, f"IF(found IS NULL, NULL, named_struct({renamed_fields}))"
    )


def array_elements(text: str, key: str) -> str:
    """Extract each element of the array under the top-level `key` as a JSON string.

    Returns null unless `text` is one complete JSON object containing that array. Numbers keep their
    original digits. Arrays of objects, the common case, are parsed once; other arrays need a second
    pass to identify the string elements that must be requoted.
    """
    prefixed_items = (
        f"from_json({_prefix_strings(text)}, 's{key} array<string>').s{key}"
    )
    requoted = r"regexp_replace(to_json(array(item)), r'\A\[|\]\z', '')"
    wrapped_items = _let(
        "items",
        f"{_parse_single_object(_wrap_numbers(text), f'{key}: array<string>')}.{key}",
        rf"""CASE
            WHEN items IS NULL THEN NULL
            WHEN forall(items, item -> startswith(item, '{{'))
                 AND NOT contains({text}, '"{{') AND NOT contains({text}, r'"\u007') THEN items
            ELSE zip_with(items, {prefixed_items}, (item, mark) ->
                IF(startswith(mark, 's'), {requoted}, coalesce(item, 'null')))
        END""",
    )
    return f"transform({wrapped_items}, element -> {_unwrap_numbers('element')})"


def array_records(text: str, key: str) -> str:
    """Like `array_elements`, but parse each element as a record; non-objects become null."""
    quoted = _quote_numbers(text)
    fast_path = _parse_single_object(quoted, f"{key}: array<struct<{_RECORD_KEYS}>>")
    fallback = f"transform({array_elements(quoted, key)}, element -> {parse_record('element')})"
    return (
        f"coalesce(CAST({fast_path}.{key} AS array<struct<{RAW_RECORD}>>), {fallback})"
    )


def member_types(text: str) -> str:
    """Return the `json_key` and `json_type` of each top-level member of a JSON object.

    For duplicate keys, the last value is used.
    """
    members = f"from_json({_prefix_strings(text)}, 'map<string, string>')"
    deduplicated = """IF(size(array_distinct(map_keys(members))) = size(members), map_entries(members),
        filter(map_entries(members), (member, i) ->
            NOT array_contains(slice(map_keys(members), i + 2, size(members)), member.key)))"""
    typed_members = f"""transform({deduplicated}, member -> named_struct(
        'json_key', substr(member.key, 2),
        'json_type', CASE WHEN member.value IS NULL THEN 'null'
                          WHEN startswith(member.value, 's') THEN 'string'
                          WHEN startswith(member.value, '{{') THEN 'object'
                          WHEN startswith(member.value, '[') THEN 'array'
                          WHEN member.value IN ('true', 'false') THEN 'boolean'
                          ELSE 'number' END))"""
    return _let("members", members, typed_members)
