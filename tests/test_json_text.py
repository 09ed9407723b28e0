"""Tests for strict JSON parsing against Python's parser. Malformed documents are synthetic."""

import json
from random import Random

from lanelog.functions import json_text
from tests.builders import make_df

DOCUMENTS = [
    '{"list": [{"id": "a", "pointLAT": 1.50}, {"id": 2e3, "x": {"id": "inner"}}], "n": 2}',
    '{"list": [1, "two", "{\\"id\\": 3}", null, true, [4], {"a": [{}]}, "\\u007b}"]}',
    '{"list": [1e400, -0, {"a1": [0.1234567890123456789012345, "2.50 \\" 3.0"], "b": -1.0E+2}]}',
    '\n{ "list" : [ ] }\t',
    '{"list": {"0": {}}}',
    '{"list": "[]"}',
    '{"inner": {"list": [{}]}}',
    '[{"list": []}]',
    '"text"',
    "null",
    "-0.5",
    "",
    "NaN",
    "01",
    "{} {}",
    "{},{}",
    "{}]}",
    "{'list': []}",
    '{"list": [{},]}',
    '{"list": ["raw\nbreak"]}',
    '{"list": []} // note',
]


def corrupted_documents() -> list[str]:
    """Return `DOCUMENTS`, every prefix of the first, and random single-character mutations."""
    rng = Random(5)
    variants = [DOCUMENTS[0][:end] for end in range(len(DOCUMENTS[0]))]
    for text in DOCUMENTS[:3] * 300:
        index = rng.randrange(len(text))
        variants.append(
            text[:index] + rng.choice(["", *'{}[]",: 0e-\\']) + text[index + 1 :]
        )
    return DOCUMENTS + variants


def evaluate(expression: str, texts: list[str]) -> dict:
    return dict(
        make_df("body string", zip(texts)).selectExpr("body", expression).collect()
    )


def parsed(text: str, **options) -> list:
    """Return the parsed value in a single-element list, or an empty list for invalid JSON."""
    try:
        return [json.loads(text, parse_constant=int, **options)]
    except ValueError:
        return []


def listed(text: str, **options) -> list | None:
    match parsed(text, **options):
        case [{"list": list(elements)}]:
            return elements
    return None


def test_is_json_requires_exactly_one_complete_value():
    texts = corrupted_documents()
    assert evaluate(json_text.is_json("body"), texts) == {
        t: bool(parsed(t)) for t in texts
    }


def test_array_elements_preserves_values_and_numeric_precision():
    lossless_options = {"parse_float": tuple, "parse_int": tuple}
    results = evaluate(json_text.array_elements("body", "list"), corrupted_documents())
    for text, elements in results.items():
        values = elements and [
            json.loads(item, **lossless_options) for item in elements
        ]
        assert values == listed(text, **lossless_options), text


def test_array_records_preserves_numeric_literals():
    results = evaluate(
        f"{json_text.array_records('body', 'list')}.id", corrupted_documents()
    )
    for text, ids in results.items():
        items = listed(text, parse_float=str, parse_int=str)
        expected = items and [
            item.get("id") if isinstance(item, dict) else None for item in items
        ]
        assert ids == expected, text
    assert results[DOCUMENTS[0]] == ["a", "2e3"]


def test_member_types_distinguishes_quoted_from_unquoted_values():
    text = '{"a": "5", "b": 5, "c": "true", "d": false, "e": null, "f": "[]", "g": [], "a": {}}'
    members = evaluate(json_text.member_types("body"), [text])[text]
    expected_types = [
        "object",
        "number",
        "string",
        "boolean",
        "null",
        "string",
        "array",
    ]
    assert sorted(members) == list(zip("abcdefg", expected_types))
