"""Tests for point-in-time URL filtering against a list log replay. All hosts and credentials are fake."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from lanelog.llm.url_filters import (
    ACTIONS,
    drop_blocked,
    extract_host,
    extract_path_segments,
    build_validity_intervals,
    with_verdicts,
)
from lanelog.operators import joins
from tests.builders import at, make_df
from tests.llm.texts import with_conflicting_columns
from tests.support import collect_by_key, final_plan, settings

ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, listed_at timestamp_ntz, "
    "expires_at timestamp_ntz"
)
CAPTURE_SCHEMA = "id int, url string, fetched_at timestamp_ntz"


def day(offset: float):
    return at("2023-03-10") + timedelta(days=offset)


def make_captures_df(*rows: tuple):
    return make_df(
        CAPTURE_SCHEMA, [(capture_id, *row) for capture_id, row in enumerate(rows)]
    )


def reference_verdict(entries: list[tuple], host: str, path: str, as_of) -> tuple:
    """Return the verdict, rule and active rule count at `as_of`, using the latest entry per list and rule."""
    latest_entries = {}
    for name, rule, action, start, end in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or day(999))
    ):
        domain = rule.partition("/")[0]
        if f".{rule}/" in f".{host}{path}/" and start <= as_of:
            latest_entries[name, rule] = (
                domain.count("."),
                rule.count("/"),
                action,
                start,
                name,
                rule,
                end,
            )
    active_rules = [
        e
        for e in latest_entries.values()
        if e[2] != "remove" and as_of < (e[6] or day(999))
    ]
    if not active_rules:
        return "unlisted", None, 0
    return f"{max(active_rules)[2]}ed", max(active_rules)[5], len(active_rules)


def test_extracts_host_and_path_segments_from_urls():
    expected = {
        "HTTPS://user:pw@WWW.Shop.test.:8080//A/b/?q=/c#d": (
            "www.shop.test",
            ["A", "b"],
        ),
        " shop.test ": ("shop.test", []),
        "shop.test:80/a": ("shop.test", ["a"]),
        "http://good.test?next=a@evil.test/": ("good.test", []),
        "http://good.test@evil.test/": ("evil.test", []),
        "http://[::1]:80/a": ("[::1]", ["a"]),
        "http:///a": (None, []),
        "not a url": (None, []),
        "": (None, []),
    }
    url = F.col("url")
    parsed_df = make_df("url string", zip(expected)).select(
        url, F.struct(extract_host(url), extract_path_segments(url))
    )
    assert dict(parsed_df.collect()) == expected


def test_entries_are_valid_until_expired_or_superseded():
    entries = [
        ("ads", "A.test/", "block", day(0), None),
        ("ads", "http://a.test", "remove", day(0.5), None),
        ("ads", "a.test", "allow", day(2), None),
        ("ads", "a.test", "block", day(2), day(3)),
        ("ads", "a.test", "block", day(2), day(4)),
        (None, "a.test", "allow", day(1), None),
        (None, "a.test", "allow", day(1), None),
        ("ads", "b.test", "block", day(2), day(1)),
        ("ads", "a.test", "ponder", day(3), None),
        ("ads", "a.test", None, day(3), None),
        ("ads", "a.test", "block", None, None),
        ("ads", None, "block", day(0), None),
    ]
    assert set(
        build_validity_intervals(
            with_conflicting_columns(make_df(ENTRY_SCHEMA, entries), "rule")
        ).collect()
    ) == {
        ("ads", "a.test", "block", day(0), day(0.5)),
        ("ads", "a.test", "block", day(2), day(4)),
        (None, "a.test", "allow", day(1), None),
    }


@pytest.mark.parametrize("broadcast_limit", [-1, joins.BROADCAST_LIMIT_BYTES])
def test_verdicts_use_rules_active_at_fetch_time(monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = Random(6)
    hosts = ["a.test"] * 3 + ["m.a.test", "x.m.a.test", "ma.test", "b.test", "c.test"]
    paths = ["", "", "/en", "/en/1", "/english", "/EN"]

    def random_timestamp():
        return day(rng.randrange(48) / 4)

    entries = [
        (
            rng.choice(["ads", "abuse"]),
            rng.choice(hosts[:-1]) + rng.choice(paths),
            rng.choice([*ACTIONS, "remove"]),
            random_timestamp(),
            rng.choice([None, random_timestamp()]),
        )
        for _ in range(150)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), random_timestamp()) for _ in range(600)
    ]
    captures_df = make_captures_df(
        *(
            (f"https://{host}{path}?x=1", fetched_at)
            for host, path, fetched_at in captures
        )
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        verdicts_df = with_verdicts(
            captures_df, build_validity_intervals(make_df(ENTRY_SCHEMA, entries))
        )
        assert "NestedLoop" not in final_plan(verdicts_df)
    actual = collect_by_key(verdicts_df, "verdict", "rule", "active_rules", key="id")
    assert actual == {
        capture_id: reference_verdict(entries, *capture)
        for capture_id, capture in enumerate(captures)
    }


def test_edge_case_captures_get_verdicts_and_only_blocked_are_dropped():
    intervals = build_validity_intervals(
        make_df(ENTRY_SCHEMA, [("ads", "a.test/x", "block", day(0), None)])
    )
    long_url = f"http://{'sub.' * 5000}a.test{'/x' * 20_000}"
    urls = [None, "", "http://a.test/y", long_url, long_url]
    rows = [*((url, day(1)) for url in urls), ("http://a.test/x", None)]
    captures_df = with_conflicting_columns(
        make_captures_df(*rows), "verdict", "rule", "capture", "day"
    )
    expected = ["invalid", "invalid", "unlisted", "blocked", "blocked", "invalid"]
    assert collect_by_key(
        with_verdicts(captures_df, intervals), "verdict", key="id"
    ) == dict(enumerate(expected))
    unblocked = collect_by_key(
        drop_blocked(captures_df, intervals), "verdict", key="id"
    )
    assert unblocked == dict.fromkeys([0, 1, 2, 5], "mine")
    assert with_verdicts(make_captures_df(), intervals).collect() == []


def test_verdict_is_unlisted_when_lists_are_empty():
    verdicts_df = with_verdicts(
        make_captures_df(("a.test", day(0))),
        build_validity_intervals(make_df(ENTRY_SCHEMA, [])),
    )
    assert collect_by_key(verdicts_df, "verdict", key="id") == {0: "unlisted"}
