"""End-to-end tests that run CLI commands in sequence, as an operator would."""

import json
from datetime import date

import pytest

from lanelog import cli, schemas
from lanelog.cli.options import months
from lanelog.sources.landing import land_records
from tests.builders import (
    closed_at,
    feed,
    make_df,
    list_body,
    record,
    segment,
    segments,
)
from tests.services import make_echo_service


@pytest.fixture
def run(tmp_path, capsys):
    """Provide a CLI runner that expands `~` to `tmp_path` and returns the parsed JSON output."""

    def run_command(command: str, *args: str):
        assert (
            cli.main(
                [arg.replace("~", str(tmp_path)) for arg in command.split()] + [*args]
            )
            == 0
        )
        return json.loads(capsys.readouterr().out)

    (tmp_path / "map.json").write_text('{"crash": "accident"}')
    feed_df = feed(
        record("May", "2018/05/01 00:00:00", facility="Pike", **closed_at(-74, 42)),
        record("June", facility="Pike", **closed_at(-74, 42)),
        record("faulty", point_lat="n/a"),
    )
    land_records(feed_df, str(tmp_path / "feed"))
    return run_command


def test_parses_month_lists_and_ranges():
    assert months("2017-12..2018-01,2018-04") == [
        date(2017, 12, 1),
        date(2018, 1, 1),
        date(2018, 4, 1),
    ]


def test_end_to_end_from_initial_load_to_report(spark, run, tmp_path):
    segments(segment("T1", (-74, 41.9), (-74, 42.1))).write.parquet(
        str(tmp_path / "map")
    )
    assert run("load-roads --source ~/map --roads ~/roads") == {"ok": 1}

    table_arg = "--events ~/stored_events.parquet"
    input_args = f"{table_arg} --feed ~/feed --categories ~/map.json"
    [backfill_result] = run(f"backfill --name spring --months 2018-05 {input_args}")
    assert (backfill_result["outcome"], backfill_result["inserted"]) == ("loaded", 1)
    assert run(f"assign {table_arg} --roads ~/roads --rule metres") == {"assigned": 1}
    load_result = run(f"load {input_args} --roads ~/roads")
    assert load_result == {"fetched": 3, "rejected": 1, "stored": 2, "assigned": 1}
    assert run(f"load-late {input_args}") == {"written": 0}
    assert run(f"compact {table_arg} --buckets 2")["buckets"] == 2

    assert (
        run("report --job monthly_event_counts --data ~ --output ~/counts")["rows"] == 2
    )
    result = run(
        f"search {table_arg} --output ~/found --where tmc T1 --start",
        "2018-6-1 00:00:00",
    )
    assert [row.event_id for row in spark.read.parquet(result["output"]).collect()] == [
        "June"
    ]

    make_df(schemas.ROAD_REVISION, [(1, "T1", True)]).write.parquet(
        str(tmp_path / "revisions")
    )
    revision_result = run(
        f"revise-roads --source ~/revisions --roads ~/roads {table_arg}"
    )
    assert revision_result == {"edition": 2, "rematched": 2}


def test_events_round_trip_through_backups_dumps_and_extracts(run, tmp_path):
    assert (
        run("rebuild --events ~/live --feed ~/feed --categories ~/map.json")["stored"]
        == 2
    )
    backup_name = run("backup --events ~/live --backups ~/backups")["backup"]
    assert run("restore --events ~/copy --backups ~/backups") == {
        "restored": backup_name
    }
    assert run("recover --events ~/copy --backups ~/backups") == {"recovered": 0}
    dump_path = run("export-dump --events ~/copy --output ~/dumps")["dump"]
    assert run("import-events --events ~/imported --source", dump_path) == {"stored": 2}
    assert run("recategorize --events ~/imported --categories ~/map.json") == {
        "changed": 0
    }

    run("extract-feed --feed ~/feed --events ~/live --output ~/extracts")
    run("merge-extracts --source ~/extracts --output ~/archives --name all")
    result = run(
        "load-extracts --source ~/extracts --events ~/june --categories ~/map.json"
    )
    assert (result["stored"], result["refused"]) == (1, 1)

    (tmp_path / "1.json").write_text(list_body(record("July")))
    assert run("load-files --source ~/1.json --events ~/june")["stored"] == 1
    assert (
        run("stream --feed ~/feed --events ~/june --categories ~/map.json")[
            "last_batch"
        ]
        == 0
    )


def test_service_requests_start_at_high_water_mark(run, monkeypatch):
    monkeypatch.setattr(
        cli.loads, "http_transport", lambda url: make_echo_service("list").transport
    )
    monkeypatch.setattr(
        cli.archives, "http_transport", lambda url: make_echo_service("data").transport
    )
    run("rebuild --events ~/live --feed ~/feed --categories ~/map.json")

    args = "--url https://events.invalid --events ~/live --end"
    assert run(f"poll --feed ~/feed {args}", "2018-07-01 00:00:00") == {"landed": 2}
    extract = run(f"extract --output ~/extracts {args}", "2018-07-01 00:00:00")
    assert extract["name"].startswith("20180601T100000-20180701T000000.")
    result = run(
        f"fetch-load --feed ~/new --categories ~/map.json {args}", "2018-08-01 00:00:00"
    )
    assert result == {"fetched": 3, "rejected": 0, "stored": 3, "assigned": 0}


def test_failed_job_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert (
        cli.main(["backup", "--events", f"{tmp_path}/typo", "--backups", str(tmp_path)])
        == 1
    )
    assert "there is no table" in capsys.readouterr().err
