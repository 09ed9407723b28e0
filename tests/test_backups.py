"""Tests for event table backups and SQL dumps of events and roads."""

import gzip
import struct
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lanelog.errors import AlreadyPublishedError, LanelogError, BackupNotFoundError
from lanelog.plans.backups.restore import (
    back_up,
    restore_missing_events,
    restore_latest,
)
from lanelog.sources.backups import BackupFolder
from lanelog.sources.dumps import read_event_dump, read_road_dump, write_event_dump
from tests.builders import at, event, events, pending, stored
from tests.support import collect_by_key


def test_restores_latest_complete_backup(spark, tmp_path):
    backups = BackupFolder(spark, f"{tmp_path}/new/folder")
    table = stored(tmp_path, event("E1"))
    january_backup = back_up(table, backups, at("2024-01-01"))
    table.upsert(events(event("E2")))
    march_backup = back_up(table, backups, at("2024-03-01"))
    with pytest.raises(PySparkException):
        failing_df = table.read().withColumn(
            "tmc", F.raise_error("event_id").cast("string")
        )
        backups.write(failing_df, at("2024-04-01"))
    with pytest.raises(AlreadyPublishedError):
        back_up(table, backups, at("2024-01-01"))

    target_table = stored(tmp_path / "development", event("scratch"))
    for _ in range(2):
        assert restore_latest(backups, target_table) == march_backup
        assert set(collect_by_key(target_table.read(), "tmc")) == {"E1", "E2"}
    assert backups.read(january_backup).count() == 1


def test_restores_latest_backup_even_if_empty(spark, tmp_path):
    backups = BackupFolder(spark, f"{tmp_path}/backups")
    table = stored(tmp_path, event("E1"))
    with pytest.raises(BackupNotFoundError):
        restore_latest(backups, table)
    back_up(table, backups, at("2024-01-01"))
    backups.write(events(), at("2024-02-01"))
    restore_latest(backups, table)
    assert table.read().isEmpty()


def dump(path, columns: str, rows: list[str], end: str = "\\.") -> str:
    """Write a synthetic gzipped dump in `pg_dump` format and return its path."""
    header = [
        "--",
        "SET statement_timeout = 0;",
        "",
        f"COPY public.t ({columns}) FROM stdin;",
    ]
    path.write_bytes(gzip.compress("\n".join([*header, *rows, end, ""]).encode()))
    return str(path)


def test_restores_latest_backup_regardless_of_format(spark, tmp_path, awkward_data):
    table = stored(tmp_path)
    assert restore_latest(BackupFolder(spark, awkward_data), table).endswith(
        "0201T000000.sql.gz"
    )

    backups = BackupFolder(spark, str(tmp_path))
    dump(tmp_path / "events.20240201T000000.sql.gz", "event_id, tmc", ["dumped\tT1"])
    for month, expected_id in (("01", "dumped"), ("03", "03")):
        backups.write(events(event(month)), at(f"2024-{month}-01"))
        restore_latest(backups, table)
        assert set(collect_by_key(table.read(), "tmc")) == {expected_id}


def test_restore_missing_events_uses_latest_backup_per_event_and_is_idempotent(
    spark, tmp_path
):
    backups = BackupFolder(spark, f"{tmp_path}/backups")
    first, second = (
        backups.write(events(*(event(event_id, tmc=day) for event_id in ids)), at(day))
        for day, ids in (
            ("2024-01-01", ["early", "both"]),
            ("2024-02-01", ["both", "stored"]),
        )
    )
    table = stored(tmp_path, event("stored", tmc="today"))
    assert collect_by_key(restore_missing_events(backups, table), "file_name") == {
        "early": first,
        "both": second,
    }
    expected = {"early": "2024-01-01", "both": "2024-02-01", "stored": "today"}
    assert collect_by_key(table.read(), "tmc") == expected
    assert restore_missing_events(backups, table).isEmpty()


def ewkb_hex(geometry_type: int, payload: bytes) -> str:
    return (
        (struct.pack("<BII", 1, geometry_type | 0x20000000, 4326) + payload)
        .hex()
        .upper()
    )


def test_read_event_dump_maps_columns_by_name(spark, tmp_path):
    point = ewkb_hex(1, struct.pack("<dd", -73.1, 42.7))
    rows = [
        f"NY\tE1\t2018-03-11 02:30:00.25\ta\\tb\\\\n\\n\t{point}\tunknown",
        "\\N\tE2\t\\N\t\t\\N\t\\N",
    ]
    columns = '"state", event_id, creation, description, point_geom, extra'
    events_df = read_event_dump(spark, dump(tmp_path / "events.sql.gz", columns, rows))
    assert events_df.dtypes == events().dtypes
    assert collect_by_key(
        events_df, "state", "creation", "description", "point_geom", "tmc"
    ) == {
        "E1": ("NY", at("2018-03-11 02:30:00.25"), "a\tb\\n\n", (-73.1, 42.7), None),
        "E2": (None, None, "", None, None),
    }


def test_rejects_corrupt_dump(spark, tmp_path):
    with pytest.raises(PySparkException, match="does not fit"):
        read_event_dump(
            spark, dump(tmp_path / "a.gz", "event_id, tmc", ["E1\tT1\t?"])
        ).collect()
    with pytest.raises(LanelogError):
        read_event_dump(
            spark, dump(tmp_path / "b.gz", "event_id, tmc", ["E1\tT1"], end="E2")
        )


def test_decodes_road_geometry_losslessly(spark, tmp_path):
    rng = Random(3)
    lines = [
        [(rng.uniform(-180, 180), rng.uniform(-89, 89)) for _ in range(num_points)]
        for num_points in (2, 300, 5)
    ]
    lines.append([(0.0, 5e-324), (-180.0, 1.0)])
    packed = [
        struct.pack(f"<I{2 * len(line)}d", len(line), *sum(line, ())) for line in lines
    ]
    parts = b"".join(struct.pack("<BI", 1, 2) + line for line in packed)
    geometries = [ewkb_hex(5, struct.pack("<I", 4) + parts), ewkb_hex(2, packed[0])]
    geometries += [ewkb_hex(3, b""), ewkb_hex(2, b"\xff" * 36)]
    rows = [f"{i}\t{geometry}\tT{i}" for i, geometry in enumerate([*geometries, "\\N"])]

    path = dump(tmp_path / "roads.sql.gz", "ogc_fid, wkb_geometry, tmc", rows)
    actual = collect_by_key(read_road_dump(spark, path), "polylines", key="segment_id")
    assert actual == {0: lines, 1: lines[:1], 2: None, 3: None, 4: None}


def test_dump_part_files_concatenate_into_one_sql_script(tmp_path):
    write_event_dump(events(pending("E\t1", -74, 42)), str(tmp_path), "events.sql.gz")
    compressed = b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("*/*/*.gz"))
    )
    create_stmt, copy_stmt, row, terminator = (
        gzip.decompress(compressed).decode().splitlines()
    )
    assert create_stmt.startswith("CREATE TABLE events (event_id text, ")
    assert copy_stmt.startswith("COPY events (event_id, ") and terminator == "\\."
    assert row.startswith("E\\t1\t\\N\t") and row.endswith(
        "\tSRID=4326;POINT(-74.0 42.0)\t\\N"
    )
