"""Synthetic edge-case dataset in which much of the data is deliberately malformed.

Values are drawn from small pools, so ties, duplicates and boundary values are common. Keys are
skewed: about a third of the rows share one id, one road, one point or one segment code.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from tests.builders import as_json, at, point

TYPES = (
    ["Crash"] * 6
    + ["Paving"] * 3
    + ["CRASH", "crash ", "ÉBOULIS", "Parade", "New", "", None]
)
TEXTS = ["Main St"] * 4 + [
    "main st",
    " Main St",
    "😀 Straße",
    "\uffee",
    "null",
    " ",
    "",
    None,
]
DESCRIPTIONS = [
    "two lanes shut",
    'tab\there, "quoted", back\\slash\\n',
    "line\nbreak\r\nand\rreturn\n",
    '"',
    '""',
    "\\",
    "\\N",
    "\ufeffnul\0",
    '{"id": 5, "list": []}',
    "#" + "long " * 6000,
    *TEXTS[5:],
]
CATEGORIES = (
    ["accident"] * 5 + ["construction"] * 3 + ["other", "Accident", "null", "", None]
)
BAD_TIMES = [
    " ",
    "TBD",
    "2018/02/30 10:00:00",
    "2018-06-01 24:00:00",
    "2018-06-01 10:00:60",
    "2018/06-01 10:00:00",
    "0000-01-01 00:00:00",
    "2018-06-01T10:00:00",
    "2018-06-01 10:00:00\n",
    "2018-06-01 10:00",
    "2018/06/01",
]
BAD_NUMBERS = [
    " ",
    "NaN",
    "1e999",
    "+1",
    ".5",
    "5.",
    "7.5f",
    "12,5",
    "1,250",
    "MM 14",
    "٣",
    "1\n",
]

# Events cluster on these days: month ends, both DST transitions, and the bounds of the sample jobs.
DAYS = [
    "2017-09-30",
    "2017-12-31",
    "2018-01-31",
    "2018-03-10",
    "2018-03-31",
    "2018-09-30",
    "2018-11-03",
    "2018-11-30",
]
LATER_DAYS = ["2019-01-31", "2019-03-31"]

# Road locations: a typical one, the origin, both sides of the antimeridian and near the North Pole.
CLUSTER_CENTRES = [(-74.0, 42.0)] * 5 + [
    (-0.002, -0.002),
    (179.996, -16.0),
    (-180.0, -16.0),
    (20.0, 88.99),
]
TMC_CODES = [f"T{i}" for i in range(60)]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    backup_names = [
        "events.20180101T000000.sql.gz",
        "events.20180201T000000.sql.gz",
        "events.20180301T000000.sql.gz",
        "events.sql.gz",
        "Events.20190101T000000.sql.gz",
        "events.20180401T000000.sql.gz",
    ]
    events = [generator.event(f"E{i}") for i in range(300)]
    return {
        "feed_records": generator.feed(900),
        "stored_events": events,
        "type_categories": [
            {"entry_no": entry_no, "event_type": event_type, "event_category": category}
            for entry_no, event_type, category in [
                (5, "crash", "accident"),
                (1, "crash", "other"),
                (2, "paving", "construction"),
                (3, "éboulis", "accident"),
                (4, "parade", "accident"),
                (6, "parade", None),
                (7, "New ", "construction"),
                (8, "", "accident"),
            ]
        ],
        "road_segments": [generator.segment(i - 5) for i in range(120)],
        "road_revisions": [
            {**generator.segment(0), "revision_id": i, "retired": i % 4 == 0}
            for i in range(25)
        ],
        "list_files": generator.list_files(40),
        "archive_responses": generator.archive_responses(40),
        "extract_lines": generator.extract_lines(200),
        "extract_requests": [generator.request(i) for i in range(60)],
        "backup_files": [
            {"file_name": name, "finished": "0301" not in name}
            for name in backup_names[:-1]
        ],
        "event_backups": [
            {
                "file_name": name,
                **generator.choice([row, generator.event(row["event_id"])]),
            }
            for name, size in zip(backup_names, (200, 150, 10, 5, 5, 5))
            for row in [*generator.sample(events, size), generator.event("gone")]
        ],
        "segment_markers": [generator.segment_marker(i - 8) for i in range(120)],
        "poll_log": generator.poll_log(400),
    }


class _EdgeCaseGenerator(Random):
    def rarely(
        self, edge_cases: list, default: object, probability: float = 0.05
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def moment(self, days: list[str]) -> datetime:
        return at(self.choice(days)) + timedelta(
            hours=23, minutes=10 * self.randrange(24)
        )

    def duration(self) -> timedelta:
        return timedelta(
            minutes=self.choice([-10, 0, 10, 10, 30, 60, 120, 1440, 70 * 1440])
        )

    def position(self, step: float = 0.0005) -> tuple[float, float]:
        lon, lat = self.choice(CLUSTER_CENTRES)
        dlon, dlat = (step * self.randint(0, round(0.004 / step)) for _ in range(2))
        return self.rarely(
            [CLUSTER_CENTRES[0]], (round(lon + dlon, 6), round(lat + dlat, 6)), 0.3
        )

    def time_text(self, timestamp: datetime) -> str | None:
        text = timestamp.isoformat(" ").replace("-", self.choice("-/"))
        return self.rarely(BAD_TIMES, self.rarely(["", None], text), 0.03)

    def number_text(self, number: float) -> str | None:
        edge_cases = [
            "",
            None,
            "0",
            "-0.0",
            "95",
            "-275",
            "540",
            "1e2",
            "286.001",
            str(-number),
        ]
        return self.rarely(
            BAD_NUMBERS, self.rarely(edge_cases, f"{number:.6f}", 0.1), 0.02
        )

    def marker(self) -> float | None:
        return self.rarely(
            [None, math.nan, -math.inf, 1e9], self.randrange(-30, 90) / 20, 0.2
        )

    def record(self) -> dict:
        start, (lon, lat) = self.moment(DAYS + LATER_DAYS), self.position()
        close = self.rarely(
            [at("1899-12-31 23:59:59"), at("1900-01-01")], start + self.duration()
        )
        event_id = self.rarely(["E1"], f"E{self.randrange(200, 400)}", 0.3)
        return {
            "id": self.rarely(["", None, " ", "e1", "E1 "], event_id),
            "event_type": self.choice(TYPES),
            "start_date_time": self.time_text(start),
            "last_update": self.time_text(self.choice([start, self.moment(DAYS)])),
            "manual_close_date": self.rarely([None], self.time_text(close), 0.3),
            "summary_description": self.choice(DESCRIPTIONS),
            "state": self.rarely(["ny", "NY ", "CT", "", None], "NY", 0.1),
            "primary_marker": self.number_text(self.randrange(40) / 20),
            "secondary_marker": self.number_text(self.randrange(40) / 20),
            "point_lat": self.number_text(lat),
            "point_lon": self.number_text(lon),
            **{
                name: self.choice(TEXTS)
                for name in (
                    "facility",
                    "event_duration",
                    "from_city",
                    "county",
                    "to_city",
                )
            },
        }

    def feed(self, size: int) -> list[dict]:
        rows = [self.record()]
        for _ in range(size):
            resent = {**self.choice(rows), "last_update": self.record()["last_update"]}
            rows.append(self.rarely([self.choice(rows), resent], self.record(), 0.2))
        ingested = [
            {**row, "record_no": i - 9, "fetched_at": self.moment(DAYS + LATER_DAYS)}
            for i, row in enumerate(rows)
        ]
        ingested += self.choices(ingested, k=size // 10)
        return self.sample(ingested, len(ingested))

    def event(self, event_id: str) -> dict:
        start = self.moment(DAYS) + self.rarely(
            [timedelta(microseconds=999_999)], timedelta(), 0.2
        )
        lon, lat = self.position()
        bad_points = [
            None,
            point(None, lat),
            point(math.nan, lat),
            point(lat, lon),
            point(0, -0.0),
        ]
        return {
            "event_id": event_id,
            "event_type": self.choice(TYPES),
            "creation": self.rarely([None], start),
            "open_time": self.rarely([None], self.moment(DAYS)),
            "close_time": self.rarely(
                [None, at("1899-12-31")], start + self.duration(), 0.15
            ),
            "description": self.choice(DESCRIPTIONS),
            "state": self.choice(["NY", "NY", "CT", "", None]),
            "from_mile_marker": self.marker(),
            "to_mile_marker": self.marker(),
            "latitude": self.rarely([None, math.nan, lon], lat),
            "longitude": self.rarely([None, -lon, lat], lon),
            "event_category": self.choice(CATEGORIES),
            "point_geom": self.rarely(bad_points, point(lon, lat), 0.2),
            "tmc": self.rarely(
                ["", "X"], self.choice([None, "T0", self.choice(TMC_CODES)])
            ),
            **{
                name: self.choice(TEXTS)
                for name in (
                    "facility",
                    "duration",
                    "from_city",
                    "from_count",
                    "to_city",
                )
            },
        }

    def line(self) -> list[dict]:
        lon, lat = self.position(step=0.001)
        vertices = [point(lon, lat)]
        for _ in range(self.randint(1, 3)):
            lon, lat = (
                round(value + 0.001 * self.randint(-1, 1), 6) for value in (lon, lat)
            )
            vertices.append(point(lon, lat))
        return vertices

    def segment(self, segment_id: int) -> dict:
        line = self.line()
        edge_cases = [
            None,
            [],
            [[]],
            [line, None],
            [line[:1]],
            [line, self.line()],
            [line, line[::-1]],
        ]
        edge_cases += [
            [[*line, vertex]] for vertex in (None, point(0, 89.5), point(math.nan, 0))
        ]
        return {
            "segment_id": segment_id,
            "tmc": self.rarely(
                ["", None], self.rarely(["T0"], self.choice(TMC_CODES), 0.3)
            ),
            "road_name": self.choice(TEXTS),
            "direction": self.choice(["N", "S", None]),
            "polylines": self.rarely(edge_cases, [line], 0.2),
        }

    def segment_marker(self, segment_id: int) -> dict:
        return {
            "segment_id": segment_id,
            "carriageway_id": self.rarely([0], self.randrange(12), 0.3),
            "start_mile": self.marker(),
            "end_mile": self.marker(),
        }

    def poll_log(self, size: int) -> list[dict]:
        rows = [
            {
                "poll_id": i,
                "poller": self.rarely(
                    ["late", "North "], self.choice(["North", "north"])
                ),
                "polled_at": self.moment(DAYS)
                + timedelta(microseconds=self.choice([0, 0, 0, 1])),
                "http_status": self.choice([200, 200, 200, 299, 199, 300, 503, None]),
                "records": self.choice([0, 5, 5, None]),
            }
            for i in range(size)
        ]
        return rows + self.choices(rows, k=size // 10)

    def json_record(self) -> str:
        payload = as_json(self.record())
        for key in self.sample(sorted(payload)[:6], 2):
            del payload[key]
        extras = {
            "ID": "x",
            "lanes": [1, {"id": "inner"}],
            "geo": {"a": 1.5},
            "on": True,
            "": None,
        }
        payload |= self.sample(sorted(extras.items()), self.randrange(3))
        payload |= self.rarely(
            [{"pointLAT": 42.001}, {"id": 17}, {"PrimaryMarker": -3}], {}, 0.3
        )
        return json.dumps(payload, ensure_ascii=self.random() < 0.5)

    def body(self, key: str) -> str:
        bad_items = ["null", "5", '"text"', "[]", '"{\\"id\\": \\"E1\\"}"', "{}"]
        items = [
            self.rarely(bad_items, self.json_record()) for _ in range(self.randrange(5))
        ]
        valid_body = (
            f'{{"n": 1,\n "{key}": [{",\n".join(items)}], "more": {{"{key}": 1}}}} '
        )
        edge_cases = [
            "{}",
            "null",
            "7",
            f"[{valid_body}]",
            valid_body.replace(key, key.upper()),
        ]
        edge_cases += [json.dumps({key: value}) for value in (None, "", {"id": "E1"})]
        return self.rarely(edge_cases, valid_body, 0.25)

    def broken_body(self, key: str) -> str:
        valid = f'{{"{key}": [{self.json_record()}]}}'
        return self.choice(
            ["", " ", "<p>", valid[:-1], valid * 2, f"{valid},{valid}", "{'a': 1}"]
        )

    def list_files(self, size: int) -> list[dict]:
        bodies = [
            self.rarely([self.broken_body], self.body, 0.2)("list") for _ in range(size)
        ]
        return [
            {"file_id": 7 * i - 20, "saved_at": self.moment(DAYS), "body": body}
            for i, body in enumerate(bodies + bodies[:8])
        ]

    def archive_responses(self, size: int) -> list[dict]:
        months = [
            self.moment(DAYS).replace(day=1, hour=0, minute=0) for _ in range(size)
        ]
        responses = [(month, self.body("data")) for month in months]
        responses += [(at("2019-03-01"), self.broken_body("data")) for _ in range(6)]
        return [
            {"response_id": i, "window_start": month, "window_end": month, "body": body}
            for i, (month, body) in enumerate(responses)
        ]

    def extract_lines(self, size: int) -> list[dict]:
        file_names = [
            "20180101T000000-20180630T235959.20180701T000000.ndjson.gz",
            "20170101T000000-20180630T235959.20180701T000000.ndjson.gz",
            "20160101T000000-20181231T235959.20190101T000000.ndjson.gz",
            "copy of a=b+c%20.20180101T000000.ndjson.gz",
            "20180101T000000-20181231T235959.20190301T000000.ndjson.tmp",
        ]
        rows = [
            {
                "line_id": 3 * i - 50,
                "file_name": self.choice(file_names),
                "line": self.rarely(
                    ["", "null", line[:-1], f"[{line}]", line * 2], line, 0.15
                ),
            }
            for i, line in enumerate(self.json_record() for _ in range(size))
        ]
        return self.sample(rows, size)

    def request(self, request_id: int) -> dict:
        edge_cases = [
            None,
            None,
            "",
            "2018-1-5 03:04:05",
            "2018-3-11 02:30:00",
            *BAD_TIMES,
        ]
        bounds = sorted(self.moment(DAYS + LATER_DAYS).isoformat(" ") for _ in range(2))
        start, end = self.rarely([bounds[::-1], [bounds[0]] * 2], bounds, 0.2)
        return {
            "request_id": request_id,
            "requested_at": at("2019-03-10 02:30:00.999999"),
            "start_timestamp": self.rarely(edge_cases, start, 0.2),
            "end_timestamp": self.rarely(edge_cases, end, 0.2),
            "event_type": self.rarely(TYPES, None, 0.3),
            "state": self.choice(["NY", "", None]),
            **{
                name: self.rarely(TEXTS, None, 0.3)
                for name in ("county", "city", "facility")
            },
        }
