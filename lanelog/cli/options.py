"""Shared CLI option definitions. Each option has the same meaning in every command."""

from argparse import ArgumentTypeError
from datetime import date, datetime
from typing import Any

from lanelog.cli.reports import REPORTS
from lanelog.cli.streams import VIEWS
from lanelog.errors import InvalidRangeError
from lanelog.operators.requests import parse_bound
from lanelog.plans.loads.backfill import months_between


def months(text: str) -> list[date]:
    """Months such as `2018-01,2018-04`, ranges such as `2017-10..2018-11`, or a mix of them."""
    parsed_months = []
    for part in text.split(","):
        bounds = [
            datetime.strptime(month, "%Y-%m").date() for month in part.split("..")
        ]
        parsed_months += months_between(bounds[0], bounds[-1])
    return parsed_months


def moment(text: str) -> datetime:
    """A local time, such as `2018-01-05 03:04:05`."""
    try:
        return parse_bound(text)
    except InvalidRangeError as error:
        raise ArgumentTypeError(error) from error


def _flag(help_text: str) -> dict[str, Any]:
    return {"action": "store_true", "help": help_text}


OPTIONS: dict[str, dict[str, Any]] = {
    "answers": {
        "help": "table that keeps the service's answers, so that a rerun resumes"
    },
    "backups": {"help": "backup folder"},
    "buckets": {
        "type": int,
        "help": "bucket the table from now on; about one per gigabyte",
    },
    "categories": {"help": "category map: a Parquet table or a .json file"},
    "closed_since": {"type": moment, "help": "look only at events closed from then on"},
    "connections": {"type": int, "help": "requests under way at a time"},
    "data": {"help": "data folder holding the input tables as <name>.parquet"},
    "end": {"type": moment, "help": "last second, yyyy-MM-dd HH:mm:ss"},
    "events": {"help": "folder of the event table"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "feed": {"help": "landing folder of feed records"},
    "job": {
        "choices": sorted(REPORTS),
        "metavar": "JOB",
        "help": "one of: %(choices)s",
    },
    "months": {"type": months, "help": months.__doc__},
    "name": {"help": "name of the backfill or archive"},
    "output": {"help": "folder to write to"},
    "roads": {"help": "folder of the stored road map"},
    "rule": {
        "choices": ("degrees", "metres", "geodesic"),
        "help": "how to find the nearest road",
    },
    "source": {"help": "file or folder to read"},
    "start": {"type": moment, "help": "first second, yyyy-MM-dd HH:mm:ss"},
    "state": {
        "type": lambda text: text or None,
        "help": "state to take; empty for all",
    },
    "strict": _flag("fail on any faulty input, after setting it aside"),
    "url": {"help": "address of the event service"},
    "view": {"choices": sorted(VIEWS), "help": "what to keep up to date"},
    "where": {
        "nargs": 2,
        "action": "append",
        "metavar": ("COLUMN", "VALUE"),
        "help": "a filter",
    },
    "window_hours": {
        "type": int,
        "help": "ask for so many hours at a time instead of a month",
    },
}
