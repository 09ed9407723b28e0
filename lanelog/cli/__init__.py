"""Command-line interface with one subcommand per scheduled or manually run job.

Each command prints a one-line JSON summary. A rejected or failed job exits with status 1.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass

from pyspark.sql import SparkSession

import lanelog
from lanelog.cli import archives, loads, reports, streams
from lanelog.cli.options import OPTIONS
from lanelog.errors import LanelogError
from lanelog.session import build_session

COMMANDS = (
    loads.poll,
    loads.load,
    loads.fetch_load,
    loads.load_late,
    loads.rebuild,
    loads.backfill,
    loads.load_files,
    loads.load_extracts,
    loads.consolidate,
    streams.stream,
    streams.monitor,
    loads.check_feed,
    loads.assign,
    loads.recategorize,
    loads.load_roads,
    loads.revise_roads,
    archives.extract,
    archives.extract_feed,
    archives.merge_extracts,
    archives.backup,
    archives.restore,
    archives.recover,
    archives.import_events,
    archives.export_dump,
    archives.export_payload,
    archives.compact,
    reports.report,
    reports.search,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from the command signatures; parameters without a default are required."""
    parser = argparse.ArgumentParser(prog="lanelog", description=lanelog.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    required=required,
                    default=None if required else parameter.default,
                    **OPTIONS[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(lanelog.__name__).setLevel(logging.INFO)
    try:
        result = command(SparkSession.getActiveSession() or build_session(), **args)
    except LanelogError as error:
        print(f"lanelog: {error}", file=sys.stderr)
        return 1
    print(json.dumps(asdict(result) if is_dataclass(result) else result, default=str))
    return 0
