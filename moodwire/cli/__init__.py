"""Sentiment analytics for short social posts, on Spark."""

import argparse
import logging
from collections.abc import Sequence

from moodwire.cli import quality, streams, tables
from moodwire.session import session_builder


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moodwire", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for module in (streams, tables, quality):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="{asctime} {levelname} {message}", style="{")
    logging.getLogger("moodwire").setLevel(logging.INFO)
    args.run(session_builder().getOrCreate(), args)
