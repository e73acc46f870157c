"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from tacitrec.cli.commands import COMMANDS
from tacitrec.cli.options import OPTIONS
from tacitrec.core.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace exposes the selected command's handler as ``run``."""
    parser = argparse.ArgumentParser(
        "tacitrec", description="Implicit-feedback recommendation on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for handler, option_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in option_names:
            subparser.add_argument(name, **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its report, if it returns one."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tacitrec").setLevel(logging.INFO)
    report_df = options.run(
        build_session(f"tacitrec {options.command}", options.master), options
    )
    if report_df is not None:
        report_df.show(truncate=60)
