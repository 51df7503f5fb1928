"""Train fraud models, score payments in batch or on streams, and report on both.

A topic is either kafka://HOST:PORT/NAME or the path of a folder of Parquet messages.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from riskflow.cli import batch, streams
from riskflow.errors import RiskflowError
from riskflow.runtime import build_session

log = logging.getLogger("riskflow")


def build_parser() -> ArgumentParser:
    """The parser of all commands; each sets ``action``, a function of the session and the arguments."""
    parser = ArgumentParser(prog="riskflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (action, options, summary) in (batch.COMMANDS | streams.COMMANDS).items():
        about = summary or action.__doc__
        command = commands.add_parser(name, help=about, description=about)
        command.set_defaults(action=action)
        for option, settings in options.items():
            command.add_argument(option, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(build_session(f"riskflow-{args.command}"), args)
    except RiskflowError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0
