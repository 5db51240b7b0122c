"""Command-line interface. Each function in ``stepledger.commands`` is a subcommand."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_type_hints

from stepledger.commands import COMMANDS
from stepledger.errors import ControlTotalsDiffer, RejectedInput, StorageError
from stepledger.operators.watermarks import LoadMode
from stepledger.session import build_session

_OPTION_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    LoadMode: {"type": LoadMode, "choices": list(LoadMode)},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("stepledger").setLevel(logging.INFO)
    try:
        options.pop("command")(build_session(), **options)
    except (
        ControlTotalsDiffer,
        FileNotFoundError,
        RejectedInput,
        StorageError,
    ) as error:
        print(f"stepledger: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stepledger", description="Jobs on daily activity records."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        docstring = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    """Add an option for each parameter after the session; those without a default are required."""
    parser.set_defaults(command=command)
    hints = get_type_hints(command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=is_required,
            default=parameter.default,
            help=(
                None if is_required or not parameter.default else "default: %(default)s"
            ),
            **_OPTION_KWARGS_BY_TYPE.get(hints[name], {}),
        )
