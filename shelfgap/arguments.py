"""Argparse helpers for defining subcommands and options, and building tables from arguments."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from shelfgap.session import build_session
from shelfgap.sources.tables import Table

Args = argparse.Namespace
Option = tuple[str, dict]
Command = Callable[[SparkSession, Args], None]


class CommandLineApp:
    """A CLI with subcommands. Exceptions in ``input_errors`` are reported without a traceback."""

    def __init__(self, name: str, description: str, *input_errors: type[Exception]):
        self._parser = argparse.ArgumentParser(prog=name, description=description)
        self._commands = self._parser.add_subparsers(required=True, metavar="command")
        self._refusals = input_errors

    def command(self, name: str, *options: Option) -> Callable[[Command], Command]:
        """Register the decorated function as a subcommand, using its docstring as the help text."""

        def register(handler: Command) -> Command:
            parser = self._commands.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for flag, settings in options:
                parser.add_argument(flag, **settings)
            return handler

        return register

    def run(self, argv: Sequence[str] | None = None) -> None:
        """Parse the arguments and run the selected subcommand."""
        args = self._parser.parse_args(argv)
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("shelfgap").setLevel(logging.INFO)
        try:
            args.run(build_session(self._parser.prog), args)
        except self._refusals as error:
            raise SystemExit(f"{self._parser.prog}: {error}") from error


def required_option(flag: str, help: str) -> Option:
    """Define a required option."""
    return flag, {"required": True, "help": help}


def optional(flag: str, help: str, **settings) -> Option:
    """Define an optional argument. ``settings`` are passed through to ``add_argument``."""
    return flag, {"help": help, **settings}


def spark_options(flag: str, description: str) -> Option:
    """Define an option that accepts ``NAME=VALUE`` pairs for a Spark reader or writer."""
    settings = {
        "nargs": "+",
        "type": _parse_key_value,
        "default": (),
        "metavar": "NAME=VALUE",
    }
    return optional(flag, f"Spark options of {description}", **settings)


def table_options(
    prefix: str, description: str, is_target: bool = False
) -> list[Option]:
    """Define ``--<prefix>`` for a ``Table`` location and ``--<prefix>-*`` for its other fields."""
    partition_by = optional(
        f"--{prefix}-partition-by", "its partition columns", nargs="+", default=()
    )
    return [
        required_option(
            f"--{prefix}",
            f"location of {description}, or - if its options say where it is",
        ),
        optional(
            f"--{prefix}-format", "its Spark data source, if not that of --format"
        ),
        spark_options(f"--{prefix}-options", "it"),
        optional(
            f"--{prefix}-schema", "its columns, as in 'sku bigint, ooo_flag string'"
        ),
        *([partition_by] if is_target else []),
    ]


def table_from_args(args: Args, prefix: str) -> Table:
    """Build a ``Table`` from the parsed ``table_options`` with the given prefix."""
    location = getattr(args, prefix)
    return Table(
        None if location == "-" else location,
        getattr(args, f"{prefix}_format") or args.format,
        dict(getattr(args, f"{prefix}_options")),
        getattr(args, f"{prefix}_schema"),
        getattr(args, f"{prefix}_partition_by", ()),
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("a setting is written NAME=VALUE")
    return key, value
