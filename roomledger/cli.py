"""Run a report, job or stream by name. Each command's options are its function's keyword parameters."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType

from pyspark.sql import SparkSession

from roomledger import analyst, desk, plans, quality, reports, sources
from roomledger.session import build_session
from roomledger.sources.database import Database
from roomledger.sources.release import Release
from roomledger.streaming.inbox import read_inbox
from roomledger.streaming.rentals import start_rental_opening
from roomledger.streaming.stock import start_stock_balances
from roomledger.streaming.utilities import start_utility_billing

# Maps each streaming command to its start function and the table whose rows it reads from its inbox directory.
STREAMS = {
    "rental_opening_stream": (start_rental_opening, "desk_requests"),
    "utility_billing_stream": (start_utility_billing, "desk_requests"),
    "stock_balance_stream": (start_stock_balances, "inventory_entries"),
}


def discover_commands(*packages: ModuleType) -> dict[str, Callable]:
    """Return the packages' public `(spark, source, ...)` functions by name. Searches the whole library by default."""
    commands = {}
    for package in packages or (reports, desk, quality, plans, analyst, sources):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                takes_source = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source",
                ]
                if (
                    function.__module__ == module_info.name
                    and takes_source
                    and not name.startswith("_")
                ):
                    commands[name] = function
    return commands


def _get_option_kwargs(annotation: object) -> dict:
    if isinstance(annotation, UnionType):
        return _get_option_kwargs(typing.get_args(annotation)[0])
    if typing.get_origin(annotation) is Sequence:
        return _get_option_kwargs(typing.get_args(annotation)[0]) | {"nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roomledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in sorted(
        (
            discover_commands()
            | {name: start_fn for name, (start_fn, _) in STREAMS.items()}
        ).items()
    ):
        docstring = inspect.getdoc(function)
        parameters = inspect.signature(function).parameters
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(function=function)
        if name in STREAMS:
            subparser.add_argument("inbox", help="folder in which Parquet files arrive")
            subparser.add_argument("--files-per-batch", type=int, default=1000)
        if "source" in parameters:
            subparser.add_argument("source", help="folder to read")
        if "target" in parameters:
            subparser.add_argument("target", help="folder to publish to")
        else:
            subparser.add_argument(
                "--save",
                metavar="FOLDER",
                help="publish the whole result as a table there",
            )
        for option in parameters.values():
            if option.kind is option.KEYWORD_ONLY:
                flag = f"--{option.name.replace('_', '-')}"
                option_kwargs = _get_option_kwargs(option.annotation)
                if option.default is option.empty:
                    subparser.add_argument(flag, required=True, **option_kwargs)
                else:
                    subparser.add_argument(
                        flag,
                        default=option.default,
                        help="default: %(default)s",
                        **option_kwargs,
                    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    name, function = args.command, args.function
    kwargs = {
        key: value
        for key, value in vars(args).items()
        if key in inspect.signature(function).parameters
    }
    if name in STREAMS:
        stream_df = read_inbox(
            spark, args.inbox, STREAMS[name][1], args.files_per_batch
        )
        function(stream_df, **kwargs).awaitTermination()
        return
    result_df = function(spark, **kwargs)
    if output_dir := getattr(args, "save", None):
        release = Release(spark, output_dir, Database.open(spark, output_dir), name)
        result_df = release.replace(name, result_df)
        release.publish()
    if result_df is not None:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roomledger").setLevel(logging.INFO)
    run(build_session(), args)
