"""Command-line interface. Each registered function becomes a command, with its parameters as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickflow.catalog import listed
from clickflow.session import build_session
from clickflow.streaming.progress import logging_progress
from clickflow.streaming.runtime import StreamRun

COMMAND_KINDS = {
    "stream": "run a streaming job, which resumes from its checkpoint after a stop",
    "batch": "load, repair or clean up stored tables",
    "query": "compute a report over the input tables in a folder",
    "lookup": "answer a question from the tables that a job keeps",
}

_ARGUMENT_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickflow").setLevel(logging.INFO)
    spark = build_session(f"clickflow {args.command}")
    if args.kind == "stream":
        _run_stream(spark, args)
    elif (
        result_df := args.function(spark, **_get_function_kwargs(args, args.function))
    ) is not None:
        _write_or_show(result_df, args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "clickflow", description="Clickstream analytics for a web shop, on Spark."
    )
    kinds = parser.add_subparsers(dest="kind", required=True)
    for kind, help_text in COMMAND_KINDS.items():
        commands = kinds.add_parser(kind, help=help_text).add_subparsers(
            dest="command", required=True, metavar="NAME"
        )
        for name, function in listed(kind).items():
            description = inspect.getdoc(function)
            command_parser = commands.add_parser(
                name,
                help=description.splitlines()[0].replace("%", "%%"),
                description=description,
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            command_parser.set_defaults(function=function)
            if kind == "stream":
                command_parser.epilog = inspect.getdoc(StreamRun).partition("\n\n")[2]
                _add_options(command_parser, StreamRun)
                command_parser.add_argument(
                    "--progress-log", help="folder in which to log every batch"
                )
            elif inspect.signature(function).return_annotation is not None:
                command_parser.add_argument(
                    "--output", help="write the whole result to this new Parquet folder"
                )
                command_parser.add_argument(
                    "--show",
                    type=int,
                    default=50,
                    help="rows to print without --output",
                )
            _add_options(command_parser, function)
    return parser


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return all parameters except the first, which is the SparkSession or StreamRun."""
    return list(inspect.signature(function, eval_str=True).parameters.values())[1:]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        option = {"required": parameter.default is parameter.empty}
        if not option["required"] and parameter.default is not None:
            option |= {"default": parameter.default, "help": "default: %(default)s"}
        origin = typing.get_origin(parameter.annotation)
        type_args = typing.get_args(parameter.annotation)
        if parameter.annotation is bool:
            option["action"] = argparse.BooleanOptionalAction
        elif origin is typing.Literal:
            option["choices"] = type_args
        else:
            option["type"] = _ARGUMENT_PARSERS[
                type_args[0] if type_args else parameter.annotation
            ]
            option["nargs"] = "+" if origin is Sequence else None
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **option)


def _get_function_kwargs(
    args: argparse.Namespace, function: Callable
) -> dict[str, object]:
    return {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_cli_parameters(function)
    }


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    run = StreamRun(spark, **_get_function_kwargs(args, StreamRun))
    with (
        logging_progress(run, args.progress_log) if args.progress_log else nullcontext()
    ):
        run.execute(args.function, **_get_function_kwargs(args, args.function))


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
